"""Plan shape and invariance: built-in expressions only, filters and columns pushed to
the scan, the summary equal to the lines, partitioning changing nothing, and
imputed shares matched alike by any join."""

import pytest
from pyspark.sql import functions as F

from climaid.plans import fund, imputed, scopes, tables
from climaid.plans.breakdowns import climate_aid_by
from climaid.plans.lines import climate_lines, summarise_lines
from climaid.sources.tables import read_table
from climaid.sources.workspace import materialise
import climaid.statistics as S


def executed_plan(df) -> str:
    """The final adaptive plan after running ``df``."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", ["earmarked_climate_aid", "oda_climate", "imputed_multilateral", "climate_aid_by_partner"])
def test_no_python_in_plans(spark, small_dir, name):
    plan = executed_plan(getattr(S, name)(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = S.earmarked_climate_aid(spark, small_dir)
    df.collect()
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line][0]
    assert "EqualTo(type_of_flow,ODA)" in scan
    assert "GreaterThanOrEqual(year,2014)" in scan
    read_schema = scan.split("ReadSchema:")[1]
    for unused in ("agreement_title", "registered_at", "recipient_country", "main_sector"):
        assert unused not in read_schema


def test_summary_reads_the_ledger_once_with_its_filter_pushed(spark, small_dir):
    summary = summarise_lines(climate_lines(read_table(spark, small_dir, "ledger")))
    plan = executed_plan(summary)
    assert plan.count("ledger.parquet") == 1
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PushedFilters: [Or(" in scan


def test_summary_gives_the_same_yearly_statistics_as_lines(spark, small_dir):
    lines = climate_lines(read_table(spark, small_dir, "ledger"))
    summary = summarise_lines(lines)
    cim = read_table(spark, small_dir, "cim_agreements")
    cap = read_table(spark, small_dir, "capitalisation_agreements")
    shares = read_table(spark, small_dir, "imputed_shares")
    checks = [
        lambda x: scopes.earmarked_climate_aid(x),
        lambda x: scopes.earmarked_aid_total(x),
        lambda x: scopes.earmarked_climate_finance(x),
        lambda x: scopes.fund_climate_investments(x),
        lambda x: fund.fund_table(x, cim, cap),
        lambda x: fund.fund_cim_investments(x, cim),
        lambda x: imputed.imputed_multilateral_total(shares, x),
        lambda x: imputed.imputed_multilateral_total(shares, x, basis="gross"),
        lambda x: tables.climate_finance_type_3levs(x),
    ]
    for check in checks:
        assert sorted(map(tuple, check(lines).collect()), key=str) == sorted(map(tuple, check(summary).collect()), key=str)


def test_partitioning_changes_nothing(spark, small_dir):
    ledger = read_table(spark, small_dir, "ledger")
    shuffled = ledger.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    for build in (scopes.earmarked_climate_aid, lambda x: climate_aid_by(x, ["agreement_partner"])):
        a = sorted(map(tuple, build(climate_lines(ledger)).collect()), key=str)
        b = sorted(map(tuple, build(climate_lines(shuffled)).collect()), key=str)
        assert a == b


def test_partner_with_most_lines_is_matched_whole(spark, small_dir):
    lines = climate_lines(read_table(spark, small_dir, "ledger"))
    shares = read_table(spark, small_dir, "imputed_shares").select("agreement_partner", "year", "share")
    partner = F.when(F.rand(3) < 0.9, F.lit("Global Climate Resilience Trust")).otherwise(F.col("agreement_partner"))
    hot = materialise(lines.withColumn("agreement_partner", partner))
    broadcast = sorted(map(tuple, imputed.imputed_multilateral(shares, hot).collect()), key=str)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sorted(map(tuple, imputed.imputed_multilateral(shares, hot).collect()), key=str) == broadcast
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_imputed_result_does_not_read_the_ledger_again(spark, small_dir):
    assert "ledger.parquet" not in executed_plan(S.imputed_multilateral(spark, small_dir))


def test_repeated_share_rows_count_twice(spark):
    rows = [("P", 2021, "ODA", "Standard", "Core contributions to multilat", 1_000_000)]
    ledger = spark.createDataFrame(
        [(y, "K-1", p, "Ministry", f, t, a, 0, 0, n) for (p, y, f, t, a, n) in rows],
        "year int, agreement_number string, agreement_partner string, extending_agency string, type_of_flow string, "
        "type_of_agreement string, type_of_assistance string, adaptation_marker int, mitigation_marker int, "
        "disbursed_nok int",
    ).select(
        "*",
        F.col("disbursed_nok").cast("decimal(20,2)").alias("disbursed_nok_d"),
        (F.col("disbursed_nok") / 1e6).alias("disbursed_mill_nok"),
        F.lit(1000).cast("decimal(20,5)").alias("amounts_extended_1000_nok"),
    ).drop("disbursed_nok").withColumnRenamed("disbursed_nok_d", "disbursed_nok")
    shares = spark.createDataFrame([("P", 2021, 0.5), ("P", 2021, 0.5)], "agreement_partner string, year int, share double")
    shares = shares.withColumn("share", F.col("share").cast("decimal(9,6)"))
    total = imputed.imputed_multilateral_total(shares, climate_lines(ledger)).collect()
    assert [(r.year, r.mnok) for r in total] == [(2021, 1.0)]
