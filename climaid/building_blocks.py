"""Each building block of the statistics applied on its own to the input tables.

The statistics in ``climaid.statistics`` combine these steps; here every step is a
function of ``(spark, data_dir)`` so it can be run, inspected and checked alone:
readers and writers, projections and filters, the joins against lookups, the sums,
the yearly windows, reshaping, scalar expressions and the Rio-marker columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD
from climaid.functions.expressions import (
    clamp_negative_to_zero,
    decimal_comma_text,
    round_half_even,
    round_numeric_columns,
    safe_ratio,
)
from climaid.functions.markers import marker_weight
from climaid.operators.membership import drop_listed, keep_listed
from climaid.operators.partials import mnok
from climaid.operators.periods import latest_rows
from climaid.operators.tables import label_rank, label_year_table, sort_bounded, strict_union_sum, wide_by_year
from climaid.plans import imputed as imputed_plans
from climaid.plans import report
from climaid.plans import scopes
from climaid.plans import tables as table_plans
from climaid.plans.jobs import table_specs
from climaid.plans.lines import climate_lines, ledger_climate_columns
from climaid.schemas import IMPUTED_TABLE
from climaid.sources.ledger import load_ledger
from climaid.sources.lists import read_key_list
from climaid.sources.publish import publish_wide, read_csv_table, read_published_table, write_csv_table
from climaid.sources.tables import read_table, table_path
import climaid.statistics as S

M = DEFAULT_METHOD


def _ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return climate_lines(_ledger(spark, data_dir), M)


def _oda_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.report_inputs(spark, data_dir).oda_climate


# --- readers and writers -----------------------------------------------------------


def scan_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger under its explicit schema, headers normalised."""
    return load_ledger(spark, table_path(data_dir, "ledger"))


def scan_key_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The capitalisation list as a set of agreement numbers (a null entry kept once)."""
    return read_key_list(spark, table_path(data_dir, "capitalisation_agreements")).distinct()


def scan_published_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the climate aid table wide, read it back and unpivot it to long form."""
    root = S.run_folder(spark, data_dir, "scan_published_table")
    spec = table_specs(M)["oda_climate"]
    publish_wide(_oda_climate(spark, data_dir), f"{root}/oda_climate", spec.label_col, spec.value_col, spec.labels)
    wide = read_published_table(spark, root, "oda_climate")
    years = [c for c in wide.columns if c != "channel"]
    long = wide.unpivot("channel", years, "year", "mnok")
    return long.select("channel", F.col("year").cast("int").alias("year"), F.col("mnok").cast("double"))


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the imputed multilateral table as CSV (``NA`` for missing values) and read
    it back under its schema."""
    path = f"{S.run_folder(spark, data_dir, 'sink_csv')}/imputed_multilateral_csv"
    write_csv_table(S.imputed_multilateral(spark, data_dir), path)
    return read_csv_table(spark, path, IMPUTED_TABLE)


# --- projections ----------------------------------------------------------------------


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns the share join needs, in that order."""
    return _ledger(spark, data_dir).select("agreement_partner", "year", "disbursed_nok")


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's climate aid channels under their Norwegian headings."""
    by_channel = S.report_inputs(spark, data_dir).by_channel
    return by_channel.withColumnsRenamed(
        {
            "earmarked": "Øremerket klimabistand",
            "multilateral": "Klimarelatert multilateral kjernestøtte",
            "total": "Total klimabistand",
        }
    )


def label_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly earmarked climate aid labelled with its channel."""
    yearly = scopes.earmarked_climate_aid(_lines(spark, data_dir), M)
    return yearly.withColumn("channel", F.lit(M.label_earmarked_aid))


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines with derived amounts: net in million NOK and gross in NOK."""
    return _ledger(spark, data_dir).select(
        "year",
        "agreement_number",
        mnok(F.col("disbursed_nok")).alias("disbursed_mnok"),
        clamp_negative_to_zero(F.col("amounts_extended_1000_nok") * 1000).cast("double").alias("amounts_extended_nok"),
    )


def map_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate aid channels as columns per year, every amount rounded to whole millions."""
    labels = list(table_specs(M)["oda_climate"].labels)
    wide = _oda_climate(spark, data_dir).groupBy("year").pivot("channel", labels).agg(F.first("mnok"))
    return sort_bounded(round_numeric_columns(wide, 0), "year")


# --- filters ----------------------------------------------------------------------------


def _filtered(spark: SparkSession, data_dir: str, condition) -> DataFrame:
    return _ledger(spark, data_dir).where(condition).select(
        "year", "agreement_number", "type_of_flow", "type_of_agreement", "type_of_assistance", "disbursed_mill_nok"
    )


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """ODA lines."""
    return _filtered(spark, data_dir, F.col("type_of_flow") == M.oda)


def filter_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that are not framework agreements (a null agreement type drops out too)."""
    return _filtered(spark, data_dir, F.col("type_of_agreement") != M.framework_agreement)


def filter_year_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines from the first statistics year."""
    return _filtered(spark, data_dir, F.col("year") >= M.first_year)


def filter_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """ODA lines, or OOF lines extended by the fund."""
    return _filtered(
        spark,
        data_dir,
        (F.col("type_of_flow") == M.oda) | ((F.col("type_of_flow") == M.oof) & (F.col("extending_agency") == M.fund_name)),
    )


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earmarked lines: bilateral, earmarked to multilaterals or triangular."""
    return _filtered(spark, data_dir, F.col("type_of_assistance").isin(*M.earmarked_assistance))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed multilateral rows with an amount (share rows that matched a payment)."""
    return S.imputed_multilateral(spark, data_dir).where(F.col("climate_aid_mnok").isNotNull())


# --- joins ------------------------------------------------------------------------------


def left_join_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective amounts with the year's total earmarked aid attached."""
    r = S.report_inputs(spark, data_dir)
    total = scopes.earmarked_aid_total(r.tables.lines, M)
    return r.two_levels.join(total, "year", "left").select("climate_aid_type", "year", "mnok", "total_earmarked")


def left_join_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share rows with each core contribution of the same partner (null-safe) and year, or
    with nulls if there is none."""
    return S.imputed_multilateral(spark, data_dir).select(
        "agreement_partner", "year", "share", "disbursed_nok", "amounts_extended_nok"
    )


def semi_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aid-scope lines paid to the fund under a listed capitalisation agreement."""
    paid = scopes.aid_scope(_lines(spark, data_dir), M).where(F.col("fund_partner"))
    listed = keep_listed(paid, "agreement_number", read_table(spark, data_dir, "capitalisation_agreements"))
    return listed.select("year", "agreement_number", "disbursed_mill_nok")


def anti_join_from_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fund's investment lines without climate-window agreements from the cut-over year."""
    fund = scopes.fund_investment_lines(_lines(spark, data_dir), M)
    kept = drop_listed(
        fund,
        "agreement_number",
        read_table(spark, data_dir, "cim_agreements"),
        only_where=F.col("year") >= M.cim_cutover_year,
    )
    return kept.select("year", "agreement_number", "amounts_extended_1000_nok")


# --- sums -------------------------------------------------------------------------------


def sum_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly net disbursement of aid-scope lines (strict sum)."""
    aid = scopes.aid_scope(_lines(spark, data_dir), M)
    return sort_bounded(scopes.yearly(aid, "mill_nok", "disbursed_mnok"), "year")


def sum_by_category_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid per exclusive climate type and year (strict sums)."""
    aid = scopes.aid_scope(_lines(spark, data_dir), M)
    return scopes.yearly(aid, "net_climate_nok", "mnok", keys=("climate_aid_type",))


def sum_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly gross climate finance in NOK, scaled to million NOK after summing."""
    fin = scopes.finance_scope(_lines(spark, data_dir), M)
    return sort_bounded(scopes.yearly(fin, "gross_climate_nok", "mnok"), "year")


def merge_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly net mitigation aid with the fund's climate part of capitalisation added
    (strict: a missing part makes the year missing)."""
    t = S.table_inputs(spark, data_dir)
    aid = scopes.yearly(scopes.aid_scope(t.lines, M), "net_mitigation_nok", "mnok")
    return sort_bounded(strict_union_sum(aid, table_plans.fund_capitalisation_part(t.fund, M)), "year")


def append_total_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid by exclusive type with a total row that skips missing values."""
    typed = scopes.aid_scope(_lines(spark, data_dir), M).where(F.col("climate_aid_type") != M.type_none)
    parts = scopes.yearly(typed, "net_climate_nok", "mnok", keys=("climate_aid_type",))
    return label_year_table(parts, "climate_aid_type", "mnok", list(M.type_order), "Total")


def sum_across_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earmarked climate aid per year: earmarked lines plus the fund's climate part of
    capitalisation, missing if either is."""
    oda = _oda_climate(spark, data_dir)
    labels = [M.label_earmarked_aid, M.label_fund_capitalisation]
    wide = oda.groupBy("year").pivot("channel", labels).agg(F.first("mnok"))
    return sort_bounded(
        wide.select("year", (F.col(f"`{labels[0]}`") + F.col(f"`{labels[1]}`")).alias("earmarked")), "year"
    )


def max_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest year of the report's climate aid dataset (one row)."""
    return S.report_inputs(spark, data_dir).by_channel.agg(F.max("year").alias("year"))


# --- yearly windows and order -----------------------------------------------------------


def latest_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's objective amounts in their latest year, every label kept."""
    amounts = report.report_objective_amounts(S.report_inputs(spark, data_dir).two_levels, M)
    return latest_rows(amounts)


def order_by_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate aid by type, ordered adaptation, mitigation, cross-cutting, then any
    other label alphabetically, then year."""
    parts = sum_by_category_period(spark, data_dir).where(F.col("climate_aid_type") != M.type_none)
    rank = F.coalesce(label_rank("climate_aid_type", list(M.type_order)), F.lit(len(M.type_order)))
    return sort_bounded(parts, rank, "climate_aid_type", "year")


# --- stacking and reshaping -------------------------------------------------------------


def _aid_parts(spark: SparkSession, data_dir: str):
    t = S.table_inputs(spark, data_dir)
    return (
        scopes.earmarked_climate_aid(t.lines, M).withColumn("channel", F.lit(M.label_earmarked_aid)),
        table_plans.fund_capitalisation_part(t.fund, M).withColumn("channel", F.lit(M.label_fund_capitalisation)),
        t.imputed_total.withColumn("channel", F.lit(M.label_imputed)),
        t,
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three climate aid channels stacked by column name, repeats kept."""
    a, b, c, _ = _aid_parts(spark, data_dir)
    return a.unionByName(b.select("mnok", "channel", "year")).unionByName(c).select("channel", "year", "mnok")


def union_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mitigation aid (labelled by type) stacked with the capitalisation part
    (labelled by channel); each side's missing column is null."""
    _, cap, _, t = _aid_parts(spark, data_dir)
    mitigation = scopes.yearly(scopes.aid_scope(t.lines, M), "net_mitigation_nok", "mnok").withColumn(
        "climate_aid_type", F.lit(M.type_mitigation)
    )
    return mitigation.unionByName(cap, allowMissingColumns=True).select("year", "mnok", "climate_aid_type", "channel")


def pivot_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The climate aid table wide: one column per year, ascending."""
    oda = _oda_climate(spark, data_dir)
    spec = table_specs(M)["oda_climate"]
    years = [r[0] for r in oda.select("year").distinct().collect()]
    return wide_by_year(oda, "channel", "mnok", years, spec.labels)


def pivot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The climate aid table with channels as columns, one row per year."""
    labels = list(table_specs(M)["oda_climate"].labels)
    return sort_bounded(_oda_climate(spark, data_dir).groupBy("year").pivot("channel", labels).agg(F.first("mnok")), "year")


def unpivot_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's three climate aid measures in long form, missing values kept."""
    by_channel = S.report_inputs(spark, data_dir).by_channel
    long = by_channel.unpivot("year", ["earmarked", "multilateral", "total"], "type", "nok_mill")
    return sort_bounded(long, "year", "type")


# --- scalar expressions -----------------------------------------------------------------


def clamp_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross amounts per line in million NOK, negative amounts counted as 0."""
    return _ledger(spark, data_dir).select(
        "year",
        "agreement_number",
        "amounts_extended_1000_nok",
        (clamp_negative_to_zero(F.col("amounts_extended_1000_nok")).cast("double") / 1000).alias("gross_mnok"),
    )


def convert_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net disbursement per line in thousands, millions and billions of NOK."""
    nok = F.col("disbursed_nok")
    return _ledger(spark, data_dir).select(
        "year",
        "agreement_number",
        "disbursed_nok",
        (nok.cast("double") / 1e3).alias("disbursed_tnok"),
        (nok.cast("double") / 1e6).alias("disbursed_mnok"),
        (nok.cast("double") / 1e9).alias("disbursed_bnok"),
    )


def apply_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matched core contribution times its partner's share, in NOK."""
    rows = left_join_composite(spark, data_dir).where(F.col("disbursed_nok").isNotNull())
    return rows.select(
        "agreement_partner", "year", "share", "disbursed_nok",
        (F.col("disbursed_nok") * F.col("share")).cast("double").alias("climate_aid_nok"),
    )


def ratio_and_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective amounts as a fraction and a percentage of total earmarked aid."""
    joined = left_join_period(spark, data_dir)
    frac = safe_ratio(F.col("mnok"), F.col("total_earmarked"))
    return joined.select("climate_aid_type", "year", frac.alias("fraction"), (frac * 100).alias("percent"))


def round_half_even_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate aid per channel and year rounded half to even to 0 and 1 decimals."""
    return _oda_climate(spark, data_dir).select(
        "channel", "year", round_half_even(F.col("mnok"), 0).alias("mnok_0"), round_half_even(F.col("mnok"), 1).alias("mnok_1")
    )


def recode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objective amounts under the report's Norwegian labels (unlisted labels become null)."""
    two = S.report_inputs(spark, data_dir).two_levels
    recoded = None
    for source, target in M.report_labels.items():
        cond = F.col("climate_aid_type") == source
        recoded = F.when(cond, F.lit(target)) if recoded is None else recoded.when(cond, F.lit(target))
    return two.select(recoded.alias("climate_aid_type"), "year", "mnok")


def cast_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Climate aid with the year as text, as a wide table's column names carry it."""
    return _oda_climate(spark, data_dir).select("channel", F.col("year").cast("string").alias("year"), "mnok")


def format_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total climate aid per year in billions, one decimal, as decimal-comma text."""
    total = _oda_climate(spark, data_dir).where(F.col("channel") == M.label_total_aid)
    return sort_bounded(
        total.select("year", decimal_comma_text(round_half_even(F.col("mnok") / 1000, 1)).alias("total_bn")), "year"
    )


# --- Rio-marker columns -----------------------------------------------------------------


def _climate_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_climate_columns(_lines(spark, data_dir))


def marker_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adaptation and mitigation weights of every line."""
    return _ledger(spark, data_dir).select(
        "year", "agreement_number", "adaptation_marker", "mitigation_marker",
        marker_weight(F.col("adaptation_marker"), M).alias("wa"),
        marker_weight(F.col("mitigation_marker"), M).alias("wm"),
    )


def climate_amount_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net climate amount of every line, at its stronger marker."""
    return _climate_columns(spark, data_dir).select("year", "agreement_number", "climate_aid_nok_mill")


def objective_amounts_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net adaptation and mitigation amounts of every line (they overlap)."""
    return _climate_columns(spark, data_dir).select(
        "year", "agreement_number", "climate_adaptation_nok_mill", "climate_mitigation_nok_mill"
    )


def climate_amount_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross climate amount of every line, in NOK."""
    return _climate_columns(spark, data_dir).select("year", "agreement_number", "climate_aid_nok_gross_fix")


def objective_amounts_gross(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross adaptation and mitigation amounts of every line, in million NOK."""
    return _climate_columns(spark, data_dir).select(
        "year", "agreement_number", "climate_adaptation_nok_mill_gross_fix", "climate_mitigation_nok_mill_gross_fix"
    )


def classify_climate_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclusive climate type of every line."""
    return _climate_columns(spark, data_dir).select("year", "agreement_number", "climate_aid_type")


