"""Report datasets and headline figures.

The report shows years after 2014, rounds amounts to whole millions (half to even)
and some percentages to one decimal.  Rounding is staged as in the published report:
shares of earmarked climate aid divide *rounded* amounts, and headline percentages
round an already rounded one-decimal figure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.functions.expressions import decimal_comma_text, round_half_even, safe_ratio, whole_number_text
from climaid.operators.periods import latest_rows
from climaid.operators.partials import strict_sum, sum_partials, to_partials
from climaid.operators.tables import sort_bounded


def _channel_columns(table: DataFrame, labels: list[str]) -> DataFrame:
    """Channels as columns, one row per year (the pivot gets its label list)."""
    wide = table.groupBy("year").pivot("channel", labels).agg(F.first("mnok"))
    return wide.select("year", *[F.col(f"`{label}`").alias(f"_c{i}") for i, label in enumerate(labels)])


def _by_channel(table: DataFrame, labels: list[str], method: Methodology) -> DataFrame:
    wide = _channel_columns(table, labels).where(F.col("year") > method.report_after_year)
    return wide.select(
        "year",
        round_half_even(F.col("_c0") + F.col("_c1"), 0).alias("earmarked"),
        round_half_even(F.col("_c2"), 0).alias("multilateral"),
        round_half_even(F.col("_c3"), 0).alias("total"),
    )


def report_aid_by_channel(oda_climate: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Climate aid per year as earmarked (earmarked aid plus the fund's climate part of
    capitalisation, null if either is null), multilateral and total, whole millions."""
    labels = [method.label_earmarked_aid, method.label_fund_capitalisation, method.label_imputed, method.label_total_aid]
    return _by_channel(oda_climate, labels, method)


def report_finance_by_channel(climate_finance: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Climate finance per year as earmarked, multilateral and total, whole millions."""
    labels = [
        method.label_earmarked_finance,
        method.label_fund_investments,
        method.label_imputed,
        method.label_total_finance,
    ]
    return _by_channel(climate_finance, labels, method)


def _measures_long(by_channel: DataFrame, measures: list[str], name_col: str) -> DataFrame:
    cells = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(m).alias(name_col), F.col(m).alias("nok_mill")) for i, m in enumerate(measures)])
    return by_channel.select("year", F.explode(cells).alias("_cell")).select(
        "year", "_cell._i", f"_cell.{name_col}", "_cell.nok_mill"
    )


def report_aid_stacked(by_channel: DataFrame) -> DataFrame:
    """Earmarked and multilateral climate aid per year in long form; nulls kept."""
    long = _measures_long(by_channel, ["earmarked", "multilateral"], "type")
    return sort_bounded(long, "year", "_i").select("year", "type", "nok_mill")


def report_aid_table(by_channel: DataFrame) -> DataFrame:
    """The three measures as rows with one value per year (long form)."""
    long = _measures_long(by_channel, ["earmarked", "multilateral", "total"], "measure")
    return sort_bounded(long, "_i", "year").select("measure", "year", "nok_mill")


def total_oda_by_year(extract: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Total net ODA per year after 2014 without framework agreements, from the second
    extract of the statistics."""
    rows = extract.where(
        (F.col("type_of_flow") == F.lit(method.oda))
        & F.coalesce(F.col("type_of_agreement") != F.lit(method.framework_agreement), F.lit(False))
        & (F.col("year") > method.report_after_year)
    ).select("year", F.col("disbursed_mill_nok").cast("decimal(28,10)").alias("mill_nok"))
    return sum_partials(to_partials(rows, {"mill": "mill_nok"}), ["year"], ["mill_nok"]).select(
        "year", strict_sum("mill_nok").cast("double").alias("total_oda")
    )


def report_share_of_oda(total_oda: DataFrame, oda_climate: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Unrounded total climate aid as a percentage of total ODA, one decimal."""
    climate = oda_climate.where(F.col("channel") == F.lit(method.label_total_aid)).select(
        "year", F.col("mnok").alias("climate_aid")
    )
    joined = total_oda.join(climate, "year", "left")
    return joined.select(
        "year",
        "total_oda",
        "climate_aid",
        round_half_even(safe_ratio(F.col("climate_aid"), F.col("total_oda")) * 100, 1).alias("aid_pst"),
    )


def _relabel(col: Column, method: Methodology) -> Column:
    expr = None
    for source, target in method.report_labels.items():
        expr = F.when(col == source, F.lit(target)) if expr is None else expr.when(col == source, F.lit(target))
    return expr


def report_objective_amounts(two_levels: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Adaptation and mitigation climate aid per year after 2014, whole millions,
    Norwegian labels."""
    return two_levels.where(F.col("year") > method.report_after_year).select(
        _relabel(F.col("climate_aid_type"), method).alias("climate_aid_type"),
        "year",
        round_half_even(F.col("mnok"), 0).alias("nok_mill"),
    )


def report_objective_share_of_climate(objectives: DataFrame, by_channel: DataFrame) -> DataFrame:
    """Each objective as a percentage of earmarked climate aid, from the rounded
    figures, one decimal."""
    joined = objectives.join(by_channel.select("year", "earmarked"), "year", "left")
    return joined.select(
        "climate_aid_type",
        "year",
        "nok_mill",
        round_half_even(safe_ratio(F.col("nok_mill"), F.col("earmarked")) * 100, 1).alias("pst_of_earmarked_climate"),
    )


def report_objective_share_of_earmarked(two_levels_pst: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Each objective as a percentage of total earmarked aid, one decimal."""
    return two_levels_pst.where(F.col("year") > method.report_after_year).select(
        _relabel(F.col("climate_aid_type"), method).alias("climate_aid_type"),
        "year",
        round_half_even(F.col("pst_of_earmarked") * 100, 1).alias("pst"),
    )


def _pick(tag: str, value: Column, where: Column | None = None) -> Column:
    cond = F.col("_dataset") == F.lit(tag)
    if where is not None:
        cond = cond & where
    return F.max(F.when(cond, value))


def headline_totals(by_channel: DataFrame, share_of_oda: DataFrame) -> DataFrame:
    """One row: the report's latest year, its climate aid in billions as decimal-comma
    text, and climate aid's whole percent of ODA at that dataset's own latest year.

    The two one-row inputs are stacked and folded with conditional aggregates, so no
    join is needed to put them side by side.
    """
    def bn(col: str) -> Column:
        return decimal_comma_text(round_half_even(F.col(col) / 1000, 1))

    aid = latest_rows(by_channel).select(
        F.lit("aid").alias("_dataset"),
        "year",
        bn("total").alias("total_bn"),
        bn("earmarked").alias("earmarked_bn"),
        bn("multilateral").alias("multilateral_bn"),
        F.lit(None).cast("string").alias("pct_of_oda"),
    )
    oda = latest_rows(share_of_oda).select(
        F.lit("oda").alias("_dataset"),
        "year",
        *[F.lit(None).cast("string").alias(c) for c in ("total_bn", "earmarked_bn", "multilateral_bn")],
        whole_number_text(round_half_even(F.col("aid_pst"), 0)).alias("pct_of_oda"),
    )
    both = aid.unionByName(oda)
    return both.agg(
        _pick("aid", F.col("year")).alias("year"),
        _pick("aid", F.col("total_bn")).alias("total_bn"),
        _pick("aid", F.col("earmarked_bn")).alias("earmarked_bn"),
        _pick("aid", F.col("multilateral_bn")).alias("multilateral_bn"),
        _pick("oda", F.col("pct_of_oda")).alias("pct_of_oda"),
    )


def headline_objectives(
    objectives: DataFrame, share_of_climate: DataFrame, share_of_earmarked: DataFrame, method: Methodology = DEFAULT_METHOD
) -> DataFrame:
    """One row: latest-year amounts of the two objectives and their whole percentages of
    earmarked climate aid and of total earmarked aid; each dataset's latest year is
    taken separately."""
    adaptation, mitigation = method.report_labels[method.type_adaptation], method.report_labels[method.type_mitigation]
    stacked = (
        latest_rows(objectives).select(F.lit("amount").alias("_dataset"), "climate_aid_type", F.col("nok_mill").alias("_v"))
        .unionByName(
            latest_rows(share_of_climate).select(
                F.lit("climate").alias("_dataset"), "climate_aid_type",
                round_half_even(F.col("pst_of_earmarked_climate"), 0).alias("_v"),
            )
        )
        .unionByName(
            latest_rows(share_of_earmarked).select(
                F.lit("earmarked").alias("_dataset"), "climate_aid_type", round_half_even(F.col("pst"), 0).alias("_v")
            )
        )
    )

    def cell(tag: str, label: str) -> Column:
        return _pick(tag, F.col("_v"), F.col("climate_aid_type") == F.lit(label))

    return stacked.agg(
        cell("amount", adaptation).alias("adaptation_mnok"),
        cell("amount", mitigation).alias("mitigation_mnok"),
        cell("climate", adaptation).alias("adaptation_pct_of_climate"),
        cell("climate", mitigation).alias("mitigation_pct_of_climate"),
        cell("earmarked", adaptation).alias("adaptation_pct_of_earmarked"),
        cell("earmarked", mitigation).alias("mitigation_pct_of_earmarked"),
    )
