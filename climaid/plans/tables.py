"""The eight published tables, kept long: ``(label, year, value)``.

Each table has a label per channel or climate type and one value per year; see
``climaid.operators.tables.label_year_table`` for the grid rules (labels with any
source row, years present in any part, null where a label has no value).

Inputs are climate lines or their summary, the yearly fund table and the yearly
imputed multilateral total.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.functions.expressions import safe_ratio
from climaid.operators.tables import label_rank, label_year_table, sort_bounded, strict_union_sum
from climaid.plans.scopes import (
    aid_scope,
    earmarked_climate_aid,
    earmarked_climate_finance,
    finance_type_lines,
    fund_climate_investments,
    yearly,
    yearly_columns,
)


def _labelled(part: DataFrame, label_col: str, label: str, value_col: str = "mnok") -> DataFrame:
    return part.select(F.lit(label).alias(label_col), "year", F.col(value_col).cast("double").alias("mnok"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def fund_capitalisation_part(fund: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """The fund table's climate part of capitalisation, from the first year."""
    return fund.where(F.col("year") >= method.first_year).select(
        "year", F.col("mitigation_share_capitalisation_2yr_avg_mnok").alias("mnok")
    )


def oda_climate(lines: DataFrame, fund: DataFrame, imputed_total: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Climate aid per year in three channels with a total row."""
    parts = _union(
        [
            _labelled(earmarked_climate_aid(lines, method), "channel", method.label_earmarked_aid),
            _labelled(fund_capitalisation_part(fund, method), "channel", method.label_fund_capitalisation),
            _labelled(imputed_total, "channel", method.label_imputed),
        ]
    )
    labels = [method.label_earmarked_aid, method.label_fund_capitalisation, method.label_imputed]
    return label_year_table(parts, "channel", "mnok", labels, method.label_total_aid)


def oda_climate_type_2levs(
    lines: DataFrame, fund: DataFrame, method: Methodology = DEFAULT_METHOD, skip_nulls: bool = False
) -> DataFrame:
    """Net climate aid by objective; the two overlap.  The fund's climate part of
    capitalisation counts as mitigation.  With ``skip_nulls`` every sum skips nulls,
    so a year without capitalisation keeps its mitigation."""
    sums = yearly_columns(
        aid_scope(lines, method),
        {"adaptation": "net_adaptation_nok", "mitigation": "net_mitigation_nok"},
        strict=not skip_nulls,
    )
    adaptation = sums.select("year", F.col("adaptation").alias("mnok"))
    mitigation = strict_union_sum(
        sums.select("year", F.col("mitigation").alias("mnok")),
        fund_capitalisation_part(fund, method),
        skip_nulls=skip_nulls,
    )
    parts = _union(
        [
            _labelled(adaptation, "climate_aid_type", method.type_adaptation),
            _labelled(mitigation, "climate_aid_type", method.type_mitigation),
        ]
    )
    return label_year_table(parts, "climate_aid_type", "mnok", [method.type_adaptation, method.type_mitigation])


def _as_fraction(table: DataFrame, earmarked_total: DataFrame, label_col: str, labels: list[str]) -> DataFrame:
    joined = table.join(earmarked_total, "year", "left")
    return joined.select(
        label_col, "year", safe_ratio(F.col("mnok"), F.col("total_earmarked")).alias("pst_of_earmarked")
    ).transform(lambda df: sort_bounded(df, label_rank(label_col, labels), "year"))


def oda_climate_type_2levs_pst(two_levels: DataFrame, earmarked_total: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """The objective amounts as fractions of total earmarked aid."""
    return _as_fraction(two_levels, earmarked_total, "climate_aid_type", [method.type_adaptation, method.type_mitigation])


def oda_climate_type_3levs(lines: DataFrame, fund: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Net climate aid by exclusive type, the fund's climate part of capitalisation
    added to mitigation, with a total of earmarked climate aid."""
    typed = aid_scope(lines, method).where(F.col("climate_aid_type") != F.lit(method.type_none))
    by_type = yearly(typed, "net_climate_nok", "mnok", keys=("climate_aid_type",))
    mitigation = strict_union_sum(
        by_type.where(F.col("climate_aid_type") == F.lit(method.type_mitigation)),
        fund_capitalisation_part(fund, method),
    )
    parts = by_type.where(F.col("climate_aid_type") != F.lit(method.type_mitigation)).select(
        "climate_aid_type", "year", "mnok"
    ).unionByName(_labelled(mitigation, "climate_aid_type", method.type_mitigation))
    return label_year_table(parts, "climate_aid_type", "mnok", list(method.type_order), method.label_total_earmarked_aid)


def oda_climate_type_3levs_pst(three_levels: DataFrame, earmarked_total: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Exclusive climate types (no total row) as fractions of total earmarked aid."""
    types = three_levels.where(F.col("climate_aid_type") != F.lit(method.label_total_earmarked_aid))
    return _as_fraction(types, earmarked_total, "climate_aid_type", list(method.type_order))


def climate_finance(lines: DataFrame, imputed_total: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Climate finance per year in three channels with a total row.  The multilateral
    channel is the net imputed total, as in the published tables; pass the gross
    total for the method's gross basis."""
    parts = _union(
        [
            _labelled(earmarked_climate_finance(lines, method), "channel", method.label_earmarked_finance),
            _labelled(fund_climate_investments(lines, method), "channel", method.label_fund_investments),
            _labelled(imputed_total, "channel", method.label_imputed),
        ]
    )
    labels = [method.label_earmarked_finance, method.label_fund_investments, method.label_imputed]
    return label_year_table(parts, "channel", "mnok", labels, method.label_total_finance)


def climate_finance_type_2levs(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Gross climate finance by objective, without the climate-window capitalisation."""
    sums = yearly_columns(
        finance_type_lines(lines, method),
        {"adaptation": "gross_adaptation_nok", "mitigation": "gross_mitigation_nok"},
    )
    parts = _union(
        [
            _labelled(sums, "climate_aid_type", method.type_adaptation, "adaptation"),
            _labelled(sums, "climate_aid_type", method.type_mitigation, "mitigation"),
        ]
    )
    return label_year_table(parts, "climate_aid_type", "mnok", [method.type_adaptation, method.type_mitigation])


def climate_finance_type_3levs(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Gross climate finance by exclusive type, with a total of earmarked climate finance."""
    typed = finance_type_lines(lines, method).where(F.col("climate_aid_type") != F.lit(method.type_none))
    parts = yearly(typed, "gross_climate_nok", "mnok", keys=("climate_aid_type",))
    return label_year_table(
        parts, "climate_aid_type", "mnok", list(method.type_order), method.label_total_earmarked_finance
    )
