"""Scopes of the statistics and the yearly sums taken over them.

Functions here accept climate lines (``climate_lines``) or their summary
(``summarise_lines``): both are in partial form, so the sums agree.

* Climate aid counts ODA, net of repayments, without framework agreements
  (``Rammeavtale``), from the first statistics year.
* Climate finance adds the development finance fund's own OOF investments and counts
  gross amounts (negative amounts extended count as 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.operators.partials import mnok, skipping_sum, strict_sum, sum_partials


def _is(col: str, value: str) -> Column:
    return F.col(col) == F.lit(value)


def _not(col: str, value: str) -> Column:
    """Not equal and not null: a null category fails every test."""
    return F.coalesce(F.col(col) != F.lit(value), F.lit(False))


def aid_scope(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Lines counted as climate aid: ODA, no framework agreements, from the first year."""
    return lines.where(
        _is("type_of_flow", method.oda) & F.col("agreement_ok") & (F.col("year") >= method.first_year)
    )


def finance_scope(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Lines counted as climate finance: ODA, or OOF extended by the fund; no framework
    agreements; from the first year."""
    flow = _is("type_of_flow", method.oda) | (_is("type_of_flow", method.oof) & F.col("fund_agency"))
    return lines.where(flow & F.col("agreement_ok") & (F.col("year") >= method.first_year))


def fund_investment_lines(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """The fund's own investments: OOF extended by the fund, administration left out,
    from the first year.  Framework agreements stay."""
    return lines.where(
        _is("type_of_flow", method.oof)
        & F.col("fund_agency")
        & _not("type_of_assistance", method.administration)
        & (F.col("year") >= method.first_year)
    )


def core_contribution_lines(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Core contributions to multilateral organisations (ODA, no framework agreements),
    every year."""
    return lines.where(
        _is("type_of_flow", method.oda)
        & F.col("agreement_ok")
        & _is("type_of_assistance", method.core_contributions)
    )


def yearly(lines: DataFrame, measure: str, alias: str, strict: bool = True, keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum ``measure`` by ``keys`` and year, as million NOK (``mill_nok`` stays in the
    unit it was delivered in)."""
    summed = sum_partials(lines, [*keys, "year"], [measure])
    value = strict_sum(measure) if strict else skipping_sum(measure)
    value = value.cast("double") if measure == "mill_nok" else mnok(value)
    return summed.select(*keys, "year", value.alias(alias))


def yearly_columns(
    lines: DataFrame, columns: dict[str, str], strict: bool = True, keys: tuple[str, ...] = ()
) -> DataFrame:
    """Several yearly sums from one aggregation: ``columns`` maps output names to
    measures (million NOK, as in ``yearly``)."""
    measures = sorted(set(columns.values()))
    summed = sum_partials(lines, [*keys, "year"], measures)
    out = []
    for alias, measure in columns.items():
        value = strict_sum(measure) if strict else skipping_sum(measure)
        value = value.cast("double") if measure == "mill_nok" else mnok(value)
        out.append(value.alias(alias))
    return summed.select(*keys, "year", *out)


def earmarked_climate_aid(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Yearly net climate aid over all aid-scope lines, each line counted once at its
    stronger marker; capital paid to the fund is included."""
    return yearly(aid_scope(lines, method), "net_climate_nok", "mnok")


def earmarked_aid_total(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Yearly total earmarked aid (bilateral, earmarked to multilaterals, triangular):
    the denominator of the objective shares."""
    earmarked = aid_scope(lines, method).where(F.col("type_of_assistance").isin(*method.earmarked_assistance))
    return yearly(earmarked, "mill_nok", "total_earmarked")


def earmarked_climate_finance(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Yearly gross climate finance over aid-scope lines, without the agreement that
    capitalises the fund's climate window (lines without an agreement number drop out)."""
    kept = aid_scope(lines, method).where(F.col("finance_agreement"))
    return yearly(kept, "gross_climate_nok", "mnok")


def fund_finance_lines(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Finance-scope lines of the fund's own investments, administration left out."""
    return finance_scope(lines, method).where(
        _is("type_of_flow", method.oof)
        & _not("type_of_assistance", method.administration)
        & F.col("fund_agency")
    )


def fund_climate_investments(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Yearly gross climate-weighted investments by the fund, climate window included."""
    return yearly(fund_finance_lines(lines, method), "gross_climate_nok", "mnok")


def finance_type_lines(lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Finance-scope lines without the climate-window capitalisation (fund
    administration lines stay)."""
    return finance_scope(lines, method).where(F.col("finance_agreement"))
