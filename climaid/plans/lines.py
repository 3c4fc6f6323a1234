"""Climate lines: ledger lines weighted by their Rio markers.

Every statistic starts here.  A line gets

* marker weights ``wa`` (adaptation) and ``wm`` (mitigation) and ``w = max(wa, wm)``;
* exact amounts in NOK, kept as decimals until the final conversion:
  ``net_nok`` (net disbursement), ``gross_nok`` (amount extended x 1000, negatives
  counted as 0), their weighted versions and ``mill_nok`` (the delivered million-NOK
  amount);
* flags for the category tests the statistics make, so the same statistics run on
  single lines and on the aggregated summary (see ``summarise_lines``).

The frame is in partial form (see ``climaid.operators.partials``): summing it by
any keys gives strict and null-skipping sums alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.functions.expressions import clamp_negative_to_zero
from climaid.functions.markers import climate_type, marker_weight
from climaid.operators.partials import LINES, mnok, nulls_of, sum_partials, to_partials

# Exact amounts carried by every climate line (decimal NOK, except mill_nok).
MEASURES = (
    "net_nok",
    "gross_nok",
    "net_climate_nok",
    "net_adaptation_nok",
    "net_mitigation_nok",
    "gross_climate_nok",
    "gross_adaptation_nok",
    "gross_mitigation_nok",
    "mill_nok",
)

# Base amounts: every measure is null exactly when its base amount is.
BASES = {"net": "disbursed_nok", "gross": "amounts_extended_1000_nok", "mill": "disbursed_mill_nok"}

# Category flags; each is true or false, never null (a null category fails the test).
FLAGS = ("agreement_ok", "fund_agency", "fund_partner", "finance_agreement")

# Ledger columns passed through to the published line-level outputs.
PASSED_THROUGH = (
    "year",
    "agreement_number",
    "agreement_partner",
    "extending_agency",
    "type_of_flow",
    "type_of_agreement",
    "type_of_assistance",
    "recipient_country",
    "recipient_region",
    "main_sector",
    "disbursed_mill_nok",
    "amounts_extended_1000_nok",
)

# The delivered million-NOK amounts carry at most eight decimals; ten keep them exact.
MILL_TYPE = "decimal(28,10)"
GROSS_TYPE = "decimal(24,5)"


def climate_lines(ledger: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Ledger lines with weights, exact climate amounts and category flags."""
    wa = marker_weight(F.col("adaptation_marker"), method)
    wm = marker_weight(F.col("mitigation_marker"), method)
    weighted = ledger.withColumns({"_wa": wa, "_wm": wm}).withColumn("_w", F.greatest("_wa", "_wm"))
    # Thousands of NOK with five decimals times 1000 fit decimal(24,5); declaring it
    # keeps every product and sum below Spark's 38-digit limit, so none is rounded.
    gross = clamp_negative_to_zero(F.col("amounts_extended_1000_nok") * F.lit(1000)).cast(GROSS_TYPE)

    def eq(col: str, value: str):
        return F.coalesce(F.col(col) == F.lit(value), F.lit(False))

    lines = weighted.withColumns(
        {
            "net_nok": F.col("disbursed_nok"),
            "gross_nok": gross,
            "mill_nok": F.col("disbursed_mill_nok").cast(MILL_TYPE),
            "climate_aid_type": climate_type(F.col("_wa"), F.col("_wm"), method),
            "agreement_ok": F.coalesce(F.col("type_of_agreement") != F.lit(method.framework_agreement), F.lit(False)),
            "fund_agency": eq("extending_agency", method.fund_name),
            "fund_partner": eq("agreement_partner", method.fund_name),
            "finance_agreement": F.coalesce(
                F.col("agreement_number") != F.lit(method.window_capitalisation_agreement), F.lit(False)
            ),
        }
    ).withColumns(
        {
            "net_climate_nok": F.col("net_nok") * F.col("_w"),
            "net_adaptation_nok": F.col("net_nok") * F.col("_wa"),
            "net_mitigation_nok": F.col("net_nok") * F.col("_wm"),
            "gross_climate_nok": F.col("gross_nok") * F.col("_w"),
            "gross_adaptation_nok": F.col("gross_nok") * F.col("_wa"),
            "gross_mitigation_nok": F.col("gross_nok") * F.col("_wm"),
        }
    )
    return to_partials(lines.drop("_wa", "_wm", "_w"), BASES)


def ledger_climate_columns(lines: DataFrame) -> DataFrame:
    """The published line-level climate columns (million NOK as doubles, except the
    gross climate amount, which is in NOK), one row per ledger line."""
    return lines.select(
        *PASSED_THROUGH,
        mnok(F.col("net_climate_nok")).alias("climate_aid_nok_mill"),
        mnok(F.col("net_adaptation_nok")).alias("climate_adaptation_nok_mill"),
        mnok(F.col("net_mitigation_nok")).alias("climate_mitigation_nok_mill"),
        F.col("gross_climate_nok").cast("double").alias("climate_aid_nok_gross_fix"),
        mnok(F.col("gross_adaptation_nok")).alias("climate_adaptation_nok_mill_gross_fix"),
        mnok(F.col("gross_mitigation_nok")).alias("climate_mitigation_nok_mill_gross_fix"),
        "climate_aid_type",
    )


# Dimensions of the summary; everything the yearly statistics filter or group on.
SUMMARY_KEYS = (
    "year",
    "type_of_flow",
    "type_of_assistance",
    "climate_aid_type",
    *FLAGS,
    "agreement_partner",
    "agreement_number",
)


def summarise_lines(
    lines: DataFrame, method: Methodology = DEFAULT_METHOD, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """One aggregated pass over the ledger that feeds every yearly statistic.

    Lines outside every scope are dropped first.  High-cardinality text is kept only
    where a statistic reads it, and replaced by null elsewhere:

    * ``agreement_partner`` for core contributions to multilaterals (the share join);
    * ``agreement_number`` for the fund's OOF lines from the climate-window cut-over
      year and for ODA lines paid to the fund (the two key lists).

    Every statistic filters on the scope those columns belong to before it reads
    them, so the replacement never changes a result.  The summary is in partial form;
    its size is bounded by years x categories x (multilateral partners + fund
    agreements), not by the number of ledger lines.  ``extra_keys`` are columns of
    ``lines`` to keep apart as well.
    """
    # Written on the delivered columns, without null-to-false wrappers, so the whole
    # condition translates into a Parquet filter (a null comparison fails a filter
    # and a CASE condition alike).
    oda = F.col("type_of_flow") == F.lit(method.oda)
    oof = F.col("type_of_flow") == F.lit(method.oof)
    fund_agency = F.col("extending_agency") == F.lit(method.fund_name)
    core = (
        oda
        & (F.col("type_of_agreement") != F.lit(method.framework_agreement))
        & (F.col("type_of_assistance") == F.lit(method.core_contributions))
    )
    scoped = (F.col("year") >= method.first_year) & (oda | (oof & fund_agency))
    keep_agreement = (oof & fund_agency & (F.col("year") >= method.cim_cutover_year)) | (
        oda & (F.col("agreement_partner") == F.lit(method.fund_name))
    )
    rows = lines.where(core | scoped).withColumns(
        {
            "agreement_partner": F.when(core, F.col("agreement_partner")),
            "agreement_number": F.when(keep_agreement, F.col("agreement_number")),
        }
    )
    return sum_partials(rows, [*SUMMARY_KEYS, *extra_keys], MEASURES)


__all__ = [
    "MEASURES",
    "FLAGS",
    "LINES",
    "climate_lines",
    "ledger_climate_columns",
    "summarise_lines",
    "nulls_of",
]
