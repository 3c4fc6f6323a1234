"""Checks of a delivery: ledger lines that the statistics would silently drop, leave
unweighted or count twice, and core contributions that no share applies to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology
from climaid.operators.nearest import nearest_values
from climaid.operators.partials import mnok
from climaid.plans.imputed import core_contributions
from climaid.sources.workspace import materialise

# Largest difference, in million NOK, between the two delivered net amounts of a line.
AMOUNT_TOLERANCE = 0.000001


def _folded(col: str | Column) -> Column:
    return F.lower(F.trim(col))


def _misspelt(col: str, name: str) -> Column:
    return (F.col(col) != F.lit(name)) & (_folded(col) == F.lit(name.lower()))


def ledger_quality_audit(ledger: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """``(check_name, year, n_lines, disbursed_mnok)`` for every check that lines of a year fail.

    ``repeated_line`` counts the copies beyond the first; the other checks count every copy.
    Repeated lines are found by a digest of all their columns (see ``repeated_rows``).
    """
    adaptation, mitigation = F.col("adaptation_marker"), F.col("mitigation_marker")
    fails = {
        "no_scope": F.col("type_of_flow").isNull() | F.col("type_of_agreement").isNull(),
        "no_marker": adaptation.isNull() | mitigation.isNull(),
        "unknown_marker": ~adaptation.isin(0, 1, 2) | ~mitigation.isin(0, 1, 2),
        "fund_spelling": _misspelt("agreement_partner", method.fund_name) | _misspelt("extending_agency", method.fund_name),
        "amounts_differ": F.abs(F.col("disbursed_mill_nok") - mnok(F.col("disbursed_nok"))) > AMOUNT_TOLERANCE,
    }
    names = F.array(*(F.when(test, F.lit(name)) for name, test in fails.items()))
    failed = ledger.select("year", "disbursed_nok", F.explode(F.array_compact(names)).alias("check_name"))
    copies = repeated_rows(ledger).select(
        "year", (F.col("disbursed_nok") * F.col("copies").cast("decimal(15,0)")).alias("amount"), F.lit("repeated_line").alias("check_name"), "copies"
    )
    single = failed.select("year", F.col("disbursed_nok").cast(copies.schema["amount"].dataType).alias("amount"), "check_name", F.lit(1).cast("long").alias("copies"))
    return single.unionByName(copies).groupBy("check_name", "year").agg(
        F.sum("copies").alias("n_lines"), mnok(F.sum("amount")).alias("disbursed_mnok")
    )


def row_digest(df: DataFrame) -> Column:
    """The SHA-256 of a whole row: the same for rows equal in all columns, nulls being equal, and for no others."""
    values = []
    for name, kind in df.dtypes:
        value = F.col(name)
        if kind == "timestamp":
            value = F.unix_micros(value)  # as text, the hour that clocks repeat in autumn would be one
        elif kind in ("double", "float"):
            value = value + F.lit(0.0)  # -0.0 equals 0.0
        text = value.cast("string")
        values.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.unhex(F.sha2(F.concat(*values), 256))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Each row that ``df`` holds more than once, with the number of ``copies`` beyond the first.

    Rows are shuffled once, as their digest and the columns that are read from the result; of a row's copies in one
    task only one is."""
    values = [F.max(c).alias(c) for c in df.columns]  # all copies have the same
    counted = df.groupBy(row_digest(df).alias("_row")).agg(*values, (F.count("*") - 1).alias("copies"))
    return counted.where("copies > 0").drop("_row")


LEDGER_KEYS = ("agreement_number", "agreement_partner")


def unmatched_key_suggestions(lists: dict[str, tuple[str, DataFrame]], ledger: DataFrame) -> DataFrame:
    """``(list, entry, suggestion, distance, n_nearest)`` for every entry of hand-kept lists that no ledger line has.

    ``lists`` maps a list's name to the ledger column its entries are meant for and a table with a column of that name.  The
    suggestion is the ledger's nearest spelling (see ``nearest_values``).
    """
    fields = F.array(*(F.struct(F.lit(c).alias("field"), F.col(c).alias("value")) for c in LEDGER_KEYS))
    keys = ledger.select(F.inline(fields)).where("value IS NOT NULL").groupBy("field", "value").agg(F.count("*").alias("n_lines"))
    keys = materialise(keys, "ledger-keys")
    entries = reduce(
        DataFrame.unionByName,
        [df.select(F.lit(name).alias("list"), F.lit(column).alias("field"), F.col(column).alias("entry")) for name, (column, df) in lists.items()],
    )
    known = keys.select("field", F.col("value").alias("entry"))
    unmatched = materialise(entries.where("entry IS NOT NULL").distinct().join(known, ["field", "entry"], "left_anti"), "unmatched-keys")
    nearest = nearest_values(unmatched, keys)
    return unmatched.join(nearest, ["field", "entry"]).select("list", "entry", "suggestion", "distance", F.coalesce("n_nearest", F.lit(0)).alias("n_nearest"))


def contributions_without_share(shares: DataFrame, lines: DataFrame, method: Methodology = DEFAULT_METHOD) -> DataFrame:
    """Core contributions from the first year on that no share matches, per partner and year,
    with the reason: the partner has shares in other years only (``year``), its name is
    spelt otherwise in the share table (``spelling``), or it isn't there (``partner``).

    Payments are summed per partner and year before any join.
    """
    paid = (
        core_contributions(lines, method)
        .where(F.col("year") >= method.first_year)
        .groupBy("agreement_partner", "year")
        .agg(F.count(F.lit(1)).alias("n_payments"), mnok(F.sum("disbursed_nok")).alias("disbursed_mnok"))
    )
    known = shares.where(F.col("share").isNotNull()).select(F.col("agreement_partner").alias("_partner"), F.col("year").alias("_year"))
    same_partner = F.col("agreement_partner").eqNullSafe(F.col("_partner"))
    unmatched = paid.join(known, same_partner & (F.col("year") == F.col("_year")), "left_anti")
    partners = known.select("_partner", F.lit(True).alias("_listed")).distinct()
    spellings = known.select(_folded("_partner").alias("_spelling")).distinct()
    return (
        unmatched.join(partners, same_partner, "left")
        .join(spellings, _folded("agreement_partner") == F.col("_spelling"), "left")
        .select(
            "agreement_partner",
            "year",
            "n_payments",
            "disbursed_mnok",
            F.when(F.col("_listed"), "year").when(F.col("_spelling").isNotNull(), "spelling").otherwise("partner").alias("reason"),
        )
    )
