"""Sums that can be taken in stages.

The statistics use two null rules: most sums are *strict* (one missing amount makes
the group's sum missing) while totals rows *skip* missing values.  Spark's ``sum``
skips nulls, so a strict sum needs the number of nulls as well.  Keeping, for each
measure, the null-skipping sum together with its null count makes both rules
associative: a table of partial sums can be summed again, by coarser keys, with the
same result as summing the lines themselves.  That is what lets one aggregated scan
of the ledger feed every published table.

A frame in partial form has, for each measure, its sum (null when every value was
null), and, for each *base amount*, the count of nulls (``{base}__nulls``), plus
``n_lines``.  Measures derived from one amount are null exactly when that amount is,
so they share its null count: a measure's base is the first part of its name
(``net_climate_nok`` -> ``net``).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINES = "n_lines"
_NULLS = "__nulls"


def base_of(measure: str) -> str:
    return measure.split("_", 1)[0]


def nulls_of(measure: str) -> str:
    """Null-count column of a measure's base amount."""
    return f"{base_of(measure)}{_NULLS}"


def to_partials(df: DataFrame, bases: dict[str, str]) -> DataFrame:
    """Single lines in partial form: ``bases`` maps each base name to the amount
    column whose nulls it counts; measures keep their values; one line each."""
    cols = {f"{b}{_NULLS}": F.col(c).isNull().cast("long") for b, c in bases.items()}
    cols[LINES] = F.lit(1).cast("long")
    return df.withColumns(cols)


def sum_partials(df: DataFrame, keys: Sequence[str | Column], measures: Iterable[str]) -> DataFrame:
    """Group a partial-form frame by ``keys`` and add up every partial.

    Partial aggregation runs map-side, so a hot key (a partner with a third of all
    lines, say) is combined before the shuffle and never lands whole on one task.
    """
    measures = list(measures)
    aggs = [F.sum(m).alias(m) for m in measures]
    for nulls in dict.fromkeys(nulls_of(m) for m in measures):
        aggs.append(F.sum(nulls).alias(nulls))
    aggs.append(F.sum(LINES).alias(LINES))
    return df.groupBy(*keys).agg(*aggs)


def sum_levels(df: DataFrame, levels: dict[str, Sequence[str]], measures: Iterable[str], level_col: str = "level") -> DataFrame:
    """Add up a partial-form frame on several levels at once.

    ``levels`` maps each level's name to its keys; every key column is in the result, null on
    levels without it, and ``level_col`` tells such a null from one in the data.  Lines are added up
    once, by all keys, and the coarser levels from those sums, so that more levels cost no
    further pass over the lines.
    """
    measures, keys = list(measures), list(dict.fromkeys(k for own in levels.values() for k in own))
    finest = sum_partials(df, keys, measures)
    partials = [c for c in finest.columns if c not in keys]
    summed = finest.groupingSets([[F.col(k) for k in own] for own in levels.values()], *keys).agg(
        F.grouping_id().alias("_left_out"), *(F.sum(c).alias(c) for c in partials)
    )
    name = F.create_map(*(F.lit(x) for own_name, own in levels.items() for x in (_left_out(keys, own), own_name)))
    return summed.select(name[F.col("_left_out")].alias(level_col), *keys, *partials)


def _left_out(keys: Sequence[str], own: Sequence[str]) -> int:
    """``grouping_id`` of a level: a bit for each key that it leaves out, the first key's highest."""
    return sum(1 << i for i, key in enumerate(reversed(keys)) if key not in own)


def strict_sum(measure: str) -> Column:
    """Value of a strict sum: null as soon as one summed value was null."""
    return F.when(F.col(nulls_of(measure)) == 0, F.col(measure))


def skipping_sum(measure: str) -> Column:
    """Value of a null-skipping sum: null only when every value was null."""
    return F.col(measure)


def mnok(amount_nok: Column) -> Column:
    """An exact NOK amount (decimal) as million NOK in double precision.

    Sums stay decimal until here, so the result does not depend on how rows were
    partitioned or ordered; the one rounding step is the final conversion.
    """
    return amount_nok.cast("double") / F.lit(1e6)
