"""Operators over yearly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pooled_two_period_ratio(
    numerator: str, denominator: str, order: str = "year", partition: Sequence[str] = ()
) -> Column:
    """``(n[i-1] + n[i]) / (d[i-1] + d[i])`` over rows in ``order``; 0 on the first row.

    The previous *row* is used even across a gap in years, and a null term or a zero
    denominator gives null.  Apply it to a yearly aggregate: the window then holds one
    row per year (and per ``partition`` key), never raw lines.
    """
    w = Window.partitionBy(*partition).orderBy(order)
    pooled = F.try_divide(
        F.lag(numerator).over(w) + F.col(numerator),
        F.lag(denominator).over(w) + F.col(denominator),
    )
    return F.when(F.row_number().over(w) == 1, F.lit(0.0)).otherwise(pooled)


def latest_rows(df: DataFrame, keys: Sequence[str] = (), year: str = "year") -> DataFrame:
    """Rows of the latest year (ties kept), per ``keys`` when given.

    Implemented as a semi join with the per-key maximum, an aggregate that combines
    map-side, so no group is gathered whole.
    """
    renamed = {k: f"_latest_key_{i}" for i, k in enumerate(keys)}
    latest = df.groupBy(*keys).agg(F.max(year).alias("_latest_year"))
    latest = latest.select(*[F.col(k).alias(a) for k, a in renamed.items()], "_latest_year")
    cond = F.col(year) == F.col("_latest_year")
    for k, a in renamed.items():
        cond = cond & F.col(k).eqNullSafe(F.col(a))
    return df.join(latest, cond, "left_semi")
