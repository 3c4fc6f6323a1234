"""Label-by-year tables.

A published table has one row per label and one column per year.  Internally it is
kept long - ``(label, year, value)`` - with one row per label that has any source row
and per year present in any part, null where a label has no value for that year.

The grid is built without a cross join: the parts are pivoted by year over the
table's fixed label list (the pivot gets its values, so no extra job looks for them),
totals are added across the row in label order, and the result is unpivoted back.
Labels without any source row in any year are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def label_rank(label_col: str, labels: Sequence[str]) -> Column:
    expr = None
    for i, label in enumerate(labels):
        expr = (F.when(F.col(label_col) == label, F.lit(i)) if expr is None
                else expr.when(F.col(label_col) == label, F.lit(i)))
    return expr


def sort_bounded(df: DataFrame, *cols) -> DataFrame:
    """Sort a result whose size is bounded by years x labels in one task.

    A global ``orderBy`` would first run a sampling job to find range boundaries;
    for a table of a few dozen yearly rows one sorted partition is cheaper.  Not for
    results that grow with the ledger.
    """
    return df.coalesce(1).sortWithinPartitions(*cols)


def label_year_table(
    parts: DataFrame,
    label_col: str,
    value_col: str,
    labels: Sequence[str],
    total_label: str | None = None,
) -> DataFrame:
    """Long ``(label_col, year, value_col)`` table over the label x year grid.

    ``parts`` holds at most one row per (label, year) with the labels in ``labels``.
    ``total_label`` adds a row whose value per year is the sum of the label values,
    skipping nulls, 0 when all are null; the sum runs in label order, so it does not
    depend on partitioning.  Rows come sorted by label order, then year.
    """
    labels = list(labels)
    n = len(labels)
    wide = (
        parts.withColumn("_label_idx", label_rank(label_col, labels))
        .groupBy("year")
        .pivot("_label_idx", list(range(n)))
        .agg(F.first(value_col).alias("v"), F.count(F.lit(1)).alias("n"))
    )
    # One row per year: the whole table is bounded by the calendar, so a window over
    # all of it (to see whether a label has a source row in any year) is small.
    all_years = Window.partitionBy()
    wide = wide.select(
        "year",
        *[F.col(f"`{i}_v`").cast("double").alias(f"_v{i}") for i in range(n)],
        *[(F.sum(F.coalesce(F.col(f"`{i}_n`"), F.lit(0))).over(all_years) > 0).alias(f"_p{i}") for i in range(n)],
    )
    cells = [
        F.struct(F.lit(i).alias("_label_idx"), F.col(f"_v{i}").alias(value_col), F.col(f"_p{i}").alias("_present"))
        for i in range(n)
    ]
    if total_label:
        total = reduce(lambda a, b: a + b, [F.coalesce(F.col(f"_v{i}"), F.lit(0.0)) for i in range(n)])
        cells.append(F.struct(F.lit(n).alias("_label_idx"), total.alias(value_col), F.lit(True).alias("_present")))
    names = F.array(*[F.lit(x) for x in labels + ([total_label] if total_label else [])])
    long = (
        wide.select("year", F.explode(F.array(*cells)).alias("_cell"))
        .where(F.col("_cell._present"))
        .select(
            F.element_at(names, F.col("_cell._label_idx") + 1).alias(label_col),
            F.col("year").cast("int").alias("year"),
            F.col(f"_cell.{value_col}").alias(value_col),
            F.col("_cell._label_idx").alias("_label_idx"),
        )
    )
    return sort_bounded(long, "_label_idx", "year").drop("_label_idx")


def strict_union_sum(*parts: DataFrame, value_col: str = "mnok", skip_nulls: bool = False) -> DataFrame:
    """Stack yearly ``(year, value)`` parts and add them per year.

    A year found in one part only takes that part's value.  With ``skip_nulls`` False
    a null in any part makes the year's sum null; with True nulls are skipped and the
    sum is null only if every value is null.
    """
    stacked = reduce(lambda a, b: a.unionByName(b), [p.select("year", value_col) for p in parts])
    if skip_nulls:
        value = F.sum(value_col)
    else:
        value = F.when(F.count(value_col) == F.count(F.lit(1)), F.sum(value_col))
    return stacked.groupBy("year").agg(value.alias(value_col))


def wide_by_year(
    long: DataFrame, label_col: str, value_col: str, years: Sequence[int], labels: Sequence[str]
) -> DataFrame:
    """One row per label (in ``labels`` order) and one column per year, ascending.

    ``years`` are given so the pivot does not run a job to find them.
    """
    years = sorted(years)
    wide = long.groupBy(label_col).pivot("year", years).agg(F.first(value_col))
    wide = sort_bounded(wide, label_rank(label_col, list(labels)))
    return wide.select(label_col, *[F.col(f"`{y}`").alias(str(y)) for y in years])
