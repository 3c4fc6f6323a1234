"""The nearest spelling in a large set of values, by edit distance, without comparing all pairs.

Two texts that differ by at most k edits share a piece: if one is cut into k + 1 pieces, an edit spoils one
at most, and the piece left over stands in the other text, moved by no more than k characters.  So texts are joined on
pieces, and only those that share one are compared.  Small distances are tried first, and only entries without a
value so near go on.  The few that are far from every value are compared with all of them, in blocks.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaid.sources.workspace import materialise

ENTRY, VALUE = ["field", "entry"], ["field", "value"]


def _cut(length: Column, number: Column, pieces: int) -> Column:
    """Where piece ``number`` of a text of some length begins, counted from 0."""
    return F.floor(length * number / pieces).cast("int")


def _sharing_a_piece(entries: DataFrame, values: DataFrame, distance: int) -> DataFrame:
    """Pairs of entries and values with a common piece: all pairs within ``distance`` edits and some others."""
    pieces, length = distance + 1, F.col("length")
    begin, end = _cut(length, F.col("piece"), pieces), _cut(length, F.col("piece") + 1, pieces)
    cut = values.withColumn("length", F.length("value")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("piece")
    ).withColumn("text", F.substring("value", begin + 1, end - begin))
    own = F.length("entry")
    placed = (
        entries.select("*", F.explode(F.sequence(F.greatest(own - distance, F.lit(0)), own + distance)).alias("length"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("piece"))
        .select("*", F.explode(F.sequence(F.lit(-distance), F.lit(distance))).alias("moved"))
        .where((begin + F.col("moved") >= 0) & (end + F.col("moved") <= own))
        .select(*ENTRY, "length", "piece", F.substring("entry", begin + F.col("moved") + 1, end - begin).alias("text"))
        .distinct()
    )
    return cut.join(placed, ["field", "length", "piece", "text"])


def _nearest(pairs: DataFrame) -> DataFrame:
    """For each entry its smallest distance, how many values are that near, and the most frequent of them."""
    by_distance = pairs.groupBy(*ENTRY, "distance").agg(
        F.count("*").alias("n_nearest"), F.min(F.struct((-F.col("n_lines")).alias("rank"), "value")).alias("best")
    )
    nearest = by_distance.groupBy(*ENTRY).agg(F.min(F.struct("distance", "n_nearest", "best")).alias("nearest"))
    return nearest.select(*ENTRY, F.col("nearest.best.value").alias("suggestion"), "nearest.distance", "nearest.n_nearest")


def nearest_values(
    entries: DataFrame, values: DataFrame, distances: Sequence[int] = (1, 2, 4), block_rows: int = 500
) -> DataFrame:
    """field, entry, suggestion, distance and n_nearest for every row of ``entries`` (field, entry).

    ``values`` (field, value, n_lines) holds each value once; entries are compared with those of their field.  The
    suggestion is the nearest value; of several, the one with the most lines, then the first in code-point order.  An entry whose
    field has no values gets none.  ``entries`` is a list kept by hand; ``values`` may be of any size.
    """
    left, found = materialise(entries.select(*ENTRY).distinct(), "entries"), []
    for distance in distances:
        if left.isEmpty():
            break
        edits = F.levenshtein("entry", "value", distance).alias("distance")
        pairs = _sharing_a_piece(left, values, distance).select(*ENTRY, "value", "n_lines", edits).where("distance >= 0").distinct()
        found.append(materialise(_nearest(pairs), "nearest-values"))
        left = materialise(left.join(found[-1], ENTRY, "left_anti"), "entries")
    for block in batched(left.toLocalIterator(), block_rows):
        rows = F.array(*(F.struct(F.lit(r["field"]).alias("field"), F.lit(r["entry"]).alias("entry")) for r in block))
        pairs = values.select("value", "n_lines", F.explode(F.filter(rows, lambda r: r["field"] == F.col("field"))).alias("row"))
        found.append(materialise(_nearest(pairs.select("row.*", "value", "n_lines", F.levenshtein("row.entry", "value").alias("distance"))), "nearest-values"))
    if not found:
        return _nearest(values.select("field", F.col("value").alias("entry"), "value", "n_lines", F.lit(0).alias("distance"))).limit(0)
    return entries.select(*ENTRY).distinct().join(reduce(DataFrame.unionByName, found), ENTRY, "left")
