"""Connected components of a graph stored as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaid.sources.workspace import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that links lead to, for each node of ``links``
    (a, b: long, in either order).  A link from a node to itself, or with a null, is left out.

    Alternates two steps until neither changes a link: every node hangs its larger neighbours
    on its smallest neighbour, then its smaller ones.  The number of links never grows and the
    number of rounds is about the logarithm of the longest path.  Each round is stored in the shared folder.
    """
    current = materialise(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("l"))
        current = materialise(small.select("l.a", F.col("l.m").alias("b")).where("a <> b").distinct(), "links")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
