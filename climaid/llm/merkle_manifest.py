"""A Merkle manifest of a document table: one digest for the whole table, and for every document the
digests that prove it belongs there.

Each source has a tree over its documents in the order of their ids.  Every three neighbours are hashed into
a node of the next level, until one is left; the sources' last nodes form a tree of their own, whose root
stands for the table.  To check one document, its leaf is hashed with its siblings, level by level.

A tree can be of any size, so it is cut into superblocks of 6,561 neighbouring nodes.  A first pass reduces each
superblock to the one node that stands for it, and those nodes are treated the same way.  In the second
pass a superblock's leaves meet the siblings that lie outside it in one task, which finishes all proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaid.sources.workspace import materialise

ARITY = 3
# Levels of a tree that one superblock spans.
LEVELS = 8
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(columns: dict[str, Column]) -> Column:
    """SHA-256 over the values: each ``-`` if null, else the number of its UTF-8 bytes, ``:`` and the value."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, columns.values())).cast("binary"), 256)


def node_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def in_order(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """``rows``, stored, with their place from 0 in the order of the columns ``order`` (``place``).

    Tasks sort ranges and number their own rows; the rows of the tasks before are added afterwards."""
    numbered = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id())
    stored = materialise(numbered, name)
    task = F.shiftright("_row", 33)
    before = Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task
    tasks = stored.groupBy(task.alias("_task")).agg(F.count("*").alias("_n"))
    offsets = tasks.select("_task", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_row") - F.shiftleft("_task", 33)
    return stored.withColumn("_task", task).join(F.broadcast(offsets), "_task").withColumn("place", place).drop("_task", "_row", "_before")


def levels_of(digests: list[str], size: int, levels: int) -> Iterator[list[str]]:
    """The levels of a superblock above ``digests``, in a tree that has ``size`` nodes on their level."""
    for _ in range(levels):
        if size == 1:
            return
        digests = [node_digest(digests[i : i + ARITY]) for i in range(0, len(digests), ARITY)]
        size = -(-size // ARITY)
        yield digests


def siblings(digests: list[str], size: int, levels: int) -> list[str]:
    """For each node of a superblock, its siblings on every level: those before it, ``|`` and those behind it,
    each level closed by a blank."""
    found, span = [""] * len(digests), 1
    for above in levels_of(digests, size, levels):
        for i in range(len(found)):
            at = i // span
            first = at - at % ARITY
            found[i] += "".join(digests[first:at]) + "|" + "".join(digests[at + 1 : first + ARITY]) + " "
        digests, span = above, span * ARITY
    return found


def folded(digest: str, path: str) -> str:
    """The root that ``digest`` leads to with the siblings of ``path``."""
    for level in path.split():
        before, _, behind = level.partition("|")
        digest = node_digest([before, digest, behind])
    return digest


def superblocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with the superblock they belong to (``block``, counted in their tree) and the task that handles it.

    Small trees share a task, so each gets fewer than two superblocks' nodes."""
    block = F.floor(F.col("at") / ARITY**levels)
    return nodes.withColumn("block", block).withColumn("task", F.floor(F.col("first") / ARITY**levels) + block)


def reduced(nodes: DataFrame, levels: int) -> DataFrame:
    """One node for each superblock of ``nodes`` (tree, first, size, at, digest), as nodes of the tree above."""

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for (tree, block), own in rows.groupby(["tree", "block"]):
            size, top = int(own["size"].iloc[0]), own.sort_values("at")["digest"].tolist()
            for top in levels_of(top, size, levels):
                pass
            found.append((tree, own["first"].iloc[0], -(-size // ARITY**levels), block, top[0]))
        return pd.DataFrame(found, columns=["tree", "first", "size", "at", "digest"])

    schema = "tree long, first long, size long, at long, digest string"
    return superblocks(nodes.select("tree", "first", "size", "at", "digest"), levels).groupBy("task").applyInPandas(reduce, schema)


def paths(nodes: DataFrame, largest: int, levels: int) -> DataFrame:
    """tree, at, path and top of every node: its siblings up to the top of its tree, and that top.

    ``largest`` is the number of nodes of the largest tree."""
    above = materialise(reduced(nodes, levels), "tree-nodes")
    if largest <= ARITY**levels:
        outer = above.select("tree", "at", F.lit("").alias("path"), F.col("digest").alias("top"))
    else:
        outer = paths(above, -(-largest // ARITY**levels), levels)
    inner = ["tree", "first", "size", "at", "digest"]

    def finish(rows: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        return joined(rows, outside, levels)[["tree", "at", "path", "top"]]

    return exchange(nodes.select(*inner), outer, above, levels).applyInPandas(finish, "tree long, at long, path string, top string")


def exchange(nodes: DataFrame, outer: DataFrame, above: DataFrame, levels: int):
    """Superblocks of ``nodes`` cogrouped with the rows of ``outer`` (tree, at, ...) for the nodes that stand for them."""
    places = above.select("tree", "at", (F.floor(F.col("first") / ARITY**levels) + F.col("at")).alias("task"))
    needed = outer.join(places, ["tree", "at"]).withColumnRenamed("at", "block")
    return superblocks(nodes, levels).groupBy("task").cogroup(needed.groupBy("task"))


def joined(rows: pd.DataFrame, outside: pd.DataFrame, levels: int) -> pd.DataFrame:
    """``rows`` of some superblocks with all their siblings and what ``outside`` says about their superblock."""
    rows = rows.sort_values(["tree", "at"], ignore_index=True).merge(outside.drop(columns="task"), on=["tree", "block"])
    inside = []
    for _, own in rows.groupby(["tree", "block"], sort=False):
        inside += siblings(own["digest"].tolist(), int(own["size"].iloc[0]), levels)
    rows["path"] = pd.Series(inside, dtype=object) + rows["path"]
    return rows


def manifest(documents: DataFrame, received: str | None = None, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``documents`` (doc_id, source, lang, n_chars, text), one row per row: doc_id, leaf, subroot (of its
    source), root, proof_sha256 (over all siblings, from the leaf's to the root's), folded_root and verified.

    ``received`` names a column with the text that a copy of the table holds for the row.  folded_root is the
    root that this copy's leaf leads to, and verified says whether it is the table's.  Without the column the
    table is checked against itself.  Superblocks span ``levels`` levels; that changes no result.

    Nulls are values of their own in every column; a null source is a source of its own and comes first, as
    does a null id within its source.  Rows that repeat an id follow one another by leaf.  An empty table gives no row.
    """
    columns = {name: F.col(name) for name in LEAF_COLUMNS}
    hashed = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        leaf_digest(columns).alias("digest"),
        leaf_digest(columns | {"text": F.col(received or "text")}).alias("received"),
    )
    # Stored first, since sorting ranges reads its input twice.
    leaves = in_order(materialise(hashed, "leaf-digests"), "ordered-leaves", "source", "doc_id", "digest", "received")
    sources = leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("size"))
    sources = in_order(sources, "ordered-sources", "first").withColumnRenamed("place", "tree")
    count, largest = sources.agg(F.count("*"), F.max("size")).first()
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    nodes = leaves.join(sources.withColumnRenamed("source", "_source"), same_source).select(
        F.col("doc_id").cast("string").alias("doc_id"),  # pandas would round large ids next to a null
        "tree", "first", "size", (F.col("place") - F.col("first")).alias("at"), "digest", "received",
    )

    above = materialise(reduced(nodes, levels), "source-nodes")
    if (largest or 0) <= ARITY**levels:
        outer = above.select("tree", "at", F.lit("").alias("path"), F.col("digest").alias("subroot"))
    else:
        outer = paths(above, -(-largest // ARITY**levels), levels).withColumnRenamed("top", "subroot")
    outer = materialise(outer, "source-paths")
    whole_table = {"tree": F.lit(0), "first": F.lit(0), "size": F.lit(count), "at": F.col("tree")}
    tops = outer.where("at = 0").select(*(value.cast("long").alias(name) for name, value in whole_table.items()), F.col("subroot").alias("digest"))
    table = paths(tops, count or 0, levels).select(F.col("at").alias("tree"), F.col("path").alias("_path"), F.col("top").alias("root"))
    whole = outer.join(table, "tree").select("tree", "at", F.concat("path", "_path").alias("path"), "subroot", "root")

    def finish(rows: pd.DataFrame, outside: pd.DataFrame) -> pd.DataFrame:
        rows = joined(rows, outside, levels)
        rows["proof_sha256"] = [node_digest([path.replace("|", "").replace(" ", "")]) for path in rows["path"]]
        rows["folded_root"] = [folded(leaf, path) for leaf, path in zip(rows["received"], rows["path"])]
        rows["verified"] = rows["folded_root"] == rows["root"]
        return rows.rename(columns={"digest": "leaf"})[["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]]

    schema = "doc_id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return exchange(nodes, whole, above, levels).applyInPandas(finish, schema).withColumn("doc_id", F.col("doc_id").cast("long"))
