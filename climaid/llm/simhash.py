"""Near-duplicate texts by SimHash fingerprints, joined exactly through vantage-point trees.

Two fingerprints are linked if at most ``max_distance`` of their 64 bits differ.  Over all 64
bits unrelated fingerprints lie so evenly around any vantage point that a tree could prune
little.  So the bits are cut into segments, few enough that linked fingerprints differ by at
most one bit in at least one of them, and each segment has its own tree: inner nodes part the
fingerprints by their Hamming distance from a vantage point, and those within reach of the
border go to both sides.  The leaves are shards; every linked pair meets in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from climaid.llm.components import connected_components
from climaid.llm.text import lower_words, map_batches, text_bytes
from climaid.sources.workspace import materialise

SEED = 42
# Fingerprints looked at to place vantage points, and those that a shard should hold.
TREE_SAMPLE = 32_768
SHARD_SIZE = 8_192
# Sets up to this size are compared directly.
DIRECT_SIZE = 384
BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def fingerprint(words: list[bytes], shingle_words: int) -> int:
    """A bit is set if it is set in over half of the shingles' hashes; repeats count.  Fewer
    words than a shingle has make one shingle; no words give 0."""
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxh64_intdigest(b" ".join(words), SEED)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    counts, total = np.zeros(64, np.int64), len(words) - shingle_words + 1
    hashes = np.fromiter((xxh64_intdigest(s, SEED) for s in shingles), "<u8", total)
    for at in range(0, total, 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(BITS[2 * counts > total].sum())


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and signed 64-bit fingerprint of every text of ``documents`` (doc_id, text)."""

    def digest(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [fingerprint(lower_words(text), shingle_words) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
        )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return map_batches(rows, digest, "doc_id long, fingerprint long")


class VantageTree:
    """A vantage-point tree over one segment of the fingerprints' bits.

    ``nodes`` holds (vantage value, radius, inside, outside) rows; a child below 0 is a leaf.
    """

    def __init__(self, segment: int, low_bit: int, bits: int, reach: int, values: np.ndarray, leaf_size: float):
        self.segment, self.reach = segment, reach
        self.low_bit, self.mask = np.uint64(low_bit), np.uint64((1 << bits) - 1)
        self.nodes: list[tuple[int, int, int, int]] = []
        self.leaves = 0
        self.root = self.grow(self.cut(values), leaf_size)

    def cut(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints >> self.low_bit & self.mask

    def grow(self, values: np.ndarray, leaf_size: float) -> int:
        split = vantage(values, self.reach) if len(values) > leaf_size else None
        if split is None:
            self.leaves += 1
            return -self.leaves
        point, radius, distance = split
        at = len(self.nodes)
        self.nodes.append(None)
        inside = self.grow(values[distance <= radius + self.reach], leaf_size)
        outside = self.grow(values[distance > radius], leaf_size)
        self.nodes[at] = (int(point), int(radius), inside, outside)
        return at

    def shards(self, fingerprints: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
        """Which rows of ``fingerprints`` belong to which leaf; border rows belong to several."""
        values = self.cut(fingerprints)
        waiting = [(self.root, np.arange(len(values)))]
        while waiting:
            at, rows = waiting.pop()
            if not len(rows):
                continue
            if at < 0:
                yield rows, -at
                continue
            point, radius, inside, outside = self.nodes[at]
            distance = np.bitwise_count(values[rows] ^ np.uint64(point))
            waiting += [(inside, rows[distance <= radius + self.reach]), (outside, rows[distance > radius])]


def vantage(values: np.ndarray, reach: int) -> tuple[np.uint64, int, np.ndarray] | None:
    """A vantage point and radius that leave both sides clearly smaller than the whole, or
    None.  A pair within ``reach`` never lies across the border: by the triangle inequality
    its outer value is at most radius + reach away, and such values also count as inside."""
    best = None
    for point in values[:: max(1, len(values) // 5)][:5]:
        distance = np.bitwise_count(values ^ point)
        counts = np.bincount(distance, minlength=66)
        below = np.cumsum(counts)
        larger = np.maximum(below[np.minimum(np.arange(len(below)) + reach, len(below) - 1)], len(values) - below)
        radius = int(np.argmin(larger))
        if best is None or larger[radius] < best[0]:
            best = (larger[radius], point, radius, distance)
    return best[1:] if best[0] <= 0.9 * len(values) else None


def segment_trees(sample: np.ndarray, total: int, max_distance: int) -> list[VantageTree]:
    """A tree for each of the segments: with max_distance // 2 + 1 of them, linked fingerprints
    differ by at most one bit in some segment."""
    count = max_distance // 2 + 1
    edges = np.linspace(0, 64, count + 1).astype(int)
    leaf = max(16.0, SHARD_SIZE * len(sample) / max(total, 1))
    reach = max_distance // count
    return [VantageTree(i, int(a), int(b - a), reach, sample, leaf) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def links(prints: np.ndarray, values: np.ndarray, reach: int, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is linked within a shard: a vantage-point tree is followed down to
    small sets, ``values`` being the segment's bits of ``prints``."""
    found, waiting = [], [np.arange(len(prints))]
    while waiting:
        rows = waiting.pop()
        split = vantage(values[rows], reach) if len(rows) > DIRECT_SIZE else None
        if split is None:
            found += near(prints[rows], max_distance)
            continue
        _, radius, distance = split
        waiting += [rows[distance <= radius + reach], rows[distance > radius]]
    return found


def near(prints: np.ndarray, max_distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Link each member of a linked group to the group's first member.  A group of n costs n
    scans, so it never becomes n * n links."""
    step = max(1, (1 << 20) // max(len(prints), 1))
    linked = np.concatenate(
        [(np.bitwise_count(prints[i : i + step, None] ^ prints) <= max_distance).sum(axis=1) > 1 for i in range(0, len(prints), step)]
        or [np.zeros(0, bool)]
    )
    left, found = np.sort(prints[linked]), []
    while len(left):
        first, left = left[0], left[1:]
        waiting = [first]
        while waiting and len(left):
            close = np.bitwise_count(left ^ waiting.pop()) <= max_distance
            if close.any():
                members = left[close]
                left = left[~close]
                waiting.extend(members)
                found.append((members, np.full(len(members), first)))
    return found


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that links
    lead to, for every row of ``documents`` (doc_id, text).

    A null text is an empty one; texts without words have fingerprint zero and are linked like
    any other.  Rows that repeat an id are all returned.  A row without an id is returned with
    its fingerprint's component, which is null if no linked row has an id.
    """
    spark = documents.sparkSession
    marked = materialise(fingerprints(documents, shingle_words), "fingerprints")
    distinct = materialise(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    total = distinct.count()
    share = min(1.0, TREE_SAMPLE / max(total, 1))
    picked = distinct.where(F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    sample = np.sort(np.array([r[0] for r in picked.select("fingerprint").collect()], np.int64)).view(np.uint64)
    trees = spark.sparkContext.broadcast(segment_trees(sample, total, max_distance))

    def route(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        for tree in trees.value:
            for rows, leaf in tree.shards(prints):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), tree.segment << 32 | leaf)), pa.array(prints[rows].view(np.int64))], ["shard", "fingerprint"]
                )

    def compare(table: pa.Table) -> pa.Table:
        prints = table.column("fingerprint").to_numpy().view(np.uint64)
        tree = trees.value[table.column("shard")[0].as_py() >> 32] if len(prints) else None
        pairs = links(prints, tree.cut(prints), tree.reach, max_distance) if tree else []
        a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.zeros(0, np.uint64) for i in (0, 1))
        both = np.unique(np.stack([a, b], axis=1), axis=0) if len(a) else np.zeros((0, 2), np.uint64)
        return pa.table({"a": both[:, 0].copy().view(np.int64), "b": both[:, 1].copy().view(np.int64)})

    shards = map_batches(distinct.select("fingerprint"), route, "shard long, fingerprint long")
    edges = shards.groupBy("shard").applyInArrow(compare, "a long, b long")
    groups = connected_components(edges)  # node, component: linked fingerprints only
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = materialise(grouped.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return marked.join(found, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_first(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that with the smallest doc_id.

    All columns are kept.  Rows that repeat an id are copies, of which one stays; rows without
    an id can't be told apart and stay.
    """
    found = near_duplicates(documents, shingle_words, max_distance)
    counted = found.groupBy("doc_id").agg(F.count("*").alias("n"), F.min("component_id").alias("component_id"))
    extra = materialise(counted.where("component_id < doc_id or n > 1"), "near-duplicate-ids")
    later = extra.where("component_id < doc_id").select("doc_id")
    repeated = extra.where("component_id = doc_id").select("doc_id")
    kept = documents.join(later, "doc_id", "left_anti").select(documents.columns)
    if repeated.isEmpty():
        return kept
    single = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(documents.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(documents.columns).unionByName(single)
