"""Drop lines that many documents share, such as menus, notices and licences.

Two Bloom filters are built over the lines of all documents: one of lines seen once and one of
lines seen twice.  A line that isn't in the second stands in one document only and is never
shuffled.  The others are suspected repeats; they are counted exactly, by a digest of 128 bits,
after each task has added up its own.

The filters are cut into segments, so a task builds a part of them from the bit positions that
all tasks found there.  They have a largest size; with more lines than they can tell apart, more
lines are suspected and counted, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaid.llm.text import text_bytes
from climaid.sources.workspace import materialise

# Bits of a filter for each line, and the most bits it gets (128 MB).
BITS_PER_LINE = 16
MOST_BITS = 1 << 30
SEGMENT_BITS = 1 << 20
# Positions or suspects that a task holds before it passes them on.
HELD = 1 << 20
# Repeated lines that every task may hold; more of them are joined to the documents instead.
HELD_REPEATS = 1_000_000


def line_digests(text: bytes) -> list[bytes | None]:
    """A digest for every line of ``text``, of the line in lower case (A-Z) without outer white space;
    None for a blank line."""
    return [xxhash.xxh3_128_digest(key) if (key := line.strip()) else None for line in text.lower().split(b"\n")]


def distinct_digests(text: bytes) -> set[bytes]:
    found = set(line_digests(text))
    found.discard(None)
    return found


def positions(digests: Iterable[bytes], bits: int) -> np.ndarray:
    """The two bits of each digest in a filter of ``bits`` bits, one row per digest."""
    halves = np.frombuffer(b"".join(digests), "<u8").reshape(-1, 2)
    return (halves & np.uint64(bits - 1)).astype(np.int64)


def seen_twice(documents: DataFrame) -> np.ndarray:
    """The bits of the filter of lines that more than one document has."""
    rows = documents.select(text_bytes().alias("text"))
    lines = F.octet_length("text") - F.octet_length(F.expr("replace(cast(text as string), '\n', '')")) + 1
    count = rows.agg(F.sum(lines)).first()[0] or 0
    bits = min(MOST_BITS, max(SEGMENT_BITS, 1 << (BITS_PER_LINE * count).bit_length()))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                held.append(positions(distinct_digests(text), bits).ravel())
                size += len(held[-1])
                if size >= HELD:
                    yield by_segment(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield by_segment(np.concatenate(held))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = None
        for batch in batches:
            for number, offsets in zip(batch.column("segment").to_pylist(), batch.column("offsets").to_pylist()):
                if number != segment:
                    if segment is not None:
                        yield filled(segment, twice)
                    segment, once, twice = number, np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
                found = np.frombuffer(offsets, "<u4")
                repeated = found[1:][found[1:] == found[:-1]]
                twice[repeated] = True
                twice[found[once[found]]] = True
                once[found] = True
        if segment is not None:
            yield filled(segment, twice)

    parts = rows.mapInArrow(locate, "segment int, offsets binary").repartition("segment").sortWithinPartitions("segment")
    stored = materialise(parts.mapInArrow(merge, "segment int, bits binary"), "lines-seen-twice")
    twice = np.zeros(bits // 8, np.uint8)
    for row in stored.toLocalIterator():
        at = row["segment"] * SEGMENT_BITS // 8
        twice[at : at + SEGMENT_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return twice


def by_segment(found: np.ndarray) -> pa.RecordBatch:
    """Bit positions grouped by segment, each at most twice."""
    found = np.sort(found)
    found = found[np.concatenate((np.ones(min(2, len(found)), bool), found[2:] != found[:-2]))]
    segments, starts = np.unique(found // SEGMENT_BITS, return_index=True)
    offsets = [part.astype("<u4").tobytes() for part in np.split(found % SEGMENT_BITS, starts[1:])] if len(found) else []
    return pa.RecordBatch.from_arrays([pa.array(segments, pa.int32()), pa.array(offsets, pa.binary())], ["segment", "offsets"])


def filled(segment: int, twice: np.ndarray) -> pa.RecordBatch:
    bits = np.packbits(twice, bitorder="little").tobytes()
    return pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([bits], pa.binary())], ["segment", "bits"])


def repeated_lines(documents: DataFrame, min_documents: int = 2) -> DataFrame:
    """digest, n_documents and first_id (the smallest doc_id) of every line that at least ``min_documents``
    documents (two or more) have.  Every row is a document of its own, also if it repeats another."""
    twice = documents.sparkSession.sparkContext.broadcast(seen_twice(documents))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, found = twice.value, {}
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                digests = list(distinct_digests(text))
                at = positions(digests, len(bits) * 8)
                both = (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=1)
                for i in np.flatnonzero(both).tolist():
                    n, first = found.get(digests[i], (0, None))
                    found[digests[i]] = (n + 1, doc_id if first is None or doc_id is not None and doc_id < first else first)
                if len(found) >= HELD:
                    yield counted(found)
                    found = {}
        yield counted(found)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    counts = rows.mapInArrow(suspects, "digest binary, n long, first_id long")
    lines = counts.groupBy("digest").agg(F.sum("n").alias("n_documents"), F.min("first_id").alias("first_id"))
    return lines.where(F.col("n_documents") >= max(min_documents, 2))


def counted(found: dict[bytes, tuple[int, int | None]]) -> pa.RecordBatch:
    columns = [pa.array(found.keys(), pa.binary()), pa.array([n for n, _ in found.values()], pa.int64()), pa.array([f for _, f in found.values()], pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["digest", "n", "first_id"])


def without_repeated_lines(
    documents: DataFrame, min_documents: int = 10, keep_first: bool = False, held_repeats: int = HELD_REPEATS
) -> DataFrame:
    """doc_id, text, n_lines and n_dropped for every row of ``documents`` (doc_id, text): its text without the
    lines that at least ``min_documents`` documents have.

    Lines are equal if they differ only in the case of A-Z and in white space at their ends.
    Blank lines always stay.  With ``keep_first``, a repeated line stays where it first stands in the
    document with the smallest id that has it; rows without an id never keep one.  A null text is an empty one, which has
    one line.  Rows that repeat an id are documents of their own.
    """
    repeats = materialise(repeated_lines(documents, min_documents), "repeated-lines")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    schema = "doc_id long, text string, n_lines long, n_dropped long"
    if repeats.count() <= held_repeats:
        first = {bytes(r["digest"]): r["first_id"] for r in repeats.toLocalIterator()}
        shared = documents.sparkSession.sparkContext.broadcast(first)

        def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield kept(batch, [shared.value] * len(batch), keep_first)

        return rows.mapInArrow(drop, schema)

    # Texts are told apart by their own digest: rows with equal texts have the same repeated lines.
    named = rows.withColumn("text_digest", F.sha2("text", 256))

    def lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [distinct_digests(text) for text in batch.column("text").to_pylist()]
            names = batch.column("text_digest").take(pa.array(np.repeat(np.arange(len(digests)), [len(d) for d in digests])))
            yield pa.RecordBatch.from_arrays([names, pa.array([d for own in digests for d in own], pa.binary())], ["text_digest", "digest"])

    def drop_own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield kept(batch, [{r["digest"]: r["first_id"] for r in own or ()} for own in batch.column("repeats").to_pylist()], keep_first)

    lines = named.select("text_digest", "text").mapInArrow(lines_of, "text_digest string, digest binary").distinct()
    own = lines.join(repeats, "digest").groupBy("text_digest").agg(F.collect_list(F.struct("digest", "first_id")).alias("repeats"))
    return named.join(own, "text_digest", "left").select("doc_id", "text", "repeats").mapInArrow(drop_own, schema)


def kept(batch: pa.RecordBatch, repeats: list[dict[bytes, int | None]], keep_first: bool) -> pa.RecordBatch:
    """The texts of a batch without the lines in ``repeats``, which gives for each row the id that keeps a line."""
    texts, before, dropped = [], [], []
    ids = batch.column("doc_id").to_pylist()
    for doc_id, text, first in zip(ids, batch.column("text").to_pylist(), repeats):
        lines, own, seen = text.split(b"\n"), [], set()
        for line, digest in zip(lines, line_digests(text)):
            if digest in first:
                if not keep_first or doc_id is None or first[digest] != doc_id or digest in seen:
                    continue
                seen.add(digest)
            own.append(line)
        texts.append(b"\n".join(own))
        before.append(len(lines))
        dropped.append(len(lines) - len(own))
    columns = [pa.array(ids, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])
