"""Helpers shared by the text operators: words, byte blocks and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_BYTES = 1 << 20


def text_bytes(column: str = "text") -> Column:
    """The column's UTF-8 bytes; a null text is an empty one."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def lower_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z (and only those) in lower case."""
    return text.lower().split()


def held_out(fold_count: int, id_column: str = "doc_id") -> Column:
    """Whether a row belongs to the fold kept out of training: the CRC-32 of its id's
    text leaves no remainder.  A row without an id is trained on."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % fold_count == 0, F.lit(False))


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to every Arrow batch of ``df``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch)

    return df.mapInArrow(run, schema)


class Block:
    """Texts, or parts of very long ones, laid out in one byte array.

    ``data[starts[i]:ends[i]]`` is part ``i``, which belongs to row ``rows[i]``.  Before
    each part stand the bytes that precede it in its text, or zeros at the text's start,
    so that a window reaching back never sees another text.
    """

    def __init__(self, parts: list[bytes], rows: list[int], context: int):
        self.data = np.frombuffer(b"".join(parts), dtype=np.uint8)
        self.ends = np.cumsum([len(part) for part in parts])
        self.starts = np.concatenate(([0], self.ends[:-1])) + context
        self.rows = np.array(rows)


def byte_blocks(texts: Iterable[bytes], context: int, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut ``texts`` into blocks of about ``size`` bytes, however long one text is."""
    parts: list[bytes] = []
    rows: list[int] = []
    held = 0
    for row, text in enumerate(texts):
        for at in range(0, max(len(text), 1), size):
            part = text[max(0, at - context) : at].rjust(context, b"\0") + text[at : at + size]
            parts.append(part)
            rows.append(row)
            held += len(part)
            if held >= size:
                yield Block(parts, rows, context)
                parts, rows, held = [], [], 0
    if parts:
        yield Block(parts, rows, context)


def part_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum ``values[start:end]`` for every part; an empty part gives 0.  Each sum adds only
    its own values, so it doesn't depend on the parts around it."""
    full = ends > starts
    out = np.zeros((len(starts), *values.shape[1:]))
    if full.any():
        edges = np.stack([starts[full], ends[full]], axis=1).ravel()
        padded = np.concatenate([values, np.zeros((1, *values.shape[1:]), values.dtype)])
        out[full] = np.add.reduceat(padded, edges, axis=0, dtype=np.float64)[::2]
    return out
