"""Quality of texts by supervised subword embeddings.

A text is the average of learned vectors of its words, word pairs and runs of characters, all
hashed into one table; a softmax over that average gives the probability of each label.  The
vectors are trained by stochastic gradient descent on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaid.llm.text import Block, byte_blocks, held_out, map_batches, part_sums, text_bytes

BUCKET_BITS = 18
DIMENSIONS = 8
RUNS = (3, 5)
# Labelled texts that the vectors are trained on, about so many at most.
TRAINING_TEXTS = 6_000
EPOCHS = 4
RATE = 0.5
FACTOR, INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)


def buckets(block: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashed features of a block, kind by kind: the features in order, and each part's first and end."""
    data = block.data.astype(np.uint64)
    for length in RUNS:
        code = np.zeros(max(len(data) - length + 1, 0), np.uint64)
        for i in range(length):
            code = code << np.uint64(8) | data[i : len(data) - length + 1 + i]
        ends = np.maximum(block.ends - length + 1, block.starts)
        yield spread(code, length), block.starts, ends
    # A word's hash is its difference in a running sum, brought back to the word's own place.
    space = block.data <= 32
    begins, stops = np.flatnonzero(~space & np.append(True, space[:-1])), np.flatnonzero(~space & np.append(space[1:], True)) + 1
    power = powers(FACTOR, len(data) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * power[:-1], dtype=np.uint64)])
    words = (sums[stops] - sums[begins]) * powers(INVERSE, len(data) + 1)[begins]
    first, end = np.searchsorted(begins, block.starts), np.searchsorted(begins, block.ends)
    yield spread(words, 1), first, end
    pairs = words[:-1] * np.uint64(31) + words[1:] if len(words) else words
    yield spread(pairs, 2), np.minimum(first, len(pairs)), np.clip(end - 1, np.minimum(first, len(pairs)), len(pairs))


def powers(base: int, count: int) -> np.ndarray:
    if len(POWERS.get(base, ())) < count:
        POWERS[base] = np.cumprod(np.array([1] + [base] * count, np.uint64), dtype=np.uint64)
    return POWERS[base][:count]


POWERS: dict[int, np.ndarray] = {}


def spread(code: np.ndarray, kind: int) -> np.ndarray:
    mixed = (code ^ code >> np.uint64(29)) * np.uint64(FACTOR + 2 * kind)
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


class SubwordModel:
    """Trained weights, folded into what each feature adds to the log-odds of label 1."""

    def __init__(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, seed: int = 3):
        """``texts`` are feature buckets and their shares of the text."""
        random = np.random.default_rng(seed)
        vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
        output = np.zeros((DIMENSIONS, 2), np.float32)
        share = np.bincount(labels, minlength=2) / max(len(labels), 1)
        bias = np.log(np.clip(share, 1e-3, None)).astype(np.float32)
        steps, total = 0, max(EPOCHS * len(texts), 1)
        for _ in range(EPOCHS):
            for i in random.permutation(len(texts)):
                rate = np.float32(RATE * (1 - steps / total))
                steps += 1
                features, weight = texts[i]
                if not len(features):
                    continue
                hidden = weight @ vectors[features]
                scores = hidden @ output + bias
                slope = np.exp(scores - scores.max())
                slope /= slope.sum()
                slope[labels[i]] -= 1
                back = output @ slope
                output -= rate * np.outer(hidden, slope)
                bias -= rate * 0.1 * slope
                # Each feature appears once, so plain indexing adds every part.
                vectors[features] -= (rate * len(features) ** 0.5) * np.outer(weight, back)
        self.added = vectors @ (output[:, 1] - output[:, 0])
        self.bias = float(bias[1] - bias[0])

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text."""
        sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
        for block in byte_blocks(texts, 1):
            for features, first, end in buckets(block):
                np.add.at(sums, block.rows, part_sums(self.added[features], first, end))
                np.add.at(counts, block.rows, end - first)
        return 1 / (1 + np.exp(-np.clip(sums / np.maximum(counts, 1) + self.bias, -30, 30)))


def training_features(texts: DataFrame) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """Distinct features with their shares, and the label, of every row of ``texts`` (text, label)."""

    def gather(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            counts = np.zeros(1 << BUCKET_BITS, np.int32)
            for block in byte_blocks([text], 1):
                for features, first, end in buckets(block):
                    np.add.at(counts, features[int(first[0]) : int(end[0])], 1)
            found = np.flatnonzero(counts)
            row = [found.astype(np.int32).tobytes(), (counts[found] / max(counts.sum(), 1)).astype(np.float32).tobytes(), label]
            yield pa.RecordBatch.from_arrays([pa.array([row[0]], pa.binary()), pa.array([row[1]], pa.binary()), pa.array([label], pa.int64())], ["features", "weight", "label"])

    found = map_batches(texts, gather, "features binary, weight binary, label long").toArrow().sort_by([("features", "ascending"), ("label", "ascending")])
    pairs = zip(found.column("features").to_pylist(), found.column("weight").to_pylist())
    return [(np.frombuffer(f, np.int32), np.frombuffer(w, np.float32)) for f, w in pairs], found.column("label").to_numpy()


def score_quality(documents: DataFrame, labels: DataFrame, fold_count: int = 5, threshold: float = 0.3) -> DataFrame:
    """doc_id, held_out, score (probability of label 1) and predicted (1 from ``threshold`` on) for
    every row of ``documents`` (doc_id, text).

    Learns from ``labels`` (doc_id, label) outside the held-out fold, a hash of the ids picking
    about ``TRAINING_TEXTS`` of them if there are more.  Only the text decides a score.  A null or empty text
    gets the share of label 1 as its score, as does every text if nothing is labelled.  Null
    labels are left out; rows that repeat an id are all scored.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(fold_count).alias("held_out"), text_bytes().alias("text"))
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("long").alias("label")).where("label in (0, 1) and doc_id is not null").where(~held_out(fold_count))
    keep = min(1.0, TRAINING_TEXTS / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(keep * (1 << 20)) + 1)
    sample = rows.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
    model = documents.sparkSession.sparkContext.broadcast(SubwordModel(*training_features(sample)))

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = model.value.score(batch.column("text").to_pylist())
        arrays = [batch.column("doc_id"), batch.column("held_out"), pa.array(found), pa.array((found >= threshold).astype(np.int32))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "held_out", "score", "predicted"])

    return map_batches(rows, score, "doc_id long, held_out boolean, score double, predicted int")
