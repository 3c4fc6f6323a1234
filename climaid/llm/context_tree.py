"""Score texts by a context-tree weighting model of their bytes, beside a plain word model.

A byte is eight binary decisions.  Each context of 0 to ``DEPTH`` preceding bytes has a
Krichevsky-Trofimov estimate for each decision, and weighting mixes the estimates of all
depths by how well each would have coded the training texts.  Every context of the training
texts is in the tree, so it grows with them; a decision uses the longest context in which it was taken before.

The tree is fitted in parts: all contexts that end with the same two bytes form a subtree,
and only the contexts of at most one byte are shared.  The result is one probability for each run of
``DEPTH`` + 1 bytes that the texts have.  Tasks hold those of the most frequent runs; the others are joined.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaid.llm.text import Block, byte_blocks, held_out, lower_words, part_sums, text_bytes
from climaid.sources.workspace import materialise

DEPTH = 4
# Runs of bytes whose probabilities every task holds; the others are joined.
COMMON_RUNS = 1_500_000
# Words whose counts every task holds; the others are joined.
COMMON_WORDS = 200_000
# Partial counts that a task holds before it passes them on.
HELD_COUNTS = 1_000_000
SMOOTHING = 0.1


class RunTable:
    """log10 probabilities of runs by hash.  Runs that find their slot taken go to the next, smaller table."""

    def __init__(self, codes: np.ndarray, logs: np.ndarray):
        self.tables = []
        while len(codes):
            bits = (2 * len(codes)).bit_length()
            keys, values = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.float32)
            at = self.slots(codes, bits)
            keys[at] = codes
            own = keys[at] == codes
            values[at[own]] = logs[own]
            self.tables.append((bits, keys, values))
            codes, logs = codes[~own], logs[~own]

    def slots(self, codes: np.ndarray, bits: int) -> np.ndarray:
        return (codes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - bits)).view(np.int64)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log10 probability of each code, 0 for those not held, and the places of these."""
        found, places = np.zeros(len(codes), np.float32), np.arange(len(codes))
        for bits, keys, values in self.tables:
            at = self.slots(codes, bits)
            held = keys.take(at) == codes
            found[places[held]] = values.take(at[held])
            places, codes = places[~held], codes[~held]
        return found, places


def branches(codes: np.ndarray, n: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, list[tuple]]:
    """One binary decision in whole subtrees, from the longest contexts to those of two bytes.

    Returns the numbers of the shared nodes above the subtrees, the sums that these need (zeros, ones and
    log probability), and for each depth: the node of every entry one deeper, zeros, ones and weight."""
    up = codes >> 7 - bit & 1
    keys, sums, levels = codes >> 8 - bit, [n * (1 - up), n * up], []
    for depth in range(DEPTH, 1, -1):
        keys, at = np.unique(keys & (1 << 8 * depth + bit) - 1, return_inverse=True)
        zeros, ones, *below = (np.bincount(at, s, len(keys)) for s in sums)
        total, weight = weighed(zeros, ones, *below)
        sums = [zeros, ones, total]
        levels.append((at, zeros, ones, weight))
    return (keys >> bit & 255) << 8 | 1 << bit | keys & (1 << bit) - 1, np.stack(sums, axis=1), levels


def weighed(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Natural log of the weighted probability of each node's decisions, and the weight of its own estimate."""
    own = estimate(zeros, ones)
    if below is None:
        return own, np.ones_like(own)
    total = np.logaddexp(own, below) - math.log(2)
    return total, np.exp(own - math.log(2) - total)


def deeper(mix: np.ndarray, left: np.ndarray, chance: np.ndarray, zeros: np.ndarray, ones: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    """Go one context deeper: the mixture so far, the weight left for longer contexts, and the chance of a 1
    if there is none.  A node without decisions leaves the chance as it is."""
    one = (ones + 0.5) / (zeros + ones + 1)
    return [mix + left * weight * one, left * (1 - weight), np.where(zeros + ones > 0, mix + left * one, chance)]


def shared_nodes(node: np.ndarray, sums: np.ndarray) -> list[np.ndarray]:
    """``deeper``'s result for all contexts of one byte, from the sums of their subtrees."""
    table = np.zeros((1 << 16, 3))
    np.add.at(table, node, sums)
    zeros, ones, below = table.T
    total, weight = weighed(zeros, ones, below)
    root = [x.reshape(256, 256).sum(axis=0) for x in (zeros, ones, total)]
    top = deeper(np.zeros(256), np.ones(256), np.full(256, 0.5), *root[:2], weighed(*root)[1])
    return deeper(*(np.tile(x, 256) for x in top), zeros, ones, weight)


def run_logs(codes: np.ndarray, n: np.ndarray, shared: list[np.ndarray]) -> np.ndarray:
    """log10 probability of the last byte of each run after the others; ``codes`` are whole subtrees."""
    out = np.zeros(len(codes))
    for bit in range(8):
        node, _, levels = branches(codes, n, bit)
        state = [x[node] for x in shared]
        for at, zeros, ones, weight in reversed(levels):
            state = [x[at] for x in deeper(*state, zeros, ones, weight)]
        chance = np.clip(state[2], 1e-12, 1 - 1e-12)
        out += np.log10(np.where(codes >> 7 - bit & 1, chance, 1 - chance))
    return out


def estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of any such sequence."""
    return log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series at x + 6, brought back to x."""
    shifted = x + 6
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * math.log(2 * math.pi) + 1 / (12 * shifted) - 1 / (360 * shifted**3)
    return series - np.log(x * (x + 1) * (x + 2)) - np.log((x + 3) * (x + 4) * (x + 5))


def run_codes(block: Block) -> np.ndarray:
    """The run of ``DEPTH`` + 1 bytes that ends at each byte from ``DEPTH`` on, as an integer."""
    data = block.data.astype(np.int64)
    code = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        code |= data[DEPTH - back : -back] << 8 * back
    return code


def successions(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs that end within the block's parts, and their counts."""
    inside = np.zeros(len(block.data) + 1, np.int8)
    np.add.at(inside, block.starts, 1)
    np.add.at(inside, block.ends, -1)
    return np.unique(run_codes(block)[np.cumsum(inside[DEPTH:-1], dtype=np.int8) > 0], return_counts=True)


def corpus_counts(rows: DataFrame) -> DataFrame:
    """Counts of words and of runs of bytes in ``rows`` (held_out, text): word, run, n and seen.

    n counts the training texts.  Runs of held-out texts are there too, and seen counts all."""
    schema = pa.schema([("word", pa.binary()), ("run", pa.int64()), ("n", pa.int64()), ("seen", pa.int64())])

    def batch_of(words: Counter, runs: np.ndarray) -> pa.RecordBatch:
        word = pa.array([*words.keys(), *[None] * len(runs)], pa.binary())
        run = pa.concat_arrays([pa.nulls(len(words), pa.int64()), pa.array(runs[:, 0])])
        own = pa.array(words.values(), pa.int64())
        return pa.RecordBatch.from_arrays([word, run, *(pa.concat_arrays([own, pa.array(runs[:, c])]) for c in (1, 2))], schema=schema)

    def merged(held: list[np.ndarray]) -> np.ndarray:
        if not held:
            return np.zeros((0, 3), np.int64)
        table = np.concatenate(held)
        codes, at = np.unique(table[:, 0], return_inverse=True)
        return np.stack([codes, *(np.bincount(at, table[:, c], len(codes)).astype(np.int64) for c in (1, 2))], axis=1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held = Counter(), []
        for batch in batches:
            texts = {False: [], True: []}
            for out, text in zip(batch.column("held_out").to_pylist(), batch.column("text").to_pylist()):
                texts[out].append(text)
            for text in texts[False]:
                words.update(lower_words(text))
                if len(words) > HELD_COUNTS:
                    yield batch_of(words, merged([]))
                    words.clear()
            for out, part in texts.items():
                for block in byte_blocks(part, DEPTH):
                    codes, n = successions(block)
                    held.append(np.stack([codes, n * (not out), n], axis=1))
                    if sum(map(len, held)) > 4 * HELD_COUNTS:
                        held = [merged(held)]
                        if len(held[0]) > 2 * HELD_COUNTS:
                            yield batch_of(Counter(), held[0])
                            held = []
        yield batch_of(words, merged(held))

    partial = rows.select("held_out", "text").mapInArrow(count, "word binary, run long, n long, seen long")
    return materialise(partial.groupBy("word", "run").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")), "corpus-counts")


def whole_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """run, n and seen of the batches, which are ordered by subtree, in tables that never cut one."""
    held, most = [], HELD_COUNTS
    for batch in batches:
        held.append(np.stack([batch.column(c).to_numpy() for c in ("run", "n", "seen")], axis=1))
        if sum(map(len, held)) > most:
            table = np.concatenate(held)
            ends = table[:, 0] >> 8 & 0xFFFF
            cut = np.searchsorted(ends, ends[-1])
            if cut:
                yield table[:cut]
            held, most = [table[cut:]], max(HELD_COUNTS, 2 * (len(table) - cut))
    if held:
        yield np.concatenate(held)


def fit_runs(counts: DataFrame) -> DataFrame:
    """run, seen and log10 (the log10 probability) of every run of ``counts``.  What reaches the driver
    are the sums of the contexts of one byte, at most 65,536 rows."""
    subtree = F.shiftright("run", 8).bitwiseAND(0xFFFF)
    runs = counts.where("run is not null").select("run", "n", "seen").repartition(subtree).sortWithinPartitions(subtree)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((1 << 16, 3))
        for table in whole_subtrees(batches):
            for bit in range(8):
                node, own, _ = branches(table[:, 0], table[:, 1], bit)
                np.add.at(found, node, own)
        node = np.flatnonzero(found.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(node), *map(pa.array, found[node].T.copy())], ["node", "zeros", "ones", "below"])

    parts = runs.mapInArrow(sums, "node long, zeros double, ones double, below double")
    top = parts.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toArrow()
    columns = [top.column(c).to_numpy() for c in ("node", "zeros", "ones", "below")]
    shared = counts.sparkSession.sparkContext.broadcast(shared_nodes(columns[0], np.stack(columns[1:], axis=1)))

    def logs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_subtrees(batches):
            found = run_logs(table[:, 0], table[:, 1], shared.value)
            yield pa.RecordBatch.from_arrays([pa.array(table[:, 0]), pa.array(table[:, 2]), pa.array(found)], ["run", "seen", "log10"])

    return materialise(runs.mapInArrow(logs, "run long, seen long, log10 double"), "run-probabilities")


def most_frequent(counts: DataFrame, n: str, most: int) -> DataFrame:
    """The rows of ``counts`` with the highest ``n``, at most ``most``: those above the lowest
    count that keeps within this number."""
    level = F.floor(F.log2(n) * 4)
    levels = {r[0]: r[1] for r in counts.groupBy(level.alias("level")).count().collect()}
    room, lowest = most, None
    for at in sorted(levels, reverse=True):
        room -= levels[at]
        if room < 0:
            break
        lowest = at
    return counts.where(F.lit(False) if lowest is None else level >= lowest)


def score_texts(documents: DataFrame, fold_count: int = 10) -> DataFrame:
    """Score every text of ``documents`` (doc_id, text), learning from those outside the held-out fold.

    Returns per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score,
    n_bytes and bits_per_byte.  Tokens are the lower-cased words and one end for each text;
    base_score adds the log10 of their smoothed shares among the training tokens.  score is
    the log10 probability of the text's bytes under the context tree.

    A null text is an empty one: one token, score 0, and null bits_per_byte.  Rows without an
    id are trained on; rows that repeat an id are each counted and returned.  If there is no
    training text, every byte and token is equally unknown.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out(fold_count).alias("held_out"), text_bytes().alias("text"))
    counts = corpus_counts(rows)
    runs = fit_runs(counts)
    common = most_frequent(runs, "seen", COMMON_RUNS).select("run", "log10").toArrow()
    tree = spark.sparkContext.broadcast(RunTable(common.column("run").to_numpy(), common.column("log10").to_numpy()))
    words = counts.where("word is not null").select("word", "n")
    common = most_frequent(words, "n", COMMON_WORDS).toArrow()
    held = spark.sparkContext.broadcast({w: math.log10(n + SMOOTHING) for w, n in zip(common.column("word").to_pylist(), common.column("n").to_pylist())})
    ends = rows.where(~F.col("held_out")).count()
    sums = words.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    tokens, distinct = sums[1] + ends, sums[0] + (ends > 0)
    norm = math.log10(tokens + SMOOTHING * (distinct + 1))
    end_score = math.log10(ends + SMOOTHING)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, get = TaskContext.get().partitionId() << 33, held.value.get
        for batch in batches:
            texts = batch.column("text").to_pylist()
            scores, owners, missing = np.zeros(len(texts)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for block in byte_blocks(texts, DEPTH):
                codes, starts, ends = run_codes(block), block.starts - DEPTH, block.ends - DEPTH
                logs, places = tree.value.find(codes)
                np.add.at(scores, block.rows, part_sums(logs, starts, ends))
                part = np.searchsorted(ends, places, "right")
                inside = places >= starts[part]
                owners.append(block.rows[part[inside]])
                missing.append(codes[places[inside]])
            edges = np.searchsorted(np.concatenate(owners), np.arange(len(texts) + 1))
            other_runs = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate(missing)))
            n_tokens, n_common, common, others = [], [], [], []
            for text in texts:
                found = lower_words(text)
                values = list(map(get, found))
                rest = [w for w, v in zip(found, values) if v is None] if None in values else []
                values = [v for v in values if v is not None] if rest else values
                n_tokens.append(len(found) + 1)
                n_common.append(len(values))
                common.append(sum(values))
                others.append(b" ".join(rest))
            arrays = [
                pa.array(np.arange(row, row + len(texts))), batch.column("doc_id"), batch.column("held_out"), pa.array(n_tokens, pa.int64()),
                pa.array(n_common, pa.int64()), pa.array(common, pa.float64()), pa.array(others, pa.binary()), other_runs, pa.array(scores), pa.array(map(len, texts), pa.int64()),
            ]
            row += len(texts)
            yield pa.RecordBatch.from_arrays(arrays, ["row", "doc_id", "held_out", "n_tokens", "n_common", "common", "others", "other_runs", "score", "n_bytes"])

    schema = "row long, doc_id long, held_out boolean, n_tokens long, n_common long, common double, others binary, other_runs array<long>, score double, n_bytes long"
    scored = materialise(rows.mapInArrow(score, schema), "scored-texts")
    # The words that tasks don't hold: how much more each adds than an unknown one.
    rare = scored.where(F.length("others") > 0).select("row", F.explode(F.split(F.col("others").cast("string"), " ")).alias("word"))
    more = (
        rare.join(words.select(F.col("word").cast("string").alias("word"), "n"), "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + SMOOTHING) - math.log10(SMOOTHING)).alias("rare"))
    )
    # The same for runs of bytes; every run of the texts has a probability.
    rare_runs = scored.where(F.size("other_runs") > 0).select("row", F.explode("other_runs").alias("run"))
    more_runs = rare_runs.join(runs.select("run", "log10"), "run").groupBy("row").agg(F.sum("log10").alias("rare_runs"))
    score_of_all = F.col("score") + F.coalesce("rare_runs", F.lit(0.0))
    n_rare, unknown = F.coalesce("n_rare", F.lit(0)), F.col("n_tokens") - 1 - F.col("n_common")
    return scored.drop("others", "other_runs").join(more, "row", "left").join(more_runs, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_common") + n_rare + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("common") + unknown * math.log10(SMOOTHING) + F.coalesce("rare", F.lit(0.0)) + end_score - F.col("n_tokens") * norm).alias("base_score"),
        score_of_all.alias("score"),
        "n_bytes",
        F.when(F.col("n_bytes") > 0, -score_of_all / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
