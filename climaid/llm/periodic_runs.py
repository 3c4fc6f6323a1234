"""Find stretches of words that repeat with a period, however long the period is, and collapse them.

A run is a stretch that holds its smallest period at least three times and can't be extended.
Short periods are found by comparing the words with themselves, shifted.  Longer ones come from
string synchronising sets, one for each scale 2, 4, 8 and so on: positions that hashes of the
words behind them select, so that equal surroundings select equal positions.  In a run, a selected
position comes back one period later with the same words behind it.  Such pairs propose periods,
which are then checked word by word.  Regions of much shorter periods select nothing; they are the
runs that the shifts and the smaller scales have found.

Many texts are searched together, as one array of word numbers.  A number of its own after each
text keeps runs from leaving it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaid.llm.text import map_batches, text_bytes

# Periods up to this one are found by shifts; scale s finds those from 3 s to 6 s - 1, the first scale being 2.
SHORT_PERIOD = 5
BLOCK_WORDS = 1 << 16
SPREAD, FACTOR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
NEVER = np.uint64(2**64 - 1)
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * FACTOR
    return values ^ values >> np.uint64(29)


def shifted(values: np.ndarray, by: int, fill: np.uint64 = NEVER) -> np.ndarray:
    """``values[i + by]`` for every i, and ``fill`` beyond the end."""
    return np.concatenate((values[by:], np.full(min(by, len(values)), fill)))


def runs_of(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, end and smallest period of every run of ``words``, ordered; ``lengths`` are those of the texts in
    it, each with the separator behind it."""
    runs = np.concatenate([stretches(words, period) for period in range(1, SHORT_PERIOD + 1)])
    places, scale = np.arange(len(words)), 2
    names = mixed(words.astype(np.uint64) * SPREAD)
    names = mixed(names * SPREAD + shifted(names, 1))  # of the next ``scale`` words
    while True:
        long = lengths > 9 * scale  # others have no room for three periods of this scale
        if not long.any():
            break
        keep = np.repeat(long, lengths)
        places, names, lengths = places[keep], names[keep], lengths[long]
        longer = mixed(names * SPREAD + shifted(names, scale))
        short = runs[(3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale) & np.isin(runs[:, 0], places)]
        at, periods = proposals(names, longer, scale, np.searchsorted(places, short[:, 0]), short[:, 1] - short[:, 0])
        runs = np.concatenate((runs, checked(words, places[at], periods)))
        names, scale = longer, 2 * scale
    # Of the periods of one stretch the smallest counts; the others are its multiples.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def stretches(words: np.ndarray, period: int) -> np.ndarray:
    """start, end and period of the longest stretches that have a short period at least three times."""
    same = np.zeros(max(len(words) - period, 0) + 2, np.int8)
    same[1:-1] = words[period:] == words[: max(len(words) - period, 0)]
    change = np.diff(same)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + period
    found = np.stack([starts, ends, np.full(len(starts), period)], axis=1)
    return found[ends - starts >= 3 * period]


def synchronising_set(names: np.ndarray, scale: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions i whose smallest name among i to i + scale is the first or the last of these.

    ``starts`` and ``sizes`` give the stretches with periods of up to a third of the scale: words behind them
    that are still inside have no say, since their names would come back all the time."""
    edges = np.zeros(len(names) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + sizes - scale + 1, -1)
    values = np.where(np.cumsum(edges[:-1]) > 0, NEVER, names)
    least, span = values, 1
    while 2 * span <= scale + 1:
        least, span = np.minimum(least, shifted(least, span)), 2 * span
    least = np.minimum(least, shifted(least, scale + 1 - span))
    return np.flatnonzero((least != NEVER) & ((least == values) | (least == shifted(values, scale))))


def proposals(
    names: np.ndarray, longer: np.ndarray, scale: int, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Positions, and periods of 3 to 6 scales that the words there may have three times."""
    chosen = synchronising_set(names, scale, starts, sizes)
    first, step, found = np.arange(len(chosen)), 0, []
    while len(first):
        step += 1
        first = first[first + step < len(chosen)]
        gap = chosen[first + step] - chosen[first]
        first, gap = first[gap < 6 * scale], gap[gap < 6 * scale]
        equal = (gap >= 3 * scale) & (longer[chosen[first]] == longer[chosen[first + step]])
        found.append(np.stack([chosen[first[equal]], gap[equal]]))
    at, period = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    # Count the blocks of ``scale`` words before and behind that repeat too, as far as three periods need them.
    blocks = np.zeros(len(at), np.int64)
    for direction in (1, -1):
        alive, block = np.arange(len(at)), at + scale if direction > 0 else at.copy()
        for _ in range(12):
            block = block + direction * scale
            inside = (block >= 0) & (block + period[alive] < len(names))
            alive, block = alive[inside], block[inside]
            equal = names[block] == names[block + period[alive]]
            alive, block = alive[equal], block[equal]
            blocks[alive] += 1
    enough = (blocks + 4) * scale >= 2 * period  # the words equal to those a period later, at most
    return at[enough], period[enough]


def checked(words: np.ndarray, at: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """start, end and period of the stretches around ``at`` that really have the period proposed there three times."""
    found = []
    for period in np.unique(periods).tolist():
        places, i = np.sort(at[periods == period]), 0
        while i < len(places):
            start, end = extended(words, int(places[i]), period)
            if end - start >= 3 * period:
                found.append((start, end, period))
            i = max(i + 1, int(np.searchsorted(places, end - period)))
    return np.array(found, np.int64).reshape(-1, 3)


def extended(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """The longest stretch around ``at`` in which words ``period`` apart are equal."""
    end, size = at, 64
    while True:
        later = words[end + period : end + period + size]
        differ = np.flatnonzero(words[end : end + len(later)] != later)
        end += int(differ[0]) if len(differ) else len(later)
        if len(differ) or not len(later):
            break
        size *= 2
    start, size = at, 64
    while start:
        begin = max(0, start - size)
        differ = np.flatnonzero(words[begin:start] != words[begin + period : start + period])
        start = begin + int(differ[-1]) + 1 if len(differ) else begin
        if len(differ):
            break
        size *= 2
    return start, end + period


def periodic_runs(texts: list[list[bytes]]) -> Iterator[np.ndarray]:
    """For each text, given as its words: start, length and period of its runs, by start and period."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    lengths = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(lengths)
    joined = np.empty(ends[-1], np.int64)
    for number, (words, end) in enumerate(zip(texts, ends.tolist())):
        joined[end - len(words) - 1 : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        joined[end - 1] = -1 - number
    runs = runs_of(joined, lengths)
    bounds = np.searchsorted(runs[:, 0], ends)
    runs[:, 1] -= runs[:, 0]
    for low, high, begin in zip([0, *bounds], bounds, ends - lengths):
        yield runs[low:high] - [begin, 0, 0]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words, with one blank between them, without those that stand in a run after its first period."""
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def find_runs(documents: DataFrame, min_words: int = 24) -> DataFrame:
    """doc_id, runs (start, length and period, counted in words) and collapsed, the text with one period left of each
    run, for every row of ``documents`` (doc_id, text).

    Words stand between ASCII white space and count as equal only if they are the same.  Runs
    have ``min_words`` words at least and are ordered by start and period; they may overlap.  A null text is an
    empty one, without runs.  Rows that repeat an id each give a row.
    """

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, texts, first, held = batch.column("doc_id"), [], 0, 0
        for at, text in enumerate(batch.column("text"), 1):
            texts.append(text.as_py().split())
            held += len(texts[-1])
            if held >= BLOCK_WORDS or at == len(ids):
                found = [runs[runs[:, 1] >= min_words] for runs in periodic_runs(texts)]
                offsets = np.cumsum([0, *map(len, found)])
                values = [pa.array(column) for column in np.concatenate(found).T]
                runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(values, fields=list(RUN)))
                kept = pa.array(map(collapsed, texts, found), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([ids.slice(first, at - first), runs, kept], ["doc_id", "runs", "collapsed"])
                texts, first, held = [], at, 0

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return map_batches(rows, search, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def describe_runs(documents: DataFrame, min_words: int = 24) -> DataFrame:
    """For every row of ``documents``: the number of its runs, the one that holds its period most often (of several,
    the first, then the one with the shortest period), and digests of all runs and of the collapsed text."""
    strongest = F.array_max(
        F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (
        find_runs(documents, min_words)
        .withColumn("best", strongest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("best.start")).alias("start"),
            F.col("best.length").alias("length"),
            (-F.col("best.period")).alias("period"),
            F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
            F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
            F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
        )
    )
