"""Language, tree scores and quality against the same formulas written out for a few short texts.  All texts are made up."""

import functools
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from climaid.llm import context_tree, language, quality


def letter_runs(text: str) -> list[bytes]:
    """Runs of three bytes that hold letters and blanks only; two zero bytes stand before the text."""
    data = b"\0\0" + text.encode().lower()
    return [data[i : i + 3] for i in range(len(data) - 2) if all(97 <= b <= 122 or b >= 128 or b <= 32 for b in data[i : i + 3])]


def shares(counts: list[float], prior: list[float]) -> list[float]:
    return [(n + language.PRIOR_TEXTS * p) / (sum(counts) + language.PRIOR_TEXTS) for n, p in zip(counts, prior)]


def test_languages_equal_a_direct_calculation(spark):
    rows = [
        (1, "the house and the water", "en", "http://a.org/1"), (2, "that water and this house", "en-GB", "http://a.org/2"), (3, "das haus und der see", "de", "http://b.de/1"),
        (4, "der see und das wasser 12", None, "http://b.de/2"), (5, "the sea", "de", "http://c.org/"), (6, "Привет мир", "x-1", None), (7, None, "en", "http://b.de/3"), (8, "", None, None),
    ]
    known = {"en": [rows[0], rows[1], rows[6]], "de": [rows[2], rows[4]]}
    names = [*sorted(known), "und"]
    learnt = {name: Counter(run for r in texts for run in letter_runs(r[1] or "")) for name, texts in known.items()}
    buckets = 1 + (1 << language.BUCKET_BITS)

    def log_of(name: str, run: bytes) -> float:
        return language.UNKNOWN_RUN if name == "und" else math.log((learnt[name][run] + 0.05) / (learnt[name].total() + 0.05 * buckets))

    logs = {r[0]: [language.RUN_WEIGHT * sum(log_of(name, run) for run in letter_runs(r[1] or "")) for name in names] for r in rows}
    host = {r[0]: (r[3] or "").removeprefix("http://").split("/")[0] for r in rows}
    tally: dict[str, list[float]] = defaultdict(lambda: [0.0] * 3)
    for i, found in logs.items():
        if letter_runs(rows[i - 1][1] or ""):
            for group in ("all", "." + host[i].rpartition(".")[2], host[i] + "/"):
                tally[group][found.index(max(found))] += 1
    overall = shares(tally["all"], [1 / 3] * 3)
    found = {r.doc_id: r for r in language.identify(spark.createDataFrame(rows, "doc_id long, text string, declared string, address string")).collect()}
    for i, _, declared, _ in rows:
        prior = shares(tally[host[i] + "/"], shares(tally["." + host[i].rpartition(".")[2]], overall)) if host[i] + "/" in tally else overall
        joint = [a + math.log(b) for a, b in zip(logs[i], prior)]
        if declared in ("en", "en-GB", "de"):
            joint = [x + math.log(0.9 if name == declared[:2] else 0.1 / 2) for x, name in zip(joint, names)]
        best = max(range(3), key=joint.__getitem__)
        assert found[i].language == names[best]
        assert found[i].confidence == pytest.approx(1 / sum(math.exp(x - joint[best]) for x in joint), abs=1e-4)


def decisions(text: bytes):
    """The bits of a text: the four bytes before, the byte's bits so far (after a leading 1), and the bit."""
    data = b"\0" * 4 + text
    for i in range(4, len(data)):
        for bit in range(8):
            yield data[i - 4 : i], 1 << bit | data[i] >> 8 - bit, data[i] >> 7 - bit & 1


def test_tree_scores_equal_the_recursive_definition(spark):
    rows = [(i, t) for i, t in enumerate(["abracadabra", "abra", "a bar", "", None, "barbar é", "cadabra cadabra", "zebra 0", "abra", "bazaar", "braca", "abba"] * 2)]
    counts: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
    longer = defaultdict(set)
    for doc_id, text in rows:
        if zlib.crc32(str(doc_id).encode()) % 10:
            for before, bits, one in decisions((text or "").encode()):
                for depth in range(5):
                    counts[before[4 - depth :], bits][one] += 1
                    if depth:
                        longer[before[5 - depth :], bits].add(before[4 - depth :])

    def estimate(zeros: int, ones: int) -> float:
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def weighted(context: bytes, bits: int) -> float:
        own = estimate(*counts[context, bits])
        return own if len(context) == 4 else float(np.logaddexp(own, sum(weighted(c, bits) for c in longer[context, bits]))) - math.log(2)

    def chance(before: bytes, bits: int, depth: int = 0) -> float:
        """The probability of a 1, mixed over this context and the longer ones that the training texts have."""
        context = before[4 - depth :]
        zeros, ones = counts.get((context, bits), (0, 0))
        own = (ones + 0.5) / (zeros + ones + 1)
        if depth == 4 or (before[3 - depth :], bits) not in counts:
            return own
        weight = math.exp(estimate(zeros, ones) - math.log(2) - weighted(context, bits))
        return weight * own + (1 - weight) * chance(before, bits, depth + 1)

    def score(text: bytes) -> float:
        return sum(math.log10(p if one else 1 - p) for before, bits, one in decisions(text) for p in [chance(before, bits)])

    found = {r.doc_id: r for r in context_tree.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {r.held_out for r in found.values()} == {True, False}
    for doc_id, text in rows:
        assert found[doc_id].score == pytest.approx(score((text or "").encode()), abs=1e-3)


def features(text: bytes) -> list[int]:
    """Every feature of a text, one by one: runs of 3 and 5 bytes, words and pairs of words."""
    wrap = (1 << 64) - 1

    def bucket(code: int, kind: int) -> int:
        return ((code ^ code >> 29) * (quality.FACTOR + 2 * kind) & wrap) >> 64 - quality.BUCKET_BITS

    found = [bucket(int.from_bytes(text[i : i + n]), n) for n in quality.RUNS for i in range(len(text) - n + 1)]
    words = [sum((b + 1) * pow(quality.FACTOR, i, 1 << 64) for i, b in enumerate(w)) & wrap for w in re.findall(rb"[^\x00-\x20]+", text)]
    return found + [bucket(w, 1) for w in words] + [bucket(a * 31 + b & wrap, 2) for a, b in zip(words, words[1:])]


def test_quality_scores_equal_an_average_over_single_features():
    texts = [t.encode() for t in ("a river runs", "", "one", "x", "  stone\tcloud\n", "é 日本 ### a", "river " * 40, "\x01 odd \x00")]
    labels = np.array([1, 0, 1, 0, 1, 0, 1, 0])
    pairs = [np.unique(np.array(features(t), np.int64), return_counts=True) for t in texts]
    model = quality.SubwordModel([(f, (n / max(n.sum(), 1)).astype(np.float32)) for f, n in pairs], labels)
    direct = [1 / (1 + math.exp(-(sum(float(model.added[f]) for f in features(t)) / max(len(features(t)), 1) + model.bias))) for t in texts]
    assert model.score(texts) == pytest.approx(direct, abs=1e-5)
    assert len({round(x, 3) for x in direct}) > 4  # training told them apart
