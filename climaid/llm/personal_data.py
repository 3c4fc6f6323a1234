"""Find and mask personal data: e-mail addresses, IP addresses, card and phone numbers.

Patterns with checks give the base spans.  A semi-Markov conditional random field adds what they
miss, such as a phone number that runs into a card number: it scores whole candidate spans by
their features and picks boundaries and kinds jointly.  It is trained on spans that the patterns
find in a bounded sample of the texts.

Positions count characters (code points), and ends are exclusive.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaid.llm.text import map_batches

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match takes whole runs of digits, so none is tried from within a run: long runs would take forever.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Digits and at signs with little between them; nothing else can be a candidate.
TRACES = re.compile(r"[0-9@](?:[^\n0-9@]{0,12}[0-9@])*")
AROUND = 64
TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|\s+|.", re.S)
# Longest candidate in tokens.
SPAN_TOKENS = 14
WEIGHTS = 1 << 14
# Stretches that the field is trained on, about so many at most.
TRAINING_STRETCHES = 600
EPOCHS = 6

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def valid(kind: str, text: str) -> bool:
    if kind == "ip":
        parts = [part.lstrip("0") or "0" for part in text.split(".")]
        return all(len(part) <= 3 and int(part) <= 255 for part in parts)
    digits = digits_of(text)
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, an at sign and a domain with a dot."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def base_spans(text: str) -> tuple[list[Span], bool]:
    """Spans that the patterns find, by start and kind, and whether any match failed its check."""
    found, failed = [("email", *span) for span in emails(text)], False
    for kind, pattern in (("ip", IP), ("card", CARD), ("phone", PHONE)):
        for match in pattern.finditer(text):
            if valid(kind, match[0]):
                found.append((kind, *match.span()))
            else:
                failed |= len(match[0]) > 11
    return sorted(found, key=order), failed


def order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


def stretches(text: str) -> Iterator[tuple[int, int]]:
    """Parts of a text that can hold personal data: its traces and the characters up to the next blank."""
    for traces in TRACES.finditer(text):
        start, end = traces.span()
        first, last = max(0, start - AROUND), min(len(text), end + AROUND)
        while start > first and not text[start - 1].isspace() and text[start - 1] not in "0123456789@":
            start -= 1
        while end < last and not text[end].isspace() and text[end] not in "0123456789@":
            end += 1
        yield start, end


def candidates(text: str, start: int, end: int) -> tuple[int, list[tuple[int, int, Span, list[int]]]]:
    """How many tokens a stretch has, and the spans that could be personal data: first token,
    token after the last, span, and the numbers of its features."""
    edges = [start] + [m.end() for m in TOKEN.finditer(text, start, end)]
    found = []
    for i in range(len(edges) - 1):
        head = text[edges[i]]
        if head.isspace() or not (head in "+(" or head.isalnum()):
            continue
        for j in range(i + 1, min(i + SPAN_TOKENS, len(edges) - 1) + 1):
            tail = text[edges[j] - 1]
            if not tail.isalnum():
                continue
            span = text[edges[i] : edges[j]]
            count = len(digits_of(span))
            if "@" in span:
                kinds = ("email",) if " " not in span else ()
            elif not ("0" <= tail <= "9" and (head in "+(" or "0" <= head <= "9")) or re.search(r"[^0-9 ().+-]", span):
                kinds = ()
            else:
                kinds = ("ip",) * (span.count(".") == 3) + ("card",) * (12 <= count <= 19) + ("phone",) * (9 <= count <= 15)
            for kind in kinds:
                found.append((i, j, (kind, edges[i], edges[j]), features(kind, span, count, text[edges[i] - 1 : edges[i]], text[edges[j] : edges[j] + 1])))
    return len(edges) - 1, found


def side(neighbour: str) -> str:
    return "end" if not neighbour else "space" if neighbour.isspace() else "word" if neighbour.isalnum() else neighbour


def features(kind: str, span: str, count: int, before: str, after: str) -> list[int]:
    """Features of a whole span, hashed together with its kind."""
    groups = re.findall("[0-9]+", span)
    names = ["kind", f"before {side(before)}", f"after {side(after)}", f"digits {count}", f"marks {''.join(sorted(set(re.sub('[0-9A-Za-z]', '', span))))}"]
    if kind == "email":
        names += [f"whole {bool(DOMAIN.fullmatch(span.rpartition('@')[2]))} {span.count('@')}"]
    elif kind == "ip":
        names += [f"octets {len(groups) == 4 and all(len(g) <= 3 and int(g) <= 255 for g in groups)}"]
    elif kind == "card":
        names += [f"luhn {luhn(digits_of(span))}", f"groups {len(set(map(len, groups)))} {len(groups[0])}"]
    else:
        names += [f"plus {span.rfind('+')}", f"brackets {span.count('(') == span.count(')')}", f"groups {' '.join(str(len(g)) for g in groups[-3:])}"]
    return [zlib.crc32(f"{kind} {name}".encode()) % WEIGHTS for name in names]


def log_add(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high if low == -math.inf else high + math.log1p(math.exp(low - high))


class SpanField:
    """Weights of a semi-Markov conditional random field; a token outside all spans scores 0."""

    def __init__(self) -> None:
        self.weights = np.zeros(WEIGHTS)

    def train(self, examples: list[tuple[int, list, set[Span]]], seed: int = 5) -> SpanField:
        """Ascend the likelihood of the true spans of ``examples`` (tokens, candidates, spans)."""
        random = np.random.default_rng(seed)
        for epoch in range(EPOCHS):
            rate = 0.5 / (1 + epoch)
            for at in random.permutation(len(examples)):
                size, spans, true = examples[at]
                scores = [float(self.weights[f].sum()) for *_, f in spans]
                left, right = [0.0] + [-math.inf] * size, [-math.inf] * size + [0.0]
                ending, starting = [[] for _ in range(size + 1)], [[] for _ in range(size + 1)]
                for k, (i, j, *_) in enumerate(spans):
                    ending[j].append((i, scores[k]))
                    starting[i].append((j, scores[k]))
                for j in range(1, size + 1):
                    left[j] = left[j - 1]
                    for i, score in ending[j]:
                        left[j] = log_add(left[j], left[i] + score)
                for i in range(size - 1, -1, -1):
                    right[i] = right[i + 1]
                    for j, score in starting[i]:
                        right[i] = log_add(right[i], right[j] + score)
                for (i, j, span, numbers), score in zip(spans, scores):
                    expected = math.exp(min(0.0, left[i] + score + right[j] - left[size]))
                    self.weights[numbers] += rate * ((span in true) - expected)
        return self

    def best(self, size: int, spans: list) -> list[Span]:
        """The best-scored set of spans that don't overlap."""
        ending = [[] for _ in range(size + 1)]
        for i, j, span, numbers in spans:
            if (score := float(self.weights[numbers].sum())) > 0:
                ending[j].append((i, span, score))
        total, chosen = [0.0] * (size + 1), [None] * (size + 1)
        for j in range(1, size + 1):
            total[j] = total[j - 1]
            for i, span, score in ending[j]:
                if total[i] + score > total[j]:
                    total[j], chosen[j] = total[i] + score, (i, span)
        found, j = [], size
        while j:
            if chosen[j]:
                j, span = chosen[j]
                found.append(span)
            else:
                j -= 1
        return found

    def spans(self, text: str) -> tuple[list[Span], list[Span]]:
        """Base spans of ``text``, and all spans: those of the field join where no base span is."""
        base, _ = base_spans(text)
        added = []
        for stretch in stretches(text):
            for span in self.best(*candidates(text, *stretch)):
                if all(span[2] <= b[1] or b[2] <= span[1] for b in base):
                    added.append(span)
        return base, sorted(base + added, key=order)


def fit(texts: DataFrame) -> SpanField:
    """Train on stretches of ``texts`` (text) that hold digits or at signs.  Hashes pick the texts and
    the stretches; those where a pattern's match failed its check are left out."""
    some = texts.select("text").where(F.col("text").rlike("[0-9@]"))
    total = some.count()
    keep = min(1.0, 2 * TRAINING_STRETCHES / max(total, 1))
    picked = some.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(keep * (1 << 20)) + 1)

    def cut(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = []
        for text in batch.column("text").to_pylist():
            found += sorted({text[a:b] for a, b in stretches(text)}, key=lambda s: zlib.crc32(s.encode()))[:2]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["text"])

    rows = sorted(r[0] for r in map_batches(picked, cut, "text string").distinct().orderBy(F.xxhash64("text"), "text").limit(TRAINING_STRETCHES).collect())
    training = []
    for text in rows:
        base, failed = base_spans(text)
        if not failed:
            training.append((*candidates(text, 0, len(text)), set(base)))
    return SpanField().train(training)


def written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, base_spans and spans (``kind:start:end``, comma-joined, by start and kind) and the number of base spans of each
    kind (n_email, n_ip, n_card, n_phone) for every row of ``documents`` (doc_id, text).

    A null text is an empty one, without spans.  Rows that repeat an id, or have none, are all returned.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    field = documents.sparkSession.sparkContext.broadcast(fit(rows))
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_spans", "spans"]

    def search(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = [field.value.spans(text) for text in batch.column("text").to_pylist()]
        counts = [pa.array([sum(s[0] == kind for s in base) for base, _ in found], pa.int64()) for kind in KINDS]
        spans = [pa.array([written(pair[k]) for pair in found], pa.string()) for k in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, *spans], names)

    return map_batches(rows, search, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_spans string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind; overlapping spans become one mask."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind, as in ``[EMAIL]``; n_chars, if there is such
    a column, follows the new text.  All rows and columns are kept, and a null text stays null."""
    field = documents.sparkSession.sparkContext.broadcast(fit(documents.where("text is not null")))

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        return pa.array([t if t is None else masked(t, field.value.spans(t)[1]) for t in texts.to_pylist()], pa.string())

    found = documents.withColumn("text", mask("text"))
    if "n_chars" in documents.columns:
        size: Column = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        found = found.withColumn("n_chars", size.cast(documents.schema["n_chars"].dataType))
    return found
