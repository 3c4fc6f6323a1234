"""Language of texts, by weighing several kinds of evidence.

For each language the text's likelihood (runs of three bytes) is multiplied with how often a
declared markup language is right, and with a prior for the host.  A host's prior is smoothed
towards that of its address suffix, and the suffix's towards that of all texts, so a host with few texts
follows its suffix.  One more candidate, ``und``, stands for text in none of the languages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaid.llm.text import BLOCK_BYTES, Block, byte_blocks, map_batches, part_sums, text_bytes
from climaid.sources.workspace import materialise

UNKNOWN = "und"
BUCKET_BITS = 16
# Texts that each language's likelihoods are learnt from, about so many at most; a language with fewer has all of its texts used.
TRAINING_TEXTS = 8_000
# Neighbouring runs of bytes repeat each other's evidence.
RUN_WEIGHT = 1 / 3
# Natural log of the chance of a run of bytes in a text of no known language.
UNKNOWN_RUN = -11.0
DECLARED_RIGHT = 0.9
# Texts that a suffix counts for in a host's prior, and all texts in a suffix's.
PRIOR_TEXTS = 10.0


def language_code(tag: Column) -> Column:
    """The primary language of a tag such as ``en-GB``; null if it has none."""
    return F.nullif(F.lower(F.regexp_extract(tag.cast("string"), "^\\s*([A-Za-z]{2,3})(?:$|[^A-Za-z])", 1)), F.lit(""))


def host_of(address: Column) -> Column:
    """Host of an address, or the address itself if it is only a name; empty if null."""
    return F.coalesce(F.lower(F.regexp_extract(address.cast("string"), "^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#:]*)", 1)), F.lit(""))


def page_evidence(pages: DataFrame) -> DataFrame:
    """doc_id, text, declared and address of web pages (page_id, url, html)."""
    bare = F.regexp_replace("html", "(?is)<(script|style)\\b.*?</\\1>|<!--.*?-->|<[^>]*>", " ")
    return pages.select(
        F.col("page_id").alias("doc_id"),
        bare.alias("text"),
        F.regexp_extract("html", "(?i)<html[^>]*\\slang\\s*=\\s*[\"']?([A-Za-z-]+)", 1).alias("declared"),
        F.col("url").alias("address"),
    )


def runs(block: Block) -> np.ndarray:
    """Hashed runs of three bytes, with A-Z in lower case; the run at i ends at byte i + 2.
    Runs with digits or signs say nothing about a language and are number 0."""
    data = block.data.astype(np.uint32)
    data += ((data >= 65) & (data <= 90)) * np.uint32(32)
    code = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    letters = (data >= 97) & (data <= 122) | (data >= 128) | (data <= 32)
    found = 1 + (code * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)).astype(np.int64)
    return found * (letters[:-2] & letters[1:-1] & letters[2:])


class TextModel:
    """Log-likelihood of texts in each of ``languages`` and in none of them."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        counts[0] = 0
        share = (counts + 0.05) / (counts.sum(axis=0) + 0.05 * len(counts))
        self.logs = np.column_stack([np.log(share), np.full(len(counts), UNKNOWN_RUN)]).astype(np.float32)
        self.logs[0] = 0

    def score(self, texts: list[bytes]) -> np.ndarray:
        out = np.zeros((len(texts), self.logs.shape[1]))
        # Each byte takes a row of numbers, one for each language.
        for block in byte_blocks(texts, 2, min(BLOCK_BYTES, 8 * BLOCK_BYTES // out.shape[1])):
            np.add.at(out, block.rows, part_sums(self.logs[runs(block)], block.starts - 2, block.ends - 2))
        return RUN_WEIGHT * out


def fit_text_model(texts: DataFrame) -> TextModel:
    """Learn every declared language from its texts (doc_id, text, declared), a hash picking them."""
    known = texts.where("declared is not null")
    sizes = {r[0]: r[1] for r in known.groupBy("declared").count().collect()}
    languages = sorted(sizes)
    number = {language: i for i, language in enumerate(languages)}
    shares = [(language, int(min(1.0, TRAINING_TEXTS / n) * (1 << 40)) + 1) for language, n in sizes.items()]
    rates = texts.sparkSession.createDataFrame(shares, "declared string, below long")
    picked = known.join(F.broadcast(rates), "declared").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) < F.col("below")).select("text", "declared")

    def count(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        declared = [number[d] for d in batch.column("declared").to_pylist()]
        for block in byte_blocks(batch.column("text").to_pylist(), 2):
            codes = runs(block) * len(languages)
            cells = [codes[start - 2 : end - 2] + declared[row] for row, start, end in zip(block.rows, block.starts, block.ends)]
            cell, n = np.unique(np.concatenate(cells), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell // len(languages)), pa.array(cell % len(languages)), pa.array(n)], ["bucket", "language", "n"])

    table = map_batches(picked, count, "bucket long, language long, n long").groupBy("bucket", "language").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((1 + (1 << BUCKET_BITS), len(languages)))
    counts[table.column("bucket").to_numpy(), table.column("language").to_numpy()] = table.column("n").to_numpy()
    return TextModel(languages, counts)


def identify(texts: DataFrame) -> DataFrame:
    """doc_id, language, confidence (0 to 1) and accepted for every row of ``texts`` (doc_id, text,
    declared: a language tag, address: a URL or host name).

    A text is accepted if it is in one of the declared languages with a confidence of at least a
    half.  A null text is an empty one: it has no evidence of its own, so its host and declaration decide.  Null or
    odd declarations and addresses say nothing.  Rows that repeat an id are all returned.
    """
    host = host_of(F.col("address"))
    rows = texts.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_bytes().alias("text"),
        language_code(F.col("declared")).alias("declared"),
        host.alias("host"),
        F.regexp_extract(host, "\\.([a-z]+)$", 1).alias("suffix"),
    )
    model = fit_text_model(rows)
    names, size = [*model.languages, UNKNOWN], len(model.languages)
    held = texts.sparkSession.sparkContext.broadcast(model)

    def score(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        found = held.value.score(batch.column("text").to_pylist())
        kept = [c for c in batch.schema.names if c != "text"]
        logs = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * (size + 1)), pa.array(found.ravel()))
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), logs], [*kept, "logs"])

    scored = materialise(map_batches(rows, score, "doc_id long, declared string, host string, suffix string, logs array<double>"), "text-likelihoods")

    best = F.array_position("logs", F.array_max("logs")) - 1
    tally = F.array(*(F.sum((best == i).cast("double")) for i in range(size + 1)))
    hosts = materialise(scored.where(F.array_max("logs") < 0).groupBy("suffix", "host").agg(tally.alias("n")), "host-languages")
    add = F.array(*(F.sum(F.col("n")[i]) for i in range(size + 1)))
    suffixes = hosts.groupBy("suffix").agg(add.alias("n_suffix"))
    overall = hosts.agg(add.alias("n")).first()["n"]
    even = [1 / (size + 1)] * (size + 1)
    prior = smoothed(F.array(*(F.lit(n or 0.0) for n in overall)), F.array(*map(F.lit, even)))
    priors = hosts.join(suffixes.withColumn("suffix_prior", smoothed(F.col("n_suffix"), prior)), "suffix").select(
        "suffix", "host", smoothed(F.col("n"), F.col("suffix_prior")).alias("prior")
    )

    declared = F.array_position(F.array(*map(F.lit, names)), F.col("declared")) - 1
    wrong = math.log((1 - DECLARED_RIGHT) / max(size, 1))
    joint = F.transform(
        F.zip_with("logs", F.coalesce("prior", prior), lambda text, host: text + F.log(host)),
        lambda x, i: x + F.when(declared >= 0, F.when(declared == i, math.log(DECLARED_RIGHT)).otherwise(wrong)).otherwise(0.0),
    )
    top = F.array_max("joint")
    share = 1 / F.aggregate("joint", F.lit(0.0), lambda total, x: total + F.exp(x - top))
    return (
        scored.join(priors, ["suffix", "host"], "left")
        .select("doc_id", joint.alias("joint"))
        .select("doc_id", F.array(*map(F.lit, names))[F.array_position("joint", top).cast("int") - 1].alias("language"), share.alias("confidence"))
        .withColumn("accepted", (F.col("language") != UNKNOWN) & (F.col("confidence") >= 0.5))
    )


def smoothed(counts: Column, prior: Column) -> Column:
    """Shares of ``counts`` after adding ``PRIOR_TEXTS`` texts spread like ``prior``."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, n: a + n)
    return F.zip_with(counts, prior, lambda n, p: (n + PRIOR_TEXTS * p) / (total + PRIOR_TEXTS))


def in_known_language(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, lang, source) without those whose language is not accepted."""
    found = identify(documents.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("address")))
    rejected = materialise(found.groupBy("doc_id").agg(F.bool_or("accepted").alias("any")).where("not any").select("doc_id"), "rejected-languages")
    return documents.join(rejected, "doc_id", "left_anti").select(documents.columns)
