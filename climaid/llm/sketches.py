"""Fingerprints of texts that can be subtracted: invertible Bloom lookup sketches.

A text's paragraphs are hashed, and each digest is added to three cells of a sketch: one in each
third.  A cell holds how many digests it got, their XOR and the XOR of their checksums.
Subtracting the sketches of two versions leaves the digests that only one of them has; cells
with one digest give it away and are peeled off until nothing is left.  If peeling gets stuck,
a larger sketch is tried.  A long text has a sketch for every few paragraphs, picked by digest.

Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaid.sources.workspace import materialise

# Cells in each third of a sketch, as a power of two: the first size and those tried after it.
SIZES = (3, 5, 7)
# Digests of both versions that one sketch should take.
SKETCH_DIGESTS = 12
# Paragraphs end with their line or sentence, in any script; a quote or bracket may close the sentence.
PARAGRAPH_END = "[\\n\\r\u0085\u2028\u2029]+|(?:(?<=[.!?…؟۔।॥።])|(?<=[.!?…؟۔।॥።][\"'”’»)\\]]))[ \\t]+|(?<=[。！？｡])"
# Ids that share a task while looking for the next document.
BLOCK_IDS = 1_000


def digests(text: Column) -> Column:
    """The distinct hashes of a text's paragraphs; blank ones don't count."""
    return F.array_distinct(F.transform(F.filter(F.split(text, PARAGRAPH_END), lambda p: F.trim(p) != ""), lambda p: F.xxhash64(p)))


def checksum(digest: Column) -> Column:
    return F.hash(digest).cast("long")


def exclusive_or(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a.bitwiseXOR(b))


def cell_of(n: Column, keys: Column, checks: Column) -> Column:
    return F.named_struct(F.lit("n"), n, F.lit("keys"), keys, F.lit("checks"), checks)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def sketch(keys: Column, bits: int) -> Column:
    """Cells of the sketch of ``keys``; in a difference of two sketches, keys that both have cancel out."""
    mask = (1 << bits) - 1

    def third(number: int) -> Column:
        def cell(place: Column) -> Column:
            own = F.filter(keys, lambda k: F.shiftright(k, bits * number).bitwiseAND(mask) == place)
            return let(own, lambda found: cell_of(F.size(found), exclusive_or(found), exclusive_or(F.transform(found, checksum))))

        return F.transform(F.sequence(F.lit(0), F.lit(mask)), cell)

    return F.concat(*map(third, range(3)))


def difference(ours: Column, theirs: Column) -> Column:
    """Cells of the one sketch minus those of the other."""
    return F.zip_with(
        ours,
        theirs,
        lambda a, b: cell_of(a["n"] - b["n"], a["keys"].bitwiseXOR(b["keys"]), a["checks"].bitwiseXOR(b["checks"])),
    )


def peeled(cells: Column, bits: int, rounds: Column) -> Column:
    """How many digests only one version has, or null if peeling gets stuck.

    Each round takes out the digests that have a cell of their own, each from its three cells, until a round
    finds none."""
    mask = (1 << bits) - 1

    def single(c: Column) -> Column:
        return (F.abs(c["n"]) == 1) & (c["checks"] == checksum(c["keys"]))

    def without(cells: Column, one: Column) -> Column:
        def subtract(at: Column) -> Column:
            return F.transform(cells, lambda c, i: F.when(F.array_contains(at, i), cell_of(c["n"] - one["n"], c["keys"].bitwiseXOR(one["keys"]), c["checks"].bitwiseXOR(one["checks"]))).otherwise(c))

        return let(F.array(*(F.shiftright(one["keys"], bits * t).bitwiseAND(mask).cast("int") + (t << bits) for t in range(3))), subtract)

    def peel(state: Column, _: Column) -> Column:
        def take(ones: Column) -> Column:
            left = F.aggregate(ones, state["cells"], without)
            return F.named_struct(F.lit("cells"), left, F.lit("found"), state["found"] + F.size(ones), F.lit("more"), F.size(ones) > 0)

        return F.when(state["more"], let(F.array_distinct(F.filter(state["cells"], single)), take)).otherwise(state)

    start = F.named_struct(F.lit("cells"), cells, F.lit("found"), F.lit(0), F.lit("more"), F.lit(True))
    return let(
        F.aggregate(F.sequence(F.lit(1), rounds), start, peel),
        lambda end: F.when(F.forall(end["cells"], lambda c: (c["n"] == 0) & (c["keys"] == 0) & (c["checks"] == 0)), end["found"]),
    )


def differing(ours: Column, others: list[Column]) -> Column:
    """For each of ``others`` how many digests only it or ``ours`` has, counted by subtracting sketches.

    Where the first size gets stuck, larger ones are tried; if the largest does too, the sets
    themselves are compared."""

    def larger(theirs: Column, first: Column) -> Column:
        tries = [peeled(difference(sketch(ours, bits), sketch(theirs, bits)), bits, rounds(theirs)) for bits in SIZES[1:]]
        return F.coalesce(first, *tries, F.size(F.array_except(ours, theirs)) + F.size(F.array_except(theirs, ours)))

    def rounds(theirs: Column) -> Column:
        return F.greatest(F.size(ours) + F.size(theirs), F.lit(1))

    bits = SIZES[0]
    return let(
        sketch(ours, bits),
        lambda own: F.array(*(larger(o, peeled(difference(own, sketch(o, bits)), bits, rounds(o))) for o in others)),
    )


def fingerprint(keys: Column) -> Column:
    """The first-size sketch of a whole text, written in hexadecimal digits."""
    return F.array_join(
        F.transform(sketch(keys, SIZES[0]), lambda c: F.concat_ws(":", F.hex(c["n"]), F.hex(c["keys"]), F.hex(c["checks"].bitwiseAND(0xFFFFFFFF)))), " "
    )


def next_lower(numbers: DataFrame, span: int) -> DataFrame:
    """n and below, the next lower number (null for the lowest), of distinct numbers ``n`` that lie within ``span``.

    Numbers are grouped by ranges, so no task sorts more than ``BLOCK_IDS`` of them."""
    order = Window.partitionBy("range").orderBy(F.desc("n"))
    if span <= BLOCK_IDS:
        return numbers.withColumn("range", F.lit(0)).select("n", F.lead("n").over(order).alias("below"))
    ranged = numbers.withColumn("range", F.floor(F.col("n") / BLOCK_IDS))
    tops = ranged.groupBy("range").agg(F.max("n").alias("top"))
    lower = next_lower(tops.select(F.col("range").alias("n")), span // BLOCK_IDS + 2)
    edges = lower.join(tops, F.col("below") == F.col("range")).select(F.col("n").alias("range"), "top")
    return ranged.select("n", "range", F.lead("n").over(order).alias("inner")).join(edges, "range", "left").select("n", F.coalesce("inner", "top").alias("below"))


def with_next_text(documents: DataFrame) -> DataFrame:
    """block, doc_id, text and own, its digests, with next_text and next, those of the document with the next lower
    id; after the lowest comes the highest.

    Ids are put into blocks of ``BLOCK_IDS``, and each block also gets the first row of the block below, so
    whole texts are shuffled once."""
    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**53))).alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("block", F.floor(F.col("doc_id") / BLOCK_IDS))
    tops = materialise(rows.groupBy("block").agg(F.max("doc_id").alias("top")), "block-tops")
    low, high, highest = tops.agg(F.min("block"), F.max("block"), F.max("top")).first()
    if low is None:
        return rows.withColumn("own", digests(F.col("text"))).withColumns({"next_text": F.col("text"), "next": F.col("own")})
    below = next_lower(tops.select(F.col("block").alias("n")), high - low + 1)
    guests = (
        below.join(tops, F.col("below") == F.col("block"), "left")
        .select(F.coalesce("top", F.lit(highest)).alias("doc_id"), F.col("n").alias("host"))
    )
    guests = materialise(guests, "block-neighbours")
    visiting = rows.join(guests, "doc_id").select("doc_id", "text", F.col("host").alias("block"), F.lit(True).alias("guest"))
    order = Window.partitionBy("block").orderBy("guest", F.desc("doc_id"), "text")
    both = rows.withColumn("guest", F.lit(False)).unionByName(visiting).withColumn("own", digests(F.col("text")))  # after the join, which keeps few
    following = {"next_text": F.lead("text").over(order), "next": F.lead("own").over(order)}
    return both.withColumns(following).where("not guest").drop("guest")


def compare_versions(documents: DataFrame) -> DataFrame:
    """Fingerprint every text of ``documents`` (doc_id, text) and its edited version, in which the last half of the
    characters gave way to the start of the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next: the
    share of paragraphs, counted in both texts, that they have in common.  Two texts
    without paragraphs are alike (1).  A null text is an empty one.  Rows without an id come last in the order; rows
    that repeat an id follow one another by text.
    """
    half = F.floor(F.length("text") / 2).cast("int")
    rows = (
        with_next_text(documents)
        .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)))
        .select(
            "block",
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            F.length("text").cast("long").alias("n_chars"),
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            "own",
            digests(F.col("edited")).alias("edited"),
            "next",
        )
        .withColumn("parts", F.greatest(F.lit(1), F.ceil((F.size("own") + F.greatest(F.size("edited"), F.size("next"))) / SKETCH_DIGESTS)))
    )
    sides = {"own": 0, "edited": 1, "next": 2}

    def tagged(name: str, side: int) -> Column:
        return F.transform(name, lambda digest: F.named_struct(F.lit("side"), F.lit(side), F.lit("digest"), digest))

    whole = ["n_chars", "edited_sha256", "n_own", "n_edited", "n_next"]
    # The highest bits pick the sketch, the lowest ones its cells.  Grouping by block keeps the rows where they are.
    split = rows.select(
        "block", "doc_id", "row", "parts", "n_chars", "edited_sha256",
        *(F.size(s).alias(f"n_{s}") for s in sides),
        F.explode_outer(F.concat(*(tagged(*s) for s in sides.items()))).alias("d"),
    ).withColumn("part", F.pmod(F.shiftright("d.digest", 32), F.col("parts")))
    of = {s: F.collect_list(F.when(F.col("d.side") == side, F.col("d.digest"))).alias(s) for s, side in sides.items()}
    parts = materialise(split.groupBy("block", "doc_id", "row", "part").agg(*(F.first(c).alias(c) for c in whole), *of.values()), "paragraph-digests")
    counted = parts.select(
        "doc_id", "row", *whole, "own", "edited",
        differing(F.col("own"), [F.col("edited"), F.col("next")]).alias("d"),
    )
    found = counted.groupBy("doc_id", "row").agg(
        *(F.first(c).alias(c) for c in whole),
        *(F.flatten(F.collect_list(c)).alias(c) for c in ("own", "edited")),
        F.sum(F.col("d")[0]).alias("d_edited"),
        F.sum(F.col("d")[1]).alias("d_next"),
    )

    def likeness(other: str) -> Column:
        total = F.col("n_own") + F.col(f"n_{other}")
        return F.when(total == 0, 1.0).otherwise(1 - F.col(f"d_{other}") / total).alias(f"near_{other}")

    return found.select(
        F.when(F.col("doc_id") != -(2**53), F.col("doc_id")).alias("doc_id"), "n_chars", "edited_sha256",
        fingerprint(F.col("own")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"), likeness("edited"), likeness("next")
    )
