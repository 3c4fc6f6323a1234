"""Find benchmark items inside texts, also where up to a fifth of their bytes were edited.

Edit distance is mapped to Hamming distance by CGK embedding: a random walk reads the text and
stays on a character or moves on, depending on the character and the step.  Walks over equal
text agree, and walks meet again soon after an edit.  Some of the walk's steps are sampled as a
signature, for every word of a text and for every word of an item, and this is repeated with
other walks until a wanted share of edited items is found.  Where signatures of one item agree at
least twice at the same alignment, the item-sized window there is compared by exact edit distance.

Short items have too few words for that.  They are searched by their pieces: of k + 1 pieces, k edits
leave one unchanged, and the window around each such piece is compared.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climaid.llm.text import lower_words, map_batches, text_bytes

SEED = 7
# Walks that an item gets at most, and bytes of edited copies that show how many it needs.
MOST_WALKS = 64
TRIAL_BYTES = 40_000
STEPS = 28
SAMPLED = 12
# After so many steps, walks are dropped if no item's signature begins like theirs.
EARLY = (8, 13, 19)
# Bytes at the beginning of a word by which walks are sorted out, and how many such beginnings (2 ** 20, 16 MB)
# a task remembers.
OPENING, OPENING_BITS = 8, 20
# Hits of one item whose alignments differ by less than this belong together.
BAND = 64
FACTOR, SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
GAP = b"\0" * (STEPS + 1)
BLOCK_BYTES = 2 << 20
# Places compared at once.
COMPARED = 256
# Shorter items count only word for word: with edits, chance would find them everywhere.
LEAST_BYTES = 24
# Items held by a task at once; a larger benchmark is searched in several passes.
ITEM_BYTES = 16 << 20


class Walk:
    """One random walk and the steps sampled from it."""

    def __init__(self, seed: int, bits: int):
        """``bits`` is the length of the hashes on the way."""
        random = np.random.default_rng(seed)
        self.moves = random.integers(0, 2, (STEPS, 256), np.int64)
        self.moves[:, 0] = 0  # a walk never leaves its text
        self.sampled = np.isin(np.arange(STEPS), random.permutation(STEPS)[:SAMPLED])
        self.bits = bits

    def signatures(
        self, data: np.ndarray, starts: np.ndarray, early: list[np.ndarray] | None = None
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Which of ``starts`` remain, their signatures, and the hashes on the way.  With ``early``, walks
        whose hash isn't marked there end at that step."""
        at, code, kept, hashes = starts, np.zeros(len(starts), np.uint64), np.arange(len(starts)), []
        for step in range(STEPS):
            at, code = self.step(step, data, at, code)
            if step + 1 in EARLY:
                hashes.append(self.hashed(code))
                if early is not None:
                    alive = np.flatnonzero(early[len(hashes) - 1].take(hashes[-1]))
                    at, code, kept = at.take(alive), code.take(alive), kept.take(alive)
        return kept, code, hashes

    def step(self, step: int, data: np.ndarray, at: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        letters = data.take(at, mode="clip")
        if self.sampled[step]:
            code = code * FACTOR + letters
        return at + self.moves[step].take(letters, mode="clip"), code

    def hashed(self, code: np.ndarray) -> np.ndarray:
        return (code * SPREAD >> np.uint64(64 - self.bits)).view(np.int64)

    def may_pass(self, openings: np.ndarray, early: list[np.ndarray]) -> np.ndarray:
        """Whether walks from words with these first eight bytes may get past the first two tests.  One that needs
        more bytes for the second may."""
        data = np.zeros((len(openings), OPENING + 1), np.uint8)
        data[:, :OPENING] = openings.view(np.uint8).reshape(-1, OPENING)
        ends = np.arange(len(openings)) * (OPENING + 1) + OPENING
        at, code, passed = ends - OPENING, np.zeros(len(openings), np.uint64), np.ones(len(openings), bool)
        for step in range(EARLY[1]):
            inside = at < ends
            at, code = self.step(step, data.ravel(), at, code)
            if step + 1 in EARLY:
                passed &= early[EARLY.index(step + 1)].take(self.hashed(code)) | ~inside
        return passed


class Openings:
    """Which walks may find something from a word, remembered by the word's first eight bytes."""

    def __init__(self, walks: list[Walk], tables: list[list[np.ndarray]]):
        self.walks, self.tables = walks, tables
        self.known, self.passed = np.zeros(1 << OPENING_BITS, np.uint64), np.zeros(1 << OPENING_BITS, np.uint64)

    def passing(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """For each start a number whose bit ``i`` says whether walk ``i`` may find something there."""
        opening = np.lib.stride_tricks.sliding_window_view(data, OPENING)[starts].view(np.uint64).ravel()
        place = (opening * SPREAD >> np.uint64(64 - OPENING_BITS)).view(np.int64)
        passed, new = self.passed.take(place), np.flatnonzero(self.known.take(place) != opening)
        if len(new):
            openings, first, group = np.unique(opening.take(new), return_index=True, return_inverse=True)
            found = np.zeros(len(openings), np.uint64)
            for number, (walk, early) in enumerate(zip(self.walks, self.tables)):
                found[walk.may_pass(openings, early)] |= np.uint64(1 << number)
            passed[new] = found.take(group)
            # Of openings that share a place, one is remembered.
            place = place.take(new.take(first))
            self.known[place] = openings
            stays = self.known.take(place) == openings
            self.passed[place[stays]] = found[stays]
        return passed


class ItemIndex:
    """Signatures of all words of a set of items."""

    def __init__(self, items: list[tuple[int, bytes]], edit_share: float, walks: list[int]):
        """``walks`` says for each item how many walks it gets; without any it is searched by its pieces."""
        self.ids = [i for i, _ in items]
        self.texts = [b" ".join(lower_words(text)) for _, text in items]
        self.edits = [int(edit_share * len(t)) for t in self.texts]
        data, starts, rows, offsets = laid_out(self.texts)
        # A window that ends with its item says nothing about the text that follows there.
        room = np.array([len(t) for t in self.texts])[rows] - offsets >= STEPS if len(rows) else np.zeros(0, bool)
        starts, rows, offsets = starts[room], rows[room], offsets[room]
        self.short = [i for i, text in enumerate(self.texts) if text and (rows == i).sum() < 4]
        unfit = [i for i, text in enumerate(self.texts) if text and (walks[i] == 0 or i in self.short)]
        self.whole = [i for i in unfit if len(self.texts[i]) < LEAST_BYTES]
        self.pieces = [i for i in unfit if len(self.texts[i]) >= LEAST_BYTES]
        bits = min(22, max(16, (16 * len(starts)).bit_length()))
        self.walks, self.tables = [Walk(SEED + r, bits) for r in range(max(walks, default=1))], []
        for number, walk in enumerate(self.walks):
            own = np.array(walks)[rows] > number if len(rows) else room[room]
            starts, rows, offsets = starts[own], rows[own], offsets[own]
            _, codes, hashes = walk.signatures(data, starts)
            early = [np.zeros(1 << bits, bool) for _ in EARLY]
            for marks, hashed in zip(early, hashes):
                marks[hashed] = True
            order = np.argsort(codes, kind="stable")
            self.tables.append((early, codes[order], rows[order], offsets[order]))
        self.openings: Openings | None = None  # made where texts are searched

    def hits(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """For each walk: text, item, alignment and word of every equal signature."""
        data, starts, rows, offsets = laid_out(texts)
        self.openings = self.openings or Openings(self.walks, [early for early, *_ in self.tables])
        passed = self.openings.passing(data, starts)
        some = np.flatnonzero(passed)
        passed = passed.take(some)
        for number, (walk, (early, codes, items, places)) in enumerate(zip(self.walks, self.tables)):
            going = some[passed & np.uint64(1 << number) != 0]
            kept, found, _ = walk.signatures(data, starts.take(going), early)
            kept = going.take(kept)
            low, high = np.searchsorted(codes, found), np.searchsorted(codes, found, "right")
            count = high - low
            kept, entry = np.repeat(kept, count), np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            yield np.stack([rows[kept], items[entry], offsets[kept] - places[entry], places[entry]], axis=1)

    def search(self, texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for every item found in a text; ``texts`` are word sequences."""
        hits = [found for found in self.hits(texts) if len(found)]
        places = list(aligned(np.concatenate(hits))) if hits else []
        if self.pieces:
            places += self.shared_pieces(texts)
        best: dict[tuple[int, int], int] = {}
        for text, item, edits in self.compared(texts, places):
            best[text, item] = min(edits, best.get((text, item), edits))
        for item in self.whole:
            needle = b" " + self.texts[item] + b" "
            best |= {(text, item): 0 for text, words in enumerate(texts) if needle in b" " + words + b" "}
        yield from ((text, item, edits) for (text, item), edits in best.items())

    def shared_pieces(self, texts: list[bytes]) -> list[tuple[int, int, int, int]]:
        """Where a text has a piece of an item that is searched by pieces: all such items are looked up at once.

        An item with k edits, cut into k + 1 pieces, has one that is unchanged."""
        data = np.frombuffer(GAP + b"".join(text + GAP for text in texts), np.uint8)
        begins = np.cumsum([len(GAP)] + [len(text) + len(GAP) for text in texts])
        entries = sorted((piece[:4], piece, offset, item) for item in self.pieces for offset, piece in cut(self.texts[item], self.edits[item] + 1))
        heads = runs_of_four(b"".join(head for head, *_ in entries))[::4]
        codes, found = runs_of_four(data.tobytes()), set()
        low, high = np.searchsorted(heads, codes), np.searchsorted(heads, codes, "right")
        for at in np.flatnonzero(high > low).tolist():
            for _, piece, offset, item in entries[low[at] : high[at]]:
                if data[at : at + len(piece)].tobytes() == piece:
                    text = int(np.searchsorted(begins, at, "right")) - 1
                    found.add((text, item, at - int(begins[text]) - offset, 0))
        return sorted(found)

    def compared(self, texts: list[bytes], places: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int]]:
        """(text, item, edits) for the places (text, item, start, uncertainty of the start) where the item really is."""
        near = []
        for text, item, start, margin in places:
            wanted, margin = self.texts[item], margin + self.edits[item]
            window = texts[text][max(0, start - margin) : max(0, start + len(wanted) + margin)]
            if wanted in window:
                yield text, item, 0
            else:
                near.append((text, item, window))
        near.sort(key=lambda n: len(self.texts[n[1]]))
        for at in range(0, len(near), COMPARED):
            part = near[at : at + COMPARED]
            edits = edits_within([self.texts[item] for _, item, _ in part], [window for *_, window in part], np.array([self.edits[item] for _, item, _ in part]))
            yield from ((text, item, found) for (text, item, _), found in zip(part, edits.tolist()) if found <= self.edits[item])


def cut(text: bytes, pieces: int) -> Iterator[tuple[int, bytes]]:
    """``text`` in pieces of about equal length, with their offsets."""
    edges = [len(text) * i // pieces for i in range(pieces + 1)]
    yield from ((a, text[a:b]) for a, b in zip(edges, edges[1:]))


def laid_out(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts in one array with gaps between them, and each word's place in it, its text and
    its place in the text.  Characters of three bytes or more count as words of their own: scripts without
    blanks between words have such."""
    data = np.frombuffer(GAP + b"".join(text + GAP for text in texts), np.uint8)
    begins = np.cumsum([len(GAP)] + [len(text) + len(GAP) for text in texts])
    starts = np.flatnonzero((data[1:] > 32) & (data[:-1] <= 32) | (data[1:] >= 0xE0)) + 1
    rows = np.searchsorted(begins, starts, "right") - 1
    return data, starts, rows, starts - begins[rows]


def aligned(hits: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
    """(text, item, start, uncertainty of the start) where at least two words of an item were found at one alignment."""
    text, item, start, word = hits.T
    found = []
    for shift in (0, BAND // 2):
        band = (start + shift) // BAND
        order = np.lexsort((word, band, item, text))
        places, words = np.stack([text, item, band * BAND - shift + BAND // 2], axis=1)[order], word[order]
        found.append(places[1:][(places[1:] == places[:-1]).all(axis=1) & (words[1:] != words[:-1])])
    places = np.concatenate(found)
    places = places[np.lexsort(places.T[::-1])]
    # Places of one item that are at most a band apart are looked at together.
    apart = (places[1:, :2] != places[:-1, :2]).any(axis=1) | (places[1:, 2] - places[:-1, 2] > BAND)
    edges = np.flatnonzero(np.concatenate([[True], apart, [True]])) if len(places) else np.zeros(1, int)
    for (text, item, first), last in zip(places[edges[:-1]].tolist(), places[edges[1:] - 1, 2].tolist()):
        yield text, item, (first + last) // 2, BAND + (last - first) // 2


def edited_copy(text: bytes, edits: int, random: np.random.Generator) -> bytes:
    """``text`` after edits of as many bytes: letters dropped, replaced or added."""
    letters = [c.encode() for c in text.decode(errors="replace")]
    edits = edits * len(letters) // max(len(text), 1)
    alphabet = letters.copy()
    for at, kind in zip(random.permutation(len(letters))[:edits], random.integers(0, 3, edits)):
        new = alphabet[random.integers(len(alphabet))]
        letters[at] = (b"", new, letters[at] + new)[kind]
    return b"".join(letters)


def walks_needed(texts: list[bytes], edit_share: float, recall: float) -> list[int]:
    """How many walks each item needs so that ``recall`` of the items of about its length are found
    after the most edits that count, as edited copies of some of them show; 0 if walks don't find so many."""
    random, classes = np.random.default_rng(SEED), defaultdict(list)
    words = [b" ".join(lower_words(text)) for text in texts]
    for at, text in enumerate(words):
        classes[int(4 * np.log2(max(len(text), 1)))].append(at)
    needed = [0] * len(texts)
    for members in classes.values():
        tried = [words[i] for i in random.permutation(members)[:50]]
        index = ItemIndex(list(enumerate(tried)), edit_share, [MOST_WALKS] * len(tried))
        able = [i for i in range(len(tried)) if i not in index.short and tried[i]]
        if not able:
            continue
        owners = able * (1 + max(40, TRIAL_BYTES // len(tried[able[0]])) // len(able))
        copies, hits = [edited_copy(tried[i], index.edits[i], random) for i in owners], []
        for number, found in enumerate(index.hits(copies), 1):
            hits.append(found[found[:, 1] == np.array(owners)[found[:, 0]]])
            if len({text for text, *_ in aligned(np.concatenate(hits))}) >= recall * len(copies):
                for i in members:
                    needed[i] = number
                break
    return needed


def runs_of_four(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def edits_within(wanted: list[bytes], windows: list[bytes], most: np.ndarray) -> np.ndarray:
    """For each pair the smallest edit distance between ``wanted`` and any part of its window, or a number above
    ``most`` once it can only be larger.  All pairs are compared together, letter by letter."""

    def matrix(texts: list[bytes]) -> np.ndarray:
        width = max(map(len, texts))
        return np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(-1, width)

    result, left, sizes = most + 1, np.arange(len(wanted)), np.array([len(w) for w in wanted])
    letters, around = matrix(wanted), matrix(windows)
    places = np.arange(around.shape[1] + 1, dtype=np.int16)
    row = np.zeros((len(wanted), len(places)), np.int16)
    for i in range(letters.shape[1]):
        change = np.empty_like(row)
        change[:, 0] = i + 1
        np.minimum(row[:, :-1] + (around != letters[:, i, None]), row[:, 1:] + np.int16(1), out=change[:, 1:])
        # An insertion costs one more than the cell before it: a running minimum along the row.
        row = np.minimum.accumulate(change - places, axis=1) + places
        ended = sizes == i + 1
        if ended.any() or i % 8 == 7:
            least = row.min(axis=1)
            result[left[ended]] = least[ended]
            on = ~ended & (least <= most[left])
            left, sizes, letters, around, row = left[on], sizes[on], letters[on], around[on], row[on]
            if not len(left):
                break
    return result


def find_items(documents: DataFrame, items: DataFrame, edit_share: float = 0.2, recall: float = 0.95) -> DataFrame:
    """doc_id, item_id, edits and item_bytes for every item of ``items`` (item_id, text) found in a
    text of ``documents`` (doc_id, text).

    Texts and items are compared as lower-cased words with single blanks between them; an item is found
    if at most ``edit_share`` of its bytes differ: ``recall`` of those with the most edits, and nearly all with fewer.
    Items under 24 bytes count only word for word; those without words are never found.  A null text is an empty one.  Rows that
    repeat an id give rows of their own.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))

    def search(index: Broadcast) -> DataFrame:
        def find(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            ids, held = batch.column("doc_id").to_pylist(), index.value
            hits = [(ids[row], held.ids[item], edits, len(held.texts[item])) for row, item, edits in in_blocks(held, batch.column("text"))]
            names = ["doc_id", "item_id", "edits", "item_bytes"]
            yield pa.RecordBatch.from_arrays([pa.array([h[k] for h in hits], pa.int64()) for k in range(4)], names)

        return map_batches(rows, find, "doc_id long, item_id long, edits long, item_bytes long")

    return reduce(DataFrame.unionByName, map(search, item_indexes(items, edit_share, recall)))


def item_indexes(items: DataFrame, edit_share: float, recall: float) -> Iterator[Broadcast]:
    """The items in parts that every task can hold, ready to be searched for."""
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), text_bytes().alias("text")).distinct()
    size = wanted.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = -(-size // ITEM_BYTES) or 1
    for number in range(parts):
        part = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == number).orderBy("item_id", "text").collect()
        texts = [(r[0], bytes(r[1])) for r in part]
        walks = walks_needed([t for _, t in texts], edit_share, recall)
        yield items.sparkSession.sparkContext.broadcast(ItemIndex(texts, edit_share, walks))


def in_blocks(index: ItemIndex, column: pa.Array) -> Iterator[tuple[int, int, int]]:
    """(row, item, edits) for every item in a column of texts, of which few are held at a time."""
    texts, held, first = [], 0, 0
    for at, text in enumerate(column, 1):
        texts.append(b" ".join(lower_words(text.as_py())))
        held += len(texts[-1])
        if held > BLOCK_BYTES or at == len(column):
            yield from ((first + row, item, edits) for row, item, edits in index.search(texts))
            texts, held, first = [], 0, at


def without_leaks(documents: DataFrame, items: DataFrame, edit_share: float = 0.2, recall: float = 0.95) -> DataFrame:
    """``documents`` without the rows whose text holds an item (see ``find_items``); all columns are kept.

    Each row is judged by its own text, whether or not it has an id or shares it with others."""

    def clean(index: Broadcast) -> Column:
        @F.arrow_udf("boolean")
        def holds_none(texts: pa.Array) -> pa.Array:
            found = {row for row, _, _ in in_blocks(index.value, texts)}
            return pa.array([row not in found for row in range(len(texts))], pa.bool_())

        return holds_none(text_bytes())

    for index in item_indexes(items, edit_share, recall):
        documents = documents.where(clean(index))
    return documents
