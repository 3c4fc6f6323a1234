"""Encode and decode text with a SentencePiece model as a weighted finite-state transducer.

The transducer has three parts.  The normaliser writes a blank as the model's word mark and puts
one in front.  The piece network reads characters along a trie and writes a piece's id at its
end.  Characters outside the vocabulary pass through byte arcs.  A piece may follow another only if
merging their characters in the order of the pieces' scores gives back just these two.  Each piece, and each character
written as bytes, weighs one; a text's tokens are the path of least weight, in the tropical semiring.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import SentencePieceProcessor

from climaid.llm.text import map_batches

MARK = "▁"
# Parts of texts, and pairs of pieces, that a task remembers; 200 bytes or so each.
REMEMBERED = 400_000
# Texts decoded at a time: written out piece by piece, they take several times their space.
DECODED_TEXTS = 200
# A character outside the vocabulary: no piece (0 is never one), one character long.
BYTE_ARCS = ((0, 1),)


class RememberedParts(dict):
    """Token ids of parts of texts, found when first asked for."""

    def __init__(self, pieces: PieceTransducer):
        self.pieces = pieces

    def __missing__(self, part: str) -> bytes:
        path = self.pieces.shortest_path(part)
        found = self[part] = struct.pack(f"<{len(path)}i", *path)
        return found


class FollowRule(dict):
    """Whether a piece may follow another, by both ids in one number; found when first asked for."""

    def __init__(self, pieces: PieceTransducer):
        self.pieces = pieces

    def __missing__(self, pair: int) -> bool:
        last, token = pair >> 32, pair & 0xFFFFFFFF
        names = self.pieces.pieces
        found = self[pair] = not last or not token or self.pieces.apart(names[last], names[token], float("inf"))
        return found


class PieceTransducer:
    """The compiled transducer of the model in ``model_file``, a BPE model with byte fallback."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        if model.normalize("a  b") != f"{MARK}a{MARK}{MARK}b":
            raise ValueError(f"{model_file} has a normaliser other than word marks for blanks")
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes = [0] * 256
        written = [b""] * model.get_piece_size()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                written[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.ids[piece], self.scores[piece] = i, model.get_score(i)
                written[i] = piece.replace(MARK, " ").encode()
        if any(MARK in piece.lstrip(MARK) for piece in self.ids):
            raise ValueError(f"{model_file} has pieces that go beyond a word")
        known = set("".join(self.ids))
        breaks = "".join(f"\\x{i:02x}" for i in range(32) if chr(i) not in known)
        # No piece crosses the limits of a part, so each part has a path of its own.  A part ends with its
        # letters, except for those that some piece joins to a sign after them.
        joined: set[str] = set()
        while True:
            letter, sign = (f"[{start}{re.escape(''.join(sorted(joined)))}]" for start in ("^\\W\\d_", "\\W\\d_"))
            if joined >= (more := {found[0] for piece in self.ids for found in re.findall(letter + sign, piece)}):
                break
            joined |= more
        sign = f"(?:[^\\w{MARK}{breaks}]|{sign.replace('\\W', '')})"
        self.parts = re.compile(f"{MARK}?{letter}++|{MARK}*+(?:{sign}*+{letter}++|{sign}++)|{MARK}++" + (f"|[{breaks}]" if breaks else ""))
        self.halves: dict[str, tuple[str, str]] = {}
        for piece in sorted(self.ids, key=lambda p: (-self.scores[p], len(p))):
            if len(piece) > 1 and (halves := self.last_merge(piece)):
                self.halves[piece] = halves
        # A piece that merging never builds can't be on a path.
        self.ids = {piece: i for piece, i in self.ids.items() if len(piece) == 1 or piece in self.halves}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        # Each prefix of a piece is a state of the trie, with the pieces that end on the way to it.
        self.states: dict[str, tuple[tuple[int, int], ...]] = {"": ()}
        for piece in sorted(self.ids):
            for n in range(1, len(piece) + 1):
                if (state := piece[:n]) not in self.states:
                    ends = ((self.ids[state], n),) if state in self.ids else ()
                    self.states[state] = self.states[state[:-1]] + ends
        self.longest = max(map(len, self.ids))
        self.outputs = pa.array(written, pa.binary())
        self.follows = FollowRule(self)
        self.known = RememberedParts(self)

    def merged(self, text: str) -> list[str]:
        """``text`` after joining neighbours into the best-scored piece for as long as there is one."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def last_merge(self, piece: str) -> tuple[str, str] | None:
        """The two pieces that merging joins last to build ``piece``."""
        for at in range(1, len(piece)):
            left, right = piece[:at], piece[at:]
            if (at == 1 or left in self.halves) and (at == len(piece) - 1 or right in self.halves) and self.apart(left, right, -self.scores[piece]):
                return left, right
        return None

    def apart(self, left: str, right: str, until: float) -> bool:
        """Whether no merge before the cost ``until`` joins characters across the border of two pieces.

        Merges that built the pieces are undone, latest first; what then touches the border
        must not have had a cheaper merge.  At equal cost the merge further left comes first.
        """
        scores, halves = self.scores, self.halves
        if left[-1] == MARK and right[0] == MARK:  # runs of blanks have merges of equal cost
            joined = self.merged(left + right)
            return joined == [left, right] or joined == [left + right]
        first = False
        while True:
            cost = scores.get(left + right)
            if cost is not None and (-cost < until or first and -cost == until):
                return False
            built_left = -scores[left] if len(left) > 1 else -1.0
            built_right = -scores[right] if len(right) > 1 else -1.0
            if built_left < 0 and built_right < 0:
                return True
            if built_left > built_right:
                until, first, left = built_left, False, halves[left][1]
            else:
                until, first, right = built_right, True, halves[right][0]

    def shortest_path(self, part: str) -> list[int]:
        """Token ids of a normalised part of a text: those of the lightest path through it.

        A state is a place and the last piece before it.  As every arc weighs one, states are settled weight
        by weight, and the first path to the end is the lightest.  The follow rule lets only one piece be
        the last before any place, so a place needs no second state.
        """
        ids, states, follows, size = self.ids, self.states, self.follows, len(part)
        last: list[int | None] = [None] * (size + 1)  # the last piece before each place that a path has reached
        last[0] = 0
        reached = [0]  # by paths of the same weight
        while last[size] is None:
            for at in reached:  # does one arc lead to the end?
                if size - at <= self.longest and (token := ids.get(part[at:])) and follows[last[at] << 32 | token]:
                    last[size] = token
                    break
            else:
                further = []
                for at in reached:
                    end, arcs, before = at + 1, (), last[at] << 32
                    while end <= size and (longer := states.get(part[at:end])) is not None:
                        arcs = longer
                        end += 1
                    for token, length in arcs or BYTE_ARCS:
                        if last[at + length] is None and follows[before | token]:
                            last[at + length] = token
                            further.append(at + length)
                reached = further
        found, at = [], size
        while at:
            if token := last[at]:
                found.append(token)
                at -= len(self.pieces[token])
            else:
                at -= 1
                found.extend(self.bytes[b] for b in reversed(part[at].encode()))
        return found[::-1]

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as little-endian 32-bit integers."""
        if not text:
            return b""
        for remembered in (self.known, self.follows):
            if len(remembered) > REMEMBERED:
                remembered.clear()
        return b"".join(map(self.known.__getitem__, self.parts.findall(MARK + text.replace(" ", MARK))))

    def decode(self, tokens: pa.ListArray) -> pa.Array:
        """The texts that the transducer read, run backwards; bytes that form no character become U+FFFD."""
        ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(tokens), 0).to_pylist()], dtype=np.int32)
        written = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), self.outputs.take(tokens.flatten())), b"")
        texts = pc.binary_replace_slice(written, 0, 1, b"")  # the word mark in front
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode(errors="replace") for text in texts.to_pylist()], pa.string())


TRANSDUCERS: dict[str, PieceTransducer] = {}


def transducer(model_file: str) -> PieceTransducer:
    """The process's transducer for a model; its remembered words serve later tasks too."""
    if model_file not in TRANSDUCERS:
        TRANSDUCERS[model_file] = PieceTransducer(model_file)
    return TRANSDUCERS[model_file]


def encode_texts(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id, tokens (array of ids) and n_tokens for every row of ``documents`` (doc_id, text).

    Texts are encoded whole.  A null or empty text has no tokens; rows that repeat an id, or have none, are all returned.
    ``model_file`` must be readable on every executor.
    """

    def encode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pieces = transducer(model_file)
        found = [pieces.encode(text) for text in batch.column("text").to_pylist()]
        ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int64)
        if ends[-1] > 2**31 - 1:  # more than one Arrow list column can hold
            half = len(batch) // 2
            yield from encode(batch.slice(0, half))
            yield from encode(batch.slice(half))
            return
        tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), tokens, pa.array(np.diff(ends))], ["doc_id", "tokens", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return map_batches(rows, encode, "doc_id long, tokens array<int>, n_tokens long")


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """The rows of ``encoded`` (tokens and any other columns) with their text; null tokens give an empty text."""

    def decode(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        pieces = transducer(model_file)
        for at in range(0, len(batch), DECODED_TEXTS):
            part = batch.slice(at, DECODED_TEXTS)
            yield pa.RecordBatch.from_arrays([*part.columns, pieces.decode(part.column("tokens"))], [*part.schema.names, "text"])

    return map_batches(encoded, decode, StructType([*encoded.schema.fields, StructField("text", StringType())]))
