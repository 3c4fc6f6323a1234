"""Tokenised texts as length-delimited binary files with an offset index.

A record file is a run of frames, each ``length (8 bytes) | masked CRC-32 of the length |
data | masked CRC-32 of the data``, all little-endian.  The data is the document's id
(8 bytes) and its token ids, two bytes each if the vocabulary fits and four otherwise.
Beside it lies an index of the frames' offsets (8 bytes each), from which a training job can
read records in any order.
"""

from __future__ import annotations

import os
import string
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from climaid.llm.shards import ShardFile, opened, read_in_parallel
from climaid.llm.text import text_bytes
from climaid.sources.workspace import materialise

MANIFEST = "path string, index_path string, shard long, file long, width long, records long, tokens long"
# Words whose tokens a process remembers; 200 bytes or so each.
REMEMBERED_WORDS = 1_400_000
# Stands between words that are encoded together.
BREAK = "\x01"
PUNCTUATION = string.punctuation.encode()


def masked_crc(data: bytes) -> int:
    """CRC-32 turned and shifted, so that a checksum stored among data that is itself
    checked doesn't cancel out."""
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked_crc(length)), data, struct.pack("<I", masked_crc(data))))


class WordTokens:
    """Token ids of whole texts, encoded word by word.

    For tokenizers that drop white space and never join text across it, nor letters with
    punctuation, such as the word-end BPE files; ``tokenizer_file`` must be one of these.  An
    encoded word is remembered; once half of the room is filled, words not met since it was
    last filled are forgotten.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        self.width = 2 if len(vocabulary) <= 1 << 16 else 4
        self.type = np.dtype(f"<u{self.width}")
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.break_ids = self.ids(BREAK)
        # Tokens that end a word; none if the tokenizer doesn't mark them.
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix := self.tokenizer.model.end_of_word_suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.type)

    def learn(self, words: Iterable[bytes]) -> None:
        """Encode new words.  Letters are encoded apart from the punctuation that closes their
        word, and remembered, since they come back with other punctuation."""
        letters, others, closed = {}, set(), []
        for word in words:
            start = word.rstrip(PUNCTUATION)
            text = start.decode(errors="replace")
            if not normalize("NFC", text).lower().isalpha():  # some letters turn into a letter and a mark
                others.add(word)
                continue
            if start not in self.known:
                letters[start] = text
            if len(start) < len(word):
                closed.append((word, start, word[len(start) :]))
        others.update(end for _, _, end in closed if end not in self.known)
        self.learn_letters(letters)
        self.learn_apart(list(others))
        self.known.update((word, self.known[start] + self.known[end]) for word, start, end in closed)

    def learn_letters(self, words: dict[bytes, str]) -> None:
        """Encode words of letters in one text, cut after the tokens that end a word."""
        ids = self.ids(" ".join(words.values()))
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * self.width
        if len(ends) != len(words):  # the tokenizer takes one of them for several words, or marks no ends
            self.learn_apart(list(words))
            return
        data, ends = ids.tobytes(), ends.tolist()
        self.known.update((w, data[a:b]) for w, a, b in zip(words, [0, *ends], ends))

    def learn_apart(self, words: list[bytes]) -> None:
        """Encode any words: all in one text, which is then cut at the breaks between them.  Words
        that hold a break themselves are encoded alone."""
        together = [w for w in words if BREAK.encode() not in w] if len(self.break_ids) == 1 else []
        for at in range(0, len(together), 10_000):
            part = together[at : at + 10_000]
            ids = self.ids("".join(f"{w.decode(errors='replace')} {BREAK} " for w in part))
            data, ends = ids.tobytes(), np.flatnonzero(ids == self.break_ids[0]) * self.width
            if len(ends) != len(part):
                raise ValueError("the tokenizer joins text across white space")
            starts = [0, *(ends[:-1] + self.width).tolist()]
            self.known.update((w, data[a:b]) for w, a, b in zip(part, starts, ends.tolist()))
        self.known.update((w, self.ids(w.decode(errors="replace")).tobytes()) for w in words if w not in self.known)

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        for at in range(0, len(texts), 64):
            rows = [text.split() for text in texts[at : at + 64]]
            if len(self.known) > REMEMBERED_WORDS // 2:
                self.older, self.known = self.known, {}
            missing = set(chain.from_iterable(rows)).difference(self.known)
            self.known.update((w, self.older[w]) for w in missing if w in self.older)
            self.learn(missing.difference(self.known))
            yield from (b"".join(map(self.known.__getitem__, words)) for words in rows)


TOKENIZERS: dict[str, WordTokens] = {}


def word_tokens(tokenizer_file: str) -> WordTokens:
    """The process's encoder for a tokenizer; its remembered words serve later tasks too."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on every core
    if tokenizer_file not in TOKENIZERS:
        TOKENIZERS[tokenizer_file] = WordTokens(tokenizer_file)
    return TOKENIZERS[tokenizer_file]


def write_token_records(
    documents: DataFrame, folder: str, tokenizer_file: str, end_id: int, file_bytes: int = 512 << 20
) -> DataFrame:
    """Encode every text of ``documents`` (doc_id, text) and write the records in ascending
    doc_id order.  Returns the stored manifest, one row per file, in that order by shard and file.

    Every record ends with ``end_id``, so a null or empty text has that one token.  Rows
    without an id come first and keep a null id (written as the smallest integer); rows that
    repeat an id are all written.  An empty table gives no file.
    """
    rows = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, shard, files, out = word_tokens(tokenizer_file), TaskContext.get().partitionId(), [], None
        end = np.array([end_id], tokens.type).tobytes()

        def commit() -> None:
            out.commit()
            index.write(np.array(offsets, "<u8").tobytes())
            index.commit()
            files.append({"path": out.uri, "index_path": index.uri, "shard": shard, "file": len(files), "width": tokens.width, "records": len(offsets), "tokens": total})

        for batch in batches:
            ids = batch.column("doc_id").fill_null(-(2**63)).to_pylist()
            for doc_id, encoded in zip(ids, tokens.encode(batch.column("text").to_pylist())):
                if out is None:
                    name = f"tokens-{shard:06d}-{len(files):04d}"
                    out, index, offsets, total = ShardFile(folder, f"{name}.bin"), ShardFile(folder, f"{name}.idx"), [], 0
                offsets.append(out.size)
                total += len(encoded) // tokens.width + 1
                out.write(frame(b"".join((struct.pack("<q", doc_id), encoded, end))))
                if out.size >= file_bytes:
                    commit()
                    out = None
        if out is not None:
            commit()
        if files:
            yield pa.RecordBatch.from_pylist(files)

    return materialise(rows.mapInArrow(write, MANIFEST), "token-manifest")


def read_token_records(manifest: DataFrame) -> DataFrame:
    """One row per record: doc_id, the number of tokens before it (``start``), its tokens and
    their CRC-32 as 32-bit integers.  Checksums and the index are verified.

    Only the manifest, a row per file, is summed in one task.
    """
    before = Window.orderBy("shard", "file").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from read_file(file)

    return read_in_parallel(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_file(file: dict, batch_rows: int = 10_000) -> Iterator[pa.RecordBatch]:
    with opened(file["index_path"]) as stream:
        offsets = np.frombuffer(stream.read(), "<u8")
    with opened(file["path"]) as stream:
        start, at, rows = file["start"], 0, []
        for offset in offsets.tolist():
            length, check = struct.unpack("<QI", head := stream.read(12))
            if offset != at or masked_crc(head[:8]) != check:
                raise ValueError(f"damaged frame at byte {at} of {file['path']}")
            data = stream.read(length)
            if struct.unpack("<I", stream.read(4))[0] != masked_crc(data):
                raise ValueError(f"damaged record at byte {at} of {file['path']}")
            at += length + 16
            ids = np.frombuffer(data, f"<u{file['width']}", offset=8)
            doc_id = struct.unpack_from("<q", data)[0]
            rows.append((None if doc_id == -(2**63) else doc_id, start, len(ids), zlib.crc32(ids.astype("<u4"))))
            start += len(ids)
            if len(rows) == batch_rows:
                yield as_batch(rows)
                rows = []
        if rows:
            yield as_batch(rows)


def as_batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])
