"""Web archives: write pages as sharded WARC files and read them back.

Shards are ranges of page ids, cut at ids that a hash picks, so the same pages always give
the same files, whatever the cluster.  Within a shard records stand in id order, each its
own gzip member, and a new file starts once the current one has reached its compressed size.

A page whose payload another page already holds is written as a ``revisit`` record: it has
the headers, the digest and a reference, but not the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaid.llm.shards import ShardFile, opened, read_in_parallel
from climaid.llm.text import text_bytes
from climaid.sources.workspace import materialise

MANIFEST = "path string, shard long, file long, first_id long, last_id long, records long, bytes long, sha1 string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
NAMESPACE = uuid.UUID("8f0c2c0e-6f3c-5b52-9a53-1d6a3f1f6f0b")
# Ids looked at per shard to place the shard's first id.
IDS_PER_SHARD = 64
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    shard_bytes: int = 1 << 30,
    file_bytes: int = 256 << 20,
    revisit_bytes: int = 0,
) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to WARC files under ``folder``.

    Returns the manifest, one row per file; it is stored, so the files are written once.
    ``shard_bytes`` is the uncompressed size a task handles, ``file_bytes`` the compressed
    size at which a file is closed.  Of pages with equal payloads of at least
    ``revisit_bytes`` bytes, the one with the smallest id keeps the payload.

    A null html is an empty payload, a null url an empty address.  A row without an id
    refers to the page that holds its payload, but is never referred to.  Of rows that
    repeat id and payload, the first keeps the payload.  An empty table gives no file.
    """
    page = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"),
        text_bytes("html").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    keys = materialise(page.select("page_id", "digest", F.length("payload").alias("size")), "page-keys")
    starts = shard_starts(keys, shard_bytes)

    holders = (
        keys.where(F.col("size") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("holder"), F.count("*").alias("n"))
        .where("n > 1 and holder is not null")
    )
    notes = (
        keys.join(holders, "digest")
        .where(~F.col("page_id").eqNullSafe(F.col("holder")))
        .select("page_id", F.lit("").alias("url"), F.lit(None).cast("binary").alias("payload"), "digest", "holder")
        .distinct()
    )

    @F.arrow_udf("int")
    def shard_of(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(starts, ids.fill_null(-(2**63)).to_numpy(zero_copy_only=False), side="right")
        return pa.array(found, pa.int32())

    rows = (
        page.withColumn("holder", F.lit(None).cast("long"))
        .unionByName(notes)
        .withColumn("shard", shard_of("page_id"))
        .repartition(len(starts) + 1, "shard")
        .sortWithinPartitions("shard", "page_id", "digest", F.col("payload").isNotNull(), "url")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = ArchiveWriter(folder, captured_at, file_bytes, revisit_bytes)
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "page_id", "url", "payload", "digest", "holder"))):
                writer.add(*row)
        writer.close()
        if writer.files:
            yield pa.RecordBatch.from_pylist(writer.files)

    return materialise(rows.mapInArrow(write, MANIFEST), "archive-manifest")


def shard_starts(keys: DataFrame, shard_bytes: int) -> np.ndarray:
    """First ids of all shards but the lowest.  A hash picks the ids to look at, about
    ``IDS_PER_SHARD`` for each shard, so their number is bounded by that of the shards."""
    total = keys.agg(F.count("page_id").alias("n"), F.sum("size").alias("size")).first()
    shards = -(-(total["size"] or 0) // shard_bytes)
    if shards < 2:
        return np.array([], np.int64)
    keep = min(1.0, IDS_PER_SHARD * shards / max(total["n"], 1))
    picked = keys.where(F.pmod(F.xxhash64("page_id"), F.lit(1 << 20)) < int(keep * (1 << 20)) + 1)
    ids = np.sort(np.array([r[0] for r in picked.select("page_id").where("page_id is not null").collect()], np.int64))
    return np.unique(ids[np.arange(1, shards) * len(ids) // shards]) if len(ids) else ids


class ArchiveWriter:
    """Writes one task's records in the order given and lists the files it committed."""

    def __init__(self, folder: str, captured_at: str, file_bytes: int, revisit_bytes: int):
        self.folder, self.captured_at = folder, captured_at
        self.file_bytes, self.revisit_bytes = file_bytes, revisit_bytes
        self.files: list[dict] = []
        self.out: ShardFile | None = None
        self.shard, self.number = None, 0
        self.holder = self.last = None

    def add(self, shard: int, page_id: int | None, url: str, payload: bytes | None, digest: str, holder: int | None) -> None:
        key = (page_id, digest)
        if payload is None:  # a note: who holds the payload of the rows that follow with this key
            self.holder = (key, holder)
            return
        if shard != self.shard:
            self.close()
            self.shard, self.number = shard, 0
        refers_to = self.holder[1] if self.holder and self.holder[0] == key else None
        if refers_to is None and page_id is not None and key == self.last and len(payload) >= self.revisit_bytes:
            refers_to = page_id
        self.last = key
        if self.out is None:
            self.open(page_id)
        member = zlib.compressobj(6, zlib.DEFLATED, 31)
        data = member.compress(record(page_id, url, payload, digest, refers_to, self.captured_at)) + member.flush()
        self.out.write(data)
        self.sha1.update(data)
        self.entry["last_id"] = page_id
        self.entry["records"] += 1
        if self.out.size >= self.file_bytes:
            self.close()

    def open(self, page_id: int | None) -> None:
        self.out = ShardFile(self.folder, f"pages-{self.shard:06d}-{self.number:04d}.warc.gz")
        self.sha1 = hashlib.sha1()
        self.entry = {"path": self.out.uri, "shard": self.shard, "file": self.number, "first_id": page_id, "last_id": page_id, "records": 0}
        self.number += 1

    def close(self) -> None:
        if self.out is not None:
            self.out.commit()
            self.files.append(self.entry | {"bytes": self.out.size, "sha1": self.sha1.hexdigest()})
            self.out = None


def record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{page_id}:{digest}')}>"


def record(page_id: int | None, url: str, payload: bytes, digest: str, refers_to: int | None, captured_at: str) -> bytes:
    """One WARC record with fresh headers: lengths and digests are those of this payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", record_id(page_id, digest)),
        ("WARC-Date", captured_at),
        ("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)),
        ("WARC-Payload-Digest", f"sha1:{base32(bytes.fromhex(digest))}"),
        ("WARC-Block-Digest", f"sha1:{base32(hashlib.sha1(block).digest())}"),
        ("Page-ID", "" if page_id is None else str(page_id)),
    ]
    if refers_to is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", record_id(refers_to, digest)), ("Refers-To-Page-ID", str(refers_to))]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def read_archives(manifest: DataFrame) -> DataFrame:
    """Every record of the manifest's files, with block and payload digests verified."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for row in records(path):
                    rows.append(row)
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read_in_parallel(manifest.select("path")).mapInArrow(read, RECORDS)


def headers(stream: gzip.GzipFile) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def records(path: str) -> Iterator[dict]:
    with opened(path) as raw, gzip.GzipFile(fileobj=raw) as stream:
        while stream.readline():  # the version line; none is left at the end of the file
            fields = headers(stream)
            block = stream.read(int(fields["content-length"]))
            stream.read(4)
            if f"sha1:{base32(hashlib.sha1(block).digest())}" != fields["warc-block-digest"]:
                raise ValueError(f"damaged record {fields['warc-record-id']} in {path}")
            http, _, payload = block.partition(b"\r\n\r\n")
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
            if fields["warc-type"] == "response" and (len(payload) != size or base32(hashlib.sha1(payload).digest()) != digest):
                raise ValueError(f"damaged payload of {fields['warc-record-id']} in {path}")
            yield {
                "page_id": int(fields["page-id"]) if fields["page-id"] else None,
                "payload_bytes": size,
                "payload_digest": digest,
                "record_type": fields["warc-type"],
                "refers_to": int(fields["refers-to-page-id"]) if "refers-to-page-id" in fields else None,
                "url": fields["warc-target-uri"],
            }
