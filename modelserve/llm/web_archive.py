"""Web captures in WARC files: writing with revisits, and reading back by transaction.

A capture is three records: the request, the response and metadata.  The request
and the metadata name the response in ``WARC-Concurrent-To``.  A payload that was
stored before is not stored again: its capture has a ``revisit`` record instead,
with the digest and the length of the payload.  Records are compressed one by one,
so a reader can start at any of them.

Reading joins the records of a transaction again through those identifiers and
returns one nested row per capture, whatever files its records are in.

Files are named by the attempt of the task that wrote them, and only those of
attempts that succeeded are listed and read.

Defined cases: a null payload is empty; a null url leaves the header out; captures
that repeat keep records of their own; a transaction without a response or revisit
record gives no row, one without a request or metadata has an empty list there.
"""

from __future__ import annotations

import gzip
import hashlib
import urllib.parse
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelserve.llm.storage import new_folder, open_store, stored

LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = (
    "record_id string, record_type string, concurrent_to string, target_uri string,"
    " payload_digest string, payload_bytes bigint, header string, payload binary"
)
CALM_LEVEL = 4


def _record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}"]
    lines += [f"{name}: {value}" for name, value in headers.items() if value is not None]
    lines.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", CALM_LEVEL, mtime=0)


def capture_records(page_id: int | None, url: str | None, payload: bytes, digest: str, revisit: bool) -> bytes:
    """The three records of one capture."""
    uri = None if url is None else urllib.parse.quote(url, safe="/:?#[]@!$&'()*+,;=%~")
    host = urllib.parse.urlsplit(uri or "").netloc if uri and "[" not in uri and "]" not in uri else ""
    main, own, more = (f"<urn:uuid:{uuid.uuid4()}>" for _ in range(3))
    shared = {"WARC-Date": datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"), "WARC-Target-URI": uri}
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    response = {
        "WARC-Record-ID": main,
        **shared,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if revisit:
        response["WARC-Profile"] = REVISIT_PROFILE
    aside = {**shared, "WARC-Concurrent-To": main}
    return b"".join((
        _record("request", {"WARC-Record-ID": own, **aside,
                            "Content-Type": "application/http;msgtype=request"},
                f"GET {uri or '/'} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()),
        _record("revisit" if revisit else "response", response, http + (b"" if revisit else payload)),
        _record("metadata", {"WARC-Record-ID": more, **aside,
                             "Content-Type": "application/warc-fields"},
                b"" if page_id is None else f"page-id: {page_id}\r\n".encode()),
    ))


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write one archive per task from (page_id, url, html); returns the table of files.

    Of equal payloads of at least ``LEAST_REVISIT_BYTES`` the one with the smallest
    ``page_id`` is stored, and the others revisit it.
    """
    folder = folder or new_folder(pages.sparkSession, "web-archive")
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    whole = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    first = (
        whole.where(F.octet_length("payload") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    rows = whole.join(first, "digest", "left").select(
        "page_id", "url", "payload", "digest", revisit.alias("revisit")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, captures = f"{folder}/captures-{uuid.uuid4().hex}.warc.gz", 0
        store, local = open_store(path)
        store.create_dir(local.rpartition("/")[0], recursive=True)
        with store.open_output_stream(local, compression=None) as out:
            for batch in batches:
                for i in range(batch.num_rows):
                    out.write(capture_records(*(column[i].as_py() for column in batch.columns)))
                captures += batch.num_rows
        yield pa.record_batch([pa.array([path]), pa.array([captures], pa.int64())], ["file", "captures"])

    return stored(rows.mapInArrow(write, "file string, captures bigint"), "archive-files")


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the empty line, names in lower case."""
    found = {}
    for line in lines:
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def parse_records(stream: BinaryIO) -> Iterator[tuple]:
    """The records of an uncompressed WARC stream, as rows of ``RECORD``."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = _headers(iter(stream.readline, b""))
        length = int(headers["content-length"])
        block = stream.read(length)
        if len(block) != length:
            raise ValueError(f"record {headers.get('warc-record-id')} is cut short")
        kind, payload, size = headers["warc-type"], None, None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
        if headers.get("content-type", "").startswith("application/http"):
            head, _, body = block.partition(b"\r\n\r\n")
            declared = _headers(iter(head.split(b"\r\n")[1:])).get("content-length")
            size = int(declared) if declared else len(body)
            payload, block = (body if kind == "response" else None), head
            if payload is not None and digest and hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"record {headers['warc-record-id']} does not match its digest")
        yield (
            headers["warc-record-id"], kind, headers.get("warc-concurrent-to"),
            headers.get("warc-target-uri"), digest, size, block.decode("utf-8", "replace"), payload,
        )


def read_records(files: DataFrame) -> DataFrame:
    """All records of the archives named in the column ``file``."""
    names = [field.split()[0] for field in RECORD.split(",")]
    kinds = [*[pa.string()] * 5, pa.int64(), pa.string(), pa.binary()]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (name for batch in batches for name in batch["file"].to_pylist()):
            store, local = open_store(path)
            rows, size = [], 0
            with store.open_input_stream(local, compression=None) as raw, gzip.open(raw) as stream:
                for row in parse_records(stream):
                    rows.append(row)
                    size += len(row[-1] or b"")
                    if len(rows) >= 3000 or size > 1 << 24:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    # A stated number of partitions keeps files apart that are small to list but long to read.
    return files.select("file").repartition(max(1, files.count()), "file").mapInArrow(read, RECORD)


def captures(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """One nested row per capture: ``response`` with its ``requests`` and ``metadata``.

    Every payload is read and checked against its digest.  Without ``with_payload`` it
    is left out of the rows and never stored or shuffled.
    """
    records = read_records(files)
    if not with_payload:
        records = records.withColumn("payload", F.lit(None).cast("binary"))
    records = stored(records, "archive-records")

    def beside(kind: str, name: str) -> DataFrame:
        return (
            records.where(F.col("record_type") == kind)
            .groupBy(F.col("concurrent_to").alias("record_id"))
            .agg(F.collect_list(F.struct(F.col("record_id").alias("id"), "target_uri", "header")).alias(name))
        )

    empty = F.array().cast("array<struct<id: string, target_uri: string, header: string>>")
    return (
        records.where(F.col("record_type").isin("response", "revisit"))
        .join(beside("request", "requests"), "record_id", "left")
        .join(beside("metadata", "metadata"), "record_id", "left")
        .select(
            F.struct("record_id", "record_type", "target_uri", "payload_digest", "payload_bytes",
                     "header", "payload").alias("response"),
            F.coalesce("requests", empty).alias("requests"),
            F.coalesce("metadata", empty).alias("metadata"),
        )
    )
