"""Web archives: write pages as WARC 1.1 records, and read archives as a table of payload chunks.

**Writing.** Each task streams its pages into one gzip archive, a member per record, under
a name of its own. A table lists the archives of finished tasks, and
only those are read, so archives of tasks that were lost or ran twice do no harm. A payload that
another page already has is written as a revisit record, which names that page and
keeps the payload's digest and HTTP head, but not the payload.

**Reading.** Each archive is streamed. A payload becomes rows of (record_id, chunk_no) with
at most ``CHUNK`` bytes each, and every row carries the size and the SHA-256 of the payload up
to its end. So a payload of any size is read, checked and passed on without ever being held in
one piece. The last chunk's digest must match the record's header.

The files are opened through ``pyarrow.fs``, so the folder can be on any file system it knows (local or mounted, HDFS, S3, GCS).
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_output_dir, stored

CHUNK = 1 << 20
#: Payloads below this many bytes are always written in full.
LEAST_REVISIT = 100
#: Bytes of chunks that are passed on at once.
BATCH = 8 << 20

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("record_id string, page_id long, target_uri string, record_type string, refers_to long, chunk_no long, "
          "chunk binary, payload_bytes long, payload_digest string, last boolean")


def _open(path: str, mode: str):
    system, inner = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
    if mode == "read":
        return system.open_input_stream(inner)
    system.create_dir(inner.rpartition("/")[0], recursive=True)
    return system.open_output_stream(inner)


def _record_name(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.UUID(hashlib.md5(f'{page_id} {digest}'.encode()).hexdigest())}>"


def write_record(out: BinaryIO, page: dict, payload: memoryview, date: str) -> None:
    """One record; ``page`` has page_id, url, digest and refers_to (None unless another page has the payload)."""
    revisit = page["refers_to"] is not None
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_name(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": _record_name(page["refers_to"], page["digest"]) if revisit else None,
        "Page-ID": page["page_id"],
        "Refers-To-Page-ID": page["refers_to"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(head) + (0 if revisit else len(payload)),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    with gzip.GzipFile(filename="", fileobj=out, mode="wb", compresslevel=1, mtime=0) as member:
        member.write(f"WARC/1.1\r\n{lines}\r\n".encode() + head)
        for at in range(0, 0 if revisit else len(payload), CHUNK):
            member.write(payload[at:at + CHUNK])
        member.write(b"\r\n\r\n")


def _fields(file: BinaryIO) -> dict[str, str]:
    """Header lines up to the empty one."""
    found = {}
    while (line := file.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def read_records(file: BinaryIO, chunk: int = CHUNK) -> Iterator[tuple]:
    """Rows of ``CHUNKS`` for every record of an uncompressed archive stream."""
    while (version := file.readline()):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:80]!r}")
        record, start = _fields(file), file.tell()
        file.readline()
        http = _fields(file)
        left = int(record["content-length"]) - (file.tell() - start)
        number = lambda name: int(record[name]) if name in record else None
        first = (record["warc-record-id"], number("page-id"), record.get("warc-target-uri"), record["warc-type"],
                 number("refers-to-page-id"))
        digest = record["warc-payload-digest"].removeprefix("sha256:")
        if record["warc-type"] == "revisit":
            yield (*first, 0, b"", int(http["content-length"]), digest, True)
        else:
            seen, total, chunk_no = hashlib.sha256(), 0, 0
            while chunk_no == 0 or left:
                part = file.read(min(chunk, left))
                if left and not part:
                    raise EOFError(f"{first[0]} ends early")
                left -= len(part)
                total += len(part)
                seen.update(part)
                if not left and seen.hexdigest() != digest:
                    raise ValueError(f"the payload of {first[0]} does not match its digest")
                yield (*first, chunk_no, part, total, seen.hexdigest(), not left)
                chunk_no += 1
        file.read(4)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html) as archives below ``folder``; returns their (path, records).

    Null html is an empty payload. Of pages with equal payloads of ``LEAST_REVISIT`` bytes or more, the one with
    the smallest page_id is a response and the others revisit it; rows that repeat the smallest page_id are
    responses too. A null page_id is never the smallest.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest"))
    # Stored, so that its size is known when the join below is planned.
    repeated = stored(rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest")
                      .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")
    rows = (rows.join(repeated, "digest", "left")
            .select("page_id", "url", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"),
                    "payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            heads = batch.select(["page_id", "url", "digest", "refers_to"]).to_pylist()
            for page, body in zip(heads, batch.column("payload")):
                out = out or _open(path, "write")
                write_record(out, page, memoryview(body.as_buffer()), date)
                n += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], names=["path", "records"])

    return stored(rows.mapInArrow(run, "path string, records long"), "archives")


def read_archives(archives: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """The chunk table (see ``CHUNKS``) of the archives listed in column ``path``; each is read by one task."""
    kinds = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}[t])
                       for n, t in (c.split() for c in CHUNKS.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with _open(path, "read") as raw, gzip.GzipFile(fileobj=raw) as file:
                    for row in read_records(file, chunk):
                        rows.append(row)
                        held += len(row[6]) + 500
                        if held > BATCH:
                            yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k.type) for c, k in zip(zip(*rows), kinds)], schema=kinds)

    paths = archives.select("path")
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(run, CHUNKS)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives and read them back: page_id, payload size and digest, record type and page revisited."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archives = write_archives(pages, new_output_dir(spark, "warc"))
    return read_archives(archives).where("last").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
