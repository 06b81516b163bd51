"""Web archives (WARC 1.1): writing pages, and a splittable reader.

An archive is a row of gzip members, one record each. Archives can be large, so
the reader cuts them into byte ranges. A task looks for the first gzip magic in
its range, proves a candidate by decoding it to a WARC version line, and from
there reads record after record. A record belongs to the range that it starts
in, however far it reaches into the next one.

Files are opened with Arrow's file systems, so archives can lie in any shared
store that Arrow knows (local or mounted folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.llm.storage import sent_if_small, stored
from tillstar.session import fresh_subdir

ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 8 << 20
READ_BYTES = 1 << 20
_MAGIC = b"\x1f\x8b\x08"
_PAGE_ID = "urn:page:"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One gzip member: a response, or a revisit of page `refers_to` without its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", written),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%-._~")))
    if page_id is not None:
        fields.append(("X-Page-ID", f"<{_PAGE_ID}{page_id}>"))
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("X-Refers-To-Page", f"<{_PAGE_ID}{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html); returns path and bytes of each archive.

    Of rows with equal payloads of `least_bytes` or more, the one with the
    smallest page_id is a response and the others revisit it; all other rows are
    responses. A null html is an empty payload. Among repeated page IDs one row
    is the response. A row without page_id is the response only where all its
    equals have none, and then they are all responses, as nothing can refer to
    them. Files of failed attempts are in no returned row, so nobody reads them.
    """
    folder, written = fresh_subdir(pages.sparkSession, "warc"), datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    rows = stored(pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("sha1"),
                               F.monotonically_increasing_id().alias("row")), "pages")
    equal = (rows.where((F.octet_length("html") >= least_bytes) & F.col("page_id").isNotNull())
             .groupBy("sha1").agg(F.min(F.struct("page_id", "row")).alias("first"), F.count("*").alias("n")))
    missing = rows.where("page_id is null").select("sha1").distinct().withColumn("unnamed", F.lit(True))
    shared = stored(equal.join(missing, "sha1", "left").where("n > 1 or unnamed").select("sha1", "first"), "equal-pages")
    revisit = (F.col("first.row") != F.col("row")) & (F.octet_length("html") >= least_bytes)
    records = rows.join(sent_if_small(shared), "sha1", "left").select(
        "page_id", "url", "html", F.when(revisit, F.col("first.page_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        store.create_dir(base, recursive=True)
        stream, name, size = None, "", 0
        for batch in batches:
            for row in zip(*batch.columns, strict=True):
                page_id, url, payload, refers_to = (x.as_py() for x in row)
                if stream is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    stream = store.open_output_stream(f"{base}/{name}", compression=None)
                record = encode_record(page_id, url, payload.encode(), refers_to, written)
                stream.write(record)
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    stream.close()
                    stream = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return stored(records.mapInArrow(write, "path string, bytes long"), "warc-list")


class Record(NamedTuple):
    """A record's offset in its archive, its header fields and its block."""

    offset: int
    fields: dict[str, str]
    block: bytes


def _is_record(data: bytes) -> bool:
    """Whether bytes start a gzip member whose content starts like a WARC record."""
    try:
        return zlib.decompressobj(31).decompress(data, 8).startswith(b"WARC/")
    except zlib.error:
        return False


def read_range(source: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """The records that start at an offset in [start, end)."""
    source.seek(start)
    held, at = b"", start
    while True:  # the first record at or after `start`
        more = source.read(READ_BYTES)
        held += more
        found = held.find(_MAGIC)
        while found >= 0 and at + found < end:
            if more and len(held) - found < 4096:
                break  # too little to decode the header
            if _is_record(held[found:found + 65536]):
                break
            found = held.find(_MAGIC, found + 1)
        if found < 0 or at + found >= end:
            if not more or at + len(held) - 2 >= end:
                return
            at, held = at + max(0, len(held) - 2), held[-2:]
        elif more and len(held) - found < 4096:
            at, held = at + found, held[found:]
        else:
            at, held = at + found, held[found:]
            break
    while at < end:
        unpacker, parts, used = zlib.decompressobj(31), [], 0
        while not unpacker.eof:
            held = held or source.read(READ_BYTES)
            if not held:
                if used:
                    raise ValueError(f"the record at byte {at} is cut off")
                return
            parts.append(unpacker.decompress(held))
            used += len(held) - len(unpacker.unused_data)
            held = unpacker.unused_data
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield Record(at, fields, rest[:int(fields["Content-Length"])])
        at += used


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """A row per record of `archives` (path, bytes): page_id, url, payload, its size and digest, type, refers_to.

    A revisit has no payload of its own; size and digest are those of the full
    payload. An archive of 0 bytes has no records.
    """
    ranges = archives.where("bytes > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def page(fields: dict[str, str], name: str) -> int | None:
        return int(fields[name][1 + len(_PAGE_ID):-1]) if name in fields else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                store, name = _open(path)
                rows, size = [], 0
                with store.open_input_file(name) as source:
                    for record in read_range(source, start, start + split_bytes):
                        http, _, payload = record.block.partition(b"\r\n\r\n")
                        revisit = record.fields["WARC-Type"] == "revisit"
                        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                        rows.append((page(record.fields, "X-Page-ID"), record.fields.get("WARC-Target-URI"),
                                     None if revisit else payload, length if revisit else len(payload),
                                     record.fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                                     else payload_digest(payload),
                                     record.fields["WARC-Type"], page(record.fields, "X-Refers-To-Page")))
                        size += len(payload)
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)
                            rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)

    # One range a row: spread them, as a file list is small and would be read by one task.
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(
        read, "page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long")
