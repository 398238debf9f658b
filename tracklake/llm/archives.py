"""Web archives: WARC records in ZIP packages, written and read by tasks.

A package is a ZIP file with two stored (uncompressed) members: the WARC file, in
which every record is a gzip member of its own, and an index with the place of every
record. The reader parses the central directory, ZIP64 included, finds both members,
and reads records by byte range; nothing is unpacked to disk.
"""

from __future__ import annotations

import gzip
import hashlib
import itertools
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.texts import slices
from tracklake.session import prepare
from tracklake.sources.filesystem import open_output, open_uri, resolve
from tracklake.sources.warehouse import fresh_location, snapshot

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
LEAST_REVISIT_BYTES = 100
PACKAGE_BYTES = 512 << 20
_READ_BYTES = 4 << 20
_BIG = 0xFFFFFFFF
_WARC_TIME = "2026-01-01T00:00:00Z"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record (headers only) if the payload stands in another page's record."""
    digest = hashlib.sha256(payload).hexdigest()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {_WARC_TIME}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url:
        lines.append(f"WARC-Target-URI: {' '.join(url.split())}")
    if refers_to is not None:
        lines.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        lines.append(f"WARC-Refers-To: <urn:page:{refers_to}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(record: bytes) -> dict:
    """The page columns of a WARC record; raises ValueError if a payload doesn't match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    kind = fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    page, other = (fields.get(k, "")[10:-1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return {
        "page_id": int(page) if page else None, "payload_bytes": size, "payload_digest": digest,
        "record_type": kind, "refers_to": int(other) if other else None,
    }


def write_package(out: BinaryIO, records: Iterator[tuple[int | None, bytes]], most_bytes: int = PACKAGE_BYTES) -> int:
    """Write records to a ZIP package until it holds ``most_bytes``; returns how many."""
    index, at = [], 0
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
            for page_id, record in records:
                packed = gzip.compress(record, 4, mtime=0)
                member.write(packed)
                index.append(json.dumps({"page": page_id, "offset": at, "length": len(packed)}))
                at += len(packed)
                if at >= most_bytes:
                    break
        package.writestr(INDEX_MEMBER, "\n".join(index))
    return len(index)


def members(source: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of every stored member of a ZIP file of ``size`` bytes."""

    def read(at: int, n: int) -> bytes:
        source.seek(at)
        return source.read(n)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no central directory")
    count, length, start = struct.unpack("<10xHII2x", tail[end : end + 22])
    if count == 0xFFFF or _BIG in (length, start):
        (at,) = struct.unpack("<8xQ4x", read(tail_at + end - 20, 20))
        count, length, start = struct.unpack("<32xQQQ", read(at, 56))
    directory, at, found = read(start, length), 0, {}
    for _ in range(count):
        method, packed, full, n_name, n_extra, n_comment, offset = struct.unpack("<4x6xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                full, packed, offset = (next(wide) if v == _BIG else v for v in (full, packed, offset))
            extra = extra[4 + n :]
        if method == 0:
            n_name_here, n_extra_here = struct.unpack("<26xHH", read(offset, 30))
            found[name] = (offset + 30 + n_name_here + n_extra_here, packed)
        at += 46 + n_name + n_extra + n_comment
    return found


def read_package(source: BinaryIO, size: int) -> Iterator[bytes]:
    """All records of a package in index order, by ranges of about ``_READ_BYTES``."""
    places = members(source, size)
    start, length = places[INDEX_MEMBER]
    source.seek(start)
    index = [json.loads(line) for line in source.read(length).splitlines()]
    base, _ = places[WARC_MEMBER]
    k = 0
    while k < len(index):
        first, stop = index[k]["offset"], k
        while stop < len(index) and (stop == k or index[stop]["offset"] + index[stop]["length"] - first <= _READ_BYTES):
            stop += 1
        source.seek(base + first)
        data = source.read(index[stop - 1]["offset"] + index[stop - 1]["length"] - first)
        for entry in index[k:stop]:
            yield gzip.decompress(data[entry["offset"] - first : entry["offset"] - first + entry["length"]])
        k = stop


def write_archives(spark: SparkSession, pages: DataFrame, root: str, most_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write every row of ``pages(page_id, url, html)`` to packages under ``root``; returns (path, records).

    A task starts a new package when one holds ``most_bytes``.

    Of equal payloads of at least 100 bytes, only the page with the smallest
    page_id gets a response record, the others revisit it. A null html is an empty
    payload. Rows repeated under that smallest page_id are all responses, and so are pages without page_id.
    Package names are unique for each attempt of a task, and the result only lists those of
    tasks that succeeded, so a lost executor leaves no half-written package in it.
    """
    prepare(spark)
    folder = resolve(spark, root)
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    )
    digest = F.sha2(F.encode("html", "utf-8"), 256)
    shared = pages.filter(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy(digest.alias("digest"))
    shared = shared.agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).filter("n > 1").drop("n")
    shared = snapshot(spark, shared, "shared-payloads")
    revisit = F.when(F.col("page_id") > F.col("first_page"), F.col("first_page"))
    rows = pages.withColumn("digest", digest).join(shared, "digest", "left").select("page_id", "url", "html", revisit.alias("refers_to"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[int | None, bytes]]:
            for batch in batches:
                for part in slices(batch, "html"):
                    for r in part.to_pylist():
                        yield r["page_id"], warc_record(r["page_id"], r["url"], r["html"].encode(), r["refers_to"])

        left = records()
        while (first := next(left, None)) is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            with open_output(path) as out:
                # chain(), unlike a generator, leaves ``left`` open when a full package drops it.
                n = write_package(out, itertools.chain([first], left), most_bytes)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return snapshot(spark, rows.mapInArrow(work, "path string, records long"), "packages")


def read_archives(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record in ``packages(path)``."""
    prepare(spark)
    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                fs, inner = open_uri(path)
                with fs.open_input_file(inner) as source:
                    rows = []
                    for record in read_package(source, source.size()):
                        rows.append(read_record(record))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    # A stated number of partitions keeps Spark from merging the small listing into one task.
    return packages.select("path").repartition(max(1, packages.count()), "path").mapInArrow(
        work, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archive_and_read_back(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The records of ``pages`` after a round trip through packages in the shared checkpoint folder."""
    return read_archives(spark, write_archives(spark, pages, fresh_location(spark, "web-archive")))
