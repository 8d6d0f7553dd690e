"""WARC archives: one gzip member per record, written by Spark and read back in byte ranges.

Writing goes through Spark's own file writer, so any file system that Spark
reaches will do and a repeated task leaves no half-written file. That writer
puts a separator after each row; every member here ends in a zero byte (the top
byte of its length field), and that byte is given as the separator.

Reading splits each archive into byte ranges. A task looks for the gzip magic in
its range, opens each place found and keeps it only if the start of a WARC
header comes out, and owns the records that start inside its range, reading past
the end to finish the last one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteprofile.llm.common import read
from siteprofile.session import fresh_dir, stored

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 32 << 20
BLOCK = 1 << 20
DATE = "2024-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id {id}, url string, payload_bytes long, payload_digest string, record_type string, refers_to {id}"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def gzip_member(data: bytes) -> bytes:
    """One gzip member; an empty one follows if the last byte would not be zero (data from 16 MB on)."""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = squeeze.compress(data) + squeeze.flush()
    return member if member[-1] == 0 else member + gzip_member(b"")


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response record, or a revisit that keeps the HTTP header but not the payload."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if url is not None:
        head.insert(4, f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=~')}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return gzip_member("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n")


def with_digests(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``html`` with the payload's digest and size in bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes = [], []
            for html in batch.column(2):
                payload = (html.as_py() or "").encode()
                digests.append(payload_digest(payload))
                sizes.append(len(payload))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.string()), pa.array(sizes, pa.int64())], [*batch.schema.names, "digest", "size"])

    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kind}, url string, html string, digest string, size long")


def write_archives(pages: DataFrame, smallest: int = 0) -> str:
    """Write one record per row of ``pages`` and return the folder of the archives.

    Of the rows with equal payloads of at least ``smallest`` bytes, that with the
    largest ``page_id`` carries the payload and the others refer to it. Rows that
    repeat this largest id are responses too. A null ``html`` is an empty
    payload; a null ``page_id`` is never referred to. Only digests are shuffled
    to find the repeated payloads; pages move only if those are too many for a
    broadcast.
    """
    first = (
        with_digests(pages)
        .where(F.col("size") >= smallest)
        .groupBy("digest")
        .agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 and kept_id is not null")
        .drop("n")
    )
    marked = with_digests(pages).join(stored(first, "warc-repeated"), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("kept_id")), F.col("kept_id")).alias("refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 64):
                records = [
                    warc_record(r["page_id"], r["url"], (r["html"] or "").encode(), r["digest"], r["refers_to"])[:-1]
                    for r in batch.slice(lo, 64).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    path = fresh_dir(pages.sparkSession, "warc")
    members = marked.select("page_id", "url", "html", "digest", refers_to).mapInArrow(run, "record binary")
    members.select(F.col("record").cast("string")).write.option("lineSep", "\0").text(path)
    return path


class _Window:
    """Bytes of an open file from a moving start, read block by block."""

    def __init__(self, file, at: int):
        self.file, self.at, self.data = file, at, b""
        file.seek(at)

    def more(self) -> bool:
        block = self.file.read(BLOCK)
        self.data += block
        return bool(block)

    def drop(self, n: int) -> None:
        self.at += n
        self.data = self.data[n:]


def members(file, lo: int, hi: int) -> Iterator[bytes]:
    """The contents of the WARC records whose gzip member starts in ``[lo, hi)``."""
    view = _Window(file, lo)
    while view.at < hi:
        found = view.data.find(MAGIC)
        if found < 0:
            view.drop(max(0, len(view.data) - len(MAGIC) + 1))
            if not view.more():
                return
            continue
        view.drop(found)
        if view.at >= hi:
            return
        while len(view.data) < 512 and view.more():
            pass
        unzip, out = zlib.decompressobj(31), []
        try:
            if not unzip.decompress(view.data[:512], 8).startswith(b"WARC/1.1"[: 8]):
                raise zlib.error
            unzip = zlib.decompressobj(31)
            fed = view.data
            out.append(unzip.decompress(fed))
            while not unzip.eof:
                fed = file.read(BLOCK)
                if not fed:
                    raise zlib.error
                out.append(unzip.decompress(fed))
        except zlib.error:
            # The magic stood inside other data: go on behind it, from the file if blocks were used up.
            if out:
                view = _Window(file, view.at + 1)
            else:
                view.drop(1)
            continue
        view.at, view.data = file.tell() - len(unzip.unused_data), unzip.unused_data
        yield b"".join(out)


def parse_record(record: bytes) -> dict:
    """Fields of a record; the digest of a response is worked out anew from its payload."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    page = re.search(r"page:(-?\d*)>", fields["WARC-Record-ID"])[1]
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": int(page) if page else None,
        "url": None if url is None else unquote(url),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "record_type": fields["WARC-Type"],
        "refers_to": int(re.search(r"page:(-?\d+)>", fields["WARC-Refers-To"])[1]) if revisit else None,
    }


def read_archives(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES, id_type: str = "bigint") -> DataFrame:
    """One row per record of the archives in ``path``, which may be anywhere that pyarrow's file systems reach."""
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("lo"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                system, name = fs.FileSystem.from_uri(part["path"].replace("file:///", "file:/").replace("file:/", "file:///"))
                with system.open_input_file(name) as file:
                    rows = []
                    for record in members(file, part["lo"], part["lo"] + range_bytes):
                        rows.append(parse_record(record))
                        if len(rows) == 1000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                    yield pa.RecordBatch.from_pylist(rows, schema)

    ids = pa.int32() if id_type == "int" else pa.int64()
    schema = pa.schema([("page_id", ids), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", ids)])
    # Rows that name ranges are tiny. With a stated number of partitions Spark does not merge them into a few tasks.
    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, RECORD.format(id=id_type))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then list the records as read back from the archives."""
    pages = read(spark, folder, "pages")
    found = read_archives(spark, write_archives(pages), id_type=pages.schema["page_id"].dataType.simpleString())
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
