"""Web archives: writing pages as WARC records and reading the files back in splits.

Every record is a gzip member of its own.  A reading task takes a byte range, looks for
gzip's magic bytes, and accepts a place as a record if what it decodes to starts like a
WARC header; bytes that only look like magic do not pass.  It reads the records that
start inside its range, the last one beyond the range's end.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from questlog.llm.staging import Scratch

MAGIC = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
SPLIT_BYTES = 8 << 20
READ_BYTES = 1 << 20
MIN_REVISIT_BYTES = 100      # shorter payloads are stored again: a revisit would not be smaller
PAGE_URN = "urn:page:"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", uri))


def encode_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One response or revisit record as a gzip member; a revisit keeps the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind, body = ("response", http + payload) if refers_to is None else ("revisit", http)
    header = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{PAGE_URN}{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
              f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if url is not None:
        header.append(f"WARC-Target-URI: {quote(url, safe='!#$%&()*+,/:;=?@[]~' + chr(39))}")
    if refers_to is not None:
        header += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    header.append(f"Content-Length: {len(body)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(["WARC/1.1", *header]).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def _fields(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def decode_record(record: bytes) -> dict:
    """Identity, type and payload of a decompressed record."""
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(header)
    http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    refers_to = fields.get("warc-refers-to")
    return {
        "page_id": int(fields["warc-record-id"].strip("<>").removeprefix(PAGE_URN)), "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"], "payload": None if revisit else payload,
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": fields["warc-payload-digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest(),
        "refers_to": int(refers_to.strip("<>").removeprefix(PAGE_URN)) if refers_to else None}


RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def read_member(file: pa.NativeFile, at: int, size: int) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at a place, and where it ends; None if none does."""
    unpack, parts, begin = zlib.decompressobj(31), [], b""
    while at < size and not unpack.eof:
        data = file.read_at(min(READ_BYTES if parts else 1 << 16, size - at), at)
        try:
            parts.append(unpack.decompress(data))
        except zlib.error:
            return None
        begin = begin if len(begin) >= len(VERSION) else begin + parts[-1][:len(VERSION)]
        if not VERSION.startswith(begin[:len(VERSION)]):
            return None
        at += len(data) - len(unpack.unused_data)
    return (b"".join(parts), at) if unpack.eof and begin.startswith(VERSION) else None


def read_range(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Records whose gzip member starts within a byte range."""
    size, at = file.size(), start
    while at < end:
        found = read_member(file, at, size) if file.read_at(min(3, size - at), at) == MAGIC else None
        if found:
            record, at = found
            yield record
            continue
        at += 1
        while at < end:
            data = file.read_at(min(READ_BYTES, end + len(MAGIC) - 1 - at, size - at), at)
            next_at = data.find(MAGIC)
            if next_at >= 0:
                at += next_at
                break
            at += max(len(data) - len(MAGIC) + 1, 1)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``html``, ``digest``, ``refers_to`` as archives; returns each file's path and size.

    A task names its file anew for every attempt, and only files of finished tasks are
    listed, so repeated tasks leave no record twice.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        system.create_dir(path, recursive=True)
        name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to"))):
                    page_id, url, html, digest, refers_to = (v.as_py() for v in page)
                    size += out.write(encode_record(page_id, url, (html or "").encode(), digest, refers_to))
        yield pa.record_batch([pa.array([name]), pa.array([size])], ["name", "size"])

    return pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(run, "name string, size long")


def read_archives(files: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of the listed files of a folder, read in byte ranges of at most ``split_bytes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, start, size in zip(*(batch.column(c).to_pylist() for c in ("name", "start", "size"))):
                rows, held = [], 0
                with system.open_input_file(f"{path}/{name}") as file:
                    for record in read_range(file, start, min(start + split_bytes, size)):
                        rows.append(decode_record(record))
                        held += len(record)
                        if held > 4 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    ranges = files.where("size > 0").select(
        "name", "size", F.explode(F.expr(f"sequence(0L, size - 1, {split_bytes}L)")).alias("start"))
    spread = ranges.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name", "start")
    return spread.mapInArrow(run, "page_id long, url string, record_type string, payload binary, payload_bytes long, "
                                  "payload_digest string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages as web archives in the checkpoint folder and read their records back.

    Of pages with equal payloads of at least 100 bytes, the one with the smallest id is
    stored and the others refer to it; rows that repeat that id are stored too.  A null
    ``html`` is an empty payload, a null ``url`` leaves out the target.  Rows without a
    ``page_id`` cannot be addressed and are left out.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    text = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.where("page_id is not null").select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    keyed = pages.select("page_id", F.sha2(text, 256).alias("digest"), F.octet_length(text).alias("bytes"))
    keyed = scratch.stage(keyed.where(F.col("bytes") >= MIN_REVISIT_BYTES).select("page_id", "digest").distinct(), "digests")
    first = keyed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = keyed.join(first, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to")
    revisits = scratch.stage(revisits, "revisits")
    files = write_archives(pages.withColumn("digest", F.sha2(text, 256)).join(revisits, ["page_id", "digest"], "left"),
                           scratch.path("archives"))
    return read_archives(scratch.stage(files, "files"), scratch.path("archives"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives of the whole ``pages`` table hold."""
    return archive_pages(spark.read.parquet(f"{folder}/pages.parquet")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
