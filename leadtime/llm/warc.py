"""Web archives: WARC files written from a table of pages, and read back however damaged.

Pages with equal payloads are stored once; the others refer to that record.  The reader checks
every record.  Where a check fails it looks for the next member or version line that starts a
sound record, and reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm.text import read_table
from leadtime.session import store_root

RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payloads below this size are always stored.
MIN_SHARED_BYTES = 1000
#: Bytes of payload in one archive, on average.
ARCHIVE_BYTES = 128 << 20
#: Groups of equal payloads above this share of all rows are looked up apart: there are at most as many.
LARGE_GROUP = 1 / 20_000
#: Pages compressed at once in a task.
ROWS = 200

GZIP_START, VERSION_LINE = b"\x1f\x8b\x08", re.compile(rb"WARC/\d\.\d\r\n")
RECORD_START = re.compile(GZIP_START + rb"|WARC/\d\.\d\r\n")


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


# ---------------------------------------------------------------- writing

def shared_payloads(pages: DataFrame, folder: str) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its SHA-1 ``digest``, and ``original``: the largest page id with
    an equal payload of at least ``MIN_SHARED_BYTES``, or the page's own.

    Equal payloads are found by digest and size.  The payloads held by several pages are stored, so
    the planner knows their size when it joins them to the pages.
    """
    spark = pages.sparkSession
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large_enough = F.octet_length("payload") >= MIN_SHARED_BYTES
    (rows.where(large_enough).groupBy("digest", F.octet_length("payload").alias("size"))
     .agg(F.count(F.lit(1)).alias("pages"), F.max("page_id").alias("original")).where("pages > 1")
     .write.parquet(f"{folder}/shared"))
    shared = spark.read.parquet(f"{folder}/shared")
    limit = shared.agg(F.coalesce(F.sum("pages"), F.lit(0)) * LARGE_GROUP).first()[0]
    # A page of a large group doesn't travel to the others, and one without a group to nobody.
    large = shared.where(F.col("pages") > limit).select(
        F.col("digest").alias("large_digest"), F.col("size").alias("large_size"), F.col("original").alias("of_large"))
    small = shared.where(F.col("pages") <= limit).select(F.concat("digest", F.lit("/"), "size").alias("key"),
                                                         F.col("original").alias("of_small"))
    size = F.octet_length("payload")
    found = rows.join(F.broadcast(large), (F.col("digest") == F.col("large_digest")) & (size == F.col("large_size")), "left")
    key = F.when(F.col("large_digest").isNull() & large_enough, F.concat("digest", F.lit("/"), size)).otherwise(
        F.concat(F.lit("page "), F.xxhash64("page_id", "url")))
    return found.withColumn("key", key).join(small, "key", "left").select(
        "page_id", "url", "payload", "digest", F.coalesce("of_large", "of_small", "page_id").alias("original"))


def record_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:x-page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_warc(pages: DataFrame, folder: str, captured: dt.datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to archives in ``folder``/archives.

    Every record is a gzip member of its own.  The block is an HTTP response; a revisit holds its
    header only, which states the length of the payload.  A null html is an empty payload; blanks
    and line breaks in an address are escaped.  Rows that repeat a page id each get a record.
    """
    rows = shared_payloads(pages, folder)
    size = F.octet_length("payload")
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 1
    date = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    address = F.regexp_replace(F.coalesce("url", F.lit("urn:x-page:unknown")), r"[\x00-\x20\x7F]+", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit("\r\n\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, REVISIT).otherwise(RESPONSE),
        F.lit("\r\nWARC-Record-ID: "), record_uri(F.col("page_id")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), address,
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(revisit, F.concat(F.lit(f"\r\nWARC-Profile: {SAME_PAYLOAD}\r\nWARC-Refers-To: "),
                                 record_uri(F.col("original")))).otherwise(""),
        F.lit("\r\nContent-Length: "), (F.length(http) + F.when(revisit, 0).otherwise(size)).cast("string"),
        F.lit("\r\n\r\n"), http)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                some = batch.iloc[at:at + ROWS]
                yield pd.DataFrame({"record": [gzip_member(head.encode() + (body or b"") + b"\r\n\r\n")
                                               for head, body in zip(some["header"], some["body"])]})

    # Spark's text files put a separator behind each row.  An empty gzip member is one that readers skip.
    (rows.select(header.alias("header"), F.when(~revisit, F.col("payload")).alias("body"))
     .mapInPandas(pack, "record binary").select(F.col("record").cast("string"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", gzip_member(b"").decode("latin-1"))
     .option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / mean))).text(f"{folder}/archives"))


# ---------------------------------------------------------------- reading

def parse_record(data: bytes, at: int) -> tuple[dict, bytes, int]:
    """Headers (names in lower case), block and end of the record at ``at``; ValueError if it isn't sound."""
    if not VERSION_LINE.match(data, at):
        raise ValueError("no version line")
    blank = data.find(b"\r\n\r\n", at)
    if blank < 0:
        raise ValueError("header without end")
    lines = re.sub(rb"\r\n[ \t]+", b" ", data[at:blank]).decode("utf-8", "replace").split("\r\n")[1:]
    headers = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no length")
    end = blank + 4 + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("length doesn't fit")
    return headers, data[blank + 4:end], end + 4


def described(headers: dict, block: bytes) -> dict:
    """A record as a row; ValueError if its payload doesn't fit the digest stated.

    The payload of an HTTP response is its body.  A revisit's length is the one that its HTTP
    header states, its digest the stated one.
    """
    payload, size = block, len(block)
    kind = headers.get("warc-type")
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(stated[1]) if kind == REVISIT and stated else len(payload)
    name, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if name.lower() != "sha1":
        digest = None
    elif len(digest) == 32:
        digest = base64.b32decode(digest.upper()).hex()
    if kind != REVISIT:
        own = hashlib.sha1(payload).hexdigest()
        if digest and digest.lower() != own:
            raise ValueError("payload doesn't fit its digest")
        digest = own
    return {"record_type": kind, "record_id": headers.get("warc-record-id"), "target_uri": headers.get("warc-target-uri"),
            "refers_to": headers.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest,
            "payload": None if kind == REVISIT else payload}


def member(data: memoryview, at: int) -> tuple[bytes, int]:
    """The content and end of the gzip member at ``at``; ValueError if it is damaged."""
    unpacker, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unpacker.eof:
            if end >= len(data):
                raise ValueError("member without end")
            parts.append(unpacker.decompress(data[end:end + 8192]))
            end += 8192
    except zlib.error as problem:
        raise ValueError(str(problem)) from problem
    return b"".join(parts), min(end, len(data)) - len(unpacker.unused_data)


def read_at(data: bytes, at: int, packed: bool) -> tuple[int, list[dict | str]]:
    """End and rows of the record, or the gzip member of records, at ``at``; ValueError if it is damaged."""
    if packed and data.startswith(GZIP_START, at):
        content, end = member(memoryview(data), at)
        return end, [row for _, _, row in records(content, packed=False)]
    headers, block, end = parse_record(data, at)
    return end, [described(headers, block)]


def records(data: bytes, packed: bool = True) -> Iterator[tuple[int, int, dict | str]]:
    """Start, end and row of every sound record of an archive; for a gap, the failed check.

    A gap reaches to the next member or version line at which a sound record starts.  Records of a
    member (``packed`` archives) have the member's place; damage inside a sound member costs that
    part of it only.
    """
    at = 0
    while at < len(data):
        try:
            end, rows = read_at(data, at, packed)
        except ValueError as problem:
            end, rows = len(data), [str(problem)]
            for start in RECORD_START.finditer(data, at + 1):
                try:
                    found = read_at(data, start.start(), packed)[1]
                except ValueError:
                    continue
                if not found or isinstance(found[0], dict):
                    end = start.start()
                    break
        for row in rows:
            yield at, end, row
        at = end


ROW = ("record_type string, record_id string, target_uri string, refers_to string, payload_bytes long, "
       "payload_digest string, payload binary")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row for each record and each gap of the archives in ``path``.

    ``file``, ``start`` and ``length`` say where it lies.  ``problem`` is null for a record; for a gap it
    names the failed check, and all columns of the record are null.  ``payload`` is null for revisits,
    and for all records without ``payloads``.  Each task holds one archive in memory at a time.  An
    empty archive gives no rows.
    """
    names = [column.split()[0] for column in ROW.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, data in zip(batch["path"], batch["content"]):
                rows, held = [], 0
                for start, end, row in records(data):
                    record, problem = (row, None) if isinstance(row, dict) else ({}, row)
                    if not payloads:
                        record.pop("payload", None)
                    rows.append((file, start, end - start, problem, *[record.get(name) for name in names]))
                    held += len(record.get("payload") or b"") + 500
                    if held > 16 << 20:
                        yield table(rows)
                        rows, held = [], 0
                yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        found = pd.DataFrame(rows, columns=["file", "start", "length", "problem", *names])
        return found.astype({"payload_bytes": "Int64"})

    archives = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    # One archive in a batch: content goes to Python whole.
    return archives.where("length > 0").select("path", "content").mapInPandas(
        read, f"file string, start long, length long, problem string, {ROW}")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The ``pages`` table written to web archives in a new folder of the shared store and read back."""
    target = f"{store_root(spark)}/web-archives-{uuid.uuid4().hex}"
    write_warc(read_table(spark, folder, "pages"), target)
    page = [F.regexp_extract(c, r"^<urn:x-page:(-?\d+)>$", 1).try_cast("long").alias(name)
            for c, name in (("record_id", "page_id"), ("refers_to", "refers_to"))]
    return read_warc(spark, f"{target}/archives", payloads=False).where("problem is null").select(
        page[0], "payload_bytes", "payload_digest", "record_type", page[1])
