"""Write web pages into WARC archives and read archives back.

Long records are cut into segments: the first keeps the record's type, the others are
continuation records that name it as their origin. Reading groups segments by origin, orders
them by number, verifies the total length and decodes the chunked transfer framing.

Archives of any writer can be read, of WARC/1.0 and 1.1. Spark splits files at the beginning of the
version line; where a payload holds that text too, the record's ``Content-Length`` tells, and its
parts are joined again. A compressed file is read by one task, one record at a time.

A null page body is empty, and a page without an address is filed under its own identifier. Pages
are written as often as they occur; a body is held whole by one task. A record whose segments are
missing or cut short comes back with ``complete`` false and without a payload.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.session import checkpoint_root, work_folder

VERSION = "WARC/1.1\r\n"
# What the version lines of all records begin with.
RECORD_START = "WARC/1."
BLANK = "\r\n\r\n"
CHUNK_CHARS = 8_192
SEGMENT_CHARS = 32_768
# Bytes of records that are handed on at once.
BATCH_BYTES = 8_000_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked" + BLANK


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 of the SHA-1: every five hexadecimal digits are four of base 32."""
    digits = [
        F.lpad(F.conv(F.substring(F.sha1(payload), start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)
    ]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def chunked(body: str) -> str:
    """The body in chunked transfer framing."""
    chunks = [body[i : i + CHUNK_CHARS] for i in range(0, len(body), CHUNK_CHARS)]
    return "".join(f"{len(chunk.encode()):x}\r\n{chunk}\r\n" for chunk in chunks) + "0" + BLANK


def unchunked(block: bytes) -> bytes | None:
    """The payload of an HTTP response block; none if its chunks are damaged or end early."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head):
        return body
    parts, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"[0-9a-fA-F]+", body[at : max(end, at)])
        if size is None:
            return None
        length = int(size[0], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + length])
        at = end + 4 + length


def record(fields: dict[str, object], block: str) -> str:
    """One record without the blank lines that end it."""
    lines = [f"{name}: {' '.join(str(value).split())}" for name, value in fields.items() if value is not None]
    return VERSION + "\r\n".join([*lines, f"Content-Length: {len(block.encode())}"]) + BLANK + block


def response_records(name: str, date: str, fields: dict[str, object], block: str) -> list[str]:
    """A response, in segments if it is long."""
    parts = [block[i : i + SEGMENT_CHARS] for i in range(0, len(block), SEGMENT_CHARS)]
    first = {"WARC-Type": "response", "WARC-Record-ID": f"<{name}>", "WARC-Date": date, **fields}
    if len(parts) == 1:
        return [record(first, block)]
    records = [record({**first, "WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        last = len(block.encode()) if number == len(parts) else None
        own = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{name}:{number}>", "WARC-Date": date}
        own |= {"WARC-Target-URI": fields["WARC-Target-URI"], "WARC-Segment-Origin-ID": f"<{name}>"}
        records.append(record({**own, "WARC-Segment-Number": number, "WARC-Segment-Total-Length": last}, part))
    return records


@F.pandas_udf(T.ArrayType(T.StringType()))
def _records(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
    for batch in batches:
        rows = []
        for page_id, url, html, digest, first, date in zip(*batch):
            name = f"urn:page:{page_id}"
            fields = {"WARC-Target-URI": url or name, "WARC-Payload-Digest": f"sha1:{digest}"}
            if page_id == first:
                fields["Content-Type"] = "application/http; msgtype=response"
                rows.append(response_records(name, date, fields, HTTP_HEAD + chunked(html)))
            else:
                own = {"WARC-Type": "revisit", "WARC-Record-ID": f"<{name}>", "WARC-Date": date}
                own |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{first}>"}
                rows.append([record({**own, **fields}, "")])
        yield pd.Series(rows, dtype=object)


def write_archive(pages: DataFrame, path: str, fetched: datetime | None = None) -> None:
    """Write one record per page (page_id, url, html); of equal bodies, all but one are revisits.

    The page with the largest page_id keeps the body, and the others refer to it. ``fetched`` is when
    the pages were received, in UTC unless it has a zone; by default now.
    """
    fetched = fetched or datetime.now(timezone.utc)
    date = (fetched.astimezone(timezone.utc) if fetched.tzinfo else fetched).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), payload_digest(html.cast("binary")).alias("digest"))
    firsts = pages.groupBy("digest").agg(F.max("page_id").alias("first"))
    made = _records("page_id", "url", "html", "digest", "first", F.lit(date))
    records = pages.join(firsts, "digest").select(F.explode(made))
    records.write.option("lineSep", BLANK).option("compression", "gzip").text(path)


RECORD = pa.schema(
    [
        *((name, pa.string()) for name in ("record_id", "record_type", "target_uri", "refers_to", "origin", "content_type")),
        *((name, pa.int64()) for name in ("segment", "total", "length")),
        ("block", pa.binary()),
        ("payload", pa.binary()),
    ]
)
RECORD_COLUMNS = (
    "record_id string, record_type string, target_uri string, refers_to string, origin string, content_type string, "
    "segment long, total long, length long, block binary, payload binary"
)


def payload_of(block: bytes, content_type: str | None) -> bytes | None:
    """What a block carries: the body of an HTTP message, or else all of it."""
    return unchunked(block) if (content_type or "").lower().startswith("application/http") else block


def parsed_record(data: bytes) -> tuple:
    """The values of ``RECORD`` for a record without the beginning of its version line.

    A segment keeps its block, to be joined with the others; any other record has its payload.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = re.sub(r"\r\n[ \t]+", " ", head.decode("utf-8", "replace")).split("\r\n")[1:]
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    number = lambda name: int(fields[name]) if fields.get(name, "").isdecimal() else None
    length, segment = number("content-length"), number("warc-segment-number")
    block = rest[: length or 0]
    whole = length is not None and len(block) == length
    names = ("record-id", "type", "target-uri", "refers-to", "segment-origin-id")
    about = [*(fields.get(f"warc-{name}") for name in names), fields.get("content-type")]
    numbers = [segment, number("warc-segment-total-length"), length]
    if segment is None:
        return *about, *numbers, None, payload_of(block, about[-1]) if whole else None
    return *about, *numbers, block if whole else None, None


def joined_records(parts: Iterator[tuple[str, bytes]]) -> Iterator[bytes]:
    """Whole records from the parts of files, in order, that lie between beginnings of version lines.

    A part belongs to the record before it while that lacks bytes.
    """
    now, held, size, wanted = None, [], 0, None
    for file, part in parts:
        if held and (file != now or wanted is not None and size >= wanted):
            yield b"".join(held)
            held = []
        if held:
            part = RECORD_START.encode() + part
        elif re.match(rb"[01]\r\n", part):
            now, size, wanted = file, 0, None
        else:  # what stands before the first record of a file
            continue
        held.append(part)
        size += len(part)
        if wanted is None:
            data = b"".join(held)
            end = data.find(b"\r\n\r\n")
            if end >= 0:
                length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", data[:end])
                wanted = end + 4 + (int(length[1]) if length else 0)
    if held:
        yield b"".join(held)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (pair for batch in batches for pair in zip(batch["file"].to_pylist(), (x.as_py() for x in batch["part"])))
    rows, size = [], 0
    for data in joined_records(parts):
        rows.append(parsed_record(data))
        size += len(data)
        if size > BATCH_BYTES:
            yield _table(rows)
            rows, size = [], 0
    yield _table(rows)


def _table(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(RECORD)
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, RECORD.types)], schema=RECORD)


@F.pandas_udf(T.BinaryType())
def _payload(blocks: pd.Series, content_types: pd.Series) -> pd.Series:
    return pd.Series([payload_of(b"".join(x), kind) for x, kind in zip(blocks, content_types)], dtype=object)


def archive_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive, with segments still apart."""

    def parts(names: str) -> DataFrame:
        text = spark.read.option("lineSep", RECORD_START).option("pathGlobFilter", names).text(path)
        file = F.col("_metadata.file_path").alias("file")
        return text.select(file, F.col("value").cast("binary").alias("part"), F.col("_metadata.file_block_start").alias("at"))

    compressed = parts("*.gz").select("file", "part").mapInArrow(_parsed, RECORD_COLUMNS)
    # Several tasks may read a plain file, and a record may reach from one part of it into the next.
    plain = parts("*[!z]").withColumn("row", F.monotonically_increasing_id())
    plain = plain.repartition("file").sortWithinPartitions("file", "at", "row").select("file", "part")
    return compressed.unionByName(plain.mapInArrow(_parsed, RECORD_COLUMNS))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: id, type, target, id of the record it refers to, payload, completeness.

    ``path`` is a file or folder; names end in ``.gz`` where files are compressed. The payload is the
    body of HTTP messages and the whole block of other records.
    """
    about = ["record_id", "record_type", "target_uri", "refers_to"]
    parsed = archive_records(spark, path)
    whole = parsed.where("segment IS NULL").select(*about, "payload", F.col("payload").isNotNull().alias("complete"))
    first = lambda name: F.max(F.when(F.col("segment") == 1, F.col(name))).alias(name)
    joined = (
        parsed.where("segment IS NOT NULL")
        .groupBy(F.coalesce("origin", "record_id").alias("record_id"))
        .agg(
            *map(first, [*about[1:], "content_type"]),
            F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
            F.sum(F.octet_length("block")).alias("length"),
            F.max("total").alias("total"),
        )
        .withColumn("blocks", F.filter("parts.block", lambda block: block.isNotNull()))
        .withColumn("payload", F.when(F.col("length") == F.col("total"), _payload("blocks", "content_type")))
    )
    return whole.unionByName(joined.select(*about, "payload", F.col("payload").isNotNull().alias("complete")))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archive, and report each page's record and payload."""
    path = work_folder(spark, "pages-warc")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    page = lambda name: F.regexp_extract(name, r"urn:page:(-?\d+)", 1).cast("long")
    records = read_archive(spark, path).select(
        page("record_id").alias("page_id"),
        "record_type",
        F.when(F.col("record_type") == "revisit", page("refers_to")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        payload_digest(F.col("payload")).alias("payload_digest"),
    )
    checkpoint_root(spark)
    records = records.checkpoint()
    found = ["payload_bytes", "payload_digest"]
    responses = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), *found)
    revisits = records.where("record_type = 'revisit'").drop(*found).join(responses, "refers_to", "left")
    return records.where("record_type = 'response'").unionByName(revisits).select(
        "page_id", *found, "record_type", "refers_to"
    )
