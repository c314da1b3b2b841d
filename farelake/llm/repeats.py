"""Remove passages of 50 bytes or more that an earlier document already has.

Every 50-byte string is filed under 32 of its own bytes, so equal strings are always filed under
the same ones: its 14-byte part with the smallest hash picks them, together with the 18 bytes
after or before it, whichever the string has. Bytes that one document only files strings under are
set aside first. The others form the initial buckets: their surroundings meet in one task, where
bucket-pointer refinement tells the 50-byte strings apart. It sorts positions by their first
bytes, then by their bucket together with the bucket of the position where the compared part
ends, which doubles the compared length each time, up to 50 bytes.

Texts are compared as UTF-8 bytes, within documents only, and as they are before any removal. A
null text is empty. Copies of a whole earlier document are recognised by their SHA-256. Rows
without an identifier are left as they are; further columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.session import checkpoint_root

LENGTH, PART, KEY = 50, 14, 32
COMPARED = LENGTH - KEY + 8
# Bytes of surroundings that are refined at once, and of a long text that are hashed at once.
BATCH_BYTES = 1_000_000
BATCH_ROWS = 20_000
SLICE_BYTES = 1_000_000
PLACE_BITS = np.uint64((1 << 20) - 1)
# Bits of a hash that tell which bytes are shared: a chance match only costs a comparison.
SHORT = np.int64((1 << 48) - 1)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_HASH = np.random.default_rng(0).integers(0, 1 << 63, 256, dtype=np.uint64)


def byte_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of so many bytes from each position on, built from hashes of 1, 2, 4, ... bytes."""
    join = lambda left, right: (left * MULTIPLIER) ^ (left >> np.uint64(31)) ^ right
    part, whole, done, length = BYTE_HASH[data], None, 0, 1
    count = len(data) - size + 1
    while True:
        if size & length:
            own = part[done : done + count]
            whole = own if whole is None else join(whole, own)
            done += length
        if done == size:
            return whole * MULTIPLIER
        part = join(part[:-length], part[length:])
        length *= 2


def filed(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings filed under the same bytes: first and last start, the bytes' place and hash."""
    firsts, lasts, places, keys = [], [], [], []
    for at in range(0, len(data) - LENGTH + 1, SLICE_BYTES):
        piece = data[at : at + SLICE_BYTES + LENGTH - 1]
        hashes = byte_hashes(piece, PART)
        least, size, reach = (hashes & ~PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64), 1, LENGTH - PART + 1
        while size * 2 <= reach:
            least, size = np.minimum(least[:-size], least[size:]), size * 2
        least = np.minimum(least[: len(hashes) - reach + 1], least[reach - size :])
        place = (least & PLACE_BITS).astype(np.int64)
        room = np.arange(len(place)) + LENGTH - KEY >= place  # for the bytes after the part
        place -= np.where(room, 0, KEY - PART)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        firsts.append(first + at)
        lasts.append(np.append(first[1:], len(place)) - 1 + at)
        places.append(place[first] + at)
        keys.append(byte_hashes(piece, KEY)[place[first]].view(np.int64))
    if not firsts:
        return (np.empty(0, np.int64),) * 4
    return tuple(map(np.concatenate, (firsts, lasts, places, keys)))


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def shared_keys(documents: DataFrame) -> DataFrame:
    """Per document the hashes of bytes that other documents file strings under too."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(filed(_bytes(text))[3] & SHORT) for text in batch["text"].to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(x) for x in found])
            keys = np.concatenate([np.empty(0, np.int64), *found])
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].cast(pa.int64()).take(pa.array(row)), "key": keys})

    rows = documents.mapInArrow(hashed, "doc_id long, key long")
    same = Window.partitionBy("key")
    rows = rows.select("doc_id", "key", (F.min("doc_id").over(same) < F.max("doc_id").over(same)).alias("shared"))
    return rows.where("shared").groupBy("doc_id").agg(F.collect_list("key").alias("_keys"))


def string_buckets(data: np.ndarray) -> np.ndarray:
    """A number for each position, equal where the next ``COMPARED`` bytes are equal."""
    data = np.append(data, np.zeros(COMPARED, np.uint8)).astype(np.uint64)
    keys = np.zeros(len(data) - 7, np.uint64)
    for i in range(8):
        keys = (keys << np.uint64(8)) | data[i : i + len(keys)]
    compared = 8
    while True:
        bucket = np.unique(keys, return_inverse=True)[1]
        if compared == COMPARED:
            return bucket
        step = min(compared, COMPARED - compared)
        keys = bucket[:-step] * len(bucket) + bucket[step:]
        compared += step


def _repeated(rows: list[tuple[int, int, int, bytes]]) -> Iterator[tuple[int, int, int]]:
    """Spans (document, start, end) of strings that a smaller document among the rows has.

    In the compared texts the hash of the bytes that strings are filed under stands for them.
    """
    texts = [x[1 : x[0] + 1] + key.to_bytes(8, "little", signed=True) + x[x[0] + 1 :] for key, _, _, x in rows]
    sizes = np.array([len(text) for text in texts])
    begins, strings = np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes - COMPARED + 1
    row = np.repeat(np.arange(len(rows)), strings)
    start = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
    bucket = string_buckets(np.frombuffer(b"".join(texts), np.uint8))[begins[row] + start]
    ids = np.array([doc_id for _, doc_id, _, _ in rows])[row]
    least = np.full(bucket.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, bucket, ids)
    hits = np.flatnonzero(least[bucket] < ids)
    breaks = np.flatnonzero((np.diff(hits) > 1) | (np.diff(row[hits]) > 0)) + 1
    for run in np.split(hits, breaks) if len(hits) else []:
        _, doc_id, at, _ = rows[row[run[0]]]
        yield doc_id, int(at + start[run[0]]), int(at + start[run[-1]] + LENGTH)


def repeated_spans(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Byte spans of each document that smaller documents have; they may overlap."""

    columns = pa.schema({"key": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(), "context": pa.binary()})

    def table(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        values = zip(*rows) if rows else [()] * len(columns)
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(values, columns.types)], schema=columns)

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, rows = batch.filter(batch["_keys"].is_valid()), []
            for doc_id, text, keys in zip(batch["doc_id"].to_pylist(), batch["text"], batch["_keys"]):
                data, shared = (text.as_py() or "").encode(), keys.values.to_numpy(zero_copy_only=False)
                runs = np.stack(filed(np.frombuffer(data, np.uint8)), axis=1)
                for a, b, at, key in runs[np.isin(runs[:, 3] & SHORT, shared)].tolist():
                    rows.append((key, doc_id, a, bytes([at - a]) + data[a:at] + data[at + KEY : b + LENGTH]))
                if len(rows) > BATCH_ROWS:
                    yield table(rows)
                    rows = []
            yield table(rows)

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, held, now, seen = [], 0, None, {}
        for batch in batches:
            spans = []
            for key, doc_id, start, context in zip(*(batch[c].tolist() for c in batch.columns)):
                if key != now:
                    if len(seen) > 1:
                        waiting += [(now, d, at, c) for c, places in seen.items() for d, at in places]
                        held += sum(map(len, seen))
                    if held > BATCH_BYTES:
                        spans += _repeated(waiting)
                        waiting, held = [], 0
                    now, seen = key, {}
                places = seen.setdefault(context, [])
                if places and places[0][0] < doc_id:  # rows come by document, so all of it is repeated
                    spans.append((doc_id, start, start + len(context) - 1 + KEY))
                else:
                    places.append((doc_id, start))
            yield pd.DataFrame(spans, columns=["doc_id", "start", "end"], dtype="int64")
        if len(seen) > 1:
            waiting += [(now, d, at, c) for c, places in seen.items() for d, at in places]
        yield pd.DataFrame(_repeated(waiting) if waiting else [], columns=["doc_id", "start", "end"], dtype="int64")

    rows = documents.join(keys, "doc_id", "left").mapInArrow(
        surroundings, "key long, doc_id long, start long, context binary"
    )
    rows = rows.repartition("key").sortWithinPartitions("key", "doc_id", "start")
    return rows.mapInPandas(compared, "doc_id long, start long, end long")


def _without(batches: Iterator[pa.RecordBatch], characters: bool) -> Iterator[pa.RecordBatch]:
    """Replace the spans, the last two columns, by the bytes outside them and the number of gaps.

    With ``characters``, a character that a span cuts in two goes as a whole.
    """
    for batch in batches:
        kept, gaps = [], []
        for text, starts, ends in zip(batch["text"], batch["_starts"], batch["_ends"]):
            data = _bytes(text.as_py())
            change = np.zeros(len(data) + 2, np.int64)
            if starts.is_valid:
                np.add.at(change, np.minimum(starts.values.to_numpy(zero_copy_only=False), len(data)), 1)
                np.add.at(change, np.minimum(ends.values.to_numpy(zero_copy_only=False), len(data)), -1)
            gone = np.cumsum(change)[: len(data)] > 0
            if characters and gone.any():
                first = (data & 0xC0) != 0x80
                gone = np.logical_or.reduceat(gone, np.flatnonzero(first))[np.cumsum(first) - 1]
            kept.append(data[~gone].tobytes())
            gaps.append(int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()))
        names = [*batch.schema.names[:-2], "_kept", "_gaps"]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-2], pa.array(kept, pa.binary()), pa.array(gaps, pa.int64())], names=names
        )


def without_repeats(documents: DataFrame, characters: bool = False) -> DataFrame:
    """All documents with ``kept``, the bytes that stay, and ``n_spans``, the number of gaps.

    With ``characters``, what is left of a character cut in two goes too, so ``kept`` stays a text.
    Texts meet other tables three times. All three joins shuffle the same columns by ``doc_id``,
    whatever the caller selects later, so Spark writes that shuffle once and reads it three times.
    """
    checkpoint_root(documents.sparkSession)
    names = documents.columns
    # Further columns have plain numbers for names here, so none can clash with those made below.
    documents = documents.toDF(*(c if c in ("doc_id", "text") else str(i) for i, c in enumerate(names)))
    text = F.coalesce("text", F.lit("")).cast("binary")
    digests = documents.select("doc_id", F.sha2(text, 256).alias("digest"), F.octet_length(text).alias("size"))
    firsts = digests.where(F.col("size") >= LENGTH).groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = digests.join(firsts, "digest").where("doc_id > first").select(
        "doc_id", F.lit(0).cast("long").alias("start"), F.col("size").cast("long").alias("end")
    ).checkpoint()
    keys = shared_keys(documents.join(copies.select("doc_id"), "doc_id", "left_anti"))
    spans = repeated_spans(documents, keys).union(copies).groupBy("doc_id").agg(
        F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends")
    )
    schema = T.StructType([*documents.schema, T.StructField("_kept", T.BinaryType()), T.StructField("_gaps", T.LongType())])
    joined = documents.join(spans, "doc_id", "left").select(*documents.columns, "_starts", "_ends")
    return joined.mapInArrow(lambda batches: _without(batches, characters), schema).toDF(*names, "kept", "n_spans")


def drop_repeats(documents: DataFrame) -> DataFrame:
    """The documents without repeated passages; what is left of a character cut in two goes too."""
    names = documents.columns
    numbers = [str(i) for i in range(len(names))]
    found = without_repeats(documents, characters=True).toDF(*numbers, "kept", "gaps")  # documents may have these names
    own = str(names.index("text"))
    text = F.when(F.col("gaps") > 0, F.col("kept").cast("string")).otherwise(F.col(own)).alias(own)
    return found.select(*(text if c == own else c for c in numbers)).toDF(*names)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document once passages of smaller documents are removed."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return without_repeats(documents).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
