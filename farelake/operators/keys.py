"""Surrogate keys that are unique, dense and stable under task retries.

``monotonically_increasing_id`` alone depends on partitioning and is recomputed on retry,
so rows are first stored together with it, as Parquet in the shared checkpoint folder. A
stored row's partition and place in it are fixed; its key is the table's current maximum,
plus the number of rows in earlier partitions, plus its place in its own partition. Only one
count per partition reaches the driver, so no step gathers the rows themselves in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake.session import work_folder

PLACE_BITS = 33  # of the numbers monotonically_increasing_id gives; the partition is above them


def max_key(df: DataFrame | None, key: str) -> int:
    """Largest key of an existing table, 0 when it is empty or absent."""
    if df is None or not df.columns:
        return 0
    row = df.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def with_surrogate_key(df: DataFrame, key: str, start: int = 0) -> DataFrame:
    """Add ``key`` numbered ``start + 1`` .. ``start + n`` to the rows of ``df``.

    The rows are computed once and stored, so every later action sees the same keys and reads
    only the columns it needs. Counting the rows of each partition reads a single column.
    """
    spark = df.sparkSession
    path = work_folder(spark, f"keyed-{key}")
    df.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.schema(T.StructType([*df.schema.fields, T.StructField("_row", T.LongType())])).parquet(path)
    partition = F.shiftright("_row", PLACE_BITS).cast("int")
    counts = {r["_p"]: r["count"] for r in stored.groupBy(partition.alias("_p")).count().collect()}
    offsets, running = [], 0
    for p in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    # As one text, so that the plan stays small with very many partitions.
    texts = F.split(F.lit(",".join(map(str, offsets or [0]))), ",")
    offset_of = F.element_at(texts.cast("array<bigint>"), partition + 1)
    place = F.col("_row").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    keyed = (F.lit(start) + offset_of + place + F.lit(1)).cast("bigint").alias(key)
    return stored.select(keyed, *[c for c in df.columns if c != key])
