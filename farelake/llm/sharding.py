"""Assign rows to a growing number of shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone, so no table of the ring
is kept, and adding a shard moves rows only into the new one. Rows with a null key share
the shard of the null key; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Jumps tried between two tests of whether a row has arrived.
JUMPS = 16
# Rows that one task numbers at most, on average.
BLOCK_ROWS = 100_000


def jump_shard(key: Column, shards: int) -> Column:
    """The shard of a key, from 0 to ``shards - 1``.

    A key jumps from shard to shard while the next one exists. Each jump's length depends on a
    hash of the key and the shard it leaves, so the path is the same for every shard count.
    """

    def jump(at: Column, _: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1
        ahead = F.floor((at["next"] + 1) * F.lit(float(1 << 31)) / draw)
        arrived = at["next"] >= shards
        return F.struct(
            F.when(arrived, at["shard"]).otherwise(at["next"]).alias("shard"),
            F.when(arrived, at["next"]).otherwise(ahead).alias("next"),
        )

    steps = F.sequence(F.lit(1), F.lit(min(JUMPS, shards)))
    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(-(-shards // JUMPS))),
        start,
        lambda at, _: F.aggregate(F.when(at["next"] < shards, steps).otherwise(F.slice(steps, 1, 0)), at, jump),
        lambda at: at["shard"].cast("int"),
    )


def with_slots(rows: DataFrame, shard: str, order: list[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    A shard may hold most of the table, so its rows are numbered in blocks, and each block
    starts after the rows of the blocks before it. ``order`` names columns that tell rows apart.
    """
    blocks = rows.count() // BLOCK_ROWS + 1
    blocked = rows.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocked.groupBy(shard, "_block")
        .agg(F.count("*").alias("_rows"))
        .select(shard, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(*order))
    return (
        blocked.withColumn("_row", within)
        .join(starts, [shard, "_block"])
        .withColumn(slot, F.col("_start") + F.col("_row") - 1)
        .drop("_block", "_row", "_start")
    )


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 8) -> DataFrame:
    """Put every document into a shard, with its place there and its shard after one is added."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard(F.col("doc_id"), shards).alias("shard"),
        jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    return with_slots(placed, "shard", ["doc_id", "size", "text_crc32"])
