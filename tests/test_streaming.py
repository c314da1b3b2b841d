"""Streams stopped and restarted from their checkpoints give the batch answer."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F
from farelake.sources.tables import read_table
from farelake.streaming import ingest


def _split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files, in ``order_col`` order, one append per file."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_late_landings_and_windows_match_batch(spark, sf0001, tmp_folder):
    responses = read_table(spark, sf0001, "search_responses")
    src = os.path.join(tmp_folder, "src")
    _split_into_files(responses, src, 3, "landed_ts")
    out, ckpt = os.path.join(tmp_folder, "late"), os.path.join(tmp_folder, "late-ckpt")
    ingest.late_landings(spark, src, out, ckpt, max_files=1, max_batches=1)
    ingest.late_landings(spark, src, out, ckpt, max_files=1)
    got = sorted(tuple(r) for r in spark.read.schema(ingest.LATE_SCHEMA).parquet(f"{out}/result").collect())
    rows = ingest.landing_delay_rows(responses)
    want = sorted(tuple(r) for r in rows.groupBy("day").agg(
        F.count(F.lit(1)), F.count(F.when(F.col("delay_min") > 120, 1)), F.max("delay_min")
    ).collect())
    assert got == want

    wout, wckpt = os.path.join(tmp_folder, "win"), os.path.join(tmp_folder, "win-ckpt")
    ingest.route_price_windows(spark, src, wout, wckpt, max_files=1, max_batches=1)
    ingest.route_price_windows(spark, src, wout, wckpt, max_files=1)
    batch = ingest.route_windows(ingest.window_rows(responses))
    rows = sorted(map(tuple, ingest.current_windows(spark, wout).collect()))
    assert rows and rows == sorted(map(tuple, batch.collect()))


def test_many_small_files_share_a_micro_batch(spark, sf0001, tmp_folder):
    responses = read_table(spark, sf0001, "search_responses")
    src = os.path.join(tmp_folder, "src")
    _split_into_files(responses, src, 3, "landed_ts")
    for name, job in (("late", ingest.late_landings), ("windows", ingest.route_price_windows)):
        checkpoint = os.path.join(tmp_folder, f"{name}-ckpt")
        job(spark, src, os.path.join(tmp_folder, name), checkpoint)
        assert [f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()] == ["0"]


def test_small_files_of_prices_share_a_micro_batch(spark, sf0001, tmp_folder):
    src, checkpoint = os.path.join(tmp_folder, "src"), os.path.join(tmp_folder, "ckpt")
    _split_into_files(read_table(spark, sf0001, "price_history"), src, 3, "timestamp")
    ingest.fare_drop_alerts(spark, src, os.path.join(tmp_folder, "out"), checkpoint)
    assert [f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()] == ["0"]


def test_small_payload_files_share_a_micro_batch(spark, sf0001, tmp_folder):
    src, checkpoint = os.path.join(tmp_folder, "src"), os.path.join(tmp_folder, "ckpt")
    _split_into_files(read_table(spark, sf0001, "raw_payloads"), src, 3, "received_ts")
    ingest.ingest_payload_stream(spark, src, os.path.join(tmp_folder, "out"), checkpoint)
    assert [f for f in os.listdir(f"{checkpoint}/commits") if f.isdigit()] == ["0"]
