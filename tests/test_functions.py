"""Column helpers give the same answer whatever the session time zone is."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake.functions import columns as C


@pytest.mark.parametrize("zone", ["UTC", "Europe/Paris", "America/New_York"])
def test_keys_and_texts_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.createDataFrame(
            [("2026-03-29 02:30", 1759363230, "2025-10-03 7:5", "2025-10-01 08:30:05 UTC")],
            "t string, e bigint, bad string, utc string",
        ).select(
            C.date_key(C.parse_leg_time("t")).alias("dk"),
            C.time_key(C.parse_leg_time("t")).alias("tk"),
            C.epoch_to_text("e").alias("txt"),
            C.time_key(C.epoch_to_ntz("e")).alias("etk"),
            C.parse_leg_time("bad").alias("bad"),
            C.parse_utc_text("utc").alias("utc"),
            C.slot_from_labels(F.lit("29-03-2026"), F.lit("02-30")).alias("slot"),
        ).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.dk, row.tk) == (20260329, 23000)
    assert row.txt == "2025-10-02 00:00:30" and row.etk == 30
    assert row.bad is None
    assert row.utc == dt.datetime(2025, 10, 1, 8, 30, 5)
    assert row.slot == dt.datetime(2026, 3, 29, 2, 30)


def test_legroom_and_ratio(spark):
    rows = spark.createDataFrame(
        [("79 cm",), (" 31 IN ",), ("30.5in",), ("wide",), (None,)], "l string"
    ).select(C.legroom_cm("l").alias("cm")).collect()
    assert [r.cm for r in rows][:3] == [79.0, pytest.approx(78.74), pytest.approx(77.47)]
    assert rows[3].cm is None and rows[4].cm is None
    r = spark.createDataFrame([(201, 200), (100, 0)], "p bigint, d bigint").select(
        C.round_half_up_ratio("p", "d").alias("x")
    ).collect()
    assert r[0].x == 1.01 and r[1].x is None
