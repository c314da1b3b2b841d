"""Jobs checked by their laws or against brute force on the small tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from farelake import runs
from farelake.plans import cleanse_job, star
from farelake.sources.tables import read_table, table_path


def test_cleanse_reports_rows_written(spark, sf0001, tmp_folder):
    status = {r.table_name: (r.row_count, r.status) for r in
              cleanse_job.cleanse_search_responses(spark, sf0001, tmp_folder).collect()}
    assert all(s == "written" for _, s in status.values())
    for name, (n, _) in status.items():
        back = cleanse_job.read_cleansed(spark, tmp_folder, name)
        assert back.count() == n
        assert back.select("date", "time").distinct().collect() == [("01-09-2025", "08-30")]
    legs = cleanse_job.read_cleansed(spark, tmp_folder, "flights")
    assert legs.where("search_timestamp <> TIMESTAMP_NTZ'2025-09-01 08:30:00'").count() == 0


def test_backfill_twice_adds_nothing(spark, sf0001, tmp_folder):
    first = {r.table_name: r.row_count for r in
             cleanse_job.backfill_cleanse_range(spark, sf0001, tmp_folder).collect()}
    second = {r.table_name: r.row_count for r in
              cleanse_job.backfill_cleanse_range(spark, sf0001, tmp_folder).collect()}
    assert sum(first.values()) > 0
    assert all(v == 0 for v in second.values())
    landed = read_table(spark, sf0001, "search_responses").selectExpr("search_metadata.id AS id")
    done = read_table(spark, sf0001, "search_metadata").select("search_id")
    due = landed.where("id IS NOT NULL").join(done, landed.id == done.search_id, "left_anti")
    assert first["search_metadata"] == due.distinct().count()


def test_top_flights_match_exact_counts(spark, sf0001):
    flights = read_table(spark, sf0001, "flights")
    got = {r.flight: r.est_count for r in
           runs.legs.top_flight_numbers(flights, share=0.002).collect()}
    con = duckdb.connect()
    exact = con.execute(f"""
        SELECT upper(regexp_replace(flight_number, '\\s+', '', 'g')) AS f, count(*) AS n,
          sum(count(*)) OVER () AS total
        FROM read_parquet('{table_path(sf0001, "flights")}') WHERE flight_number IS NOT NULL GROUP BY 1
    """).fetchall()
    want = {f: n for f, n, total in exact if n >= 0.002 * total}
    assert got == want and got


def test_integrity_matches_pandas(spark, sf001):
    got = {(r.search_id, r.departure_token): (r.gap_free, r.connected, r.duration_matches, r.layovers_match)
           for r in runs.check_itinerary_integrity(spark, sf001).collect()}
    legs = pd.read_parquet(table_path(sf001, "flights")).drop(
        columns=["arrival_city", "date", "time", "search_timestamp", "extensions"])
    legs = legs[legs.departure_token.notna()].drop_duplicates()
    lays = pd.read_parquet(table_path(sf001, "layovers")).drop(columns=["arrival_city", "date", "time"])
    lays = lays[lays.departure_token.notna()].drop_duplicates()
    lay_groups = dict(list(lays.groupby(["search_id", "departure_token"])))
    want = {}
    for key, g in legs.groupby(["search_id", "departure_token"]):
        g = g.sort_values(["leg_number", "departure_airport_id"], na_position="first")
        n = len(g)
        nums = list(g.leg_number)
        gap_free = sorted(nums) == list(range(n))
        connected = True
        for prev, cur in zip(g.itertuples(), list(g.itertuples())[1:]):
            if not (cur.leg_number == prev.leg_number + 1 and isinstance(cur.departure_airport_id, str)
                    and cur.departure_airport_id == prev.arrival_airport_id):
                connected = False
        if nums and nums[0] != 0:
            connected = False
        lg = lay_groups.get(key)
        lay_nums = sorted(lg.layover_number) if lg is not None else []
        layovers_match = lay_nums == list(range(n - 1))
        waited = lg.layover_duration if lg is not None else pd.Series([], dtype=float)
        total = g.total_itinerary_duration
        duration_matches = bool(
            g.flight_duration.notna().all() and total.notna().all() and waited.notna().all()
            and total.min() == g.flight_duration.sum() + waited.sum()
        )
        checks = (gap_free, connected, duration_matches, layovers_match)
        if not all(checks):
            want[key] = checks
    assert got == want


def test_report_files_keep_rows_and_order(spark, sf0001, tmp_folder):
    state = star.build_star(spark, star.read_cleansed_tables(spark, sf0001), dt.datetime(2025, 9, 1, 8, 30))
    counts = {r.report_name: r.row_count for r in
              star.publish_report_files(spark, state, tmp_folder).collect()}
    for name in star.REPORT_NAMES:
        direct = star.star_report(state, name).collect()
        assert counts[name] == len(direct)
    folder = f"{tmp_folder}/report_route_value/run=202509010830"
    back = spark.read.parquet(folder).collect()
    assert sorted(map(tuple, back)) == sorted(map(tuple, star.star_report(state, "report_route_value").collect()))


def lists_by(flights, value):
    """The legs with the third of each search's offers that is lowest in ``value`` marked as best."""
    offer = ["search_id", "departure_token"]
    third = F.ntile(3).over(Window.partitionBy("search_id").orderBy(F.asc_nulls_last("v"), "departure_token"))
    marked = flights.where("departure_token IS NOT NULL").groupBy(*offer).agg(F.min(value).alias("v"))
    marked = marked.select(*offer, F.when(third == 1, "best").otherwise("other").alias("flight_type"))
    return flights.drop("flight_type").join(marked, offer).select(*flights.columns)
