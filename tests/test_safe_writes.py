"""Jobs that stop or fail half-way lose nothing, on the small tables and made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farelake.operators import cleanse
from farelake.plans import cleanse_job, star
from farelake.sources.tables import read_table

FIRST, MIDDLE, LAST = dt.datetime(2025, 9, 1), dt.datetime(2025, 11, 1), dt.datetime(2026, 1, 1)
RUN = dt.datetime(2025, 9, 1, 8, 30)


def _rows(spark, out):
    tables = {name: cleanse_job.backfilled(spark, out, name) for name in cleanse_job.schemas.CLEANSED_TABLES}
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def test_backfill_redoes_searches_after_a_failed_table(spark, sf0001, tmp_folder, monkeypatch):
    responses = read_table(spark, sf0001, "search_responses")
    whole, broken = f"{tmp_folder}/whole", f"{tmp_folder}/broken"
    cleanse_job.backfill(spark, responses, whole, FIRST, LAST, RUN)
    tables = cleanse.cleansed_tables

    def failing(responses, run_ts):
        made = tables(responses, run_ts)
        return made | {"flights": made["flights"].withColumn("leg_number", F.raise_error("made up").cast("int"))}

    with monkeypatch.context() as patch:
        patch.setattr(cleanse, "cleansed_tables", failing)
        with pytest.raises(RuntimeError, match="flights"):
            cleanse_job.backfill(spark, responses, broken, FIRST, LAST, RUN)
    cleanse_job.backfill(spark, responses, broken, FIRST, LAST, RUN)
    assert _rows(spark, broken) == _rows(spark, whole)


def test_backfills_of_two_ranges_equal_one_of_both(spark, sf0001, tmp_folder):
    responses = read_table(spark, sf0001, "search_responses").dropDuplicates(["search_metadata"])
    whole, parts = f"{tmp_folder}/whole", f"{tmp_folder}/parts"
    cleanse_job.backfill(spark, responses, whole, FIRST, LAST, RUN)
    cleanse_job.backfill(spark, responses, parts, FIRST, MIDDLE, RUN)
    cleanse_job.backfill(spark, responses, parts, FIRST, LAST, RUN)
    assert _rows(spark, parts) == _rows(spark, whole)


def test_facts_without_a_published_state_are_an_error(spark, tmp_folder):
    assert star.current_pointer(spark, tmp_folder) is None
    spark.range(1).select(F.lit("s").alias("search_id")).write.parquet(f"{tmp_folder}/facts/fact_itinerary_offer/load=1")
    with pytest.raises(RuntimeError, match="no published state"):
        star.current_pointer(spark, tmp_folder)


def test_report_keeps_its_order_over_several_files(spark, tmp_folder):
    # The later parts are larger, so reading by size would turn them round.
    rows = [(i, "x" * i) for i in range(200)]
    spark.createDataFrame(rows, "place int, name string").repartitionByRange(4, "place").sortWithinPartitions(
        "place"
    ).write.parquet(f"{tmp_folder}/report")
    assert [r.place for r in star.read_report(spark, f"{tmp_folder}/report").collect()] == list(range(200))


def test_facts_keep_reloaded_rows_unless_the_star_is_rebuilt(spark):
    # One made-up offer with two legs, cleansed in two runs.
    legs = [("s", "t", n, run) for run in (RUN, LAST) for n in (0, 1)]
    schema = "search_id string, departure_token string, leg_number int, search_timestamp timestamp_ntz"
    points = spark.createDataFrame([("s", 100, 5)] * 2, "search_id string, timestamp long, price long")
    cleansed = {
        "flights": _filled(spark.createDataFrame(legs, schema), "flights"),
        "layovers": _filled(spark.createDataFrame([("s", "t", 0)] * 2, "search_id string, departure_token string, layover_number int"), "layovers"),
        "price_history": _filled(points, "price_history"),
        "search_parameters": _filled(spark.createDataFrame([("s",)], "search_id string"), "search_parameters"),
    }
    found = {}
    for keep in (True, False):
        state = star.build_star(spark, cleansed, RUN, keep_repeats=keep)
        found[keep] = [state[name].count() for name in star.FACT_TABLES]
        found[keep].append(state["fact_itinerary_offer"].first()["stops_count"])
    assert found == {True: [1, 4, 2, 3, 3], False: [1, 2, 1, 2, 1]}


def _filled(df, name):
    from farelake.sources.tables import conform, table_schema

    return conform(df, [(f.name, f.dataType) for f in table_schema(name).fields])
