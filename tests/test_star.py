"""Dimension merges over two batches, incremental loads and surrogate keys."""

from __future__ import annotations

import datetime as dt

from farelake.operators import dimensions as dim
from farelake.operators.keys import with_surrogate_key
from farelake.plans import star

T1 = dt.datetime(2025, 9, 1, 8, 30)
T2 = dt.datetime(2025, 9, 1, 9, 0)

ITIN = (
    "search_id string, departure_token string, origin_airport_id string, "
    "origin_airport_name string, dest_airport_id string, dest_airport_name string, "
    "airline_name string"
)


def _itins(spark, rows):
    return spark.createDataFrame(rows, ITIN)


def test_airport_rename_closes_and_inserts(spark):
    # Made-up itineraries: NSI is renamed in the second batch, DLA keeps a NULL name.
    b1 = _itins(spark, [("s1", "t1", "CDG", "Paris", "NSI", "Nsimalen", "A"),
                        ("s1", "t2", "CDG", "Paris", "DLA", None, "A")])
    b2 = _itins(spark, [("s2", "t1", "CDG", "Paris", "NSI", "Nsimalen Intl", "A"),
                        ("s2", "t2", "CDG", "Paris", "DLA", "", "A")])
    d1 = dim.merge_dim_airport(None, b1, T1).checkpoint()
    d2 = dim.merge_dim_airport(d1, b2, T2).checkpoint()
    rows = {(r.airport_id, r.airport_name, r.is_current): r for r in d2.collect()}
    assert len(rows) == 4
    old = rows[("NSI", "Nsimalen", False)]
    new = rows[("NSI", "Nsimalen Intl", True)]
    assert old.end_ts == T2 and new.effective_ts == T2 and new.end_ts is None
    assert rows[("DLA", None, True)].effective_ts == T1
    keys1 = {r.airport_id: r.airport_key for r in d1.collect()}
    assert old.airport_key == keys1["NSI"]
    assert d2.select("airport_key").distinct().count() == 4
    assert d2.where("is_current").groupBy("airport_id").count().where("count > 1").count() == 0
    again = dim.merge_dim_airport(d2, b2, T2)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, d2.collect()))


def test_name_dimensions_are_case_insensitive(spark):
    # Made-up first-leg airlines in several spellings.
    b = _itins(spark, [("s", f"t{i}", "CDG", "P", "NSI", "N", a)
                       for i, a in enumerate(["Alpha", "ALPHA", "alpha", "Beta ", "Beta", None])])
    d1 = dim.merge_dim_airline(None, b, T1).checkpoint()
    names = sorted(r.airline_name for r in d1.collect())
    assert names == ["ALPHA", "Beta", "Beta "]
    b2 = _itins(spark, [("s", "t9", "CDG", "P", "NSI", "N", "alPHA"), ("s", "t8", "CDG", "P", "NSI", "N", "Gamma")])
    d2 = dim.merge_dim_airline(d1, b2, T2)
    assert sorted(r.airline_name for r in d2.collect()) == ["ALPHA", "Beta", "Beta ", "Gamma"]
    assert d2.select("airline_key").distinct().count() == 4


def test_merged_dimensions_do_not_stage_the_batch_again(spark):
    # Made-up itineraries and price observations.
    batch = {
        "itineraries": _itins(spark, [("s1", "t1", "CDG", "Paris", "NSI", "Nsimalen", "A")]),
        "observations": spark.createDataFrame([("s1", T1)], "search_id string, snapshot_ts timestamp_ntz"),
    }
    dims = star.build_dimensions(spark, batch, T1, wanted=("dim_airport", "dim_search"))
    for name, rows in (("dim_airport", 2), ("dim_search", 1)):
        plan = dims[name]._jdf.queryExecution().executedPlan().toString()
        assert "Join" not in plan and "Aggregate" not in plan, name
        assert dims[name].count() == rows


def test_keyed_rows_are_dense_and_read_by_column(spark):
    keyed = with_surrogate_key(spark.range(0, 1000, 1, 7).selectExpr("id", "repeat('x', 100) AS wide"), "key", 5)
    assert sorted(r["key"] for r in keyed.collect()) == list(range(6, 1006))
    assert "wide" not in keyed.select("key")._jdf.queryExecution().executedPlan().toString()
    assert with_surrogate_key(spark.range(0), "key").count() == 0


def test_search_upsert_overwrites_created_time(spark):
    # Made-up search dimension and first sightings.
    prev = spark.createDataFrame(
        [(1, "s1", dt.datetime(2025, 9, 1)), (2, "s2", dt.datetime(2025, 9, 2))],
        "search_key bigint, search_id string, created_ts timestamp_ntz",
    )
    src = spark.createDataFrame(
        [("s1", dt.datetime(2025, 9, 5)), ("s3", None)], "search_id string, created_ts timestamp_ntz"
    )
    got = {r.search_id: (r.search_key, r.created_ts) for r in dim.upsert_dim_search(prev, src).collect()}
    assert got["s1"] == (1, dt.datetime(2025, 9, 5))
    assert got["s2"] == (2, dt.datetime(2025, 9, 2))
    assert got["s3"][0] == 3 and got["s3"][1] is None


def test_calendar_and_clock(spark):
    cal = dim.dim_date(spark).where("date_key = 20230101").collect()[0]
    assert (cal.day_of_week, cal.day_name, cal.week_of_year, cal.year_num, cal.is_weekend,
            cal.month_name) == (7, "Sun", 52, 2023, True, "Jan")
    assert dim.dim_date(spark).count() == 1826
    clock = dim.dim_time(spark)
    assert clock.count() == 1440
    assert clock.where("time_key = 235900").count() == 1


def test_rebuild_keys_unique_and_replay_adds_nothing(spark, sf0001, tmp_folder):
    cleansed = star.read_cleansed_tables(spark, sf0001)
    store = f"{tmp_folder}/star"
    star.write_star(spark, star.build_star(spark, cleansed, T1), store)
    state = star.read_star(spark, store)
    keys = {
        "dim_airport": "airport_key", "dim_airline": "airline_key", "dim_search": "search_key",
        "fact_itinerary_offer": "itinerary_offer_key", "fact_flight_leg": "flight_leg_key",
        "fact_price_snapshot": "price_snapshot_key",
    }
    for table, key in keys.items():
        df = state[table]
        assert df.select(key).distinct().count() == df.count(), table
    replay = star.load_star_incremental(spark, cleansed, store, T2).collect()
    for r in replay:
        assert r.rows_added == 0, r


def test_batches_one_at_a_time_equal_one_rebuild(spark, sf0001, tmp_folder):
    cleansed = star.read_cleansed_tables(spark, sf0001)
    labels = sorted({(r["date"], r["time"]) for r in cleansed["flights"].select("date", "time").distinct().collect()})
    half = labels[: len(labels) // 2]
    first = star.select_batch(cleansed, half)
    second = star.select_batch(cleansed, labels[len(labels) // 2:])
    store = f"{tmp_folder}/inc"
    star.write_star(spark, star.build_star(spark, first, T1), store)
    star.load_star_incremental(spark, second, store, T2)
    inc = star.read_star(spark, store)
    full = star.build_star(spark, cleansed, T1)

    def offer_keys(state):
        return sorted(
            (r.search_id, r.departure_token or "")
            for r in state["fact_itinerary_offer"].where("departure_token IS NOT NULL").collect()
        )

    assert offer_keys(inc) == offer_keys(full)
    assert inc["fact_flight_leg"].count() == full["fact_flight_leg"].count()
    assert inc["bridge_itinerary_layover"].count() == full["bridge_itinerary_layover"].count()


def test_connection_airports_optional(spark):
    legs = spark.createDataFrame(
        [("s", "t", 0, "CDG", "P", "IST", "I"), ("s", "t", 1, "IST", "I", "NSI", "N")],
        "search_id string, departure_token string, leg_number int, departure_airport_id string, "
        "departure_airport_name string, arrival_airport_id string, arrival_airport_name string",
    )
    itins = _itins(spark, [("s", "t", "CDG", "P", "NSI", "N", "A")])
    ends_only = {r.airport_id for r in dim.merge_dim_airport(None, itins, T1).collect()}
    with_legs = {r.airport_id for r in dim.merge_dim_airport(None, itins, T1, legs=legs).collect()}
    assert ends_only == {"CDG", "NSI"} and with_legs == {"CDG", "NSI", "IST"}
