"""Plan shape: no Python UDFs, no cartesian products, and results independent of partitioning."""

from __future__ import annotations

import io
import contextlib

import pytest

from farelake import runs

PLAN_JOBS = [
    "flatten_flight_legs", "stage_itineraries", "cheapest_offer_per_route_day",
    "pareto_offers_per_search", "airline_route_share", "fare_outliers_by_route",
    "amenity_counts_by_airline", "canonical_itinerary_offers", "price_change_events",
    "daily_price_by_route", "booking_curve", "check_itinerary_integrity", "currency_audit",
    "report_route_value", "report_lowest_co2", "parse_search_json",
]


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plan_stays_in_the_jvm_without_cross_products(spark, sf0001, name):
    plan = _plan(getattr(runs, name)(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(runs.cheapest_offer_per_route_day(spark, sf0001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    for unused in ("extensions", "legroom", "airline_logo", "flight_number", "arrival_city"):
        assert unused not in read
    assert "PushedFilters: [IsNotNull(departure_token)]" in plan
    plan = _plan(runs.flatten_layovers(spark, sf0001))
    read = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "price_insights" not in read and "search_parameters" not in read
    fields = runs.flatten_layovers(spark, sf0001)._jdf.queryExecution().sparkPlan().collectLeaves().head().schema().json()
    assert "layovers" in fields and "extensions" not in fields


@pytest.mark.parametrize("name", ["stage_itineraries", "pareto_offers_per_search", "price_change_events",
                                  "airport_name_history", "check_itinerary_integrity"])
def test_results_do_not_depend_on_partition_count(spark, sf0001, name):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(tuple, getattr(runs, name)(spark, sf0001).collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]
