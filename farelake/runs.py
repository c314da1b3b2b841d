"""Ready-to-run jobs: each takes a Spark session and a folder of tables.

The folder holds the landed and cleansed tables as ``<name>.parquet``. Jobs that write
(cleansing, the star schema, report files, streams) write into a new folder under the
session's shared checkpoint folder and return a small summary DataFrame; the others
return their result DataFrame lazily.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import schemas
from farelake.functions.columns import slot_from_labels
from farelake.operators import (
    audits,
    cleanse,
    dimensions,
    graph,
    legs,
    models,
    offers,
    prices,
    quality,
    staging,
)
from farelake.plans import archive, cleanse_job, maintenance, refresh, star
from farelake.session import work_folder
from farelake.sources import payloads
from farelake.sources.tables import read_table
from farelake.streaming import fare_board, ingest

RUN_TS = datetime(2025, 9, 1, 8, 30)
SECOND_RUN_TS = datetime(2025, 9, 1, 9, 0)


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_responses")


# Cleansing of landed responses.

def extract_search_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.search_metadata(_responses(spark, tables_dir))


def extract_search_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.search_parameters(_responses(spark, tables_dir))


def explode_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.price_history(_responses(spark, tables_dir))


def flatten_flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.flight_legs(_responses(spark, tables_dir), RUN_TS)


def flatten_layovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse.layovers(_responses(spark, tables_dir))


def cleanse_search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse_job.cleanse_search_responses(spark, tables_dir, run_ts=RUN_TS)


def audit_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse_job.audit_table_counts(spark, tables_dir)


def backfill_cleanse_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse_job.backfill_cleanse_range(spark, tables_dir)


def archive_old_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the cleansing runs of more than 90 days before the newest one."""
    tables = {name: read_table(spark, tables_dir, name) for name in schemas.CLEANSED_TABLES}
    return archive.archive_old_runs(spark, tables, work_folder(spark, "archive"))


# Staging views.

def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def stage_flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_flight_legs(_table(spark, tables_dir, "flights"))


def stage_itineraries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_itineraries(stage_flight_legs(spark, tables_dir))


def stage_layovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_layovers(_table(spark, tables_dir, "layovers"))


def stage_price_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage_price_observations(
        _table(spark, tables_dir, "price_history"), _table(spark, tables_dir, "search_parameters")
    )


def first_seen_per_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.first_seen_per_search(stage_price_observations(spark, tables_dir))


# Dimensions, from an empty previous state.

def merge_dim_airport(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.merge_dim_airport(None, stage_itineraries(spark, tables_dir), RUN_TS)


def merge_dim_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.merge_dim_airline(None, stage_itineraries(spark, tables_dir), RUN_TS)


def merge_dim_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.merge_dim_aircraft(None, stage_flight_legs(spark, tables_dir))


def merge_dim_cabin(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.merge_dim_cabin(None, stage_flight_legs(spark, tables_dir))


def upsert_dim_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.upsert_dim_search(None, first_seen_per_search(spark, tables_dir))


# Star schema and reports.

def _star(
    spark: SparkSession, tables_dir: str, facts_wanted: tuple[str, ...], dims_wanted: tuple[str, ...],
    keep_repeats: bool = False,
) -> dict[str, DataFrame]:
    cleansed = star.read_cleansed_tables(spark, tables_dir)
    return star.build_star(
        spark, cleansed, RUN_TS, facts_wanted=facts_wanted, dims_wanted=dims_wanted, keep_repeats=keep_repeats
    )


OFFERS = ("fact_itinerary_offer",)
OFFERS_AND_LEGS = ("fact_itinerary_offer", "fact_flight_leg")
AIRLINES, PLACES_AND_AIRLINES = ("dim_airline",), ("dim_airport", "dim_airline")


def _fact(spark: SparkSession, tables_dir: str, name: str, *dims_wanted: str) -> DataFrame:
    """One fact table with a row for every staged row, reloaded searches included."""
    wanted = tuple(dict.fromkeys((*OFFERS, name)))
    return _star(spark, tables_dir, wanted, dims_wanted, keep_repeats=True)[name]


def load_fact_itinerary_offer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(spark, tables_dir, "fact_itinerary_offer", *PLACES_AND_AIRLINES, "dim_cabin", "dim_search")


def load_fact_flight_leg(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(spark, tables_dir, "fact_flight_leg", *PLACES_AND_AIRLINES, "dim_aircraft", "dim_cabin")


def load_bridge_itinerary_layover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(spark, tables_dir, "bridge_itinerary_layover", "dim_airport")


def load_fact_price_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _fact(spark, tables_dir, "fact_price_snapshot")


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleansed = star.read_cleansed_tables(spark, tables_dir)
    return star.build_star_schema(spark, cleansed, work_folder(spark, "star"), RUN_TS)


def load_star_incremental(
    spark: SparkSession, tables_dir: str, batch_from: datetime = datetime(2025, 12, 1)
) -> DataFrame:
    """Build the star from runs before ``batch_from``, then apply the later runs as one batch."""
    cleansed = star.read_cleansed_tables(spark, tables_dir)
    slot = slot_from_labels("date", "time")
    cut = F.lit(batch_from.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    earlier = {n: df.where(~F.coalesce(slot >= cut, F.lit(False))) for n, df in cleansed.items()}
    batch = {n: df.where(F.coalesce(slot >= cut, F.lit(False))) for n, df in cleansed.items()}
    store = work_folder(spark, "star")
    star.write_star(spark, star.build_star(spark, earlier, RUN_TS), store)
    return star.load_star_incremental(spark, batch, store, SECOND_RUN_TS)


def monthly_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleanse, load and report the landed responses month by month, into a new warehouse."""
    return refresh.refresh(spark, _responses(spark, tables_dir), work_folder(spark, "warehouse"))


def publish_reporting_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleansed = star.read_cleansed_tables(spark, tables_dir)
    return star.publish_reporting_views(spark, cleansed, work_folder(spark, "star"), RUN_TS)


def publish_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = _star(spark, tables_dir, OFFERS_AND_LEGS, PLACES_AND_AIRLINES)
    return star.publish_report_files(spark, state, work_folder(spark, "reports"), RUN_TS)


def report_airline_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.star_report(_star(spark, tables_dir, OFFERS, AIRLINES), "report_airline_averages")


def report_stops_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.star_report(_star(spark, tables_dir, OFFERS, ()), "report_stops_impact")


def report_route_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.star_report(_star(spark, tables_dir, OFFERS, PLACES_AND_AIRLINES), "report_route_value")


def report_direct_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.star_report(_star(spark, tables_dir, OFFERS, PLACES_AND_AIRLINES), "report_direct_flights")


def report_lowest_co2(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.star_report(_star(spark, tables_dir, OFFERS_AND_LEGS, AIRLINES), "report_lowest_co2")


# Offer, leg and price analysis of the cleansed tables.

def cheapest_offer_per_route_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.cheapest_offer_per_route_day(_table(spark, tables_dir, "flights"))


def pareto_offers_per_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.pareto_offers_per_search(_table(spark, tables_dir, "flights"))


def airline_route_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.airline_route_share(_table(spark, tables_dir, "flights"))


def carbon_by_route_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.carbon_by_route_airline(_table(spark, tables_dir, "flights"))


def fare_outliers_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.fare_outliers_by_route(_table(spark, tables_dir, "flights"))


def connection_time_penalty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.connection_time_penalty(_table(spark, tables_dir, "flights"))


def airline_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.airline_price_index(_table(spark, tables_dir, "flights"))


def route_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offers.route_price_quantiles(_table(spark, tables_dir, "flights"))


def layover_airport_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.layover_airport_stats(_table(spark, tables_dir, "layovers"))


def delay_rate_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.delay_rate_by_airline(_table(spark, tables_dir, "flights"))


def legroom_by_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.legroom_by_aircraft(_table(spark, tables_dir, "flights"))


def amenity_counts_by_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.amenity_counts_by_airline(_table(spark, tables_dir, "flights"))


def airport_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.airport_name_history(
        _table(spark, tables_dir, "flights"), _table(spark, tables_dir, "layovers"),
        _table(spark, tables_dir, "search_metadata"),
    )


def canonical_itinerary_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.canonical_itinerary_offers(_table(spark, tables_dir, "flights"))


def distinct_flights_per_day_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.distinct_flights_per_day(_table(spark, tables_dir, "flights"))


def top_flight_numbers_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legs.top_flight_numbers(_table(spark, tables_dir, "flights"))


def search_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.search_price_summary(_table(spark, tables_dir, "price_history"))


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_change_events(_table(spark, tables_dir, "price_history"))


def daily_price_by_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.daily_price_by_route(
        _table(spark, tables_dir, "price_history"), _table(spark, tables_dir, "search_parameters")
    )


def route_demand_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.route_demand_by_weekday(
        _table(spark, tables_dir, "search_parameters"), _table(spark, tables_dir, "flights")
    )


def booking_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.booking_curve(
        _table(spark, tables_dir, "flights"), _table(spark, tables_dir, "search_parameters"),
        _table(spark, tables_dir, "search_metadata"),
    )


def price_drop_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.price_drop_lead_time(
        _table(spark, tables_dir, "price_history"), _table(spark, tables_dir, "search_parameters")
    )


def deal_rating_per_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices.deal_rating_per_search(
        _table(spark, tables_dir, "flights"), _table(spark, tables_dir, "price_history")
    )


# Network analysis.

def route_network_reachability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.reachability(_table(spark, tables_dir, "flights"), "CDG")


def shortest_flying_time_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.shortest_flying_time(_table(spark, tables_dir, "flights"), "CDG")


def airport_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.airport_rank(_table(spark, tables_dir, "flights"))


# Data quality.

def quarantine_bad_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split legs into a clean table and a quarantine folder; count rows per reason."""
    out = work_folder(spark, "legs-quality")
    tagged = quality.leg_reasons(_table(spark, tables_dir, "flights"))
    tagged.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{out}/clean")
    tagged.where(F.size("reasons") > 0).write.parquet(f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/clean").withColumn(
        "reasons", F.array().cast("array<string>")
    ).unionByName(spark.read.parquet(f"{out}/quarantine"))
    return quality.reason_counts(written)


def check_itinerary_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag inconsistent offers and write them to a quarantine folder."""
    out = work_folder(spark, "itinerary-quality")
    flagged = quality.itinerary_integrity(
        _table(spark, tables_dir, "flights"), _table(spark, tables_dir, "layovers")
    )
    flagged.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def reconcile_landed_and_cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("search_metadata", "flights", "layovers", "price_history")
    return audits.reconcile(_responses(spark, tables_dir), {n: _table(spark, tables_dir, n) for n in names})


def audit_star_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.star_key_audit(_star(spark, tables_dir, star.FACT_TABLES, star.DIMENSION_TABLES))


def currency_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.currency_audit(
        _table(spark, tables_dir, "search_parameters"), _table(spark, tables_dir, "flights")
    )


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = [quality.duplicate_rows(n, _table(spark, tables_dir, n)) for n in schemas.CLEANSED_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def collection_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.collection_gaps(_responses(spark, tables_dir))


def dedupe_landed_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the earliest landing of each search (written out) and report the landings."""
    return maintenance.dedupe_landed(spark, _responses(spark, tables_dir), work_folder(spark, "landed"))


def compact_cleansed_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.compact_partitions(
        spark, _table(spark, tables_dir, "flights"), work_folder(spark, "flights-compacted")
    )


# Raw payloads and landing.

def validate_raw_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate payloads, write the rejected ones to a quarantine folder, return every verdict."""
    out = work_folder(spark, "payloads")
    validated = payloads.validate(_table(spark, tables_dir, "raw_payloads"))
    payloads.write_quarantine(validated, f"{out}/quarantine")
    return validated.select("payload_id", "object_key", "accepted", "reason")


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.payload_fields(_table(spark, tables_dir, "raw_payloads"))


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    validated = payloads.validate(_table(spark, tables_dir, "raw_payloads"))
    return validated.where(F.col("accepted")).drop("accepted", "reason")


def parse_search_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.parse_summary(payloads.parse(_accepted(spark, tables_dir)))


def land_raw_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_folder(spark, "raw")
    payloads.land(payloads.parse(_accepted(spark, tables_dir)), out)
    landed = payloads.read_landed(spark, out)
    return landed.select(
        "departure", "arrival", "date", "time", F.col("search_metadata.id").alias("search_id")
    )


# Models.

def price_forecast_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    predictions, _ = models.price_forecast(
        _table(spark, tables_dir, "flights"), _table(spark, tables_dir, "search_parameters"),
        _table(spark, tables_dir, "search_metadata"), work_folder(spark, "price-model"),
    )
    return predictions


def fare_range_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranges, _ = models.fare_ranges(
        _table(spark, tables_dir, "price_history"), _table(spark, tables_dir, "search_metadata"),
        work_folder(spark, "fare-range-model"),
    )
    return ranges


def best_list_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores, _ = models.best_list_classifier(
        _table(spark, tables_dir, "flights"), work_folder(spark, "best-list-model")
    )
    return scores


def itinerary_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.itinerary_segments(
        _table(spark, tables_dir, "flights"), model_path=work_folder(spark, "segments-model")
    )


# Streams, run until the available input is consumed.

def ingest_payload_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_folder(spark, "ingest")
    ingest.ingest_payload_stream(
        spark, tables_dir, f"{out}/tables", f"{out}/checkpoint", file_glob="raw_payloads.parquet"
    )
    return ingest.ingest_counts(spark, f"{out}/tables")


def stream_fare_drop_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_folder(spark, "alerts")
    ingest.fare_drop_alerts(
        spark, tables_dir, f"{out}/data", f"{out}/checkpoint", file_glob="price_history.parquet"
    )
    return ingest.current_alerts(spark, f"{out}/data")


def stream_route_price_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_folder(spark, "windows")
    ingest.route_price_windows(
        spark, tables_dir, f"{out}/data", f"{out}/checkpoint", file_glob="search_responses.parquet"
    )
    return ingest.current_windows(spark, f"{out}/data")


def stream_late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_folder(spark, "late")
    ingest.late_landings(
        spark, tables_dir, f"{out}/data", f"{out}/checkpoint", file_glob="search_responses.parquet"
    )
    return spark.read.schema(ingest.LATE_SCHEMA).parquet(f"{out}/data/result")


def stream_current_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_folder(spark, "fares")
    fare_board.stream_current_fares(
        spark, tables_dir, f"{out}/board", f"{out}/checkpoint", file_glob="search_responses.parquet"
    )
    return fare_board.current_fares(spark, f"{out}/board")
