"""Flattening of nested search responses into the five cleansed tables.

Input is a DataFrame of responses with the fixed nested schema (``schemas.RESPONSE``), one
row per landed response. Each builder reads only the struct fields it needs, so on Parquet
input nested-column pruning limits every scan to its own columns. Both itinerary lists are
tagged and unnested in one ``explode`` instead of a union of two scans.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.functions.columns import (
    epoch_to_text,
    ntz_lit,
    parse_leg_time,
    run_labels,
    to_decimal,
)

DEFAULT_RUN_TS = datetime(2025, 9, 1, 8, 30)

METADATA_FIELDS = (
    "status", "json_endpoint", "created_at", "processed_at", "google_flights_url",
    "raw_html_file", "prettify_html_file", "total_time_taken",
)
PARAMETER_FIELDS = (
    "engine", "hl", "gl", "departure_id", "arrival_id", "outbound_date", "return_date",
    "currency",
)


def search_id_col() -> Column:
    return F.col("search_metadata.id").alias("search_id")


def search_metadata(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct metadata records, copied unchanged (``carry`` columns kept alongside)."""
    return responses.select(
        search_id_col(),
        *[F.col(f"search_metadata.{f}").alias(f) for f in METADATA_FIELDS],
        *carry,
    ).distinct()


def search_parameters(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Distinct search parameter records, copied unchanged (``carry`` columns kept)."""
    return responses.select(
        search_id_col(),
        *[F.col(f"search_parameters.{f}").alias(f) for f in PARAMETER_FIELDS],
        *carry,
    ).distinct()


def price_history(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per [epoch seconds, price] pair; a short pair gives a NULL price.

    ``date_time`` is the epoch as 'yyyy-MM-dd HH:mm:ss' UTC text. Nothing is de-duplicated.
    """
    pairs = responses.select(
        search_id_col(), *carry, F.explode("price_insights.price_history").alias("pair")
    )
    seconds = F.get(F.col("pair"), 0)
    return pairs.select(
        "search_id",
        seconds.alias("timestamp"),
        F.get(F.col("pair"), 1).alias("price"),
        epoch_to_text(seconds).alias("date_time"),
        *carry,
    )


ITINERARY_FIELDS = (
    "departure_token", "type", "airline_logo", "total_duration", "price", "carbon_emissions",
    "flights", "layovers",
)


def tagged_itineraries(
    responses: DataFrame, carry: tuple[str, ...] = (), fields: tuple[str, ...] = ITINERARY_FIELDS
) -> DataFrame:
    """One row per itinerary of both lists, with its list tag in ``flight_type``.

    ``carry`` names columns of the response row kept on every output row; only the
    itinerary ``fields`` are kept, so the scan reads no other nested column.
    """

    def tag(name: str, label: str) -> Column:
        # Zipping the fields' own lists lets the scan leave the other fields out.
        items = F.arrays_zip(*[F.col(f"{name}.{f}") for f in fields])
        return F.transform(
            F.coalesce(items, F.array()), lambda it: F.struct(F.lit(label).alias("flight_type"), it.alias("it"))
        )

    both = F.concat(tag("best_flights", "best"), tag("other_flights", "other"))
    return responses.select(search_id_col(), *carry, F.explode(both).alias("x")).select(
        "search_id", *carry, F.col("x.flight_type").alias("flight_type"), F.col("x.it").alias("it")
    )


LEG_COLUMNS = (
    "search_id", "departure_token", "leg_number", "departure_airport_name",
    "departure_airport_id", "arrival_airport_name", "arrival_airport_id", "flight_duration",
    "airplane_type", "airline", "airline_logo", "travel_class", "flight_number", "legroom",
    "extensions", "often_delayed", "total_itinerary_duration", "itinerary_price",
    "carbon_emissions", "typical_carbon_emissions", "carbon_difference_percent", "flight_type",
    "trip_type", "departure_datetime", "arrival_datetime", "price_euros", "search_timestamp",
    "year", "month",
)


def flatten_legs(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per leg of every itinerary of both lists, repeats kept, times still as text.

    Itinerary values (price, duration, type, carbon) repeat on each leg; the leg's own logo
    is kept and the itinerary's dropped.
    """
    fields = ("departure_token", "type", "total_duration", "price", "carbon_emissions", "flights")
    legs = tagged_itineraries(responses, carry, fields).select(
        "search_id",
        *carry,
        "flight_type",
        "it",
        F.posexplode("it.flights").alias("leg_number", "leg"),
    )
    return legs.select(
        "search_id",
        F.col("it.departure_token").alias("departure_token"),
        F.col("leg_number").cast("int").alias("leg_number"),
        F.col("leg.departure_airport.name").alias("departure_airport_name"),
        F.col("leg.departure_airport.id").alias("departure_airport_id"),
        F.col("leg.departure_airport.time").alias("departure_time"),
        F.col("leg.arrival_airport.name").alias("arrival_airport_name"),
        F.col("leg.arrival_airport.id").alias("arrival_airport_id"),
        F.col("leg.arrival_airport.time").alias("arrival_time"),
        F.col("leg.duration").alias("flight_duration"),
        F.col("leg.airplane").alias("airplane_type"),
        F.col("leg.airline").alias("airline"),
        F.col("leg.airline_logo").alias("airline_logo"),
        F.col("leg.travel_class").alias("travel_class"),
        F.col("leg.flight_number").alias("flight_number"),
        F.col("leg.legroom").alias("legroom"),
        F.col("leg.extensions").alias("extensions"),
        F.col("leg.often_delayed_by_over_30_min").alias("often_delayed"),
        F.col("it.total_duration").alias("total_itinerary_duration"),
        F.col("it.price").alias("itinerary_price"),
        F.col("it.carbon_emissions.this_flight").alias("carbon_emissions"),
        F.col("it.carbon_emissions.typical_for_this_route").alias("typical_carbon_emissions"),
        F.col("it.carbon_emissions.difference_percent").alias("carbon_difference_percent"),
        "flight_type",
        F.col("it.type").alias("trip_type"),
        *carry,
    )


def enrich_legs(legs: DataFrame, run_ts: datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Parse leg times, convert the price to decimal euros, stamp the run and add year/month.

    Times are local 'yyyy-MM-dd HH:mm' text read as zone-less timestamps (NULL when they do
    not parse); a price that does not fit decimal(10,2) becomes NULL; ``search_timestamp``
    is the run's clock. The time strings are dropped.
    """
    dep_ts = parse_leg_time("departure_time")
    carry = [c for c in legs.columns if c not in LEG_COLUMNS and c not in ("departure_time", "arrival_time")]
    enriched = legs.withColumns(
        {
            "departure_datetime": dep_ts,
            "arrival_datetime": parse_leg_time("arrival_time"),
            "price_euros": to_decimal("itinerary_price", 10, 2),
            "search_timestamp": ntz_lit(run_ts),
            "year": F.year(dep_ts),
            "month": F.month(dep_ts),
        }
    )
    return enriched.select(*LEG_COLUMNS, *carry)


def flight_legs(
    responses: DataFrame, run_ts: datetime = DEFAULT_RUN_TS, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Cleansed legs: ``flatten_legs`` then ``enrich_legs``."""
    return enrich_legs(flatten_legs(responses, carry), run_ts)


def flatten_layovers(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per layover of every itinerary of both lists; a missing overnight is false.

    An itinerary with no or a NULL layover list gives no row.
    """
    rows = tagged_itineraries(responses, carry, ("departure_token", "layovers")).select(
        "search_id",
        *carry,
        "flight_type",
        F.col("it.departure_token").alias("departure_token"),
        F.posexplode("it.layovers").alias("layover_number", "lay"),
    )
    return rows.select(
        "search_id",
        "departure_token",
        F.col("layover_number").cast("int").alias("layover_number"),
        F.col("lay.duration").alias("layover_duration"),
        F.col("lay.name").alias("layover_airport_name"),
        F.col("lay.id").alias("layover_airport_id"),
        F.coalesce(F.col("lay.overnight"), F.lit(False)).alias("is_overnight"),
        "flight_type",
        *carry,
    )


def arrival_city(responses: DataFrame) -> Column:
    """Partition label of a response: its destination, else 'unknown'."""
    return F.coalesce(F.col("search_parameters.arrival_id"), F.lit("unknown"))


def cleansed_tables(responses: DataFrame, run_ts: datetime = DEFAULT_RUN_TS) -> dict[str, DataFrame]:
    """The five cleansed tables of one run, each labelled arrival_city, date and time.

    Every row carries the destination of its own response (else 'unknown'), so one run
    over many responses writes one partition per destination.
    """
    date_label, time_label = run_labels(run_ts)
    carry = ("arrival_city",)
    labelled = responses.withColumn("arrival_city", arrival_city(responses))

    def label(df: DataFrame) -> DataFrame:
        return df.withColumns({"date": F.lit(date_label), "time": F.lit(time_label)})

    return {
        "search_metadata": label(search_metadata(labelled, carry)),
        "search_parameters": label(search_parameters(labelled, carry)),
        "price_history": label(price_history(labelled, carry)),
        "flights": label(flight_legs(labelled, run_ts, carry)),
        "layovers": label(flatten_layovers(labelled, carry)),
    }


# Reference statements (DuckDB) of what the builders return, over the landed responses.
SEARCH_METADATA_SQL = """
SELECT DISTINCT search_metadata.id AS search_id, search_metadata.status AS status,
  search_metadata.json_endpoint AS json_endpoint, search_metadata.created_at AS created_at,
  search_metadata.processed_at AS processed_at,
  search_metadata.google_flights_url AS google_flights_url,
  search_metadata.raw_html_file AS raw_html_file,
  search_metadata.prettify_html_file AS prettify_html_file,
  search_metadata.total_time_taken AS total_time_taken
FROM search_responses
"""

SEARCH_PARAMETERS_SQL = """
SELECT DISTINCT search_metadata.id AS search_id, search_parameters.engine AS engine,
  search_parameters.hl AS hl, search_parameters.gl AS gl,
  search_parameters.departure_id AS departure_id, search_parameters.arrival_id AS arrival_id,
  search_parameters.outbound_date AS outbound_date, search_parameters.return_date AS return_date,
  search_parameters.currency AS currency
FROM search_responses
"""

PRICE_HISTORY_SQL = """
WITH pairs AS (
  SELECT search_metadata.id AS search_id, unnest(price_insights.price_history) AS pair
  FROM search_responses
)
SELECT search_id, pair[1] AS "timestamp",
  CASE WHEN len(pair) >= 2 THEN pair[2] END AS price,
  strftime(make_timestamp(pair[1] * 1000000), '%Y-%m-%d %H:%M:%S') AS date_time
FROM pairs
"""

_ITINERARIES_SQL = """
its AS (
  SELECT search_metadata.id AS search_id, 'best' AS flight_type, unnest(best_flights) AS it
  FROM search_responses
  UNION ALL
  SELECT search_metadata.id, 'other', unnest(other_flights) FROM search_responses
)
"""

FLIGHT_LEGS_SQL = (
    "WITH "
    + _ITINERARIES_SQL
    + """,
legs AS (
  SELECT search_id, flight_type, it,
    unnest(generate_series(0, coalesce(len(it.flights), 0) - 1)) AS leg_number
  FROM its
),
flat AS (
  SELECT search_id, flight_type, it, leg_number, it.flights[leg_number + 1] AS leg FROM legs
)
SELECT search_id, it.departure_token AS departure_token, CAST(leg_number AS INTEGER) AS leg_number,
  leg.departure_airport.name AS departure_airport_name,
  leg.departure_airport.id AS departure_airport_id,
  leg.arrival_airport.name AS arrival_airport_name, leg.arrival_airport.id AS arrival_airport_id,
  leg.duration AS flight_duration, leg.airplane AS airplane_type, leg.airline AS airline,
  leg.airline_logo AS airline_logo, leg.travel_class AS travel_class,
  leg.flight_number AS flight_number, leg.legroom AS legroom, leg.extensions AS extensions,
  leg.often_delayed_by_over_30_min AS often_delayed,
  it.total_duration AS total_itinerary_duration, it.price AS itinerary_price,
  it.carbon_emissions.this_flight AS carbon_emissions,
  it.carbon_emissions.typical_for_this_route AS typical_carbon_emissions,
  it.carbon_emissions.difference_percent AS carbon_difference_percent,
  flight_type, it.type AS trip_type,
  CASE WHEN regexp_full_match(leg.departure_airport.time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}')
       THEN try_strptime(leg.departure_airport.time, '%Y-%m-%d %H:%M') END AS departure_datetime,
  CASE WHEN regexp_full_match(leg.arrival_airport.time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}')
       THEN try_strptime(leg.arrival_airport.time, '%Y-%m-%d %H:%M') END AS arrival_datetime,
  TRY_CAST(it.price AS DECIMAL(10, 2)) AS price_euros,
  TIMESTAMP '2025-09-01 08:30:00' AS search_timestamp,
  CAST(year(departure_datetime) AS INTEGER) AS year,
  CAST(month(departure_datetime) AS INTEGER) AS month
FROM flat
"""
)

LAYOVERS_SQL = (
    "WITH "
    + _ITINERARIES_SQL
    + """,
lays AS (
  SELECT search_id, flight_type, it,
    unnest(generate_series(0, coalesce(len(it.layovers), 0) - 1)) AS layover_number
  FROM its
)
SELECT search_id, it.departure_token AS departure_token,
  CAST(layover_number AS INTEGER) AS layover_number,
  it.layovers[layover_number + 1].duration AS layover_duration,
  it.layovers[layover_number + 1].name AS layover_airport_name,
  it.layovers[layover_number + 1].id AS layover_airport_id,
  coalesce(it.layovers[layover_number + 1].overnight, false) AS is_overnight,
  flight_type
FROM lays
"""
)


def layovers(responses: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Cleansed layovers (same as ``flatten_layovers``)."""
    return flatten_layovers(responses, carry)
