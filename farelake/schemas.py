"""Fixed schemas of the search responses, the cleansed tables and the star schema.

Every reader in the package applies one of these schemas instead of inferring one, so a
field missing from a whole batch reads as NULL rather than failing the plan, and a value of
the wrong JSON type reads as NULL rather than changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
B = T.BooleanType()
D = T.DoubleType()
NTZ = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


AIRPORT = _struct(("name", S), ("id", S), ("time", S))

LEG = _struct(
    ("departure_airport", AIRPORT),
    ("arrival_airport", AIRPORT),
    ("duration", L),
    ("airplane", S),
    ("airline", S),
    ("airline_logo", S),
    ("travel_class", S),
    ("flight_number", S),
    ("legroom", S),
    ("extensions", T.ArrayType(S)),
    ("often_delayed_by_over_30_min", B),
)

LAYOVER = _struct(("duration", L), ("name", S), ("id", S), ("overnight", B))

CARBON = _struct(("this_flight", L), ("typical_for_this_route", L), ("difference_percent", L))

ITINERARY = _struct(
    ("departure_token", S),
    ("type", S),
    ("airline_logo", S),
    ("total_duration", L),
    ("price", L),
    ("carbon_emissions", CARBON),
    ("flights", T.ArrayType(LEG)),
    ("layovers", T.ArrayType(LAYOVER)),
)

SEARCH_METADATA = _struct(
    ("id", S),
    ("status", S),
    ("json_endpoint", S),
    ("created_at", S),
    ("processed_at", S),
    ("google_flights_url", S),
    ("raw_html_file", S),
    ("prettify_html_file", S),
    ("total_time_taken", D),
)

SEARCH_PARAMETERS = _struct(
    ("engine", S),
    ("hl", S),
    ("gl", S),
    ("departure_id", S),
    ("arrival_id", S),
    ("outbound_date", S),
    ("return_date", S),
    ("currency", S),
)

# One search response document, as the search API returns it.
RESPONSE = _struct(
    ("search_metadata", SEARCH_METADATA),
    ("search_parameters", SEARCH_PARAMETERS),
    ("price_insights", _struct(("price_history", T.ArrayType(T.ArrayType(L))))),
    ("best_flights", T.ArrayType(ITINERARY)),
    ("other_flights", T.ArrayType(ITINERARY)),
)

# Partition labels of every cleansed table: destination and the clock of the run.
LABELS = ("arrival_city", "date", "time")

# Column types of the five cleansed tables, in stored order (labels excluded).
CLEANSED: dict[str, list[tuple[str, T.DataType]]] = {
    "search_metadata": [
        ("search_id", S), ("status", S), ("json_endpoint", S), ("created_at", S),
        ("processed_at", S), ("google_flights_url", S), ("raw_html_file", S),
        ("prettify_html_file", S), ("total_time_taken", D),
    ],
    "search_parameters": [
        ("search_id", S), ("engine", S), ("hl", S), ("gl", S), ("departure_id", S),
        ("arrival_id", S), ("outbound_date", S), ("return_date", S), ("currency", S),
    ],
    "price_history": [("search_id", S), ("timestamp", L), ("price", L), ("date_time", S)],
    "flights": [
        ("search_id", S), ("departure_token", S), ("leg_number", I),
        ("departure_airport_name", S), ("departure_airport_id", S),
        ("arrival_airport_name", S), ("arrival_airport_id", S), ("flight_duration", L),
        ("airplane_type", S), ("airline", S), ("airline_logo", S), ("travel_class", S),
        ("flight_number", S), ("legroom", S), ("extensions", T.ArrayType(S)),
        ("often_delayed", B), ("total_itinerary_duration", L), ("itinerary_price", L),
        ("carbon_emissions", L), ("typical_carbon_emissions", L),
        ("carbon_difference_percent", L), ("flight_type", S), ("trip_type", S),
        ("departure_datetime", NTZ), ("arrival_datetime", NTZ),
        ("price_euros", T.DecimalType(10, 2)), ("search_timestamp", NTZ), ("year", I),
        ("month", I),
    ],
    "layovers": [
        ("search_id", S), ("departure_token", S), ("layover_number", I),
        ("layover_duration", L), ("layover_airport_name", S), ("layover_airport_id", S),
        ("is_overnight", B), ("flight_type", S),
    ],
}

CLEANSED_TABLES = tuple(CLEANSED)

# Star schema: date and time keys are int, every other *_key is bigint.
STAR: dict[str, list[tuple[str, T.DataType]]] = {
    "dim_date": [
        ("date_key", I), ("full_date", T.DateType()), ("day_of_week", I), ("day_name", S),
        ("day_of_month", I), ("week_of_year", I), ("month_num", I), ("month_name", S),
        ("quarter_num", I), ("year_num", I), ("is_weekend", B),
    ],
    "dim_time": [
        ("time_key", I), ("hour_num", I), ("minute_num", I), ("second_num", I),
        ("minute_of_day", I),
    ],
    "dim_airport": [
        ("airport_key", L), ("airport_id", S), ("airport_name", S), ("effective_ts", NTZ),
        ("end_ts", NTZ), ("is_current", B),
    ],
    "dim_airline": [
        ("airline_key", L), ("airline_name", S), ("effective_ts", NTZ), ("end_ts", NTZ),
        ("is_current", B),
    ],
    "dim_aircraft": [("aircraft_key", L), ("aircraft_type", S)],
    "dim_cabin": [("cabin_key", L), ("cabin_name", S)],
    "dim_search": [("search_key", L), ("search_id", S), ("created_ts", NTZ)],
    "fact_itinerary_offer": [
        ("itinerary_offer_key", L), ("search_id", S), ("departure_token", S),
        ("search_key", L), ("departure_airport_key", L), ("arrival_airport_key", L),
        ("airline_key", L), ("cabin_key", L), ("departure_date_key", I),
        ("arrival_date_key", I), ("departure_time_key", I), ("arrival_time_key", I),
        ("total_itinerary_duration", L), ("stops_count", L),
        ("price_eur", T.DecimalType(18, 2)), ("itinerary_price_raw", L), ("flight_type", S),
        ("trip_type", S), ("offer_created_ts", NTZ),
    ],
    "fact_flight_leg": [
        ("flight_leg_key", L), ("itinerary_offer_key", L), ("leg_number", I),
        ("flight_number", S), ("aircraft_key", L), ("airline_key", L),
        ("departure_airport_key", L), ("arrival_airport_key", L), ("departure_date_key", I),
        ("arrival_date_key", I), ("departure_time_key", I), ("arrival_time_key", I),
        ("cabin_key", L), ("flight_duration", L), ("often_delayed", B), ("legroom", S),
        ("carbon_emissions", L), ("typical_carbon_emissions", L), ("carbon_diff_percent", L),
    ],
    "bridge_itinerary_layover": [
        ("itinerary_offer_key", L), ("layover_seq", I), ("layover_airport_key", L),
        ("layover_duration", L), ("is_overnight", B),
    ],
    "fact_price_snapshot": [
        ("price_snapshot_key", L), ("itinerary_offer_key", L), ("snapshot_date_key", I),
        ("snapshot_time_key", I), ("price_amount", T.DecimalType(18, 2)),
        ("snapshot_ts", NTZ), ("source", S),
    ],
}

STAR_TABLES = tuple(STAR)

# Raw payload table: one received response body per row.
RAW_PAYLOADS = _struct(("payload_id", L), ("object_key", S), ("received_ts", NTZ), ("body", S))


def struct_of(columns: list[tuple[str, T.DataType]]) -> T.StructType:
    return _struct(*columns)


def ddl(columns: list[tuple[str, T.DataType]]) -> str:
    return ", ".join(f"{n} {t.simpleString()}" for n, t in columns)
