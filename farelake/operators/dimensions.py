"""Dimension builders: calendar, clock and the five merged dimensions.

Each merge takes the previous state of a dimension (``None`` on a first build) and returns
its next state; existing surrogate keys never change. The merges are joins, anti joins and
unions in place of SQL ``MERGE``: the source is first reduced to one row per match key, so
two spellings of one name in a batch can never insert two rows.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake import schemas
from farelake.functions.columns import date_key, ntz_lit
from farelake.operators.keys import max_key, with_surrogate_key
from farelake.sources.tables import conform


def empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], schemas.struct_of(schemas.STAR[table]))


def generate_rows(spark: SparkSession, n: int) -> DataFrame:
    """The sequence 0..n-1 as column ``id``, spread over the default parallelism."""
    return spark.range(n)


def dim_date(spark: SparkSession, start: date = date(2023, 1, 1), days: int = 1826) -> DataFrame:
    """Calendar rows from ``start``: ISO weekday (Monday 1), ISO week, short English names."""
    d = F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int"))
    dow = (F.weekday(d) + 1).cast("int")
    return generate_rows(spark, days).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMM").alias("month_name"),
        F.quarter(d).alias("quarter_num"),
        F.year(d).alias("year_num"),
        dow.isin(6, 7).alias("is_weekend"),
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """One row per minute of the day; key hhmm00, seconds always 0."""
    h = (F.col("id") / 60).cast("int")
    m = (F.col("id") % 60).cast("int")
    return generate_rows(spark, 1440).select(
        (h * 10000 + m * 100).cast("int").alias("time_key"),
        h.alias("hour_num"),
        m.alias("minute_num"),
        F.lit(0).alias("second_num"),
        F.col("id").cast("int").alias("minute_of_day"),
    )


def _blank(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(""))


def merge_dim_airport(
    previous: DataFrame | None, itineraries: DataFrame, run_ts: datetime,
    legs: DataFrame | None = None, reopen: bool = True,
) -> DataFrame:
    """Type 2 airport history from itinerary origins and destinations.

    Per airport id of the source (smallest name wins, NULL compared as ''): no current row
    inserts one; a current row with another name is closed at ``run_ts`` and the new name
    inserted; the same name changes nothing. Passing ``legs`` also adds the airports that
    only appear as connections. ``reopen=False`` closes a renamed airport without inserting
    its new name in the same merge (it is inserted by the next one).
    """
    spark = itineraries.sparkSession
    prev = previous if previous is not None else empty(spark, "dim_airport")
    def airports(df: DataFrame, sides: tuple[str, str]) -> DataFrame:
        """(airport_id, n) of both ends of each row, from one scan."""
        pairs = F.array(
            *[F.struct(F.col(f"{p}_airport_id").alias("airport_id"), F.col(f"{p}_airport_name").alias("n"))
              for p in sides]
        )
        return df.select(F.explode(pairs).alias("a")).select("a.airport_id", "a.n")

    ends = airports(itineraries, ("origin", "dest"))
    if legs is not None:
        ends = ends.unionByName(airports(legs, ("departure", "arrival")))
    source = (
        ends.where(F.col("airport_id").isNotNull())
        .groupBy("airport_id")
        .agg(F.min(F.struct(_blank("n").alias("k"), F.col("n").alias("n"))).alias("s"))
        .select("airport_id", F.col("s.n").alias("airport_name"))
    )
    current = prev.where("is_current").select(
        "airport_id", F.col("airport_key").alias("cur_key"), F.col("airport_name").alias("cur_name")
    )
    matched = source.join(current, "airport_id", "left")
    differs = F.coalesce(F.col("cur_name"), F.lit("")) != F.coalesce(F.col("airport_name"), F.lit(""))
    to_close = matched.where(F.col("cur_key").isNotNull() & differs).select(
        F.col("cur_key").alias("airport_key"), F.lit(True).alias("_close")
    )
    inserts = F.col("cur_key").isNull() | (differs if reopen else F.lit(False))
    to_insert = matched.where(inserts).select("airport_id", "airport_name")
    kept = prev.join(to_close, "airport_key", "left").select(
        "airport_key",
        "airport_id",
        "airport_name",
        "effective_ts",
        F.when(F.col("_close"), ntz_lit(run_ts)).otherwise(F.col("end_ts")).alias("end_ts"),
        F.when(F.col("_close"), F.lit(False)).otherwise(F.col("is_current")).alias("is_current"),
    )
    inserted = with_surrogate_key(to_insert, "airport_key", max_key(previous, "airport_key")).select(
        "airport_key",
        "airport_id",
        "airport_name",
        ntz_lit(run_ts).alias("effective_ts"),
        F.lit(None).cast("timestamp_ntz").alias("end_ts"),
        F.lit(True).alias("is_current"),
    )
    return conform(kept.unionByName(inserted), schemas.STAR["dim_airport"])


def _new_names(source: DataFrame, name_col: str, known: DataFrame, known_col: str) -> DataFrame:
    """Names of ``source`` whose upper case is unknown; the smallest spelling per upper case."""
    candidates = (
        source.where(F.col(name_col).isNotNull())
        .groupBy(F.upper(name_col).alias("_u"))
        .agg(F.min(name_col).alias(known_col))
    )
    seen = known.select(F.upper(known_col).alias("_u"))
    return candidates.join(seen, "_u", "left_anti").select(known_col)


def merge_dim_airline(
    previous: DataFrame | None, itineraries: DataFrame, run_ts: datetime,
    legs: DataFrame | None = None,
) -> DataFrame:
    """Insert-only airlines of first legs, matched case-insensitively against current rows.

    Passing ``legs`` also adds the carriers of connecting legs.
    """
    spark = itineraries.sparkSession
    prev = previous if previous is not None else empty(spark, "dim_airline")
    source = itineraries.select("airline_name")
    if legs is not None:
        source = source.unionByName(legs.select(F.col("airline").alias("airline_name")))
    new = _new_names(source, "airline_name", prev.where("is_current"), "airline_name")
    inserted = with_surrogate_key(new, "airline_key", max_key(previous, "airline_key")).select(
        "airline_key",
        "airline_name",
        ntz_lit(run_ts).alias("effective_ts"),
        F.lit(None).cast("timestamp_ntz").alias("end_ts"),
        F.lit(True).alias("is_current"),
    )
    return conform(prev.unionByName(inserted), schemas.STAR["dim_airline"])


def merge_dim_aircraft(previous: DataFrame | None, legs: DataFrame) -> DataFrame:
    """Insert-only aircraft types of all legs, matched case-insensitively."""
    spark = legs.sparkSession
    prev = previous if previous is not None else empty(spark, "dim_aircraft")
    new = _new_names(legs, "airplane_type", prev, "aircraft_type")
    inserted = with_surrogate_key(new, "aircraft_key", max_key(previous, "aircraft_key"))
    return conform(prev.unionByName(inserted), schemas.STAR["dim_aircraft"])


def merge_dim_cabin(previous: DataFrame | None, legs: DataFrame) -> DataFrame:
    """Insert-only cabin classes of all legs, matched case-insensitively."""
    spark = legs.sparkSession
    prev = previous if previous is not None else empty(spark, "dim_cabin")
    new = _new_names(legs, "travel_class", prev, "cabin_name")
    inserted = with_surrogate_key(new, "cabin_key", max_key(previous, "cabin_key"))
    return conform(prev.unionByName(inserted), schemas.STAR["dim_cabin"])


def upsert_dim_search(previous: DataFrame | None, first_seen: DataFrame) -> DataFrame:
    """Type 1 upsert: matched searches take the source's created_ts (even later or NULL)."""
    spark = first_seen.sparkSession
    prev = previous if previous is not None else empty(spark, "dim_search")
    src = first_seen.select("search_id", F.col("created_ts").alias("_src_ts"), F.lit(True).alias("_in_src"))
    joined = prev.join(src, "search_id", "left")
    kept = joined.select(
        "search_key",
        "search_id",
        F.when(F.col("_in_src"), F.col("_src_ts")).otherwise(F.col("created_ts")).alias("created_ts"),
    )
    new = src.join(prev.select("search_id"), "search_id", "left_anti").select(
        "search_id", F.col("_src_ts").alias("created_ts")
    )
    inserted = with_surrogate_key(new, "search_key", max_key(previous, "search_key"))
    return conform(kept.unionByName(inserted), schemas.STAR["dim_search"])
