"""Star-schema builds: full rebuild, incremental batch loads, views and report files.

A build reads the cleansed tables, removes reload repeats, merges the dimensions, loads
offers (with their keys) and then the facts that depend on them. A store keeps facts as
append-only loads and each state's dimensions in a folder of their own. A state is published
with the loads it is made of only once everything is written, and nothing published is ever
deleted, so a build that stops at any moment leaves the previous state in place.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake import schemas
from farelake.operators import dimensions as dim
from farelake.operators import facts, reports, staging
from farelake.plans import pointers
from farelake.sources.tables import read_if_stored, read_table

DEFAULT_RUN_TS = datetime(2025, 9, 1, 8, 30)
SOURCE_TABLES = ("search_parameters", "price_history", "flights", "layovers")
FACT_TABLES = ("fact_itinerary_offer", "fact_flight_leg", "bridge_itinerary_layover", "fact_price_snapshot")
# Tables in load order: dimensions before facts, offers before the facts that use them.
LOAD_ORDER = schemas.STAR_TABLES
DIMENSION_TABLES = tuple(n for n in LOAD_ORDER if n not in FACT_TABLES)


def read_cleansed_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in SOURCE_TABLES}


def keep_one(
    df: DataFrame, keys: list[str], first: str, partition_by: list[str] | None = None
) -> DataFrame:
    """One row per ``keys`` among rows with a non-NULL departure token; others kept as is.

    The kept row is the one with the smallest ``first`` column (then the other columns),
    so the choice does not depend on partitioning. Rows without a token each form their
    own group (a per-row discriminator), so one aggregation serves both kinds of rows.
    With ``partition_by`` (a prefix of ``keys``) the rows are hash-partitioned on it
    first and the aggregation, and every later step grouped or joined on it, needs no
    further shuffle.
    """
    others = [c for c in df.columns if c not in keys and c != first]
    if partition_by:
        df = df.repartition(*partition_by)
    alone = F.when(F.col("departure_token").isNull(), F.monotonically_increasing_id())
    picked = df.withColumn("_alone", alone).groupBy(*keys, "_alone").agg(
        F.min(F.struct(first, *others)).alias("_r")
    )
    flat = picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in [first, *others]])
    return flat.select(*df.columns)


def staged_tables(cleansed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged inputs of a build as they are, repeats of reloaded searches included."""
    legs = staging.stage_flight_legs(cleansed["flights"])
    return {
        "legs": legs,
        "itineraries": staging.stage_itineraries(legs),
        "layovers": staging.stage_layovers(cleansed["layovers"]),
        "observations": staging.stage_price_observations(cleansed["price_history"], cleansed["search_parameters"]),
    }


def staged_batch(cleansed: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged, de-duplicated inputs of a build: legs, itineraries, layovers, observations."""
    # Legs and layovers are hash-partitioned by offer once: the itinerary rollup and the
    # joins of legs and layovers to their offers then need no further shuffle of them.
    offer = ["search_id", "departure_token"]
    legs = keep_one(
        staging.stage_flight_legs(cleansed["flights"]),
        [*offer, "leg_number"],
        "search_timestamp",
        partition_by=offer,
    )
    lays = keep_one(
        staging.stage_layovers(cleansed["layovers"]),
        [*offer, "layover_seq"],
        "layover_duration",
        partition_by=offer,
    )
    observations = staging.stage_price_observations(
        cleansed["price_history"], cleansed["search_parameters"]
    ).distinct()
    return {
        "legs": legs,
        "itineraries": staging.stage_itineraries(legs),
        "layovers": lays,
        "observations": observations,
    }


def build_dimensions(
    spark: SparkSession, batch: dict[str, DataFrame], run_ts: datetime,
    previous: dict[str, DataFrame] | None = None, wanted: tuple[str, ...] = DIMENSION_TABLES,
) -> dict[str, DataFrame]:
    """The next state of the wanted dimensions.

    Merges that go over earlier rows join them with the whole batch. Their results are
    checkpointed, or every fact that looks them up, and every write, would stage the batch again.
    """
    prev = previous or {}
    makers = {
        "dim_date": lambda old: dim.dim_date(spark) if old is None else old,
        "dim_time": lambda old: dim.dim_time(spark) if old is None else old,
        "dim_airport": lambda old: dim.merge_dim_airport(old, batch["itineraries"], run_ts).checkpoint(),
        "dim_airline": lambda old: dim.merge_dim_airline(old, batch["itineraries"], run_ts),
        "dim_aircraft": lambda old: dim.merge_dim_aircraft(old, batch["legs"]),
        "dim_cabin": lambda old: dim.merge_dim_cabin(old, batch["legs"]),
        "dim_search": lambda old: dim.upsert_dim_search(
            old, staging.first_seen_per_search(batch["observations"])
        ).checkpoint(),
    }
    return {name: makers[name](prev.get(name)) for name in wanted}


def build_update(
    spark: SparkSession, cleansed: dict[str, DataFrame], run_ts: datetime = DEFAULT_RUN_TS,
    previous: dict[str, DataFrame] | None = None, drop_empty: bool = False,
    facts_wanted: tuple[str, ...] = FACT_TABLES, dims_wanted: tuple[str, ...] = DIMENSION_TABLES,
    keep_repeats: bool = False,
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Next dimensions and the new fact rows of one cleansed batch.

    With no ``previous`` state this is a full rebuild. Otherwise dimensions merge against
    the previous ones and facts are loaded only for offers whose (search_id,
    departure_token) is new (NULL tokens compared as equal), so a replayed batch adds nothing.
    Facts have NULL keys for dimensions that are not wanted. ``keep_repeats`` loads the staged
    rows as they are, with those of searches that were cleansed more than once.
    """
    # The staged batch feeds every dimension and fact; it is deterministic, so a lost
    # cached block is simply recomputed.
    staged = staged_tables(cleansed) if keep_repeats else staged_batch(cleansed)
    batch = {k: v.persist(StorageLevel.MEMORY_AND_DISK) for k, v in staged.items()}
    dims = build_dimensions(spark, batch, run_ts, previous, dims_wanted)
    prev = previous or {}
    itineraries = batch["itineraries"]
    old_offers = prev.get("fact_itinerary_offer")
    if old_offers is not None:
        seen = old_offers.select(
            F.col("search_id").alias("_s"), F.col("departure_token").alias("_t")
        )
        itineraries = itineraries.join(
            seen,
            (itineraries["search_id"] == seen["_s"])
            & itineraries["departure_token"].eqNullSafe(seen["_t"]),
            "left_anti",
        )
    new_offers = facts.load_fact_itinerary_offer(itineraries, dims, old_offers)
    loaders = {
        "fact_itinerary_offer": lambda: new_offers,
        "fact_flight_leg": lambda: facts.load_fact_flight_leg(
            batch["legs"], new_offers, dims, prev.get("fact_flight_leg")
        ),
        "bridge_itinerary_layover": lambda: facts.load_bridge_itinerary_layover(
            batch["layovers"], new_offers, dims
        ),
        "fact_price_snapshot": lambda: facts.load_fact_price_snapshot(
            batch["observations"], new_offers, drop_empty, prev.get("fact_price_snapshot")
        ),
    }
    new_facts = {name: loaders[name]() for name in facts_wanted}
    for table in batch.values():
        table.unpersist()
    return dims, new_facts


def build_star(
    spark: SparkSession, cleansed: dict[str, DataFrame], run_ts: datetime = DEFAULT_RUN_TS,
    previous: dict[str, DataFrame] | None = None, drop_empty: bool = False,
    facts_wanted: tuple[str, ...] = FACT_TABLES, dims_wanted: tuple[str, ...] = DIMENSION_TABLES,
    keep_repeats: bool = False,
) -> dict[str, DataFrame]:
    """The full next state of the star tables (previous facts plus the new ones)."""
    dims, new_facts = build_update(
        spark, cleansed, run_ts, previous, drop_empty, facts_wanted, dims_wanted, keep_repeats
    )
    prev = previous or {}
    out = dict(dims)
    for name, new in new_facts.items():
        out[name] = prev[name].unionByName(new) if name in prev else new
    return out


POINTER_SCHEMA = "state string, loads array<string>"


def write_update(
    spark: SparkSession, store: str, dims: dict[str, DataFrame], new_facts: dict[str, DataFrame],
    previous_loads: tuple[str, ...] = (),
) -> str:
    """Store a new state: fresh dimensions, the new fact rows as one more load, then publish it.

    Facts are append-only, so a state lists the loads it is made of and an incremental
    load writes only its own rows; the dimensions are small and rewritten whole. Nothing
    is visible to readers until the new state is published.
    """
    root = store.rstrip("/")
    load = f"{datetime.now().strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"
    folder = f"{root}/state-{load}"
    for name in DIMENSION_TABLES:
        dims[name].write.mode("errorifexists").parquet(f"{folder}/{name}")
    for name in FACT_TABLES:
        new_facts[name].write.mode("errorifexists").parquet(f"{root}/facts/{name}/load={load}")
    pointers.publish(spark, f"{root}/_states", POINTER_SCHEMA, folder, [*previous_loads, load])
    return folder


def write_star(spark: SparkSession, state: dict[str, DataFrame], store: str) -> str:
    """Store a complete state (a first build) in ``store``."""
    return write_update(spark, store, state, state)


def current_pointer(spark: SparkSession, store: str) -> tuple[str, list[str]] | None:
    """Folder and loads of the current state; None for a new store."""
    root = store.rstrip("/")
    row = pointers.latest(spark, f"{root}/_states", POINTER_SCHEMA)
    if row is None and read_if_stored(spark, f"{root}/facts/{FACT_TABLES[0]}", "search_id string") is not None:
        raise RuntimeError(f"{store} holds facts but no published state; rebuild it")
    return (row["state"], list(row["loads"])) if row else None


def read_star(spark: SparkSession, store: str) -> dict[str, DataFrame] | None:
    pointer = current_pointer(spark, store)
    if pointer is None:
        return None
    folder, loads = pointer
    root = store.rstrip("/")
    state = {
        name: spark.read.schema(schemas.struct_of(schemas.STAR[name])).parquet(f"{folder}/{name}")
        for name in DIMENSION_TABLES
    }
    for name in FACT_TABLES:
        schema = T.StructType(
            schemas.struct_of(schemas.STAR[name]).fields + [T.StructField("load", T.StringType())]
        )
        rows = spark.read.schema(schema).parquet(f"{root}/facts/{name}")
        state[name] = rows.where(F.col("load").isin(loads)).drop("load")
    return state


def table_counts(state: dict[str, DataFrame]) -> list[tuple[str, int]]:
    return [(name, state[name].count()) for name in LOAD_ORDER]


def build_star_schema(
    spark: SparkSession, cleansed: dict[str, DataFrame], store: str,
    run_ts: datetime = DEFAULT_RUN_TS,
) -> DataFrame:
    """Full rebuild into ``store``; returns each table's row count."""
    state = build_star(spark, cleansed, run_ts)
    write_star(spark, state, store)
    written = read_star(spark, store)
    return spark.createDataFrame(table_counts(written), "table_name string, row_count bigint")


def load_star_incremental(
    spark: SparkSession, batch: dict[str, DataFrame], store: str, run_ts: datetime
) -> DataFrame:
    """Apply one cleansed batch to the state in ``store``; returns counts before and after.

    Only the batch's new fact rows and the (small) dimensions are written. Closing a
    dimension version changes no count, so rows_after = rows_before + rows_added.
    """
    pointer = current_pointer(spark, store)
    previous = read_star(spark, store)
    before = dict(table_counts(previous)) if previous else {n: 0 for n in LOAD_ORDER}
    dims, new_facts = build_update(spark, batch, run_ts, previous)
    write_update(spark, store, dims, new_facts, tuple(pointer[1]) if pointer else ())
    after = dict(table_counts(read_star(spark, store)))
    rows = [(n, before[n], after[n] - before[n], after[n]) for n in LOAD_ORDER]
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint"
    )


def select_batch(cleansed: dict[str, DataFrame], labels: list[tuple[str, str]]) -> dict[str, DataFrame]:
    """The rows of the cleansed tables written by the runs with the given (date, time) labels."""
    cond = F.lit(False)
    for d, t in labels:
        cond = cond | ((F.col("date") == d) & (F.col("time") == t))
    return {name: df.where(cond) for name, df in cleansed.items()}


STAGING_VIEWS = (
    "vw_stg_flight_legs", "vw_stg_itineraries", "vw_stg_layovers", "vw_stg_price_history",
    "vw_stg_search_parameters",
)


def register_views(
    spark: SparkSession, cleansed: dict[str, DataFrame], state: dict[str, DataFrame]
) -> list[str]:
    """Register the staging views and the star tables under fixed names."""
    legs = staging.stage_flight_legs(cleansed["flights"])
    views = {
        "vw_stg_flight_legs": legs,
        "vw_stg_itineraries": staging.stage_itineraries(legs),
        "vw_stg_layovers": staging.stage_layovers(cleansed["layovers"]),
        "vw_stg_price_history": staging.stage_price_history(cleansed["price_history"]),
        "vw_stg_search_parameters": staging.stage_search_parameters(cleansed["search_parameters"]),
    }
    views.update({name: state[name] for name in LOAD_ORDER})
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_reporting_views(
    spark: SparkSession, cleansed: dict[str, DataFrame], store: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Build the star into ``store``, register the sixteen views and count each through SQL."""
    write_star(spark, build_star(spark, cleansed, run_ts), store)
    state = read_star(spark, store)
    names = register_views(spark, cleansed, state)
    rows = [(n, spark.sql(f"SELECT count(*) AS n FROM {n}").first()["n"]) for n in names]
    return spark.createDataFrame(rows, "view_name string, row_count bigint")


REPORT_NAMES = (
    "report_airline_averages", "report_stops_impact", "report_route_value",
    "report_direct_flights", "report_lowest_co2",
)


def star_report(state: dict[str, DataFrame], name: str) -> DataFrame:
    """One of the five reports, with its default parameters, over a star state."""
    offers = state["fact_itinerary_offer"]
    if name == "report_airline_averages":
        return reports.report_airline_averages(offers, state)
    if name == "report_stops_impact":
        return reports.report_stops_impact(offers)
    if name == "report_route_value":
        return reports.report_route_value(offers, state)
    if name == "report_direct_flights":
        return reports.report_direct_flights(offers, state)
    if name == "report_lowest_co2":
        return reports.report_lowest_co2(offers, state["fact_flight_leg"], state)
    raise ValueError(f"unknown report {name}")


def publish_report_files(
    spark: SparkSession, state: dict[str, DataFrame], out: str, run_ts: datetime = DEFAULT_RUN_TS
) -> DataFrame:
    """Write each report under ``<out>/<report>/run=<yyyyMMddHHmm>``, replacing that run only.

    Ordered reports are written after their global sort, so the part files, by name, follow
    the report's order; ``read_report`` reads them in that order.
    """
    stamp = run_ts.strftime("%Y%m%d%H%M")
    rows = []
    for name in REPORT_NAMES:
        df = star_report(state, name)
        path = f"{out.rstrip('/')}/{name}/run={stamp}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a report file in the report's order, however many parts it has."""
    return spark.read.parquet(path).orderBy("_metadata.file_name", "_metadata.row_index")


# Reference statement (DuckDB) of a full rebuild's row counts, over the cleansed tables.
BUILD_STAR_COUNTS_SQL = """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY search_id, departure_token ORDER BY leg_number,
      departure_airport_id NULLS FIRST, departure_airport_name NULLS FIRST,
      departure_datetime NULLS FIRST, airline NULLS FIRST) AS rn
    FROM flights) WHERE rn = 1
), lasts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY search_id, departure_token
      ORDER BY leg_number DESC, arrival_airport_id DESC NULLS LAST) AS rn
    FROM flights) WHERE rn = 1
), offers AS (
  SELECT DISTINCT search_id, departure_token FROM flights
), obs AS (
  SELECT DISTINCT search_id, "timestamp", price, 'PRICE_HISTORY' AS source FROM price_history
  UNION ALL
  SELECT DISTINCT search_id, NULL, NULL, 'SEARCH_PARAMETERS' FROM search_parameters
), per_search AS (
  SELECT o.search_id, o.n AS offers, b.n AS observations
  FROM (SELECT search_id, count(*) AS n FROM offers GROUP BY 1) o
  JOIN (SELECT search_id, count(*) AS n FROM obs GROUP BY 1) b USING (search_id)
)
SELECT 'dim_date' AS table_name, CAST(1826 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_time', 1440
UNION ALL SELECT 'dim_airport', (SELECT count(DISTINCT airport_id) FROM (
  SELECT departure_airport_id AS airport_id FROM firsts UNION ALL
  SELECT arrival_airport_id FROM lasts) WHERE airport_id IS NOT NULL)
UNION ALL SELECT 'dim_airline', (SELECT count(DISTINCT upper(airline)) FROM firsts)
UNION ALL SELECT 'dim_aircraft', (SELECT count(DISTINCT upper(airplane_type)) FROM flights)
UNION ALL SELECT 'dim_cabin', (SELECT count(DISTINCT upper(travel_class)) FROM flights)
UNION ALL SELECT 'dim_search', (SELECT count(DISTINCT search_id) FROM obs)
UNION ALL SELECT 'fact_itinerary_offer', (SELECT count(*) FROM offers)
UNION ALL SELECT 'fact_flight_leg', (SELECT count(*) FROM (
  SELECT DISTINCT search_id, departure_token, leg_number FROM flights
  WHERE departure_token IS NOT NULL))
UNION ALL SELECT 'bridge_itinerary_layover', (SELECT count(*) FROM (
  SELECT DISTINCT l.search_id, l.departure_token, l.layover_number FROM layovers l
  JOIN offers o ON l.search_id = o.search_id AND l.departure_token = o.departure_token))
UNION ALL SELECT 'fact_price_snapshot', (SELECT CAST(sum(offers * observations) AS BIGINT) FROM per_search)
"""


def _report_counts_sql() -> str:
    statements = {
        "report_airline_averages": reports.REPORT_AIRLINE_AVERAGES_SQL,
        "report_stops_impact": reports.REPORT_STOPS_IMPACT_SQL,
        "report_route_value": reports.REPORT_ROUTE_VALUE_SQL,
        "report_direct_flights": reports.REPORT_DIRECT_FLIGHTS_SQL,
        "report_lowest_co2": reports.REPORT_LOWEST_CO2_SQL,
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({sql})) AS row_count"
        for name, sql in statements.items()
    )


# Reference statement (DuckDB): rows of each report file.
REPORT_FILE_COUNTS_SQL = _report_counts_sql()

# Reference statement (DuckDB): rows behind each registered view.
REPORTING_VIEW_COUNTS_SQL = (
    "SELECT 'vw_stg_flight_legs' AS view_name, (SELECT count(*) FROM flights) AS row_count\n"
    "UNION ALL SELECT 'vw_stg_itineraries', "
    "(SELECT count(*) FROM (SELECT DISTINCT search_id, departure_token FROM flights))\n"
    "UNION ALL SELECT 'vw_stg_layovers', (SELECT count(*) FROM layovers)\n"
    "UNION ALL SELECT 'vw_stg_price_history', (SELECT count(*) FROM price_history)\n"
    "UNION ALL SELECT 'vw_stg_search_parameters', (SELECT count(*) FROM search_parameters)\n"
    "UNION ALL SELECT table_name, row_count FROM (" + BUILD_STAR_COUNTS_SQL + ")"
)
