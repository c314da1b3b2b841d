"""A live board with the latest known lowest fare of every searched trip.

The board is a stored table with one row per trip, kept in buckets by trip. Each micro-batch of
landed responses reads and rewrites only the buckets of its own trips, into new files, and then
publishes where these buckets lie now. What a trip shows depends on when its response was
created, not on when it landed, so late files never replace a newer fare, and a micro-batch that a
restart repeats changes nothing. A reader sees the board before or after a micro-batch, never between.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.columns import parse_utc_text
from farelake.plans import pointers
from farelake.streaming.ingest import file_stream, run_available

TRIP = ("departure_id", "arrival_id", "outbound_date", "return_date", "currency")
BOARD_SCHEMA = f"{', '.join(f'{name} string' for name in TRIP)}, price bigint, search_id string, created_ts timestamp_ntz"
PLACES_SCHEMA = "folder string, buckets array<int>"
# More buckets make smaller rewrites, and more files.
BUCKETS = 64


def lowest_fares(responses: DataFrame) -> DataFrame:
    """The trip, lowest price and creation time of each response that has all of them."""
    listed = [F.coalesce(F.col(f"{name}.price"), F.array().cast("array<bigint>")) for name in ("best_flights", "other_flights")]
    return responses.select(
        *[F.col(f"search_parameters.{name}").alias(name) for name in TRIP],
        F.array_min(F.concat(*listed)).alias("price"),
        F.col("search_metadata.id").alias("search_id"),
        parse_utc_text("search_metadata.created_at").alias("created_ts"),
    ).dropna(subset=["departure_id", "arrival_id", "outbound_date", "price", "search_id", "created_ts"])


def latest_fares(fares: DataFrame) -> DataFrame:
    """Per trip the fare created last; of several then, the lowest, and then the smallest search."""
    lowest = F.min(F.struct("price", "search_id")).alias("fare")
    moments = fares.groupBy(*TRIP, "created_ts").agg(lowest)
    last = moments.groupBy(*TRIP).agg(F.max_by("fare", "created_ts").alias("fare"), F.max("created_ts").alias("created_ts"))
    return last.select(*TRIP, "fare.price", "fare.search_id", "created_ts")


def places(spark: SparkSession, out: str) -> dict[int, str]:
    """The folder that holds the current rows of each bucket."""
    published = pointers.published(spark, f"{out}/_places", PLACES_SCHEMA)
    if published is None:
        return {}
    last = published.select(F.explode("buckets").alias("bucket"), "number", "folder")
    last = last.groupBy("bucket").agg(F.max_by("folder", "number").alias("folder"))
    return {row["bucket"]: row["folder"] for row in last.collect()}  # at most BUCKETS rows


def read_buckets(spark: SparkSession, current: dict[int, str]) -> DataFrame:
    """The rows of some buckets; only their own files are read."""
    if not current:
        return spark.createDataFrame([], BOARD_SCHEMA)
    folders = [f"{folder}/bucket={bucket}" for bucket, folder in sorted(current.items())]
    return spark.read.schema(BOARD_SCHEMA).parquet(*folders)


def current_fares(spark: SparkSession, out: str) -> DataFrame:
    """The board as it is now: one row per trip."""
    return read_buckets(spark, places(spark, out.rstrip("/")))


def update_board(spark: SparkSession, responses: DataFrame, out: str) -> None:
    """Bring the buckets of the responses' trips up to date."""
    bucket = F.pmod(F.hash(*TRIP), F.lit(BUCKETS)).alias("bucket")
    fares = latest_fares(lowest_fares(responses)).persist()
    touched = sorted(row["bucket"] for row in fares.select(bucket).distinct().collect())
    if touched:
        current = places(spark, out)
        before = read_buckets(spark, {number: current[number] for number in touched if number in current})
        folder = f"{out}/rows-{uuid.uuid4().hex}"
        rows = latest_fares(before.unionByName(fares)).select("*", bucket)
        rows.repartition("bucket").write.partitionBy("bucket").parquet(folder)
        pointers.publish(spark, f"{out}/_places", PLACES_SCHEMA, folder, touched)
    fares.unpersist()


def stream_current_fares(
    spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
    max_files: int | None = None, max_batches: int | None = None,
) -> None:
    """Follow the landed responses of ``source`` and keep the board in ``out`` up to date."""
    stream = file_stream(spark, source, "search_responses", max_files, file_glob)
    board = out.rstrip("/")
    run_available(stream, checkpoint, lambda batch, _: update_board(spark, batch, board), max_batches=max_batches)


# Reference statement (DuckDB) of the board once every response is read.
CURRENT_FARES_SQL = r"""
WITH fares AS (
  SELECT search_parameters.departure_id AS departure_id, search_parameters.arrival_id AS arrival_id,
    search_parameters.outbound_date AS outbound_date, search_parameters.return_date AS return_date,
    search_parameters.currency AS currency,
    list_min(list_transform(list_concat(coalesce(best_flights, []), coalesce(other_flights, [])), lambda o: o.price)) AS price,
    search_metadata.id AS search_id,
    CASE WHEN regexp_full_match(search_metadata.created_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d UTC')
      THEN TRY_CAST(left(search_metadata.created_at, 19) AS TIMESTAMP) END AS created_ts
  FROM search_responses
)
SELECT * FROM fares
WHERE departure_id IS NOT NULL AND arrival_id IS NOT NULL AND outbound_date IS NOT NULL
  AND price IS NOT NULL AND search_id IS NOT NULL AND created_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY departure_id, arrival_id, outbound_date, return_date, currency
  ORDER BY created_ts DESC, price, search_id) = 1
"""
