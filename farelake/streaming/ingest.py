"""Structured Streaming jobs over landed files.

Every job reads a folder of Parquet files as a file stream with a fixed schema and keeps its
progress in a checkpoint folder, so a stopped query resumes where it left off. Writes made
inside ``foreachBatch`` go to a folder named after the micro-batch id and overwrite it, so
a micro-batch replayed after a failure replaces its own earlier output instead of adding
to it.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake import schemas
from farelake.functions.columns import epoch_to_ntz, ntz_lit, parse_utc_text
from farelake.operators import cleanse, prices
from farelake.plans import cleanse_job, pointers
from farelake.sources import payloads
from farelake.sources.tables import ensure_table, table_schema

# Stored size of a micro-batch's files. Every micro-batch costs the same few hundred tasks, so
# their number must follow the amount of data, not the number of files it came in.
BATCH_BYTES = 512 * 1024 * 1024


def file_stream(
    spark: SparkSession, source: str, table: str, max_files: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """A stream of the Parquet files of ``source`` read with the schema of ``table``.

    ``file_glob`` names one table in the folder, stored as a single file or as a folder of parts.
    A micro-batch takes ``max_files`` files; without it, files of ``BATCH_BYTES`` together.
    """
    reader = spark.readStream.schema(table_schema(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if file_glob:  # as a pattern, a path may match a file or a folder
        source = f"{source}/{file_glob[:-1]}[{file_glob[-1]}]"
    return reader.parquet(source)


def run_available(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
    sink: Callable | None = None, max_batches: int | None = None,
) -> None:
    """Process everything available now (optionally stop after ``max_batches``), then stop."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if handler is not None:
        writer = writer.foreachBatch(handler)
    if sink is not None:
        writer = sink(writer)
    if max_batches is None:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = writer.trigger(processingTime="0 seconds").start()
        try:
            while query.lastProgress is None or query.lastProgress["batchId"] + 1 < max_batches:
                if not query.isActive:
                    break
                query.awaitTermination(0.2)
        finally:
            query.stop()
    exc = query.exception()
    if exc is not None:
        raise exc


# Payload ingest: validate, parse and cleanse each newly arrived payload once.

def ingest_batch(out: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        _ensure_outputs(batch.sparkSession, out)
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            validated = payloads.validate(batch).persist()
            quarantine = f"{out}/quarantine/batch_id={batch_id}"
            (
                validated.where(~F.col("accepted"))
                .select("payload_id", "object_key", "received_ts", "reason", "body")
                .write.mode("overwrite")
                .parquet(quarantine)
            )
            accepted = payloads.parse(validated.where(F.col("accepted")))
            run_ts = batch.agg(F.max("received_ts")).first()[0] or datetime(1970, 1, 1)
            tables = cleanse.cleansed_tables(accepted, run_ts)
            spark = batch.sparkSession
            for name in ("search_metadata", "search_parameters"):
                tables[name] = _not_seen_before(spark, tables[name], f"{out}/{name}", name, batch_id)
            for name in schemas.CLEANSED_TABLES:
                (
                    tables[name].write.mode("overwrite")
                    .partitionBy(*schemas.LABELS)
                    .parquet(f"{out}/{name}/batch_id={batch_id}")
                )
            validated.unpersist()
        finally:
            batch.unpersist()

    return handle


def _not_seen_before(
    spark: SparkSession, rows: DataFrame, path: str, name: str, batch_id: int
) -> DataFrame:
    """Rows whose content (labels aside) no earlier micro-batch has written.

    Metadata and parameters are distinct records, so a payload delivered again in a later
    micro-batch must not add them twice.
    """
    earlier_schema = T.StructType(
        table_schema(name).fields + [T.StructField("batch_id", T.LongType())]
    )
    earlier = spark.read.schema(earlier_schema).parquet(path)
    content = [c for c, _ in schemas.CLEANSED[name]]
    seen = earlier.where(F.col("batch_id") < batch_id).select(
        *[F.col(c).alias(f"_seen_{c}") for c in content]
    )
    cond = None
    for c in content:
        term = rows[c].eqNullSafe(seen[f"_seen_{c}"])
        cond = term if cond is None else cond & term
    return rows.join(seen, cond, "left_anti")


def _ensure_outputs(spark: SparkSession, out: str) -> None:
    for name in schemas.CLEANSED_TABLES:
        ensure_table(spark, f"{out}/{name}", "search_id string")
    ensure_table(spark, f"{out}/quarantine", "payload_id bigint")


def ingest_payload_stream(
    spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
    max_files: int | None = None, max_batches: int | None = None,
) -> None:
    """Cleanse payload files as they arrive in ``source`` into ``out``."""
    stream = file_stream(spark, source, "raw_payloads", max_files, file_glob)
    run_available(stream, checkpoint, ingest_batch(out), max_batches=max_batches)


def cleanse_landed_batch(out: str) -> Callable[[DataFrame, int], None]:
    """Micro-batch handler cleansing landed response documents into ``out``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _ensure_outputs(batch.sparkSession, out)
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            run_ts = batch.agg(F.max("_landed_ts")).first()[0] or datetime(1970, 1, 1)
            tables = cleanse.cleansed_tables(batch.drop("_landed_ts"), run_ts)
            spark = batch.sparkSession
            for name in ("search_metadata", "search_parameters"):
                tables[name] = _not_seen_before(spark, tables[name], f"{out}/{name}", name, batch_id)
            for name in schemas.CLEANSED_TABLES:
                (
                    tables[name].write.mode("overwrite")
                    .partitionBy(*schemas.LABELS)
                    .parquet(f"{out}/{name}/batch_id={batch_id}")
                )
        finally:
            batch.unpersist()

    return handle


def ingest_landed_json_stream(
    spark: SparkSession, raw: str, out: str, checkpoint: str, multi_line: bool = False,
    max_files: int | None = None, max_batches: int | None = None,
) -> None:
    """Cleanse landed response files (JSON) once each, as they appear under ``raw``.

    ``multi_line`` reads one indented document per file; landed JSON Lines use the
    default. A micro-batch's clock is the time its newest file was written.
    """
    reader = spark.readStream.schema(payloads.LANDED_SCHEMA).option("multiLine", multi_line)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = reader.json(raw).withColumn(
        "_landed_ts", F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    )
    run_available(stream, checkpoint, cleanse_landed_batch(out), max_batches=max_batches)


def ingest_counts(spark: SparkSession, out: str) -> DataFrame:
    """Rows of each cleansed table over all micro-batches, plus quarantined payloads."""
    _ensure_outputs(spark, out)
    parts = []
    for name in (*schemas.CLEANSED_TABLES, "quarantine"):
        schema = "payload_id bigint" if name == "quarantine" else table_schema(name)
        parts.append((name, spark.read.schema(schema).parquet(f"{out}/{name}").count()))
    return spark.createDataFrame(parts, "table_name string, row_count bigint")


# Fare-drop alerts, judged against the previous point by timestamp.

def alerts_batch(out: str, drop_pct: float) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        points = batch.select("search_id", "timestamp", "price")
        points.write.mode("overwrite").parquet(f"{out}/points/batch_id={batch_id}")
        touched = points.select("search_id").distinct()
        touched.write.mode("overwrite").parquet(f"{out}/touched/batch_id={batch_id}")
        spark = batch.sparkSession
        everything = spark.read.schema(
            "search_id string, timestamp bigint, price bigint, batch_id int"
        ).parquet(f"{out}/points")
        history = everything.where(F.col("batch_id") <= batch_id).join(touched, "search_id", "left_semi")
        events = prices.price_change_events(history).where(F.col("change_pct") <= -drop_pct)
        events.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")

    return handle


def fare_drop_alerts(
    spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
    drop_pct: float = 10.0, max_files: int | None = None, max_batches: int | None = None,
) -> None:
    """Stream price points and append, per micro-batch, the alerts of the searches it touched.

    A late point changes which point precedes which, so the alerts of every search a batch
    touches are recomputed from all its points so far; the current alerts of a search are
    those of the last batch that touched it.
    """
    stream = file_stream(spark, source, "price_history", max_files, file_glob)
    run_available(stream, checkpoint, alerts_batch(out, drop_pct), max_batches=max_batches)


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    touched = spark.read.schema("search_id string, batch_id int").parquet(f"{out}/touched")
    last = touched.groupBy("search_id").agg(F.max("batch_id").alias("batch_id"))
    alerts = spark.read.schema(
        "search_id string, timestamp bigint, prev_price bigint, price bigint, change_pct double, batch_id int"
    ).parquet(f"{out}/alerts")
    return alerts.join(last, ["search_id", "batch_id"], "left_semi").drop("batch_id")


# Hourly route windows. Files may bring creation times in any order, so what counts as late is
# told from the landing time of each row, not from a watermark on the times seen so far.


def window_rows(responses: DataFrame) -> DataFrame:
    """Landed responses with event time, hourly window and the lowest offered price.

    A row counts only if it landed before its window's end plus two hours.
    """
    created = parse_utc_text(F.col("search_metadata.created_at"))

    def lowest(name: str) -> F.Column:
        prices_of = F.transform(F.coalesce(F.col(name), F.array()), lambda it: it["price"])
        return F.array_min(prices_of)

    rows = responses.select(
        "arrival",
        "landed_ts",
        F.col("search_metadata.id").alias("search_id"),
        created.alias("created_ts"),
        F.least(lowest("best_flights"), lowest("other_flights")).alias("min_price"),
    ).where(F.col("created_ts").isNotNull())
    seconds = F.timestamp_diff("SECOND", ntz_lit(datetime(1970, 1, 1)), F.col("created_ts"))
    start = epoch_to_ntz(F.floor(seconds / 3600) * 3600)
    deadline = F.timestamp_add("HOUR", F.lit(3), start)
    return rows.withColumn("window_start", start).where(F.col("landed_ts") < deadline)


def searches_in_windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("arrival", "window_start", "search_id").agg(F.min("min_price").alias("min_price"))


def route_windows(rows: DataFrame) -> DataFrame:
    return searches_in_windows(rows).groupBy("arrival", "window_start").agg(
        F.count("search_id").alias("n_searches"), F.min("min_price").alias("min_price")
    )


def route_price_windows(
    spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
    max_files: int | None = None, max_batches: int | None = None,
) -> None:
    """Hourly windows per destination.

    Every micro-batch stores one row per search and window. Once the available input is read,
    the windows are written from all of them to a new table, which then becomes the current one.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = searches_in_windows(window_rows(batch))
        rows.write.mode("overwrite").parquet(f"{out}/searches/batch_id={batch_id}")

    run_available(file_stream(spark, source, "search_responses", max_files, file_glob), checkpoint, handle, max_batches=max_batches)
    folder = f"{out}/windows-{uuid.uuid4().hex}"
    schema = "arrival string, window_start timestamp_ntz, search_id string, min_price bigint"
    route_windows(spark.read.schema(schema).parquet(f"{out}/searches")).write.parquet(folder)
    pointers.publish(spark, f"{out}/_windows", "path string", folder)


def current_windows(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(pointers.latest(spark, f"{out}/_windows", "path string")["path"])


# Landing delay per creation day.

def landing_delay_rows(responses: DataFrame) -> DataFrame:
    created = parse_utc_text(F.col("search_metadata.created_at"))
    delay = F.floor(F.timestamp_diff("SECOND", created, F.col("landed_ts")) / 60)
    return responses.select(
        F.to_date(created).alias("day"), delay.cast("bigint").alias("delay_min")
    ).where(F.col("day").isNotNull())


def late_landings(
    spark: SparkSession, source: str, out: str, checkpoint: str, file_glob: str | None = None,
    max_files: int | None = None, max_batches: int | None = None,
) -> None:
    """Running per-day landing counts; each micro-batch overwrites the complete result."""
    stream = file_stream(spark, source, "search_responses", max_files, file_glob)
    counts = landing_delay_rows(stream).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_landings"),
        F.count(F.when(F.col("delay_min") > 120, 1)).alias("n_late"),
        F.max("delay_min").alias("max_delay_min"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/result")

    def sink(writer):
        return writer.outputMode("complete")

    run_available(counts, checkpoint, handle, sink=sink, max_batches=max_batches)


LATE_SCHEMA = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("n_landings", T.LongType()),
        T.StructField("n_late", T.LongType()),
        T.StructField("max_delay_min", T.LongType()),
    ]
)


# Reference statements (DuckDB) of the final results of the streams, computed in batch.
LATE_LANDINGS_SQL = """
WITH r AS (
  SELECT CASE WHEN regexp_full_match(search_metadata.created_at,
      '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC')
    THEN try_strptime(substr(search_metadata.created_at, 1, 19), '%Y-%m-%d %H:%M:%S') END AS created,
    landed_ts
  FROM search_responses
)
SELECT CAST(created AS DATE) AS day, count(*) AS n_landings,
  count(*) FILTER (WHERE floor(epoch(landed_ts - created) / 60) > 120) AS n_late,
  CAST(max(floor(epoch(landed_ts - created) / 60)) AS BIGINT) AS max_delay_min
FROM r WHERE created IS NOT NULL GROUP BY 1
"""

ROUTE_WINDOWS_SQL = """
WITH r AS (
  SELECT arrival, landed_ts, search_metadata.id AS search_id,
    CASE WHEN regexp_full_match(search_metadata.created_at,
      '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2} UTC')
    THEN try_strptime(substr(search_metadata.created_at, 1, 19), '%Y-%m-%d %H:%M:%S') END AS created,
    least(list_min(list_transform(coalesce(best_flights, []), lambda x: x.price)),
          list_min(list_transform(coalesce(other_flights, []), lambda x: x.price))) AS min_price
  FROM search_responses
), w AS (
  SELECT *, date_trunc('hour', created) AS window_start FROM r WHERE created IS NOT NULL
)
SELECT arrival, window_start, count(DISTINCT search_id) AS n_searches, min(min_price) AS min_price
FROM w WHERE landed_ts < window_start + INTERVAL 3 HOUR GROUP BY ALL
"""

FARE_DROP_ALERTS_SQL = (
    "SELECT * FROM (" + prices.PRICE_CHANGE_EVENTS_SQL + ") WHERE change_pct <= -10"
)


def _structure(dtype: T.DataType):
    """The response schema as a DuckDB json_transform structure."""
    if isinstance(dtype, T.StructType):
        return {f.name: _structure(f.dataType) for f in dtype.fields}
    if isinstance(dtype, T.ArrayType):
        return [_structure(dtype.elementType)]
    return {"string": "VARCHAR", "bigint": "BIGINT", "double": "DOUBLE", "boolean": "BOOLEAN"}[
        dtype.simpleString()
    ]


def _ingest_counts_sql() -> str:
    structure = json.dumps(_structure(schemas.RESPONSE)).replace("'", "''")
    accepted = "json_valid(body) AND json_type(body) = 'OBJECT' AND len(json_keys(body)) > 1"
    status = cleanse_job.CLEANSE_STATUS_SQL
    return f"""
WITH search_responses AS (
  SELECT unnest(json_transform(body, '{structure}')) FROM raw_payloads WHERE {accepted}
)
SELECT table_name, row_count FROM ({status})
UNION ALL
SELECT 'quarantine', (SELECT count(*) FROM raw_payloads WHERE NOT ({accepted}))
"""


# Reference statement (DuckDB): rows of each table after the payload stream has consumed
# every file, the same as cleansing all accepted payloads at once.
INGEST_COUNTS_SQL = _ingest_counts_sql()
