"""Cleansing runs: landed responses to the five partitioned cleansed tables.

A run appends each table as Snappy Parquet under ``<out>/<table>/arrival_city=/date=/time=``
and never rewrites earlier runs. Row counts are taken with ``observe`` while the data is
written, so each table is computed exactly once. One failed write does not stop the others.

A backfill writes every attempt under ``<out>/<table>/attempt=`` and publishes it once all five
tables are complete; ``backfilled`` reads the published attempts only.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake import schemas
from farelake.functions.columns import ntz_lit, slot_from_labels
from farelake.operators import cleanse
from farelake.plans import pointers
from farelake.session import work_folder
from farelake.sources.tables import read_path, read_table, table_schema

STATUS_SCHEMA = "table_name string, row_count bigint, status string"


def write_cleansed(tables: dict[str, DataFrame], out: str, within: str = "") -> list[tuple[str, int, str]]:
    """Append each table under ``<out>/<table>/<within>``.

    Returns (table, rows written, status) per table.
    """
    results = []
    for name in schemas.CLEANSED_TABLES:
        df = tables[name]
        obs = Observation(f"rows_{name}")
        try:
            # Rebalancing on the labels lets adaptive execution write one file per partition
            # for small partitions and split a large (skewed) partition over several files.
            (
                df.observe(obs, F.count(F.lit(1)).alias("n"))
                .hint("rebalance", *schemas.LABELS)
                .write.mode("append")
                .option("compression", "snappy")
                .partitionBy(*schemas.LABELS)
                .parquet(f"{out.rstrip('/')}/{name}/{within}")
            )
        except Exception:
            # One failed table must not stop the others; its status says so.
            results.append((name, 0, "failed"))
            continue
        try:
            rows = int(obs.get["n"])
        except Py4JJavaError:  # a table that turns out empty while it is written has no count
            rows = 0
        results.append((name, rows, "written"))
    return results


def sink_cleansed(
    tables: dict[str, DataFrame], base: str, run_ts: datetime | None = None
) -> list[tuple[str, int, str]]:
    """Append the five cleansed tables of a run under ``base``; status per table.

    The run's labels are already on the rows (see ``cleanse.cleansed_tables``), so
    ``run_ts`` is only accepted for symmetry with the cleansing call.
    """
    del run_ts
    return write_cleansed(tables, base)


def cleanse_responses(
    spark: SparkSession, responses: DataFrame, out: str, run_ts: datetime = cleanse.DEFAULT_RUN_TS
) -> DataFrame:
    """Cleanse ``responses`` into ``out`` and return the status table of the run."""
    rows = write_cleansed(cleanse.cleansed_tables(responses, run_ts), out)
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def cleanse_search_responses(
    spark: SparkSession, tables_dir: str, out: str | None = None,
    run_ts: datetime = cleanse.DEFAULT_RUN_TS,
) -> DataFrame:
    """Cleanse every landed response of ``tables_dir`` in one run."""
    out = out or work_folder(spark, "cleansed")
    return cleanse_responses(spark, read_table(spark, tables_dir, "search_responses"), out, run_ts)


def read_cleansed(spark: SparkSession, out: str, name: str) -> DataFrame:
    return read_path(spark, f"{out.rstrip('/')}/{name}", name)


def _long(df: DataFrame, names: list[str]) -> DataFrame:
    """A one-row aggregate as (name, n) rows."""
    stack = ", ".join(f"'{n}', {n}" for n in names)
    return df.selectExpr(f"stack({len(names)}, {stack}) as (name, n)")


def _sizes(list_col: str, field: str | None = None) -> F.Column:
    """Elements of an array column (or of a list field summed over its elements); NULL as 0."""

    def size0(c: F.Column) -> F.Column:
        return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))

    if field is None:
        return size0(F.col(list_col))
    return F.aggregate(
        F.coalesce(F.col(list_col), F.array()), F.lit(0), lambda acc, it: acc + size0(it[field])
    )


def audit_counts(responses: DataFrame) -> DataFrame:
    """Run audit: input responses, then the row counts of every cleansed table.

    Price points, legs and layovers are counted from array sizes in one pass over the
    responses, without unnesting anything; metadata and parameters need their distinct
    passes. Zero counts are reported.
    """
    n = F.count(F.lit(1))
    sizes = responses.agg(
        n.alias("input_rows"),
        F.sum(_sizes("price_insights.price_history")).alias("price_history"),
        F.sum(_sizes("best_flights", "flights")).alias("best_legs"),
        F.sum(_sizes("other_flights", "flights")).alias("other_legs"),
        F.sum(_sizes("best_flights", "layovers")).alias("best_layovers"),
        F.sum(_sizes("other_flights", "layovers")).alias("other_layovers"),
    ).select(
        "input_rows",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
            "price_history", "best_legs", "other_legs", "best_layovers", "other_layovers")],
    ).withColumns(
        {
            "total_legs": F.col("best_legs") + F.col("other_legs"),
            "total_layovers": F.col("best_layovers") + F.col("other_layovers"),
        }
    )
    parts = [
        _long(sizes.select("input_rows"), ["input_rows"]),
        _long(cleanse.search_metadata(responses).agg(n.alias("search_metadata")), ["search_metadata"]),
        _long(
            cleanse.search_parameters(responses).agg(n.alias("search_parameters")),
            ["search_parameters"],
        ),
        _long(
            sizes.drop("input_rows"),
            ["price_history", "best_legs", "other_legs", "total_legs", "best_layovers",
             "other_layovers", "total_layovers"],
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit_counts(read_table(spark, tables_dir, "search_responses"))


def due_responses(
    responses: DataFrame, cleansed_metadata: DataFrame, slot_from: datetime, slot_to: datetime
) -> DataFrame:
    """Landed rows whose run slot is in [slot_from, slot_to] and whose search is not cleansed.

    Already-cleansed searches are removed with an anti join on search_id, so a rerun after
    a stop only picks up what is still missing.
    """
    slot = slot_from_labels("date", "time")
    in_range = responses.where(
        slot.between(ntz_lit(slot_from), ntz_lit(slot_to))
        & F.col("search_metadata.id").isNotNull()
    )
    done = cleansed_metadata.select(F.col("search_id").alias("_sid")).where("_sid IS NOT NULL")
    return in_range.join(done, in_range["search_metadata.id"] == done["_sid"], "left_anti")


def backfilled(spark: SparkSession, out: str, name: str) -> DataFrame:
    """Table ``name`` as the complete backfills into ``out`` wrote it."""
    root = out.rstrip("/")
    done = pointers.published(spark, f"{root}/_attempts", "attempt string")
    if done is None:
        return spark.createDataFrame([], table_schema(name))
    schema = T.StructType([*table_schema(name).fields, T.StructField("attempt", T.StringType())])
    rows = spark.read.schema(schema).parquet(f"{root}/{name}")
    return rows.join(done.select("attempt"), "attempt", "left_semi").drop("attempt")


def backfill(
    spark: SparkSession, responses: DataFrame, out: str, slot_from: datetime, slot_to: datetime,
    run_ts: datetime, earlier_metadata: DataFrame | None = None,
) -> DataFrame:
    """Cleanse the due responses of a slot range into ``out``; returns rows added per table.

    Searches count as cleansed when they appear in ``earlier_metadata`` (metadata written
    by other runs) or in a complete backfill into ``out``. If a table cannot be written, the
    attempt stays unpublished and an error is raised, so the next one redoes all its searches.
    """
    done = spark.createDataFrame([], "search_id string")
    if earlier_metadata is not None:
        done = done.unionByName(earlier_metadata.select("search_id"))
    done = done.unionByName(backfilled(spark, out, "search_metadata").select("search_id"))
    due = due_responses(responses, done, slot_from, slot_to)
    attempt = uuid.uuid4().hex
    rows = write_cleansed(cleanse.cleansed_tables(due, run_ts), out, f"attempt={attempt}")
    failed = [name for name, _, status in rows if status == "failed"]
    if failed:
        raise RuntimeError(f"backfill not published, these tables could not be written: {', '.join(failed)}")
    pointers.publish(spark, f"{out.rstrip('/')}/_attempts", "attempt string", attempt)
    return spark.createDataFrame([(name, n) for name, n, _ in rows], "table_name string, row_count bigint")


def backfill_cleanse_range(
    spark: SparkSession, tables_dir: str, out: str | None = None,
    slot_from: datetime = datetime(2025, 9, 1, 0, 0), slot_to: datetime = datetime(2025, 12, 31, 23, 30),
    run_ts: datetime = datetime(2026, 1, 1, 0, 0),
) -> DataFrame:
    """Catch up a slot range of ``tables_dir``'s landed responses.

    The cleansed search metadata stored in ``tables_dir`` stands for the earlier runs; the
    due responses are cleansed into ``out`` (a new folder when not given).
    """
    responses = read_table(spark, tables_dir, "search_responses")
    earlier = read_table(spark, tables_dir, "search_metadata")
    out = out or work_folder(spark, "backfill")
    return backfill(spark, responses, out, slot_from, slot_to, run_ts, earlier)


def _count_sql(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


def _audit_sql() -> str:
    legs = cleanse.FLIGHT_LEGS_SQL
    lays = cleanse.LAYOVERS_SQL
    parts = [
        ("input_rows", "(SELECT count(*) FROM search_responses)"),
        ("search_metadata", _count_sql(cleanse.SEARCH_METADATA_SQL)),
        ("search_parameters", _count_sql(cleanse.SEARCH_PARAMETERS_SQL)),
        ("price_history", _count_sql(cleanse.PRICE_HISTORY_SQL)),
        ("best_legs", f"(SELECT count(*) FROM ({legs}) WHERE flight_type = 'best')"),
        ("other_legs", f"(SELECT count(*) FROM ({legs}) WHERE flight_type = 'other')"),
        ("total_legs", _count_sql(legs)),
        ("best_layovers", f"(SELECT count(*) FROM ({lays}) WHERE flight_type = 'best')"),
        ("other_layovers", f"(SELECT count(*) FROM ({lays}) WHERE flight_type = 'other')"),
        ("total_layovers", _count_sql(lays)),
    ]
    return "\nUNION ALL\n".join(f"SELECT '{name}' AS name, {q} AS n" for name, q in parts)


# Reference statement (DuckDB) of the run audit, over the landed responses.
AUDIT_COUNTS_SQL = _audit_sql()

# Reference statement (DuckDB) of a single cleansing run's status table.
CLEANSE_STATUS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, {q} AS row_count, 'written' AS status"
    for name, q in (
        ("search_metadata", _count_sql(
            "SELECT DISTINCT search_metadata, coalesce(search_parameters.arrival_id, 'unknown') "
            "FROM search_responses")),
        ("search_parameters", _count_sql(cleanse.SEARCH_PARAMETERS_SQL)),
        ("price_history", _count_sql(cleanse.PRICE_HISTORY_SQL)),
        ("flights", _count_sql(cleanse.FLIGHT_LEGS_SQL)),
        ("layovers", _count_sql(cleanse.LAYOVERS_SQL)),
    )
)


def _backfill_sql() -> str:
    due = """due AS (
  SELECT * FROM search_responses
  WHERE try_strptime("date" || ' ' || "time", '%d-%m-%Y %H-%M')
        BETWEEN TIMESTAMP '2025-09-01 00:00:00' AND TIMESTAMP '2025-12-31 23:30:00'
    AND search_metadata.id IS NOT NULL
    AND search_metadata.id NOT IN (SELECT search_id FROM search_metadata WHERE search_id IS NOT NULL)
)"""
    body = CLEANSE_STATUS_SQL.replace("FROM search_responses", "FROM due")
    return f"WITH {due}\nSELECT table_name, row_count FROM ({body})"


# Reference statement (DuckDB): rows a backfill of the default slot range adds when the
# stored search metadata stands for the earlier runs.
BACKFILL_COUNTS_SQL = _backfill_sql()
