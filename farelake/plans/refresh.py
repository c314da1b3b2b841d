"""Month by month from landed responses to the stored star schema and its reports.

Each calendar month of landings is one run of three steps: cleanse its responses, load them into
the stored star, write the five reports from the stored star. A journal notes every finished step
with what it counted. A stopped run continues after the last step noted; a step that was stopped
before its note is done again, which adds nothing twice: cleansed rows count only once their attempt
is in the journal, a star ignores offers that it has, and report files of a run replace each other.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelake import schemas
from farelake.functions.columns import ntz_lit
from farelake.operators import cleanse
from farelake.plans import cleanse_job, pointers, star
from farelake.sources.tables import table_schema

CLEANSED, LOADED, REPORTED = "cleansed", "loaded", "reported"
COUNTS = "n_landed bigint, n_cleansed bigint, offers_added bigint, offers_total bigint"
STEP_SCHEMA = f"month date, step string, attempt string, {COUNTS}"
SUMMARY_SCHEMA = f"month date, {COUNTS}"


def next_month(month: date) -> datetime:
    return datetime(month.year + month.month // 12, month.month % 12 + 1, 1)


def steps(spark: SparkSession, out: str) -> dict[tuple[date, str], T.Row]:
    """The finished steps by month and step; where a step was noted twice, its first note."""
    noted = pointers.published(spark, f"{out}/_journal", STEP_SCHEMA)
    rows = [] if noted is None else noted.orderBy(F.desc("number")).collect()  # three a month
    return {(row["month"], row["step"]): row for row in rows}


def read_months(spark: SparkSession, out: str, name: str, attempts: list[str]) -> DataFrame:
    """The rows of a cleansed table that the given attempts wrote."""
    if not attempts:
        return spark.createDataFrame([], table_schema(name))
    schema = T.StructType([*table_schema(name).fields, T.StructField("attempt", T.StringType())])
    rows = spark.read.schema(schema).parquet(f"{out}/cleansed/{name}")
    return rows.where(F.col("attempt").isin(attempts)).drop("attempt")


def cleanse_month(spark: SparkSession, responses: DataFrame, out: str, month: date, earlier: list[str]) -> tuple:
    """Cleanse a month's responses but for searches that earlier months cleansed."""
    begin, end = datetime(month.year, month.month, 1), next_month(month)
    landed = responses.where((F.col("landed_ts") >= ntz_lit(begin)) & (F.col("landed_ts") < ntz_lit(end)))
    known = read_months(spark, out, "search_metadata", earlier).select(F.col("search_id").alias("_known"))
    due = landed.where("search_metadata.id IS NOT NULL")
    due = due.join(known, F.col("search_metadata.id") == F.col("_known"), "left_anti")
    attempt = uuid.uuid4().hex
    written = cleanse_job.write_cleansed(cleanse.cleansed_tables(due, end), f"{out}/cleansed", f"attempt={attempt}")
    failed = [name for name, _, status in written if status == "failed"]
    if failed:
        raise RuntimeError(f"month {month} not cleansed, these tables could not be written: {', '.join(failed)}")
    return attempt, landed.count(), due.count(), None, None


def star_store(out: str, done: dict[tuple[date, str], T.Row]) -> str | None:
    """Where the star lies that the finished loads made; None before the first one."""
    return next((f"{out}/star/{row['attempt']}" for (_, step), row in done.items() if step == LOADED), None)


def load_month(spark: SparkSession, out: str, month: date, attempt: str, store: str | None) -> tuple:
    """Add a cleansed month to the stored star, or begin one: a first load that stopped is left alone."""
    batch = {name: read_months(spark, out, name, [attempt]) for name in star.SOURCE_TABLES}
    store = store or f"{out}/star/{uuid.uuid4().hex}"
    pointer = star.current_pointer(spark, store)
    dims, new_facts = star.build_update(spark, batch, next_month(month), star.read_star(spark, store))
    star.write_update(spark, store, dims, new_facts, tuple(pointer[1]) if pointer else ())
    added = batch["flights"].select("search_id", "departure_token").distinct().count()
    return store.split("/")[-1], None, None, added, star.read_star(spark, store)["fact_itinerary_offer"].count()


def refresh(spark: SparkSession, responses: DataFrame, out: str) -> DataFrame:
    """Run every month that is not finished in ``out``; one row per month, earliest first.

    ``n_landed`` counts all responses of the month and ``n_cleansed`` those cleansed, with repeats.
    """
    out = out.rstrip("/")
    months = responses.select(F.trunc("landed_ts", "month").alias("month")).where("month IS NOT NULL").distinct()
    months = sorted(row["month"] for row in months.collect())
    done = steps(spark, out)

    def note(month: date, step: str, values: tuple) -> None:
        pointers.publish(spark, f"{out}/_journal", STEP_SCHEMA, month, step, *values)
        done[month, step] = spark.createDataFrame([(month, step, *values)], STEP_SCHEMA).first()

    for month in months:
        if (month, CLEANSED) not in done:
            earlier = [row["attempt"] for (other, step), row in done.items() if step == CLEANSED and other < month]
            note(month, CLEANSED, cleanse_month(spark, responses, out, month, earlier))
        if (month, LOADED) not in done:
            attempt = done[month, CLEANSED]["attempt"]
            note(month, LOADED, load_month(spark, out, month, attempt, star_store(out, done)))
        if (month, REPORTED) not in done:
            state = star.read_star(spark, star_store(out, done))
            star.publish_report_files(spark, state, f"{out}/reports", next_month(month))
            note(month, REPORTED, (None, None, None, None, None))
    rows = [
        (month, done[month, CLEANSED]["n_landed"], done[month, CLEANSED]["n_cleansed"],
         done[month, LOADED]["offers_added"], done[month, LOADED]["offers_total"])
        for month in months
    ]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


# Reference statement (DuckDB) of the summary, over the landed responses.
MONTHS_SQL = """
WITH landed AS (
  SELECT CAST(date_trunc('month', landed_ts) AS DATE) AS month, search_metadata.id AS id,
    list_concat(coalesce(best_flights, []), coalesce(other_flights, [])) AS offers
  FROM search_responses
), firsts AS (
  SELECT id, min(month) AS first_month FROM landed WHERE id IS NOT NULL GROUP BY id
), cleansed AS (
  SELECT month, count(*) AS n FROM landed JOIN firsts USING (id) WHERE month = first_month GROUP BY month
), offers AS (
  SELECT DISTINCT month, id, offer.departure_token AS token
  FROM (SELECT month, id, unnest(offers) AS offer FROM landed JOIN firsts USING (id) WHERE month = first_month)
  WHERE len(offer.flights) > 0
), added AS (
  SELECT month, count(*) AS n FROM offers GROUP BY month
), months AS (
  SELECT month, count(*) AS n_landed FROM landed GROUP BY month
)
SELECT month, n_landed, coalesce(cleansed.n, 0) AS n_cleansed, coalesce(added.n, 0) AS offers_added,
  CAST(sum(coalesce(added.n, 0)) OVER (ORDER BY month) AS BIGINT) AS offers_total
FROM months LEFT JOIN cleansed USING (month) LEFT JOIN added USING (month)
"""
