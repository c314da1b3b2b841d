"""Audits across tables: searches that were not fully cleansed, and star keys that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake import schemas
from farelake.operators import cleanse

# What makes an item of a search the same wherever it is stored.
ITEMS = {
    "legs": ("flight_type", "departure_token", "leg_number"),
    "layovers": ("flight_type", "departure_token", "layover_number"),
    "points": ("timestamp", "price"),
    "searches": (),
}


def reconcile(responses: DataFrame, cleansed: dict[str, DataFrame]) -> DataFrame:
    """Per search, its landed and cleansed legs, layovers and price points, and what is missing.

    Repeats count once. A search is ``not_landed``, ``not_cleansed``, ``incomplete`` when
    something landed is absent from its cleansed table, or ``complete``.
    """
    tables = {
        "legs": (cleanse.flatten_legs(responses), cleansed["flights"]),
        "layovers": (cleanse.flatten_layovers(responses), cleansed["layovers"]),
        "points": (cleanse.price_history(responses), cleansed["price_history"]),
        "searches": (responses.select(cleanse.search_id_col()), cleansed["search_metadata"]),
    }

    def items(kind: str, landed: bool) -> DataFrame:
        names = F.array(*[F.col(name).cast("string") for name in ITEMS[kind]]).cast("array<string>")
        rows = tables[kind][0 if landed else 1].where("search_id IS NOT NULL")
        return rows.select(
            "search_id", F.lit(kind).alias("kind"), names.alias("item"),
            F.lit(landed).alias("landed"), F.lit(not landed).alias("cleansed"),
        )

    found = reduce(DataFrame.unionAll, [items(kind, landed) for kind in ITEMS for landed in (True, False)])
    found = found.groupBy("search_id", "kind", "item").agg(
        F.max("landed").alias("landed"), F.max("cleansed").alias("cleansed")
    )

    def count(side: str, kind: str) -> Column:
        return F.count_if(F.col(side) & (F.col("kind") == kind)).alias(f"{side}_{kind}")

    status = (
        F.when(~F.max(F.col("landed") & (F.col("kind") == "searches")), "not_landed")
        .when(~F.max("cleansed"), "not_cleansed")
        .when(F.max(F.col("landed") & ~F.col("cleansed")), "incomplete")
        .otherwise("complete")
    )
    counts = [count(side, kind) for kind in ("legs", "layovers", "points") for side in ("landed", "cleansed")]
    return found.groupBy("search_id").agg(*counts, status.alias("status"))


def key_target(column: str) -> tuple[str, str]:
    """Table and column that a key column of the facts points to."""
    if column == "itinerary_offer_key":
        return "fact_itinerary_offer", column
    kind = column.split("_")[-2]
    return f"dim_{kind}", f"{kind}_key"


def star_key_audit(state: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key of the facts: rows, rows without a key, and rows whose key leads nowhere."""
    facts = [name for name in schemas.STAR_TABLES if not name.startswith("dim_")]
    own = {"fact_itinerary_offer": "itinerary_offer_key", "fact_flight_leg": "flight_leg_key",
           "fact_price_snapshot": "price_snapshot_key"}
    keys = [(fact, column) for fact in facts for column, _ in schemas.STAR[fact]
            if column.endswith("_key") and column != own.get(fact)]
    used = []
    for fact in facts:
        each = [
            F.struct(F.lit(column).alias("key_column"), F.lit(key_target(column)[0]).alias("target"),
                     F.col(column).cast("bigint").alias("key"))
            for table, column in keys if table == fact
        ]
        used.append(state[fact].select(F.lit(fact).alias("table_name"), F.inline(F.array(*each))))
    used = reduce(DataFrame.unionAll, used).groupBy("table_name", "key_column", "target", "key").count()
    known = reduce(DataFrame.unionAll, [
        state[table].select(F.lit(table).alias("target"), F.col(column).cast("bigint").alias("key"), F.lit(True).alias("known"))
        for table, column in sorted({key_target(column) for _, column in keys})
    ])
    rows = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))
    has_key = F.col("key").isNotNull()
    every = state[facts[0]].sparkSession.createDataFrame(keys, "table_name string, key_column string")
    return every.join(used.join(known, ["target", "key"], "left"), ["table_name", "key_column"], "left").groupBy(
        "table_name", "key_column"
    ).agg(
        rows(F.lit(True)).alias("n_rows"), rows(~has_key).alias("n_null"),
        rows(has_key & F.col("known").isNull()).alias("n_unmatched"),
    )
