"""Route-network analysis over observed legs: reachability, fastest paths and airport rank.

The graph is a DataFrame of directed edges between airport ids. Every algorithm is an
iteration of joins and aggregations over that edge table (breadth-first frontier,
Bellman-Ford relaxation, power iteration), so it runs distributed whatever the size of the
network. The state of each round is checkpointed to the shared checkpoint folder to cut
the lineage, and each round needs one small action to decide whether to go on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.legs import distinct_legs
from farelake.session import checkpoint_root


def edges(flights: DataFrame) -> DataFrame:
    """Distinct directed (src, dst) pairs of legs with both airport ids."""
    return (
        flights.where(F.col("departure_airport_id").isNotNull() & F.col("arrival_airport_id").isNotNull())
        .select(F.col("departure_airport_id").alias("src"), F.col("arrival_airport_id").alias("dst"))
        .distinct()
    )


def reachability(flights: DataFrame, origin: str = "CDG") -> DataFrame:
    """Airports reachable from ``origin``, with the fewest legs needed.

    Breadth-first search: each round joins the frontier to the edges and keeps airports not
    yet reached. The origin is listed only when a cycle leads back to it.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    e = edges(flights).checkpoint(eager=True)
    reached = spark.createDataFrame([], "airport_id string, min_legs int")
    frontier = spark.createDataFrame([(origin, 0)], "airport_id string, min_legs int")
    while True:
        step = (
            frontier.join(e, frontier["airport_id"] == e["src"])
            .select(F.col("dst").alias("airport_id"), (F.col("min_legs") + 1).alias("min_legs"))
            .distinct()
        )
        new = step.join(reached, "airport_id", "left_anti").checkpoint(eager=True)
        if new.isEmpty():
            return reached
        reached = reached.unionByName(new).checkpoint(eager=True)
        frontier = new


def shortest_flying_time(flights: DataFrame, origin: str = "CDG") -> DataFrame:
    """Least total flying minutes from ``origin`` to every reachable airport.

    Edge weight is the smallest positive leg duration between two airports. Bellman-Ford
    relaxation over (minutes, legs) pairs: among equally fast paths the one with fewer legs
    wins. Stops when a round improves nothing.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    w = (
        flights.where(
            F.col("departure_airport_id").isNotNull() & F.col("arrival_airport_id").isNotNull()
            & (F.col("flight_duration") > 0)
        )
        .groupBy(F.col("departure_airport_id").alias("src"), F.col("arrival_airport_id").alias("dst"))
        .agg(F.min("flight_duration").alias("w"))
        .checkpoint(eager=True)
    )
    best = spark.createDataFrame([(origin, 0, 0)], "airport_id string, min_minutes bigint, legs int")
    while True:
        cand = best.join(w, best["airport_id"] == w["src"]).select(
            F.col("dst").alias("airport_id"),
            (F.col("min_minutes") + F.col("w")).alias("min_minutes"),
            (F.col("legs") + 1).alias("legs"),
        )
        merged = (
            best.unionByName(cand)
            .groupBy("airport_id")
            .agg(F.min(F.struct("min_minutes", "legs")).alias("b"))
            .select("airport_id", F.col("b.min_minutes").alias("min_minutes"),
                    F.col("b.legs").cast("int").alias("legs"))
            .checkpoint(eager=True)
        )
        changed = merged.join(best, ["airport_id", "min_minutes", "legs"], "left_anti")
        best = merged
        if changed.isEmpty():
            return best.where(F.col("airport_id") != origin)


ROUNDS_PER_CHECK = 10


def airport_rank(flights: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Damped random-walk (PageRank) score of airports, edges weighted by leg counts.

    The mass that every airport gets alike (the damped part and what airports without departures
    spread evenly) only scales the scores, so each round computes 1 + damping * inflow and the
    sum is divided out at the end. Starting from 1, scores only grow; rounds go on until their
    sum grows by less than ``tol`` of itself, which is read every ``ROUNDS_PER_CHECK`` rounds.
    """
    checkpoint_root(flights.sparkSession)
    legs = distinct_legs(flights)
    ends = F.explode(F.array("departure_airport_id", "arrival_airport_id")).alias("id")
    nodes = legs.select(ends).where(F.col("id").isNotNull()).distinct().checkpoint()
    weights = (
        legs.where(F.col("departure_airport_id").isNotNull() & F.col("arrival_airport_id").isNotNull())
        .groupBy(F.col("departure_airport_id").alias("src"), F.col("arrival_airport_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )
    leaving = weights.groupBy("src").agg(F.sum("w").alias("leaving"))
    shares = weights.join(leaving, "src").select("src", "dst", (F.col("w") / F.col("leaving")).alias("p")).checkpoint()
    scores, total, before = nodes.withColumn("x", F.lit(1.0)), 0.0, None
    while before is None or total - before > tol * total:
        for _ in range(ROUNDS_PER_CHECK):
            inflow = scores.join(shares, F.col("id") == F.col("src")).groupBy(F.col("dst").alias("id")).agg(
                F.sum(F.col("x") * F.col("p")).alias("inflow")
            )
            grown = F.lit(1.0) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
            scores = nodes.join(inflow, "id", "left").select("id", grown.alias("x"))
        scores = scores.checkpoint()
        before, total = total, scores.agg(F.sum("x")).first()[0] or 0.0
    order = Window.orderBy(F.desc("score"), F.asc("airport_id"))
    return scores.select(F.col("id").alias("airport_id"), (F.col("x") / F.lit(total)).alias("score")).withColumn(
        "rank", F.row_number().over(order).cast("int")
    )


# Reference statement (DuckDB): breadth-first levels as a recursive query, bounded by the
# number of airports (no shortest path is longer).
REACHABILITY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT departure_airport_id AS s, arrival_airport_id AS d FROM flights
  WHERE departure_airport_id IS NOT NULL AND arrival_airport_id IS NOT NULL
), r(airport_id, depth) AS (
  SELECT d, 1 FROM e WHERE s = 'CDG'
  UNION
  SELECT e.d, r.depth + 1 FROM r JOIN e ON e.s = r.airport_id
  WHERE r.depth < (SELECT count(DISTINCT s) + count(DISTINCT d) FROM e)
)
SELECT airport_id, CAST(min(depth) AS INTEGER) AS min_legs FROM r GROUP BY airport_id
"""

# Reference statement (DuckDB): Bellman-Ford as a recursive query, relaxing every airport
# once per step for as many steps as there are airports, keeping (minutes, legs) minima.
SHORTEST_PATHS_SQL = """
WITH RECURSIVE e AS (
  SELECT departure_airport_id AS s, arrival_airport_id AS d, min(flight_duration) AS w FROM flights
  WHERE departure_airport_id IS NOT NULL AND arrival_airport_id IS NOT NULL AND flight_duration > 0
  GROUP BY ALL
), n AS (SELECT count(*) AS k FROM (SELECT s FROM e UNION SELECT d FROM e)),
best(node, minutes, legs, step) AS (
  SELECT 'CDG', CAST(0 AS BIGINT), 0, 0
  UNION ALL
  SELECT node, minutes, legs, step FROM (
    SELECT node, arg_min(minutes, (minutes, legs)) AS minutes,
      arg_min(legs, (minutes, legs)) AS legs, any_value(step) + 1 AS step
    FROM (
      SELECT b.node, b.minutes, b.legs, b.step FROM best b
      UNION ALL
      SELECT e.d, b.minutes + e.w, b.legs + 1, b.step FROM best b JOIN e ON e.s = b.node
    ) GROUP BY node
  ) WHERE step <= (SELECT k FROM n)
)
SELECT node AS airport_id, minutes AS min_minutes, CAST(legs AS INTEGER) AS legs
FROM best WHERE step = (SELECT max(step) FROM best) AND node <> 'CDG'
"""

# Reference statement (DuckDB): the same damped random walk as a recursive query with a
# fixed 400 rounds (the change per round shrinks by at least the damping factor).
AIRPORT_RANK_SQL = """
WITH RECURSIVE legs AS (
  SELECT DISTINCT * EXCLUDE (arrival_city, "date", "time", search_timestamp) FROM flights
), nodes AS (
  SELECT DISTINCT id FROM (SELECT departure_airport_id AS id FROM legs
    UNION ALL SELECT arrival_airport_id FROM legs) WHERE id IS NOT NULL
), w AS (
  SELECT departure_airport_id AS s, arrival_airport_id AS d, count(*) AS c FROM legs
  WHERE departure_airport_id IS NOT NULL AND arrival_airport_id IS NOT NULL GROUP BY ALL
), t AS (
  SELECT s, d, c / sum(c) OVER (PARTITION BY s) AS p FROM w
), info AS (
  SELECT id, id IN (SELECT s FROM w) AS has_out, (SELECT count(*) FROM nodes) AS n FROM nodes
), r(id, score, step) AS (
  SELECT id, 1.0 / n, 0 FROM info
  UNION ALL
  SELECT i.id, 0.15 / i.n + 0.85 * (coalesce(f.inflow, 0) + g.dang / i.n), g.step + 1
  FROM info i
  JOIN (
    SELECT sum(CASE WHEN NOT x.has_out THEN r.score ELSE 0 END) AS dang, any_value(r.step) AS step
    FROM r JOIN info x ON x.id = r.id
  ) g ON g.step < 400
  LEFT JOIN (
    SELECT t.d, sum(r.score * t.p) AS inflow FROM r JOIN t ON t.s = r.id GROUP BY t.d
  ) f ON f.d = i.id
)
SELECT id AS airport_id, score,
  CAST(row_number() OVER (ORDER BY score DESC, id) AS INTEGER) AS rank
FROM r WHERE step = (SELECT max(step) FROM r)
"""
