"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import checkpoint_root


def _towards_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (or the node itself)."""
    smallest = links.groupBy("node").agg(F.min("near").alias("least"))
    least = F.least("node", "least")
    moved = links.join(smallest, "node")
    if only_larger:
        return moved.where("near > node").select(F.col("near").alias("node"), least.alias("near"))
    return moved.select(F.col("near").alias("node"), least.alias("near")).union(
        smallest.select("node", F.col("least").alias("near"))
    )


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` has two identifier columns. Links are moved towards the smallest neighbour, in turn
    for larger and for smaller neighbours, until every component is a star around its smallest
    node; the number of turns grows with the logarithm of the longest chain.
    """
    checkpoint_root(links.sparkSession)
    one, other = links.columns
    tidy = lambda rows: rows.where("node > near").distinct()
    links = tidy(links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("near"))).checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("near").alias("component"))
        before = state
        both = links.union(links.select("near", "node"))
        larger = tidy(_towards_smallest(both, only_larger=True))
        links = tidy(_towards_smallest(larger, only_larger=False)).checkpoint()
