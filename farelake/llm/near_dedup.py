"""Find near-duplicate documents: MinHash with tensored banding, confirmed on full shingle sets.

A document's set holds its distinct runs of five words, in lower case for A-Z. Documents are
linked when their sets share at least three quarters of their union.

Candidates come from tables of documents whose MinHash values agree. Table keys combine each of
``HALVES`` keys of one small collection of hashes with each of a second one, so 48 hashes make
144 tables, and two documents at the threshold miss each other with a chance of 1 in 10,000.
Documents with the same set are compared once. In each table every document is a candidate of
the smallest identifier there; all candidates of one such leader are compared with one another
by one task, in blocks if their sets are large, and only links that join something new come out.

Documents without words, or with a null text, are linked with nothing. Rows without an
identifier are never linked. Rows that repeat an identifier are linked as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.components import components
from farelake.session import checkpoint_root

SHINGLE_WORDS = 5
PERCENT = 75
# Keys in each of the two collections, and hashes that agree in each key.
HALVES, ROWS = 12, 2
# Shingles that one task compares at once.
BLOCK_SHINGLES = 500_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SEEDS = np.random.default_rng(0).integers(1, 1 << 63, (2, 2 * HALVES * ROWS), dtype=np.uint64) | np.uint64(1)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word runs; a shorter text is one run."""
    words = (text or "").encode().lower().split()  # of bytes: only A-Z and ASCII white space
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    run = min(SHINGLE_WORDS, len(words))
    if not run:
        return hashes
    mixed = np.full(len(words) - run + 1, run, np.uint64)
    for k in range(run):
        mixed = (mixed ^ hashes[k : k + len(mixed)]) * MULTIPLIER
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def half_keys(shingles: np.ndarray) -> np.ndarray:
    """The keys of both collections; each stands for ``ROWS`` MinHash values."""
    smallest = np.array([((shingles ^ seed) * factor).min() for seed, factor in SEEDS.T])
    keys = smallest[::ROWS].copy()
    for row in range(1, ROWS):
        keys = keys * MULTIPLIER + smallest[row::ROWS]
    return keys.view(np.int64)


def sketches(documents: DataFrame) -> DataFrame:
    """Per document: number of shingles, digest of the set, and its half keys if it has any."""

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                shingles = shingle_set(text)
                keys = half_keys(shingles) if len(shingles) else np.empty(0, np.int64)
                digest = xxhash.xxh3_128_digest(shingles.tobytes())
                rows.append((doc_id, len(shingles), digest, keys[:HALVES], keys[HALVES:]))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "one", "other"])

    return documents.select("doc_id", "text").mapInPandas(
        made, "doc_id long, n_shingles long, digest binary, one array<long>, other array<long>"
    )


def candidates(sketched: DataFrame) -> DataFrame:
    """Documents with the leader of each table where they meet others: the smallest identifier."""
    keys = sketched.select("doc_id", "n_shingles", F.posexplode("one").alias("i", "u"), "other")
    keys = keys.select("doc_id", "n_shingles", "i", "u", F.posexplode("other").alias("j", "v"))
    keys = keys.select("doc_id", "n_shingles", F.xxhash64("i", "u", "j", "v").alias("key"))
    leader = F.min("doc_id").over(Window.partitionBy("key")).alias("leader")
    return keys.select("doc_id", "n_shingles", leader).where("doc_id <> leader").distinct()


def _links(members: list[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Links among the members that connect all those that similarity connects."""
    sizes = np.array([len(shingles) for _, shingles in members])
    code = np.unique(np.concatenate([shingles for _, shingles in members]), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group, links = np.arange(len(members)), []
    for i in range(len(members)):
        if i and group[i] == 0:
            continue  # in the first member's group, and others look for links to it themselves
        own = np.zeros(code.max() + 1, bool)
        own[code[starts[i] : starts[i + 1]]] = True
        shared = np.add.reduceat(own[code], starts[:-1], dtype=np.int64)
        near = 100 * shared >= PERCENT * (sizes + sizes[i] - shared)
        for new in np.unique(group[near & (group != group[i])]):
            links.append((members[i][0], members[int(np.flatnonzero(near & (group == new))[0])][0]))
            low, high = sorted((new, group[i]))
            group[group == high] = low
    return links


def confirmed(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Links among the candidates of each leader, found on their full sets."""
    members = pairs.select("leader", "doc_id").union(pairs.select("leader", F.col("leader")).distinct())
    totals = pairs.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": [shingle_set(x).tobytes() for x in batch["text"]]})

    wanted = members.select("doc_id").distinct()
    shingles = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    shingles = shingles.mapInPandas(sets, "doc_id long, shingles binary")

    # Large groups are cut into blocks, and each pair of blocks is compared by one task.
    block, each = F.pmod(F.xxhash64("doc_id"), F.col("blocks")), F.sequence(F.lit(0), F.col("blocks") - 1)
    dealt = (
        members.join(totals, "leader")
        .select("leader", "doc_id", block.alias("block"), F.explode(each).alias("with"))
        .select("leader", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "doc_id")
    )
    task = ["leader", "low", "high"]

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, members = None, []
        for batch in batches:
            found = []
            for leader, low, high, doc_id, packed in batch.itertuples(index=False):
                if (leader, low, high) != now:
                    found += _links(members) if len(members) > 1 else []
                    now, members = (leader, low, high), []
                members.append((doc_id, np.frombuffer(packed, np.uint64)))
            yield pd.DataFrame(found, columns=["one", "other"], dtype="int64")
        yield pd.DataFrame(_links(members) if len(members) > 1 else [], columns=["one", "other"], dtype="int64")

    rows = dealt.join(shingles, "doc_id").select(*task, "doc_id", "shingles")
    return rows.repartition(*task).sortWithinPartitions(*task, "doc_id").mapInPandas(compared, "one long, other long")


def near_groups(documents: DataFrame) -> DataFrame:
    """Per document: size of its set and the smallest identifier that links lead to."""
    checkpoint_root(documents.sparkSession)
    sketched = sketches(documents.where("doc_id IS NOT NULL")).checkpoint()
    same = sketched.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    firsts = sketched.join(same.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    pairs = candidates(firsts).checkpoint()
    linked = components(confirmed(pairs, documents)).withColumnRenamed("node", "first")
    found = sketched.select("doc_id", "n_shingles", "digest").join(same, "digest", "left")
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return found.join(linked, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce(alone, "component", "first").alias("component_id")
    )


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """Keep of each group of linked documents the one with the smallest identifier."""
    dropped = near_groups(documents).where("doc_id <> component_id").select("doc_id")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates, and whether it stays."""
    groups = near_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
