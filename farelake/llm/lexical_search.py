"""Rank documents for search items by the words they share, without scoring every document.

Terms are runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case.
A term weighs more the fewer documents have it, and counts less often repeated or in long texts:
the score is BM25 in whole numbers, so ties and ranks do not depend on the order of additions.

Documents are searched in blocks. In a block, every term has a bitmap of the documents that
hold it and a highest possible contribution. For an item, the bitmaps group the block's documents
by the terms they match, their presence mask. Masks are scored by descending highest possible
score, until none that is left can reach the ``top`` documents found so far.

Items are taken in batches of a bounded number of terms. Items that repeat an identifier are one
item with the terms of all their rows; items without terms, or with a null text, find nothing.
Documents without terms, or with a null text, are never found. Neither are those without an
identifier, though they count in the statistics. Rows that repeat an identifier are ranked each.
Texts count whole, however long, and other columns of both tables play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.session import work_folder

TOP = 50
# How much of a text's length counts, in percent.
LENGTH_PERCENT = 50
# Terms of all items that one pass over the documents looks for.
BATCH_TERMS = 200_000
# Bytes of a text to those of its terms: A-Z become a-z, other ASCII but digits and letters spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text, in order and with repeats."""
    return (text or "").encode().translate(TERM_BYTES).split()


def item_terms(items: DataFrame) -> DataFrame:
    """Each item's distinct terms."""

    @F.pandas_udf("array<binary>")
    def distinct(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: sorted(set(terms(text))))

    found = items.select("item_id", distinct("text").alias("terms"))
    return found.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def batches_of(items: DataFrame, most: int = BATCH_TERMS) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items with their terms in batches of at most ``most`` terms; an item is never cut."""
    batch, size = [], 0
    for item_id, found in item_terms(items).toLocalIterator():
        if batch and size + len(found) > most:
            yield batch
            batch, size = [], 0
        batch.append((item_id, [bytes(term) for term in found]))
        size += len(found)
    yield batch


def count_terms(documents: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document: how many terms it has, and which of the numbered ones how often."""
    shared = documents.sparkSession.sparkContext.broadcast(numbers)  # bounded by BATCH_TERMS

    @F.pandas_udf("n long, terms array<int>, times array<int>")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        number = shared.value.get
        for batch in texts:
            rows = []
            for text in batch:
                words = terms(text)
                known = [i for i in map(number, words) if i is not None]
                rows.append((len(words), *np.unique(np.array(known, np.int32), return_counts=True)))
            yield pd.DataFrame(rows, columns=["n", "terms", "times"])

    return documents.select("doc_id", counted("text").alias("found")).select("doc_id", "found.*")


class Block:
    """Some documents, with a bitmap and the highest contribution of every term."""

    def __init__(self, rows: pd.DataFrame, weights: np.ndarray, documents: int, length: int) -> None:
        self.ids = rows["doc_id"].to_numpy()
        self.sizes = rows["terms"].map(len).to_numpy()
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = np.concatenate(rows["terms"].to_numpy())
        times = np.concatenate(rows["times"].to_numpy()).astype(np.int64)
        long = 100 - LENGTH_PERCENT + LENGTH_PERCENT * rows["n"].to_numpy() * documents // length
        share = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(long, self.sizes))
        self.shares = share * weights[self.terms]
        order = np.argsort(self.terms, kind="stable")
        found, starts = np.unique(self.terms[order], return_index=True)
        self.place = dict(zip(found.tolist(), range(len(found))))
        self.highest = np.maximum.reduceat(self.shares[order], starts)
        self.bitmaps = np.zeros((len(found), len(rows) // 8 + 1), np.uint8)
        doc = np.repeat(np.arange(len(rows)), self.sizes)[order]
        row = np.repeat(np.arange(len(found)), np.diff([*starts, len(order)]))
        np.bitwise_or.at(self.bitmaps, (row, doc >> 3), np.uint8(1) << (doc & 7).astype(np.uint8))

    def masks(self, held: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each document's presence mask, and the highest score every mask allows."""
        mask, highest = np.zeros(len(self.ids), np.int64), np.zeros(1, np.int64)
        for first in range(0, len(held), 32):
            some = held[first : first + 32]
            present = np.unpackbits(self.bitmaps[some], axis=1, count=len(self.ids), bitorder="little")
            longer = mask
            for byte in np.packbits(present, axis=0):
                longer = longer << 8 | byte
            _, example, longer = np.unique(longer, return_index=True, return_inverse=True)
            highest = highest[mask[example]] + self.highest[some] @ present[:, example]
            mask = longer
        return mask, highest

    def scores(self, docs: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        sizes = self.sizes[docs]
        starts = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[docs] - starts, sizes)
        return np.add.reduceat(self.shares[at] * wanted[self.terms[at]], starts)

    def search(self, item: list[int], best: np.ndarray, top: int, wanted: np.ndarray) -> np.ndarray:
        """The best rows of (score, identifier), those found in earlier blocks included."""
        held = [self.place[term] for term in item if term in self.place]
        if not held:
            return best
        wanted[item] = True
        mask, highest = self.masks(held)
        reach = highest[mask]
        order = np.argsort(-reach, kind="stable")
        done, size = 0, top
        while done < len(order) and reach[order[done]] >= (best[-1, 0] if len(best) == top else 1):
            docs = order[done : done + size]
            found = np.stack([self.scores(docs, wanted), self.ids[docs]], axis=1)
            best = np.concatenate([best, found[found[:, 0] > 0]])
            best = best[np.lexsort((best[:, 1], -best[:, 0]))[:top]]
            done, size = done + size, 2 * size
        wanted[item] = False
        return best


def _best_of_tasks(counts: DataFrame, items: list[list[int]], held_by: np.ndarray, top: int) -> DataFrame:
    """The ``top`` documents of every task for each item, by the item's place in the batch."""
    documents, length = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in held_by.tolist()])
    shared = counts.sparkSession.sparkContext.broadcast((items, weights))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, weights = shared.value
        best, wanted = [np.empty((0, 2), np.int64)] * len(items), np.zeros(len(weights), bool)
        for rows in batches:
            if len(rows):
                block = Block(rows, weights, documents, length)
                best = [block.search(item, found, top, wanted) for item, found in zip(items, best)]
        place = np.repeat(np.arange(len(best)), [len(found) for found in best])
        score, doc_id = np.concatenate([np.empty((0, 2), np.int64), *best]).T
        yield pd.DataFrame({"place": place, "doc_id": doc_id, "score": score})

    known = counts.where("doc_id IS NOT NULL AND size(terms) > 0")
    return known.mapInPandas(searched, "place long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of each item with a score above 0, best first, then by identifier."""
    spark = documents.sparkSession
    schema = f"place long, item_id {items.schema['item_id'].dataType.simpleString()}"
    results = []
    for batch in batches_of(items):
        numbers = {term: i for i, term in enumerate(sorted({term for _, found in batch for term in found}))}
        folder = work_folder(spark, "terms")
        count_terms(documents, numbers).write.parquet(folder)
        counts = spark.read.parquet(folder).where("n > 0")
        held_by = np.zeros(len(numbers), np.int64)
        for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            held_by[term] = df
        found = _best_of_tasks(counts, [[numbers[term] for term in own] for _, own in batch], held_by, top)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(batch)], schema)
        first = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
        results.append(ranked.join(names, "place").select("item_id", "rank", "doc_id", "score"))
    result = results[0]
    for more in results[1:]:
        result = result.union(more)
    return result


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    documents, items = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(documents, items)


# Reference statement (DuckDB) of the ranking.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM documents
), counts AS (
  SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL
), sizes AS (
  SELECT doc_id, count(*) AS n FROM words GROUP BY ALL
), totals AS (
  SELECT count(*) AS documents, CAST(sum(n) AS BIGINT) AS length FROM sizes
), wanted AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
  FROM benchmark
), weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * any_value(documents) + 2) / (2 * count(*) + 1))) AS BIGINT) AS weight
  FROM counts, totals GROUP BY term
), scores AS (
  SELECT item_id, doc_id, CAST(sum(weight * ((1000000000 * tf)
    // (1000 * tf + 20 * (50 + (50 * n * documents) // length)))) AS BIGINT) AS score
  FROM wanted JOIN counts USING (term) JOIN weights USING (term) JOIN sizes USING (doc_id), totals
  GROUP BY ALL
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 50
"""
