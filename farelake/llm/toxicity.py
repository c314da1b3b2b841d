"""Score texts for toxicity by the labelled examples that are most like them.

Features are words and beginnings of words that toxic examples have much more often than others,
so inflected and compounded words count as well. Texts are compared by the exact cosine of their
TF-IDF vectors, in which all other words of a text count as one more feature; a single hit in a
long text weighs little. The nearest examples vote, closer ones more, and votes are calibrated on
examples, each without its own label. The features found and the nearest example
come back as evidence.

Examples lie in an inverted index in blocks, with the highest weight of every feature in each.
Blocks are visited by descending highest possible cosine until no other can hold a nearer example.

``SAMPLE_DOCUMENTS`` labelled documents, picked by a hash of their identifier, give features and
examples; how rare a feature is counts over all documents. Null labels are left out; of several
labels of a document the highest counts. Null and empty texts, and others without any feature,
all get the score of such examples; without toxic examples, every score is 0. Texts count whole,
however long. Rows are independent, so repeated ones give repeated results and a null identifier
stays null; other columns play no part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.near_dedup import shingle_set
from farelake.session import work_folder

SAMPLE_DOCUMENTS = 20_000
# Shortest and longest beginning of a word that can be a feature.
SHORTEST, LONGEST = 3, 14
# How surely a feature tells toxic examples from others: its log-likelihood ratio.
EVIDENCE = 16.0
# Least share of toxic examples among those that have a feature.
PRECISION = 0.4
# Weight of the words that are no features, and how many examples vote at least.
OTHER_WORDS = 0.3
NEIGHBOURS = 10
# Added to the distance of an example, so that equal texts do not decide alone.
NEAREST = 0.01
BLOCK = 64
# Entries of the index that calibrate the votes, evenly spread over it.
CALIBRATION = 2_000


def plain(text: str | None) -> str:
    """The words of a text in lower case, with a space before and after each."""
    return f" {' '.join(re.findall(r'\w+', (text or '').lower()))} "


def beginnings(text: str | None) -> set[str]:
    """Beginnings of the words of a text; whole words end in a space."""
    words = {f"{word} " for word in plain(text).split()}
    return {word[:size] for word in words for size in range(SHORTEST, min(len(word), LONGEST) + 1)}


def labelled_sample(documents: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of at most ``most`` labelled documents.

    Of those with the same smallest shingle hash one stays, so that a text with thousands of exact
    and near copies does not make its own words look toxic or harmless.
    """

    @F.pandas_udf("long")
    def smallest(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: int(shingle_set(text)[:1].view(np.int64).sum()))

    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.join(documents.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    texts = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    first = F.min(F.struct("doc_id", "text", "toxic")).alias("first")
    return texts.groupBy(smallest("text")).agg(first).select("first.*")


def toxic_features(examples: DataFrame) -> list[str]:
    """Beginnings of words that are clearly more frequent in toxic examples, sorted."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, others = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else others).update(beginnings(text))
            rows = [(found, times, others.get(found, 0)) for found, times in toxic.items()]
            rows += [(found, 0, times) for found, times in others.items() if found not in toxic]
            yield pd.DataFrame(rows, columns=["feature", "toxic", "others"])

    sizes = examples.agg(F.coalesce(F.sum("toxic"), F.lit(0)).alias("a"), F.count("*").alias("n")).first()
    a, b = float(sizes["a"]), float(sizes["n"] - sizes["a"])
    if not a or not b:
        return []
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    toxic, others = F.col("toxic"), F.col("others")
    share = (toxic + others) / (a + b)
    ratio = 2 * (
        term(toxic, a * share) + term(others, b * share)
        + term(a - toxic, a * (1 - share)) + term(b - others, b * (1 - share))
    )
    found = examples.select("text", "toxic").mapInPandas(counted, "feature string, toxic long, others long")
    found = found.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))
    # Of beginnings that the same documents have, the longest says most.
    longest = F.max(F.struct(F.length("feature"), "feature"))["feature"].alias("feature")
    clear = (toxic > a * share) & (toxic >= PRECISION * (toxic + others)) & (ratio >= EVIDENCE)
    found = found.where(clear)
    found = found.groupBy("toxic", "others", F.substring("feature", 1, SHORTEST)).agg(longest)
    return sorted(row["feature"] for row in found.select("feature").collect())


def count_features(documents: DataFrame, features: list[str]) -> DataFrame:
    """Per document: number of words, and which features it has how often."""

    @F.pandas_udf("n long, features array<int>, times array<long>")
    def counted(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        search = ahocorasick.Automaton()
        for number, feature in enumerate(features):
            search.add_word(f" {feature}", number)
        search.make_automaton()
        for batch in texts:
            rows = []
            for text in map(plain, batch):
                found = Counter(number for _, number in search.iter(text)) if features else {}
                rows.append((text.count(" ") - 1, sorted(found), [found[i] for i in sorted(found)]))
            yield pd.DataFrame(rows, columns=["n", "features", "times"])

    return documents.select("doc_id", counted("text").alias("found")).select("doc_id", "found.*")


class Examples:
    """Labelled vectors in blocks, with an inverted index. Equal vectors are one entry."""

    def __init__(self, rows: pd.DataFrame, rareness: np.ndarray) -> None:
        self.rareness = rareness
        rows = rows.sort_values("doc_id")
        entries: dict[tuple, list] = {}
        for doc_id, n, features, times, toxic in rows[["doc_id", "n", "features", "times", "toxic"]].itertuples(index=False):
            at, weights = self.vector(n, features, times)
            # The strongest feature leads, so that like examples share blocks.
            key = (int(at[weights[:-1].argmax()]) if len(at) > 1 else len(rareness), tuple(at), tuple(weights.round(9)))
            entry = entries.setdefault(key, [doc_id, 0, 0])
            entry[1:] = entry[1] + 1, entry[2] + int(toxic)
        self.keys = sorted(entries)
        self.ids, self.count, self.toxic = (np.array(x) for x in zip(*(entries[key] for key in self.keys)))
        self.blocks = -(-len(self.keys) // BLOCK)
        self.highest = np.zeros((len(rareness) + 1, self.blocks))
        sizes = [len(at) for _, at, _ in self.keys]
        entry, feature = np.repeat(np.arange(len(self.keys)), sizes), np.concatenate([at for _, at, _ in self.keys])
        weight = np.concatenate([weights for _, _, weights in self.keys])
        np.maximum.at(self.highest, (feature, entry // BLOCK), weight)
        order = np.argsort(feature, kind="stable")
        ends = np.searchsorted(feature[order], np.arange(1, len(rareness) + 1))
        self.postings = list(zip(np.split(entry[order], ends), np.split(weight[order], ends)))

    def vector(self, n: int, features: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Features and weights of length 1; the last feature stands for all other words."""
        at = np.append(np.asarray(features, np.int64), len(self.rareness))
        weights = np.append(np.sqrt(times) * self.rareness[at[:-1]], OTHER_WORDS * np.sqrt(max(n, 1)))
        return at, weights / np.linalg.norm(weights)

    def nearest(self, at: np.ndarray, weights: np.ndarray, apart_from: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The entries that hold the nearest examples, ties included, and their cosines."""
        bounds = weights @ self.highest[at]
        order = np.argsort(-bounds, kind="stable")
        entries, cosines, least = np.empty(0, np.int64), np.empty(0), -1.0
        done, size = 0, 4
        while done < len(order) and bounds[order[done]] >= least - 1e-9:
            visited = np.zeros(self.blocks, bool)
            visited[order[done : done + size]] = True
            found = np.zeros(len(self.keys))
            for feature, weight in zip(at, weights):
                entry, other = self.postings[feature]
                own = visited[entry // BLOCK]
                found[entry[own]] += weight * other[own]
            # Every entry has the feature that stands for all other words, the last one of ``at``.
            entries = np.append(entries, entry[own])
            cosines = np.append(cosines, found[entry[own]])
            ranked = np.lexsort((entries, -cosines))
            entries, cosines = entries[ranked], cosines[ranked]
            enough = np.cumsum(self.count[entries] - (entries == apart_from)) >= NEIGHBOURS
            if enough.any():
                least = cosines[enough.argmax()]
                near = cosines >= least - 1e-9
                entries, cosines = entries[near], cosines[near]
            done, size = done + size, 2 * size
        return entries, cosines

    def vote(self, at: np.ndarray, weights: np.ndarray, own: tuple[int, int] | None = None) -> tuple[float, int]:
        """The toxic share of the nearest examples by closeness, and the nearest one's identifier.

        ``own`` is an entry and a label of which one example is left out.
        """
        entries, cosines = self.nearest(at, weights, own[0] if own else -1)
        count, toxic = self.count[entries].astype(float), self.toxic[entries].astype(float)
        if own:
            count[entries == own[0]] -= 1
            toxic[entries == own[0]] -= own[1]
        closeness = 1 / (1 - np.minimum(cosines, 1) + NEAREST)
        return float(closeness @ toxic / max(closeness @ count, 1e-9)), int(self.ids[entries[0]])

    def calibrated(self) -> np.ndarray:
        """Slope and offset that turn the log-odds of a vote into those of a toxic label."""
        votes, labels, times = [], [], []
        for entry in range(0, len(self.keys), -(-len(self.keys) // CALIBRATION)):
            _, at, weights = self.keys[entry]
            for label, number in ((1, self.toxic[entry]), (0, self.count[entry] - self.toxic[entry])):
                if number:
                    votes.append(self.vote(np.array(at), np.array(weights), (entry, label))[0])
                    labels.append(label)
                    times.append(number)
        x = np.stack([log_odds(np.array(votes)), np.ones(len(votes))], axis=1)
        y, times, line = np.array(labels), np.array(times, float), np.array([1.0, 0.0])
        for _ in range(50):  # Newton's method, held near the vote itself where examples are few
            p = 1 / (1 + np.exp(-x @ line))
            slope = x.T @ (times * (y - p)) - (line - [1.0, 0.0])
            line = line + np.linalg.solve((x.T * (times * p * (1 - p))) @ x + np.eye(2), slope)
        return line


def log_odds(vote: np.ndarray | float) -> np.ndarray | float:
    vote = np.clip(vote, 0.005, 0.995)
    return np.log(vote / (1 - vote))


def score(documents: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document by the labelled ones: ``doc_id``, ``score``, ``evidence`` and ``nearest``."""
    spark = documents.sparkSession
    folder = work_folder(spark, "toxicity")
    labelled_sample(labelled, labels).write.parquet(f"{folder}/examples")
    sample = spark.read.parquet(f"{folder}/examples")
    features = toxic_features(sample)
    if not features:
        nothing = (F.lit(0.0).alias("score"), F.array().cast("array<string>").alias("evidence"))
        return documents.select("doc_id", *nothing, F.lit(None).cast("long").alias("nearest"))
    count_features(documents, features).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    held_by = np.zeros(len(features))
    for number, df in counts.select(F.explode("features").alias("f")).groupBy("f").count().collect():
        held_by[number] = df
    vectors = count_features(sample, features).join(sample.select("doc_id", "toxic"), "doc_id").toPandas()
    examples = Examples(vectors, np.log((counts.count() + 2) / (held_by + 1)))  # the sample bounds its size
    shared = spark.sparkContext.broadcast((examples, examples.calibrated(), [feature.strip() for feature in features]))

    @F.pandas_udf("score double, evidence array<string>, nearest long")
    def scored(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        examples, (slope, offset), names = shared.value

        def one(n: int, found: np.ndarray, times: np.ndarray) -> tuple[float, list[str], int]:
            vote, nearest = examples.vote(*examples.vector(n, found, times))
            return 1 / (1 + np.exp(-slope * log_odds(vote) - offset)), [names[i] for i in found], nearest

        without = one(0, np.empty(0, np.int64), np.empty(0))
        for batch in batches:
            rows = [one(*row) if len(row[1]) else without for row in zip(*batch)]
            yield pd.DataFrame(rows, columns=["score", "evidence", "nearest"])

    return counts.select("doc_id", scored("n", "features", "times").alias("found")).select("doc_id", "found.*")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, picked by a checksum of the identifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a fifth of the documents is held out of the examples."""
    documents, labels = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "labels"))
    apart = held_out(F.col("doc_id"))
    found = score(documents, documents.where(~apart), labels.where(~apart))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return found.select("doc_id", apart.alias("held_out"), "score", predicted, "evidence", "nearest")
