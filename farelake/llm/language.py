"""Language identification with interpolated Kneser-Ney character models.

A model is learned per language from a bounded sample of labelled documents. Its probabilities
lie in arrays sorted by the hash of the character sequence, one per length, which all languages
share. A text gets the language that predicts its letters best: with the lowest cross-entropy
per character. Texts that no language predicts about as well as it predicts its own are
rejected; the limit is calibrated on sample documents that the model has not seen.

Texts without letters, or null ones, have no language: ``und``, with score 0, and are rejected.
Without labelled documents to learn from, that holds for every text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
# Letters that a text in an unknown script may use; each is equally likely where nothing is known.
ALPHABET = 1000
# Bound of the sample: labelled documents per language. Their whole texts are learned from.
SAMPLE_DOCUMENTS = 400
# A text is rejected from so many nats per character above its language's usual cross-entropy on;
# short texts get more leeway, in nats over the square root of their length.
MARGIN = 1.0
LEEWAY = 8.0
# How fast the score falls with the lead over the next language, per nat and character.
SHARPNESS = 10.0
SLICE_CHARS = 1_000_000
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a space."""
    return np.array([ord(chr(i).lower()[0]) if chr(i).isalpha() else 32 for i in range(0x110000)], np.uint32)


def letters(text: str) -> np.ndarray:
    """Code points of a text in lower case, with one space for everything between words."""
    codes = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = _letters()[codes]
    return codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]


def sequence_hashes(codes: np.ndarray, longest: int = ORDER) -> list[np.ndarray]:
    """Hashes of the 1, 2, ... characters that end at each position from ``longest - 1`` on."""
    own = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    own ^= own >> np.uint64(32)
    hashes, size = [], len(codes) - longest + 1
    for length in range(1, longest + 1):
        hashed = np.zeros(size, np.uint64)
        for back in range(length - 1, -1, -1):
            hashed = hashed * MULTIPLIER + own[longest - 1 - back : longest - 1 - back + size]
        hashes.append(hashed)
    return hashes


@dataclass
class Models:
    """Log-probabilities and back-off weights by sequence length, with a column per language."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]
    unseen: float
    usual: np.ndarray | None = None

    def cross_entropy(self, text: str) -> tuple[np.ndarray, int]:
        """Nats per character under each language, and the number of characters."""
        codes = letters(text)
        total, count = np.zeros(len(self.languages)), max(0, len(codes) - ORDER + 1)
        for start in range(0, count, SLICE_CHARS):
            total += self._log_likelihood(codes[start : start + SLICE_CHARS + ORDER - 1])
        return -total / max(count, 1), count

    def _log_likelihood(self, codes: np.ndarray) -> np.ndarray:
        hashes = sequence_hashes(codes)
        before = sequence_hashes(codes[:-1], ORDER - 1)
        total, left = np.zeros(len(self.languages)), np.arange(len(hashes[0]))
        for n in range(ORDER - 1, -1, -1):
            at, found = lookup(self.keys[n], hashes[n][left])
            total += self.logs[n][at[found]].sum(axis=0, dtype=float)
            left = left[~found]
            if n and len(left):
                at, found = lookup(self.contexts[n], before[n - 1][left])
                total += self.weights[n][at[found]].sum(axis=0, dtype=float)
        return total + len(left) * self.unseen

    def predict(self, text: str | None) -> tuple[str, float, float, bool]:
        """Language, score from 0 to 1, cross-entropy, and whether the text is accepted."""
        if not any(map(str.isalpha, text or "")) or not self.languages:
            return "und", 0.0, 0.0, False
        entropy, count = self.cross_entropy(text)
        if not count:  # a single letter has too short a context for any model
            entropy, count = np.full(len(self.languages), -self.unseen), 1
        best = int(entropy.argmin())
        score = 1.0 / np.exp((entropy[best] - entropy) * SHARPNESS).sum()
        limit = self.usual[best] + MARGIN + LEEWAY / np.sqrt(count)
        return self.languages[best], float(score), float(entropy[best]), bool(entropy[best] <= limit)


def lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a sorted array, and which of the wanted values are there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def kneser_ney(counts: pd.DataFrame, languages: list[str]) -> Models:
    """Models from counts of character sequences of the longest length, by language."""
    if not languages:
        return Models([], [], [], [], [], 0.0)
    codes = np.array([[ord(c) for c in gram] for gram in counts["gram"]], np.uint32).reshape(-1, ORDER)
    language = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy()
    times = counts["count"].to_numpy(float)
    uniform = 1.0 / ALPHABET
    levels = []
    for n in range(ORDER, 0, -1):  # below the longest, sequences count once per character before them
        grams, at = np.unique(codes, axis=0, return_inverse=True)
        table = np.zeros((len(grams), len(languages)))
        np.add.at(table, (at.ravel(), language), times)
        levels.append((grams, table))
        seen, which = np.nonzero(table)
        codes, language, times = grams[seen][:, 1:], which, np.ones(len(seen))
    model = Models(languages, [], [], [], [], float(np.log(uniform)))
    lower = None
    for grams, table in reversed(levels):
        n = grams.shape[1]
        key = _hash_rows(grams)
        context, at = np.unique(_hash_rows(grams[:, :-1]), return_inverse=True)
        total, kinds = (np.zeros((len(context), len(languages))) for _ in range(2))
        np.add.at(total, at, table)
        np.add.at(kinds, at, table > 0)
        weight = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        shorter = uniform if n == 1 else lower[lookup(model.keys[-1], _hash_rows(grams[:, 1:]))[0]]
        chance = np.maximum(table - DISCOUNT, 0) / np.maximum(total[at], 1) + weight[at] * shorter
        order = np.argsort(key)
        lower = chance[order]
        model.keys.append(key[order])
        model.logs.append(np.log(lower).astype(np.float32))
        model.contexts.append(context)
        model.weights.append(np.log(weight).astype(np.float32))
    return model


def _hash_rows(grams: np.ndarray) -> np.ndarray:
    if not grams.shape[1]:
        return np.zeros(len(grams), np.uint64)
    return np.array([sequence_hashes(gram, len(gram))[-1][0] for gram in grams], np.uint64)


def train(documents: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> Models:
    """Learn from ``text`` and ``lang`` of a sample that an identifier's hash picks.

    Whole texts take part, however long; only counts and cross-entropies reach the driver. Three
    quarters of the sample train the models, the rest calibrates the rejection.
    """
    usable = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    ids = usable.select("doc_id", "lang").withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= sample)
    chosen = usable.join(F.broadcast(ids.select("doc_id", "rank")), "doc_id").select("lang", "text", "rank")

    def grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                codes = letters(text)
                for at in range(0, len(codes) - ORDER + 1, SLICE_CHARS):
                    rows = np.lib.stride_tricks.sliding_window_view(codes[at : at + SLICE_CHARS + ORDER - 1], ORDER)
                    found, times = np.unique(rows, axis=0, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": ["".join(map(chr, x)) for x in found], "count": times})

    counts = (
        chosen.where(F.col("rank") % 4 != 0).mapInPandas(grams, "lang string, gram string, count long")
        .groupBy("lang", "gram").agg(F.sum("count").alias("count")).toPandas()
    )
    model = kneser_ney(counts, sorted(counts["lang"].unique()))
    model.usual = np.full(len(model.languages), np.inf)
    if model.languages:
        model.usual = _usual(model, chosen.where(F.col("rank") % 4 == 0))
    return model


def _usual(model: Models, unseen: DataFrame) -> np.ndarray:
    """The median cross-entropy of each language's own unseen documents."""
    shared = unseen.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def own_entropy(langs: pd.Series, texts: pd.Series) -> pd.Series:
        place = {name: i for i, name in enumerate(shared.value.languages)}
        return pd.Series([shared.value.cross_entropy(text)[0][place[lang]] for lang, text in zip(langs, texts)], dtype=float)

    known = unseen.where(F.col("lang").isin(model.languages))
    found = known.select("lang", own_entropy("lang", "text").alias("entropy")).groupBy("lang").agg(F.median("entropy"))
    medians = dict(map(tuple, found.collect()))
    return np.array([medians.get(name, np.inf) for name in model.languages])


def identify(spark: SparkSession, model: Models) -> Callable[[Column], Column]:
    """A function from a text column to language, score, cross-entropy and acceptance."""
    shared = spark.sparkContext.broadcast(model)  # the sample bounds its size

    @F.pandas_udf("lang_pred string, score double, entropy double, accepted boolean")
    def identified(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = ["lang_pred", "score", "entropy", "accepted"]
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(text) for text in batch], columns=columns)

    return identified


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify every document's language; a quarter of the documents is held out of training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(documents.where(~held_out))
    found = identify(spark, model)(F.col("text"))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.*"
    )
