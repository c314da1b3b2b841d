"""Find stretches of words that repeat with a period, and collapse each to its first period.

A run is a stretch of consecutive words in which words ``period`` apart are the same, with the
smallest such period, at least ``MIN_PERIODS`` periods and ``MIN_WORDS`` words long, that the
words next to it do not continue. Words are what ASCII white space separates, compared exactly.

One pass over the words of a text keeps a match length for every active lag, the diagonals of the
table that compares the text with itself. Each word's earlier occurrences lengthen their
diagonals; a diagonal that was not lengthened has ended, and gives a run if it is long enough. To
keep this sparse, an occurrence counts only together with the words after it: as many as the lag,
rounded up to a power of two. In a run the nearest such occurrence lies exactly one period back,
so a word lengthens at most one diagonal per power of two, however often it occurs, and words
outside repetitions lengthen none.

Null and empty texts, and those without words, have no runs and collapse to an empty text. A text
is handled whole by one task, in memory proportional to its length. Rows are independent:
repeated ones give repeated results, a null identifier stays null, and other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number per distinct key, the distance to the key before, and which keys occur again."""
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    number = np.empty(len(keys), np.int64)
    number[order] = np.concatenate([[0], np.cumsum(~same)])
    back = np.zeros(len(keys), np.int64)  # in positions of ``keys``; 0 for a first occurrence
    back[order[1:][same]] = (order[1:] - order[:-1])[same]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return number, back, again


def occurrences(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(word, lag, words after it that agree as well), in text order, for lags that can be periods.

    ``words`` numbers the words; equal words have equal numbers.
    """
    found, size, at = [], 1, np.arange(len(words))
    code, total = words, len(words)
    while len(at) and size <= max(1, 2 * total // MIN_PERIODS):
        number, back, again = _numbered(code)
        lag = at - at[np.arange(len(at)) - back]
        near = (lag > size // 2) & (lag <= size)
        found.append(np.stack([at[near], lag[near], np.full(near.sum(), size - 1)], axis=1))
        # Twice as many words agree only where both halves occur more than once.
        numbers = np.full(total + size, -1)
        numbers[at[again]] = number[again]
        at = at[again]
        at = at[numbers[at + size] >= 0]
        code = numbers[at] * total + numbers[at + size]
        size *= 2
    rows = np.concatenate(found) if found else np.empty((0, 3), np.int64)
    return rows[np.argsort(rows[:, 0], kind="stable")].tolist()


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start, then period."""
    runs, active = [], {}  # by lag: first and last word of the diagonal, and words known to follow

    def end(lag: int) -> None:
        first, last, after = active.pop(lag)
        length = last - first + 1 + after + lag
        if length >= max(MIN_WORDS, MIN_PERIODS * lag):
            runs.append((first - lag, length, lag))

    for at, lag, after in occurrences(words):
        for other in [k for k, (_, last, _) in active.items() if last < at - 1]:
            end(other)
        first = active[lag][0] if lag in active else at
        active[lag] = (first, at, after)
    for lag in list(active):
        end(lag)
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)] if runs else words


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document: number of words, its runs, and the text with every run collapsed."""

    @F.pandas_udf(f"n_words long, runs {RUNS}, collapsed string")
    def collapsed(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                words, numbers = (text or "").encode().split(), {}
                runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64))
                rows.append((len(words), runs, b" ".join(collapse(words, runs)).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return documents.select("doc_id", collapsed("text").alias("found")).select("doc_id", "found.*")


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the one that repeats most, and digests of the result.

    The run that repeats most has the greatest length in periods; of equal ones the first counts,
    then the one with the shorter period.
    """

    def sooner(a, b):
        # Lengths in periods are compared as fractions, without rounding.
        one, other = a["length"] * b["period"], b["length"] * a["period"]
        earlier = (a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))
        return (one > other) | ((one == other) & earlier)

    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, run: F.when(sooner(run, best), run).otherwise(best))
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    found = periodic_runs(documents).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", line)), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
