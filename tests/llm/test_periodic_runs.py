"""Periodic runs against a plain search, on small made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from farelake.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, by trying all periods at all words."""
    runs, total = [], len(words)
    for period in range(1, total // 4 + 1):
        same = [words[i] == words[i + period] for i in range(total - period)] + [False]
        for start in range(total - period):
            if same[start] and not (start and same[start - 1]):
                length = same.index(False, start) - start + period
                part = words[start : start + length]
                shorter = any(part[k:] == part[:-k] for k in range(1, period))
                if length >= max(6, 4 * period) and not shorter:
                    runs.append((start, length, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("seed", range(4))
def test_runs_equal_plain_search(seed):
    rng = random.Random(seed)
    for _ in range(500):
        words = []
        while len(words) < 50 and rng.random() < 0.85:
            block = [rng.randrange(3) for _ in range(rng.randint(1, 9))]
            words += (block * 8)[: rng.randint(1, 7 * len(block))]
        assert periodic_runs.find_runs(np.array(words, np.int64)) == plain_runs(words)


def test_long_text_of_one_word_is_one_run():
    assert periodic_runs.find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]


def test_collapse_and_report(spark):
    rows = [
        (1, "so a b\ta b  a b a b end", 7),
        (2, "no no no no no No", 7),  # five equal words are too few
        (3, "x x x x x x y z y z y z y z", 7),  # 6 periods of one word, 4 of two
        (4, None, 7),
        (5, " \n", 7),
        (5, " \n", 7),
        (None, "é é é é é é é", 7),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r["doc_id"]: r for r in periodic_runs.periodic_runs(documents).collect()}
    assert [tuple(run) for run in found[1]["runs"]] == [(1, 8, 2)] and found[1]["collapsed"] == "so a b end"
    assert found[2]["runs"] == [] and found[2]["collapsed"] == rows[1][1]
    assert found[3]["collapsed"] == "x y z" and found[None]["collapsed"] == "é"
    assert found[4]["n_words"] == 0 and found[4]["collapsed"] == found[5]["collapsed"] == ""
    report = periodic_runs.run_report(documents).collect()
    assert len(report) == len(rows)
    best = {r["doc_id"]: tuple(r)[1:6] for r in report}
    assert best[3] == (2, 0, 6, 1, 6000) and best[1] == (1, 1, 8, 2, 4000) and best[5] == (0, None, None, None, None)
    assert periodic_runs.run_report(documents.limit(0)).count() == 0
