"""Toxicity scores on made-up texts; the rude words are invented for the test."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd

from farelake.llm import toxicity

RUDE = ["grobok", "snarvel", "blixun", "drumpok", "krontil"]
PLAIN = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("ban", "der", "sol", "pim", "gat", "vex", "nur")]


def made_up_text(rng: random.Random, toxic: bool) -> str:
    words = rng.choices(PLAIN, k=rng.randint(10, 120))
    for _ in range(rng.randint(3, 8) if toxic else 0):
        words.insert(rng.randrange(len(words)), rng.choice(RUDE) + rng.choice(["", "", "en", "ish"]))
    return " ".join(words).capitalize()


def test_nearest_examples_equal_brute_force():
    rng = np.random.default_rng(3)
    rows = []
    for doc_id in range(900):
        held = np.flatnonzero(rng.random(12) < 0.15)
        rows.append((doc_id, int(rng.integers(1, 400)), held, rng.integers(1, 5, len(held)), int(len(held) > 2)))
    rows = pd.DataFrame(rows, columns=["doc_id", "n", "features", "times", "toxic"])
    examples = toxicity.Examples(rows, rng.uniform(1, 6, 12))
    table = np.zeros((len(examples.keys), 13))
    for entry, (_, at, weights) in enumerate(examples.keys):
        table[entry, list(at)] = weights
    assert examples.count.sum() == len(rows) and examples.toxic.sum() == rows["toxic"].sum()
    for n, held in ((5, [1, 2, 7]), (300, [4]), (50, []), (1, [0, 3, 5, 9, 11])):
        at, weights = examples.vector(n, np.array(held, np.int64), np.ones(len(held)))
        cosines = table[:, at] @ weights
        ranked = np.argsort(-cosines)
        least = cosines[ranked[(np.cumsum(examples.count[ranked]) >= toxicity.NEIGHBOURS).argmax()]]
        entries, found = examples.nearest(at, weights)
        assert set(entries) == set(np.flatnonzero(cosines >= least - 1e-9))
        assert np.allclose(found, cosines[entries])


def test_held_out_texts_and_odd_rows(spark):
    rng = random.Random(11)
    rows = [(i, made_up_text(rng, i % 5 == 0), i % 5 == 0) for i in range(700)]
    documents = [(i, text, "x") for i, text, _ in rows]
    odd = [(900, None, "x"), (901, "", "x"), (902, "...", "x"), (902, "...", "x"), (None, rows[0][1], "x"),
           (903, "kaban " * 50_000, "x")]
    documents = spark.createDataFrame(documents + odd, "doc_id long, text string, toxic string")
    labels = [(i, int(toxic), 0) for i, _, toxic in rows if i < 500] + [(3, None, 0), (None, 1, 0), (5, 0, 0), (900, 0, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int, score int")
    scored = toxicity.score(documents, documents, labels).collect()
    assert len(scored) == len(rows) + len(odd) and all(0 <= r["score"] <= 1 for r in scored)
    found = {r["doc_id"]: r for r in scored}
    unseen = [(found[i]["score"] >= 0.5) == toxic for i, _, toxic in rows[500:]]
    assert np.mean(unseen) >= 0.97
    assert found[900]["score"] == found[901]["score"] == found[902]["score"] == found[903]["score"] < 0.5
    assert any(word.startswith(tuple(RUDE)) for word in found[500]["evidence"])
    nothing = toxicity.score(documents, documents, labels.where("toxic = 0")).agg({"score": "max"}).first()[0]
    assert nothing == 0.0
    assert toxicity.score(documents.limit(0), documents, labels).count() == 0
    assert toxicity.score(documents.limit(0), documents.limit(0), labels.limit(0)).count() == 0
