"""Ranked search against a reference statement and a plain scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import duckdb
import numpy as np

from farelake.llm import lexical_search


def plain_ranking(documents: list[tuple], items: dict, top: int) -> list[tuple]:
    """(item, rank, document, score) of the best documents, by scoring each of them."""
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(doc_id, Counter(split(text))) for doc_id, text in documents]
    counts = [(doc_id, found) for doc_id, found in counts if found]
    length, result = sum(sum(found.values()) for _, found in counts), []
    held_by = Counter(term for _, found in counts for term in found)
    for item_id, texts in items.items():
        scored = []
        for doc_id, found in counts:
            long, score = 50 + 50 * sum(found.values()) * len(counts) // length, 0
            for term in {term for text in texts for term in split(text)} & set(found):
                weight = math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held_by[term] + 1)))
                score += weight * (10**9 * found[term] // (1000 * found[term] + 20 * long))
            if score and doc_id is not None:
                scored.append((-score, doc_id))
        result += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:top], 1)]
    return result


def made_up_tables():
    """Rows with ties, repeats, nulls, a hot word, odd separators and an item of many terms."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "klmnprst" for b in ("a", "é", "O", "12", "ß")]
    text = lambda size: rng.choice([" ", "-", "\n", "\x7f"]).join(["The", *rng.choices(words, k=size)])
    documents = [(i, text(rng.randint(0, 60))) for i in range(300)]
    documents += [(i, documents[7][1]) for i in range(300, 380)]  # more copies than places in the list
    documents += [(7, documents[7][1]), (None, documents[7][1]), (400, None), (401, ""), (402, " -- "), (403, "THE " * 5000)]
    items = {0: [text(5)], 1: [documents[7][1]], 2: [text(3), text(70)], 3: [None], 4: ["!"], 5: ["unseen"], None: ["kA the"]}
    return documents, items


def test_ranking_equals_plain_scoring(spark, monkeypatch):
    documents, items = made_up_tables()
    table = spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, n int").repartition(5)
    wanted = spark.createDataFrame([(i, x, 1) for i, own in items.items() for x in own], "item_id int, text string, rank int")
    expected = plain_ranking(documents, items, lexical_search.TOP)
    order = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(map(tuple, lexical_search.search(table, wanted).collect()), key=order) == expected
    monkeypatch.setattr(lexical_search.batches_of, "__defaults__", (20,))  # items in several batches
    assert sorted(map(tuple, lexical_search.search(table, wanted).collect()), key=order) == expected
    assert lexical_search.search(table.limit(0), wanted).count() == 0
    assert lexical_search.search(table, wanted.limit(0)).count() == 0


def test_masks_tell_documents_apart_by_their_terms():
    import pandas as pd

    rng = np.random.default_rng(1)
    held = [np.flatnonzero(rng.random(70) < 0.5).astype(np.int32) for _ in range(30)] * 2
    held = [terms if len(terms) else np.array([0], np.int32) for terms in held]
    rows = pd.DataFrame({"doc_id": range(60), "n": 80, "terms": held, "times": [np.ones(len(x), np.int32) for x in held]})
    block = lexical_search.Block(rows, np.ones(70, np.int64), 60, 4800)
    masks, highest = block.masks([block.place[term] for term in range(70)])
    assert len(set(masks)) == len({x.tobytes() for x in held}) == 30 and (masks[:30] == masks[30:]).all()
    assert (highest[masks] == block.scores(np.arange(60), np.ones(70, bool))).all()


def test_ranked_documents_equal_reference_statement(spark, sf0001):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS FROM '{sf0001}/{name}.parquet'")
    found = sorted(map(tuple, lexical_search.ranked_documents(spark, sf0001).collect()))
    assert found == sorted(con.sql(lexical_search.RANKED_DOCUMENTS_SQL).fetchall())
