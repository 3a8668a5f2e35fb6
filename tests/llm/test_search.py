"""Ranked search against scores computed one by one, on texts made up for these tests."""

import collections
import math
import random
import re

import numpy as np
import pytest

from tallyhouse.llm import search

DOCS = "doc_id long, text string, score int, rank int, id string"
WORDS = [f"w{k}" for k in range(40)] + ["é", "É", "İ", "don't", "A1"]


def terms(text):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    return [w.translate(lower) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def brute_force(docs, items):
    counts = [(doc_id, collections.Counter(terms(text))) for doc_id, text, *_ in docs]
    total = sum(sum(c.values()) for _, c in counts)
    documents = sum(1 for _, c in counts if c)
    held_by = collections.Counter(t for _, c in counts for t in c)
    wanted = collections.defaultdict(set)
    for item_id, text in items:
        wanted[item_id].update(terms(text))
    out = []
    for item_id, words in wanted.items():
        scores = []
        for doc_id, c in counts:
            size = 50 + 50 * sum(c.values()) * documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held_by[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size))
                        for t in words if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, k + 1, None if none else doc_id, -score)
                for k, (score, none, doc_id) in enumerate(sorted(scores)[:search.TOP])]
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [8192, 5])
def test_search_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_TERMS", block)
    draw = random.Random(3)
    docs = [(k // 2 * 2, " ".join(draw.choices(WORDS, k=draw.choice([1, 5, 30])))) for k in range(400)]
    docs += [(None, "w1 w2"), (7, None), (8, ""), (9, "?!"), (1001, "w3 " * 50_000), (5, "w1"), (5, "w1"), (5, "w1")]
    items = [(1, "w1 w2 W3"), (2, "w1"), (2, "w4"), (3, None), (4, ""), (5, "unheard of"), (None, "w9 É"), (6, "don't"), (6, "don't")]
    found = search.best_documents(spark.createDataFrame([(*d, 1, 1, "x") for d in docs], DOCS),
                                  spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute_force(docs, items)


def test_search_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a b")], "item_id string, text string")
    assert search.best_documents(docs.limit(0), items).collect() == []
    assert search.best_documents(docs, items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in search.best_documents(docs, items).collect()] == [("x", 1, 1)]


def test_balls_hold_their_documents_and_prune():
    draw = np.random.default_rng(0)
    values = draw.integers(0, 1_000_000, (1000, 30)) * (draw.random((1000, 30)) < 0.3)
    values[500:, :15] = values[:500, 15:] = 0  # each half lacks the other's terms
    rows, columns = np.nonzero(values)
    tree = search.Balls(rows, columns, values[rows, columns], 1000, 30)
    for centre, radius, members in zip(tree.centres, tree.radii, tree.members):
        assert np.sqrt(((values[members] - centre.astype(float))**2).sum(axis=1)).max() <= radius
    opened = []
    entries = tree.entries
    tree.entries = lambda members: opened.append(len(members)) or entries(members)
    tree.search(np.arange(15), np.full(15, 1000), np.arange(1000), [])
    assert sum(opened) < 600
