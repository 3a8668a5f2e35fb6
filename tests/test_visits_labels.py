"""Shopping trips, levels of store visits and alike labels: rows made up for these tests."""

import datetime as dt
import itertools
import random

import numpy as np
import pytest

from tallyhouse.functions import plain_text
from tallyhouse.plans import labels

T = dt.datetime


def all_cuts(values):
    """The cheapest levels among all ways to cut a short series."""
    penalty = 15 * np.mean(np.diff(values)**2) / 2
    ways = []
    for n in range(len(values) // 4):
        for cuts in itertools.combinations(range(4, len(values) - 3), n):
            edges = [0, *cuts, len(values)]
            if all(b - a >= 4 for a, b in zip(edges, edges[1:])):
                cost = sum(((values[a:b] - values[a:b].mean())**2).sum() for a, b in zip(edges, edges[1:]))
                ways.append((round(cost + penalty * n, 6), n, edges[:-1]))
    return min(ways)[2]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_alike_labels_equal_all_pairs(spark):
    draw = random.Random(4)
    texts = ["", "a", "ab", "b", "xyz", "Café  Preto", "café preto ", "Cafe Preto", None, "ç", "c", "\U0001F34E pie", "pie"]
    base = ["arroz branco tipo um", "feijão preto", "sabão em pó azul"]
    for _ in range(150):
        text = list(draw.choice(base))
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(text))
            text[at:at + draw.randint(0, 1)] = draw.choice(["", "x", "ã", "  "])
        texts.append("".join(text))
    table = spark.createDataFrame(list(enumerate(texts)), "product_id long, label string")
    plain = dict(tuple(r) for r in table.select("product_id", plain_text("label")).where("label is not null").collect())
    want = {(a, b, texts[a], texts[b], d) for a, b in itertools.combinations(sorted(plain), 2) if (d := edits(plain[a], plain[b])) <= 2}
    found = [tuple(r) for r in labels.alike_labels(table).collect()]
    assert len(found) == len(set(found)) and set(found) == want
