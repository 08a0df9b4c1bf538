"""Ranking against a plain scorer, and shared sums against separate ones."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfstats.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain(docs, items, k=10):
    counts = [(d, Counter(terms(text))) for d, text in docs if terms(text)]
    total, held = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c)
    found = []
    for item, text in items:
        scores = []
        for d, c in counts:
            m = 100 - 90 + 90 * sum(c.values()) * len(counts) // total
            scores.append((-sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t]),
                           d is not None, d))
        found += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(x for x in scores if x[0])[:k])]
    return sorted(found, key=str)


def ranked(spark, docs, items, k=10):
    rows = search.rank_documents(spark.createDataFrame([(*d, 1) for d in docs], "doc_id int, text string, score int"),
                                 spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, n int"), k)
    assert rows.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, rows.collect()), key=str)


def made_up(rng, n, most):
    words = [w + e for w in ("The", "of", "café", "x1", "Straße", "日本", "it", "sea") for e in ("", "s", "7", "É")]
    return [rng.choice([" ", "-", "_", "\n"]).join(rng.choices(words, k=rng.randint(0, most))) for _ in range(n)]


@pytest.mark.parametrize(("cells", "at_once"), [(4_000_000, 2_000_000), (500, 300)])
def test_equals_plain_scores(spark, monkeypatch, cells, at_once):
    monkeypatch.setattr(search, "CELLS", cells)
    monkeypatch.setattr(search, "TERMS_AT_ONCE", at_once)
    rng = random.Random(1)
    docs = list(enumerate(made_up(rng, 150, 60) + ["the same text"] * 30))
    rng.shuffle(docs)
    items = [(str(i), text) for i, text in enumerate(made_up(rng, 12, 15))]
    assert ranked(spark, docs, items) == plain(docs, items)


def test_shared_sums():
    rng = np.random.default_rng(1)
    items = [np.flatnonzero(rng.random(200) < rng.choice([0.01, 0.3, 0.6])) for _ in range(60)]
    items = [i for i in items if len(i)] + [np.arange(200)] * 2
    plan = search.share_sums(items, 200)
    values = np.zeros((plan.n_values, 7), np.int64)
    values[:200] = rng.integers(0, 10**12, (200, 7))
    want = [values[i].sum(axis=0) for i in items]
    assert (search.summed(plan, values, 200) == want).all()
    additions = sum(len(left) for left, _ in plan.rounds) + len(plan.left_over) - len(items)
    assert additions < 0.7 * (sum(map(len, items)) - len(items))


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(search, "PIECE", 1000)
    docs = [(1, None), (2, ""), (3, "?!"), (None, "sea salt"), (5, "sea salt"), (5, "sea salt"), (4, "sea salt"),
            (6, "sea " * 5000 + "salt" * 2000 + " salt"), (7, "x" * 5000 + " sea"), (8, "other words"), (9, "more")]
    items = [("a", "Sea sea!"), ("a", "Sea sea!"), (None, "salt"), ("b", None), ("c", ""), ("d", "unknown"),
             ("e", "x" * 1200)]
    assert ranked(spark, docs, items, 4) == plain(docs, items, 4)
    assert ranked(spark, docs, []) == ranked(spark, [], items) == []
