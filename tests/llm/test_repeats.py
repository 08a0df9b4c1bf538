"""Removing repeated passages, against a plain search over all windows."""

from __future__ import annotations

import random

import pytest

from shelfstats.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, part string, id int"


def expected(rows, window):
    """Judge every window by a dictionary of the first place of each word sequence."""
    texts = [(d, (t or "").encode().split()) for d, t in rows]
    owner = {}
    for d, words in texts:
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            owner[key] = min(owner.get(key, d), d)
    out = []
    for d, words in texts:
        gone, seen = set(), set()
        for s in range(len(words) - window + 1):
            key = tuple(words[s:s + window])
            if owner[key] < d or key in seen:
                gone |= set(range(s, s + window))
            seen.add(key)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        out.append((d, kept, len(words), len(gone)))
    return sorted(out)


@pytest.mark.parametrize("window", [3, 20])
def test_equals_plain_search(spark, window):
    rng = random.Random(7)
    words = ["a", "the", "Straße", " x", "no break", "tea", "Tea", "."]
    passages = [" ".join(rng.choices(words, k=rng.randint(5, 60))) for _ in range(6)]
    rows = []
    for d in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5
                 else " ".join(rng.choices(words + [f"w{i}" for i in range(300)], k=25))
                 for _ in range(rng.randint(0, 5))]
        rows.append((d * 7 - 100, rng.choice([" ", "\n", "\t \x0b"]).join(parts)))
    rows += [(1000, None), (1001, ""), (1002, "go " * 90), (1003, "go " * 19), (1004, "x\x1cy " * 30)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(d, t, "p", 1) for d, t in rows], SCHEMA).repartition(5)
    got = sorted(map(tuple, remove_repeats(docs, window=window).collect()))
    assert got == expected(rows, window)


def test_empty_table_and_missing_ids(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    line = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(None, line, "", 0), (5, line, "", 0), (5, line, "", 0)], SCHEMA)
    got = sorted(((r.doc_id, r.n_removed) for r in remove_repeats(docs).collect()), key=str)
    assert got == [(5, 25), (5, 25), (None, 0)]
