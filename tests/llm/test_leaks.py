"""Leaked items against the exact edit distance between every item and document."""

from __future__ import annotations

import random

import numpy as np

from shelfstats.llm.leaks import edits_allowed, find_leaks, passage_distance


def fewest_edits(item, text):
    """The fewest word edits between an item and any passage of a text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, start=1):
        new = [i]
        for j, other in enumerate(text, start=1):
            new.append(min(row[j - 1] + (word != other), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_passage_distance():
    rng = np.random.default_rng(1)
    for _ in range(300):
        item, text = (rng.integers(0, 4, rng.integers(1, n)).astype(np.uint64) for n in (12, 30))
        edits, begin, end = passage_distance(item, text)
        assert edits == fewest_edits(item.tolist(), text.tolist())
        assert fewest_edits(item.tolist(), text[begin:end].tolist()) == edits


def test_finds_edited_items(spark):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(3000)] + ["the", "of", "and"] * 300
    items = [rng.choices(vocabulary, k=rng.choice([3, 8, 20, 35, 60])) for _ in range(120)]
    docs, planted = [], set()
    for d in range(600):
        words = rng.choices(vocabulary, k=rng.randint(0, 150))
        if d % 2:
            i = rng.randrange(len(items))
            passage = list(items[i])
            for _ in range(rng.randint(0, edits_allowed(len(passage)))):
                at = rng.randrange(len(passage))
                passage[at:at + rng.randint(0, 1)] = rng.choices(vocabulary, k=rng.randint(0, 1))
            at = rng.randint(0, len(words))
            words[at:at] = [w.upper() + "," for w in passage]
            planted.add((d, i))
        docs.append((d, " ".join(words)))
    table = spark.createDataFrame([(d, t, 0) for d, t in docs] + [(700, None, 0), (701, "", 0)],
                                  "doc_id int, text string, item int").repartition(3)
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)] + [(900, None), (901, "")],
                                      "item_id int, text string")
    found = find_leaks(table, benchmark).collect()
    texts = {d: t.lower().replace(",", " ").split() for d, t in docs}
    for r in found:
        assert r.edits == fewest_edits(items[r.item_id], texts[r.doc_id]) <= edits_allowed(len(items[r.item_id]))
    assert len({(r.doc_id, r.item_id) for r in found}) == len(found)
    assert len(planted & {(r.doc_id, r.item_id) for r in found}) >= 0.98 * len(planted)


def test_first_document_lacks_the_first_word(spark):
    item = [f"w{i}" for i in range(12)]
    docs = spark.createDataFrame([(1, " ".join(item[1:] + ["and", "more"]))], "doc_id int, text string")
    items = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    assert [(r.doc_id, r.edits) for r in find_leaks(docs, items).collect()] == [(1, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    assert find_leaks(docs.limit(0), items).count() == 0
    assert find_leaks(docs, items.limit(0)).count() == 0
    assert find_leaks(docs, items).count() == 1
