"""Fingerprints and components against a search over all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from shelfstats.llm import simhash
from shelfstats.llm.components import smallest_reachable

SCHEMA = "doc_id long, text string, print long, id int"


def plain_print(text, k=3):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_components_of_documents(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(500)] + ["Ärger", "É", "x y"]
    rows = []
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 900]))
        for _ in range(rng.randint(1, 4)):
            rows.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(vocabulary).upper()
    rows += [None, "", " \n\t", "a", "A", "word " * 5000]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(rows)], SCHEMA)
    prints = [plain_print(t) for t in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i)
              if (prints[i] ^ prints[j]).bit_count() <= 2]
    group = plain_components(range(len(rows)), linked)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(rows))}


@pytest.mark.parametrize("block", [40, 100_000])
def test_tree_and_blocks_lose_no_link(spark, block):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 60, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (60, 20, 2)).astype(np.uint64)
    prints = np.unique(np.concatenate([base, (base[:, None] ^ flips[..., 0] ^ flips[..., 1]).ravel(),
                                       rng.integers(0, 1 << 63, 800, dtype=np.uint64)]))
    near = np.argwhere(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2)
    signed = prints.view(np.int64).tolist()
    want = plain_components(signed, [(signed[a], signed[b]) for a, b in near if a < b])
    table = spark.createDataFrame([(p,) for p in signed], "print long").repartition(3)
    links = simhash.linked_prints(table, 2, leaf=50, block=block)
    got = {r.node: r.component for r in smallest_reachable(links).collect()}
    assert {p: got.get(p, p) for p in signed} == want


def test_long_chain(spark):
    order = list(range(300))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "a long, b long")
    assert {r.component for r in smallest_reachable(links).collect()} == {0}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
