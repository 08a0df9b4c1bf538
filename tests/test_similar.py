"""Similar names, similar menus and product groups against plain versions over all pairs."""

from __future__ import annotations

import itertools
import random
import unicodedata
from collections import Counter

import pytest

from shelfstats import schemas
from shelfstats.operators import menus, spelling
from shelfstats.plans import jobs


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def close_names(names):
    counts = Counter(unicodedata.normalize("NFC", n).strip().lower() for n in names if n is not None)
    pairs = ((a, b, edits(a, b)) for a, b in itertools.combinations(sorted(counts, key=str.encode), 2)
             if abs(len(a) - len(b)) < 3)
    return sorted((a, b, d, counts[a], counts[b]) for a, b, d in pairs if d <= 2)


def test_names_up_to_two_edits_apart(spark):
    rng = random.Random(1)
    names = ["", "a", " A", "é", "é", "🙂", "🙂a", None, "Half_Mint", "Tall_Mint"]
    names += ["".join(rng.choices("ab_é🙂", k=rng.randint(0, 7))) for _ in range(150)]
    sales = spark.createDataFrame([("a", n, 1) for n in names[::2]], schemas.CONSUMPTION)
    menu = spark.createDataFrame([("a", n, "Branch1") for n in names[1::2]], schemas.LISTINGS)
    assert sorted(map(tuple, spelling.similar_names(menu, sales).collect())) == close_names(names)


def test_names_of_the_tables(spark, odd_dir):
    names = [r[0] for t in ("listings", "consumption")
             for r in spark.read.parquet(f"{odd_dir}/{t}.parquet").select("product").collect()]
    assert sorted(map(tuple, jobs.similar_product_names(spark, odd_dir).collect())) == close_names(names)


def menus_of(rows):
    held = {}
    for branch, product in rows:
        if branch is not None and product is not None:
            held.setdefault(branch, set()).add(product)
    return held


@pytest.mark.parametrize("made_up", [False, True])
def test_similar_menus(spark, odd_dir, made_up):
    menu = spark.read.parquet(f"{odd_dir}/listings.parquet")
    if made_up:
        rng = random.Random(2)
        bases = [rng.sample(range(300), 20) for _ in range(15)]
        rows = [("a", f"p{p}", f"Branch{b}") for b in range(150)
                for p in {*rng.sample(bases[b % 15], 16), *rng.sample(range(300), rng.randint(0, 6))}]
        rows += [("a", "Tea", f"Small{b}") for b in range(20)]
        menu = spark.createDataFrame(rows, schemas.LISTINGS)
    held = menus_of(menu.select("branch", "product").collect())
    want = {}
    for a, b in itertools.combinations(sorted(held), 2):
        common = len(held[a] & held[b])
        if common / len(held[a] | held[b]) >= 0.4:
            want[a, b] = (common, common / len(held[a] | held[b]))
    rows = menus.similar_branches(menu).collect()
    got = {(r.branch_a, r.branch_b): (r.n_common, r.similarity) for r in rows}
    assert len(got) == len(rows) and got.items() <= want.items()
    assert len(got) >= 0.9 * len(want) and (not made_up or len(want) > 500)
    assert all(pair in got for pair, (_, similarity) in want.items() if similarity == 1)


def test_comparing_menus_broadcasts_nothing(spark, small_dir):
    plan = jobs.similar_branches(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join" in plan and "Broadcast" not in plan


def test_product_groups(spark):
    rng = random.Random(3)
    rows = [(f"Branch{b}", f"p{p}") for b in range(40) for p in range(9) if rng.random() < 0.75]
    rows += [("Branch1", "p1"), (None, "p1"), ("Branch2", None), ("BranchX", "Tea")]
    held = menus_of(rows)
    want = []
    for size in range(3, 10):
        for group in itertools.combinations([f"p{p}" for p in range(9)], size):
            n = sum(set(group) <= menu for menu in held.values())
            if n >= 0.25 * len(held):
                want.append((list(group), n))
    menu = spark.createDataFrame([("a", p, b) for b, p in rows], schemas.LISTINGS)
    assert sorted(map(tuple, menus.product_groups(menu).collect())) == sorted(want) and len(want) > 20
