"""Ranges of ranks against plain resampling, and lookups against the whole table."""

from __future__ import annotations

import random

import numpy as np

from shelfstats import schemas
from shelfstats.operators import resampling, zorder
from shelfstats.plans import reports
from shelfstats.sources import tables


def test_ranges_hold_95_percent_of_ranks(spark):
    rng = random.Random(1)
    rows = [(f"{b}_x", int(rng.expovariate(1 / (40 + 2 * i)))) for i, b in enumerate("ABCDEFGH") for _ in range(300)]
    rows += [("Solo", 5), ("Solo", None), ("Empty_y", None), ("Typo_x", 2_000_000_000), (None, 7)]
    sales = spark.createDataFrame([("a", *r) for r in rows], schemas.CONSUMPTION)
    got = {(r.factor, r.name): r for r in resampling.ranking_certainty(sales).collect()}
    again = resampling.ranking_certainty(sales.orderBy("consumer").repartition(7)).collect()
    assert {(r.factor, r.name): r for r in again} == got
    assert {f for f in got if f[0] == "flavor"} == {("flavor", "x")}
    names = sorted(n for f, n in got if f == "brew")
    assert names == [*"ABCDEFGH", "Solo"]

    counted = [(p.split("_")[0], c) for p, c in rows if p and c is not None and c < 10**9]
    owner, count = np.array([names.index(p) for p, _ in counted]), np.array([c for _, c in counted])
    draws = np.random.default_rng(5).integers(0, len(count), (8000, len(count)))
    totals = np.array([np.bincount(owner[d], count[d], len(names)) for d in draws])
    ranks = np.argsort(np.argsort(-totals, axis=1, kind="stable"), axis=1) + 1
    true = np.bincount(owner, count)
    for i, name in enumerate(names):
        r = got["brew", name]
        assert r.consumers == true[i] and r["rank"] == 1 + (true > true[i]).sum()
        assert (ranks[:, i] < r.rank_low).mean() <= 0.04 and (ranks[:, i] > r.rank_high).mean() <= 0.04
        assert (ranks[:, i] <= r.rank_low).mean() >= 0.01 and (ranks[:, i] >= r.rank_high).mean() >= 0.01


def test_lookups_skip_blocks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(zorder, "LEAST_ROWS", 300)
    sales = tables.consumption(spark, small_dir)
    got = {r["lookup"]: r for r in reports.sales_lookup_table(spark, small_dir, "lookups").collect()}
    rows = [tuple(r) for r in sales.collect()]
    assert sorted(map(tuple, spark.table("lookups").collect()), key=str) == sorted(rows, key=str)
    for name, found in (("product", [c for _, p, c in rows if p == "Golden_Honey"]),
                        ("consumer", [c for _, _, c in rows if c is not None and 1000 <= c <= 2000])):
        r = got[name]
        assert (r.n_rows, r.consumers) == (len(found), sum(c for c in found if c is not None) if found else None)
        assert r.n_blocks >= 32 and r.n_read <= r.n_blocks / 2


def test_empty_sales_table(spark, tmp_path):
    spark.createDataFrame([], schemas.CONSUMPTION).write.parquet(str(tmp_path / "consumption.parquet"))
    got = reports.sales_lookup_table(spark, str(tmp_path)).collect()
    assert [tuple(r)[1:3] for r in got] == [(0, None), (0, None)]
