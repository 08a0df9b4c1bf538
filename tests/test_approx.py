"""Approximate answers stay within their stated error of the exact ones."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from shelfstats.operators import assortment, demand, mix, picks, words
from shelfstats.sources import tables


def test_approx_distinct_counts(spark, small_dir):
    menu = tables.listings(spark, small_dir)
    exact = {r.branch: r.n for r in menu.groupBy("branch")
             .agg(F.count_distinct("product").alias("n")).collect()}
    approx = {r.branch: r.n_products for r in assortment.approx_branch_breadth(menu).collect()}
    for branch, n in approx.items():
        e = exact.get(branch, 0)
        assert abs(n - e) <= (1 if e < 20 else 0.05 * e)


def test_approx_median_rank_within_one_percent(spark, small_dir):
    d = demand.branch_demand(tables.listings(spark, small_dir), tables.consumption(spark, small_dir))
    values = {}
    for r in d.where("consumers is not null").collect():
        values.setdefault(r.branch, []).append(r.consumers)
    for r in picks.approx_median_consumed(d).collect():
        vs = sorted(values[r.branch])
        target = len(vs) // 2 + 1
        slack = max(1, math.ceil(0.01 * len(vs)))
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.consumers]
        assert any(abs(k - target) <= slack for k in ranks)


def test_approx_quantiles_rank_within_one_percent(spark, small_dir):
    sales = tables.consumption(spark, small_dir)
    values = {}
    for r in sales.where("product is not null and consumer is not null").collect():
        values.setdefault(r.product, []).append(r.consumer)
    for r in mix.approx_consumer_quantiles(sales).collect():
        vs = sorted(values[r.product])
        for q, got in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            target = math.ceil(q * len(vs))
            slack = max(1, math.ceil(0.01 * len(vs)))
            assert any(abs(i + 1 - target) <= slack for i, v in enumerate(vs) if v == got)


def test_approx_top_words(spark, small_dir):
    lines = tables.text_lines(spark, small_dir)
    exact = Counter({r.word: r.n for r in words.word_count(lines).collect()})
    total = sum(exact.values())
    got = [(r.rank, r.word, r.n) for r in words.approx_top_words(lines).orderBy("rank").collect()]
    assert [g[0] for g in got] == list(range(1, len(got) + 1)) and len(got) <= 10
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    must = {w for w, n in exact.items() if n > tenth + 0.001 * total}
    assert must <= {w for _, w, _ in got}
    assert all(abs(n - exact[w]) <= 0.001 * total for _, w, n in got)


def test_approx_product_reach(spark, small_dir):
    menu = tables.listings(spark, small_dir)
    exact = {r.product: r.n for r in menu.groupBy("product")
             .agg(F.count_distinct("branch").alias("n")).collect()}
    approx = {r.product: r.n_branches for r in assortment.approx_product_reach(menu).collect()}
    assert set(approx) == set(exact)
    close = sum(1 for p, n in approx.items() if abs(n - exact[p]) <= max(1, 0.05 * exact[p]))
    assert close >= 0.99 * len(approx)
