"""Random small listings and sales, checked against plain-Python answers and
against each other: results must not depend on row order or partitioning."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfstats import schemas
from shelfstats.operators import assortment, demand, mix, picks

SOURCES = st.sampled_from(["a", "b", "c"])
PRODUCTS = st.sampled_from(["Hot_Tea", "hot_tea", "Iced_Tea", "Plain", "Big_Frost_Cocoa",
                            "_Orange", "Hot_Tea ", None])
BRANCHES = st.sampled_from(["B1", "B2", "B3", "b1", None])
COUNTS = st.one_of(st.none(), st.integers(min_value=-5, max_value=2_000_000_000))

MENU = st.lists(st.tuples(SOURCES, PRODUCTS, BRANCHES), min_size=0, max_size=25)
SALES = st.lists(st.tuples(SOURCES, PRODUCTS, COUNTS), min_size=0, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_totals(sales):
    sums, seen = defaultdict(lambda: None), set()
    for s, p, c in sales:
        seen.add((s, p))
        if c is not None:
            sums[(s, p)] = (sums[(s, p)] or 0) + c
    return {k: sums[k] for k in seen}


def brute_demand(menu, sales):
    totals = brute_totals(sales)
    return [(b, p, totals[(s, p)]) for s, p, b in menu if p is not None and (s, p) in totals]


def key(v):
    return (v is None, str(v))


@SETTINGS
@given(menu=MENU, sales=SALES, parts=st.integers(min_value=1, max_value=5))
def test_demand_and_picks_match_brute_force(spark, menu, sales, parts):
    m = spark.createDataFrame(menu, schemas.LISTINGS).repartition(parts)
    s = spark.createDataFrame(sales, schemas.CONSUMPTION).repartition(parts)
    rows = brute_demand(menu, sales)
    got = sorted(((r.branch, r.product, r.consumers) for r in demand.branch_demand(m, s).collect()),
                 key=lambda r: tuple(map(key, r)))
    assert got == sorted(rows, key=lambda r: tuple(map(key, r)))
    groups = defaultdict(list)
    for b, p, c in rows:
        groups[b].append((p, c))
    d = demand.branch_demand(m, s)
    metrics = {r.branch: r for r in picks.branch_metrics(d).collect()}
    assert set(metrics) == set(groups)
    for b, items in groups.items():
        asc = sorted(items, key=lambda pc: (pc[1] is not None, pc[1] if pc[1] is not None else 0, pc[0]))
        desc = sorted(items, key=lambda pc: (pc[1] is None, -(pc[1] or 0), pc[0]))
        median = asc[len(asc) // 2]
        r = metrics[b]
        vals = [c for _, c in items if c is not None]
        assert r.consumers == (sum(vals) if vals else None)
        assert (r.most_product, r.most_consumers) == desc[0]
        assert (r.least_product, r.least_consumers) == asc[0]
        assert (r.median_product, r.median_consumers) == median


@SETTINGS
@given(menu=MENU, sales=SALES)
def test_mix_and_assortment_invariants(spark, menu, sales):
    m = spark.createDataFrame(menu, schemas.LISTINGS)
    s = spark.createDataFrame(sales, schemas.CONSUMPTION)
    ranked = {r.product: r.consumers for r in mix.product_totals(s).collect()}
    pairs = set((p, c) for _, p, c in sales)
    want = defaultdict(lambda: None)
    for p, c in pairs:
        if c is not None:
            want[p] = (want[p] or 0) + c
    assert ranked == {p: want[p] for p, _ in pairs}
    attrs = mix.product_attributes(mix.product_totals(s))
    grand = sum(v for v in ranked.values() if v is not None)
    for table in (mix.brew_ranking(attrs), mix.flavor_ranking(attrs), mix.brew_flavor_totals(attrs)):
        assert sum(r.consumers or 0 for r in table.collect()) == grand
    direct = mix.sale_attributes(s)
    for build in (mix.brew_ranking, mix.flavor_ranking, mix.brew_flavor_totals):
        assert sorted(map(tuple, build(direct).collect()), key=lambda r: tuple(map(key, r))) == \
            sorted(map(tuple, build(attrs).collect()), key=lambda r: tuple(map(key, r)))
    breadth = sum(r.n_products for r in assortment.branch_breadth(m).collect())
    reach = sum(r.n_branches for r in assortment.product_reach(m).collect())
    assert breadth == reach == len({(p, b) for _, p, b in menu})
    per_source = {r.product for r in assortment.common_products(m, ["B1", "B2"]).collect()}
    any_source = {r.product for r in assortment.common_products(m, ["B1", "B2"], per_source=False).collect()}
    available = {r.product for r in assortment.available_products(m, ["B1", "B2"]).collect()}
    assert per_source <= any_source <= available
    by_branch = defaultdict(set)
    for _, p, b in menu:
        if p is not None:
            by_branch[b].add(p)
    assert any_source == (by_branch["B1"] & by_branch["B2"])


@SETTINGS
@given(menu=MENU)
def test_overlap_counts_pairs(spark, menu):
    m = spark.createDataFrame(menu, schemas.LISTINGS)
    left = Counter(p for _, p, b in menu if b == "B1" and p is not None)
    right = Counter(p for _, p, b in menu if b == "B2" and p is not None)
    assert assortment.branch_overlap(m, "B1", "B2").count() == sum(left[p] * right[p] for p in left)
    assert {r.product for r in assortment.branch_overlap(m, "B1", "B2", distinct=True).collect()} == \
        set(left) & set(right)
