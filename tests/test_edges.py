"""Hand-built rows where each option changes the answer: repeated
listings, a product in two sources, a tie, an unsold product, equal sales
within and across sources, one- and three-part names, and NULLs."""

from __future__ import annotations

import pytest

from shelfstats import schemas
from shelfstats.operators import assortment, demand, mix, picks

MENU = [
    ("a", "Hot_Tea", "Branch1"), ("a", "Iced_Tea", "Branch1"),
    ("a", "Hot_Cocoa", "Branch1"), ("a", "Mild_Chai", "Branch1"),
    ("a", "Hot_Tea", "Branch2"), ("a", "Iced_Tea", "Branch2"),
    ("c", "Hot_Cocoa", "Branch2"), ("c", "Hot_Cocoa", "Branch2"), ("c", "Hot_Tea", "Branch2"),
    ("c", "Hot_Tea", "Branch4"), ("c", "Iced_Tea", "Branch4"),
    ("b", "Hot_Tea", "Branch7"), ("c", "Hot_Tea", "Branch7"), ("c", "Iced_Tea", "Branch7"),
    ("b", "Hot_Tea", "Branch8"), ("b", "Hot_Tea", "Branch8"), ("b", "Plain", "Branch8"),
]

SALES = [
    ("a", "Hot_Tea", 10), ("a", "Hot_Tea", 10), ("a", "Iced_Tea", 20), ("a", "Hot_Cocoa", 5),
    ("b", "Hot_Tea", 10), ("b", "Plain", 7), ("b", "Iced_Cocoa_XL", 4), ("b", None, 3),
    ("c", "Hot_Cocoa", 6), ("c", "Hot_Tea", 1), ("c", "Iced_Tea", None),
]


@pytest.fixture(scope="module")
def menu(spark):
    return spark.createDataFrame(MENU, schemas.LISTINGS)


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(SALES, schemas.CONSUMPTION)


def by_branch(df):
    return {r["branch"]: tuple(r)[1:] for r in df.collect()}


def test_branch_consumers_both_grains(menu, sales):
    listing = by_branch(demand.branch_consumers(demand.branch_demand(menu, sales)))
    product = by_branch(demand.branch_consumers(demand.branch_demand(menu, sales, "product")))
    assert (listing["Branch1"], listing["Branch2"]) == ((45,), (53,))
    assert (product["Branch1"], product["Branch2"]) == ((45,), (47,))


def test_most_consumed_breaks_ties_by_name(menu, sales):
    assert by_branch(picks.most_consumed(demand.branch_demand(menu, sales)))["Branch1"] == ("Hot_Tea", 20)
    d = demand.branch_demand(menu, sales, "product")
    assert by_branch(picks.most_consumed(d))["Branch1"] == ("Hot_Tea", 20)


def test_least_consumed_puts_null_first(menu, sales):
    rows = by_branch(picks.least_consumed(demand.branch_demand(menu, sales)))
    assert rows["Branch2"] == ("Hot_Tea", 1)
    assert rows["Branch4"] == ("Iced_Tea", None)
    by_product = by_branch(picks.least_consumed(demand.branch_demand(menu, sales, "product")))
    assert by_product["Branch2"] == ("Hot_Cocoa", 6)
    assert by_product["Branch4"] == ("Iced_Tea", None)


def test_upper_median_odd_and_even(menu, sales):
    rows = by_branch(picks.median_consumed(demand.branch_demand(menu, sales)))
    assert rows["Branch2"] == ("Hot_Cocoa", 6)
    assert rows["Branch4"] == ("Hot_Tea", 1)
    by_product = by_branch(picks.median_consumed(demand.branch_demand(menu, sales, "product")))
    assert by_product["Branch2"] == ("Iced_Tea", 20)


def test_median_is_a_row_not_an_average(spark):
    rows = [("B", f"P{i}", i) for i in (1, 2, 3, 4)]
    d = spark.createDataFrame(rows, "branch string, product string, consumers bigint")
    assert by_branch(picks.median_consumed(d))["B"] == ("P3", 3)


def test_metrics_agree_with_single_picks(menu, sales):
    d = demand.branch_demand(menu, sales)
    report = {r["branch"]: r for r in picks.branch_metrics(d).collect()}
    most, least = by_branch(picks.most_consumed(d)), by_branch(picks.least_consumed(d))
    median, total = by_branch(picks.median_consumed(d)), by_branch(demand.branch_consumers(d))
    assert set(report) == set(total)
    for branch, r in report.items():
        assert (r["consumers"],) == total[branch]
        assert (r["most_product"], r["most_consumers"]) == most[branch]
        assert (r["least_product"], r["least_consumers"]) == least[branch]
        assert (r["median_product"], r["median_consumers"]) == median[branch]


def test_overlap_multiplies_and_distinct_does_not(menu):
    assert assortment.branch_overlap(menu, "Branch1", "Branch8").count() == 2
    assert assortment.branch_overlap(menu, "Branch1", "Branch8", distinct=True).count() == 1


def test_available_products_ignores_unknown_branch(menu):
    df = assortment.available_products(menu, ["Branch10", "Branch8", "Branch1"])
    assert df.count() == 5


def test_common_products_per_source_and_any_source(menu):
    per_source = {r[0] for r in assortment.common_products(menu, ["Branch4", "Branch7"]).collect()}
    any_source = {r[0] for r in assortment.common_products(menu, ["Branch4", "Branch7"],
                                                           per_source=False).collect()}
    assert per_source == {"Hot_Tea"}
    assert any_source == {"Hot_Tea", "Iced_Tea"}
    assert assortment.common_products(menu, ["Branch4", "Branch99"]).count() == 0
    assert assortment.common_products(menu, ["Branch4", "Branch99"], per_source=False).count() == 0


def test_product_ranking_dedupes_like_a_union(sales):
    ranked = {r[0]: r[1] for r in mix.product_ranking(sales).collect()}
    assert ranked == {"Iced_Tea": 20, "Hot_Cocoa": 11, "Hot_Tea": 11, "Plain": 7,
                      "Iced_Cocoa_XL": 4, None: 3}
    assert sum(ranked.values()) == 56
    assert sum(r[1] for r in mix.product_ranking(sales, dedupe=False).collect()) == 76


def test_brew_and_flavor_rankings(sales):
    attrs = mix.product_attributes(mix.product_totals(sales))
    assert {r[0]: r[1] for r in mix.brew_ranking(attrs).collect()} == \
        {"Iced": 24, "Hot": 22, "Plain": 7, None: 3}
    assert {r[0]: r[1] for r in mix.flavor_ranking(attrs).collect()} == \
        {"Tea": 31, "Cocoa": 15, None: 10}


def test_breadth_and_reach(menu):
    assert {r[0]: r[1] for r in assortment.branch_breadth(menu).collect()} == \
        {"Branch1": 4, "Branch2": 3, "Branch4": 2, "Branch7": 2, "Branch8": 2}
    assert {r[0]: r[1] for r in assortment.product_reach(menu).collect()} == \
        {"Hot_Tea": 5, "Iced_Tea": 4, "Hot_Cocoa": 2, "Mild_Chai": 1, "Plain": 1}


def test_name_parts(spark):
    names = ["Big_Frost_Cocoa", "Water", "_Orange", "Tall_", "Nitro__Mint", None, "a.b_c|d"]
    df = spark.createDataFrame([(n, 1) for n in names], "product string, consumers bigint")
    got = {r["brew"] if r["brew"] is not None else None: r["flavor"]
           for r in mix.product_attributes(df).collect()}
    assert got == {"Big": "Frost", "Water": None, "": "Orange", "Tall": "",
                   "Nitro": "", None: None, "a.b": "c|d"}


def test_null_branch_is_its_own_group(spark):
    menu = spark.createDataFrame([("a", "X_Y", None), ("a", "X_Y", "B1"), ("a", None, None)],
                                 schemas.LISTINGS)
    sales = spark.createDataFrame([("a", "X_Y", 5)], schemas.CONSUMPTION)
    assert by_branch(demand.branch_consumers(demand.branch_demand(menu, sales))) == \
        {None: (5,), "B1": (5,)}
    assert by_branch(picks.branch_metrics(demand.branch_demand(menu, sales)))[None][0] == 5
    assert {r[0]: r[1] for r in assortment.branch_breadth(menu).collect()} == {None: 2, "B1": 1}
