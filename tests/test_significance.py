"""Analysis of variance of product totals against values worked out by hand."""

from __future__ import annotations

import pytest

from shelfstats import schemas
from shelfstats.operators.significance import best_seller_significance, beta_share


def _test(spark, rows):
    found = best_seller_significance(spark.createDataFrame(rows, schemas.CONSUMPTION)).collect()
    return {r.factor: r for r in found}


def test_beta_share_of_simple_shapes():
    # With b = 1 it is a power of x, with a = 1 one minus a power of 1 - x.
    for x in (1e-9, 0.2, 0.5, 0.93):
        assert beta_share(x, 3.5, 1) == pytest.approx(x ** 3.5, rel=1e-12)
        assert beta_share(x, 1, 40.5) == pytest.approx(1 - (1 - x) ** 40.5, rel=1e-6)
    assert beta_share(0.5, 5e5, 5e5) == pytest.approx(0.5, rel=1e-6)


def test_brews_that_differ(spark):
    rows = [("a", "x_1", 1), ("b", "x_1", 1), ("a", "x_2", 3), ("a", "y_1", 5), ("a", "y_2", 7),
            ("a", "y_2", None), ("a", "y_3", 1_000_000_000), ("a", "plain", 4), ("a", None, 4)]
    found = _test(spark, rows)
    brew = found["brew"]
    assert (brew.n_products, brew.n_groups, brew.best, brew.consumers) == (4, 2, "y", 12)
    # Between groups 16 with one degree of freedom, within groups 4 with two.
    assert brew.f_statistic == pytest.approx(8)
    assert brew.p_value == pytest.approx(1 - (8 / 10) ** 0.5)
    assert found["flavor"].best == "2"


def test_nothing_to_compare(spark):
    for rows in ([], [("a", "x_1", 1)], [("a", "x_1", 1), ("a", "x_2", 1), ("a", "y_1", 2)]):
        found = _test(spark, rows)
        assert set(found) == {"brew", "flavor"}
        assert found["brew"].p_value is None and found["brew"].n_products == len(rows)
