"""Predicted combinations keep the totals of every brew and flavor."""

from __future__ import annotations

from collections import defaultdict

import pytest

from shelfstats import schemas
from shelfstats.plans.prediction import brew_flavor_prediction, predicted_combinations


def _check_totals(rows):
    real, predicted = defaultdict(float), defaultdict(float)
    for r in rows:
        if r.consumers is not None:
            for key in (("brew", r.brew), ("flavor", r.flavor)):
                real[key] += r.consumers
                predicted[key] += r.predicted
    assert real and dict(predicted) == pytest.approx(dict(real), rel=1e-7)


def test_given_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        _check_totals(brew_flavor_prediction(spark, folder).collect())


def test_unsold_and_unlinked_pairs(spark):
    rows = [("a", "x_1", 10), ("b", "x_2", 20), ("a", "y_1", 30), ("a", "z_9", 7), ("a", "z_9", None),
            ("a", "x_3", 0), ("a", "y_2", 1_000_000_000), ("a", "plain", 5), ("a", None, 5)]
    found = {(r.brew, r.flavor): r for r in
             predicted_combinations(spark.createDataFrame(rows, schemas.CONSUMPTION)).collect()}
    assert len(found) == 9
    _check_totals(found.values())
    assert found["y", "2"].consumers is None and found["y", "2"].predicted == pytest.approx(60)
    assert found["z", "1"].predicted is None and found["x", "9"].predicted is None


def test_no_sales(spark):
    assert predicted_combinations(spark.createDataFrame([], schemas.CONSUMPTION)).collect() == []
