"""The daily forecast: a weekly rhythm, noise without one, and a plain-Python version.

All figures are made up for the test.
"""

from __future__ import annotations

import datetime
import random
from statistics import fmean

import pytest

from shelfstats.operators.forecast import AHEAD, CHANCE, daily_forecast

START = datetime.date(2026, 1, 1)


def forecast(spark, series):
    rows = [(s, START + datetime.timedelta(i), x) for s, xs in series.items() for i, x in enumerate(xs)]
    random.Random(1).shuffle(rows)
    found = daily_forecast(spark.createDataFrame(rows, "source string, day date, consumers long")).collect()
    return {(r.source, (r.day - START).days): (r.consumers, r.predicted) for r in found}


def plain(past, at):
    """The forecast for day ``at`` from the days before ``len(past)``."""
    mean, days = fmean(past), [[], [], [], [], [], [], []]
    for i, x in enumerate(past):
        days[i % 7].append(x)
    noise = sum((x - fmean(d)) ** 2 for d in days for x in d) / (len(past) - 7)
    spread = sum(len(d) * (fmean(d) - mean) ** 2 for d in days)
    share = max(0.0, 1 - CHANCE * 6 * noise / spread) if spread else 0.0
    return max(0.0, mean + share * (fmean(days[at % 7]) - mean))


def test_equals_plain_version(spark):
    rng = random.Random(5)
    series = {"noise": [rng.randrange(900) for _ in range(50)], "short": [5] * 27, "zeros": [0] * 28,
              "weekly": [100 * (i % 7) + rng.randrange(90) for i in range(61)],
              "negative": [-5 - i % 3 for i in range(30)], "exact": [i % 7 for i in range(28)]}
    got = forecast(spark, series)
    want = {(s, at): (xs[at] if at < len(xs) else None, plain(xs[:-AHEAD] if at < len(xs) else xs, at))
            for s, xs in series.items() if len(xs) >= 28 for at in range(len(xs) - AHEAD, len(xs) + AHEAD)}
    assert got.keys() == want.keys()
    for key, (known, predicted) in want.items():
        assert got[key] == (known, pytest.approx(predicted)), key


def test_known_days_are_not_looked_at(spark):
    rng = random.Random(6)
    past = [rng.randrange(100) + 300 * (i % 7 == 2) for i in range(40)]
    a, b = (forecast(spark, {"a": past + [x] * AHEAD}) for x in (0, 10 ** 9))
    assert all(a["a", at][1] == b["a", at][1] for at in range(40, 40 + AHEAD))
    assert a["a", 54][1] != b["a", 54][1]


def test_follows_a_weekly_rhythm(spark):
    rng = random.Random(7)
    xs = [1000 + 500 * (i % 7 > 4) + rng.randrange(100) for i in range(84)]
    got = forecast(spark, {"a": xs})
    error = sum((got["a", at][1] - xs[at]) ** 2 for at in range(70, 84))
    assert error < 0.1 * sum((fmean(xs[:70]) - xs[at]) ** 2 for at in range(70, 84))
