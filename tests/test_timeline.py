"""Menus over time: hand-built days, and late files against a history built at once.

All files and lines here are made up for the test.
"""

from __future__ import annotations

import datetime
import random

from helpers import bag
from shelfstats import schemas
from shelfstats.operators import timeline
from shelfstats.plans import ingest
from shelfstats.sources import landing
from shelfstats.workspace import fresh_name

T0 = datetime.datetime(2026, 2, 1)


def day(n):
    return datetime.date(2026, 1, n)


def delivered(files):
    """Lines of ``(name, lines)`` files, in order of arrival."""
    return [(name, i + 1, line, T0 + datetime.timedelta(hours=h))
            for h, (name, lines) in enumerate(files) for i, line in enumerate(lines)]


def test_sales_follow_the_menu_in_force(spark):
    rows = delivered([
        ("cons_a_20260101_1.txt", ["Tea,100"]),                                    # before the first menu
        ("menu_a_20260102_1.txt", ["Tea,Branch1", "Tea,Branch1", "Mocha,Branch2"]),
        ("cons_a_20260102_1.txt", ["Tea,5", "Mocha,\\N", "Chai,9"]),
        ("cons_a_20260103_1.txt", ["Tea,7", "Tea,-1", "Mocha,3"]),
        ("menu_a_20260104_1.txt", ["Mocha,Branch1"]),
        ("cons_a_20260105_1.txt", ["Tea,50", "Mocha,2"]),
        ("cons_b_20260105_1.txt", ["Mocha,1000"]),                                  # a source without menus
        ("menu_a_2026013_1.txt", ["Tea,Branch9"]), ("cons_a_20260199_1.txt", ["Tea,1"])])
    lines = spark.createDataFrame(rows, schemas.LANDING_LINES)
    got = timeline.demand_by_menu_in_force(landing.ingest_listing_files(lines)[0],
                                           landing.ingest_sales_files(lines)[0])
    assert bag(got.collect()) == bag([("Branch1", day(2), 10), ("Branch2", day(2), None), ("Branch1", day(3), 12),
                                      ("Branch2", day(3), 3), ("Branch1", day(5), 2)])


def plain_history(files):
    menus = {}
    for name, lines in files:
        _, source, date, _ = name.split("_")
        menus.setdefault(source, {}).setdefault(date, set()).update(tuple(x.split(",")) for x in lines)
    rows = []
    for source, by_date in menus.items():
        dates = sorted(by_date)
        for product, branch in set().union(*by_date.values()):
            since = None
            for date in [*dates, None]:
                listed = date is not None and (product, branch) in by_date[date]
                if listed and since is None:
                    since = date
                elif since is not None and not listed:
                    rows.append((source, branch, product, day(int(since[6:])), date and day(int(date[6:]))))
                    since = None
    return bag(rows)


def test_late_files_correct_the_history(spark):
    rng = random.Random(3)
    files = []
    for source, n in (("a", 6), ("b", 2), ("c", 1)):
        for date in rng.sample(range(1, 28), n):
            for part in range(rng.choice([1, 1, 2])):
                offers = [f"{p},Branch{b}" for p in ("Tea", "Chai", "Mocha") for b in (1, 2)]
                files.append((f"menu_{source}_202601{date:02}_{part}.txt", rng.sample(offers, rng.randint(1, 5))))
    rng.shuffle(files)
    only_a = [f for f in files if f[0].startswith("menu_a")]
    steps = [files[:4], [*files[:4], *only_a], files]
    history = fresh_name("history")
    for held in steps:
        lines = spark.createDataFrame(delivered(held), schemas.LANDING_LINES)
        got = bag(ingest.update_menu_history(spark, lines, history).collect())
        assert got == plain_history(dict(held).items())
    assert bag(ingest.update_menu_history(spark, lines, history).collect()) == got
