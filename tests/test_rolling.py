"""Rolling figures from daily summaries against the rows themselves."""

from __future__ import annotations

import datetime
import math
import random

from shelfstats import schemas
from shelfstats.operators import rolling
from shelfstats.plans import reports
from shelfstats.sources import landing, tables


def check_figures(rows, n_rows, n_products, q50, q90):
    """``rows`` are ``(product, consumer)``; counts may be 5% off, ranks 1% of the rows."""
    counts = sorted(c for _, c in rows if c is not None)
    true = len({p for p, _ in rows})
    assert n_rows == len(rows) and abs(n_products - true) <= max(1, 0.05 * true)
    for q, value in ((0.5, q50), (0.9, q90)):
        if not counts:
            assert value is None
            continue
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        target, off = math.ceil(q * len(counts)), max(1, 0.01 * len(counts))
        assert ranks and ranks[0] <= target + off and ranks[-1] >= target - off


def test_each_day_covers_the_last_28(spark, small_dir):
    rows, _ = landing.ingest_sales_files(tables.landing_lines(spark, small_dir))
    held = {}
    for r in rows.collect():
        day = datetime.datetime.strptime(r.file.split("_")[2], "%Y%m%d").date()
        held.setdefault(r.source, {}).setdefault(day, []).append((r.product, r.consumer))
    got = reports.rolling_sales_profile(spark, small_dir).collect()
    assert len(got) == sum((max(days) - min(days)).days + 1 for days in held.values())
    for r in got:
        check_figures([x for day, kept in held[r.source].items() if 0 <= (r.day - day).days < 28 for x in kept],
                      r.n_rows, r.n_products, r.q50, r.q90)


def test_gaps_nulls_and_large_days(spark):
    rng = random.Random(1)
    days = {"20260101": [("Tea", None)], "20260210": [(f"p{rng.randint(1, 6000)}", int(rng.expovariate(0.01)))
                                                     for _ in range(30_000)], "20260212": [("Chai", 5)]}
    rows = [("a", p, c, f"cons_a_{day}_1.txt", i) for day, held in days.items() for i, (p, c) in enumerate(held)]
    summaries = rolling.daily_summaries(spark.createDataFrame(rows, schemas.SALES_ROWS).repartition(5)).persist()
    got = {r.day.strftime("%Y%m%d"): r[2:] for r in rolling.rolling_profile(summaries).collect()}
    assert len(got) == 43 and got["20260128"] == (1, 1, None, None) and got["20260205"] == (0, 0, None, None)
    check_figures(days["20260210"] + days["20260212"], *got["20260212"])
    between = rolling.profile_between(summaries, "2026-01-01", "2026-02-10").collect()
    assert len(between) == 1
    check_figures(days["20260101"] + days["20260210"], *between[0][1:])
