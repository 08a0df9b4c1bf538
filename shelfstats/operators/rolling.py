"""Sales figures for any range of days from small summaries of each day.

Medians and distinct counts of a range can't be had from those of its days.  So
each source and day keeps two sketches instead, one of its consumer counts and
one of its products.  Sketches of several days merge into that of all their
rows, so a range never needs the sales again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.operators.timeline import dated

#: A quantile's rank is then within 0.3% of the true one in 99% of cases.
QUANTILE_SKETCH_SIZE = 1500
#: A distinct count is then within 3% of the true one in 99% of cases.
DISTINCT_SKETCH_LOG2 = 13
ROLLING_DAYS = 28
QUANTILES = {"q50": 0.5, "q90": 0.9}


def daily_summaries(sales: DataFrame) -> DataFrame:
    """``source, day, n_rows, n_counted, products, counts`` from delivered sales rows.

    ``products`` and ``counts`` are sketches.  They are built where the rows are
    read and merged after the shuffle, so a day with very many rows is no burden.
    """
    return dated(sales).groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("consumer").alias("n_counted"),
        F.hll_sketch_agg("product", DISTINCT_SKETCH_LOG2).alias("products"),
        F.kll_sketch_agg_bigint(F.col("consumer").cast("bigint"), QUANTILE_SKETCH_SIZE).alias("counts"))


def merged(summaries: DataFrame, *keys: str) -> DataFrame:
    """One summary per ``keys`` that covers all rows of the given ones."""
    return summaries.groupBy(*keys).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_counted").alias("n_counted"),
        F.hll_union_agg("products").alias("products"), F.kll_merge_agg_bigint("counts").alias("counts"))


def figures() -> Sequence[Column]:
    """``n_rows, n_products`` and the quantiles that a summary holds; no rows give 0 and NULL."""
    def quantile(q: float) -> Column:
        return F.when(F.col("n_counted") > 0, F.kll_sketch_get_quantile_bigint("counts", F.lit(q))).cast("int")

    return [F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            F.coalesce(F.hll_sketch_estimate("products"), F.lit(0)).alias("n_products"),
            *(quantile(q).alias(name) for name, q in QUANTILES.items())]


def profile_between(summaries: DataFrame, first: str, last: str) -> DataFrame:
    """``source, n_rows, n_products, q50, q90`` over the days from ``first`` to ``last``, both included."""
    return merged(summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date"))),
                  "source").select("source", *figures())


def rolling_profile(summaries: DataFrame, n_days: int = ROLLING_DAYS) -> DataFrame:
    """``source, day, n_rows, n_products, q50, q90`` over each day and the ``n_days - 1`` before it.

    Every calendar day from a source's first to its last has a row.  Each day's
    summary is handed to the days whose range covers it and merged there.
    """
    spans = summaries.groupBy("source").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = spans.select("source", F.explode(F.sequence("first", "last")).alias("day"))
    covers = F.sequence("day", F.least(F.date_add("day", n_days - 1), F.col("last")))
    handed = (summaries.join(spans.select("source", "last"), "source")
              .withColumn("covered", F.explode(covers)).drop("day", "last").withColumnRenamed("covered", "day"))
    return calendar.join(merged(handed, "source", "day"), ["source", "day"], "left").select("source", "day", *figures())
