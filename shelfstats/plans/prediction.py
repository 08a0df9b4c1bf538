"""Predicting the consumers of brew and flavor combinations, also those never sold.

Each brew and each flavor has one factor, and a combination's prediction is
their product.  Over the combinations that sell, predictions add up to the
real consumers of every brew and of every flavor.  Fitting scales the brews to
their totals and then the flavors to theirs until neither changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.functions.names import brew, flavor
from shelfstats.operators.demand import plausible_sales
from shelfstats.sources import tables
from shelfstats.workspace import fresh_dir

PASSES = 4
TOLERANCE = 1e-10


def _stored(df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _scaled(known: DataFrame, factors: DataFrame, by: str, key: str) -> DataFrame:
    """Factors of ``key`` that meet its totals, given those of ``by``.

    ``part`` is the smallest brew found so far that a chain of known
    combinations leads to.
    """
    return (known.join(factors.select(by, "factor", "part"), by).groupBy(key)
            .agg((F.sum("consumers") / F.sum("factor")).alias("factor"), F.min("part").alias("part")))


def predicted_combinations(sales: DataFrame) -> DataFrame:
    """``brew, flavor, consumers, predicted`` for every pair of a brew and a
    flavor that sell.

    ``consumers`` is NULL for a pair that never sold.  ``predicted`` is NULL if
    no chain of selling combinations, each sharing its brew or flavor with the
    next, links the two.  Factors are tables, so neither they nor the
    combinations have to fit into one task.
    """
    known = _stored(
        plausible_sales(sales).where(F.contains("product", F.lit("_")))
        .groupBy(brew("product").alias("brew"), flavor("product").alias("flavor"))
        .agg(F.sum("consumer").alias("consumers")).where(F.col("consumers") > 0), "combinations")
    brews = known.groupBy("brew").agg(F.lit(1.0).alias("factor"), F.min("brew").alias("part"))
    moving = True
    while moving:
        for _ in range(PASSES):
            before, flavors = brews, _scaled(known, brews, "brew", "flavor")
            brews = _scaled(known, flavors, "flavor", "brew")
        old = before.select("brew", F.col("factor").alias("old_factor"), F.col("part").alias("old_part"))
        moved = ((F.abs(F.col("factor") / F.col("old_factor") - 1) > TOLERANCE)
                 | (F.col("part") != F.col("old_part")))
        brews = _stored(brews.join(old, "brew").select("brew", "factor", "part", moved.alias("moved")),
                        "brew-factors")
        moving = not brews.where("moved").isEmpty()
    flavors = _scaled(known, brews, "brew", "flavor")
    pairs = (brews.select("brew", F.col("factor").alias("brew_factor"), F.col("part").alias("brew_part"))
             .crossJoin(flavors))
    return (pairs.join(known, ["brew", "flavor"], "left")
            .select("brew", "flavor", "consumers",
                    F.when(F.col("part") == F.col("brew_part"), F.col("brew_factor") * F.col("factor"))
                    .alias("predicted")))


def brew_flavor_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected consumers of every brew and flavor combination of the chain."""
    return predicted_combinations(tables.consumption(spark, tables_dir))
