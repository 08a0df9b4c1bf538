"""Whether the best-selling brew and flavor stand out by more than chance."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.names import brew, flavor
from shelfstats.operators.demand import plausible_sales
from shelfstats.operators.mix import product_totals


def beta_share(x: float, a: float, b: float) -> float:
    """The regularised incomplete beta function, by its continued fraction."""
    if x <= 0 or x >= 1:
        return float(x >= 1)
    if x > (a + 1) / (a + b + 2):
        return 1 - beta_share(1 - x, b, a)
    tiny = 1e-300
    c, d = 1.0, 1 / ((1 - (a + b) * x / (a + 1)) or tiny)
    value, m, change = d, 0, 0.0
    while abs(change - 1) > 1e-15 and m < 1_000_000:
        m += 1
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        for term in (even, odd):
            d = 1 / ((1 + term * d) or tiny)
            c = (1 + term / c) or tiny
            change = c * d
            value *= change
    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(scale) * value / a


def f_tail(f: float, between: int, within: int) -> float:
    """The probability that an F distribution exceeds ``f``."""
    return beta_share(within / (within + between * f), within / 2, between / 2)


def best_seller_significance(sales: DataFrame) -> DataFrame:
    """One-way analysis of variance of product totals by brew and by flavor.

    Returns ``factor, n_products, n_groups, best, consumers, f_statistic,
    p_value``, one row each for ``brew`` and ``flavor``.  Products whose name
    has no flavor are left out.  The last two are NULL if there are too few
    groups or products, or if products never differ within their groups.

    Spark does the analysis at once; only its two rows come to the driver,
    where their probabilities are worked out.
    """
    factors = sales.sparkSession.createDataFrame([("brew",), ("flavor",)], "factor string")
    parts = F.explode(F.create_map(F.lit("brew"), brew("product"), F.lit("flavor"), flavor("product")))
    products = (product_totals(plausible_sales(sales))
                .where(F.contains("product", F.lit("_")) & F.col("consumers").isNotNull())
                .select("consumers", parts.alias("factor", "part")))
    groups = products.groupBy("factor", "part").agg(
        F.count(F.lit(1)).alias("n"), F.sum("consumers").alias("consumers"),
        F.avg("consumers").alias("mean"),
        (F.var_pop("consumers") * F.count(F.lit(1))).alias("spread"),
        (F.min("consumers") < F.max("consumers")).alias("differs"))
    means = groups.groupBy("factor").agg((F.sum("consumers") / F.sum("n")).alias("grand_mean"))
    tested = groups.join(means, "factor").groupBy("factor").agg(
        F.sum("n").alias("n_products"), F.count(F.lit(1)).alias("n_groups"),
        F.min(F.struct((-F.col("consumers")).alias("least"), "part")).alias("top"),
        F.sum(F.col("n") * (F.col("mean") - F.col("grand_mean")) ** 2).alias("between"),
        F.sum("spread").alias("within"), F.bool_or("differs").alias("differs"))
    free_between, free_within = F.col("n_groups") - 1, F.col("n_products") - F.col("n_groups")
    statistic = F.when(F.col("differs") & (free_between >= 1) & (free_within >= 1),
                       (F.col("between") / free_between) / (F.col("within") / free_within))
    report = (factors.join(tested, "factor", "left").withColumn("f_statistic", statistic)
              .select("factor", F.coalesce("n_products", F.lit(0)).alias("n_products"),
                      F.coalesce("n_groups", F.lit(0)).alias("n_groups"), F.col("top.part").alias("best"),
                      (-F.col("top.least")).alias("consumers"), "f_statistic"))
    rows = [(*r, None if r.f_statistic is None
             else f_tail(r.f_statistic, r.n_groups - 1, r.n_products - r.n_groups)) for r in report.collect()]
    return sales.sparkSession.createDataFrame(
        rows, "factor string, n_products bigint, n_groups bigint, best string, consumers bigint, "
              "f_statistic double, p_value double")
