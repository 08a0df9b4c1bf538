"""Demand: crediting listings with their product's sales.

Sales records name no branch.  A product's *total* is the sum of its
consumers within one source, and every listing of that product in that
source is credited with the whole total.  Branch sums therefore need not
add up to the chain total; no allocation between branches is invented.

Plans aggregate the (largest) sales table first, so only one row per
``(source, product)`` reaches the join.  The partial aggregation before the
shuffle absorbs hot products.  The join itself is left to Catalyst and
adaptive execution: the totals side is broadcast only when its measured
size is under the broadcast threshold, otherwise it is a sort-merge join
that adaptive execution can split when one product is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS = ["source", "product"]

#: Counts from here on are keying errors, not sales.
KEYING_ERROR = 1_000_000_000


def plausible_sales(sales: DataFrame) -> DataFrame:
    """Sales without keying errors; records with a NULL count stay."""
    return sales.where(F.col("consumer").isNull() | (F.col("consumer") < KEYING_ERROR))


def source_totals(sales: DataFrame) -> DataFrame:
    """``source, product, consumers``: consumers summed per source and product.

    NULL counts are skipped, an all-NULL group sums to NULL, and the sum is
    64-bit.  Identical rows are separate sales and all count.
    """
    return sales.groupBy(*KEYS).agg(F.sum("consumer").cast("bigint").alias("consumers"))


def branch_demand(menu: DataFrame, sales: DataFrame, grain: str = "listing") -> DataFrame:
    """``branch, product, consumers`` for each listing credited with its total.

    ``grain="listing"`` keeps one row per listing row, so repeated listings
    count again and a product listed under two sources gives two rows.
    ``grain="product"`` first removes repeated listings, then adds a
    product's totals over its sources: one row per ``(branch, product)``.
    Listings with a NULL product or an unsold product give no row.
    """
    totals = source_totals(sales)
    if grain == "listing":
        return (menu.select("source", "product", "branch")
                .join(totals, KEYS, "inner")
                .select("branch", "product", "consumers"))
    if grain == "product":
        return (menu.select("source", "product", "branch").distinct()
                .join(totals, KEYS, "inner")
                .groupBy("branch", "product")
                .agg(F.sum("consumers").alias("consumers")))
    raise ValueError(f"unknown grain {grain!r}")


def branch_consumers(demand: DataFrame) -> DataFrame:
    """``branch, consumers``: a branch's demand rows summed."""
    return demand.groupBy("branch").agg(F.sum("consumers").alias("consumers"))


def branch_consumer_range(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """``branch, consumers_min, consumers_max``: the least and most consumers a branch can have had.

    A sale was made at one of the branches that list its product in its source.
    If only one does, the sale is that branch's for certain.  Otherwise any of
    them may have made it, so positive counts raise only the largest total and
    negative ones lower only the smallest.  Keying errors are left out.

    Sales are summed and branches counted per product before the two meet.
    """
    consumer = F.col("consumer")
    totals = plausible_sales(sales).groupBy(*KEYS).agg(
        F.sum(F.when(consumer > 0, consumer)).alias("gained"), F.sum(F.when(consumer < 0, consumer)).alias("lost"))
    listed = menu.select("branch", *KEYS).distinct()
    alone = listed.groupBy(*KEYS).agg((F.count(F.lit(1)) == 1).alias("alone"))
    gained, lost = (F.coalesce(name, F.lit(0)) for name in ("gained", "lost"))
    bounds = totals.join(alone, KEYS).select(
        *KEYS, F.when(F.col("alone"), gained + lost).otherwise(lost).alias("low"),
        F.when(F.col("alone"), gained + lost).otherwise(gained).alias("high"))
    return listed.join(bounds, KEYS, "left").groupBy("branch").agg(
        F.coalesce(F.sum("low"), F.lit(0)).alias("consumers_min"),
        F.coalesce(F.sum("high"), F.lit(0)).alias("consumers_max"))


def branch_demand_share(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """Each branch's demand for a product against the product's chain total.

    Returns ``branch, product, consumers, chain_consumers, share,
    credited_share``.  ``credited_share`` is what all branches together are
    credited with; above 1, sales are credited more than once.
    """
    demand = branch_demand(menu, sales, "product")
    credited = (demand.where(F.col("product").isNotNull())
                .groupBy("product").agg(F.sum("consumers").alias("credited")))
    chain = sales.groupBy("product").agg(F.sum("consumer").alias("chain_consumers"))
    total = F.nullif("chain_consumers", F.lit(0))
    return (demand.join(credited.join(chain, "product"), "product")
            .select("branch", "product", "consumers", "chain_consumers",
                    (F.col("consumers") / total).alias("share"),
                    (F.col("credited") / total).alias("credited_share")))


def delivery_effect(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """How newly delivered rows change each branch's consumers.

    Both tables have a ``file`` column, NULL in rows that were there before
    the deliveries.  Returns ``branch, n_new_listings, consumers_before,
    consumers_after``.  Listings are counted per key first, so one join of
    two small aggregates answers both questions.
    """
    old, consumer = F.col("file").isNull(), F.col("consumer")
    totals = sales.where(F.col("product").isNotNull()).groupBy(*KEYS).agg(
        F.sum(F.when(old, consumer)).alias("total_before"), F.sum(consumer).alias("total_after"))
    listed = menu.groupBy("branch", *KEYS).agg(
        F.count_if(old).alias("n_old"), F.count(F.lit(1)).alias("n_all"))
    return (listed.join(totals, KEYS, "left").groupBy("branch").agg(
        F.sum(F.col("n_all") - F.col("n_old")).alias("n_new_listings"),
        F.sum(F.when(F.col("n_old") > 0, F.col("n_old") * F.col("total_before"))).alias("consumers_before"),
        F.sum(F.col("n_all") * F.col("total_after")).alias("consumers_after")))


def chain_total(sales: DataFrame) -> DataFrame:
    """One row: ``consumers`` over every sales row, ``n_rows``, ``n_null``."""
    return sales.agg(
        F.sum("consumer").cast("bigint").alias("consumers"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("consumer").isNull()).alias("n_null"),
    )


# Expected-result SQL (DuckDB) for the demand analyses, over tables named
# ``listings`` and ``consumption``.
SOURCE_PRODUCT_TOTALS_SQL = """
SELECT source, product, CAST(SUM(consumer) AS BIGINT) AS consumers
FROM consumption GROUP BY source, product
"""

BRANCH_DEMAND_SQL = """
WITH t AS (SELECT source, product, SUM(consumer) AS consumers
           FROM consumption GROUP BY source, product)
SELECT l.branch, l.product, CAST(t.consumers AS BIGINT) AS consumers
FROM listings l JOIN t ON l.source = t.source AND l.product = t.product
"""

BRANCH_DEMAND_BY_PRODUCT_SQL = """
WITH t AS (SELECT source, product, SUM(consumer) AS consumers
           FROM consumption GROUP BY source, product),
     m AS (SELECT DISTINCT source, product, branch FROM listings)
SELECT m.branch, m.product, CAST(SUM(t.consumers) AS BIGINT) AS consumers
FROM m JOIN t ON m.source = t.source AND m.product = t.product
GROUP BY m.branch, m.product
"""

BRANCH_CONSUMERS_SQL = """
WITH t AS (SELECT source, product, SUM(consumer) AS consumers
           FROM consumption GROUP BY source, product)
SELECT l.branch, CAST(SUM(t.consumers) AS BIGINT) AS consumers
FROM listings l JOIN t ON l.source = t.source AND l.product = t.product
GROUP BY l.branch
"""

BRANCH_CONSUMERS_BY_PRODUCT_SQL = """
WITH t AS (SELECT source, product, SUM(consumer) AS consumers
           FROM consumption GROUP BY source, product),
     m AS (SELECT DISTINCT source, product, branch FROM listings)
SELECT m.branch, CAST(SUM(t.consumers) AS BIGINT) AS consumers
FROM m JOIN t ON m.source = t.source AND m.product = t.product
GROUP BY m.branch
"""

BRANCH_DEMAND_SHARE_SQL = """
WITH d AS (""" + BRANCH_DEMAND_BY_PRODUCT_SQL + """),
     c AS (SELECT product, SUM(consumer) AS chain_consumers FROM consumption GROUP BY product)
SELECT d.branch, d.product, d.consumers, CAST(chain_consumers AS BIGINT) AS chain_consumers,
       d.consumers / NULLIF(CAST(chain_consumers AS DOUBLE), 0) AS share,
       CAST(SUM(d.consumers) OVER (PARTITION BY d.product) AS DOUBLE)
         / NULLIF(CAST(chain_consumers AS DOUBLE), 0) AS credited_share
FROM d JOIN c ON d.product = c.product
"""

BRANCH_CONSUMER_RANGE_SQL = f"""
WITH m AS (SELECT DISTINCT source, product, branch FROM listings),
     s AS (SELECT * FROM consumption WHERE consumer < {KEYING_ERROR}),
     p AS (SELECT s.consumer, m.branch,
                  (SELECT COUNT(*) FROM m o WHERE o.source = s.source AND o.product = s.product) = 1 AS alone
           FROM s JOIN m ON m.source = s.source AND m.product = s.product)
SELECT b.branch,
       CAST(COALESCE(SUM(consumer) FILTER (WHERE alone OR consumer < 0), 0) AS BIGINT) AS consumers_min,
       CAST(COALESCE(SUM(consumer) FILTER (WHERE alone OR consumer > 0), 0) AS BIGINT) AS consumers_max
FROM (SELECT DISTINCT branch FROM listings) b LEFT JOIN p ON b.branch IS NOT DISTINCT FROM p.branch
GROUP BY b.branch
"""

CHAIN_TOTAL_SQL = """
SELECT CAST(SUM(consumer) AS BIGINT) AS consumers,
       CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) - COUNT(consumer) AS BIGINT) AS n_null
FROM consumption
"""
