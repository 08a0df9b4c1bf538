"""Per-branch picks over demand rows: most, least and upper-median.

All branches are answered in one distributed plan; a caller filters for
one branch.  Ties go to the smallest product in binary order, so results
do not depend on partitioning.

* Most and least are plain aggregations: the minimum of a struct whose
  fields encode the ranking.  They aggregate partially before the shuffle,
  so a branch holding a large share of the rows is not gathered in one task.
* The upper median is the row at one-based position ``floor(n / 2) + 1``
  in ascending order (NULL consumers first, then product).  Repeated demand
  rows are first collapsed to one weighted row per ``(branch, consumers,
  product)``, which partial aggregation does before the shuffle, so the
  window that walks the running weight holds one row per distinct product
  total of a branch, not one per listing row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _most_key() -> Column:
    # Highest consumers first, NULL consumers last, then smallest product.
    c = F.col("consumers")
    return F.struct(c.isNull().alias("k0"), (-c).alias("k1"), F.col("product").alias("k2"),
                    c.alias("consumers"))


def _least_key() -> Column:
    # NULL consumers first, then lowest consumers, then smallest product.
    c = F.col("consumers")
    return F.struct(c.isNotNull().alias("k0"), c.alias("k1"), F.col("product").alias("k2"),
                    c.alias("consumers"))


def most_consumed(demand: DataFrame, group: str = "branch") -> DataFrame:
    """``branch, product, consumers``: each branch's highest demand row."""
    return (demand.groupBy(group).agg(F.min(_most_key()).alias("p"))
            .select(group, F.col("p.k2").alias("product"), F.col("p.consumers").alias("consumers")))


def least_consumed(demand: DataFrame, group: str = "branch") -> DataFrame:
    """``branch, product, consumers``: each branch's lowest demand row."""
    return (demand.groupBy(group).agg(F.min(_least_key()).alias("p"))
            .select(group, F.col("p.k2").alias("product"), F.col("p.consumers").alias("consumers")))


def _weighted(demand: DataFrame, group: str) -> DataFrame:
    return demand.groupBy(group, "consumers", "product").agg(F.count(F.lit(1)).alias("w"))


def _median_frame(weighted: DataFrame, group: str) -> DataFrame:
    ordered = Window.partitionBy(group).orderBy(
        F.col("consumers").asc_nulls_first(), F.col("product").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(group)
    return (weighted
            .withColumn("_upto", F.sum("w").over(ordered))
            .withColumn("_n", F.sum("w").over(whole))
            .withColumn("_pos", F.floor(F.col("_n") / 2) + 1))


def median_consumed(demand: DataFrame, group: str = "branch") -> DataFrame:
    """``branch, product, consumers``: each branch's upper-median demand row.

    For consumers 1, 2, 3, 4 this is the row with 3: a row, never an
    average, and not what ``median`` or ``percentile_approx`` return.
    """
    framed = _median_frame(_weighted(demand, group), group)
    return (framed.where((F.col("_upto") - F.col("w") < F.col("_pos"))
                         & (F.col("_pos") <= F.col("_upto")))
            .select(group, "product", "consumers"))


def branch_metrics(demand: DataFrame, group: str = "branch") -> DataFrame:
    """Totals and most, least and upper-median rows of every branch at once.

    Weighted rows are computed once; every metric is then a window
    aggregate over the same branch partitioning, so the whole report costs
    one shuffle by ``(branch, consumers, product)`` after partial
    aggregation and one by branch.
    """
    whole = Window.partitionBy(group)
    framed = (_median_frame(_weighted(demand, group), group)
              .withColumn("_sum", F.sum(F.col("consumers") * F.col("w")).over(whole))
              .withColumn("_most", F.min(_most_key()).over(whole))
              .withColumn("_least", F.min(_least_key()).over(whole)))
    picked = framed.where((F.col("_upto") - F.col("w") < F.col("_pos"))
                          & (F.col("_pos") <= F.col("_upto")))
    return picked.select(
        group,
        F.col("_sum").alias("consumers"),
        F.col("_most.k2").alias("most_product"),
        F.col("_most.consumers").alias("most_consumers"),
        F.col("_least.k2").alias("least_product"),
        F.col("_least.consumers").alias("least_consumers"),
        F.col("product").alias("median_product"),
        F.col("consumers").alias("median_consumers"),
    )


def approx_median_consumed(demand: DataFrame, group: str = "branch",
                           accuracy: int = 1000) -> DataFrame:
    """``branch, consumers``: approximate upper-median value per branch.

    Rows with NULL consumers are ignored.  ``percentile_approx`` keeps a
    bounded sketch per branch and merges sketches across tasks; its rank
    error is at most ``n / accuracy`` positions (0.1% by default).
    """
    return (demand.where(F.col("consumers").isNotNull())
            .groupBy(group)
            .agg(F.percentile_approx("consumers", 0.5, accuracy).alias("consumers")))


_DEMAND_CTE = """
WITH t AS (SELECT source, product, SUM(consumer) AS consumers
           FROM consumption GROUP BY source, product),
     d AS (SELECT l.branch, l.product, CAST(t.consumers AS BIGINT) AS consumers
           FROM listings l JOIN t ON l.source = t.source AND l.product = t.product)
"""

# Expected-result SQL (DuckDB) for the per-branch picks.
MOST_CONSUMED_SQL = _DEMAND_CTE + """
SELECT branch, product, consumers FROM (
  SELECT *, row_number() OVER (PARTITION BY branch
         ORDER BY consumers DESC NULLS LAST, product ASC) AS rn FROM d) WHERE rn = 1
"""

LEAST_CONSUMED_SQL = _DEMAND_CTE + """
SELECT branch, product, consumers FROM (
  SELECT *, row_number() OVER (PARTITION BY branch
         ORDER BY consumers ASC NULLS FIRST, product ASC) AS rn FROM d) WHERE rn = 1
"""

MEDIAN_CONSUMED_SQL = _DEMAND_CTE + """
SELECT branch, product, consumers FROM (
  SELECT *, row_number() OVER (PARTITION BY branch
         ORDER BY consumers ASC NULLS FIRST, product ASC) AS rn,
         count(*) OVER (PARTITION BY branch) AS n FROM d) WHERE rn = n // 2 + 1
"""

MEDIAN_CONSUMED_BY_PRODUCT_SQL = """
WITH t AS (SELECT source, product, SUM(consumer) AS consumers
           FROM consumption GROUP BY source, product),
     m AS (SELECT DISTINCT source, product, branch FROM listings),
     d AS (SELECT m.branch, m.product, CAST(SUM(t.consumers) AS BIGINT) AS consumers
           FROM m JOIN t ON m.source = t.source AND m.product = t.product
           GROUP BY m.branch, m.product)
SELECT branch, product, consumers FROM (
  SELECT *, row_number() OVER (PARTITION BY branch
         ORDER BY consumers ASC NULLS FIRST, product ASC) AS rn,
         count(*) OVER (PARTITION BY branch) AS n FROM d) WHERE rn = n // 2 + 1
"""

BRANCH_METRICS_REPORT_SQL = _DEMAND_CTE + """,
r AS (SELECT *,
        row_number() OVER (PARTITION BY branch ORDER BY consumers DESC NULLS LAST, product) AS r_most,
        row_number() OVER (PARTITION BY branch ORDER BY consumers ASC NULLS FIRST, product) AS r_least,
        count(*) OVER (PARTITION BY branch) AS n,
        SUM(consumers) OVER (PARTITION BY branch) AS total
      FROM d)
SELECT a.branch, CAST(a.total AS BIGINT) AS consumers,
       b.product AS most_product, b.consumers AS most_consumers,
       a.product AS least_product, a.consumers AS least_consumers,
       c.product AS median_product, c.consumers AS median_consumers
FROM r a
JOIN r b ON a.branch IS NOT DISTINCT FROM b.branch AND b.r_most = 1
JOIN r c ON a.branch IS NOT DISTINCT FROM c.branch AND c.r_least = c.n // 2 + 1
WHERE a.r_least = 1
"""
