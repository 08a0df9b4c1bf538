"""Data-quality reports over listings and sales.

These surface what the demand and product-mix reports silently assume:
listings whose product never sold, sales of products nobody lists, names
that do not have the ``brew_flavor`` form, and names that differ only in
case, outer space or Unicode form.  Big inputs are reduced to distinct keys
(with partial aggregation) before any join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.names import has_outer_space, is_regular_name, normal_name
from shelfstats.operators.demand import branch_consumers, branch_demand


def unsold_listings(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """``source, product, branch``: distinct listings with no sale in their source."""
    sold = sales.where(F.col("product").isNotNull()).select("source", "product").distinct()
    return (menu.where(F.col("product").isNotNull())
            .select("source", "product", "branch").distinct()
            .join(sold, ["source", "product"], "left_anti"))


def unlisted_products(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """``source, product, n_rows, consumers``: sold products no branch of the source lists."""
    listed = menu.where(F.col("product").isNotNull()).select("source", "product").distinct()
    return (sales.where(F.col("product").isNotNull())
            .groupBy("source", "product")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("consumer").cast("bigint").alias("consumers"))
            .join(listed, ["source", "product"], "left_anti"))


def product_name_issues(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """``product, issue, n_listings, n_sales`` for each irregular name.

    A regular name has exactly one ``_`` with text on both sides and no
    white space at either end.  ``issue`` is ``space`` for outer white
    space, else ``parts``.  Only irregular rows are aggregated.
    """
    def counts(df: DataFrame, name: str) -> DataFrame:
        return (df.where(F.col("product").isNotNull() & ~is_regular_name("product"))
                .groupBy("product").agg(F.count(F.lit(1)).alias(name)))

    both = counts(menu, "n_listings").join(counts(sales, "n_sales"), "product", "full_outer")
    return both.select(
        "product",
        F.when(has_outer_space("product"), F.lit("space")).otherwise(F.lit("parts")).alias("issue"),
        F.coalesce("n_listings", F.lit(0)).alias("n_listings"),
        F.coalesce("n_sales", F.lit(0)).alias("n_sales"),
    )


def case_variant_products(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """``product, normal``: names equal once case, outer space and form are ignored.

    ``normal`` is the NFC form, stripped and lower-cased.  Each table is
    reduced to its distinct names (partial aggregation before the shuffle)
    before the normalising helper runs, so it sees each name once.  A name
    group holds only the spellings of one name, so the window that counts
    spellings per ``normal`` stays small.
    """
    names = (menu.select("product").distinct()
             .union(sales.select("product").distinct())
             .where(F.col("product").isNotNull()).distinct()
             .withColumn("normal", normal_name("product")))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("normal"))
    return (names.withColumn("n", spellings).where(F.col("n") > 1)
            .select("product", "normal"))


def source_summary(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """Listing and sales volumes side by side, one row per source."""
    lst = menu.groupBy("source").agg(
        F.count(F.lit(1)).alias("listing_rows"),
        F.count_distinct("branch").alias("branches"),
        F.count_distinct("product").alias("listed_products"))
    sls = sales.groupBy("source").agg(
        F.count(F.lit(1)).alias("sales_rows"),
        F.count_distinct("product").alias("sold_products"),
        F.sum("consumer").cast("bigint").alias("consumers"),
        F.count_if(F.col("consumer").isNull()).alias("null_consumers"))
    both = lst.join(sls, "source", "full_outer")
    zero = F.lit(0).cast("bigint")
    return both.select(
        "source",
        F.coalesce("listing_rows", zero).alias("listing_rows"),
        F.coalesce("branches", zero).alias("branches"),
        F.coalesce("listed_products", zero).alias("listed_products"),
        F.coalesce("sales_rows", zero).alias("sales_rows"),
        F.coalesce("sold_products", zero).alias("sold_products"),
        "consumers",
        F.coalesce("null_consumers", zero).alias("null_consumers"),
    )


def branch_scorecard(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """Per branch: listing rows, distinct products, sources and credited consumers.

    A NULL product counts once among the distinct products.  ``consumers``
    is the branch's demand total (repeated listings count again); NULL when
    no listing of the branch matches a sale.
    """
    counts = menu.groupBy("branch").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("product")
         + F.max(F.col("product").isNull().cast("int"))).alias("n_products"),
        F.count_distinct("source").alias("n_sources"))
    credited = branch_consumers(branch_demand(menu, sales)).withColumnRenamed("branch", "b")
    joined = counts.join(credited, counts["branch"].eqNullSafe(credited["b"]), "left")
    return joined.select("branch", "n_rows", F.col("n_products").cast("bigint").alias("n_products"),
                         "n_sources", "consumers")


# Expected-result SQL (DuckDB) over ``listings`` and ``consumption``.
UNSOLD_LISTINGS_SQL = """
SELECT DISTINCT l.source, l.product, l.branch FROM listings l
WHERE l.product IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM consumption c WHERE c.source = l.source AND c.product = l.product)
"""

UNLISTED_PRODUCTS_SQL = """
SELECT c.source, c.product, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(SUM(c.consumer) AS BIGINT) AS consumers
FROM consumption c
WHERE c.product IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM listings l WHERE l.source = c.source AND l.product = c.product)
GROUP BY c.source, c.product
"""

PRODUCT_NAME_ISSUES_SQL = """
WITH n AS (SELECT product, 1 AS l, 0 AS s FROM listings WHERE product IS NOT NULL
           UNION ALL
           SELECT product, 0, 1 FROM consumption WHERE product IS NOT NULL)
SELECT product,
       CASE WHEN regexp_matches(product, '^\\s|\\s$') THEN 'space' ELSE 'parts' END AS issue,
       CAST(SUM(l) AS BIGINT) AS n_listings, CAST(SUM(s) AS BIGINT) AS n_sales
FROM n
WHERE NOT (regexp_matches(product, '^[^_]+_[^_]+$') AND NOT regexp_matches(product, '^\\s|\\s$'))
GROUP BY product
"""

SOURCE_SUMMARY_SQL = """
WITH l AS (SELECT source, COUNT(*) AS listing_rows, COUNT(DISTINCT branch) AS branches,
                  COUNT(DISTINCT product) AS listed_products FROM listings GROUP BY source),
     c AS (SELECT source, COUNT(*) AS sales_rows, COUNT(DISTINCT product) AS sold_products,
                  SUM(consumer) AS consumers, COUNT(*) - COUNT(consumer) AS null_consumers
           FROM consumption GROUP BY source)
SELECT COALESCE(l.source, c.source) AS source,
       CAST(COALESCE(listing_rows, 0) AS BIGINT) AS listing_rows,
       CAST(COALESCE(branches, 0) AS BIGINT) AS branches,
       CAST(COALESCE(listed_products, 0) AS BIGINT) AS listed_products,
       CAST(COALESCE(sales_rows, 0) AS BIGINT) AS sales_rows,
       CAST(COALESCE(sold_products, 0) AS BIGINT) AS sold_products,
       CAST(consumers AS BIGINT) AS consumers,
       CAST(COALESCE(null_consumers, 0) AS BIGINT) AS null_consumers
FROM l FULL OUTER JOIN c ON l.source = c.source
"""

BRANCH_SCORECARD_SQL = """
WITH t AS (SELECT source, product, SUM(consumer) AS consumers
           FROM consumption GROUP BY source, product),
     k AS (SELECT branch, COUNT(*) AS n_rows,
                  COUNT(DISTINCT product) + MAX(CASE WHEN product IS NULL THEN 1 ELSE 0 END) AS n_products,
                  COUNT(DISTINCT source) AS n_sources
           FROM listings GROUP BY branch),
     d AS (SELECT l.branch, SUM(t.consumers) AS consumers
           FROM listings l JOIN t ON l.source = t.source AND l.product = t.product GROUP BY l.branch)
SELECT k.branch, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_products AS BIGINT) AS n_products,
       CAST(n_sources AS BIGINT) AS n_sources, CAST(d.consumers AS BIGINT) AS consumers
FROM k LEFT JOIN d ON k.branch IS NOT DISTINCT FROM d.branch
"""

CASE_VARIANT_PRODUCTS_SQL = """
WITH n AS (SELECT DISTINCT product FROM (SELECT product FROM listings UNION ALL
                                         SELECT product FROM consumption)
           WHERE product IS NOT NULL),
     m AS (SELECT product, lower(trim(nfc_normalize(product))) AS normal FROM n)
SELECT product, normal FROM m
WHERE normal IN (SELECT normal FROM m GROUP BY normal HAVING COUNT(*) > 1)
"""
