"""Assortment: which branches share which products, breadth and reach.

Names compare exactly: case, outer spaces and Unicode form all count.
Set questions are answered with ``distinct`` and aggregation rather than
one join per branch, so any number of branches costs the same plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def branch_rows(menu: DataFrame, branch: str) -> DataFrame:
    """All listing rows of one branch, repeats kept."""
    return menu.where(F.col("branch") == F.lit(branch))


def exclude_product(menu: DataFrame, product: str) -> DataFrame:
    """Listings without one product, as a display filter.

    Rows with a NULL product are hidden too, because the predicate is
    NULL for them.  The stored table is not changed.
    """
    return menu.where(~(F.col("product") == F.lit(product)))


def branch_overlap(menu: DataFrame, left: str, right: str, distinct: bool = False) -> DataFrame:
    """``branch, product``: products listed by both branches.

    By default every pair of a left and a right listing row with the same
    product gives a row, so repeats multiply; ``branch`` is the right name.
    With ``distinct=True`` each shared product appears once.
    """
    lhs = branch_rows(menu, left).where(F.col("product").isNotNull()).select("product")
    rhs = branch_rows(menu, right).where(F.col("product").isNotNull()).select("branch", "product")
    if distinct:
        return (rhs.select("product").distinct()
                .join(lhs.distinct(), "product", "left_semi")
                .select(F.lit(right).alias("branch"), "product"))
    return lhs.join(rhs, "product", "inner").select("branch", "product")


def available_products(menu: DataFrame, branches: Sequence[str]) -> DataFrame:
    """``product``: distinct products offered by any of the branches.

    A NULL product counts as one value; an unknown branch adds nothing.
    """
    return menu.where(F.col("branch").isin(list(branches))).select("product").distinct()


def common_products(menu: DataFrame, branches: Sequence[str], per_source: bool = True) -> DataFrame:
    """``product``: non-NULL products common to all the named branches.

    With ``per_source=True`` a product must be listed under every
    ``(source, branch)`` group that exists for those branches, which is
    how a chain of joins over per-source listings answers it.  With
    ``False`` each branch needs to list it once, in any source.  If a named
    branch has no listing at all the result is empty.
    """
    names = sorted(set(branches))
    chosen = menu.where(F.col("branch").isin(names))
    present = chosen.where(F.col("product").isNotNull())
    if per_source:
        groups = chosen.select("source", "branch").distinct()
        n_groups = groups.select(F.count(F.lit(1))).scalar()
        n_named = groups.select(F.count_distinct("branch")).scalar()
        counted = (present.select("product", "source", "branch").distinct()
                   .groupBy("product").agg(F.count(F.lit(1)).alias("k")))
        return (counted.where((F.col("k") == n_groups) & (n_named == F.lit(len(names))))
                .select("product"))
    counted = (present.select("product", "branch").distinct()
               .groupBy("product").agg(F.count(F.lit(1)).alias("k")))
    return counted.where(F.col("k") == F.lit(len(names))).select("product")


def distinct_listings(menu: DataFrame) -> DataFrame:
    """``product, branch``: listings without repeats and without the source."""
    return menu.select("product", "branch").distinct()


def branch_breadth(menu: DataFrame) -> DataFrame:
    """``branch, n_products``: distinct products per branch over all sources.

    Pairs are deduplicated first and then counted, so a NULL product
    counts once as a value (``count_distinct`` would skip it).
    """
    return (distinct_listings(menu).groupBy("branch")
            .agg(F.count(F.lit(1)).alias("n_products")))


def product_reach(menu: DataFrame) -> DataFrame:
    """``product, n_branches``: distinct branches per product over all sources."""
    return (distinct_listings(menu).groupBy("product")
            .agg(F.count(F.lit(1)).alias("n_branches")))


def exclusive_products(menu: DataFrame) -> DataFrame:
    """``product, branch``: products that exactly one branch lists."""
    pairs = (menu.where(F.col("product").isNotNull() & F.col("branch").isNotNull())
             .select("product", "branch").distinct())
    return (pairs.groupBy("product")
            .agg(F.count(F.lit(1)).alias("n"), F.min("branch").alias("branch"))
            .where(F.col("n") == 1)
            .select("product", "branch"))


def branch_source_listings(menu: DataFrame) -> DataFrame:
    """``branch, source, n_rows, n_products``: which suppliers feed which branch.

    One row per (branch, source) present, NULL branch as a value; ``n_rows``
    counts listing rows and ``n_products`` distinct products, a NULL product
    counting once.  Distinct pairs are counted after a partial aggregation,
    so a branch with most of the rows is not gathered in one task.
    """
    rows = menu.groupBy("branch", "source").agg(F.count(F.lit(1)).alias("n_rows"))
    products = (menu.select("branch", "source", "product").distinct()
                .groupBy("branch", "source").agg(F.count(F.lit(1)).alias("n_products")))
    key = rows["branch"].eqNullSafe(products["branch"]) & (rows["source"] == products["source"])
    return rows.join(products, key).select(rows["branch"], rows["source"], "n_rows", "n_products")


def approx_branch_breadth(menu: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``branch, n_products``: HyperLogLog estimate of distinct products.

    Each task keeps a fixed-size sketch per branch and sketches merge
    across tasks, so memory does not grow with the number of products.
    NULL products are not counted.
    """
    return menu.groupBy("branch").agg(
        F.approx_count_distinct("product", rsd).cast("bigint").alias("n_products"))


def approx_product_reach(menu: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``product, n_branches``: HyperLogLog estimate of distinct branches."""
    return menu.groupBy("product").agg(
        F.approx_count_distinct("branch", rsd).cast("bigint").alias("n_branches"))


# Expected-result SQL (DuckDB) over a table named ``listings``.
BRANCH_LISTINGS_SQL = "SELECT source, product, branch FROM listings WHERE branch = 'Branch1'"

EXCLUDE_PRODUCT_SQL = """
SELECT source, product, branch FROM listings WHERE NOT (product = 'Velvet_Hazel')
"""

DELETE_ROWS_SQL = """
SELECT source, product, branch FROM listings
WHERE product IS NULL OR product <> 'Velvet_Hazel'
"""

BRANCH_OVERLAP_SQL = """
SELECT r.branch, r.product
FROM (SELECT product FROM listings WHERE branch = 'Branch1') l
JOIN (SELECT branch, product FROM listings WHERE branch = 'Branch8') r ON l.product = r.product
"""

BRANCH_OVERLAP_DISTINCT_SQL = """
SELECT DISTINCT 'Branch8' AS branch, product FROM listings
WHERE branch = 'Branch8' AND product IN (SELECT product FROM listings WHERE branch = 'Branch1')
"""

AVAILABLE_PRODUCTS_SQL = """
SELECT DISTINCT product FROM listings WHERE branch IN ('Branch10', 'Branch8', 'Branch1')
"""

COMMON_PRODUCTS_SQL = """
WITH c AS (SELECT * FROM listings WHERE branch IN ('Branch4', 'Branch7')),
     g AS (SELECT DISTINCT source, branch FROM c)
SELECT product FROM (SELECT DISTINCT product, source, branch FROM c WHERE product IS NOT NULL)
GROUP BY product
HAVING COUNT(*) = (SELECT COUNT(*) FROM g)
   AND (SELECT COUNT(DISTINCT branch) FROM g) = 2
"""

COMMON_PRODUCTS_ANY_SOURCE_SQL = """
SELECT product FROM (SELECT DISTINCT product, branch FROM listings
                     WHERE branch IN ('Branch4', 'Branch7') AND product IS NOT NULL)
GROUP BY product HAVING COUNT(*) = 2
"""

DISTINCT_LISTINGS_SQL = "SELECT DISTINCT product, branch FROM listings"

BRANCH_BREADTH_SQL = """
SELECT branch, CAST(COUNT(*) AS BIGINT) AS n_products
FROM (SELECT DISTINCT product, branch FROM listings) GROUP BY branch
"""

PRODUCT_REACH_SQL = """
SELECT product, CAST(COUNT(*) AS BIGINT) AS n_branches
FROM (SELECT DISTINCT product, branch FROM listings) GROUP BY product
"""

EXCLUSIVE_PRODUCTS_SQL = """
SELECT product, MIN(branch) AS branch
FROM (SELECT DISTINCT product, branch FROM listings
      WHERE product IS NOT NULL AND branch IS NOT NULL)
GROUP BY product HAVING COUNT(*) = 1
"""

BRANCH_SOURCE_LISTINGS_SQL = """
WITH r AS (SELECT branch, source, COUNT(*) AS n_rows FROM listings GROUP BY branch, source),
     p AS (SELECT branch, source, COUNT(*) AS n_products
           FROM (SELECT DISTINCT branch, source, product FROM listings) GROUP BY branch, source)
SELECT r.branch, r.source, CAST(r.n_rows AS BIGINT) AS n_rows, CAST(p.n_products AS BIGINT) AS n_products
FROM r JOIN p ON r.branch IS NOT DISTINCT FROM p.branch AND r.source = p.source
"""
