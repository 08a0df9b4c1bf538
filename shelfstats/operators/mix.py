"""Product mix: chain-wide rankings by product, brew and flavor.

The classic product-mix report merges the per-source sales tables with a
set union, which also collapses separate sales that happen to have the same
product and count.  ``dedupe=True`` (the default in :func:`product_ranking`)
reproduces that, and the ``*_all_sales`` variants give the true totals in
which every sales row counts.

Distinct ``(product, consumer)`` pairs are found with a partial aggregation
before a shuffle on both columns, so a product holding a large share of
the rows is spread over its distinct counts rather than gathered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.names import brew, flavor


def distinct_sales_rows(sales: DataFrame) -> DataFrame:
    """``product, consumer``: sales of all sources with duplicates removed."""
    return sales.select("product", "consumer").distinct()


def product_totals(sales: DataFrame, dedupe: bool = True) -> DataFrame:
    """``product, consumers`` chain-wide, unordered.

    ``dedupe=True`` sums distinct ``(product, consumer)`` pairs, ignoring
    source; ``False`` sums every sales row.
    """
    rows = distinct_sales_rows(sales) if dedupe else sales
    return rows.groupBy("product").agg(F.sum("consumer").cast("bigint").alias("consumers"))


def product_ranking(sales: DataFrame, dedupe: bool = True) -> DataFrame:
    """``product, consumers``, highest first, NULL totals last."""
    return product_totals(sales, dedupe).orderBy(
        F.col("consumers").desc_nulls_last(), F.col("product").asc_nulls_last())


def product_attributes(ranking: DataFrame) -> DataFrame:
    """``consumers, brew, flavor``: each product name replaced by its parts."""
    return ranking.select("consumers",
                          brew("product").alias("brew"),
                          flavor("product").alias("flavor"))


def sale_attributes(sales: DataFrame, dedupe: bool = True) -> DataFrame:
    """``consumers, brew, flavor`` per sale (or per distinct sale).

    Brew and flavor are functions of the product name, so totals by brew
    or flavor can be summed straight from the sales without first summing
    per product: the same answer with one shuffle fewer.  Feed the result
    to :func:`brew_ranking`, :func:`flavor_ranking` or
    :func:`brew_flavor_totals` like :func:`product_attributes`.
    """
    rows = distinct_sales_rows(sales) if dedupe else sales
    return rows.select(F.col("consumer").cast("bigint").alias("consumers"),
                       brew("product").alias("brew"), flavor("product").alias("flavor"))


def _ranked(attributes: DataFrame, key: str) -> DataFrame:
    return (attributes.groupBy(key).agg(F.sum("consumers").alias("consumers"))
            .orderBy(F.col("consumers").desc_nulls_last(), F.col(key).asc_nulls_last()))


def brew_ranking(attributes: DataFrame) -> DataFrame:
    """``brew, consumers``, highest first."""
    return _ranked(attributes, "brew")


def flavor_ranking(attributes: DataFrame) -> DataFrame:
    """``flavor, consumers``, highest first."""
    return _ranked(attributes, "flavor")


def brew_flavor_totals(attributes: DataFrame) -> DataFrame:
    """``brew, flavor, consumers``: the long form of the cross-tab."""
    return attributes.groupBy("brew", "flavor").agg(F.sum("consumers").alias("consumers"))


def flavor_columns(flavors: Sequence[str | None]) -> list[str]:
    """A column name for each flavor, unique also where case is ignored.

    A flavor keeps its name unless an earlier one has it; then a number is
    added.  A NULL flavor is called ``null`` and an empty one ``empty``.
    """
    taken, names = {"brew"}, []
    for flavor in flavors:
        name = wanted = "null" if flavor is None else flavor or "empty"
        n = 1
        while name.lower() in taken:
            n += 1
            name = f"{wanted}_{n}"
        taken.add(name.lower())
        names.append(name)
    return names


def brew_flavor_matrix(attributes: DataFrame, flavors: Sequence[str | None] | None = None) -> DataFrame:
    """One row per brew and one column per flavor; empty cells are NULL.

    Without ``flavors`` a small job first finds the distinct ones, NULL last;
    they become columns, so there are as many as a table can be wide.  See
    :func:`flavor_columns` for the names.
    """
    if flavors is None:
        rows = attributes.select("flavor").distinct().orderBy(F.col("flavor").asc_nulls_last()).collect()
        flavors = [r.flavor for r in rows]
    known = F.array(*(F.lit(f) for f in flavors if f is not None)).cast("array<string>")
    place = F.coalesce(F.array_position(known, F.col("flavor")), F.lit(0)).cast("int")
    places, last = [], 0
    for flavor in flavors:
        last += flavor is not None
        places.append(0 if flavor is None else last)
    matrix = (attributes.select("brew", place.alias("place"), "consumers")
              .groupBy("brew").pivot("place", places).agg(F.sum("consumers")))
    return matrix.toDF("brew", *flavor_columns(flavors))


def sales_subtotals(sales: DataFrame) -> DataFrame:
    """``source, brew, flavor, all_sources, all_brews, all_flavors, n_sales, consumers``.

    Every combination of the three and every subtotal, down to the grand total.
    A column that is summed over is NULL and has its ``all_`` flag set; without
    the flag, NULL is a missing brew or flavor.  The sales are read once and
    summed per source and product before they are counted toward all subtotals.
    """
    totals = sales.groupBy("source", "product").agg(F.count(F.lit(1)).alias("n"), F.sum("consumer").alias("sum"))
    flags = {"all_sources": "source", "all_brews": "brew", "all_flavors": "flavor"}
    return (totals.select("source", brew("product").alias("brew"), flavor("product").alias("flavor"),
                          "n", "sum")
            .cube("source", "brew", "flavor")
            .agg(*((F.grouping(c) == 1).alias(flag) for flag, c in flags.items()),
                 F.sum("n").alias("n_sales"), F.sum("sum").alias("consumers")))


def top_products(sales: DataFrame, k: int = 10) -> DataFrame:
    """``rank, product, consumers``: the ``k`` best sellers by true totals.

    Ties go to the smaller product name.  Spark plans the ordered limit as
    a per-task top-k followed by a merge of ``k`` rows per task.
    """
    totals = (sales.where(F.col("product").isNotNull())
              .groupBy("product").agg(F.sum("consumer").cast("bigint").alias("consumers"))
              .where(F.col("consumers").isNotNull()))
    top = totals.orderBy(F.col("consumers").desc(), F.col("product").asc()).limit(k)
    order = Window.orderBy(F.col("consumers").desc(), F.col("product").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "product", "consumers")


def product_consumer_profile(sales: DataFrame) -> DataFrame:
    """Per product: rows, NULL counts, min, max and sum of consumers."""
    c = F.col("consumer")
    return sales.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(c.isNull()).alias("n_null"),
        F.min(c).alias("min_consumer"),
        F.max(c).alias("max_consumer"),
        F.sum(c).cast("bigint").alias("consumers"),
    )


def approx_consumer_quantiles(sales: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``product, q50, q90, q99`` from one mergeable sketch per product.

    Rank error is at most ``n / accuracy`` (0.1% of a product's rows by
    default, inside a 1% tolerance); sketches are built per task and merged,
    so a product with most of the rows needs no single-task sort.
    """
    rows = sales.where(F.col("product").isNotNull() & F.col("consumer").isNotNull())
    q = F.percentile_approx("consumer", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("product").agg(q.alias("q"))
            .select("product",
                    F.col("q")[0].cast("int").alias("q50"),
                    F.col("q")[1].cast("int").alias("q90"),
                    F.col("q")[2].cast("int").alias("q99")))


# Expected-result SQL (DuckDB) over a table named ``consumption``.  Brew is the
# text before the first '_'; flavor the text between the first and second.
_ATTRS = """
WITH p AS (SELECT product, SUM(consumer) AS consumers
           FROM (SELECT DISTINCT product, consumer FROM consumption) GROUP BY product),
     a AS (SELECT consumers,
                  CASE WHEN product IS NULL THEN NULL ELSE string_split(product, '_')[1] END AS brew,
                  CASE WHEN strpos(product, '_') > 0 THEN string_split(product, '_')[2] END AS flavor
           FROM p)
"""

PRODUCT_RANKING_SQL = """
SELECT product, CAST(SUM(consumer) AS BIGINT) AS consumers
FROM (SELECT DISTINCT product, consumer FROM consumption) GROUP BY product
"""

PRODUCT_RANKING_ALL_SALES_SQL = """
SELECT product, CAST(SUM(consumer) AS BIGINT) AS consumers FROM consumption GROUP BY product
"""

PRODUCT_ATTRIBUTES_SQL = _ATTRS + "SELECT CAST(consumers AS BIGINT) AS consumers, brew, flavor FROM a"

BREW_RANKING_SQL = _ATTRS + """
SELECT brew, CAST(SUM(consumers) AS BIGINT) AS consumers FROM a GROUP BY brew
"""

FLAVOR_RANKING_SQL = _ATTRS + """
SELECT flavor, CAST(SUM(consumers) AS BIGINT) AS consumers FROM a GROUP BY flavor
"""

BREW_FLAVOR_TOTALS_SQL = _ATTRS + """
SELECT brew, flavor, CAST(SUM(consumers) AS BIGINT) AS consumers FROM a GROUP BY brew, flavor
"""

BREW_FLAVOR_TOTALS_ALL_SALES_SQL = """
WITH p AS (SELECT product, SUM(consumer) AS consumers FROM consumption GROUP BY product),
     a AS (SELECT consumers,
                  CASE WHEN product IS NULL THEN NULL ELSE string_split(product, '_')[1] END AS brew,
                  CASE WHEN strpos(product, '_') > 0 THEN string_split(product, '_')[2] END AS flavor
           FROM p)
SELECT brew, flavor, CAST(SUM(consumers) AS BIGINT) AS consumers FROM a GROUP BY brew, flavor
"""

_ATTRS_ALL_SALES = """
WITH p AS (SELECT product, SUM(consumer) AS consumers FROM consumption GROUP BY product),
     a AS (SELECT consumers,
                  CASE WHEN product IS NULL THEN NULL ELSE string_split(product, '_')[1] END AS brew,
                  CASE WHEN strpos(product, '_') > 0 THEN string_split(product, '_')[2] END AS flavor
           FROM p)
"""

BREW_RANKING_ALL_SALES_SQL = _ATTRS_ALL_SALES + """
SELECT brew, CAST(SUM(consumers) AS BIGINT) AS consumers FROM a GROUP BY brew
"""

FLAVOR_RANKING_ALL_SALES_SQL = _ATTRS_ALL_SALES + """
SELECT flavor, CAST(SUM(consumers) AS BIGINT) AS consumers FROM a GROUP BY flavor
"""

TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY consumers DESC, product ASC) AS INTEGER) AS rank,
       product, consumers
FROM (SELECT product, CAST(SUM(consumer) AS BIGINT) AS consumers FROM consumption
      WHERE product IS NOT NULL GROUP BY product HAVING SUM(consumer) IS NOT NULL)
ORDER BY consumers DESC, product ASC LIMIT 10
"""

DISTINCT_SALES_ROWS_SQL = "SELECT DISTINCT product, consumer FROM consumption"

PRODUCT_CONSUMER_PROFILE_SQL = """
SELECT product, CAST(COUNT(*) AS BIGINT) AS n_rows,
       CAST(COUNT(*) - COUNT(consumer) AS BIGINT) AS n_null,
       MIN(consumer) AS min_consumer, MAX(consumer) AS max_consumer,
       CAST(SUM(consumer) AS BIGINT) AS consumers
FROM consumption GROUP BY product
"""

SALES_SUBTOTALS_SQL = """
WITH s AS (SELECT source, split_part(product, '_', 1) AS brew,
                  CASE WHEN contains(product, '_') THEN split_part(product, '_', 2) END AS flavor, consumer
           FROM consumption)
SELECT source, brew, flavor, GROUPING(source) = 1 AS all_sources, GROUPING(brew) = 1 AS all_brews,
       GROUPING(flavor) = 1 AS all_flavors, COUNT(*) AS n_sales, CAST(SUM(consumer) AS BIGINT) AS consumers
FROM s GROUP BY CUBE (source, brew, flavor)
"""
