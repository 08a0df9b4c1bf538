"""Menus: what a branch could add, which beverages are listed together, and which menus are alike."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.operators.demand import plausible_sales, source_totals

LEAST_SIMILARITY = 0.4
#: Two menus with a similarity of 0.4 agree in one of these bands with a chance of 0.95.
BANDS, BAND_ROWS = 120, 4
#: A menu's products are also held as bits in so many 64-bit numbers.
BIT_WORDS = 8
GROUP_SHARE = 0.25


def menu_suggestions(menu: DataFrame, sales: DataFrame, k: int = 10) -> DataFrame:
    """``branch, rank, product, consumers``: the ``k`` best sellers of a branch's
    suppliers that it does not list yet.

    Branches with the same suppliers share one ranking.  A branch that lists
    ``m`` products finds its ``k`` among the first ``m + k`` of it, so the rows
    looked at grow with the listings and not with branches times products.
    """
    branches = (menu.where(F.col("branch").isNotNull()).groupBy("branch")
                .agg(F.array_sort(F.collect_set("source")).alias("suppliers"),
                     F.count_distinct("product").alias("n_listed")))
    totals = source_totals(plausible_sales(sales).where(F.col("product").isNotNull()))
    best = Window.partitionBy("suppliers").orderBy(F.col("consumers").desc(), F.col("product").asc())
    ranking = (branches.select("suppliers").distinct()
               .select("suppliers", F.explode("suppliers").alias("source"))
               .join(totals, "source")
               .groupBy("suppliers", "product").agg(F.sum("consumers").alias("consumers"))
               .where(F.col("consumers").isNotNull())
               .withColumn("place", F.row_number().over(best).cast("bigint")))
    places = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("n_listed") + k))
    listed = menu.select("branch", "product").distinct()
    own = Window.partitionBy("branch").orderBy("place")
    return (branches.select("branch", "suppliers", places.alias("place"))
            .join(ranking, ["suppliers", "place"])
            .join(listed, ["branch", "product"], "left_anti")
            .withColumn("rank", F.row_number().over(own))
            .where(F.col("rank") <= k)
            .select("branch", "rank", "product", "consumers"))


def products_listed_together(menu: DataFrame) -> DataFrame:
    """``product_a, product_b, n_branches, n_a, n_b, lift`` for every two
    products that some branch lists both.

    ``lift`` compares the branches that list both with the number expected if
    menus were put together by chance.  Pairs are formed within a menu and
    counted before they are shuffled; adaptive execution splits long menus.
    """
    listed = menu.select("branch", "product").dropna().distinct()
    reach = listed.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    n_menus = listed.agg(F.count_distinct("branch").alias("n_menus"))
    pairs = (listed.withColumnRenamed("product", "product_a")
             .join(listed.withColumnRenamed("product", "product_b"), "branch")
             .where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_branches")))
    return (pairs.join(reach.toDF("product_a", "n_a"), "product_a")
            .join(reach.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "n_branches", "n_a", "n_b",
                    (F.col("n_branches") * n_menus.scalar() / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def menu_bands(menus: DataFrame, bands: int = BANDS, rows: int = BAND_ROWS) -> DataFrame:
    """``menu, band``: one hash per band of each menu's MinHash signature, from ``menu, ids``.

    For each of many hash functions, two menus have the same smallest product
    with a chance equal to their similarity; a band combines ``rows`` of these.
    """
    smallest = [F.min(F.xxhash64("id", F.col("number") * rows + row)).alias(f"smallest{row}") for row in range(rows)]
    return (menus.select("menu", F.explode("ids").alias("id"))
            .select("menu", "id", F.explode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("number"))
            .groupBy("menu", "number").agg(*smallest)
            .select("menu", F.xxhash64("number", *(f"smallest{row}" for row in range(rows))).alias("band")))


def menu_bits(ids: Column, words: int = BIT_WORDS) -> list[Column]:
    """A menu's products as bits, a few of which may fall on the same place.

    Two menus differ in at least as many products as in bits.
    """
    def bits(word: int) -> Column:
        return F.aggregate(ids, F.lit(0).cast("bigint"), lambda held, i: F.when(
            F.pmod(i, F.lit(words)) == word,
            held.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned(i, 58).cast("int")))
        ).otherwise(held))

    return [bits(word).alias(f"bits{word}") for word in range(words)]


def similar_branches(menu: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """``branch_a, branch_b, n_common, similarity`` of branches with similar menus.

    Similarity is the number of products that both list, divided by the number
    that either lists.  Only menus that agree in a band are compared; about one
    in twenty pairs at the limit is missed, and fewer above it.  Equal menus are
    compared as one, so none of their pairs is missed.

    Popular products bring many menus together that are not alike.  Each row
    therefore has what a comparison needs, and the join compares bits before it
    counts common products, so only similar menus leave it.
    """
    branches = (menu.select("branch", "product").dropna().groupBy("branch")
                .agg(F.array_sort(F.collect_set("product")).alias("products"))
                .select("branch", "products", F.unhex(F.sha2(F.to_json("products"), 256)).alias("menu")))
    tasks = int(menu.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    menus = (branches.repartition(tasks, "menu").groupBy("menu").agg(F.first("products").alias("products"))
             .select("menu", F.transform("products", lambda product: F.xxhash64(product)).alias("ids")))
    banded = (menu_bands(menus).join(menus.select("menu", "ids", *menu_bits(F.col("ids"))).hint("merge"), "menu")
              .repartition(tasks, "band"))
    one, other = (banded.toDF(*(f"{c}_{side}" for c in banded.columns)) for side in "ab")
    sizes = F.size("ids_a") + F.size("ids_b")
    differing = sum((F.bit_count(F.col(f"bits{w}_a").bitwiseXOR(F.col(f"bits{w}_b"))) for w in range(BIT_WORDS)),
                    F.lit(0))
    both = F.array(F.size(F.array_intersect("ids_a", "ids_b")))
    found = F.transform(both, lambda n: F.struct(n.cast("bigint").alias("n_common"),
                                                 (n / (sizes - n)).alias("similarity")))
    # As a generator, the count runs once and after the join: within the join's condition it slows every comparison.
    compared = (one.join(other.hint("merge"), (F.col("band_a") == F.col("band_b")) & (F.col("menu_a") < F.col("menu_b"))
                         & (differing <= sizes * ((1 - least) / (1 + least)) + 1e-6))
                .select("menu_a", "menu_b", F.inline(F.filter(found, lambda pair: pair["similarity"] >= least)))
                .distinct())
    same = branches.groupBy("menu").agg(F.first(F.size("products")).cast("bigint").alias("n_common")).select(
        F.col("menu").alias("menu_a"), F.col("menu").alias("menu_b"), "n_common", F.lit(1.0).alias("similarity"))
    one, other = F.col("one"), F.col("other")
    return (compared.union(same)
            .join(branches.select(F.col("menu").alias("menu_a"), F.col("branch").alias("one")).hint("merge"), "menu_a")
            .join(branches.select(F.col("menu").alias("menu_b"), F.col("branch").alias("other")).hint("merge"), "menu_b")
            .where((F.col("menu_a") != F.col("menu_b")) | (one < other))
            .select(F.least(one, other).alias("branch_a"), F.greatest(one, other).alias("branch_b"),
                    "n_common", "similarity"))


def product_groups(menu: DataFrame, min_share: float = GROUP_SHARE, least: int = 3) -> DataFrame:
    """``products, n_branches``: groups of products that many branches all list.

    Every group of at least ``least`` products on at least ``min_share`` of the
    menus has a row, also within a larger one.  The groups are the frequent
    itemsets of the menus; Spark grows them from shared prefixes, split by
    product over all tasks.  Runs at once.
    """
    menus = menu.select("branch", "product").dropna().groupBy("branch").agg(F.collect_set("product").alias("products"))
    found = FPGrowth(itemsCol="products", minSupport=min_share).fit(menus).freqItemsets
    return (found.where(F.size("items") >= least)
            .select(F.array_sort("items").alias("products"), F.col("freq").alias("n_branches")))


# Expected-result SQL (DuckDB) over ``listings`` and ``consumption``.
MENU_SUGGESTIONS_SQL = """
WITH s AS (SELECT DISTINCT branch, source FROM listings WHERE branch IS NOT NULL),
     t AS (SELECT source, product, SUM(consumer) AS consumers FROM consumption
           WHERE product IS NOT NULL AND (consumer IS NULL OR consumer < 1000000000)
           GROUP BY source, product),
     c AS (SELECT s.branch, t.product, SUM(t.consumers) AS consumers
           FROM s JOIN t ON s.source = t.source
           WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.branch = s.branch AND l.product = t.product)
           GROUP BY s.branch, t.product HAVING SUM(t.consumers) IS NOT NULL),
     r AS (SELECT branch, row_number() OVER (PARTITION BY branch ORDER BY consumers DESC, product) AS rank,
                  product, consumers FROM c)
SELECT branch, CAST(rank AS INTEGER) AS rank, product, CAST(consumers AS BIGINT) AS consumers
FROM r WHERE rank <= 10
"""

PRODUCTS_LISTED_TOGETHER_SQL = """
WITH m AS (SELECT DISTINCT branch, product FROM listings WHERE branch IS NOT NULL AND product IS NOT NULL),
     n AS (SELECT product, COUNT(*) AS n FROM m GROUP BY product),
     p AS (SELECT a.product AS product_a, b.product AS product_b, COUNT(*) AS n_branches
           FROM m a JOIN m b ON a.branch = b.branch AND a.product < b.product GROUP BY 1, 2)
SELECT product_a, product_b, n_branches, a.n AS n_a, b.n AS n_b,
       CAST(n_branches * (SELECT COUNT(DISTINCT branch) FROM m) AS DOUBLE) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.product = product_a JOIN n b ON b.product = product_b
"""
