"""Menus over time: which branch offered what on which day.

Each listing file carries a date in its name, and all rows of one source and
date together are that source's complete menu.  It is in force from its date
until the source's next one.  What matters is that date and not when the file
arrived, so late files fall into place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.lines import file_date
from shelfstats.sources.landing import INGEST_CONSUMPTION_FILES_SQL, INGEST_LISTING_FILES_SQL


def dated(rows: DataFrame) -> DataFrame:
    """Replace ``file`` by ``day``, the date in its name; rows of files without one are left out."""
    return rows.withColumn("day", file_date(F.col("file"))).where(F.col("day").isNotNull()).drop("file", "line_no")


def menus_in_force(menu_days: DataFrame, sales_days: DataFrame) -> DataFrame:
    """``source, day, menu_day``: for each day with sales, the date of the menu in force.

    Both inputs hold one row per ``source, day``.  Instead of comparing every
    day with every menu, both are put in one order per source and each day takes
    the last menu date up to it.  Days before the first menu are left out.
    """
    so_far = (Window.partitionBy("source").orderBy("day", F.col("is_sale"))
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    both = (menu_days.select("source", "day", F.lit(False).alias("is_sale"))
            .union(sales_days.select("source", "day", F.lit(True))))
    return (both.withColumn("menu_day", F.last(F.when(~F.col("is_sale"), F.col("day")), ignorenulls=True).over(so_far))
            .where(F.col("is_sale") & F.col("menu_day").isNotNull())
            .select("source", "day", "menu_day"))


def demand_by_menu_in_force(menu: DataFrame, sales: DataFrame) -> DataFrame:
    """``branch, day, consumers`` from delivered listing and sales rows.

    A sale counts for each listing row of its product on its source's menu in
    force that day.  Sales are summed per day and listings counted per menu
    before they meet, so the join sees no repeated row of either.
    """
    totals = dated(sales).groupBy("source", "day", "product").agg(F.sum("consumer").alias("consumers"))
    listed = dated(menu).groupBy("source", "day", "product", "branch").agg(F.count(F.lit(1)).alias("n_listings"))
    in_force = menus_in_force(dated(menu.select("source", "file", "line_no")).distinct(),
                              dated(sales.select("source", "file", "line_no")).distinct())
    return (totals.join(in_force, ["source", "day"])
            .join(listed.withColumnRenamed("day", "menu_day"), ["source", "menu_day", "product"])
            .groupBy("branch", "day").agg(F.sum(F.col("n_listings") * F.col("consumers")).alias("consumers")))


def listing_runs(menu: DataFrame) -> DataFrame:
    """``branch, product, valid_from, valid_to, source`` for each unbroken run of menus.

    A run's menus follow one another and all list the product for the branch.
    ``valid_to`` is the date of the source's first menu after the run, NULL if
    there is none yet.  Menus are numbered per source; in a run, a menu's number
    and its place among those that list the product rise together.
    """
    listed = dated(menu).select("source", "branch", "product", "day").distinct()
    in_order = Window.partitionBy("source").orderBy("day")
    menus = (dated(menu.select("source", "file", "line_no")).distinct()
             .select("source", "day", F.row_number().over(in_order).alias("number"),
                     F.lead("day").over(in_order).alias("next_day")))
    place = F.row_number().over(Window.partitionBy("source", "branch", "product").orderBy("number"))
    return (listed.join(menus, ["source", "day"])
            .withColumn("run", F.col("number") - place)
            .groupBy("source", "branch", "product", "run")
            .agg(F.min("day").alias("valid_from"), F.max_by("next_day", "number").alias("valid_to"))
            .select("branch", "product", "valid_from", "valid_to", "source"))


# Expected-result SQL (DuckDB) over a table named ``landing_lines``.
_DAY = """CASE WHEN regexp_full_match(split_part(file, '_', 3), '[0-9]{8}')
               THEN CAST(try_strptime(split_part(file, '_', 3), '%Y%m%d') AS DATE) END"""

DEMAND_BY_MENU_IN_FORCE_SQL = f"""
WITH m AS (SELECT *, {_DAY} AS day FROM ({INGEST_LISTING_FILES_SQL})),
     s AS (SELECT *, {_DAY} AS day FROM ({INGEST_CONSUMPTION_FILES_SQL})),
     t AS (SELECT source, day, product, SUM(consumer) AS consumers,
                  (SELECT MAX(day) FROM m WHERE m.source = s.source AND m.day <= s.day) AS menu_day
           FROM s WHERE day IS NOT NULL GROUP BY source, day, product)
SELECT branch, t.day, CAST(SUM(consumers) AS BIGINT) AS consumers
FROM t JOIN m ON m.source = t.source AND m.day = t.menu_day AND m.product = t.product
GROUP BY branch, t.day
"""

MENU_HISTORY_SQL = f"""
WITH l AS (SELECT DISTINCT source, branch, product, {_DAY} AS day FROM ({INGEST_LISTING_FILES_SQL})),
     d AS (SELECT source, day, LEAD(day) OVER (PARTITION BY source ORDER BY day) AS next_day,
                  LAG(day) OVER (PARTITION BY source ORDER BY day) AS last_day
           FROM (SELECT DISTINCT source, day FROM l WHERE day IS NOT NULL)),
     p AS (SELECT l.*, next_day, last_day FROM l JOIN d ON l.source = d.source AND l.day = d.day),
     s AS (SELECT p.*, q.day IS NULL AS starts FROM p LEFT JOIN l q ON q.source = p.source
             AND q.branch = p.branch AND q.product = p.product AND q.day = p.last_day),
     r AS (SELECT *, SUM(CAST(starts AS INTEGER)) OVER
             (PARTITION BY source, branch, product ORDER BY day) AS run FROM s)
SELECT source, branch, product, MIN(day) AS valid_from,
       CAST(arg_max(COALESCE(next_day, DATE '9999-01-01'), day) AS DATE) AS valid_to
FROM r GROUP BY source, branch, product, run
"""
MENU_HISTORY_SQL = (f"SELECT source, branch, product, valid_from, NULLIF(valid_to, DATE '9999-01-01') AS valid_to "
                    f"FROM ({MENU_HISTORY_SQL})")
