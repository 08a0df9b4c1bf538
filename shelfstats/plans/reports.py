"""Jobs that store what they compute: report tables, CSV exports, the
product-partitioned overlap table, its view, properties and deletes.

Each job takes ``(spark, tables_dir)`` plus optional names and folders.
Unnamed outputs go to fresh names and fresh folders under the session's
shared work folder (:func:`shelfstats.workspace.work_root`), so running a
job twice never collides with an earlier run.  Intermediate results that
several outputs share are written once as a table and read back, which
cuts the lineage instead of recomputing it per output.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.operators import assortment, households, mix, picks, rolling, zorder
from shelfstats.operators.demand import KEYS, branch_demand, source_totals
from shelfstats.plans import catalog, jobs
from shelfstats.sources import landing, members, tables
from shelfstats.sources.files import read_csv, write_csv
from shelfstats.workspace import fresh_dir, fresh_name

#: Buckets of the stored demand tables, and over how many of them one product's listings spread.
DEMAND_BUCKETS = 64
SPREAD = 8
LOOKED_UP_PRODUCT = "Golden_Honey"
LOOKED_UP_COUNTS = (1000, 2000)
PROPERTIES = {"Comment": "this is a comment", "note": "This is a note"}


def _stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a new table under the work folder and read it back."""
    name = fresh_name(label)
    return catalog.write_table(df, name, fresh_dir(df.sparkSession, name))


def branch_metrics_report(spark: SparkSession, tables_dir: str, table: str | None = None,
                          path: str | None = None) -> DataFrame:
    """Store every branch's total and most, least and median beverages as a
    table, computed for all branches in one plan; returns the table."""
    table = table or fresh_name("branch_metrics")
    path = path or fresh_dir(spark, table)
    report = picks.branch_metrics(branch_demand(tables.listings(spark, tables_dir),
                                                tables.consumption(spark, tables_dir)))
    return catalog.write_table(report, table, path)


def store_demand_tables(spark: SparkSession, tables_dir: str, listings: str, totals: str,
                        n_buckets: int = DEMAND_BUCKETS, spread: int = SPREAD) -> None:
    """Store listings and source totals so that demand reports join them without a shuffle.

    Both are bucketed by source, product and ``part``.  A listing's part comes
    from its branch and every total is stored once for each part, so a product
    that very many branches list fills several buckets and not one.
    """
    part = F.pmod(F.hash("branch"), F.lit(spread))
    by = [*KEYS, "part"]
    catalog.write_bucketed(tables.listings(spark, tables_dir).withColumn("part", part), listings, by, n_buckets,
                           fresh_dir(spark, listings))
    every = F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))
    catalog.write_bucketed(source_totals(tables.consumption(spark, tables_dir)).withColumn("part", every), totals, by,
                           n_buckets, fresh_dir(spark, totals))


def demand_from_buckets(spark: SparkSession, listings: str, totals: str) -> DataFrame:
    """``branch, product, consumers`` from the tables of :func:`store_demand_tables`.

    The hint keeps Spark from sending the totals to every task, which it would
    do with a small table; in place, both sides only need sorting.
    """
    return (catalog.stored(spark, listings).hint("merge")
            .join(catalog.stored(spark, totals), [*KEYS, "part"])
            .select("branch", "product", "consumers"))


def stored_branch_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store bucketed listings and totals, and credit each listing with its total from them."""
    listings, totals = fresh_name("bucketed_listings"), fresh_name("bucketed_totals")
    store_demand_tables(spark, tables_dir, listings, totals)
    return demand_from_buckets(spark, listings, totals)


def rolling_sales_profile(spark: SparkSession, tables_dir: str, summaries: str | None = None) -> DataFrame:
    """Store a summary of each source and day, and work out the last 28 days' figures for every day from it."""
    sales, _ = landing.ingest_sales_files(tables.landing_lines(spark, tables_dir))
    name = summaries or fresh_name("daily_summaries")
    return rolling.rolling_profile(catalog.write_table(rolling.daily_summaries(sales), name, fresh_dir(spark, name)))


def sales_lookup_table(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Store all sales in lookup order, and the range of every block; then look up a product and a range of counts."""
    table = table or fresh_name("sales_lookup")
    held = catalog.write_table(zorder.in_lookup_order(tables.consumption(spark, tables_dir)), table,
                               fresh_dir(spark, table))
    blocks = catalog.write_table(zorder.block_ranges(held), f"{table}_blocks", fresh_dir(spark, table))
    return (zorder.lookup(held, blocks, "product", "product", LOOKED_UP_PRODUCT, LOOKED_UP_PRODUCT)
            .union(zorder.lookup(held, blocks, "consumer", "consumer", *LOOKED_UP_COUNTS)))


@dataclass
class ProductMix:
    """Outputs of :func:`product_mix_report`."""

    totals: DataFrame
    brews: DataFrame
    flavors: DataFrame
    matrix: DataFrame
    csv_path: str


def product_mix_report(spark: SparkSession, tables_dir: str, csv_path: str | None = None,
                       dedupe: bool = True) -> ProductMix:
    """Chain-wide product mix, with the brew-by-flavor cross-tab as CSV.

    Per-product totals (one row per product) are stored once; the brew and
    flavor rankings (stored as tables), the long-form totals and the
    cross-tab all read that small table.  The CSV folder must not exist yet.
    """
    csv_path = csv_path or fresh_dir(spark, "brew_flavor_csv")
    products = mix.product_totals(tables.consumption(spark, tables_dir), dedupe)
    stored = _stored(mix.product_attributes(products), "product_mix")
    matrix = mix.brew_flavor_matrix(stored)
    write_csv(matrix, csv_path)
    return ProductMix(totals=mix.brew_flavor_totals(stored),
                      brews=_stored(mix.brew_ranking(stored), "brew_ranking"),
                      flavors=_stored(mix.flavor_ranking(stored), "flavor_ranking"),
                      matrix=matrix, csv_path=csv_path)


def export_menu_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export every source's menus with their consumers as CSV, a folder per source.

    Returns ``source, branch, product, consumers`` read back from the export.
    The folder must not exist yet.  A source is never NULL, so the folder that
    Spark uses for both NULL and empty text is read as the empty source.
    """
    path = path or fresh_dir(spark, "menu_csv")
    menu = (tables.listings(spark, tables_dir).select("source", "branch", "product").distinct()
            .join(source_totals(tables.consumption(spark, tables_dir)), KEYS, "left")
            .select("source", "branch", "product", "consumers"))
    write_csv(menu.hint("rebalance", "source"), path, partition_by=["source"])
    back = read_csv(spark, path, "branch string, product string, consumers bigint, source string")
    return back.select(F.coalesce("source", F.lit("")).alias("source"), "branch", "product", "consumers")


def brew_flavor_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`product_mix_report` and return its brew-by-flavor cross-tab."""
    return product_mix_report(spark, tables_dir).matrix


def product_mix_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`product_mix_report` and return its long-form totals."""
    return product_mix_report(spark, tables_dir).totals


@dataclass
class Assortment:
    """Outputs of :func:`assortment_report`."""

    breadth: DataFrame
    reach: DataFrame
    csv_path: str


def assortment_report(spark: SparkSession, tables_dir: str,
                      csv_path: str | None = None) -> Assortment:
    """Breadth per branch and reach per product, breadth exported as CSV.

    Distinct ``(product, branch)`` pairs are stored once and both counts
    read them.  The CSV folder must not exist yet.
    """
    csv_path = csv_path or fresh_dir(spark, "breadth_csv")
    pairs = _stored(assortment.distinct_listings(tables.listings(spark, tables_dir)), "listing_pairs")
    breadth = assortment.branch_breadth(pairs)
    write_csv(breadth, csv_path)
    return Assortment(breadth=breadth, reach=_stored(assortment.product_reach(pairs), "product_reach"),
                      csv_path=csv_path)


def assortment_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`assortment_report` and return its breadth rows."""
    return assortment_report(spark, tables_dir).breadth


def store_overlap(spark: SparkSession, tables_dir: str, table: str | None = None,
                  path: str | None = None) -> str:
    """Store the two-branch overlap (repeats multiplied) partitioned by
    product; returns the table name."""
    table = table or fresh_name("product_part")
    path = path or fresh_dir(spark, table)
    catalog.write_partitioned(jobs.branch_overlap(spark, tables_dir), table, ["product"], path)
    return table


def overlap_rows(stored: DataFrame) -> DataFrame:
    """``branch, product`` of a stored overlap.

    An empty value reads back as NULL from a partition column.  The overlap
    joins on the product and so has no NULL one: such a row's name is empty.
    """
    return stored.select("branch", F.coalesce("product", F.lit("")).alias("product"))


def overlap_partition_names(spark: SparkSession, table: str) -> DataFrame:
    """``partition`` of a stored overlap, the one of the empty name as ``product=``."""
    empty = F.col("partition") == "product=__HIVE_DEFAULT_PARTITION__"
    return catalog.list_partitions(spark, table).select(
        F.when(empty, "product=").otherwise(F.col("partition")).alias("partition"))


@dataclass
class OverlapPublication:
    """Outputs of :func:`overlap_publish`."""

    table: str
    rows: DataFrame
    partitions: DataFrame
    view: str
    common: DataFrame


def overlap_publish(spark: SparkSession, tables_dir: str, table: str | None = None,
                    view: str | None = None) -> OverlapPublication:
    """Store the overlap partitioned by product, list its partitions and
    publish the common products of the named branches as a session view."""
    table = store_overlap(spark, tables_dir, table)
    view = view or fresh_name("common_view")
    common = catalog.publish_view(jobs.common_products(spark, tables_dir), view)
    return OverlapPublication(table=table,
                              rows=overlap_rows(catalog.stored(spark, table)),
                              partitions=overlap_partition_names(spark, table),
                              view=view, common=common)


def overlap_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`overlap_publish` and return the stored overlap rows."""
    return overlap_publish(spark, tables_dir).rows


def overlap_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the overlap table and list its partitions."""
    return overlap_partition_names(spark, store_overlap(spark, tables_dir))


def publish_common_view(spark: SparkSession, tables_dir: str, view: str | None = None) -> DataFrame:
    """Register the common products under ``view`` and read them back via SQL."""
    return catalog.publish_view(jobs.common_products(spark, tables_dir),
                                view or fresh_name("common_view"))


@dataclass
class Maintenance:
    """Outputs of :func:`table_maintenance`."""

    table: str
    properties: DataFrame
    rows: DataFrame


def table_maintenance(spark: SparkSession, tables_dir: str, product: str = jobs.REMOVED_PRODUCT,
                      table: str | None = None) -> Maintenance:
    """Annotate a stored copy of the overlap table with properties, then
    delete one product's rows from it.  Properties and partitioning
    survive, and a partition left empty disappears."""
    table = store_overlap(spark, tables_dir, table)
    catalog.set_table_properties(spark, table, PROPERTIES)
    rows = catalog.delete_rows(spark, table, "product", product,
                               staging_path=fresh_dir(spark, "staging"))
    return Maintenance(table=table, properties=catalog.table_properties(spark, table),
                       rows=overlap_rows(rows))


def maintained_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run :func:`table_maintenance` and return the table after the delete."""
    return table_maintenance(spark, tables_dir).rows


def delete_listing_rows(spark: SparkSession, tables_dir: str, product: str = jobs.REMOVED_PRODUCT,
                        table: str | None = None) -> DataFrame:
    """Store a copy of listings, delete one product's rows from it with SQL
    delete semantics (NULL products stay), and return the stored copy."""
    table = table or fresh_name("listings_copy")
    catalog.write_table(tables.listings(spark, tables_dir), table, fresh_dir(spark, table))
    catalog.set_table_properties(spark, table, PROPERTIES)
    return catalog.delete_rows(spark, table, "product", product,
                               staging_path=fresh_dir(spark, "staging"))


def linked_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The household of every member record: all records linked by shared phone numbers."""
    parsed = members.parsed_members(tables.member_docs(spark, tables_dir))
    return households.linked_members(parsed.where("is_object"), members.member_phone_numbers(parsed))


def partition_sales_by_source(spark: SparkSession, tables_dir: str,
                              table: str | None = None) -> DataFrame:
    """Store every sales row in a table partitioned by source; a filter on
    source then reads only that partition.  Returns the table."""
    table = table or fresh_name("sales_by_source")
    return catalog.write_partitioned(tables.consumption(spark, tables_dir), table, ["source"],
                                     fresh_dir(spark, table))


# Expected-result SQL (DuckDB) for the stored outputs, over ``listings`` and
# ``consumption``.
PARTITION_CONSUMPTION_BY_SOURCE_SQL = "SELECT source, product, consumer FROM consumption"

EXPORT_MENU_CSV_SQL = """
WITH t AS (SELECT source, product, SUM(consumer) AS consumers FROM consumption GROUP BY source, product)
SELECT l.source, l.branch, l.product, CAST(t.consumers AS BIGINT) AS consumers
FROM (SELECT DISTINCT source, branch, product FROM listings) l
LEFT JOIN t ON l.source = t.source AND l.product = t.product
"""

TABLE_MAINTENANCE_SQL = """
SELECT r.branch, r.product
FROM (SELECT product FROM listings WHERE branch = 'Branch1') l
JOIN (SELECT branch, product FROM listings WHERE branch = 'Branch8') r ON l.product = r.product
WHERE r.product <> 'Velvet_Hazel'
"""

# Partition names percent-escape the characters Spark escapes in paths.
LIST_PARTITIONS_SQL = """
SELECT DISTINCT 'product=' || COALESCE(
  replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
  replace(replace(replace(replace(r.product, '%', '%25'), '"', '%22'), '#', '%23'),
  chr(39), '%27'), '*', '%2A'), '/', '%2F'), ':', '%3A'), '=', '%3D'), '?', '%3F'),
  chr(92), '%5C'), chr(127), '%7F'), '{', '%7B'), '[', '%5B'), ']', '%5D'), '^', '%5E'),
  '__HIVE_DEFAULT_PARTITION__') AS partition
FROM (SELECT product FROM listings WHERE branch = 'Branch1') l
JOIN (SELECT branch, product FROM listings WHERE branch = 'Branch8') r ON l.product = r.product
"""
