"""Read-only jobs: each reads the input tables of a folder and answers one
question as a lazy DataFrame.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``listings.parquet``, ``consumption.parquet``, ``landing_lines.parquet``,
``member_docs.parquet`` and ``text_lines.parquet``.  Jobs that store tables,
export files or run streams live in :mod:`shelfstats.plans.reports`,
:mod:`shelfstats.plans.ingest` and :mod:`shelfstats.streaming`.

Parameters the questions are asked with (branches, products, ``k``) are
module constants so a caller can see and change them in one place; the
operators themselves take them as arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstats.operators import (assortment, audit, deliveries, demand, forecast, menus, mix, picks,
                                  resampling, significance, spelling, timeline, words)
from shelfstats.sources import landing, members, tables

OVERLAP_LEFT = "Branch1"
OVERLAP_RIGHT = "Branch8"
AVAILABLE_BRANCHES = ("Branch10", "Branch8", "Branch1")
COMMON_BRANCHES = ("Branch4", "Branch7")
LISTED_BRANCH = "Branch1"
REMOVED_PRODUCT = "Velvet_Hazel"
TOP_K = 10


def _menu(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.listings(spark, tables_dir)


def _sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.consumption(spark, tables_dir)


# Demand and per-branch picks.

def branch_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing row credited with its product's total in its source."""
    return demand.branch_demand(_menu(spark, tables_dir), _sales(spark, tables_dir))


def branch_demand_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand per branch and product over distinct listings, summed over sources."""
    return demand.branch_demand(_menu(spark, tables_dir), _sales(spark, tables_dir), "product")


def branch_consumers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers credited to each branch, repeated listings counting again."""
    return demand.branch_consumers(branch_demand(spark, tables_dir))


def branch_consumers_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers credited to each branch, each distinct listing counted once."""
    return demand.branch_consumers(branch_demand_by_product(spark, tables_dir))


def most_consumed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's most consumed beverage."""
    return picks.most_consumed(branch_demand(spark, tables_dir))


def least_consumed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's least consumed beverage."""
    return picks.least_consumed(branch_demand(spark, tables_dir))


def median_consumed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's upper-median demand row (its "average" beverage)."""
    return picks.median_consumed(branch_demand(spark, tables_dir))


def median_consumed_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's upper-median row at product grain."""
    return picks.median_consumed(branch_demand_by_product(spark, tables_dir))


def branch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals and most, least and median rows of every branch in one plan."""
    return picks.branch_metrics(branch_demand(spark, tables_dir))


def approx_median_consumed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate upper-median demand value per branch."""
    return picks.approx_median_consumed(branch_demand(spark, tables_dir))


def source_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers per source and product."""
    return demand.source_totals(_sales(spark, tables_dir))


def branch_consumer_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least and most consumers each branch can have had."""
    return demand.branch_consumer_range(_menu(spark, tables_dir), _sales(spark, tables_dir))


def branch_demand_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each branch's demand as a share of the product's chain total."""
    return demand.branch_demand_share(_menu(spark, tables_dir), _sales(spark, tables_dir))


def daily_consumers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered consumers per source and day, with a seven-day total."""
    return deliveries.daily_consumers(tables.landing_lines(spark, tables_dir))


def demand_by_menu_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers per branch and day, by the menu that was in force."""
    lines = tables.landing_lines(spark, tables_dir)
    return timeline.demand_by_menu_in_force(landing.ingest_listing_files(lines)[0],
                                            landing.ingest_sales_files(lines)[0])


def similar_branches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Branches with similar menus, found without comparing all."""
    return menus.similar_branches(_menu(spark, tables_dir))


def product_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of three or more products that a quarter of all branches list; runs at once."""
    return menus.product_groups(_menu(spark, tables_dir))


def similar_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that one or two edits turn into each other."""
    return spelling.similar_names(_menu(spark, tables_dir), _sales(spark, tables_dir))


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers by source, brew and flavor, with every subtotal."""
    return mix.sales_subtotals(_sales(spark, tables_dir))


def ranking_certainty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The range of ranks that each brew and flavor could as well have had by chance."""
    return resampling.ranking_certainty(_sales(spark, tables_dir))


def best_seller_significance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether brews and flavors sell differently by more than chance; runs at once."""
    return significance.best_seller_significance(_sales(spark, tables_dir))


def chain_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers over every sales row of the chain."""
    return demand.chain_total(_sales(spark, tables_dir))


# Assortment.

def menu_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best sellers of each branch's suppliers that it does not list yet."""
    return menus.menu_suggestions(_menu(spark, tables_dir), _sales(spark, tables_dir), TOP_K)


def products_listed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Beverages that share menus, against what chance would give."""
    return menus.products_listed_together(_menu(spark, tables_dir))


def branch_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All listing rows of one branch."""
    return assortment.branch_rows(_menu(spark, tables_dir), LISTED_BRANCH)


def exclude_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings shown without one beverage (NULL products hidden too)."""
    return assortment.exclude_product(_menu(spark, tables_dir), REMOVED_PRODUCT)


def branch_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products of both branches, one row per pair of listing rows."""
    return assortment.branch_overlap(_menu(spark, tables_dir), OVERLAP_LEFT, OVERLAP_RIGHT)


def branch_overlap_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products of both branches."""
    return assortment.branch_overlap(_menu(spark, tables_dir), OVERLAP_LEFT, OVERLAP_RIGHT,
                                     distinct=True)


def available_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products offered by any of the branches."""
    return assortment.available_products(_menu(spark, tables_dir), AVAILABLE_BRANCHES)


def common_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products every (source, branch) group of the branches offers."""
    return assortment.common_products(_menu(spark, tables_dir), COMMON_BRANCHES)


def common_products_any_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products each of the branches offers in any source."""
    return assortment.common_products(_menu(spark, tables_dir), COMMON_BRANCHES,
                                      per_source=False)


def distinct_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings without repeats and without the source."""
    return assortment.distinct_listings(_menu(spark, tables_dir))


def branch_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct products per branch."""
    return assortment.branch_breadth(_menu(spark, tables_dir))


def product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct branches per product."""
    return assortment.product_reach(_menu(spark, tables_dir))


def exclusive_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that exactly one branch lists."""
    return assortment.exclusive_products(_menu(spark, tables_dir))


def branch_source_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing rows and distinct products per branch and supplier source."""
    return assortment.branch_source_listings(_menu(spark, tables_dir))


def approx_branch_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct products per branch."""
    return assortment.approx_branch_breadth(_menu(spark, tables_dir))


def approx_product_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct branches per product."""
    return assortment.approx_product_reach(_menu(spark, tables_dir))


# Product mix.

def product_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers per product over distinct (product, consumer) pairs."""
    return mix.product_ranking(_sales(spark, tables_dir))


def product_ranking_all_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True consumers per product, every sales row counted."""
    return mix.product_ranking(_sales(spark, tables_dir), dedupe=False)


def product_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranked products split into brew and flavor."""
    return mix.product_attributes(mix.product_totals(_sales(spark, tables_dir)))


def brew_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers per brew."""
    return mix.brew_ranking(mix.sale_attributes(_sales(spark, tables_dir)))


def flavor_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers per flavor."""
    return mix.flavor_ranking(mix.sale_attributes(_sales(spark, tables_dir)))


def brew_flavor_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumers per (brew, flavor), the long form of the cross-tab."""
    return mix.brew_flavor_totals(mix.sale_attributes(_sales(spark, tables_dir)))


def brew_flavor_totals_all_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True consumers per (brew, flavor)."""
    return mix.brew_flavor_totals(mix.sale_attributes(_sales(spark, tables_dir), dedupe=False))


def brew_ranking_all_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True consumers per brew, every sales row counted."""
    return mix.brew_ranking(mix.sale_attributes(_sales(spark, tables_dir), dedupe=False))


def flavor_ranking_all_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True consumers per flavor, every sales row counted."""
    return mix.flavor_ranking(mix.sale_attributes(_sales(spark, tables_dir), dedupe=False))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best sellers by true chain-wide consumers."""
    return mix.top_products(_sales(spark, tables_dir), TOP_K)


def distinct_sales_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows of all sources merged with duplicates removed."""
    return mix.distinct_sales_rows(_sales(spark, tables_dir))


def product_consumer_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: rows, NULL counts and spread of consumer counts."""
    return mix.product_consumer_profile(_sales(spark, tables_dir))


def approx_consumer_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile consumer counts per product."""
    return mix.approx_consumer_quantiles(_sales(spark, tables_dir))


# Data quality.

def unsold_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings whose product has no sale in its source."""
    return audit.unsold_listings(_menu(spark, tables_dir), _sales(spark, tables_dir))


def unlisted_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products sold in a source that no branch of it lists."""
    return audit.unlisted_products(_menu(spark, tables_dir), _sales(spark, tables_dir))


def product_name_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names without the brew_flavor form."""
    return audit.product_name_issues(_menu(spark, tables_dir), _sales(spark, tables_dir))


def case_variant_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names equal up to case, outer space and Unicode form."""
    return audit.case_variant_products(_menu(spark, tables_dir), _sales(spark, tables_dir))


def source_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing and sales volumes per source."""
    return audit.source_summary(_menu(spark, tables_dir), _sales(spark, tables_dir))


def branch_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per branch: rows, products, sources and credited consumers."""
    return audit.branch_scorecard(_menu(spark, tables_dir), _sales(spark, tables_dir))


# Delivered files.

def landing_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file, lines loaded, rejected and skipped."""
    return deliveries.landing_line_errors(tables.landing_lines(spark, tables_dir))


def quarantined_landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of listing and sales files that ingest rejects, with their kind."""
    return landing.rejected_lines(tables.landing_lines(spark, tables_dir))


def rejections_by_reason(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected delivered lines per kind and broken rule."""
    return landing.rejections_by_reason(tables.landing_lines(spark, tables_dir))


def duplicate_file_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files delivered more than once."""
    return deliveries.duplicate_file_deliveries(tables.landing_lines(spark, tables_dir))


def late_file_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files overtaken by files of the same kind and source with later dates."""
    return deliveries.late_file_arrivals(tables.landing_lines(spark, tables_dir))


def daily_consumers_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day's consumers were revised as later files arrived."""
    return deliveries.daily_consumers_revisions(tables.landing_lines(spark, tables_dir))


def daily_consumers_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two weeks of daily consumers ahead, and the same forecast for the last two known weeks."""
    return forecast.daily_forecast(daily_consumers(spark, tables_dir))


# Memo text.

def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every memo word."""
    return words.word_count(tables.text_lines(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent memo words."""
    return words.top_words(tables.text_lines(spark, tables_dir), TOP_K)


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence of every memo line."""
    return words.tokenize_lines(tables.text_lines(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate most frequent memo words in bounded memory."""
    return words.approx_top_words(tables.text_lines(spark, tables_dir), TOP_K)


# Member records.

def member_phone_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per phone number of every valid member record."""
    return members.member_phone_numbers(
        members.parsed_members(tables.member_docs(spark, tables_dir)))


def member_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty member lines that are not one JSON object."""
    return members.quarantined_members(members.parsed_members(tables.member_docs(spark, tables_dir)))


def members_by_favorite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members per favourite beverage with that beverage's chain-wide consumers."""
    return members.members_by_favorite(members.parsed_members(tables.member_docs(spark, tables_dir)),
                                       _sales(spark, tables_dir))


def members_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member records and living members per state and city."""
    return members.members_by_city(members.parsed_members(tables.member_docs(spark, tables_dir)))
