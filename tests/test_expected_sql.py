"""Each read-only job against its expected-result SQL run in DuckDB, on the
smallest tables and on the copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from helpers import bag, duck
from shelfstats.operators import assortment, audit, deliveries, demand, menus, mix, picks, timeline, words
from shelfstats.plans import ingest, jobs, reports
from shelfstats.sources import landing, members

CASES = [
    (jobs.source_product_totals, demand.SOURCE_PRODUCT_TOTALS_SQL),
    (jobs.branch_demand, demand.BRANCH_DEMAND_SQL),
    (jobs.branch_demand_by_product, demand.BRANCH_DEMAND_BY_PRODUCT_SQL),
    (jobs.branch_consumers, demand.BRANCH_CONSUMERS_SQL),
    (jobs.branch_consumers_by_product, demand.BRANCH_CONSUMERS_BY_PRODUCT_SQL),
    (jobs.chain_total, demand.CHAIN_TOTAL_SQL),
    (jobs.most_consumed, picks.MOST_CONSUMED_SQL),
    (jobs.least_consumed, picks.LEAST_CONSUMED_SQL),
    (jobs.median_consumed, picks.MEDIAN_CONSUMED_SQL),
    (jobs.median_consumed_by_product, picks.MEDIAN_CONSUMED_BY_PRODUCT_SQL),
    (jobs.branch_metrics, picks.BRANCH_METRICS_REPORT_SQL),
    (jobs.branch_listings, assortment.BRANCH_LISTINGS_SQL),
    (jobs.exclude_product, assortment.EXCLUDE_PRODUCT_SQL),
    (jobs.branch_overlap, assortment.BRANCH_OVERLAP_SQL),
    (jobs.branch_overlap_distinct, assortment.BRANCH_OVERLAP_DISTINCT_SQL),
    (jobs.available_products, assortment.AVAILABLE_PRODUCTS_SQL),
    (jobs.common_products, assortment.COMMON_PRODUCTS_SQL),
    (jobs.common_products_any_source, assortment.COMMON_PRODUCTS_ANY_SOURCE_SQL),
    (jobs.distinct_listings, assortment.DISTINCT_LISTINGS_SQL),
    (jobs.branch_breadth, assortment.BRANCH_BREADTH_SQL),
    (jobs.product_reach, assortment.PRODUCT_REACH_SQL),
    (jobs.exclusive_products, assortment.EXCLUSIVE_PRODUCTS_SQL),
    (jobs.branch_source_listings, assortment.BRANCH_SOURCE_LISTINGS_SQL),
    (jobs.product_ranking, mix.PRODUCT_RANKING_SQL),
    (jobs.product_ranking_all_sales, mix.PRODUCT_RANKING_ALL_SALES_SQL),
    (jobs.product_attributes, mix.PRODUCT_ATTRIBUTES_SQL),
    (jobs.brew_ranking, mix.BREW_RANKING_SQL),
    (jobs.flavor_ranking, mix.FLAVOR_RANKING_SQL),
    (jobs.brew_flavor_totals, mix.BREW_FLAVOR_TOTALS_SQL),
    (jobs.brew_flavor_totals_all_sales, mix.BREW_FLAVOR_TOTALS_ALL_SALES_SQL),
    (jobs.top_products, mix.TOP_PRODUCTS_SQL),
    (jobs.distinct_sales_rows, mix.DISTINCT_SALES_ROWS_SQL),
    (jobs.product_consumer_profile, mix.PRODUCT_CONSUMER_PROFILE_SQL),
    (jobs.unsold_listings, audit.UNSOLD_LISTINGS_SQL),
    (jobs.unlisted_products, audit.UNLISTED_PRODUCTS_SQL),
    (jobs.product_name_issues, audit.PRODUCT_NAME_ISSUES_SQL),
    (jobs.case_variant_products, audit.CASE_VARIANT_PRODUCTS_SQL),
    (jobs.source_summary, audit.SOURCE_SUMMARY_SQL),
    (jobs.branch_scorecard, audit.BRANCH_SCORECARD_SQL),
    (jobs.landing_line_errors, landing.LANDING_LINE_ERRORS_SQL),
    (jobs.duplicate_file_deliveries, deliveries.DUPLICATE_FILE_DELIVERIES_SQL),
    (jobs.late_file_arrivals, deliveries.LATE_FILE_ARRIVALS_SQL),
    (jobs.word_count, words.WORD_COUNT_SQL),
    (jobs.top_words, words.TOP_WORDS_SQL),
    (jobs.tokenize_lines, words.TOKENIZE_LINES_SQL),
    (jobs.members_by_city, members.MEMBERS_BY_CITY_SQL),
    (jobs.member_quarantine, members.MEMBER_QUARANTINE_SQL),
    (jobs.brew_ranking_all_sales, mix.BREW_RANKING_ALL_SALES_SQL),
    (jobs.flavor_ranking_all_sales, mix.FLAVOR_RANKING_ALL_SALES_SQL),
    (jobs.quarantined_landing_lines, landing.QUARANTINED_LANDING_LINES_SQL),
    (jobs.rejections_by_reason, landing.REJECTIONS_BY_REASON_SQL),
    (jobs.members_by_favorite, members.MEMBERS_BY_FAVORITE_SQL),
    (jobs.member_phone_numbers, members.MEMBER_PHONE_NUMBERS_SQL),
    (jobs.branch_demand_share, demand.BRANCH_DEMAND_SHARE_SQL),
    (jobs.branch_consumer_range, demand.BRANCH_CONSUMER_RANGE_SQL),
    (jobs.daily_consumers_revisions, deliveries.DAILY_CONSUMERS_REVISIONS_SQL),
    (jobs.daily_consumers, deliveries.DAILY_CONSUMERS_SQL),
    (jobs.menu_suggestions, menus.MENU_SUGGESTIONS_SQL),
    (jobs.products_listed_together, menus.PRODUCTS_LISTED_TOGETHER_SQL),
    (ingest.apply_deliveries, ingest.APPLY_DELIVERIES_SQL),
    (ingest.database_setup, ingest.DATABASE_SETUP_SQL),
    (jobs.demand_by_menu_in_force, timeline.DEMAND_BY_MENU_IN_FORCE_SQL),
    (ingest.menu_history, timeline.MENU_HISTORY_SQL),
    (jobs.sales_subtotals, mix.SALES_SUBTOTALS_SQL),
    (reports.stored_branch_demand, demand.BRANCH_DEMAND_SQL),
    (reports.export_menu_csv, reports.EXPORT_MENU_CSV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_small_tables(spark, small_dir, job, sql):
    assert bag(job(spark, small_dir).collect()) == duck(small_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert bag(job(spark, odd_dir).collect()) == duck(odd_dir, sql)
