"""Physical plans: pushdown, pruning, partial aggregation, no Python in the
hot path, no cartesian products."""

from __future__ import annotations

import contextlib
import io

import pytest

from shelfstats.plans import jobs, reports
from shelfstats.sources import tables


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


READ_ONLY = [name for name in dir(jobs) if not name.startswith("_")
             and callable(getattr(jobs, name)) and getattr(getattr(jobs, name), "__module__", "")
             == jobs.__name__]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cartesian_product_and_no_row_udf(spark, small_dir, name):
    text = formatted(getattr(jobs, name)(spark, small_dir))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "BatchEvalPython" not in text
    if name not in ("case_variant_products", "similar_product_names"):
        assert "ArrowEvalPython" not in text


def test_branch_filter_reaches_the_scan(spark, small_dir):
    text = formatted(jobs.branch_listings(spark, small_dir))
    assert "PushedFilters: [IsNotNull(branch), EqualTo(branch,Branch1)]" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = formatted(jobs.chain_total(spark, small_dir))
    assert "ReadSchema: struct<consumer:int>" in text


def test_sales_are_aggregated_before_the_join(spark, small_dir):
    text = formatted(jobs.branch_consumers(spark, small_dir))
    assert "partial_sum" in text


def test_bucketed_tables_join_without_exchange(spark, small_dir):
    text = formatted(reports.stored_branch_demand(spark, small_dir))
    assert "SortMergeJoin" in text and "Exchange" not in text


def test_top_k_without_full_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in formatted(jobs.top_products(spark, small_dir))


def test_source_filter_prunes_partitions(spark, small_dir):
    stored = reports.partition_sales_by_source(spark, small_dir)
    text = formatted(stored.where("source = 'b'"))
    assert "PartitionFilters: [isnotnull(source" in text and "(source#" in text
    assert stored.where("source = 'b'").inputFiles()
    assert all("source=b" in f for f in stored.where("source = 'b'").inputFiles())


def test_inputs_are_read_with_declared_schema(spark, small_dir):
    assert tables.consumption(spark, small_dir).schema.simpleString() == \
        "struct<source:string,product:string,consumer:int>"


def test_partitioned_writes_rebalance_hot_values(spark, small_dir):
    sales = tables.consumption(spark, small_dir)
    text = formatted(sales.hint("rebalance", "source"))
    assert "REBALANCE_PARTITIONS_BY_COL" in text


def test_pivot_with_known_values_skips_discovery(spark, small_dir):
    from shelfstats.operators import mix
    attrs = mix.product_attributes(mix.product_totals(tables.consumption(spark, small_dir)))
    matrix = mix.brew_flavor_matrix(attrs, ["Mint", "Chai"])
    assert matrix.columns == ["brew", "Mint", "Chai"]
    assert "pivotfirst" in formatted(matrix).lower()
