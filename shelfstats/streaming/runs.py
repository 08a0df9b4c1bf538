"""Runnable streams over folders of newly arriving Parquet files.

Each ``run_*`` function reads ``inbox`` as a file stream with the input's
declared schema, keeps its result current under ``out`` and its progress
under ``checkpoint``.  With ``available_now=True`` a run processes what has
arrived and stops, so a scheduler can start it periodically; a later run
with the same checkpoint resumes where the last one stopped.  The matching
``current_*`` functions read the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfstats import schemas
from shelfstats.streaming import changelog, incremental, ledger, totals

SNAPSHOT_EVERY = 50


def read_inbox(spark: SparkSession, inbox: str, table: str,
               files_per_batch: int | None = None) -> DataFrame:
    """A file stream over the Parquet files arriving in ``inbox``.

    A batch takes all files that have arrived, or ``files_per_batch`` at most.
    """
    stream = spark.readStream.schema(schemas.BY_TABLE[table])
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(inbox)


def run_product_totals(spark: SparkSession, inbox: str, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep chain-wide consumers per product current from arriving sales."""
    updates = totals.product_totals(read_inbox(spark, inbox, "consumption"))
    return changelog.start(updates, out, checkpoint, available_now, keys=["product"],
                           values=["consumers"], snapshot_every=SNAPSHOT_EVERY)


def current_product_totals(spark: SparkSession, out: str) -> DataFrame:
    """``product, consumers`` as of the last processed batch."""
    return changelog.current_state(spark, out, ["product"], ["consumers"])


def run_branch_breadth(spark: SparkSession, inbox: str, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep distinct products per branch current from arriving listings."""
    updates = totals.branch_breadth(read_inbox(spark, inbox, "listings"))
    return changelog.start(updates, out, checkpoint, available_now, keys=["branch"],
                           values=["n_products"], snapshot_every=SNAPSHOT_EVERY)


def current_branch_breadth(spark: SparkSession, out: str) -> DataFrame:
    """``branch, n_products`` as of the last processed batch."""
    return changelog.current_state(spark, out, ["branch"], ["n_products"])


def run_word_count(spark: SparkSession, inbox: str, out: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Keep word frequencies current from arriving memo lines."""
    updates = totals.word_counts(read_inbox(spark, inbox, "text_lines"))
    return changelog.start(updates, out, checkpoint, available_now, keys=["word"],
                           values=["n"], snapshot_every=SNAPSHOT_EVERY)


def current_word_count(spark: SparkSession, out: str) -> DataFrame:
    """``word, n`` as of the last processed batch."""
    return changelog.current_state(spark, out, ["word"], ["n"])


def run_arrival_counts(spark: SparkSession, inbox: str, out: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep hourly delivered-line counts per kind and file current."""
    updates = totals.arrival_counts(read_inbox(spark, inbox, "landing_lines"))
    return changelog.start(updates, out, checkpoint, available_now,
                           keys=["window_start", "kind", "file"], values=["n"],
                           snapshot_every=SNAPSHOT_EVERY)


def current_arrival_counts(spark: SparkSession, out: str) -> DataFrame:
    """``window_start, kind, n_lines, n_files`` as of the last processed batch."""
    per_file = changelog.current_state(spark, out, ["window_start", "kind", "file"], ["n"])
    return totals.hourly_arrivals(per_file)


def run_incremental_load(spark: SparkSession, inbox: str, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Load newly delivered listing and sales files into the datasets under ``out``."""
    return incremental.start(read_inbox(spark, inbox, "landing_lines"), out, checkpoint,
                             available_now)


def current_loaded_rows(spark: SparkSession, out: str) -> DataFrame:
    """Every row loaded so far by :func:`run_incremental_load`."""
    return incremental.loaded_rows(spark, out)


def run_branch_consumers(spark: SparkSession, listings: str, sales: str, out: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep every branch's consumers current from two inboxes, in any order of arrival."""
    return ledger.start(read_inbox(spark, listings, "listings"), read_inbox(spark, sales, "consumption"),
                        out, checkpoint, available_now)


def current_branch_consumers(spark: SparkSession, out: str) -> DataFrame:
    """``branch, consumers`` as of the last processed batch."""
    return ledger.branch_consumers(spark, out)
