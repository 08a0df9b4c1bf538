"""Continuous load of newly delivered listing and sales files.

Landing lines arrive as a stream.  Each micro-batch is judged with the
same line rules as the batch ingest (:mod:`shelfstats.sources.landing`) and
written to four stored datasets under one folder:

* ``listings/`` and ``sales/`` - valid typed rows,
* ``quarantine/`` - invalid lines unchanged,
* ``deliveries/`` - the ``(file, arrived_at)`` delivery accepted per file.

A file name loads once, from the first delivery seen; a later delivery of
the same name is skipped however late it comes.  Lines of an accepted
delivery that arrive in a later batch still load.  Every dataset is written
to ``batch_id=<n>`` folders with overwrite, and a batch only consults
deliveries accepted by *earlier* batches, so replaying a batch after a
crash rewrites exactly the same output: stopping and restarting at any
point neither loses nor repeats a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstats import schemas
from shelfstats.sources.files import read_if_written
from shelfstats.sources.landing import judged_lines, listing_rows, quarantined, sales_rows


def _accepted_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    log = read_if_written(spark, f"{folder}/deliveries", "file string, arrived_at timestamp, batch_id bigint")
    return None if log is None else log.where(F.col("batch_id") < batch_id).select("file", "arrived_at")


def load_batch(lines: DataFrame, batch_id: int, folder: str) -> None:
    """Load one micro-batch of landing lines into the datasets under ``folder``."""
    spark = lines.sparkSession
    lines = lines.where(F.col("file").startswith("menu_") | F.col("file").startswith("cons_"))
    lines.persist()
    try:
        earliest = lines.groupBy("file").agg(F.min("arrived_at").alias("arrived_at"))
        before = _accepted_before(spark, folder, batch_id)
        if before is None:
            new = earliest
            accepted = new
        else:
            # Look up only this batch's files in the log: the batch side is
            # small, so the log is scanned without being shuffled.
            seen = before.join(earliest.select("file"), "file", "left_semi")
            new = earliest.join(seen.select("file"), "file", "left_anti")
            accepted = new.unionByName(seen)
        chosen = lines.join(accepted, ["file", "arrived_at"], "left_semi")
        judged = judged_lines(chosen).persist()
        out = f"batch_id={batch_id}"
        try:
            listing_rows(judged).write.mode("overwrite").parquet(f"{folder}/listings/{out}")
            sales_rows(judged).write.mode("overwrite").parquet(f"{folder}/sales/{out}")
            quarantined(judged).write.mode("overwrite").parquet(f"{folder}/quarantine/{out}")
            new.write.mode("overwrite").parquet(f"{folder}/deliveries/{out}")
        finally:
            judged.unpersist()
    finally:
        lines.unpersist()


def start(landing: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the continuous load of a streaming ``landing_lines`` frame."""
    writer = (landing.writeStream
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: load_batch(df, batch_id, folder)))
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``kind, file, line_no, source, product, branch, consumer`` loaded so far."""
    menu = spark.read.schema(schemas.LISTING_ROWS).parquet(f"{folder}/listings").select(
        F.lit("menu").alias("kind"), "file", "line_no", "source", "product", "branch",
        F.lit(None).cast("int").alias("consumer"))
    cons = spark.read.schema(schemas.SALES_ROWS).parquet(f"{folder}/sales").select(
        F.lit("cons").alias("kind"), "file", "line_no", "source", "product",
        F.lit(None).cast("string").alias("branch"), "consumer")
    return menu.unionByName(cons)
