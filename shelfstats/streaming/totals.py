"""Running totals kept current while records stream in.

Each function turns a streaming DataFrame into the streaming aggregation
whose updates :mod:`shelfstats.streaming.changelog` stores.  None of them
uses a watermark: the questions count every row however late it
arrives, so state keeps one entry per key.  Keys are products, branches
(with their distinct products), words or (hour, kind, file), all far fewer
than the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.tokens import words


def product_totals(sales: DataFrame) -> DataFrame:
    """``product, consumers``: chain-wide consumers per product."""
    return sales.groupBy("product").agg(F.sum("consumer").cast("bigint").alias("consumers"))


def branch_breadth(menu: DataFrame) -> DataFrame:
    """``branch, n_products``: distinct products listed per branch.

    Streaming deduplication keeps one state entry per ``(branch, product)``
    pair, so a repeated row never adds; the count per branch is then kept
    current as new pairs arrive.  A NULL product counts once.
    """
    return (menu.dropDuplicates(["branch", "product"])
            .groupBy("branch").agg(F.count(F.lit(1)).alias("n_products")))


def word_counts(lines: DataFrame, text: str = "value") -> DataFrame:
    """``word, n``: occurrences of every word."""
    return (lines.select(F.explode(words(F.col(text))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def arrival_counts(landing: DataFrame) -> DataFrame:
    """``window_start, kind, file, n``: delivered lines per UTC hour, kind and file.

    Hours are aligned to the epoch, so they are UTC hours whatever the
    session time zone.  No row is dropped, however late.  Per-file entries make the exact count of distinct files
    per hour and kind possible (:func:`hourly_arrivals`), which a streaming
    distinct count cannot give.
    """
    return (landing
            .groupBy(F.window("arrived_at", "1 hour").alias("w"),
                     F.substring_index("file", "_", 1).alias("kind"), "file")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), "kind", "file", "n"))


def hourly_arrivals(per_file: DataFrame) -> DataFrame:
    """``window_start, kind, n_lines, n_files`` from the per-file state."""
    return (per_file.groupBy("window_start", "kind")
            .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_files")))
