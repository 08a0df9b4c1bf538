"""Laying out sales so that filters on the product or on the count skip most files.

Sorting by one column helps only filters on that one.  Here both columns are cut
into steps of about equally many rows, and the bits of the two step numbers take
turns in one sort key.  Rows that are close in the key are then close in both
columns, so every file covers a small range of either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STEP_BITS = 5
#: Rows in a file of a large table; smaller tables have up to ``LEAST_FILES`` files.
ROWS_PER_FILE = 1_000_000
LEAST_FILES = 64
LEAST_ROWS = 10_000


def interleaved(a: Column, b: Column, bits: int = STEP_BITS) -> Column:
    """One number from the bits of two, taking turns from the highest on."""
    key = F.lit(0)
    for bit in range(bits):
        for value, place in ((a, 2 * bit + 1), (b, 2 * bit)):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(value, bit).bitwiseAND(F.lit(1)), place))
    return key


def in_lookup_order(sales: DataFrame) -> DataFrame:
    """All sales rows, unchanged, dealt to partitions by product and count alike.

    Each partition is meant to become one file.  Products are few and their
    steps come from exact counts; those of the counts from approximate quantiles.
    """
    steps = 1 << STEP_BITS
    n_rows = sales.count()
    n_files = max(1, -(-n_rows // ROWS_PER_FILE), min(LEAST_FILES, n_rows // LEAST_ROWS))
    before = Window.orderBy("product").rowsBetween(Window.unboundedPreceding, -1)
    products = (sales.where(F.col("product").isNotNull()).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
                .select(F.col("product").alias("name"), F.floor(
                    F.coalesce(F.sum("n").over(before), F.lit(0)) * steps / max(1, n_rows)).cast("int").alias("step")))
    cuts = sales.agg(F.percentile_approx("consumer", [i / steps for i in range(1, steps)]).alias("cuts")).first()[0]
    count_step = sum((F.when(F.col("consumer") > cut, 1).otherwise(0) for cut in cuts or []), F.lit(0))
    return (sales.join(products, F.col("product") == F.col("name"), "left")
            .withColumn("key", interleaved(F.coalesce("step", F.lit(0)), count_step))
            .repartitionByRange(n_files, "key", "product", "consumer")
            .select(*sales.columns))


def block_ranges(stored: DataFrame) -> DataFrame:
    """``block`` and the smallest and largest product and count in it, for every file of a table."""
    return stored.groupBy(F.col("_metadata.file_path").alias("block")).agg(
        *(f(c).alias(f"{name}_{c}") for c in ("product", "consumer") for name, f in (("min", F.min), ("max", F.max))))


def lookup(stored: DataFrame, blocks: DataFrame, name: str, column: str, low: object, high: object) -> DataFrame:
    """``lookup, n_rows, consumers, n_blocks, n_read``: rows with ``column`` from ``low`` to ``high``.

    ``n_read`` counts the blocks whose range doesn't rule a match out.
    """
    read = (F.col(f"min_{column}") <= high) & (F.col(f"max_{column}") >= low)
    return stored.where(F.col(column).between(low, high)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("consumer").alias("consumers")) \
        .select(F.lit(name).alias("lookup"), "n_rows", "consumers",
                blocks.agg(F.count(F.lit(1))).scalar().alias("n_blocks"),
                blocks.agg(F.count_if(read)).scalar().alias("n_read"))
