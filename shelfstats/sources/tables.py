"""Reading the stored input tables.

Each input table is one Parquet dataset named ``<name>.parquet`` inside a
folder.  Reading with an explicit schema skips footer inference, and the
Parquet scan gives Catalyst column pruning and filter pushdown for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfstats import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``tables_dir``."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = schemas.BY_TABLE.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which branch offers which beverage, per supplier source."""
    return read_table(spark, tables_dir, "listings")


def consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales records: consumers per record, per source and beverage."""
    return read_table(spark, tables_dir, "consumption")


def landing_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of delivered delimited files, with their arrival time."""
    return read_table(spark, tables_dir, "landing_lines")


def member_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Member records, one JSON document per line."""
    return read_table(spark, tables_dir, "member_docs")


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Free-text memo files, one row per line."""
    return read_table(spark, tables_dir, "text_lines")
