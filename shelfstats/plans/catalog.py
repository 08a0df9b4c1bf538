"""Catalog work: stored tables, partitions, views, properties and deletes.

These run against the session's own catalog and need no Hive.  Stored
tables are Parquet unless stated; callers may pass a ``path`` to keep the
data under a shared folder they choose.  Names and values that reach SQL
text are quoted by :mod:`shelfstats.workspace`.

Partitioned writes go through a ``rebalance`` hint on the partition
columns: adaptive execution then splits partitions that one hot value
would make huge and merges tiny ones, so files are neither one per task and
value nor one giant file for a skewed value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.workspace import fresh_dir, fresh_name, quote_ident, sql_literal


def stored(spark: SparkSession, table: str) -> DataFrame:
    """Read a stored table by name; the name is quoted, so any characters work."""
    return spark.table(quote_ident(table))


def exists(spark: SparkSession, table: str) -> bool:
    """True when a table of that name exists in the catalog."""
    return spark.catalog.tableExists(quote_ident(table))


def write_partitioned(df: DataFrame, table: str, by: Sequence[str], path: str | None = None,
                      mode: str = "errorifexists", replaceable: bool = False) -> DataFrame:
    """Save ``df`` as a table partitioned by ``by`` and return it read back.

    Partition columns move to the end of the stored schema; the returned
    frame restores the input's column order.  Overwriting a ``replaceable``
    table replaces only the partitions that are written; see
    :func:`replace_partitions`.
    """
    writer = df.hint("rebalance", *by).write.mode(mode).format("parquet").partitionBy(*by)
    if replaceable:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(quote_ident(table))
    return stored(df.sparkSession, table).select(*df.columns)


def write_table(df: DataFrame, table: str, path: str | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Save ``df`` as an unpartitioned Parquet table and return it read back."""
    writer = df.write.mode(mode).format("parquet")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(quote_ident(table))
    return stored(df.sparkSession, table)


def write_bucketed(df: DataFrame, table: str, by: Sequence[str], n_buckets: int, path: str) -> DataFrame:
    """Save ``df`` as a table of ``n_buckets`` buckets, dealt by a hash of the columns ``by``.

    Tables with equal buckets join on these columns without a shuffle.  Rows are
    brought together first, so each bucket is one file.
    """
    (df.repartition(n_buckets, *by).write.format("parquet").option("path", path)
     .bucketBy(n_buckets, *by).sortBy(*by).saveAsTable(quote_ident(table)))
    return stored(df.sparkSession, table)


def create_database(spark: SparkSession, name: str, path: str | None = None) -> None:
    """Create a namespace if it does not exist, optionally at ``path``."""
    location = f" LOCATION {sql_literal(path)}" if path else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(name)}{location}")


def create_delimited_table(spark: SparkSession, table: str, columns: str,
                           path: str | None = None, sep: str = ",") -> None:
    """Declare a table stored as headerless delimited text.

    ``columns`` is a DDL column list such as ``"product STRING, consumer INT"``.
    The text has no quoting and keeps outer spaces; an empty field reads
    back as NULL.  Only a line feed ends a row.
    """
    location = f" LOCATION {sql_literal(path)}" if path else ""
    spark.sql(
        f"CREATE TABLE {quote_ident(table)} ({columns}) USING csv "
        f"OPTIONS (sep {sql_literal(sep)}, quote '', escape '', header 'false', "
        f"ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false', "
        f"nullValue '', emptyValue '', mode 'PERMISSIVE', lineSep '\\n'){location}")


def partition_columns(spark: SparkSession, table: str) -> list[str]:
    """The columns that a stored table is partitioned by."""
    return [c.name for c in spark.catalog.listColumns(quote_ident(table)) if c.isPartition]


def append_rows(df: DataFrame, table: str) -> None:
    """Append ``df`` to an existing table, matching columns by position.

    Appending the same rows twice stores them twice, as loading a file
    into a delimited table does.  Rows of a partition are brought together
    first, so an append adds few files to each.
    """
    target = stored(df.sparkSession, table).columns
    rows, by = df.select(*target), partition_columns(df.sparkSession, table)
    (rows.hint("rebalance", *by) if by else rows).write.insertInto(quote_ident(table))


def replace_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions of a ``replaceable`` table that ``df`` has rows of; others stay untouched."""
    spark = df.sparkSession
    rows = df.select(*stored(spark, table).columns).hint("rebalance", *partition_columns(spark, table))
    rows.write.insertInto(quote_ident(table), overwrite=True)


def list_tables(spark: SparkSession, database: str) -> DataFrame:
    """``namespace, tableName, isTemporary`` of a database's tables.

    Session-scoped temporary views are listed by ``SHOW TABLES`` too; they
    are dropped here so only the database's own tables remain.
    """
    return (spark.sql(f"SHOW TABLES IN {quote_ident(database)}")
            .where(~F.col("isTemporary")))


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """``partition``: one ``column=value`` row per stored partition.

    A NULL value shows as ``__HIVE_DEFAULT_PARTITION__`` and characters
    unsafe in paths are percent-escaped, as Spark stores them.
    """
    return spark.sql(f"SHOW PARTITIONS {quote_ident(table)}")


def publish_view(df: DataFrame, view: str) -> DataFrame:
    """Register ``df`` as a session view, replacing any view of that name,
    and return the rows read back through SQL."""
    df.createOrReplaceTempView(quote_ident(view))
    return df.sparkSession.sql(f"SELECT * FROM {quote_ident(view)}")


def set_table_properties(spark: SparkSession, table: str, props: Mapping[str, str]) -> None:
    """Add or replace table properties; keys are passed unchanged."""
    pairs = ", ".join(f"{sql_literal(k)} = {sql_literal(v)}" for k, v in props.items())
    spark.sql(f"ALTER TABLE {quote_ident(table)} SET TBLPROPERTIES ({pairs})")


def table_properties(spark: SparkSession, table: str) -> DataFrame:
    """``key, value`` rows of a table's properties."""
    return spark.sql(f"SHOW TBLPROPERTIES {quote_ident(table)}")


def delete_rows(spark: SparkSession, table: str, column: str, value: str,
                staging_path: str | None = None) -> DataFrame:
    """Delete rows whose ``column`` equals ``value``, with SQL semantics.

    A row whose condition is NULL (a NULL ``column``) stays, and so do the
    table's properties.  If the table is partitioned by ``column``, only that
    partition is dropped from the catalog.  Otherwise the surviving rows are
    written to ``staging_path`` and the table is pointed there; one that is
    partitioned by other columns is overwritten from there instead.  Old files
    of a table or partition with a folder of its own stay on disk; whoever owns
    the folder may remove them.  Returns the table read back.
    """
    name, by = quote_ident(table), partition_columns(spark, table)
    if column in by:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({quote_ident(column)} = {sql_literal(value)})")
        return stored(spark, table)
    matches = F.coalesce(F.col(column) == F.lit(value), F.lit(False))
    survivors = stored(spark, table).where(~matches)
    path = staging_path or fresh_dir(spark, "survivors")
    survivors.write.parquet(path)
    if by:
        kept = spark.read.schema(survivors.schema).parquet(path).hint("rebalance", *by)
        (kept.write.option("partitionOverwriteMode", "static")
         .insertInto(quote_ident(table), overwrite=True))
    else:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_literal(path)}")
        spark.catalog.refreshTable(name)
    return stored(spark, table)


def replace_partition(spark: SparkSession, table: str, column: str, value: str,
                      rows: DataFrame) -> DataFrame:
    """Replace one partition of ``table`` with ``rows``; others stay untouched.

    Uses ``INSERT OVERWRITE ... PARTITION (column = value)``, which replaces
    exactly that partition even when ``rows`` is empty, so a rerun never
    doubles the partition.  ``rows`` holds the non-partition columns.
    """
    view = fresh_name("replacement")
    data_cols = [c for c in stored(spark, table).columns if c != column]
    rows.select(*data_cols).createOrReplaceTempView(view)
    spark.sql(
        f"INSERT OVERWRITE TABLE {quote_ident(table)} "
        f"PARTITION ({quote_ident(column)} = {sql_literal(value)}) "
        f"SELECT {', '.join(quote_ident(c) for c in data_cols)} FROM {quote_ident(view)}")
    spark.catalog.dropTempView(view)
    return stored(spark, table)
