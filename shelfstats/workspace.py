"""Where jobs keep what they write, and safe SQL text for catalog commands.

Jobs that store tables, export CSV or run streams need a folder every
executor can reach.  That folder is the one the cluster names in
``spark.checkpoint.dir``, or else a folder in the session's warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's written tables.

    Reads ``spark.checkpoint.dir`` from the session.  Where it is unset, the
    folder lies in ``spark.sql.warehouse.dir``, which executors share too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfstats-work"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under :func:`work_root`."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str, *by: str) -> DataFrame:
    """Write ``df`` to the shared folder, a folder for each value of ``by``, and read it back.

    Later steps start from the files, so a lost executor costs a reread and
    not a recomputation, and the plan that made ``df`` is cut off.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(label: str) -> str:
    """A new table or view name that no earlier run used."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def quote_ident(name: str) -> str:
    """Quote a possibly qualified identifier for SQL text."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def sql_literal(value: str) -> str:
    """A SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
