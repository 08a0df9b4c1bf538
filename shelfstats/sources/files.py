"""Delimited text, JSON lines and CSV export.

Delimited inputs follow plain delimited-text conventions: no header, no
quoting (a quote is an ordinary character), ``\\N`` for a missing value,
outer spaces kept, and a field that does not parse as its column's type
read as NULL.  Reading with an explicit schema skips inference and lets
Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

#: Quotes are doubled and outer spaces kept, as spreadsheets expect.
CSV_FORMAT = {"header": "true", "escape": '"', "lineSep": "\n",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

#: A code point that is never a character, so no text is taken for a missing value.
NO_TEXT = "\uffff"


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | str,
                   sep: str = ",") -> DataFrame:
    """Typed rows of headerless delimited text files under ``path``."""
    return (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", "false")
            .option("quote", "")
            .option("escape", "")
            .option("nullValue", "\\N")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "PERMISSIVE")
            .csv(path))


def read_json_lines(spark: SparkSession, path: str,
                    schema: T.StructType | str | None = None) -> DataFrame:
    """Rows of JSON-lines files; the nested schema is inferred when not given.

    Inference is a distributed pass over all lines that widens types across
    lines (integers with decimals give doubles, numbers with strings give
    strings, always-NULL fields give strings).
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path)


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame | None:
    """Rows of Parquet files under ``path``, or None if nothing was written there yet.

    Only a missing folder counts as that; any other failure is raised.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists",
              partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as CSV files with a header line into a new folder.

    The default mode refuses an existing folder, so a report is never
    silently replaced or mixed with an earlier run.  NULL is written as an
    empty field and empty text as ``""``; :func:`read_csv` tells them apart.
    """
    writer = df.write.mode(mode).options(**CSV_FORMAT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Rows written by :func:`write_csv`, every value as it was.

    Columns that the files are partitioned by come last.  Text may hold line
    breaks, so each file is read by one task.
    """
    return (spark.read.schema(schema).options(**CSV_FORMAT)
            .option("multiLine", "true").option("nullValue", NO_TEXT).option("emptyValue", "")
            .csv(path))
