"""Plain text files: one row per line.

Lines are split on line feeds only, so a carriage return inside a line
stays in the text.  Each row carries the name of the file it came from:
the ``file=<name>`` folder when files were written partitioned by name,
otherwise the file's own name from the file-source metadata column, so any
folder of text files can be read without a manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """``file, value``: every line of every text file under ``path``."""
    lines = spark.read.option("lineSep", "\n").text(path)
    name = F.col("file").cast("string") if "file" in lines.columns \
        else F.col("_metadata.file_name")
    return lines.select(name.alias("file"), "value")
