"""Writing an intermediate result once and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.workspace import fresh_dir


def stored(df: DataFrame, label: str, *by: str) -> DataFrame:
    """Write ``df`` to the shared folder, a folder for each value of ``by``, and read it back.

    Later steps start from the files, so a lost executor costs a reread and
    not a recomputation, and the plan that made ``df`` is cut off.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hash_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of ``key``, or all if there are fewer.

    The choice depends on the keys alone, so reruns agree.  At most twice
    ``size`` rows come back, which bounds what a caller may bring to one place.
    """
    total = rows.count()
    if total <= size:
        return rows
    share = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / float(1 << 40)
    return rows.where(share < size / total).limit(2 * size)
