"""Session settings suited to running the jobs over very large tables.

The jobs never change the caller's session.  These are the settings they
are designed around, for a caller building a session for a cluster:

* adaptive execution re-plans joins at run time (broadcasting a side only
  when its measured size is small), coalesces small shuffle partitions and
  splits skewed ones, including skewed partitioned writes;
* a high initial shuffle partition count lets adaptive execution pick the
  real count per stage from ``advisoryPartitionSizeInBytes``;
* input splits of 256 MB keep scan tasks few but memory-friendly;
* sketch aggregations (quantiles, frequent items) keep hash-based
  aggregation for up to 1024 groups per task before falling back to
  sort-based aggregation; a task then holds at most that many sketches;
* streaming state lives in RocksDB, off the JVM heap, so keyed state can
  grow beyond executor memory;
* timestamps are handled in UTC;
* JSON objects may repeat a key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

CLUSTER_SETTINGS: Mapping[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def cluster_builder(app_name: str = "shelfstats",
                    settings: Mapping[str, str] = CLUSTER_SETTINGS) -> SparkSession.Builder:
    """A session builder carrying :data:`CLUSTER_SETTINGS`.

    Add ``spark.checkpoint.dir`` (a shared folder) before ``getOrCreate``.
    """
    builder = SparkSession.builder.appName(app_name)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder
