"""An exactly-once changelog sink for streaming aggregations.

Streaming aggregations run in ``update`` mode: each micro-batch emits only
the keys it changed, with their new values.  ``foreachBatch`` writes those
rows to the folder ``<path>/batch_id=<n>`` with overwrite, so a batch that
is replayed after a failure replaces its own output instead of adding to
it.  Together with the query's checkpoint this gives exactly-once output.
The current state is the latest row of each key; the cost of a batch is
proportional to the keys it touched, not to the whole state.

So that reading the state does not slow down as batches accumulate, every
``snapshot_every`` batches the sink also writes the full state as of that
batch to ``<path>_snapshots/batch_id=<n>``.  A reader starts from the latest
snapshot and applies only the batches after it.  A snapshot is computed
from batches up to its own, so a replayed batch rewrites the same snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstats.sources.files import read_if_written


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def batch_writer(path: str, keys: Sequence[str] = (), values: Sequence[str] = (),
                 snapshot_every: int | None = None) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to its own folder and,
    every ``snapshot_every`` batches, the full state as of that batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        if snapshot_every and (batch_id + 1) % snapshot_every == 0:
            state = current_state(batch.sparkSession, path, keys, values, up_to=batch_id)
            state.write.mode("overwrite").parquet(f"{_snapshots(path)}/batch_id={batch_id}")
    return write


def start(updates: DataFrame, path: str, checkpoint: str, available_now: bool = True,
          name: str | None = None, keys: Sequence[str] = (), values: Sequence[str] = (),
          snapshot_every: int | None = None) -> StreamingQuery:
    """Start writing an aggregation's updates to the changelog at ``path``.

    ``available_now=True`` processes everything that has arrived and then
    stops, which suits scheduled runs; ``False`` keeps running until
    stopped.  Progress and state live in ``checkpoint``, so a restart
    resumes where the last run stopped.  Snapshots need the ``keys`` and
    ``values`` column names.
    """
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(batch_writer(path, keys, values, snapshot_every)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now \
        else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _latest_snapshot(spark: SparkSession, path: str, up_to: int | None) -> int | None:
    ids = read_if_written(spark, _snapshots(path), "batch_id bigint")
    if ids is None:
        return None
    if up_to is not None:
        ids = ids.where(F.col("batch_id") <= up_to)
    return ids.agg(F.max("batch_id")).first()[0]


def current_state(spark: SparkSession, path: str, keys: Sequence[str],
                  values: Sequence[str], up_to: int | None = None) -> DataFrame:
    """The latest value of every key in the changelog at ``path``, as of
    batch ``up_to`` (the last batch when ``None``)."""
    log = spark.read.parquet(path)
    if up_to is not None:
        log = log.where(F.col("batch_id") <= up_to)
    snapshot = _latest_snapshot(spark, path, up_to)
    if snapshot is not None:
        base = spark.read.parquet(_snapshots(path)).where(F.col("batch_id") == snapshot)
        log = log.where(F.col("batch_id") > snapshot).unionByName(base.select(*log.columns))
    latest = F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("s")
    return log.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"s.{v}").alias(v) for v in values])
