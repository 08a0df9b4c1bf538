"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a budget of words.  A document draws an exponential key,
``-ln(u) / quality``; taking documents in the order of their keys is
Efraimidis-Spirakis sampling, in which good documents tend to come first.
Whole epochs of a source are taken first, and the rest of its budget is filled
from the smallest keys on.

Where that order has to stop is found without sorting a source: the sizes are
summed for each of :data:`BUCKETS` ranges of keys, and only the range in which
the budget ends is sorted.  The outcome is one small row for each source, and
documents are then judged one by one against the row of their source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstats.llm.storage import stored
from shelfstats.llm.textual import WORD_SQL
from shelfstats.sources.tables import read_table

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_EPOCHS = 2
BUCKETS = 65536
LEAST_QUALITY = 0.1
SEED = 20
SYMBOLS_SQL = r"[#*$%&|<>!]+"


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_SQL)).cast("long"), F.lit(0).cast("long"))


def plainness(text: Column, size: Column) -> Column:
    """Quality weight from 0.1 to 1: how few runs of symbols there are for each word."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(SYMBOLS_SQL)), F.lit(0))
    return F.greatest(F.lit(LEAST_QUALITY), 1 - symbols / F.greatest(size, F.lit(1)))


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
             source: str = "source", seed: int = SEED) -> DataFrame:
    """Return ``doc, source, size, key``; ``doc`` holds the columns of ``docs`` unchanged.

    The key depends on the id, the text and the seed alone, so reruns agree.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text), F.lit(seed)), 11)
    sized = docs.select(F.struct("*").alias("doc"), F.col(source).alias("source"),
                        word_count(F.col(text)).alias("size"),
                        ((hashed + 1) / F.lit(float(1 << 53))).alias("u"))
    quality = plainness(F.col("doc").getField(text), F.col("size"))
    return sized.select("doc", "source", "size", (-F.log("u") / quality).alias("key"))


def _bucket() -> Column:
    """The range a key is in; none holds many documents, whatever their quality."""
    return F.floor((1 - F.exp(-LEAST_QUALITY * F.col("key"))) * BUCKETS)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: int = MOST_EPOCHS) -> DataFrame:
    """Budget of each source from ``source, source_size``, one row for each source.

    Sources in code point order, null last, take the weights in turn and split
    ``share`` times all words.  What exceeds ``most`` times a source's size is
    shared among the others by weight, until no source is above.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weight = F.element_at(F.array(*map(F.lit, weights)), turn + 1)
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most))
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    full_before = F.coalesce(F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - full_before) / weight_left
    open_level = F.when(F.col("cap") / F.col("weight") > F.col("level"), F.col("level"))
    return (capped.withColumn("level", level)
            .withColumn("level", F.max(open_level).over(everything))
            .select("source", "source_size",
                    F.least(F.col("cap"), F.col("level") * F.col("weight")).alias("target")))


def mixing_plan(sized: DataFrame, **options) -> DataFrame:
    """For each source its whole epochs, and the key at which the next one stops."""
    ranges = stored(sized.groupBy("source", _bucket().alias("bucket"))
                    .agg(F.sum("size").alias("held")), "mix-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("held").alias("source_size")), **options)
    targets = targets.withColumn(
        "epochs", F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)))
    targets = stored(targets.withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")),
                     "mix-targets")
    before = F.sum("held").over(Window.partitionBy("source").orderBy("bucket")) - F.col("held")
    last = (_of_source(ranges.withColumn("before", before), targets, "rest")
            .where((F.col("rest") > F.col("before")) & (F.col("rest") <= F.col("before") + F.col("held")))
            .select("source", "rest", "before", F.col("bucket").alias("last_bucket")))
    last = stored(last, "mix-last")
    inside = _of_source(sized.select("source", "size", "key", _bucket().alias("bucket")),
                        last, "rest", "before", "last_bucket").where("bucket = last_bucket")
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("key"))
    stops = (inside.withColumn("reached", reached).where(F.col("reached") - F.col("size") / 2 <= F.col("rest"))
             .groupBy("source").agg(F.max("key").alias("last_key")))
    plan = _of_source(_of_source(targets, last, "last_bucket"), stops, "last_key")
    return stored(plan, "mix-plan")


def _of_source(left: DataFrame, right: DataFrame, *columns: str) -> DataFrame:
    """Add the columns that ``right`` has for each row's source; a null source is one too."""
    right = right.select(F.col("source").alias("_source"), *columns)
    return (left.join(right, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source"))


def with_copies(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each document."""
    rows = _of_source(sized, plan, "source_size", "target", "epochs", "last_bucket", "last_key")
    early = (_bucket() < F.col("last_bucket")) \
        | ((_bucket() == F.col("last_bucket")) & (F.col("key") <= F.col("last_key")))
    copies = F.col("epochs") + F.coalesce(early, F.lit(False)).cast("long")
    return rows.withColumn("copies", copies).drop("epochs", "last_bucket", "last_key")


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
        source: str = "source", **options) -> DataFrame:
    """Return the mixed corpus: each row of ``docs`` as often as its source's budget takes it.

    A null text has no words and a null source is a source of its own.  Rows
    that share both id and text share a key and are taken together.  The
    budget of a source is met to within half a document.  ``options`` are
    those of :func:`source_targets`.
    """
    sized = measured(docs, doc_id, text, source)
    plan = mixing_plan(stored(sized.select("source", "size", "key"), "mix-sizes"), **options)
    taken = with_copies(sized, plan).where("copies > 0")
    return (taken.select("doc", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
            .select("doc.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's budget."""
    sized = measured(read_table(spark, tables_dir, "documents"))
    sized = stored(sized.select("doc.doc_id", "source", "size", "key"), "mix-sizes")
    return with_copies(sized, mixing_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
