"""Branch totals kept current while listings and sales both arrive.

A branch's consumers are a sum over pairs of a listing and a sale with the same
source and product.  Such a sum is additive in both inputs, so a batch never has
to form old pairs again.  It adds

* its new listings joined with all sales up to now, and
* its new sales joined with the listings of earlier batches.

Every batch writes its listings and sales, summed by key, and what they add to
the branches into three ledgers, each entry in a folder of its batch.  A batch
that is replayed after a failure reads only entries of earlier batches and
overwrites its own, so nothing is lost or counted twice.  Now and then a ledger's
entries are summed into a balance, from which later readers start.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfstats.sources.files import read_if_written

BALANCE_EVERY = 50


class Ledger(NamedTuple):
    """Amounts that add up by key, stored under ``name`` in a folder."""
    name: str
    keys: tuple[str, ...]
    amounts: tuple[str, ...]

    @property
    def schema(self) -> str:
        return ", ".join([*(f"{k} string" for k in self.keys), *(f"{a} bigint" for a in self.amounts)])

    def summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*(F.sum(a).alias(a) for a in self.amounts))

    def enter(self, rows: DataFrame, folder: str, batch_id: int, every: int) -> DataFrame:
        """Write and return one batch's entries; every so many batches, write the balance up to it too."""
        spark, path = rows.sparkSession, f"{folder}/{self.name}/batch_id={batch_id}"
        self.summed(rows).write.mode("overwrite").parquet(path)
        new = spark.read.schema(self.schema).parquet(path)
        if (batch_id + 1) % every == 0:
            (self.summed(self.entries(spark, folder, batch_id - 1).union(new))
             .write.mode("overwrite").parquet(f"{folder}/{self.name}_balance/batch_id={batch_id}"))
        return new

    def entries(self, spark: SparkSession, folder: str, up_to: int | None = None) -> DataFrame:
        """Rows that add up to the state after batch ``up_to``, or after the last one.

        They are the latest balance and the entries since; a key may have several.
        """
        stored = f"{self.schema}, batch_id bigint"
        rows = read_if_written(spark, f"{folder}/{self.name}", stored)
        if rows is None:
            return spark.createDataFrame([], self.schema)
        in_time = F.lit(True) if up_to is None else F.col("batch_id") <= up_to
        balances = read_if_written(spark, f"{folder}/{self.name}_balance", stored)
        last = None if balances is None else balances.where(in_time).agg(F.max("batch_id")).first()[0]
        rows = rows.where(in_time)
        if last is not None:
            rows = rows.where(F.col("batch_id") > last).union(balances.where(F.col("batch_id") == last))
        return rows.drop("batch_id")


LISTINGS = Ledger("listings", ("source", "product", "branch"), ("n_listings",))
SALES = Ledger("sales", ("source", "product"), ("consumers", "n_counted", "n_sales"))
BRANCHES = Ledger("branches", ("branch",), ("consumers", "n_counted", "n_sales"))


def add_batch(rows: DataFrame, batch_id: int, folder: str, balance_every: int = BALANCE_EVERY) -> None:
    """Add one batch of ``source, product, branch, consumer, is_sale`` rows to the ledgers."""
    spark, consumer, one = rows.sparkSession, F.col("consumer").cast("bigint"), F.lit(1).cast("bigint")
    known = rows.where(F.col("product").isNotNull())
    listings = LISTINGS.enter(
        known.where(~F.col("is_sale")).select("source", "product", "branch", one.alias("n_listings")),
        folder, batch_id, balance_every)
    sales = SALES.enter(
        known.where("is_sale").select("source", "product", F.coalesce(consumer, F.lit(0)).alias("consumers"),
                                      F.when(consumer.isNotNull(), one).otherwise(0).alias("n_counted"),
                                      one.alias("n_sales")),
        folder, batch_id, balance_every)

    def credited(listings: DataFrame, sales: DataFrame) -> DataFrame:
        return listings.join(sales, ["source", "product"]).select(
            "branch", *((F.col("n_listings") * F.col(a)).alias(a) for a in SALES.amounts))

    BRANCHES.enter(credited(listings, SALES.entries(spark, folder, batch_id))
                   .union(credited(LISTINGS.entries(spark, folder, batch_id - 1), sales)),
                   folder, batch_id, balance_every)


def start(listings: DataFrame, sales: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
          balance_every: int = BALANCE_EVERY) -> StreamingQuery:
    """Start adding two streams, one of listings and one of sales, to the ledgers in ``folder``.

    Both run as one query, so that one checkpoint covers them.
    """
    both = (listings.select("source", "product", "branch", F.lit(None).cast("int").alias("consumer"),
                            F.lit(False).alias("is_sale"))
            .union(sales.select("source", "product", F.lit(None).cast("string"), "consumer", F.lit(True))))
    writer = (both.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda rows, batch_id: add_batch(rows, batch_id, folder, balance_every)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def branch_consumers(spark: SparkSession, folder: str) -> DataFrame:
    """``branch, consumers`` as of the last batch; NULL where no matching sale has a count."""
    return (BRANCHES.summed(BRANCHES.entries(spark, folder))
            .select("branch", F.when(F.col("n_counted") > 0, F.col("consumers")).alias("consumers")))
