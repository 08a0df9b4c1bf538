"""How certain the sales rankings are, by drawing the sales anew many times."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfstats.functions.names import brew, flavor
from shelfstats.operators.demand import plausible_sales

DRAWS = 2000
#: Share of draws left out at either end of a range of ranks.
TAIL = 0.025
#: Names whose totals a task adds up at a time.
NAMES_HELD = 1000


def drawn_totals(counted: DataFrame, draws: int) -> DataFrame:
    """``factor, name, totals``: totals of every draw, in parts that add up by name.

    ``counted`` has ``factor, name, consumer, n`` and a ``seed`` for each row.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], np.ndarray] = {}

        def flush() -> pa.RecordBatch:
            keys, totals = list(held), np.concatenate([*held.values(), np.empty(0, np.int64)])
            held.clear()
            offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * draws)
            return pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in keys], pa.string()) for i in (0, 1)]
                + [pa.ListArray.from_arrays(offsets, pa.array(totals))], names=["factor", "name", "totals"])

        for batch in batches:
            for factor, name, consumer, n, seed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                times = np.random.Generator(np.random.PCG64(seed & (2**64 - 1))).poisson(n, draws)
                total = held.setdefault((factor, name), np.zeros(draws, np.int64))
                total += times * consumer
                if len(held) >= NAMES_HELD:
                    yield flush()
        yield flush()

    return counted.select("factor", "name", "consumer", "n", "seed").mapInArrow(
        of_batches, "factor string, name string, totals array<bigint>")


def ranking_certainty(sales: DataFrame, draws: int = DRAWS) -> DataFrame:
    """``factor, name, consumers, rank, rank_low, rank_high`` for every brew and flavor.

    ``rank_low`` to ``rank_high`` holds the name's rank in 95% of draws.  In a
    draw, each sales record counts as often as chance has it (a Poisson number
    with mean 1).  Equal records are drawn together, from a number that their
    content seeds, so reruns agree however the rows are laid out.  Keying
    errors are left out, and so are names without any count.
    """
    factors = F.explode(F.array(*(F.struct(F.lit(factor).alias("factor"), part("product").alias("name"))
                                  for factor, part in (("brew", brew), ("flavor", flavor)))))
    counted = (plausible_sales(sales).where(F.col("consumer").isNotNull())
               .groupBy("product", "consumer").agg(F.count(F.lit(1)).alias("n"))
               .select(factors.alias("f"), "consumer", "n").select("f.*", "consumer", "n").where("name is not null")
               .groupBy("factor", "name", "consumer").agg(F.sum("n").alias("n")))
    by_total = Window.partitionBy("factor").orderBy(F.col("consumers").desc(), "name")
    ranked = (counted.groupBy("factor", "name").agg(F.sum(F.col("consumer") * F.col("n")).alias("consumers"))
              .withColumn("rank", F.row_number().over(by_total)))
    drawn = (drawn_totals(counted.withColumn("seed", F.xxhash64("factor", "name", "consumer")), draws)
             .select("factor", "name", F.posexplode("totals").alias("draw", "total"))
             .groupBy("factor", "name", "draw").agg(F.sum("total").alias("total")))
    in_draw = Window.partitionBy("factor", "draw").orderBy(F.col("total").desc(), "name")
    tail = int(TAIL * draws)
    ranges = (drawn.withColumn("rank", F.row_number().over(in_draw))
              .groupBy("factor", "name").agg(F.array_sort(F.collect_list("rank")).alias("ranks"))
              .select("factor", "name", F.get("ranks", tail).alias("rank_low"),
                      F.get("ranks", draws - 1 - tail).alias("rank_high")))
    return ranked.join(ranges, ["factor", "name"]).select("factor", "name", "consumers", "rank", "rank_low", "rank_high")
