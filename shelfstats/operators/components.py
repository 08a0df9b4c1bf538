"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.workspace import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of the links ``a, b``.

    ``component`` is the smallest node that can be reached.  Each round ties
    all neighbours of a node to the smallest one, first the larger neighbours
    and then the smaller ones (the large-star and small-star steps of Kiveris
    et al., 2014), until every node is tied straight to its component.  Rounds
    grow with the logarithm of the number of nodes.  Neighbours are only ever
    aggregated, never gathered, so a node with very many of them is no burden.
    Nodes may be of any type that has an order, structs included.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.where("b > a").join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        large = stored(large, "links-large")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
            F.col("low").alias("b")).where("a != b").distinct()
        after = stored(small, "links-small")
        inner = after.select("b").distinct().join(after.select(F.col("a").alias("b")), "b", "left_semi")
        repeated = after.groupBy("a").count().where("count > 1")
        if inner.isEmpty() and repeated.isEmpty():
            roots = after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        edges = after
