"""Beverage names that may be misspellings of one another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.names import normal_name

MOST_EDITS = 2


def _without(text: Column, at: Column) -> Column:
    """``text`` less the character at zero-based ``at``; all of it if there is none."""
    return F.concat(F.substr(text, F.lit(1), at), F.substr(text, at + 2))


def letters_left_out(name: Column) -> Column:
    """The name itself and all that is left of it without one or two characters.

    Two names that one or two edits turn into each other have one of these in
    common: leave out what was inserted, removed or replaced.
    """
    last = F.length(name) - 1
    one = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(i.alias("at"), _without(name, i).alias("rest")))
    two = F.transform(one, lambda o: F.transform(F.sequence(o["at"], last), lambda j: _without(o["rest"], j)))
    return F.array_distinct(F.concat(F.array(name), F.transform(one, lambda o: o["rest"]), F.flatten(two)))


def similar_names(*tables: DataFrame) -> DataFrame:
    """``product_a, product_b, edits, n_a, n_b`` for names one or two edits apart.

    Names are compared in their normal form (composed Unicode, no outer space,
    lower case); ``n_a`` and ``n_b`` count the tables' rows with it.  Names meet
    through an index of their rests and not pair by pair; its size grows with
    the number of names and the square of their length.
    """
    counts = None
    for table in tables:
        part = table.where(F.col("product").isNotNull()).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
        counts = part if counts is None else counts.union(part)
    names = (counts.groupBy("product").agg(F.sum("n").alias("n"))
             .groupBy(normal_name("product").alias("name")).agg(F.sum("n").alias("n")))
    rests = F.transform(letters_left_out(F.col("name")), lambda rest: F.xxhash64(rest))
    index = names.select("name", "n", F.explode(rests).alias("rest"))
    a, b = (index.toDF(f"product_{side}", f"n_{side}", "rest") for side in "ab")
    return (a.join(b, "rest").where(F.col("product_a") < F.col("product_b")).drop("rest").distinct()
            .withColumn("edits", F.levenshtein("product_a", "product_b", MOST_EDITS))
            .where(F.col("edits") >= 0)
            .select("product_a", "product_b", "edits", "n_a", "n_b"))
