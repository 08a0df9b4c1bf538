"""Households: member records that share phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.operators.components import smallest_reachable
from shelfstats.workspace import stored


def linked_members(records: DataFrame, numbers: DataFrame) -> DataFrame:
    """``file, line_no, group_file, group_line_no, n_records``, one row per record.

    ``records`` has ``file, line_no`` and ``numbers`` those and a ``number``.
    Records that share a number are in one group, and so are all that can be
    reached over further shared numbers.  Groups go by their first record.
    NULL and empty numbers link nothing; a record without numbers is alone.

    Each record is tied to the first one with its number and never to all
    others, so a number that very many records share makes one link for each.
    """
    record = F.struct("file", "line_no")
    held = stored(numbers.where("number != ''").select("number", record.alias("a")).distinct(), "numbers")
    first = held.groupBy("number").agg(F.min("a").alias("b"))
    found = smallest_reachable(held.join(first, "number").select("a", "b"))
    grouped = stored(records.select(record.alias("node")).join(found, "node", "left")
                     .select("node", F.coalesce("component", "node").alias("first")), "households")
    sizes = grouped.groupBy("first").agg(F.count(F.lit(1)).alias("n_records"))
    return grouped.join(sizes, "first").select(
        "node.file", "node.line_no", F.col("first.file").alias("group_file"),
        F.col("first.line_no").alias("group_line_no"), "n_records")
