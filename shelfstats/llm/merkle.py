"""A manifest of a dataset whose digests prove that no document was changed.

Every document is a leaf, the SHA-256 of its fields.  The leaves of a source
stand in order; every three neighbours are hashed to a parent, and so on up to
the source's root, and the roots of all sources in the same way up to one root.
A document's proof is the digests beside its way up, so whoever holds the root
can check one document without the others.

Levels are built with window functions.  A node's digest stands in the row of
its first leaf, so on level ``l`` its neighbours stand ``3**l`` rows away: ``lag``
and ``lead`` by that offset, masked by the node's slot and by the length of its
run, give its siblings, and the first of each run hashes the parent.  A window
holds ``3**7`` nodes of one source, whose top nodes are the leaves of the next
pass, so no task takes a whole source.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstats.llm.storage import stored
from shelfstats.sources.tables import read_table

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
LEVELS = 7
BLOCK = RUN ** LEVELS


def field_text(value: Column) -> Column:
    """``-`` for null, else the value's length in UTF-8 bytes, ``:`` and the value."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(*fields: Column) -> Column:
    """The SHA-256 of a document's fields, as lower-case hex."""
    return F.sha2(F.concat(*map(field_text, fields)), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its proof lead to; the true one only if the leaf is unchanged."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step.left, digest, step.right), 256))


def path_digest(path: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf to the root and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step.left, step.right)), ""), 256)


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``pos``, each row's place in its ``group`` from 0 on, and ``n``, the group's size.

    Rows are sorted by ranges over all tasks.  Each range counts its rows of a
    group, and running sums of these counts give where its numbers begin.
    """
    keys = ["group", *order]
    ranged = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                    .withColumn("at", F.monotonically_increasing_id()), "ordered") \
        .withColumn("range", F.shiftright("at", 33))
    group = Window.partitionBy("group")
    earlier = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = (ranged.groupBy("group", "range").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("held"))
              .select("group", "range", F.sum("held").over(group).alias("n"),
                      (F.coalesce(F.sum("held").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (ranged.join(begins, ["group", "range"])
            .withColumn("pos", F.col("at") + F.col("shift")).drop("at", "range", "shift"))


def _steps_in_block(nodes: DataFrame) -> DataFrame:
    """Add ``block``, the steps of each node's proof inside it, and ``top``, its digest, in its first row."""
    pos, n = F.col("pos"), F.col("n")
    nodes = nodes.withColumn("block", F.floor(pos / BLOCK)).withColumn("digest_0", F.col("digest"))
    rows = Window.partitionBy("group", "block").orderBy("pos")
    for level in range(LEVELS):
        apart, digest = RUN ** level, F.col(f"digest_{level}")
        count, node = F.ceil(n / apart), F.floor(pos / apart)
        slot = node % RUN
        length = F.least(F.lit(RUN), count - (node - slot))

        def sibling(offset: int) -> Column:
            there = slot + offset
            return F.when((there >= 0) & (there < length), F.lag(digest, -offset * apart).over(rows)).otherwise("")

        is_node, in_run = pos % apart == 0, count > 1
        nodes = nodes.withColumn("left", F.concat(sibling(-2), sibling(-1))) \
            .withColumn("right", F.concat(sibling(1), sibling(2)))
        parent = F.when(in_run, F.sha2(F.concat(digest, "right"), 256)).otherwise(digest)
        nodes = nodes.withColumn(f"step_{level}", F.when(is_node & in_run, F.struct("left", "right"))) \
            .withColumn(f"digest_{level + 1}", F.when(pos % (apart * RUN) == 0, parent)).drop("left", "right")
    # A node's own row is the last one up to a leaf's that has a step on its level.
    so_far = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = [F.last(f"step_{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]
    return (nodes.withColumn("steps", F.array_compact(F.array(*steps))).withColumnRenamed(f"digest_{LEVELS}", "top")
            .drop(*(f"{name}_{level}" for name in ("digest", "step") for level in range(LEVELS))))


def _with_paths(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path``, ``subroot`` and ``root`` to nodes with ``group, pos, n, digest``.

    ``above`` gives these three for the table of group roots.
    """
    inner = _steps_in_block(nodes)
    tops = stored(inner.where(F.col("pos") % BLOCK == 0).select(
        "group", F.col("block").alias("pos"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest")),
        "merkle-tops")
    upper = above(tops) if tops.where("n > 1").isEmpty() else _with_paths(tops, above)
    upper = upper.select("group", F.col("pos").alias("block"), "path", "subroot", "root")
    return (inner.join(upper, ["group", "block"])
            .withColumn("path", F.concat("steps", "path")).drop("steps", "top", "block"))


def _join_groups(roots: DataFrame) -> DataFrame:
    """The way from each group's root to the root of all, over a tree of the group roots."""
    here = F.array().cast("array<struct<left:string,right:string>>")
    nodes = numbered(roots.select(F.lit("").alias("group"), F.col("group").alias("name"), "digest"), ["name"])
    return _with_paths(nodes, lambda tops: tops.select("*", here.alias("path"), F.col("digest").alias("subroot"),
                                                       F.col("digest").alias("root"))) \
        .select(F.col("name").alias("group"), F.lit(0).alias("pos"), "path", F.col("digest").alias("subroot"), "root")


def manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, source: str = "source", order: str = "doc_id",
             **carried: Column) -> DataFrame:
    """Return ``<order>, leaf, path, subroot, root`` for every row, and the columns ``carried``.

    ``path`` holds the siblings' digests, ``left`` and ``right`` of the way up,
    for :func:`folded`.  Leaves are the digests of ``fields``, in ascending order
    within their source; null comes first, as does a null source.  Rows with the
    same order value stand by their digests, so equal rows are leaves of their
    own and reruns agree.  Texts of any length are hashed where they are read.
    Other columns are ignored, and an empty table has no rows and no root.
    """
    # A null source needs a key that joins, and stays before the empty name.
    group = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    leaves = docs.select(group.alias("group"), F.col(order).alias("place"),
                         leaf_digest(*map(F.col, fields)).alias("digest"),
                         F.struct(F.lit(0), *(c.alias(name) for name, c in carried.items())).alias("carried"))
    nodes = numbered(stored(leaves, "merkle-leaves"), ["place", "digest"])
    return _with_paths(nodes, _join_groups).select(
        F.col("place").alias(order), F.col("digest").alias("leaf"), "path", "subroot", "root",
        *(F.col(f"carried.{name}").alias(name) for name in carried))


def tampering_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seal all documents, delete the line breaks of about half, and check each against the root.

    Half are those whose id has an even CRC-32.  Returns ``doc_id, leaf, subroot,
    root, proof_sha256`` of the sealed documents, and ``folded_root`` and
    ``verified`` of what they are after the change.
    """
    docs = read_table(spark, tables_dir, "documents")
    hit = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(hit, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    now = leaf_digest(*(text if name == "text" else F.col(name) for name in FIELDS))
    return manifest(docs, leaf_now=now).select(
        "doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
        folded(F.col("leaf_now"), F.col("path")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
