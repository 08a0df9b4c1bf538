"""Ranking all documents for many items at once, by the words they share.

An item's score for a document is a sum over the item's terms, and items have
many terms in common.  So the sums are planned like common subexpressions of a
program: neighbouring terms that several items share become a set that is summed
once for each document, sets join into larger sets, and each item adds up the few
sets and terms that are left.  The plan is a graph over the items alone; every
task evaluates it for blocks of documents and keeps each item's best ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfstats.llm.storage import stored
from shelfstats.llm.textual import Words, blocks, encoded
from shelfstats.sources.tables import read_table

TOP = 10
#: Terms of the items that are searched for in one go; more take further rounds over the documents.
TERMS_AT_ONCE = 2_000_000
#: Sums that a task holds at once.
CELLS = 4_000_000
PIECE = 1_000_000

#: Letters, digits and everything beyond ASCII make up terms; only A-Z become lower case.
_LOWERED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def hashed_terms(texts: list[bytes]) -> Words:
    """The terms of UTF-8 texts."""
    return Words([text.translate(_LOWERED) for text in texts])


class SharedSums(NamedTuple):
    """How to add up terms for every item, with what they share added once.

    Values are numbered: first the terms, then the sets.  Each of ``rounds`` gives
    the two values that every one of its sets adds.  Item ``i`` adds the values
    ``left_over[starts[i]:starts[i + 1]]``.
    """
    rounds: list[tuple[np.ndarray, np.ndarray]]
    left_over: np.ndarray
    starts: np.ndarray
    n_values: int


def share_sums(items: list[np.ndarray], n_terms: int) -> SharedSums:
    """Find the sets of terms that items share.

    Each item lists its terms from the most to the least common one among the
    items.  Of neighbours in these lists, those that most items share become one
    value, and so on until no two neighbours occur in a second item.
    """
    sizes = np.fromiter(map(len, items), np.int64, len(items))
    owner, values = np.repeat(np.arange(len(items)), sizes), np.concatenate(items)
    use = np.bincount(values, minlength=n_terms)
    values = values[np.lexsort((values, -use[values], owner))]
    rounds, n_values = [], n_terms
    while True:
        pair = np.where(owner[:-1] == owner[1:], values[:-1] * n_values + values[1:], -1)
        kinds, which, count = np.unique(pair, return_inverse=True, return_counts=True)
        count[kinds < 0] = 0
        order = np.empty(len(kinds), np.int64)
        order[np.lexsort((kinds, count))] = np.arange(1, len(kinds) + 1)
        rank = np.concatenate([[0], np.where(count[which] > 1, order[which], 0), [0]])
        chosen = np.flatnonzero((rank[1:-1] > rank[:-2]) & (rank[1:-1] > rank[2:]))
        if not len(chosen):
            break
        made, number = np.unique(pair[chosen], return_inverse=True)
        rounds.append((made // n_values, made % n_values))
        values[chosen] = n_values + number
        keep = np.ones(len(values), bool)
        keep[chosen + 1] = False
        owner, values, n_values = owner[keep], values[keep], n_values + len(made)
    return SharedSums(rounds, values, np.searchsorted(owner, np.arange(len(items))), n_values)


def summed(plan: SharedSums, values: np.ndarray, n_terms: int) -> np.ndarray:
    """Every item's sum for each column of ``values``, whose first ``n_terms`` rows are filled."""
    at = n_terms
    for left, right in plan.rounds:
        np.add(values[left], values[right], out=values[at:at + len(left)])
        at += len(left)
    return np.add.reduceat(values[plan.left_over], plan.starts, axis=0)


def best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Where each item's ``k`` highest scores are, equal ones by ascending document."""
    order = np.lexsort((doc, -score, item))
    begins = np.flatnonzero(np.diff(item[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    return order[place < k]


def _pieces(texts: list[bytes], longest: int) -> Iterator[tuple[int, bytes]]:
    """Cut long texts between terms.  A term longer than any that is searched for is cut short."""
    for i, text in enumerate(texts):
        if len(text) <= PIECE:
            yield i, text
            continue
        text, at = text.translate(_LOWERED), 0
        while at < len(text):
            end = text.find(b" ", at + PIECE)
            end = len(text) if end < 0 else end
            yield i, text[at:min(end, at + PIECE + longest + 1)]
            at = end + 1


def count_terms(docs: DataFrame, vocabulary: np.ndarray, longest: int) -> DataFrame:
    """Return ``doc_id, n, terms, counts`` of each document with a term.

    ``n`` counts all its terms, ``terms`` and ``counts`` those in the sorted
    hashes ``vocabulary``, by their place there.
    """
    size = len(vocabulary)

    def of_batches(batches):
        for batch in batches:
            rows, pieces = zip(*_pieces(encoded(batch["text"]), longest), strict=True) if len(batch) else ((), ())
            n, found, counts = np.zeros(len(batch), np.int64), [], []
            for part in blocks(map(len, pieces)):
                words, row = hashed_terms(list(pieces[part])), np.asarray(rows[part])
                np.add.at(n, row, words.counts)
                hashes = words.hashes()
                at = np.minimum(np.searchsorted(vocabulary, hashes), size - 1)
                hit = vocabulary[at] == hashes
                keys, times = np.unique(row[words.owner()[hit]] * size + at[hit], return_counts=True)
                found.append(keys)
                counts.append(times)
            keys, where = np.unique(np.concatenate([np.empty(0, np.int64), *found]), return_inverse=True)
            times = np.zeros(len(keys), np.int64)
            np.add.at(times, where, np.concatenate([np.empty(0, np.int64), *counts]))
            edges = pa.array(np.searchsorted(keys, np.arange(len(batch) + 1) * size).astype(np.int32))
            lists = [pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (keys % size, times)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n), *lists],
                                             names=["doc_id", "n", "terms", "counts"]).filter(pa.array(n > 0))

    return docs.mapInArrow(of_batches, "doc_id long, n long, terms array<int>, counts array<int>")


def _rank_block(docs: DataFrame, items: list[tuple[int, bytes]], k: int) -> DataFrame:
    """``item, doc_id, score`` of the best documents for numbered items."""
    numbers, texts = zip(*items, strict=True)
    words = hashed_terms(list(texts))
    vocabulary = np.unique(words.hashes())
    cuts = np.split(np.searchsorted(vocabulary, words.hashes()), words.first[1:-1])
    asked = [(number, np.unique(terms)) for number, terms in zip(numbers, cuts, strict=True) if len(terms)]
    if not asked:
        return docs.sparkSession.createDataFrame([], "item long, doc_id long, score long")
    names = np.array([number for number, _ in asked])
    size, plan = len(vocabulary), share_sums([terms for _, terms in asked], len(vocabulary))
    counted = stored(count_terms(docs, vocabulary, int((words.end - words.start).max())), "term-counts")
    n_docs, n_all = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(size, np.int64)
    for term, times in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = times
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    at_once = max(1, CELLS // (plan.n_values + len(plan.left_over) + len(names)))

    def of_batches(batches):
        item, score, doc = (np.empty(0, np.int64) for _ in range(3))
        floor, values = np.ones(len(names), np.int64), np.zeros((plan.n_values, at_once), np.int64)
        for batch in batches:
            for begin in range(0, len(batch), at_once):
                part = batch.slice(begin, at_once)
                column = np.repeat(np.arange(len(part)), pa.compute.list_value_length(part["terms"]))
                term, tf = (part[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                m = np.array([10 + 90 * n * n_docs // n_all for n in part["n"].to_pylist()], np.int64)
                values[:size] = 0
                values[term, column] = weight[term] * (10**9 * tf // (1000 * tf + 8 * m[column]))
                scores = summed(plan, values, size)[:, :len(part)]
                i, j = np.nonzero(scores >= floor[:, None])
                item, score = np.append(item, i), np.append(score, scores[i, j])
                doc = np.append(doc, part["doc_id"].to_numpy()[j])
                kept = best(item, score, doc, k)
                item, score, doc = item[kept], score[kept], doc[kept]
                full = np.flatnonzero(np.bincount(item, minlength=len(names)) >= k)
                floor[full] = score[np.searchsorted(item, full, "right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(names[item]), pa.array(doc), pa.array(score)],
                                         names=["item", "doc_id", "score"])

    return counted.mapInArrow(of_batches, "item long, doc_id long, score long")


def _item_blocks(items: DataFrame) -> Iterable[list[tuple[int, bytes]]]:
    """Numbered item texts in blocks of a bounded number of terms, which the longest text can exceed."""
    held, size = [], 0
    for row in items.select("item", "text").toLocalIterator():
        number, text = row["item"], (row["text"] or "").encode()
        n = len(text) // 2 + 1
        if held and size + n > TERMS_AT_ONCE:
            yield held
            held, size = [], 0
        held.append((number, text))
        size += n
    if held:
        yield held


def rank_documents(docs: DataFrame, items: DataFrame, k: int = TOP, doc_id: str = "doc_id",
                   item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Return ``item_id, rank, doc_id, score``: the ``k`` best documents for each item.

    Terms count less the more documents hold them, and the more often they stand
    in a long document.  Only scores above 0 count; equal ones go by ascending
    ``doc_id``, a whole number, with null first.  A null or empty text has no terms.
    Texts of any length count whole, in pieces.  Repeated rows are documents or
    items of their own, an empty table of either kind gives no rows, and other
    columns are ignored.
    """
    spark, missing = docs.sparkSession, -2**63
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(missing)).alias("doc_id"),
                       F.col(text).alias("text"))
    asked = stored(items.select(F.monotonically_increasing_id().alias("item"), F.col(item_id).alias("item_id"),
                                F.col(text).alias("text")), "items")
    found = spark.createDataFrame([], "item long, doc_id long, score long")
    for block in _item_blocks(asked):
        found = found.union(_rank_block(rows, block, k))
    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(asked.select("item", "item_id"), "item").select(
        F.col("item_id").alias(item_id), "rank", F.nullif("doc_id", F.lit(missing)).alias(doc_id), "score")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
