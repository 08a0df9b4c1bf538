"""Source budgets against repeated sharing, and what the mix takes of each source."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfstats.llm import mixing

SCHEMA = "doc_id long, text string, source string, size int, key string, copies int"


def shared_out(sizes, weights, share, most):
    """Share all words by weight, and what is above a source's limit again."""
    names = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, left = {}, share * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        total = sum(weight[s] for s in free)
        above = [s for s in free if left * weight[s] / total > most * sizes[s]]
        if not above:
            return full | {s: left * weight[s] / total for s in free}
        for s in above:
            full[s] = most * sizes[s]
        left = share * sum(sizes.values()) - sum(full.values())


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 1000, "c": 500, "Z": 3, None: 70},
    {"a": 0, "b": 10}, {"x": 5}, {f"s{i}": i * i for i in range(1, 30)}])
def test_targets(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == pytest.approx(shared_out(sizes, mixing.WEIGHTS, 1.5, 2))


def corpus(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a", "a", "a", "b", "c", None]),
             1, "k", 9) for i in range(900)]
    rows += [(2000, None, "a", 0, None, 0), (2001, "", "lone", 0, None, 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_budgets_are_met_and_reruns_agree(spark):
    docs = corpus(spark)
    sized = mixing.measured(docs).select("doc.doc_id", "source", "size", "key")
    plan = mixing.mixing_plan(sized)
    rows = mixing.with_copies(sized, plan).collect()
    assert len(rows) == docs.count()
    taken: dict = {}
    for r in rows:
        assert 0 <= r.copies <= 2
        taken.setdefault(r.source, [0, r.target])[0] += r.copies * r.size
    for words, target in taken.values():
        assert abs(words - target) <= 20
    out = mixing.mix(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    assert got == {r.doc_id: r.copies for r in rows if r.copies}


def test_better_documents_come_first(spark):
    rows = [(i, "plain words here" if i % 2 else "## ** $$", "s" if i < 3000 else "t", 0, "", 0)
            for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    share = {r.good: r.n for r in mixing.mix(docs, share=0.3).groupBy(
        (F.col("doc_id") % 2 == 1).alias("good")).agg(F.count("*").alias("n")).collect()}
    assert share[True] > 4 * share[False]


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0


def test_no_key_range_holds_much_of_a_source(spark):
    for text in ("plain words", "# # # #"):
        docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"),
                                          F.lit("a").alias("source"))
        held = mixing.measured(docs).groupBy(mixing._bucket()).count().agg(F.max("count")).first()[0]
        assert held < 40
