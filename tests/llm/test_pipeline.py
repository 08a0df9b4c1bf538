"""The stages of the corpus pipeline, on rows with planted faults."""

from __future__ import annotations

import random

import corpus_pipeline
from shelfstats.sources.tables import read_table


def test_stages(spark, small_dir, tmp_path):
    docs = read_table(spark, small_dir, "documents")
    rng = random.Random(1)
    leaked = read_table(spark, small_dir, "benchmark").first().text
    plain = [" ".join(f"w{rng.randrange(900)}" for _ in range(300)) for _ in range(3)]
    planted = spark.createDataFrame([
        (-5, plain[0], "en", "s", 0), (-4, plain[0], "en", "s", 0), (-3, plain[1] + " " + leaked, "en", "s", 0),
        (-2, "word " * 300, "en", None, 0), (-1, None, None, None, None), (None, plain[2], "en", None, 0)], docs.schema)
    docs, ids = docs.union(planted), []
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, small_dir)
        path = str(tmp_path / name)
        out.write.parquet(path)
        before, docs = docs, spark.read.parquet(path)
        ids.append({r.doc_id for r in docs.select("doc_id").collect()})
        assert docs.count() > 0
        assert name == "tokens" or docs.columns == before.columns
    good, single, clean, mixed, tokens = ids
    assert {-5, -4, -3, None} <= good and not {-1, -2} & good
    assert -5 in single and -4 not in single and None in single
    assert -3 in single and -3 not in clean
    assert mixed <= clean and tokens == mixed


def test_no_documents(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0
