"""Counts against plain Python, and verdicts on labelled documents kept from training."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfstats.llm import quality
from shelfstats.sources.tables import read_table

SCHEMA = "doc_id long, text string, kept string, id int"


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    again = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(3)}
    lines = text.split("\n")
    twice = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), twice, len(again), failed)


def test_counts(spark):
    rng = random.Random(2)
    bits = ["a", "tea", "Éa", "##", "|", "\n", "\n\n", "\t", "x\x85y", "🙂", "a\r"]
    texts = [" ".join(rng.choices(bits + [f"w{i}" for i in range(rng.choice([1, 400]))], k=rng.randint(0, 200)))
             for _ in range(200)] + [None, "", "\n", "a\na\na", "go " * 100]
    docs = spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: tuple(r)[1:7] for r in quality.judge_quality(docs, None).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_decoding_finds_the_best_sequence():
    rng = np.random.default_rng(1)
    field = quality.LineField(3)
    for _ in range(50):
        field.weights, field.moves = rng.normal(size=(3, 2)), rng.normal(size=(2, 2))
        x = rng.normal(size=(rng.integers(1, 8), 3))
        scores = x @ field.weights

        def value(labels, scores=scores):
            return sum(scores[i, k] for i, k in enumerate(labels)) \
                + sum(field.moves[a, b] for a, b in zip(labels, labels[1:], strict=False))
        every = [[n >> i & 1 for i in range(len(x))] for n in range(1 << len(x))]
        assert value(field.decode(x)) == max(map(value, every))


def test_verdicts_on_documents_kept_from_training(spark, large_dir):
    docs, labels = (read_table(spark, large_dir, t) for t in ("documents", "labels"))
    unseen = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 0
    field = quality.train_lines(docs, labels.where(~unseen))
    judged = quality.judge_quality(docs, field).where("not base_failed").join(labels.where(unseen), "doc_id")
    right = {r.quality: r.right for r in judged.groupBy("quality").agg(
        F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int")).alias("right")).collect()}
    assert right[1] > 0.98
    assert right[0] > 0.8


def test_missing_labels_and_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.train_lines(none, labels) is None
    assert quality.judge_quality(none, None).count() == 0


def test_a_very_long_training_document_does_not_widen_the_others():
    lines = [np.tile([1.0, 0.0], (200_000, 1)), np.array([[0.0, 1.0]])]
    field = quality.LineField(2).fit(lines, [quality.CONTENT, quality.BOILERPLATE], steps=20)
    assert field.decode(np.array([[1.0, 0.0]] * 3)) == [quality.CONTENT] * 3
    assert field.decode(np.array([[0.0, 1.0]])) == [quality.BOILERPLATE]
