"""Language identification: accuracy on texts kept from training, and odd texts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shelfstats.llm import language
from shelfstats.sources.tables import read_table


@pytest.fixture(scope="module")
def docs(spark, large_dir):
    return read_table(spark, large_dir, "documents").limit(3000).cache()


@pytest.fixture(scope="module")
def model(docs):
    return language.train_languages(docs.where("doc_id % 4 > 0"), most=800)


def test_accuracy_and_calibration(docs, model):
    judged = language.predict_languages(docs.where("doc_id % 4 = 0"), model).join(docs, "doc_id")
    row = judged.where("lang_pred != 'und'").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("right"),
        F.avg("score").alias("score")).first()
    assert row.right > 0.97
    assert abs(row.right - row.score) < 0.03


def test_most_weights_are_zero(model):
    assert (model.weights == 0).mean() > 0.5


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, " 12 ... _"), (4, "the " * 300_000), (None, "the tea"), (4, "the"),
            (5, "² ½ Ⅷ")]
    got = {(r.doc_id, r.lang_pred) for r in language.predict_languages(
        spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert got == {(1, "und"), (2, "und"), (3, "und"), (4, "en"), (None, "en"), (5, "und")}


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([(1, "a", None), (2, None, "en")], "doc_id int, text string, lang string")
    model = language.train_languages(none)
    assert {tuple(r)[1:] for r in language.predict_languages(none, model).collect()} == {("und", 0.0)}
