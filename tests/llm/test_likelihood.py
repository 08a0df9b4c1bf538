"""The window network: its gradient, its scores word by word, and what it learns."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from shelfstats.llm import likelihood
from shelfstats.llm.likelihood import OFFSETS, Vocabulary, WindowNetwork
from shelfstats.llm.textual import Words
from shelfstats.sources.tables import read_table


def vocabulary_of(words, others=3):
    hashes = Words([" ".join(words).encode()]).hashes()
    return Vocabulary(hashes, np.arange(1, len(words) + 1), others)


def test_gradient_matches_differences():
    random_ = np.random.default_rng(1)
    network = WindowNetwork.fresh(vocabulary_of("abcdefgh"), 3)
    network.weights = network.weights + random_.normal(0, 0.3, network.weights.shape)
    words, around = random_.integers(0, 9, 30), random_.integers(0, 10, (30, len(OFFSETS)))
    rows, slopes, _ = network.gradients(words, around)
    dense = np.zeros_like(network.weights)
    dense[rows] = slopes
    for at in np.ndindex(network.weights.shape):
        values = []
        for move in (1e-5, -2e-5):
            network.weights[at] += move
            values.append(network.log_probabilities(words, around).sum())
        network.weights[at] += 1e-5
        assert abs((values[0] - values[1]) / 2e-5 - dense[at]) < 1e-5


def test_probabilities_add_up_to_one():
    network = WindowNetwork.fresh(vocabulary_of("abcdefgh"), 3)
    around = np.tile([1, 2, 9, 9], (9, 1))
    chances = np.exp(network.log_probabilities(np.arange(9), around))
    assert abs(chances.sum() - 1) < 1e-5
    # Before training they are the words' shares of the corpus.
    assert np.allclose(sorted(chances), sorted(np.array([1, 2, 3, 4, 5, 6, 7, 8, 4]) / 40), atol=1e-5)


def test_scores_word_by_word(spark):
    texts = ["a b c a", "", None, "one", "x " * 50_000, "a b c a"]
    network = WindowNetwork.fresh(vocabulary_of("abx"), 2)
    network.weights += np.random.default_rng(1).normal(0, 0.3, network.weights.shape).astype(np.float32)
    known = network.vocabulary
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.log_likelihood) for r in likelihood.score_documents(docs, network).collect()}
    for i, text in enumerate(texts):
        split = (text or "").split()
        numbers = [int(known.numbers(Words([w.encode()]))[2]) for w in split[:100]]
        total = 0.0
        for at, word in enumerate(numbers if len(split) < 100 else []):
            around = [numbers[at + o] if 0 <= at + o < len(numbers) else known.outside for o in OFFSETS]
            total += float(network.log_probabilities(np.array([word]), np.array([around]))[0])
            if word == known.other:
                spelled = f" {split[at]} ".encode()
                total += sum(known.letters[a * 256 + b] for a, b in zip(spelled, spelled[1:], strict=False))
        assert got[i][0] == len(split)
        assert len(split) >= 100 or abs(got[i][1] - total) < 1e-3


def test_every_word_is_in_one_slice(spark):
    # Made-up texts, one of them without words.
    texts = ["", "a b c", "a a", *(f"b {'c ' * n}" for n in range(100))]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    known = vocabulary_of("abc")
    rows = likelihood.numbered_texts(table, known, 4).collect()
    assert {r.slice for r in rows} == {0, 1, 2, 3}
    held = [np.frombuffer(r.numbers, dtype=np.int32)[:-2].tolist() for r in rows]
    assert sorted(held) == sorted(known.numbers(Words([t.encode()]))[2:-2].tolist() for t in texts)


def test_vocabulary_grows_and_tells_words_apart(spark):
    rng = random.Random(2)
    sizes = []
    for n in (20, 500):
        # Made-up words, the first ones far more frequent.
        rows = [(" ".join(f"w{int(rng.paretovariate(0.5))}" for _ in range(400)),) for _ in range(n)]
        docs = spark.createDataFrame(rows, "text string")
        sizes.append(likelihood.count_vocabulary(docs).other)
    assert sizes[1] > 3 * sizes[0]
    network = likelihood.train_network(docs)
    words = [f"w{i}" for i in range(1, 600)] + ["xqzzt", "w99999999999", "w99999999998"]
    told = spark.createDataFrame([(w, w) for w in words], "doc_id string, text string")
    score = {r.doc_id: r.log_likelihood for r in likelihood.score_documents(told, network).collect()}
    assert len({round(s, 6) for s in score.values()}) > 0.95 * len(words)
    assert score["xqzzt"] < min(score[f"w{i}"] for i in range(1, 600)) - 5


def test_learns_word_order(spark, large_dir):
    docs = read_table(spark, large_dir, "documents").limit(2000).cache()
    cycle = "red tea green tea black tea with warm milk and brown sugar "
    rng = random.Random(1)
    rows = [(i, cycle * 30) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    network = likelihood.train_network(table)
    mixed = cycle.split()
    rng.shuffle(mixed)
    told = spark.createDataFrame([(1, cycle), (2, " ".join(mixed))], "doc_id int, text string")
    score = {r.doc_id: r.per_word for r in likelihood.score_documents(told, network).collect()}
    assert score[1] > score[2] + 1
    trained = likelihood.train_network(docs.where("doc_id % 2 = 0"))
    unseen = docs.where("doc_id % 2 = 1")
    mean = [likelihood.score_documents(unseen, n).agg(F.sum("log_likelihood") / F.sum("n_words")).first()[0]
            for n in (trained, WindowNetwork.fresh(trained.vocabulary))]
    assert mean[0] > mean[1] + 0.2


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    assert likelihood.score_documents(none, likelihood.train_network(none)).count() == 0
