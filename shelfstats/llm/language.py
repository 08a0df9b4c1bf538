"""Language identification by sparse logistic regression on character n-grams.

A text's features are its runs of one to three characters, hashed to a fixed
number of columns and weighed by TF-IDF.  The document frequencies cover every
text of the training table; the weights are learned from a bounded sample of it
by follow-the-regularised-leader with an elastic net, which leaves most of them
at zero.  A temperature fitted on sampled texts that the weights have not seen
makes the reported probability match how often the prediction is right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.llm.storage import hash_sample
from shelfstats.sources.tables import read_table

COLUMNS = 1 << 14
GRAMS = 3
TRAINING_DOCS = 3000
HOLD_OUT = 5
UNKNOWN = "und"


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The columns of a text's character n-grams, and how often each occurs."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype="<u4")
    counts = np.zeros(COLUMNS, dtype=np.int64)
    for at in range(0, len(codes), 1 << 20):
        part = codes[at:at + (1 << 20) + GRAMS - 1]
        held = np.zeros(len(part), dtype=np.uint32)
        for n in range(GRAMS):
            held = held[:len(part) - n] * np.uint32(0x01000193) ^ part[n:]
            mixed = held * np.uint32(0x9E3779B1) + np.uint32(n)
            counts += np.bincount(mixed[:1 << 20] >> np.uint32(32 - 14), minlength=COLUMNS)
    used = np.flatnonzero(counts)
    return used, counts[used]


@dataclass
class LanguageModel:
    """Weights for each column and language, with the columns' IDF and a temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        columns, counts = gram_counts(text)
        values = (1 + np.log(counts)) * self.idf[columns]
        return columns, values / max(1e-12, float(np.sqrt(values @ values)))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or text is None or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        columns, values = self.features(text)
        chances = softmax(values @ self.weights[columns] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def softmax(scores: np.ndarray) -> np.ndarray:
    raised = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


def fit_weights(model: LanguageModel, texts: list[str], labels: list[int], epochs: int = 3,
                alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> None:
    """Learn the weights one text at a time (FTRL-proximal with per-weight rates)."""
    shape = (COLUMNS, len(model.languages))
    pulls, squares = np.zeros(shape), np.zeros(shape)
    rows = [model.features(t) for t in texts]
    order = np.random.default_rng(1)

    def current(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        kept = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -kept / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for i in order.permutation(len(rows)).tolist():
            columns, values = rows[i]
            z, n = pulls[columns], squares[columns]
            w = current(z, n)
            wrong = softmax(values @ w)
            wrong[labels[i]] -= 1
            step = values[:, None] * wrong
            grown = n + step * step
            pulls[columns] = z + step - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            squares[columns] = grown
    model.weights = current(pulls, squares)


def fit_temperature(model: LanguageModel, texts: list[str], labels: list[int]) -> None:
    """Choose the temperature under which unseen labels are likeliest."""
    scores = np.stack([values @ model.weights[columns] for columns, values in map(model.features, texts)])
    tried = np.geomspace(0.02, 20, 60)
    right = [np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in tried]
    model.temperature = float(tried[int(np.argmax(right))])


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each column occurs, and the number of texts."""

    def count(batches):
        found, total = np.zeros(COLUMNS, dtype=np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found[gram_counts(text.as_py())[0]] += 1
                total += 1
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *used.tolist()], pa.int32()), pa.array([total, *found[used].tolist()], pa.int64())],
            names=["column", "texts"])

    summed = (texts.select("text").where("text is not null").mapInArrow(count, "column int, texts long")
              .groupBy("column").agg(F.sum("texts").alias("texts")).toPandas())
    found = np.zeros(COLUMNS + 1)
    found[summed["column"].to_numpy(dtype=np.int64)] = summed["texts"]
    return found[:COLUMNS], int(found[-1])


def train_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                    most: int = TRAINING_DOCS) -> LanguageModel:
    """Train on the rows of ``docs`` that have a text and a language.

    ``most`` bounds the texts that the weights are fitted on (twice as many at
    worst); the document frequencies cover all rows.
    """
    told = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"), F.col(lang).alias("lang")) \
        .where("text is not null and lang is not null")
    chosen = hash_sample(told.select("id"), "id", most).distinct()
    rows = sorted(told.join(F.broadcast(chosen), "id", "left_semi").limit(2 * most).collect())
    languages = sorted({r.lang for r in rows})
    found, total = document_frequencies(told)
    model = LanguageModel(languages, np.log((1 + total) / (1 + found)) + 1, np.zeros((COLUMNS, len(languages))))
    if languages:
        kept_back = rows[::5]
        learned = [r for i, r in enumerate(rows) if i % 5] or rows
        fit_weights(model, [r.text for r in learned], [languages.index(r.lang) for r in learned])
        fit_temperature(model, [r.text for r in kept_back], [languages.index(r.lang) for r in kept_back])
    return model


def predict_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """Return ``doc_id, lang_pred, score`` for each row; see :meth:`LanguageModel.predict`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", doc_id)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language; a fifth of them, by id, is kept from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(HOLD_OUT)) == 0
    model = train_languages(docs.where(~held_out))
    return predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
