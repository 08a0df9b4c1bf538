"""Telling content from boilerplate, line by line, and keeping documents by it.

Plain rules reject documents that are short or mostly repetition.  For the
rest, a linear-chain conditional random field labels each line as content or
boilerplate from a few measures of the line, and Viterbi decoding finds the
likeliest sequence, so that a line also counts by its neighbours.  A document is
kept if enough of its words stand in content lines.

The field is trained from documents labelled as good or bad: the lines of a
good one are taken as content, those of a bad one as boilerplate.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfstats.llm.storage import hash_sample
from shelfstats.llm.textual import Words, text_blocks
from shelfstats.sources.tables import read_table

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
CONTENT_SHARE = 0.5
TRAINING_DOCS = 1000
SEQUENCE = 512
SYMBOLS = b"#*$%&|<>"
CONTENT, BOILERPLATE = 0, 1


def _table(members: bytes) -> np.ndarray:
    found = np.zeros(256, dtype=bool)
    found[list(members)] = True
    return found


_SYMBOL, _SHOUT = _table(SYMBOLS), _table(b"!")
_UPPER, _SMALL = _table(bytes(range(65, 91))), _table(bytes(range(97, 123)))


class Measures(NamedTuple):
    """Counts for each text, and a row of features for each of its lines."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    line_first: np.ndarray
    line_words: np.ndarray
    features: np.ndarray


def repeated_words(words: Words, hashes: np.ndarray, run: int = 3) -> np.ndarray:
    """For each word, whether it is in a run of three that its text has twice or more."""
    covered = np.zeros(len(words) + 1, dtype=np.int32)
    at = np.flatnonzero(words.whole(run))
    if len(at):
        keys = words.window_hashes(hashes, run)[at]
        keys = keys + words.owner()[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        again = np.zeros(len(at), dtype=bool)
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        np.add.at(covered, at[again], 1)
        np.add.at(covered, at[again] + run, -1)
    return np.cumsum(covered)[:-1] > 0


def measure(texts: list[bytes]) -> Measures:
    """Measure texts and their lines, which end at ``\\n``."""
    words = Words(texts)
    data = words.bytes

    def up_to(flags: np.ndarray) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])

    symbols, shouts = up_to(_SYMBOL[data]), up_to(_SHOUT[data])
    upper, small = up_to(_UPPER[data]), up_to(_SMALL[data])
    hashes = words.hashes()
    again = up_to(repeated_words(words, hashes))
    stuck = up_to(np.diff(hashes, prepend=np.uint64(0)) == 0)
    chars = up_to((data & 0xC0) != 0x80)
    in_words = up_to(chars[words.end] - chars[words.start])
    text_at, first = words.text_at, words.first

    twice, copies, counts = [], np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        seen: set[bytes] = set()
        lines = text.split(b"\n")
        counts[i] = len(lines)
        for line in lines:
            twice.append(line in seen and bool(line.split()))
            seen.add(line)
        copies[i] = sum(twice[-len(lines):])
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([text_at[:-1], breaks + 1]))
    ends = np.append(starts[1:], text_at[-1]) if len(starts) else starts
    line_words = np.searchsorted(words.start, ends) - (begin := np.searchsorted(words.start, starts))
    some = np.maximum(line_words, 1)

    def inside(sums: np.ndarray) -> np.ndarray:
        return sums[ends] - sums[starts]

    letters = np.maximum(inside(upper) + inside(small), 1)
    features = np.stack([
        np.ones(len(starts)), np.minimum(inside(symbols) / some, 2), np.minimum(inside(shouts) / some, 2),
        inside(upper) / letters, (stuck[begin + line_words] - stuck[begin]) / some,
        np.minimum(np.log1p(line_words) / 5, 1), np.array(twice, dtype=float)], axis=1)
    return Measures(words.counts, np.diff(in_words[first]), np.diff(symbols[text_at]), copies,
                    np.diff(again[first]), np.concatenate([[0], np.cumsum(counts)]), line_words, features)


class LineField:
    """A linear-chain conditional random field over two labels."""

    def __init__(self, features: int):
        self.weights = np.zeros((features, 2))
        self.moves = np.zeros((2, 2))

    def fit(self, lines: list[np.ndarray], labels: list[int], steps: int = 80, rate: float = 0.2,
            decay: float = 1e-3) -> LineField:
        """Raise the likelihood of sequences with one label each, by Adam on all of them at once.

        They are laid side by side, so one of more than :data:`SEQUENCE` lines is
        cut into several, which keeps a very long document from widening all.
        """
        labels = [label for rows, label in zip(lines, labels, strict=True) for _ in range(0, len(rows), SEQUENCE)]
        lines = [rows[at:at + SEQUENCE] for rows in lines for at in range(0, len(rows), SEQUENCE)]
        longest = max(map(len, lines))
        x = np.zeros((longest, len(lines), self.weights.shape[0]))
        there = np.zeros((longest, len(lines), 1))
        for i, rows in enumerate(lines):
            x[:len(rows), i], there[:len(rows), i] = rows, 1
        told = np.eye(2)[labels]
        # Bad and good documents weigh the same in total.
        share = (told / np.maximum(told.sum(axis=0), 1)).sum(axis=1) / 2
        sizes = there.sum(axis=0)[:, 0]
        params = [self.weights, self.moves]
        first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
        for step in range(1, steps + 1):
            scores = x @ self.weights
            ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
            ahead[0] = scores[0]
            for t in range(1, longest):
                came = np.logaddexp.reduce(ahead[t - 1][:, :, None] + self.moves, axis=1) + scores[t]
                ahead[t] = np.where(there[t] > 0, came, ahead[t - 1])
            for t in range(longest - 2, -1, -1):
                goes = np.logaddexp.reduce(self.moves + (scores[t + 1] + behind[t + 1])[:, None, :], axis=2)
                behind[t] = np.where(there[t + 1] > 0, goes, 0)
            total = np.logaddexp.reduce(ahead[-1], axis=1)
            each = np.exp(ahead + behind - total[:, None]) * there
            pairs = np.exp(ahead[:-1, :, :, None] + self.moves + (scores[1:] + behind[1:])[:, :, None, :]
                           - total[:, None, None]) * there[1:, :, :, None]
            weight = share / np.sqrt(sizes)
            grads = [np.einsum("tnf,tnk->fk", x, (told * there - each) * weight[:, None]),
                     np.einsum("n,njk->jk", (sizes - 1) * weight, told[:, :, None] * told[:, None, :])
                     - np.einsum("tnjk,n->jk", pairs, weight)]
            for p, g, m, v in zip(params, grads, first, second, strict=True):
                g -= decay * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        return self

    def decode(self, features: np.ndarray) -> list[int]:
        """The likeliest labels of a document's lines (Viterbi)."""
        (cc, cb), (bc, bb) = self.moves.tolist()
        content, boiler, back = 0.0, 0.0, []
        for i, (c, b) in enumerate((features @ self.weights).tolist()):
            if i:
                from_c, from_b = content + cc < boiler + bc, content + cb < boiler + bb
                back.append((from_c, from_b))
                content, boiler = max(content + cc, boiler + bc) + c, max(content + cb, boiler + bb) + b
            else:
                content, boiler = c, b
        labels = [int(boiler > content)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def train_lines(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                good: str = "quality", most: int = TRAINING_DOCS) -> LineField | None:
    """Train on about ``most`` labelled documents; None if good or bad ones are missing.

    ``most`` bounds what is brought to the driver, twice as many at worst.
    """
    told = labels.select(F.col(doc_id).alias("id"), F.col(good).cast("int").alias("good")).dropna()
    some = hash_sample(told, "id", most)
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(some, "id")
            .where("text is not null"))

    def measured(batches):
        for batch, texts in text_blocks(batches):
            found = measure(texts)
            parts = [found.features[a:b].tobytes()
                     for a, b in zip(found.line_first[:-1], found.line_first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array(parts, pa.binary())],
                                             names=["good", "lines"])

    found = rows.mapInArrow(measured, "good int, lines binary").collect()
    if len({r.good for r in found}) < 2:
        return None
    width = measure([b""]).features.shape[1]
    lines = [np.frombuffer(r.lines).reshape(-1, width) for r in found]
    return LineField(width).fit(lines, [BOILERPLATE if not r.good else CONTENT for r in found])


def judge_quality(docs: DataFrame, field: LineField | None, doc_id: str = "doc_id",
                  text: str = "text", content_share: float = CONTENT_SHARE,
                  whole: bool = False) -> DataFrame:
    """Return each row's id, its measures and ``kept``; if ``whole``, also its columns in ``doc``.

    A null text has no words and fails the plain rules, as an empty one does.
    Without a trained field those rules decide alone.
    """

    def of_batches(batches):
        for rows, texts in text_blocks(batches):
            m = measure(texts)
            failed = (m.n_words < LEAST_WORDS) \
                | (100 * m.n_repeat_words > MOST_REPEATED_PERCENT * m.n_words)
            shares = np.ones(len(texts))
            for i in np.flatnonzero(~failed).tolist() if field else []:
                lines = slice(m.line_first[i], m.line_first[i + 1])
                content = np.array(field.decode(m.features[lines])) == CONTENT
                shares[i] = m.line_words[lines][content].sum() / m.n_words[i]
            counts = [m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words]
            yield pa.RecordBatch.from_arrays(
                [*(rows[c] for c in rows.schema.names if c != "text"),
                 *(pa.array(c, pa.int64()) for c in counts), pa.array(failed), pa.array(shares),
                 pa.array(~failed & (shares >= content_share))],
                names=[*(c for c in rows.schema.names if c != "text"), *names])

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "content_share", "kept"]
    kinds = ["long"] * 5 + ["boolean", "double", "boolean"]
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                       *([F.struct("*").alias("doc")] if whole else []))
    schema = StructType([f for f in rows.schema if f.name != "text"])
    for name, kind in zip(names, kinds, strict=True):
        schema.add(name, kind)
    return rows.mapInArrow(of_batches, schema).withColumnRenamed("id", doc_id)


def good_documents(docs: DataFrame, field: LineField | None, **options) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` keeps, with their columns."""
    return judge_quality(docs, field, whole=True, **options).where("kept").select("doc.*")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of each document and whether to keep it."""
    docs = read_table(spark, tables_dir, "documents")
    return judge_quality(docs, train_lines(docs, read_table(spark, tables_dir, "labels")))
