"""Scoring documents by masked pseudo-likelihood.

A small network predicts every word from the two words on either side of it.
A document's score is the sum of the log-probabilities of all its words, each
given its neighbours; text that reads like the corpus scores high for its length.

The vocabulary is counted over all documents and grows with them.  Its words are
the leaves of a Huffman tree: a word's probability is that of the turns on the
way to it, so each has one of its own at the cost of a few turns.  The other
words share one leaf and are told apart by their spelling, letter by letter.

The network never sees the word that it predicts, so it trains on every word of
every document once.  The documents are dealt to slices.  Every core trains a copy
of the network on its share of a slice, and the next slice starts from the
average of the copies.  A larger corpus gives each copy more to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.llm.storage import stored
from shelfstats.llm.textual import Words, text_blocks
from shelfstats.sources.tables import read_table

#: The vocabulary has this many words for each square root of the corpus's words.
GROWTH = 8
OFFSETS = (-2, -1, 1, 2)
#: Units of the hidden layer, the last of them always one: a row of weights fills one cache line.
WIDTH = 16
SLICES = 16
BATCH = 1024
RATE = 0.1
PARTS = 32
#: A task counts this many words at once, in about 100 MB.
COUNTED = 4_000_000


def huffman_paths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The way to each leaf, where each way starts, and how the leaves below each node divide.

    A step is twice the node's number, plus one for a turn to the right.
    """
    leaves = len(counts)
    order = np.argsort(counts, kind="stable").tolist()
    weight = [*counts.tolist(), *[0] * (leaves - 1)]
    up, step = np.zeros(2 * leaves - 1, dtype=np.int64), np.zeros(2 * leaves - 1, dtype=np.int32)
    odds = np.zeros(leaves - 1)
    leaf, inner = 0, leaves
    for node in range(leaves, 2 * leaves - 1):
        pair = []
        for side in (0, 1):
            if inner >= node or leaf < leaves and weight[order[leaf]] <= weight[inner]:
                child, leaf = order[leaf], leaf + 1
            else:
                child, inner = inner, inner + 1
            up[child], step[child] = node, 2 * (node - leaves) + side
            pair.append(weight[child])
        weight[node] = sum(pair)
        odds[node - leaves] = np.log(pair[1] / pair[0])
    at, owner, steps, owners = np.arange(leaves), np.arange(leaves), [], []
    while len(owner := owner[at < 2 * leaves - 2]):
        at = at[at < 2 * leaves - 2]
        steps.append(step[at])
        owners.append(owner)
        at = up[at]
    owners = np.concatenate(owners) if owners else np.zeros(0, dtype=np.int64)
    steps = np.concatenate(steps) if steps else np.zeros(0, dtype=np.int32)
    first = np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=leaves))])
    return steps[np.argsort(owners, kind="stable")], first, odds


def letter_pairs(words: Words) -> np.ndarray:
    """For each byte, a number for it and the one before; all spaces count as one."""
    spaced = np.full(len(words.bytes) + 1, 32, dtype=np.int32)
    spaced[1:] = np.where((words.bytes >= 9) & (words.bytes <= 13), 32, words.bytes)
    return spaced[:-1] * 256 + spaced[1:]


class Vocabulary:
    """Words by their hashes in order, the tree above them, and how other words are spelled.

    The number after the last word stands for all other words, the next for
    places outside a text.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, others: int):
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.other, self.outside = len(hashes), len(hashes) + 1
        self.paths, self.first, self.odds = huffman_paths(np.append(counts[order], others + 1))
        self.spell(np.zeros(1 << 16))

    def spell(self, pairs: np.ndarray) -> None:
        """Learn from how often each letter follows another."""
        pairs = pairs.reshape(256, 256) + 0.1
        self.letters = np.log(pairs / pairs.sum(axis=1, keepdims=True)).ravel()

    def numbers(self, words: Words) -> np.ndarray:
        """Each word's number, with two places outside before, between and after the texts."""
        hashes = words.hashes()
        at = np.searchsorted(self.hashes, hashes)
        known = np.append(self.hashes, np.uint64(0))[at] == hashes
        known &= at < self.other
        numbers = np.full(len(words) + 2 * len(words.counts) + 2, self.outside, dtype=np.int32)
        numbers[np.arange(len(words)) + 2 * words.owner() + 2] = np.where(known, at, self.other)
        return numbers

    def spelling(self, words: Words) -> np.ndarray:
        """The log-probability of each word's letters and its end."""
        sums = np.concatenate([[0.0], np.cumsum(self.letters[letter_pairs(words)])])
        return sums[words.end + 1] - sums[words.start]


def neighbours(numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The numbers around each place."""
    return numbers[at[:, None] + np.array(OFFSETS)]


def sums_by_row(rows: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct row, the sum of its slopes and their number; most rows occur once and need no sum."""
    order = np.argsort(rows)
    rows = rows.take(order)
    begin = np.flatnonzero(np.diff(rows, prepend=-1))
    used = np.diff(begin, append=len(rows))
    found = slopes.take(order.take(begin), axis=0)
    often = np.flatnonzero(used > 1)
    if len(often):
        several = slopes.take(order[np.repeat(used > 1, used)], axis=0)
        found[often] = np.add.reduceat(several, np.cumsum(used[often]) - used[often])
    return rows[begin], found, used


def keep_memory() -> None:
    """Make the allocator of this process keep what it frees.

    It returns blocks to the system that are larger than any freed before, and
    every batch would have to fetch its memory again.
    """
    np.empty(32_000_000, dtype=np.uint8)


@dataclass
class WindowNetwork:
    """Rows of weights: one for each number, one for each node of the tree, and those that
    carry the neighbours into the hidden layer, whose last unit is always one."""

    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def fresh(cls, vocabulary: Vocabulary, seed: int = 0) -> WindowNetwork:
        """A network that knows how frequent words are, but nothing of their neighbours."""
        random = np.random.default_rng(seed)
        numbers, nodes = vocabulary.outside + 1, len(vocabulary.odds)
        weights = random.normal(0, 0.3, (numbers + nodes + len(OFFSETS) * WIDTH, WIDTH)).astype(np.float32)
        weights[numbers:numbers + nodes] = 0
        weights[numbers:numbers + nodes, -1] = vocabulary.odds
        return cls(vocabulary, weights)

    def forward(self, words: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, ...]:
        """Neighbours, hidden layer, and for all steps to the words: start, row, its weights, turn and its score."""
        seen = self.weights.take(around.ravel(), axis=0).reshape(len(around), -1)
        hidden = np.tanh(seen @ self.weights[-len(OFFSETS) * WIDTH:])
        hidden[:, -1] = 1
        first = self.vocabulary.first
        sizes = first[words + 1] - first[words]
        start = np.cumsum(sizes) - sizes
        steps = self.vocabulary.paths.take(np.arange(sizes.sum()) + np.repeat(first[words] - start, sizes))
        rows, turn = (steps >> 1) + self.vocabulary.outside + 1, ((steps & 1) * 2 - 1).astype(np.float32)
        above, held = np.repeat(hidden, sizes, axis=0), self.weights.take(rows, axis=0)
        return seen, hidden, above, start, rows, held, turn, turn * np.einsum("ij,ij->i", held, above)

    def log_probabilities(self, words: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Of each word's number given its neighbours."""
        found = np.zeros(len(words))
        for at in range(0, len(words) if self.vocabulary.other else 0, 4096):
            *_, start, _, _, _, score = self.forward(words[at:at + 4096], around[at:at + 4096])
            found[at:at + 4096] = np.add.reduceat(-np.log1p(np.exp(-np.maximum(score, -80))), start)
        return found

    def gradients(self, words: np.ndarray, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of the summed log-probability: the rows it depends on, their slopes and how often each is used."""
        seen, hidden, above, start, rows, held, turn, score = self.forward(words, around)
        wrong = (turn / (1 + np.exp(np.minimum(score, 80))))[:, None]
        inner = np.add.reduceat(wrong * held, start) * (1 - hidden * hidden)
        carry = self.weights[-len(OFFSETS) * WIDTH:]
        above *= wrong
        rows, slopes, used = sums_by_row(np.concatenate([around.ravel(), rows]),
                                         np.concatenate([(inner @ carry.T).reshape(-1, WIDTH), above]))
        last = np.arange(len(self.weights) - len(carry), len(self.weights))
        return (np.concatenate([rows, last]), np.concatenate([slopes, seen.T @ inner]),
                np.concatenate([used, np.full(len(last), len(words))]))


class Learner:
    """Trains a copy of a network in small batches with a rate for each row of weights (AdaGrad)."""

    def __init__(self, network: WindowNetwork):
        self.start = network.weights
        self.network = WindowNetwork(network.vocabulary, network.weights.copy())
        self.total = np.ones(len(network.weights), dtype=np.float32)
        self.used = np.zeros(len(network.weights), dtype=np.float32)

    def train(self, words: np.ndarray, around: np.ndarray) -> None:
        for at in range(0, len(words), BATCH):
            rows, slopes, used = self.network.gradients(words[at:at + BATCH], around[at:at + BATCH])
            total = self.total[rows] + np.einsum("ij,ij->i", slopes, slopes) / WIDTH
            self.total[rows] = total
            slopes *= (RATE / np.sqrt(total))[:, None]
            self.network.weights[rows] = self.network.weights.take(rows, axis=0) + slopes
            self.used[rows] += used

    def changes(self) -> np.ndarray:
        """What each row has moved, times its uses, and the uses."""
        moved = (self.network.weights - self.start) * self.used[:, None]
        return np.concatenate([moved, self.used[:, None]], axis=1)


def counted(hashes: list[np.ndarray]) -> pa.RecordBatch:
    """How often each hash occurs."""
    found, times = np.unique(np.concatenate(hashes), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int64())],
                                      names=["word", "times"])


def count_vocabulary(texts: DataFrame, growth: float = GROWTH) -> Vocabulary:
    """The most frequent words of all texts, more of them the more text there is."""

    def count(batches):
        keep_memory()
        held = []
        for _, block in text_blocks(batches):
            held.append(Words(block).hashes())
            if sum(map(len, held)) >= COUNTED:
                yield counted(held)
                held = []
        if held:
            yield counted(held)

    counts = stored(texts.mapInArrow(count, "word long, times long").groupBy("word")
                    .agg(F.sum("times").alias("times")), "word-counts")
    sizes = sorted(((r.times, r.words) for r in counts.groupBy("times").agg(F.count("*").alias("words")).collect()),
                   reverse=True)
    total = sum(times * words for times, words in sizes)
    room, least, share = int(growth * total ** 0.5), 0, 1.0
    for times, words in sizes:
        if words > room:
            least, share = times, room / words
            break
        room -= words
    # Of the words that are equally frequent at the limit, their hashes choose.
    kept = counts.where((F.col("times") > least) | (F.col("times") == least)
                        & (F.pmod("word", F.lit(1 << 30)) < int(share * (1 << 30)))).toArrow()
    hashes, times = (kept[name].to_numpy() for name in ("word", "times"))
    return Vocabulary(hashes.view(np.uint64), times, total - int(times.sum()))


def numbered_texts(texts: DataFrame, vocabulary: Vocabulary, slices: int) -> DataFrame:
    """Store each text as ``numbers`` in one ``slice``, and teach the vocabulary how its other words are spelled."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    pair = pa.struct([("pair", pa.int32()), ("times", pa.int64())])

    def number(batches):
        keep_memory()
        known, pairs = shared.value, np.zeros(1 << 16, dtype=np.int64)
        for _, block in text_blocks(batches):
            words = Words(block)
            numbers = known.numbers(words)[2:]
            other = np.flatnonzero(numbers[np.arange(len(words)) + 2 * words.owner()] == known.other)
            inside = np.zeros(len(words.bytes) + 1, dtype=np.int8)
            inside[words.start[other]] += 1
            inside[words.end[other] + 1] -= 1
            pairs += np.bincount(letter_pairs(words)[np.cumsum(inside[:-1], dtype=np.int8) > 0], minlength=1 << 16)
            ends = np.concatenate([[0], np.cumsum(words.counts + 2)]).astype(np.int32) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.Array.from_buffers(pa.binary(), len(block), [None, pa.py_buffer(ends), pa.py_buffer(numbers)]),
                 pa.nulls(len(block), pa.list_(pair))], names=["numbers", "pairs"])
        used = np.flatnonzero(pairs)
        listed = [{"pair": p, "times": n} for p, n in zip(used.tolist(), pairs[used].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays([pa.array([None], pa.binary()), pa.array([listed], pa.list_(pair))],
                                         names=["numbers", "pairs"])

    rows = stored(texts.mapInArrow(number, "numbers binary, pairs array<struct<pair:int,times:long>>")
                  .withColumn("slice", F.pmod(F.monotonically_increasing_id(), F.lit(slices)).cast("int")),
                  "numbered-texts", "slice")
    spelled = np.zeros(1 << 16)
    for r in rows.select(F.inline("pairs")).groupBy("pair").agg(F.sum("times").alias("times")).collect():
        spelled[r.pair] = r.times
    vocabulary.spell(spelled)
    return rows.select("slice", "numbers").where("numbers is not null")


def train_network(docs: DataFrame, text: str = "text", slices: int = SLICES) -> WindowNetwork:
    """Train on every word of all texts, one slice of the texts after another.

    The copies are averaged as they arrive, each row of weights by how often a
    copy used it, so words that few copies meet learn as fast as others.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(text).alias("text"))
    vocabulary = count_vocabulary(texts)
    network = WindowNetwork.fresh(vocabulary)
    if not vocabulary.other:
        return network
    rows = numbered_texts(texts, vocabulary, slices)
    for turn in range(slices):
        shared = context.broadcast(network)

        def learn(batches, shared=shared):
            keep_memory()
            own = Learner(shared.value)
            outside = own.network.vocabulary.outside
            edge = np.full(2, outside, dtype=np.int32)
            for _, block in text_blocks(batches, "numbers"):
                numbers = np.concatenate([edge, np.frombuffer(b"".join(block), dtype=np.int32)])
                at = np.flatnonzero(numbers != outside)
                own.train(numbers[at], neighbours(numbers, at))
            if own.used.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(PARTS), pa.int32()),
                     pa.array([p.tobytes() for p in np.array_split(own.changes(), PARTS)], pa.binary())],
                    names=["part", "changes"])

        def average(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for changes in batch["changes"]:
                    total = total + np.frombuffer(changes.as_buffer(), dtype=np.float32).reshape(-1, WIDTH + 1)
            mean = total[:, :-1] / np.maximum(total[:, -1:], 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key[0].as_py()], pa.int32()), pa.array([mean.astype(np.float32).tobytes()], pa.binary())],
                names=["part", "changes"])

        dealt = rows.where(F.col("slice") == turn).select("numbers").coalesce(context.defaultParallelism)
        found = (dealt.mapInArrow(learn, "part int, changes binary").groupBy("part")
                 .applyInArrow(average, "part int, changes binary").collect())
        if found:
            moved = np.concatenate([np.frombuffer(r.changes, dtype=np.float32) for r in sorted(found)])
            network = WindowNetwork(vocabulary, network.weights + moved.reshape(-1, WIDTH))
        shared.destroy()
    return network


def score_documents(docs: DataFrame, network: WindowNetwork, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Return ``doc_id, n_words, log_likelihood, per_word`` for each row.

    A text without words, or a null one, has a likelihood of 0 and no mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def score(batches):
        keep_memory()
        known = shared.value.vocabulary
        for rows, texts in text_blocks(batches):
            words = Words(texts)
            numbers = known.numbers(words)
            at = np.flatnonzero(numbers != known.outside)
            logs = shared.value.log_probabilities(numbers[at], neighbours(numbers, at))
            logs += np.where(numbers[at] == known.other, known.spelling(words), 0)
            sums = np.concatenate([[0.0], np.cumsum(logs)])
            ends = np.cumsum(words.counts)
            yield pa.RecordBatch.from_arrays(
                [rows["id"], pa.array(words.counts, pa.int64()), pa.array(sums[ends] - sums[ends - words.counts])],
                names=["id", "n_words", "log_likelihood"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(score, f"id {kind}, n_words long, log_likelihood double")
            .withColumn("per_word", F.col("log_likelihood") / F.nullif("n_words", F.lit(0)))
            .withColumnRenamed("id", doc_id))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each document's words follow from their neighbours."""
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs, train_network(docs))
