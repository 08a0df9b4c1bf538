"""Finding benchmark items inside documents, also with edits.

An item leaks where a passage of a document can be turned into it by changing
few words.  Texts are compared as words in lower case without punctuation.

Candidates come from locality-sensitive hashing of windows as long as the item.
The CGK random walk reads a window from left to right and, by a coin tossed for
the word it stands on, moves on or reads the word again.  Two windows that
differ by few edits soon fall back into step, so their walks agree in many
places: edit distance has become Hamming distance.  Each table samples words of
one walk as a bucket key.  The number of tables follows from how often edited
items meet their original in one, tried on the items themselves, and the recall
asked for.  Each candidate is then verified by its exact edit distance.

Windows are placed where a document shares three words in a row with an item:
with at most a fifth of its words edited, an item always keeps such a run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.llm.storage import stored
from shelfstats.llm.textual import Words, mixed, text_blocks
from shelfstats.sources.tables import read_table

MOST_EDITED = 0.2
RECALL = 0.99
SAMPLED = 2
RUN = 3
LEAST_WORDS = 6
ITEMS_AT_ONCE = 20_000
FILTER_BITS = 22

_PLAIN = bytearray(range(256))
for _c in range(128):
    if not chr(_c).isalnum():
        _PLAIN[_c] = 32
_PLAIN = bytes(_PLAIN)


def plain_words(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """The words of texts without case and ASCII punctuation, and their hashes."""
    words = Words([t.decode().lower().encode().translate(_PLAIN) for t in texts])
    return words, words.hashes()


def edits_allowed(length: int) -> int:
    """Edits up to which a passage counts as an item of so many words; short ones must be equal."""
    return int(MOST_EDITED * length) if length >= LEAST_WORDS else 0


def walk_keys(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, table: int,
              sampled: int = SAMPLED) -> np.ndarray:
    """Bucket keys of windows in one table: words met at sampled steps of the CGK walk."""
    random = np.random.default_rng(table)
    salts = random.integers(0, 1 << 63, 2 * int(lengths.max(initial=1)), dtype=np.uint64)
    # A walk of half steps has read a window after about twice its length.
    steps = np.sort((random.random((sampled, 1)) * 1.6 * lengths).astype(np.int64), axis=0)
    at, ends, keys = starts.copy(), starts + lengths, lengths.astype(np.uint64)
    padded = np.append(values, np.uint64(0))
    for step in range(int(steps.max(initial=-1)) + 1):
        word = np.where(at < ends, padded[at], np.uint64(0))
        for chosen in steps:
            keys = np.where(chosen == step, mixed(keys ^ word), keys)
        at = np.minimum(at + (mixed(word ^ salts[step]) & np.uint64(1)).astype(np.int64), ends)
    return keys


def passage_distance(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The fewest word edits between an item and any passage of ``text``, and that passage."""
    best = np.zeros(len(text) + 1, dtype=np.int64)
    begin = np.arange(len(text) + 1)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item, start=1):
        swap = best[:-1] + (text != word)
        drop = best[1:] + 1
        new = np.concatenate([[i], np.minimum(swap, drop)])
        source = np.concatenate([[0], np.where(swap <= drop, begin[:-1], begin[1:])])
        # A word too many in the text costs one more than the best cell to its left.
        left = np.minimum.accumulate((new - steps) * (len(text) + 2) + steps)
        origin = left - ((left // (len(text) + 2)) * (len(text) + 2))
        best, begin = left // (len(text) + 2) + steps, source[origin]
    end = int(best.argmin())
    return int(best[end]), int(begin[end]), end


class Items:
    """Benchmark items prepared for the search."""

    def __init__(self, ids: list, texts: list[str], recall: float = RECALL):
        self.ids = ids
        words, self.values = plain_words([t.encode() for t in texts])
        self.starts, self.lengths = words.first[:-1], words.counts
        self.usable = np.flatnonzero(self.lengths > 0)
        keys, items, places = [], [], []
        for i in self.usable.tolist():
            run = min(RUN, int(self.lengths[i]))
            at = np.arange(self.lengths[i] - run + 1)
            keys.append(self._runs(self.values, self.starts[i] + at, run))
            items.append(np.full(len(at), i))
            places.append(at)
        keys, items, places = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (keys, items, places))
        order = np.argsort(keys, kind="stable")
        self.keys, self.items, self.places = keys[order].astype(np.uint64), items[order], places[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[self.keys >> np.uint64(64 - FILTER_BITS)] = True
        self.tables = self._tables_for(recall)
        self.buckets = [self._bucket(t) for t in range(self.tables)]

    @staticmethod
    def _runs(values: np.ndarray, at: np.ndarray, run: int) -> np.ndarray:
        key = np.full(len(at), run, dtype=np.uint64)
        for k in range(run):
            key = mixed(key * np.uint64(3) + values[at + k])
        return key

    def _bucket(self, table: int) -> np.ndarray:
        return walk_keys(self.values, self.starts, self.lengths, table)

    def _tables_for(self, recall: float, trials: int = 200) -> int:
        """Tables needed for items with as many edits as allowed, from trials on the items."""
        random = np.random.default_rng(0)
        if not len(self.usable):
            return 0
        edited, chosen = [], random.choice(self.usable, trials)
        for i in chosen.tolist():
            words = self.values[self.starts[i]:self.starts[i] + self.lengths[i]].tolist()
            for _ in range(edits_allowed(len(words))):
                at, kind = int(random.integers(len(words))), random.integers(3)
                words[at:at + int(kind != 1)] = [int(random.integers(1 << 62))] * int(kind != 2)
            edited.append((words + [0] * int(self.lengths[i]))[:int(self.lengths[i])])
        sizes = self.lengths[chosen]
        values = np.array([w for e in edited for w in e], dtype=np.uint64)
        starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
        missed, tables = np.ones(trials, dtype=bool), 0
        while missed.mean() > 1 - recall and tables < 60:
            missed &= walk_keys(values, starts, sizes, tables) != self._bucket(tables)[chosen]
            tables += 1
        return tables

    def candidates(self, words: Words, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and item of each window that shares a bucket with an item."""
        starts, items = [], []
        for run in sorted({min(RUN, n) for n in self.lengths[self.usable].tolist()}):
            at = np.flatnonzero(words.whole(run))
            keys = self._runs(values, at, run)
            near = self.filter[keys >> np.uint64(64 - FILTER_BITS)]
            at, keys = at[near], keys[near]
            low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
            count = high - low
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            # An item that lacks its first words may open a block.
            starts.append(np.maximum(np.repeat(at, count) - self.places[entry], 0))
            items.append(self.items[entry])
        starts, items = np.concatenate(starts), np.concatenate(items)
        pairs = np.unique(np.stack([starts, items]), axis=1)
        starts, items = pairs[0], pairs[1]
        starts, items = starts[starts < len(values)], items[starts < len(values)]
        padded = np.append(values, np.zeros(int(self.lengths.max()), dtype=np.uint64))
        met = np.zeros(len(starts), dtype=bool)
        for table, bucket in enumerate(self.buckets):
            left = np.flatnonzero(~met)
            own = items[left]
            met[left] = walk_keys(padded, starts[left], self.lengths[own], table) == bucket[own]
        return starts[met], items[met]

    def search(self, texts: list[bytes]) -> list[tuple[int, int, int, int, int]]:
        """``text, item, edits, first word, end`` of the best passage for each item in each text."""
        words, values = plain_words(texts)
        if not len(self.usable) or not len(words):
            return []
        starts, items = self.candidates(words, values)
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        near = []
        for start, item in zip(starts.tolist(), items.tolist(), strict=True):
            length = int(self.lengths[item])
            text = int(np.searchsorted(words.first, min(start + length // 2, len(values) - 1), "right")) - 1
            first, last = int(words.first[text]), int(words.first[text + 1])
            own = self.values[self.starts[item]:self.starts[item] + length]
            if start >= first and start + length <= last and (values[start:start + length] == own).all():
                best.setdefault((text, item), (0, start - first, start - first + length))
            else:
                near.append((text, item, own, max(first, start - length // 2), min(last, start + length * 3 // 2)))
        done: dict[tuple[int, int], int] = {}
        for text, item, own, low, high in near:
            known, most = best.get((text, item)), edits_allowed(len(own))
            # A passage seen from a place nearby has been compared already.
            if known and known[0] == 0 or high <= done.get((text, item), -1) or high - low < len(own) - most:
                continue
            edits, begin, end = passage_distance(own, values[low:high])
            done[text, item] = high + most
            if edits <= most:
                place = low - int(words.first[text])
                found = (edits, place + begin, place + end)
                best[text, item] = min(known, found) if known else found
        return [(text, item, *found) for (text, item), found in best.items()]


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Return ``doc_id, item_id, edits, first_word, end_word`` for each item in each document.

    Words count from 0 in the document without case and punctuation.  Items and
    documents without a word match nothing.  Items are searched for
    :data:`ITEMS_AT_ONCE` at a time, which bounds what each task holds of them.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text is not null")
    kinds = [rows.schema["id"].dataType.simpleString(), items.schema["item"].dataType.simpleString()]
    schema = f"id {kinds[0]}, item {kinds[1]}, edits int, first_word int, end_word int"
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).toArrow()
        prepared = docs.sparkSession.sparkContext.broadcast(
            Items(some["item"].to_pylist(), some["text"].to_pylist()))

        def search(batches, prepared=prepared):
            for batch, texts in text_blocks(batches):
                ids = batch["id"].to_pylist()
                hits = prepared.value.search(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[h[0]] for h in hits], batch["id"].type),
                     pa.array([prepared.value.ids[h[1]] for h in hits], some["item"].type),
                     *(pa.array([h[k] for h in hits], pa.int32()) for k in (2, 3, 4))],
                    names=["id", "item", "edits", "first_word", "end_word"])

        part = rows.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found.withColumnsRenamed({"id": doc_id, "item": item_id})


def without_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found; those with a null id stay."""
    leaking = stored(find_leaks(docs, benchmark, doc_id, **options).select(doc_id).distinct(), "leaking")
    return docs.join(leaking, doc_id, "left_anti").select(docs.columns)


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with its edits and place."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
