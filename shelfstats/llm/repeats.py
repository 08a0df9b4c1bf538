"""Removing passages that already stand earlier in the corpus.

A window is ``window`` consecutive words of one document.  Every word covered
by a window whose words also start earlier (in a document with a smaller id,
or further up in the same one) is removed.  Windows are judged on the input,
not on what is left of it.

The corpus is read three times.

1. Each task counts its windows in a count-min sketch.  A window is counted by
   its anchor, the smallest hash among the shorter runs of words inside it:
   equal windows have equal anchors, at as many places, so the merged counts
   can only be too high.  Neighbouring windows mostly share an anchor, which
   keeps the sketch a seventh of the size.
2. Windows whose merged count is one are unique and stay where they are.  The
   others are grouped exactly, by 96 bits of hash.  A task sends each
   distinct window once, with its smallest document id, so a passage that a
   third of all documents share stays small.
3. The repeats found are brought to their documents, whose text is rewritten.

The sketch grows with the text up to ``max_slots``.  Beyond that it lets more
unique windows through to the exact grouping; the result is the same.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.llm.textual import Words, mixed, text_blocks
from shelfstats.sources.tables import read_table

WINDOW = 20
MAX_SLOTS = 1 << 29
SLICE_SLOTS = 1 << 21
GROUP_BYTES = 8_000_000
SECOND_BASE = 0xA0761D6478BD642F
NO_ID = -(1 << 63)


def sliding(pick: np.ufunc, values: np.ndarray, k: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``k`` neighbours."""
    span = 1
    while span * 2 <= k:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = k - span
    return pick(values[:-rest], values[rest:]) if rest else values


class Windows:
    """Hashes of all windows of a block of texts, and their anchors."""

    def __init__(self, texts: list[bytes], window: int):
        self.words = Words(texts)
        self.word_hashes = self.words.hashes()
        self.window, self.gram = window, max(1, window * 2 // 5)
        self.inside = self.words.whole(window)

    def any(self) -> bool:
        return bool(self.inside.any())

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """The anchor of each window, and the anchor of each place that is one."""
        grams = self.words.window_hashes(self.word_hashes, self.gram)
        per_window = self.window - self.gram + 1
        lowest = sliding(np.minimum, grams, per_window)
        edge = np.zeros(per_window - 1, dtype=np.uint64)
        held = np.concatenate([edge, np.where(self.inside, lowest, np.uint64(0)), edge])
        return lowest, grams[grams == sliding(np.maximum, held, per_window)]

    def hashes(self) -> np.ndarray:
        return self.words.window_hashes(self.word_hashes, self.window)

    def second_hashes(self) -> np.ndarray:
        return self.words.window_hashes(self.word_hashes, self.window, SECOND_BASE) \
            .astype(np.uint32)


def slots_of(anchors: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray]:
    """The two counters of each anchor, one in each row of the sketch."""
    h = mixed(anchors)
    low = np.uint64(slots - 1)
    return (h & low).astype(np.uint32), ((h >> np.uint64(32)) & low).astype(np.uint32)


def _sketch_slots(text_bytes: int, most: int) -> int:
    """About four counters for each anchor of a text of this size."""
    anchors = max(1, text_bytes // 40)
    return min(most, max(SLICE_SLOTS, 1 << (4 * anchors - 1).bit_length()))


def repeated_slots(docs: DataFrame, window: int, slots: int) -> np.ndarray:
    """Merge the tasks' sketches: for both rows, whether a counter reaches two."""

    def count(batches):
        for _, texts in text_blocks(batches, "text"):
            windows = Windows(texts, window)
            if not windows.any():
                continue
            _, places = windows.anchors()
            for row, found in enumerate(slots_of(places, slots)):
                found = np.sort(found)
                third = np.zeros(len(found), dtype=bool)
                third[2:] = found[2:] == found[:-2]
                found = found[~third]
                cuts = np.searchsorted(found, np.arange(0, slots + 1, SLICE_SLOTS))
                parts = [k for k in range(len(cuts) - 1) if cuts[k] < cuts[k + 1]]
                yield pa.RecordBatch.from_pydict({
                    "row": pa.array([row] * len(parts), pa.int32()),
                    "slice": pa.array(parts, pa.int32()),
                    "slots": pa.array([found[cuts[k]:cuts[k + 1]].tobytes() for k in parts],
                                      pa.binary())})

    def merge(key, table):
        base = key[1].as_py() * SLICE_SLOTS
        counts = np.zeros(SLICE_SLOTS, dtype=np.uint8)
        for found in table["slots"]:
            at = np.frombuffer(found.as_buffer(), dtype=np.uint32) - np.uint32(base)
            once = np.ones(len(at), dtype=bool)
            once[1:] = at[1:] != at[:-1]
            counts[at[~once]] = 2
            at = at[once]
            counts[at] = np.minimum(counts[at] + 1, 2)
        return pa.table({"row": [key[0].as_py()], "slice": [key[1].as_py()],
                         "bits": [np.packbits(counts >= 2).tobytes()]},
                        pa.schema([("row", pa.int32()), ("slice", pa.int32()),
                                   ("bits", pa.binary())]))

    merged = (docs.select("text").mapInArrow(count, "row int, slice int, slots binary")
              .groupBy("row", "slice").applyInArrow(merge, "row int, slice int, bits binary"))
    bits = np.zeros((2, slots // 8), dtype=np.uint8)
    width = SLICE_SLOTS // 8
    for row, part, data in merged.toLocalIterator():
        bits[row, part * width:(part + 1) * width] = np.frombuffer(data, dtype=np.uint8)
    return bits


def _is_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> np.uint32(3)] >> (7 - (at & np.uint32(7))).astype(np.uint8)) & 1 == 1


def _packed(kind: int, part: np.ndarray, parts: int, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each part, its columns' bytes laid one after the other."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    columns = [c[order] for c in columns]
    used = [k for k in range(parts) if cuts[k] < cuts[k + 1]]
    return pa.RecordBatch.from_pydict({
        "kind": pa.array([kind] * len(used), pa.int32()),
        "part": pa.array(used, pa.int32()),
        "data": pa.array([b"".join(c[cuts[k]:cuts[k + 1]].tobytes() for c in columns)
                          for k in used], pa.binary())})


def _unpacked(table: pa.Table, kinds: list[str]) -> list[np.ndarray]:
    """The columns that :func:`_packed` laid into each row, joined over the rows."""
    width = sum(np.dtype(k).itemsize for k in kinds)
    found: list[list[np.ndarray]] = [[] for _ in kinds]
    for value in table["data"]:
        buffer = value.as_buffer()
        rows, at = buffer.size // width, 0
        for column, kind in zip(found, kinds, strict=True):
            column.append(np.frombuffer(buffer, dtype=kind, count=rows, offset=at))
            at += rows * np.dtype(kind).itemsize
    return [np.concatenate(c) if c else np.zeros(0, k) for c, k in zip(found, kinds, strict=True)]


def _later(hashes: np.ndarray, checks: np.ndarray, ids: np.ndarray):
    """Order windows by hash and id; mark each one's first row and those after a smaller id."""
    order = np.lexsort((ids, checks, hashes))
    h, c, i = hashes[order], checks[order], ids[order]
    first = np.ones(len(h), dtype=bool)
    first[1:] = (h[1:] != h[:-1]) | (c[1:] != c[:-1])
    owner = i[first][np.cumsum(first) - 1] if len(h) else i
    return order, first, i > owner


def _part_of(ids: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(ids.astype(np.int64).view(np.uint64)) % np.uint64(parts)).astype(np.int32)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   window: int = WINDOW, max_slots: int = MAX_SLOTS) -> DataFrame:
    """Return ``doc_id, text, n_words, n_removed``, one row for each row of ``docs``.

    ``text`` holds the words kept, joined by one space.  A null text has no
    words and an empty result.  Rows with the same id are not earlier than one
    another; a null id counts as smaller than all others.  Other columns of
    ``docs`` are ignored, whatever their names.
    """
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("id"),
                       F.col(text).alias("text"))
    spark = docs.sparkSession
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = _sketch_slots(text_bytes, max_slots)
    parts = int(text_bytes // GROUP_BYTES) + 1
    sketch = spark.sparkContext.broadcast(repeated_slots(docs, window, slots))

    def candidates(batches):
        for rows, texts in text_blocks(batches, "text"):
            windows = Windows(texts, window)
            if not windows.any():
                continue
            anchors, _ = windows.anchors()
            first, second = slots_of(anchors, slots)
            at = np.flatnonzero(windows.inside & _is_set(sketch.value[0], first)
                                & _is_set(sketch.value[1], second))
            ids = rows["id"].to_numpy()[windows.words.owner()[at]]
            hashes, checks = windows.hashes()[at], windows.second_hashes()[at]
            order, leads, later = _later(hashes, checks, ids)
            hashes, checks, ids = hashes[order], checks[order], ids[order]
            yield _packed(0, (hashes[leads] % np.uint64(parts)).astype(np.int32), parts,
                          [hashes[leads], ids[leads], checks[leads]])
            yield _packed(1, _part_of(ids[later], parts), parts, [hashes[later], ids[later]])

    def settle(key, table):
        if key[0].as_py():
            return table.select(["part", "data"])
        hashes, ids, checks = _unpacked(table, ["<u8", "<i8", "<u4"])
        order, _, later = _later(hashes, checks, ids)
        found = order[later]
        return pa.Table.from_batches([_packed(0, _part_of(ids[found], parts), parts,
                                              [hashes[found], ids[found]])]) \
            .select(["part", "data"])

    def rewrite(texts_of, found):
        hashes, ids = _unpacked(found, ["<u8", "<i8"])
        order = np.argsort(ids, kind="stable")
        hashes, ids = hashes[order], ids[order]
        out = []
        for rows, texts in text_blocks(texts_of.to_batches(), "text"):
            windows = Windows(texts, window)
            own = windows.hashes()
            own[~windows.inside] = 0
            kept, sizes, removed = [], [], []
            for i, (doc, body) in enumerate(zip(rows["id"].to_pylist(), texts, strict=True)):
                begin, count = int(windows.words.first[i]), int(windows.words.counts[i])
                h = own[begin:begin + max(0, count - window + 1)]
                again = np.ones(len(h), dtype=bool)
                again[np.unique(h, return_index=True)[1]] = False
                lo, hi = np.searchsorted(ids, [doc, doc + 1]) if doc < (1 << 63) - 1 \
                    else (np.searchsorted(ids, doc), len(ids))
                if lo < hi:
                    again |= np.isin(h, hashes[lo:hi])
                words = body.split()
                if again.any():
                    change = np.zeros(count + 1, dtype=np.int32)
                    starts = np.flatnonzero(again)
                    change[starts] += 1
                    change[starts + window] -= 1
                    words = list(compress(words, np.cumsum(change)[:-1] == 0))
                kept.append(b" ".join(words))
                sizes.append(count)
                removed.append(count - len(words))
            out.append(pa.RecordBatch.from_pydict({
                "id": rows["id"], "text": pa.array(kept, pa.binary()).cast(pa.string()),
                "n_words": pa.array(sizes, pa.int64()),
                "n_removed": pa.array(removed, pa.int64())}))
        return pa.Table.from_batches(out, pa.schema([
            ("id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()),
            ("n_removed", pa.int64())]))

    def dealt(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(_part_of(batch["id"].to_numpy(), parts), pa.int32())],
                names=["id", "text", "part"])

    repeats = (docs.mapInArrow(candidates, "kind int, part int, data binary")
               .groupBy("kind", "part").applyInArrow(settle, "part int, data binary"))
    whole = docs.mapInArrow(dealt, "id long, text string, part int")
    result = (whole.groupBy("part").cogroup(repeats.groupBy("part"))
              .applyInArrow(rewrite, "id long, text string, n_words long, n_removed long"))
    return result.select(F.nullif("id", F.lit(NO_ID)).alias(doc_id), F.col("text").alias(text),
                         "n_words", "n_removed")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document, as word counts and a SHA-256 of the kept text."""
    kept = remove_repeats(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed",
                       F.sha2(F.col("text"), 256).alias("kept_sha256"))
