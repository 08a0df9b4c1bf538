"""Near-duplicate documents by SimHash and vantage-point trees.

A document's fingerprint has a bit set where over half of its shingles' hashes
have it set.  Documents whose fingerprints differ in few bits are linked, and
linked documents, directly or through others, form one component.

Equal fingerprints are merged first.  A vantage-point tree, built from a
sample, then splits the distinct ones by their distance from chosen
fingerprints.  At each branch those within the search radius of the border go
both ways, since the triangle inequality rules out links to all others; so
every linked pair meets in at least one leaf.  A leaf with many fingerprints
is cut into blocks, and each pair of blocks is compared in a task of its own.
Leaves return only links that join separate groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.llm.components import smallest_reachable
from shelfstats.llm.storage import hash_sample, stored
from shelfstats.llm.textual import text_blocks
from shelfstats.sources.tables import read_table

SHINGLE = 3
MAX_BITS = 2
SAMPLE = 100_000
LEAF = 4_000
BLOCK = 8_000
SEED = 42

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def text_fingerprint(text: bytes, shingle: int) -> int:
    """The 64-bit SimHash of a UTF-8 text; 0 if it has no word."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1
    ends = np.cumsum(sizes) - 1
    starts = (ends + 1 - sizes)[:max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts, ends, strict=True)],
                      dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8),
                             axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 shingle: int = SHINGLE) -> DataFrame:
    """Return ``id, print`` for each row; a null text has the fingerprint 0."""

    def of_batches(batches):
        for rows, texts in text_blocks(batches):
            found = np.array([text_fingerprint(t, shingle) for t in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([rows["id"], pa.array(found.view(np.int64))],
                                             names=["id", "print"])

    return (docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
            .mapInArrow(of_batches, "id long, print long"))


class VantageTree:
    """Splits fingerprints by distance; ``leaves`` says where each has to be compared."""

    def __init__(self, sample: np.ndarray, radius: int, leaf: int, seed: int = 1):
        self.radius, self.leaf = radius, leaf
        self.nodes: list[tuple[int, int, int, int]] = []
        self.random = np.random.default_rng(seed)
        self._grow(sample)

    def _grow(self, prints: np.ndarray) -> int:
        """Add a subtree and return its number; a leaf is a node without branches."""
        at = len(self.nodes)
        self.nodes.append((0, -1, -1, -1))
        if len(prints) <= self.leaf:
            return at
        best = None
        for point in self.random.choice(prints, size=12):
            counts = np.bincount(np.bitwise_count(prints ^ point), minlength=65)
            near = np.cumsum(counts)
            for border in range(64):
                inside = int(near[border])
                shared = inside - int(near[border - self.radius]) if border >= self.radius else inside
                larger = max(inside, len(prints) - inside + shared)
                # The work left is about quadratic in the sizes of the branches.
                work = inside ** 2 + (len(prints) - inside + shared) ** 2
                if larger < 0.95 * len(prints) and (best is None or work < best[0]):
                    best = (work, int(point), border)
        if best is None:
            return at
        _, point, border = best
        distance = np.bitwise_count(prints ^ np.uint64(point))
        near_node = self._grow(prints[distance <= border])
        far_node = self._grow(prints[distance.astype(np.int16) > border - self.radius])
        self.nodes[at] = (point, border, near_node, far_node)
        return at

    def leaves(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf reached, with the positions of the fingerprints that belong there."""
        waiting = [(0, np.arange(len(prints)))]
        while waiting:
            node, at = waiting.pop()
            point, border, near_node, far_node = self.nodes[node]
            if not len(at):
                continue
            if near_node < 0:
                yield node, at
                continue
            distance = np.bitwise_count(prints[at] ^ np.uint64(point)).astype(np.int16)
            waiting.append((near_node, at[distance <= border]))
            waiting.append((far_node, at[distance > border - self.radius]))


def joining_links(prints: np.ndarray, others: np.ndarray, radius: int) -> np.ndarray:
    """Links between two sets of fingerprints, enough to connect all that are linked.

    Each round takes the smallest group among a fingerprint's neighbours, until
    nothing changes; the result has at most one link for each fingerprint.
    """
    both = np.unique(np.concatenate([prints, others]))
    left, right = np.searchsorted(both, prints), np.searchsorted(both, others)
    rows, columns = [], []
    parent = np.arange(len(both))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    step = max(1, 4_000_000 // max(1, len(right)))
    for at in range(0, len(left), step):
        near = np.bitwise_count(both[left[at:at + step], None] ^ both[None, right]) <= radius
        a, b = np.nonzero(near)
        a, b = left[at:at + step][a], right[b]
        while len(a):
            ra, rb = parent[a], parent[b]
            apart = ra != rb
            a, b = a[apart], b[apart]
            if not len(a):
                break
            for i, j in zip(a[:4096].tolist(), b[:4096].tolist(), strict=True):
                i, j = root(i), root(j)
                if i != j:
                    parent[max(i, j)] = min(i, j)
                    rows.append(i)
                    columns.append(j)
            a, b = a[4096:], b[4096:]
            while (higher := parent[parent] != parent).any():
                parent[higher] = parent[parent[higher]]
    return np.stack([both[rows], both[columns]]) if rows else np.zeros((2, 0), dtype=np.uint64)


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS, sample: int = SAMPLE,
                  leaf: int = LEAF, block: int = BLOCK) -> DataFrame:
    """Return links ``a, b`` between distinct fingerprints ``print`` that connect all linked ones.

    ``sample`` bounds the fingerprints from which the tree is built; every
    fingerprint is placed and compared.
    """
    total = prints.count()
    seen = hash_sample(prints, "print", sample).toPandas()["print"].to_numpy(np.int64)
    tree = VantageTree(seen.view(np.uint64), max_bits, max(16, leaf * len(seen) // max(1, total)))

    def place(batches):
        for batch in batches:
            own = batch["print"].to_numpy().view(np.uint64)
            for node, at in tree.leaves(own):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), node, dtype=np.int32)),
                     pa.array(own[at].view(np.int64))], names=["leaf", "print"])

    placed = stored(prints.mapInArrow(place, "leaf int, print long"), "simhash-leaves")
    cuts = {r.leaf: -(-r["count"] // block)
            for r in placed.groupBy("leaf").count().where(F.col("count") > block).collect()}

    def deal(batches):
        for batch in batches:
            leaf, own = batch["leaf"].to_numpy(), batch["print"].to_numpy()
            blocks = np.array([cuts.get(k, 1) for k in leaf.tolist()], dtype=np.int64)
            mine = (own.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) \
                .astype(np.int64) % blocks
            for other in range(int(blocks.max(initial=1))):
                at = np.flatnonzero(blocks > other)
                low, high = np.minimum(mine[at], other), np.maximum(mine[at], other)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(leaf[at]), pa.array(low), pa.array(high),
                     pa.array(mine[at] == low), pa.array(own[at])],
                    names=["leaf", "low", "high", "left", "print"])

    def compare(table: pa.Table) -> pa.Table:
        own, left = table["print"].to_numpy().view(np.uint64), table["left"].to_numpy()
        alone = table["low"][0].as_py() == table["high"][0].as_py()
        a, b = joining_links(own[left], own if alone else own[~left], max_bits).view(np.int64)
        return pa.table({"a": a, "b": b})

    return (placed.mapInArrow(deal, "leaf int, low long, high long, left boolean, print long")
            .groupBy("leaf", "low", "high").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id``, one row for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links.  Null
    and empty texts have the fingerprint 0 and are linked like any other.  A
    row with a null id is linked too, but never names a component unless all
    ids in it are null.  Other columns are ignored.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle), "simhash-prints")
    classes = stored(prints.groupBy("print").agg(F.min("id").alias("first_id")), "simhash-classes")
    links = stored(linked_prints(classes.select("print"), max_bits), "simhash-links")
    groups = smallest_reachable(links)
    named = classes.join(groups.withColumnRenamed("node", "print"), "print", "left") \
        .select("print", "first_id", F.coalesce("component", "print").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(firsts, "component").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(doc_id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        "component_id")


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component, the smallest id stays.

    Rows that share an id are one document and stay or go together.  Rows with
    a null id stay, since nothing tells them apart.
    """
    found = near_duplicates(docs, doc_id, **options)
    gone = stored(found.where(F.col(doc_id) != F.col("component_id")).select(doc_id), "simhash-gone")
    return docs.join(gone, doc_id, "left_anti").select(docs.columns)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the component of near duplicates it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
