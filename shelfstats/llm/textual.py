"""Words of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  :class:`Words` cuts a block of texts into words and
gives every run of ``k`` consecutive words a 64-bit hash, in a handful of
passes over the bytes and without a Python loop over the words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

WORD_SQL = r"[^\x20\x09-\x0D]+"
BLOCK_BYTES = 2_000_000

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for ``i`` below ``n``; base is odd."""
    known = _powers.get(base)
    if known is None or len(known[0]) < n:
        size = max(n, 1 << 16)
        inverse = pow(base, -1, 1 << 64)
        both = []
        for b in (base, inverse):
            steps = np.full(size, b, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        known = _powers[base] = (both[0], both[1])
    return known[0][:n], known[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection, so nothing merges)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """A hash of each ``values[start:end]``, equal for equal runs wherever they lie."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


class Words:
    """The words of a block of UTF-8 texts.

    ``start`` and ``end`` are byte positions in ``buffer``; words of text ``i``
    are those from ``first[i]`` up to ``first[i + 1]``.
    """

    def __init__(self, texts: list[bytes]):
        self.buffer = b" ".join(texts) + b" "
        self.bytes = np.frombuffer(self.buffer, dtype=np.uint8)
        edge = np.flatnonzero(np.diff(_IS_SPACE[self.bytes], prepend=True))
        self.start, self.end = edge[0::2], edge[1::2]
        sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        self.text_at = np.concatenate([[0], np.cumsum(sizes + 1)])
        self.first = np.searchsorted(self.start, self.text_at)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.start)

    def hashes(self, base: int = 0x9E3779B97F4A7C15) -> np.ndarray:
        """One 64-bit hash per word."""
        return run_hashes(self.bytes.astype(np.uint64) + np.uint64(1), self.start, self.end, base)

    def window_hashes(self, word_hashes: np.ndarray, k: int,
                      base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
        """A hash of the ``k`` words from each word on; see :meth:`whole` for which count."""
        at = np.arange(max(0, len(self) - k + 1))
        return run_hashes(word_hashes, at, at + k, base)

    def whole(self, k: int) -> np.ndarray:
        """For each window of :meth:`window_hashes`, whether it lies within one text."""
        n = max(0, len(self) - k + 1)
        inside = np.ones(n, dtype=bool)
        for back in range(1, k):
            cut = self.first[1:-1] - back
            inside[cut[(cut >= 0) & (cut < n)]] = False
        return inside

    def owner(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def blocks(sizes: Iterable[int], most: int = BLOCK_BYTES) -> Iterator[slice]:
    """Cut consecutive items into blocks of about ``most`` bytes, one item at least."""
    begin, held, i = 0, 0, -1
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield slice(begin, i)
            begin, held = i, 0
        held += size
    if i >= begin:
        yield slice(begin, i + 1)


def encoded(column) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8; a null text is empty."""
    import pyarrow as pa

    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def text_blocks(batches, text: str = "text"):
    """Yield ``(rows, texts)`` for blocks of Arrow batches with a bounded size."""
    import pyarrow.compute as pc

    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False)
        for part in blocks(sizes.tolist()):
            rows = batch.slice(part.start, part.stop - part.start)
            yield rows, encoded(rows[text])
