"""Hashes of words, shingles and lines for whole batches of texts, with numpy.

The functions work on the bytes of an Arrow string column. Spark deals out the texts; nothing here
looks at more than one batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at a time; a longer text goes alone.
_CHUNK = 1 << 19
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 ... base**n modulo 2**64; kept and lengthened as needed."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        steps = np.full(max(n, _CHUNK) + 1, base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Texts:
    """Some consecutive texts of a column as one run of bytes.

    ``first`` is the index of the first text in its column, ``offsets`` bounds the texts.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int):
        self.data, self.offsets, self.first = data, offsets, first
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each span; equal bytes have equal hashes."""
        n = len(self.data)
        if self._sums is None:
            self._sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(_CODES[self.data] * _power_table(_BASE, n)[:n], out=self._sums[1:])
        spans = (self._sums[ends] - self._sums[starts]) * _power_table(_INVERSE, n)[starts]
        return mixed(spans + (ends - starts).astype(np.uint64))

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text (counted from 0) of every run of characters between white space."""
        solid = np.zeros(len(self.data) + 1, dtype=bool)
        solid[:-1] = ~SPACE[self.data]
        begins = np.zeros(len(solid), dtype=bool)
        begins[self.offsets] = True
        before = np.concatenate(([False], solid[:-1]))
        starts = np.flatnonzero(solid & (~before | begins))
        ends = np.flatnonzero(before & (~solid | begins))
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text of every run of ``width`` words; a shorter text is one shingle by itself."""
        starts, ends, text = self.words()
        word = self.hash_spans(starts, ends)
        n = len(word)
        total, run = np.zeros(n, dtype=np.uint64), np.zeros(n, dtype=np.int64)
        for k in range(min(width, n)):
            same = np.zeros(n, dtype=bool)
            same[: n - k] = text[k:] == text[: n - k] if k else True
            at = np.flatnonzero(same)
            total[at] = mixed(total[at] + word[at + k])
            run[at] += 1
        first = np.ones(n, dtype=bool)
        first[1:] = text[1:] != text[:-1]
        use = (run == width) | first
        return total[use], text[use]


def chunks(column: pa.Array | pa.ChunkedArray, lower: bool = True) -> Iterator[Texts]:
    """The texts of a string column in pieces of bounded size; a null is an empty text.

    ``lower`` turns A-Z into a-z.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + _CHUNK, side="right")) - 1)
        part = data[bounds[begin]:bounds[end]]
        yield Texts(_LOWER[part] if lower else part, bounds[begin:end + 1] - bounds[begin], begin)
        begin = end
