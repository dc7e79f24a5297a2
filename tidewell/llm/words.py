"""Words of many texts at once, as numpy arrays inside Spark tasks.

A word is a maximal run of bytes other than space and ``\\t \\n \\v \\f \\r``, unless a caller
names other bytes that end words; texts are UTF-8.
Texts are taken in chunks of bounded size, so memory follows the longest text, not the
batch. Words and word windows are identified by 64-bit polynomial hashes that are the same
in every task; within one text or one pair of texts a clash is practically excluded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODE = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(29))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """n+1 prefix sums of a polynomial hash over ``codes``; see ``range_hashes``."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * powers(_BASE, len(codes)), out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each range [start, end), independent of where the range stands."""
    return mix((sums[end] - sums[start]) * powers(_INVERSE, len(sums))[start])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODE[data]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece come to about ``CHUNK_BYTES``."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes.astype(np.int64)) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


class Texts:
    """The texts of one chunk and their words.

    ``data``: all bytes; ``offsets``: where each text starts, and the end; ``start``, ``end``:
    byte range of each word; ``first``: index of each text's first word, and the word count.
    """

    def __init__(self, column: pa.Array, lower: bool = False, breaks: np.ndarray = _SPACE):
        raw = pc.fill_null(column, "").cast(pa.large_binary())
        offsets = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
        body = raw.buffers()[2]
        data = np.frombuffer(body, np.uint8)[offsets[0]:offsets[-1]] if body is not None else np.zeros(0, np.uint8)
        self.data = _LOWER[data] if lower else data
        self.offsets = offsets - offsets[0]
        inside = ~breaks[self.data]
        n = len(inside)
        before = np.zeros(n, bool)
        before[1:] = inside[:-1]
        before[self.offsets[:-1][self.offsets[:-1] < n]] = False
        after = np.zeros(n, bool)
        after[:-1] = inside[1:]
        after[self.offsets[1:][self.offsets[1:] > 0] - 1] = False
        self.start = np.flatnonzero(inside & ~before)
        self.end = np.flatnonzero(inside & ~after) + 1
        self.first = np.searchsorted(self.start, self.offsets)
        self.n_words = np.diff(self.first)
        self._breaks = breaks

    def words(self) -> pa.Array:
        """All words, as bytes."""
        offsets = np.concatenate([[0], np.cumsum(self.end - self.start)]).astype(np.int64)
        letters = self.data[~self._breaks[self.data]]
        return pa.Array.from_buffers(pa.large_binary(), len(self.start), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])

    def word_hashes(self) -> np.ndarray:
        return range_hashes(prefix_hashes(byte_codes(self.data)), self.start, self.end)

    def window_hashes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all ``size``-word windows, and where each text's windows begin (n+1 values)."""
        return windows(self.word_hashes(), self.first, size)


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size``-word windows inside each text, texts being ``first``'s ranges of ``words``."""
    count = np.maximum(np.diff(first) - size + 1, 0)
    begins = np.concatenate([[0], np.cumsum(count)])
    if not begins[-1]:
        return np.zeros(0, np.uint64), begins
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + words[i:i + len(total)]
    return mix(total[window_starts(first, begins)]), begins


def window_starts(first: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Index of the first word of every window that ``windows`` returned."""
    return np.repeat(first[:-1] - begins[:-1], np.diff(begins)) + np.arange(begins[-1])


FILTER_BITS = 1 << 24


def filter_bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS.bit_length() + 1)).astype(np.int64)


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes can be among those that ``bits`` was made of; the others are not."""
    bit = filter_bit(hashes)
    return (bits[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)


def _set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    bits = np.zeros(FILTER_BITS, bool)
    for batch in batches:
        bits[filter_bit(batch.column(0).to_numpy().view(np.uint64))] = True
    yield pa.record_batch([pa.array([np.packbits(bits).tobytes()])], ["bits"])


def filter_bits(hashes: DataFrame) -> np.ndarray:
    """A bit map (2 MB, however many rows) of a column of long hashes."""
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part in hashes.coalesce(8).mapInArrow(_set_bits, "bits binary").collect():
        bits |= np.frombuffer(part["bits"], np.uint8)
    return bits


def as_long(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return h.view(np.int64)


def lists(values: np.ndarray, begins: np.ndarray) -> pa.Array:
    """An array column whose row i holds values[begins[i]:begins[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values))
