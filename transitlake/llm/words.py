"""Words of many texts at once: numpy kernels over the UTF-8 bytes of an Arrow string column.

A word is a run of bytes other than space and the control characters 09 to 0D, with A-Z read as
a-z.  All separators are single ASCII bytes, so splitting bytes equals splitting characters.  A
word is named by a 64-bit hash, a polynomial over its bytes that one running sum yields for all
words of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 19  # texts are worked on in pieces of about this size, which stay in the cache

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones((2, 1), np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse, modulo 2**64 (kept and grown per process)."""
    global _powers
    if _powers.shape[1] <= n:
        size = max(2 * n, PIECE_BYTES * 2) + 1
        table = np.ones((2, size), np.uint64)
        table[0, 1:], table[1, 1:] = np.uint64(_BASE), np.uint64(_INVERSE)
        _powers = np.cumprod(table, axis=1, dtype=np.uint64)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection, so different values stay different)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    h ^= h >> np.uint64(32)
    return h


def span_hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal spans have equal hashes wherever they stand."""
    power, inverse = _power_tables(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return mix((total[ends] - total[begins]) * inverse[begins])


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and the place of each given value among them."""
    order = np.argsort(values)
    ranked = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    place = np.empty(len(values), np.int64)
    place[order] = np.cumsum(new) - 1
    return ranked[new], place


class HashTable:
    """Numbers by 64-bit key, looked up for whole arrays at once (open addressing, one step at a time)."""

    def __init__(self, room: int):
        self._bits = max(4, (3 * room).bit_length())
        self._keys = np.zeros(1 << self._bits, np.uint64)
        self._values = np.full(1 << self._bits, -1, np.int32)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add keys that are distinct and not in the table yet."""
        keys, slots, last = keys.astype(np.uint64), self._slots(keys.astype(np.uint64)), len(self._keys) - 1
        values = values.astype(np.int32)
        while len(keys):
            free = self._values[slots] < 0
            self._keys[slots[free]], self._values[slots[free]] = keys[free], values[free]
            lost = self._keys[slots] != keys
            lost |= self._values[slots] != values
            keys, values, slots = keys[lost], values[lost], slots[lost] + 1 & last

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key, -1 where there is none."""
        keys, last = keys.astype(np.uint64), len(self._keys) - 1
        slots = self._slots(keys)
        out = self._values[slots]
        wrong = np.flatnonzero((self._keys[slots] != keys) & (out >= 0))
        out[wrong] = -1
        slots, keys = slots[wrong], keys[wrong]
        while len(wrong):
            slots = slots + 1 & last
            value = self._values[slots]
            hit = (self._keys[slots] == keys) & (value >= 0)
            out[wrong[hit]] = value[hit]
            on = ~hit & (value >= 0)
            wrong, slots, keys = wrong[on], slots[on], keys[on]
        return out


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and the offset of each text (one more at the end).  Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_large_string(column.type):
        column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def pieces(offsets: np.ndarray, size: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``size`` bytes each; a longer text is a range of its own."""
    n, first = len(offsets) - 1, 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the given texts in order, and how many words each text has."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets) - 1, np.int64)
    inside = np.empty(n + 1, bool)
    np.logical_not(_BLANK[data], out=inside[:n])
    inside[n] = False
    begins = inside[:n].copy()
    begins[1:] &= ~inside[:n - 1]
    ends = inside[:n] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    return span_hashes(_LOWER[data], begins, ends + 1), np.diff(np.searchsorted(begins, offsets))


def per_piece(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first text, last text, word hashes, words per text) for each piece of a text column."""
    data, offsets = text_bytes(column)
    for first, last in pieces(offsets):
        part = offsets[first:last + 1]
        yield first, last, *word_hashes(data[part[0]:part[-1]], part - part[0])
