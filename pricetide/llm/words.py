"""Words of whole text columns as numpy arrays of 64-bit hashes.

A word is a run of digits, letters a-z (A-Z count as lower case) and any
non-ASCII characters. In UTF-8 every byte of a non-ASCII character is above
0x7F, so words can be found on the raw bytes of an Arrow string column, for
thousands of texts at once and without making a Python string per word.

Hashes are polynomial in random per-byte codes: the hash of any byte range
comes from two prefix sums, so words, pieces of words and runs of words cost
a few array operations whatever their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

_BASE = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93

_LOWER = np.zeros(256, np.uint8)
for _b in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _LOWER[_b] = _b
_LOWER[0x41:0x5B] = np.arange(0x61, 0x7B)

_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[0] = 0

_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, up to ``n``."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, 1 << 21)
        _powers[:] = [np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, b, np.uint64))])
                      for b in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _powers


@dataclass
class Words:
    """The words of some consecutive texts. ``row`` counts texts from 0."""

    rows: int
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    prefix: np.ndarray

    def per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def byte_range_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the lower-cased bytes in each range, as ``bytes_hash`` gives it."""
        return mix((self.prefix[end] - self.prefix[start]) * _power_tables(0)[1][start])

    def runs(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``k`` words, and which of them stay in one text."""
        n = max(0, len(self.hash) - k + 1)
        total = np.zeros(n, np.uint64)
        for i in range(k):
            total += self.hash[i:i + n] * np.uint64(pow(_WORD_STEP, i, 1 << 64))
        return mix(total), self.row[:n] == self.row[k - 1:k - 1 + n]


def bytes_hash(text: bytes) -> int:
    """The hash of one byte string (already lower case)."""
    codes = _CODES[np.frombuffer(text, np.uint8)]
    return int(mix(np.array([np.sum(codes * _power_tables(len(text))[0][:len(text)], dtype=np.uint64)]))[0])


def find_words(texts: pa.Array) -> Words:
    """All words of an Arrow string column; NULL has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    low = _LOWER[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = low > 0
    edge = np.zeros(len(raw) + 1, bool)  # a text border also ends a word
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    power, inverse = _power_tables(len(raw) + 1)
    prefix = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_CODES[low] * power[:len(raw)], out=prefix[1:])
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(len(texts), row, start, end, mix((prefix[end] - prefix[start]) * inverse[start]), prefix)


def slices(texts: pa.Array, max_bytes: int = 1 << 21, max_rows: int = 4096) -> Iterator[tuple[int, int]]:
    """(first row, row count) of runs that hold about ``max_bytes`` of text, so
    that working arrays stay small; one longer text is a run of its own."""
    sizes = np.asarray(pa.compute.binary_length(texts).fill_null(0)).astype(np.int64)
    first, held = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if i > first and (held + size > max_bytes or i - first == max_rows):
            yield first, i - first
            first, held = i, 0
        held += size
    if len(sizes) > first:
        yield first, len(sizes) - first
