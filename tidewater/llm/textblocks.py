"""Vectorised reading of text columns inside Arrow tasks.

A :class:`TextBlock` views the UTF-8 bytes of a run of rows as one numpy array, so
word boundaries, word hashes and n-gram hashes of thousands of texts are computed in
a few array passes.  Blocks are cut by bytes, which bounds a task's memory by the
block size or by one text, whichever is larger.  NULL texts read as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
BLOCK_ROWS = 4096
#: Low bits of a hash that survive when a row number of a block is put above them.
HASH_BITS = 52
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that any of their bits can be used."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, BLOCK_BYTES + 1)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, _BASE_INVERSE, np.uint64)
        up[0] = down[0] = 1
        _powers, _inverses = np.cumprod(up), np.cumprod(down)
    return _powers[:n], _inverses


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased."""
    return _LOWER[data]


class TextBlock:
    """The texts of some rows as one byte array; row ``i`` is ``data[offsets[i]:offsets[i+1]]``."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        raw = texts.buffers()[2]
        whole = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.rows = len(texts)

    def spans(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs where ``inside`` holds; no run crosses two texts."""
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = self.offsets[:-1][self.offsets[1:] > self.offsets[:-1]]
        first[edges] = inside[edges]
        tails = self.offsets[1:][self.offsets[1:] > self.offsets[:-1]] - 1
        last[tails] = inside[tails]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def in_words(self) -> np.ndarray:
        """Whether each byte belongs to a word."""
        return ~_WHITE[self.data]

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """Runs of anything but blanks and the control characters 9 to 13."""
        return self.spans(self.in_words())

    def per_row(self, starts: np.ndarray) -> np.ndarray:
        """For each row, the index of its first span; one more value closes the last row."""
        return np.searchsorted(starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each span's bytes, the same wherever the span stands."""
        data = self.data if data is None else data
        up, down = _power_tables(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
        return mix64((sums[ends] - sums[starts]) * down[starts])

    def count_per_row(self, marked: np.ndarray) -> np.ndarray:
        """How many of each row's bytes are marked."""
        return np.diff(np.searchsorted(np.flatnonzero(marked), self.offsets))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in order."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def ngram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that start at each word; the last ``size - 1`` are left out."""
    n = max(0, len(words) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix64(total)


def blocks(batches: Iterator[pa.RecordBatch], column: str, size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Cut record batches into pieces of bounded text size, each with its text block."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
        total, begin = np.cumsum(sizes), 0
        while begin < len(sizes):
            before = total[begin - 1] if begin else 0
            end = int(np.searchsorted(total, before + size, "right"))
            end = min(max(end, begin + 1), begin + BLOCK_ROWS)
            piece = batch.slice(begin, end - begin)
            yield piece, TextBlock(piece.column(column))
            begin = end
