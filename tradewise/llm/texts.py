"""Texts of an Arrow batch as flat arrays, so that a task works on many texts at once.

Words, lines and windows become spans of one byte array; a rolling hash gives
any span's 64-bit fingerprint in constant time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 19
_FACTOR = np.uint64(0x9E3779B97F4A7C15 | 1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Rolling:
    """Fingerprints of spans of a sequence of 64-bit codes."""

    def __init__(self, codes: np.ndarray):
        global _powers, _inverses
        n = len(codes)
        powers = _powers, _inverses
        if len(_powers) <= n:
            inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
            powers = tuple(np.multiply.accumulate(np.concatenate(
                [np.ones(1, np.uint64), np.full(n * 5 // 4 + 64, f, np.uint64)])) for f in (_FACTOR, inverse))
            if n <= 2 * PIECE_BYTES:  # those of a longer text go when it is done
                _powers, _inverses = powers
        self.inverses = powers[1]
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * powers[0][:n], out=self.sums[1:])

    def span(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start])


class Texts:
    """A column of texts as one byte array; ``starts`` has one offset more than there are texts.

    A NULL text counts as empty.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        if column.null_count:
            column = pc.fill_null(column, "")
        wide = pa.types.is_large_string(column.type)
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64 if wide else np.int32) if offsets else np.zeros(1, np.int64)
        offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        self.data = data[offsets[0]:offsets[-1]]
        if lower:
            self.data = LOWER[self.data]
        self.starts = offsets - offsets[0]
        self.n = len(column)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The number of the text that holds each byte position."""
        return np.searchsorted(self.starts[:-1], positions, "right") - 1

    def per_text(self, owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Count items, or sum whole-number weights, for each text."""
        return np.bincount(owner, weights, self.n).astype(np.int64)

    def words(self, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of bytes that are no separators, within a text."""
        inside = ~separators[self.data]
        if not len(inside):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        edges = self.starts[(self.starts > 0) & (self.starts < len(inside))]
        first[edges] = inside[edges]
        last[edges - 1] = inside[edges - 1]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    def points(self) -> np.ndarray:
        """For each byte offset, the number of code points that start before it."""
        out = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=out[1:])
        return out


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about PIECE_BYTES of text; a longer text stands alone.

    After the last one, memory kept for further batches goes back to the system: a worker process
    outlives its task, and the next job may need the room.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + PIECE_BYTES, "right")))
            yield batch.slice(at, to - at)
            at = to
    pa.default_memory_pool().release_unused()


def groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order that brings equal keys together, and where each run of equals starts (its end included)."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    return order, np.concatenate([[0], np.flatnonzero(ranked[1:] != ranked[:-1]) + 1, [len(keys)]]) \
        if len(keys) else np.zeros(1, np.int64)
