"""Words of whole Arrow batches as numpy arrays, and 64-bit hashes of them.

A word is a run of bytes other than space and the ASCII controls 9 to 13. No
multi-byte UTF-8 character contains such a byte, so words are found on the raw
bytes of a batch without decoding or looping over documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20  # texts are worked on in slices of about this size; a longer text is a slice of its own

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20_240_101).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the base and of its inverse, modulo 2**64, grown as needed."""

    def __init__(self) -> None:
        self.up = np.ones(1, np.uint64)
        self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of ``values[start:end]`` for every span, equal for equal contents."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of consecutive rows: ``first[i]:first[i + 1]`` are those of row ``i``."""

    row: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)


def slices(column: pa.Array, lower: bool = False, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, bytes and row bounds of consecutive rows; NULL is empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, pa.scalar("", column.type))
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        part = raw[bounds[row] : bounds[end]]
        if lower:
            part = np.where((part >= 65) & (part <= 90), part + np.uint8(32), part)
        yield row, part, bounds[row : end + 1] - bounds[row]
        row = end


def word_slices(column: pa.Array, lower: bool = False, size: int = SLICE_BYTES) -> Iterator[Words]:
    """The words of a text column; ``lower`` turns A-Z into a-z first."""
    for row, data, bounds in slices(column, lower, size):
        inside = np.zeros(len(data) + 1, bool)
        inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
        before = np.zeros(len(data) + 1, bool)
        before[1:] = inside[:-1]
        before[bounds] = False
        starts = np.flatnonzero(inside & ~before)
        last = inside[:-1].copy()
        last[:-1] &= ~inside[1:-1]
        cuts = bounds[1:][bounds[1:] > 0] - 1
        last[cuts] = inside[cuts]
        yield Words(row, data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds))
