"""Bytes, words and rolling hashes of many texts at a time, as numpy arrays.

Texts arrive as Arrow columns; the helpers work on their UTF-8 bytes in blocks of a few
hundred kilobytes, so memory follows the longest text rather than the batch.  All hashes are
polynomials modulo 2**64 with one odd base: equal bytes have equal hashes in every text,
task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
#: Space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """The rows, offsets and bytes of consecutive texts, about `size` bytes at a time; null is empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1)
        end = min(end, len(column))
        yield slice(row, end), offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z, other bytes as they are."""
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(2 * BLOCK_BYTES, 1 << int(size).bit_length()))


def running(data: np.ndarray) -> np.ndarray:
    """Sums from which span_hash() takes the hash of any span of these bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _tables(len(data))[0][:len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of each span of bytes."""
    return mix((sums[ends] - sums[starts]) * _tables(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def words(data: np.ndarray, offsets: np.ndarray, apart: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each run of non-space bytes, and the number of the first word of each text.

    The third array has one more entry than there are texts; words never cross texts.  `apart`
    may mark other bytes that keep words apart.
    """
    inside = ~apart[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    first, last = offsets[:-1][filled], offsets[1:][filled] - 1
    begins[first] = inside[first]
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, A-Z taken as a-z, and the number of the first word of each text."""
    data = lower(data)
    starts, ends, first = words(data, offsets)
    return span_hash(running(data), starts, ends), first


def lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list column: row i holds values[offsets[i]:offsets[i + 1]]."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, kind))
