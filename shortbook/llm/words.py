"""Vectorised hashing of words and word shingles over Arrow text columns.

Texts are read as UTF-8 bytes straight from the Arrow buffers, so one numpy
pass serves every text of a slice. A-Z count as a-z. A word is a run of bytes
other than space, tab, line feed, vertical tab, form feed and carriage return,
or, in plain words, of ASCII letters and digits and all characters beyond ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at once; a single longer text is hashed whole.
SLICE_BYTES = 1 << 20

# Odd multiplier of the polynomial hash modulo 2**64, and its inverse.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += 1
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_IS_MARK = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes so that every bit depends on all of them."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for factor in (_BASE, _INVERSE):
        row = np.full(size, factor, dtype=np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def text_slices(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, row offsets into them) for slices of about SLICE_BYTES.

    Null texts count as empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1 + column.offset)[column.offset:]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, plain: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and per text the index of its first word (one more at the end)."""
    starts, ends, firsts = word_bounds(data, offsets, plain)
    if not len(starts):
        return np.zeros(0, np.uint64), firsts
    up, down = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[data] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts]), firsts


def word_bounds(data: np.ndarray, offsets: np.ndarray, plain: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of every word, the byte after it, and per text the index of its first word."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = np.empty(len(data) + 2, dtype=bool)
    inside[0] = inside[-1] = False
    np.logical_not((_IS_MARK if plain else _IS_SPACE)[data], out=inside[1:-1])
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_here = inside[1:-1] & ~inside[2:]
    edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    starts_here[edges] = inside[1:-1][edges]
    ends_here[edges - 1] = inside[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts_here), np.flatnonzero(ends_here) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array | pa.ChunkedArray, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct 64-bit hashes of its runs of ``width`` words.

    A text of fewer words has its whole word sequence as its only shingle; a
    text without words has none.
    """
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    for _, data, offsets in text_slices(column):
        words, firsts = word_hashes(data, offsets)
        runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
        for k in range(width):
            runs += words[k:k + len(runs)] * factors[k]
        runs = mix(runs)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            if b - a >= width:
                yield np.unique(runs[a:b - width + 1])
            elif b > a:
                yield mix((words[a:b] * factors[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)


def byte_slices(batch: pa.RecordBatch, column: str, size: int = 4 * SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges whose texts in ``column`` take about ``size`` bytes."""
    sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends, first = np.cumsum(sizes), 0
    while first < len(sizes):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - sizes[first] + size, "right")))
        yield batch.slice(first, last - first)
        first = last
