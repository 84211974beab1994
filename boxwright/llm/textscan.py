"""Whole columns of text as NumPy arrays: words and their hashes without a loop per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEED = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _SEED.integers(1, 2**64, 256, dtype=np.uint64)
# An odd base has an inverse modulo 2**64, which shifts a hash to position 0.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``size`` at least."""
    have = _powers.get(base)
    if have is None or len(have) < size:
        steps = np.full(1 << max(16, int(size).bit_length()), base, np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 18) -> np.ndarray:
    """64-bit hashes of ``values[start:end]`` for ascending spans, taken from running sums."""
    out = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), block):
        a, b = starts[i:i + block], ends[i:i + block]
        low, high = int(a[0]), int(b[-1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[low:high] * _power(_BASE, high - low)[:high - low], out=sums[1:])
        out[i:i + block] = (sums[b - low] - sums[a - low]) * _power(_INVERSE, high - low)[a - low]
    return mix(out + (ends - starts).astype(np.uint64))


def texts_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and their ``n + 1`` offsets; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
WHITE = np.zeros(256, bool)
WHITE[[32, 9, 10, 11, 12, 13]] = True


class Words(NamedTuple):
    """Words of many documents in order; document ``d`` has words ``first[d]`` to ``first[d + 1]``."""

    hashes: np.ndarray
    first: np.ndarray


def words_of(column: pa.Array, breaks: np.ndarray = WHITE) -> Words:
    """Hashes of all words with A-Z in lower case; ``breaks`` marks the bytes between words."""
    data, offsets = texts_of(column)
    data = _LOWER[data]
    gap = np.ones(len(data) + 1, bool)
    np.take(breaks, data, out=gap[:-1])
    # A word starts after a gap or at a new text and ends before one.
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    before = np.ones(len(data) + 1, bool)
    before[1:] = gap[:-1]
    starts = np.flatnonzero(~gap & (before | new_text))
    ends = np.flatnonzero(~before & (gap | new_text))
    hashes = span_hashes(_BYTE[data], starts, ends) if len(data) < 1 << 22 else _in_parts(data, starts, ends)
    return Words(hashes, np.searchsorted(starts, offsets))


def _in_parts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, block: int = 1 << 18) -> np.ndarray:
    out = np.empty(len(starts), np.uint64)
    for i in range(0, len(starts), block):
        a, b = starts[i:i + block], ends[i:i + block]
        out[i:i + block] = span_hashes(_BYTE[data[a[0]:b[-1]]], a - a[0], b - a[0])
    return out
