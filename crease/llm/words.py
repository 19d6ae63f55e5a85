"""Words and word shingles of UTF-8 texts, hashed in bulk with numpy.

Functions here work on the buffers of one Arrow batch inside a task.  A word
is a maximal run of bytes other than space and ``\\t\\n\\v\\f\\r``; a null text
counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C1B)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CODES = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the n + 1 offsets between them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    ends = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), ends


def chunks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about one megabyte.

    Yields first and last row, the bytes, and their offsets from 0, so that
    the arrays computed from a run stay small whatever the batch holds.
    """
    data, ends = text_buffers(column)
    i, n = 0, len(ends) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + _CHUNK_BYTES, "right")) - 1)
        j = min(j, n)
        yield i, j, data[ends[i] : ends[j]], ends[i : j + 1] - ends[i]
        i = j


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE, _CHUNK_BYTES), _powers(_INVERSE, _CHUNK_BYTES)


def word_spans(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word and the row it belongs to."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    cuts = ends[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] |= inside[cuts + 1]
    last[cuts - 1] |= inside[cuts]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(ends, starts, "right") - 1


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, lower: bool) -> np.ndarray:
    """A 64-bit hash of each word; ``lower`` folds A-Z to a-z."""
    n = len(data)
    powers, inverses = (_POWERS[:n], _INVERSES) if n <= _CHUNK_BYTES else (_powers(_BASE, n), _powers(_INVERSE, n))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _CODES)[data] * powers, out=sums[1:])
    return mix((sums[stops] - sums[starts]) * inverses[starts] if len(starts) else np.zeros(0, np.uint64))


def runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` neighbouring words."""
    n = max(0, len(hashes) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out * _BASE + hashes[k : k + n])
    return out


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct ``size``-word shingles of every text.

    A text with fewer words gives its whole word sequence as one shingle; one
    without words gives an empty set.
    """
    for i, j, data, ends in chunks(column):
        starts, stops, rows = word_spans(data, ends)
        hashes = word_hashes(data, starts, stops, lower=True)
        bounds = np.searchsorted(rows, np.arange(j - i + 1))
        shingles = runs(hashes, size)
        for k in range(j - i):
            a, b = int(bounds[k]), int(bounds[k + 1])
            if b - a >= size:
                yield i + k, np.unique(shingles[a : b - size + 1])
            else:
                yield i + k, runs(hashes[a:b], b - a) if b > a else hashes[:0]
