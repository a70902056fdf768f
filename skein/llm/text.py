"""Texts as byte arrays inside tasks: word bounds and rolling hashes, many documents at a time.

Arrow hands a task thousands of texts as one buffer.  The functions here
work on such a buffer as a whole, so the cost per word is a few array
operations and no Python call.  Hashes are polynomials modulo 2**64 over
prefix sums, so the hash of any span takes constant time; they pass through a
bijective mixer before use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once, which bounds the arrays of a task; one longer text is a block of its own.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)

        def series(x: int) -> np.ndarray:
            steps = np.full(size, x, np.uint64)
            steps[0] = 1
            return np.multiply.accumulate(steps)

        _powers = series(_BASE), series(_INVERSE)
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting is much faster here than hashing, as ``np.unique`` does."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Sums that give the hash of any span of ``codes`` (see :func:`span_hashes`)."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers(len(codes))[0][: len(codes)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``start:end``; equal spans have equal hashes wherever they stand."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the offset of each row in them; NULL counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("" if not pa.types.is_binary(column.type) else b"").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


def blocks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut record batches into runs of rows with at most ``BLOCK_BYTES`` of text, or one longer text."""
    for batch in batches:
        raw, at = utf8(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + BLOCK_BYTES, "right")) - 1)
            yield batch.slice(row, end - row), raw[at[row] : at[end]], at[row : end + 1] - at[row]
            row = end


def byte_table(separators: bytes) -> np.ndarray:
    """Lower-cases A-Z and maps separators to 0, for :func:`words`."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 255  # no byte of UTF-8, so free for the code of a NUL that is no separator
    table[65:91] += 32
    table[list(separators)] = 0
    return table


def words(raw: np.ndarray, at: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows in order, and the offset of each row's first word.

    A word is a longest run of bytes that ``table`` doesn't map to 0, within
    one row.
    """
    codes = table[raw]
    inside = codes != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(raw)]
    first[edges] = inside[edges]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = at[1:][at[1:] > 0] - 1
    last[ends] = inside[ends]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return span_hashes(prefix_hashes(codes), start, end), np.searchsorted(start, at)


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` successive items; the last ``n - 1`` positions have none."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * np.uint64(_BASE) + hashes[k : k + count]
    return mix(total)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The position of the first smallest value in every ``width`` successive values."""
    count = len(values) - width + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    n = len(values)
    best = np.arange(n)
    reach = 1  # best[i] is the minimum's position among values[i:i + reach]
    while reach * 2 <= width:
        a, b = best[: n - reach * 2 + 1], best[reach : n - reach + 1]
        best = np.where(values[b] < values[a], b, a)
        reach *= 2
    a, b = best[:count], best[width - reach : width - reach + count]
    return np.where(values[b] < values[a], b, a)
