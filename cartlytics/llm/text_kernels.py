"""NumPy kernels over the UTF-8 bytes of Arrow string columns.

A column's texts lie in one buffer. The kernels walk it in slices of whole
texts of about ``SLICE_BYTES``, so that temporary arrays stay small however
many rows a batch holds; one longer text forms a slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_TEXTS = 1 << 12
TABLE_SIZE = 4 * SLICE_BYTES  # powers that a worker keeps at most

_ODD = np.uint64(0x9E3779B97F4A7C15)
_TABLES: dict[str, np.ndarray] = {}


def hand_back_memory() -> None:
    """Return freed memory to the system; workers are reused and would keep the most that any task has needed."""
    for name in [n for n, table in _TABLES.items() if len(table) > TABLE_SIZE]:
        del _TABLES[name]  # made for one long text
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems only
    if trim:
        trim(0)


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    n = len(column)
    _, where, data = column.buffers()
    if n == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(n + 1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(where, width)[column.offset:column.offset + n + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, size: int = SLICE_BYTES, texts: int = SLICE_TEXTS) -> Iterator[tuple[int, int]]:
    """Row ranges [lo, hi) of at most ``texts`` texts with about ``size`` bytes together."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, side="right")) - 1)
        hi = min(hi, lo + texts, n)
        yield lo, hi
        lo = hi


def text_slices(column: pa.Array, size: int = SLICE_BYTES,
                texts: int = SLICE_TEXTS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Each slice's row range, bytes and offsets (from 0)."""
    data, offsets = utf8_bytes(column)
    for lo, hi in slices(offsets, size, texts):
        yield lo, hi, data[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
    hand_back_memory()


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Lookup table that is true for bytes within the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z as a-z; all other bytes unchanged."""
    return data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte ranges of the maximal runs of ``letters``; words never span texts.

    Returns starts, stops and, for each text, the index of its first word
    (one entry more than texts).
    """
    inside = letters[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    for flags, edge in ((begins, offsets[:-1][filled]), (ends, offsets[1:][filled] - 1)):
        flags[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(name: str, base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64, kept per worker; those for long texts only until the batch ends."""
    known = _TABLES.get(name)
    if known is None or len(known) < n:
        size = 1 << max(n - 1, SLICE_BYTES).bit_length()  # doubled, so that growing texts rarely make a new table
        known = np.full(size, np.uint64(base))
        known[0] = 1
        _TABLES[name] = known = np.cumprod(known, out=known)
    return known[:n]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash of the bytes; ``range_hashes`` reads ranges off it."""
    values = _TABLES.get("bytes")
    if values is None:
        values = _TABLES["bytes"] = mixed(np.arange(1, 257, dtype=np.uint64) * _ODD)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _powers("up", int(_ODD), len(data)), out=total[1:])
    return total


def range_hashes(prefix: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal ranges have equal hashes wherever they lie."""
    down = _powers("down", pow(int(_ODD), -1, 1 << 64), len(prefix))
    return mixed((prefix[stops] - prefix[starts]) * down[starts])


def spread_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes of all ranges [start, start + size), one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)
