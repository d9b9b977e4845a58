"""Vectorised text scanning for Arrow batches: words, spans and their hashes.

White space is space, tab, line feed, vertical tab, form feed and carriage
return everywhere in this package; every other byte belongs to a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: One random odd-free 64-bit value per byte and the base of the polynomial hash.
BYTE_VALUE = np.random.default_rng(20250701).integers(0, 2**64, 256, dtype=np.uint64)
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of text that are scanned at once, so that the arrays stay in the CPU's cache.
SLICE_BYTES = 1 << 19


def powers(n: int) -> np.ndarray:
    """BASE to the power 0 .. n-1, modulo 2**64."""
    p = np.full(n, BASE, dtype=np.uint64)
    p[:1] = 1
    return np.multiply.accumulate(p)


POWERS = powers(4096)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes.

    Yields ``(first row, row after the last, bytes, offsets)``; a null text
    counts as empty, and a text longer than the limit comes alone.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in texts.chunks] or [pa.array([], pa.large_string())])
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of every word, in order."""
    inside = ~WHITE[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    borders = offsets[1:-1]
    borders = borders[borders < len(data)]
    opens[borders] = inside[borders]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    borders = borders[borders > 0] - 1
    closes[borders] = inside[borders]
    starts = np.flatnonzero(opens)
    ends = np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each non-empty, non-overlapping span of bytes."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    within = np.arange(before[-1] + sizes[-1]) - np.repeat(before, sizes)
    table = POWERS if sizes.max() <= len(POWERS) else powers(int(sizes.max()))
    values = BYTE_VALUE[data[np.repeat(starts, sizes) + within]] * table[within]
    return mix(np.add.reduceat(values, before) ^ sizes.astype(np.uint64))


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of n neighbours; result i covers i .. i+n-1."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, dtype=np.uint64)
    for k in range(n if size else 0):
        out *= BASE
        out += hashes[k : k + size]
    return mix(out)
