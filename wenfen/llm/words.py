"""Vectorised hashing of words and word shingles over Arrow text columns.

Words are runs of characters other than space and U+0009 to U+000D; A-Z are
lower-cased. A word's hash is a polynomial over its UTF-8 bytes modulo 2**64,
taken from prefix sums over a whole slice of texts, so no Python code runs per
word. Slices hold about `SLICE_BYTES` of text (one text at least), which bounds
the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: int, n: int) -> np.ndarray:
    """base**0 to base**(n-1) modulo 2**64."""
    return _powers(base, 1 << max(16, int(n - 1).bit_length()))[:n]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) for slices of a text column; null texts count as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, data = texts.buffers()
    ends = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(ends, ends[lo] + limit, side="right")) - 1)
        yield lo, data[ends[lo] : ends[hi]], ends[lo : hi + 1] - ends[lo]
        lo = hi


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, offsets of each text's words) for one slice."""
    n = len(data)
    if n == 0:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(ends), dtype=np.int64)
    solid = ~_GAP[data]
    cut = np.zeros(n + 1, dtype=bool)
    cut[ends] = True
    before = np.empty(n, dtype=bool)
    before[0], before[1:] = True, ~solid[:-1]
    first = np.flatnonzero(solid & (before | cut[:n]))
    after = np.empty(n, dtype=bool)
    after[-1], after[:-1] = True, ~solid[1:]
    last = np.flatnonzero(solid & (after | cut[1:]))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    hashes = mix((sums[last + 1] - sums[first]) * powers(_INVERSE, n)[first])
    return hashes, np.searchsorted(first, ends, side="left")


def shingle_hashes(words: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every k-word shingle in text order, offsets by text); a shorter text is one shingle as a whole."""
    counts = np.diff(at)
    sizes = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(sizes)])
    start = np.repeat(at[:-1] - ends[:-1], sizes) + np.arange(ends[-1])
    width = np.repeat(np.minimum(counts, k), sizes)
    total = width.astype(np.uint64)
    padded = np.concatenate([words, np.zeros(k, dtype=np.uint64)])
    short = bool((width < k).any())
    for j in range(k):
        part = padded[start + j] * np.uint64(pow(BASE, j + 1, 1 << 64))
        total += np.where(width > j, part, np.uint64(0)) if short else part
    return mix(total), ends


def distinct_shingles(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes, in row order."""
    for _, data, ends in text_slices(texts):
        hashes, at = shingle_hashes(*word_hashes(data, ends), k)
        for i in range(len(at) - 1):
            own = np.sort(hashes[at[i] : at[i + 1]])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own
