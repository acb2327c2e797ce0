"""Wavelet matrix of a token sequence: one bit-plane per id bit, with rank samples.

Plane k holds bit k (highest first) of every token, in the order left by the
planes before it: tokens with a 0 first, each half keeping its order. Counting
ones up to a position (rank) leads from plane to plane, which gives access by
position, counts of a token in a range, and the places of its occurrences,
without decoding the sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bytes of a plane between two stored rank samples.
STEP = 64


@dataclass(frozen=True)
class WaveletMatrix:
    length: int
    planes: list[np.ndarray]
    ranks: list[np.ndarray]

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        for k in reversed(range(bits)):
            ones = ((tokens >> k) & 1).astype(bool)
            planes.append(np.packbits(ones, bitorder="little"))
            # places are found without a branch for each bit, unlike by a mask
            tokens = np.concatenate([tokens[np.flatnonzero(~ones)], tokens[np.flatnonzero(ones)]])
        return cls.of_planes(len(tokens), planes)

    @classmethod
    def of_planes(cls, length: int, planes: list[np.ndarray]) -> WaveletMatrix:
        """Add the rank samples to stored planes."""
        ranks = []
        for p in planes:
            counts = np.add.reduceat(np.bitwise_count(p).astype(np.int64), np.arange(0, len(p), STEP)) if len(p) else []
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype(np.int64))
        return cls(length, planes, ranks)

    def _ones(self, k: int, i: int) -> int:
        """Ones among the first i bits of plane k."""
        byte = i >> 3
        first = byte // STEP
        n = int(self.ranks[k][first]) + int(np.bitwise_count(self.planes[k][first * STEP : byte]).sum())
        return n + (int(self.planes[k][byte]) & ((1 << (i & 7)) - 1)).bit_count() if i & 7 else n

    def _zeros(self, k: int) -> int:
        return self.length - int(self.ranks[k][-1])

    def __getitem__(self, i: int) -> int:
        """The token at position i."""
        if not 0 <= i < self.length:
            raise IndexError(i)
        token = 0
        for k, plane in enumerate(self.planes):
            bit = int(plane[i >> 3]) >> (i & 7) & 1
            ones = self._ones(k, i)
            i = self._zeros(k) + ones if bit else i - ones
            token = 2 * token + bit
        return token

    def _range(self, token: int, lo: int, hi: int) -> tuple[int, int]:
        """Where positions lo to hi of a token lie below the last plane."""
        for k in range(len(self.planes)):
            a, b = self._ones(k, lo), self._ones(k, hi)
            if token >> (len(self.planes) - 1 - k) & 1:
                lo, hi = self._zeros(k) + a, self._zeros(k) + b
            else:
                lo, hi = lo - a, hi - b
        return lo, hi

    def count(self, token: int, lo: int = 0, hi: int | None = None) -> int:
        """Occurrences of a token in positions lo to hi (hi left out)."""
        a, b = self._range(token, lo, self.length if hi is None else hi)
        return b - a

    def find(self, token: int, nth: int) -> int:
        """Position of the nth occurrence of a token, from 0; IndexError if there are fewer."""
        lo, hi = self._range(token, 0, self.length)
        if not 0 <= nth < hi - lo:
            raise IndexError(nth)
        i = lo + nth
        for k in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - k) & 1
            i = self._select(k, i - self._zeros(k) if one else i, one)
        return i

    def _select(self, k: int, nth: int, one: int) -> int:
        """Position of the nth bit of one kind in plane k, by bisection over ranks."""
        lo, hi = 0, self.length
        while lo < hi:
            middle = (lo + hi) // 2
            ones = self._ones(k, middle + 1)
            lo, hi = (lo, middle) if (ones if one else middle + 1 - ones) > nth else (middle + 1, hi)
        return lo

    def tokens(self) -> np.ndarray:
        """The whole sequence, undoing the planes from the last to the first."""
        out = np.zeros(self.length, dtype=np.uint32 if len(self.planes) > 16 else np.uint16)
        for k in reversed(range(len(self.planes))):
            ones = np.unpackbits(self.planes[k], count=self.length, bitorder="little").view(bool)
            before, zeros = np.empty_like(out), self._zeros(k)
            before[~ones] = out[:zeros]
            before[ones] = out[zeros:] | out.dtype.type(1 << (len(self.planes) - 1 - k))
            out = before
        return out
