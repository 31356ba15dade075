"""Wavelet matrix over token ids: succinct bit planes with rank and select.

Plane 0 holds the highest bit of every id in text order; each further plane
holds the next bit after all ids with a 0 in the plane before have been moved
in front of those with a 1.  Access, counting and search then take one look
at each plane.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

#: Bytes of a plane between two stored counts of ones.
BLOCK = 256


@dataclass(frozen=True)
class WaveletMatrix:
    """``planes`` are packed bits, lowest bit first; ``ones`` the ones before each block of a plane."""
    size: int
    planes: list[bytes]
    ones: list[bytes]

    @classmethod
    def build(cls, tokens: np.ndarray, bits: int) -> WaveletMatrix:
        kind, planes, ones = tokens.dtype.type, [], []
        for bit in reversed(range(bits)):
            high = (tokens & kind(1 << bit)) != 0
            packed = np.packbits(high, bitorder="little")
            planes.append(packed.tobytes())
            counts = np.add.reduceat(np.bitwise_count(packed), np.arange(0, len(packed), BLOCK),
                                     dtype=np.uint32) if len(packed) else np.zeros(0, np.uint32)
            ones.append(np.concatenate(([0], np.cumsum(counts))).astype("<u4").tobytes())
            tokens = np.concatenate((tokens.compress(~high), tokens.compress(high)))
        return cls(len(tokens), planes, ones)

    @cached_property
    def _bits(self) -> list[np.ndarray]:
        return [np.frombuffer(plane, np.uint8) for plane in self.planes]

    @cached_property
    def _counts(self) -> list[np.ndarray]:
        return [np.frombuffer(count, "<u4") for count in self.ones]

    def _zeros(self, plane: int) -> int:
        return self.size - int(self._counts[plane][-1])

    def _ones_before(self, plane: int, at: int) -> int:
        block = at // (8 * BLOCK)
        bits, full = self._bits[plane], at // 8
        count = int(self._counts[plane][block])
        count += int(np.bitwise_count(bits[block * BLOCK:full]).sum())
        return count + (int(bits[full]) & ((1 << at % 8) - 1)).bit_count() if at % 8 else count

    def token(self, at: int) -> int:
        """The id at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for plane, bits in enumerate(self._bits):
            high = bits[at // 8] >> at % 8 & 1
            before = self._ones_before(plane, at)
            at = self._zeros(plane) + before if high else at - before
            value = value * 2 + int(high)
        return value

    def count(self, token: int, first: int = 0, last: int | None = None) -> int:
        """How often an id occurs in positions ``first`` to before ``last``."""
        first, last = self._range(token, first, self.size if last is None else last)
        return last - first

    def _range(self, token: int, first: int, last: int) -> tuple[int, int]:
        if token >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            before, until = self._ones_before(plane, first), self._ones_before(plane, last)
            if token >> (len(self.planes) - 1 - plane) & 1:
                first, last = self._zeros(plane) + before, self._zeros(plane) + until
            else:
                first, last = first - before, last - until
        return first, last

    def find(self, token: int, nth: int) -> int:
        """Position of the ``nth`` occurrence of an id, counted from 0."""
        first, last = self._range(token, 0, self.size)
        if not 0 <= nth < last - first:
            raise IndexError(nth)
        at = first + nth
        for plane in reversed(range(len(self.planes))):
            zeros = self._zeros(plane)
            at = self._select(plane, at - zeros, True) if at >= zeros else self._select(plane, at, False)
        return at

    def _select(self, plane: int, nth: int, high: bool) -> int:
        """Position in a plane of its ``nth`` one or zero."""
        ones = self._counts[plane].astype(np.int64)
        before = ones if high else np.arange(len(ones)) * 8 * BLOCK - ones
        # The last count stands for the plane's end, which need not fill its block.
        block = min(int(np.searchsorted(before, nth, side="right")) - 1, len(ones) - 2)
        bits = np.unpackbits(self._bits[plane][block * BLOCK:(block + 1) * BLOCK], bitorder="little")
        return block * 8 * BLOCK + int(np.flatnonzero(bits == high)[nth - int(before[block])])

    def tokens(self) -> np.ndarray:
        """All ids in text order, undoing one plane after the other."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        values = np.zeros(self.size, kind)
        for bit, packed in enumerate(reversed(self._bits)):
            high = np.unpackbits(packed, count=self.size, bitorder="little").view(bool)
            moved, zeros = values, self.size - np.count_nonzero(high)
            values = np.empty(self.size, kind)
            # Positions rather than masks: writing through a mask takes three times as long.
            values[np.flatnonzero(~high)] = moved[:zeros]
            values[np.flatnonzero(high)] = moved[zeros:] | kind(1 << bit)
        return values
