"""Wavelet matrix: a sequence of small numbers as bit planes that answer questions without decoding.

The first plane holds the highest bit of every number. Each next plane holds the next bit, with the
numbers ordered by the bits before it: zeros first, each half in its old order. Counts of ones before
every block of bits make rank cheap, and a search in them makes select cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Bits between two stored counts of ones.
BLOCK = 512


class BitPlane:
    """A row of bits with rank and select. Positions are arrays of integers."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, size: int):
        self.words, self.counts, self.size = words, counts, size

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        words = np.zeros((len(bits) // BLOCK + 1) * (BLOCK // 8), np.uint8)  # a block for the end position, too
        packed = np.packbits(bits, bitorder="little")
        words[:len(packed)] = packed
        ones = np.bitwise_count(words.reshape(-1, BLOCK // 8)).sum(axis=1)
        return cls(words, np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32), len(bits))

    @property
    def zeros(self) -> int:
        return self.size - int(self.counts[-1])

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words, count=self.size, bitorder="little").view(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1

    def _block(self, number: np.ndarray) -> np.ndarray:
        """The bits of blocks, one row each."""
        return np.unpackbits(self.words.reshape(-1, BLOCK // 8)[number], axis=1, bitorder="little")

    def rank(self, at: np.ndarray) -> np.ndarray:
        """How many ones stand before each position."""
        block = at // BLOCK
        before = self._block(block) * (np.arange(BLOCK) < (at % BLOCK)[:, None])
        return self.counts[block] + before.sum(axis=1, dtype=np.int64)

    def select(self, order: np.ndarray, bit: bool) -> np.ndarray:
        """The positions of the ones, or zeros, with the given numbers (from 0)."""
        counts = self.counts.astype(np.int64)
        if not bit:
            counts = np.arange(len(counts)) * BLOCK - counts
        block = np.searchsorted(counts, order, "right") - 1
        inside = np.cumsum(self._block(block) == bit, axis=1)
        return block * BLOCK + np.argmax(inside > (order - counts[block])[:, None], axis=1)


def _narrow(bits: int) -> type[np.unsignedinteger]:
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """Numbers below 2 ** (number of planes)."""

    def __init__(self, planes: Sequence[BitPlane]):
        self.planes = list(planes)

    @classmethod
    def of(cls, numbers: np.ndarray, bits: int) -> WaveletMatrix:
        planes = []
        numbers = numbers.astype(_narrow(bits))  # narrow numbers move faster
        for level in reversed(range(bits)):
            ones = (numbers >> numbers.dtype.type(level) & numbers.dtype.type(1)).astype(bool)
            planes.append(BitPlane.of(ones))
            numbers = np.concatenate([numbers.compress(~ones), numbers.compress(ones)])  # faster than a mask as index
        return cls(planes)

    def __len__(self) -> int:
        return self.planes[0].size

    def numbers(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        kind = _narrow(len(self.planes))
        found = np.zeros(len(self), kind)
        for level, plane in enumerate(reversed(self.planes)):
            ones = plane.bits()
            back = np.empty_like(found)
            back[np.flatnonzero(~ones)], back[np.flatnonzero(ones)] = found[:plane.zeros], found[plane.zeros:]
            found = back | ones.astype(kind) << kind(level)
        return found

    def access(self, at: np.ndarray) -> np.ndarray:
        """The numbers at the given positions."""
        at, found = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for plane in self.planes:
            ones, before = plane.get(at), plane.rank(at)
            at = np.where(ones, plane.zeros + before, at - before)
            found = found << 1 | ones
        return found

    def _range(self, number: int, stop: int) -> tuple[int, int]:
        """Where the number's occurrences before ``stop`` stand below the last plane."""
        ends = np.array([0, stop])
        for level, plane in zip(reversed(range(len(self.planes))), self.planes, strict=True):
            before = plane.rank(ends)
            ends = plane.zeros + before if number >> level & 1 else ends - before
        return int(ends[0]), int(ends[1])

    def count(self, number: int, stop: int | None = None) -> int:
        """How often a number occurs, in all or before a position."""
        first, last = self._range(number, len(self) if stop is None else stop)
        return last - first

    def find(self, number: int) -> np.ndarray:
        """All positions of a number, in order."""
        at = np.arange(*self._range(number, len(self)))
        for level, plane in enumerate(reversed(self.planes)):
            bit = bool(number >> level & 1)
            at = np.concatenate([plane.select(part - plane.zeros if bit else part, bit)
                                 for part in np.array_split(at, len(at) // 65_536 + 1)])
        return at
