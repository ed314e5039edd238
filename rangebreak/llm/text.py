"""Texts of an Arrow batch as one flat byte array: bounded pieces, word bounds and hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: All of ASCII but letters and digits; every byte of a longer character belongs to a word.
PUNCTUATION = np.ones(256, bool)
PUNCTUATION[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MIX_A, _MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x5851F42D4C957F2D
_powers: dict[int, np.ndarray] = {}


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text", most_bytes: int = 1 << 20,
           most_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    """Cut batches so that working arrays stay small; a longer text gets a piece of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            held = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, held + most_bytes, "right"))
            stop = min(max(stop, start + 1), start + most_rows)
            yield batch.slice(start, stop - start)
            start = stop


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and the bounds of each text in it."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    every = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return every[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_bounds(data: np.ndarray, bounds: np.ndarray,
                breaks: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the number of the text it is in."""
    solid = ~breaks[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    before[inner], after[inner - 1] = False, False
    starts = np.flatnonzero(solid & ~before)
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash from two, sensitive to their order."""
    x = a * _MIX_A
    x ^= x >> np.uint64(29)
    x += b
    x *= _MIX_B
    x ^= x >> np.uint64(32)
    return x


def _power(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 1 << 22:
            _powers[base] = known
    return known[:n]


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function of starts and ends that gives 64-bit hashes, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    back = _power(pow(_BASE, -1, 2**64), len(data) + 1)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * back[starts], (ends - starts).astype(np.uint64))


def hash_windows(data: np.ndarray, length: int) -> np.ndarray:
    """64-bit hashes of the windows of ``length`` bytes that start at each byte, by doubling."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    hashes, size = _VALUES[data], 1
    while 2 * size <= length:
        hashes = mix(hashes[:len(hashes) - size], hashes[size:])
        size *= 2
    rest = length - size
    return mix(hashes[:len(hashes) - rest], hashes[rest:]) if rest else hashes


def characters(data: np.ndarray) -> np.ndarray:
    """How many characters begin before each byte, and in all."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


class HashTable:
    """Numbers of known 64-bit hashes; most others are turned away by one look into a bit table."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        self._seen = np.zeros(1 << 20, bool)
        self._seen[hashes >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that are known, and their numbers."""
        at = np.flatnonzero(self._seen[hashes >> np.uint64(44)])
        place = np.searchsorted(self._sorted, hashes[at])
        place[place == len(self._sorted)] = 0
        good = self._sorted[place] == hashes[at] if len(self._sorted) else np.zeros(len(at), bool)
        return at[good], self._order[place[good]]
