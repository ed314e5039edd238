"""Benchmark items that leaked into documents.

Windows as long as an item slide over every document. Their SimHash is looked up in a multi-index:
fingerprints within RADIUS bits agree in one of eight bytes but for RADIUS / 8 bits, so tables of
byte neighbourhoods return every item within the radius. An exact similarity of the weighted
shingles, each weighted by how often it occurs, then decides. Windows that share no shingle with any
item have similarity 0 and are never formed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebreak.llm.text import LOWER, PUNCTUATION, HashTable, characters, flat, mix, pieces, span_hasher, word_bounds

#: Bits in which the fingerprints of a window and an item may differ. Two windows of similarity 0.8
#: share 8 of 9 shingles and differ in about 10 bits, hardly ever in more than 20.
RADIUS = 23
#: Items that one pass over the documents looks for; larger benchmarks take several passes.
ITEMS_PER_PASS = 20_000
_NEAR = np.array([[(a ^ b).bit_count() <= RADIUS // 8 for b in range(256)] for a in range(256)])


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive word hashes."""
    hashes = words
    for k in range(1, size):
        hashes = mix(hashes[:-1], words[k:]) if len(hashes) > 1 else hashes[:0]
    return hashes


def _simhashes(shingles: np.ndarray, width: int) -> np.ndarray:
    """One fingerprint (as eight bytes) for each run of ``width`` shingles."""
    bits = np.unpackbits(shingles.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[width:] - sums[:-width]) > width, axis=1)


@dataclass
class _Items:
    """Items of equal length in words and their multi-index."""

    numbers: list[int]
    shingles: list[Counter]
    prints: np.ndarray

    def __post_init__(self):
        #: For each byte of a fingerprint and each value of it: the items that are near in that byte.
        self.tables = np.stack([_NEAR[:, self.prints[:, byte]] for byte in range(8)])

    def near(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (window, item) whose fingerprints differ in at most RADIUS bits."""
        window, item = np.nonzero(self.tables[np.arange(8), prints].any(axis=1))
        apart = np.unpackbits(prints[window] ^ self.prints[item], axis=1).sum(axis=1)
        return window[apart <= RADIUS], item[apart <= RADIUS]


class Benchmark:
    """Finds items in documents; ``words`` is the shingle length, shorter items are one shingle."""

    def __init__(self, texts: list[str], words: int, least: float):
        self.least = least
        data, bounds = flat(pa.array(texts, pa.string()))
        data = LOWER[data]
        starts, ends, owner = word_bounds(data, bounds, PUNCTUATION)
        hashes = span_hasher(data)(starts, ends)
        groups: dict[tuple[int, int], list] = {}
        known: dict[int, list] = {}
        for number in range(len(texts)):
            own = hashes[owner == number]
            if len(own):
                size = min(words, len(own))
                shingles = _shingles(own, size)
                groups.setdefault((size, len(own)), []).append((number, shingles))
                known.setdefault(size, []).append((shingles, np.full(len(shingles), len(own))))
        self.groups = {key: _Items([n for n, _ in items], [Counter(s.tolist()) for _, s in items],
                                   np.concatenate([_simhashes(s, len(s)) for _, s in items]))
                       for key, items in groups.items()}
        #: For each shingle length: known shingles, and the lengths of the items that hold each.
        self.known = {}
        for size, parts in known.items():
            pairs = np.unique(np.stack([np.concatenate([s for s, _ in parts]),
                                        np.concatenate([n for _, n in parts]).astype(np.uint64)]), axis=1)
            distinct, first = np.unique(pairs[0], return_index=True)
            self.known[size] = HashTable(distinct), np.append(first, pairs.shape[1]), pairs[1].astype(np.int64)

    def find(self, texts: pa.Array) -> pd.DataFrame:
        """Text, item, similarity, start and end character of the best window for each leaked item."""
        data, bounds = flat(texts)
        lowered = LOWER[data]
        starts, ends, owner = word_bounds(lowered, bounds, PUNCTUATION)
        hashes = span_hasher(lowered)(starts, ends)
        edges = np.searchsorted(owner, np.arange(len(texts) + 1))  # first word of each text
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for size, (table, first, lengths) in self.known.items():
            shingles = _shingles(hashes, size)
            at, number = table.find(shingles)
            inside = owner[at] == owner[at + size - 1]
            at, number = at[inside], number[inside]
            held = np.repeat(np.arange(len(at)), first[number + 1] - first[number])
            length = lengths[np.concatenate([np.arange(first[n], first[n + 1]) for n in number])] if len(at) else held
            for n_words in np.unique(length):
                items = self.groups[size, int(n_words)]
                for doc, low, high in self._regions(at[held[length == n_words]], owner, edges, size, int(n_words)):
                    region = shingles[low:high]
                    width = min(int(n_words) - size + 1, len(region))
                    for window, item in zip(*items.near(_simhashes(region, width)), strict=True):
                        seen, wanted = Counter(region[window:window + width].tolist()), items.shingles[item]
                        common = (seen & wanted).total()
                        similarity = common / (width + wanted.total() - common)
                        key, start = (doc, items.numbers[item]), low + int(window)
                        if similarity >= self.least and similarity > best.get(key, (0.0,))[0]:
                            best[key] = similarity, starts[start], ends[min(start + width + size - 2, len(ends) - 1)]
        count = characters(data) if best else None
        rows = [(doc, item, similarity, count[a] - count[bounds[doc]], count[b] - count[bounds[doc]])
                for (doc, item), (similarity, a, b) in sorted(best.items())]
        return pd.DataFrame(rows, columns=["text", "item", "similarity", "start", "end"])

    @staticmethod
    def _regions(hits: np.ndarray, owner: np.ndarray, edges: np.ndarray, size: int, n_words: int) -> Iterator[tuple[int, int, int]]:
        """Text and range of shingles of every stretch whose windows of ``n_words`` words hold a hit."""
        width = n_words - size + 1
        first, last = edges[owner[hits]], edges[owner[hits] + 1] - size + 1
        low, high = np.maximum(first, hits - width + 1), np.minimum(last, hits + width)
        new = np.ones(len(hits), bool)
        new[1:] = (low[1:] > high[:-1]) | (owner[hits[1:]] != owner[hits[:-1]])
        group = np.flatnonzero(new)
        return zip(owner[hits[group]].tolist(), low[group].tolist(), high[np.append(group[1:], len(hits)) - 1].tolist(), strict=True)


def _passes(benchmark: DataFrame) -> Iterator[pd.DataFrame]:
    """The items (item_id, text) in parts small enough for every task."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    passes = max(1, math.ceil(items.count() / ITEMS_PER_PASS))
    for number in range(passes):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).orderBy("item_id", "text").toPandas()


def find_leaks(docs: DataFrame, benchmark: DataFrame, words: int = 5, least: float = 0.8,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Benchmark items found in whole documents.

    ``benchmark`` has rows (item_id, text). Returns one row per document and item: id_col, item_id,
    similarity (at least ``least``), start and end of the best window in characters. Case and
    punctuation don't matter. Items or documents that are null or without words match nothing.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def finder(held: pd.DataFrame):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted, ids = Benchmark(held["text"].tolist(), words, least), held["item_id"].to_numpy(np.int64)
            for piece in pieces(batches):
                leaks = wanted.find(piece.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [piece.column("id").take(pa.array(leaks["text"].to_numpy(np.int64))),
                     pa.array(ids[leaks["item"].to_numpy(np.int64)], pa.int64()), pa.array(leaks["similarity"].to_numpy(float)),
                     pa.array(leaks["start"].to_numpy(np.int32)), pa.array(leaks["end"].to_numpy(np.int32))],
                    ["id", "item_id", "similarity", "start", "end"])
        return find

    schema = f"id {rows.schema['id'].dataType.simpleString()}, item_id long, similarity double, start int, end int"
    return reduce(DataFrame.union, [rows.mapInArrow(finder(held), schema) for held in _passes(benchmark)]) \
        .withColumnRenamed("id", id_col)


def drop_leaked(docs: DataFrame, benchmark: DataFrame, words: int = 5, least: float = 0.8, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, in which ``find_leaks`` finds no item."""
    def judge(held: pd.DataFrame):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            wanted = Benchmark(held["text"].tolist(), words, least)
            for piece in pieces(batches, text_col):
                leaked = np.isin(np.arange(piece.num_rows), wanted.find(piece.column(text_col))["text"].to_numpy(np.int64))
                yield piece.filter(pa.array(~leaked))
        return clean

    return reduce(lambda kept, held: kept.mapInArrow(judge(held), docs.schema), _passes(benchmark), docs)
