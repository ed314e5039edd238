"""Repeated passages: every byte covered by a long string that also starts elsewhere.

The suffixes that matter share their first ``length`` bytes with another suffix. They are found
blockwise, one bucket of suffixes at a time, without ever holding or comparing long strings:

1. A difference cover picks 14 of every 183 positions so that any two positions have a common offset
   below 183 at which both are picked. Suffixes at picked positions are ranked by their first
   ``length - 182`` bytes. A suffix that repeats for ``length`` bytes has a picked position close
   behind its start whose rank is shared, so all other suffixes are dropped here.
2. The remaining suffixes are dealt to buckets by the smallest hash of the short strings in their
   first ``length`` bytes. Equal suffixes meet in a bucket, and neighbours mostly stay together, so a
   bucket holds runs of suffixes. Each bucket is sorted by itself; ties are resolved by 64-bit ranks
   of the first ``length`` bytes.

A string that is frequent within a slice of text is sent to its bucket once, so copies in great
numbers don't pile up in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebreak.llm.graph import saved
from rangebreak.llm.screen import screened
from rangebreak.llm.text import flat, hash_windows, pieces, span_hasher

#: Every difference modulo PERIOD occurs between two members of COVER.
PERIOD = 183
COVER = np.array([0, 1, 3, 16, 23, 28, 42, 76, 82, 86, 119, 137, 154, 175])
#: Length of the short strings whose smallest hash names a suffix's bucket.
ANCHOR = 32
#: Suffixes that one bucket should hold, more or less.
BUCKET = 2_000_000
_RUN = "row long, first int, last int"


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(values.tobytes(), 3)


def _unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    parts = [np.frombuffer(zstandard.decompress(part), kind) for part in column.to_pylist()]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    """For each start, the smallest hash of a short string in the next ``length`` bytes."""
    starts = np.arange(len(data) - ANCHOR + 1)
    least = (span_hasher(data)(starts, starts + ANCHOR) >> np.uint64(32)).astype(np.uint32)
    size, width = 1, length - ANCHOR + 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[:len(least) - width + size], least[width - size:]) if width > size else least


def _runs(joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of every stretch; ``joined`` tells which entries continue the one before."""
    first = np.flatnonzero(~joined)
    return first, np.append(first, len(joined))[1:] - 1


def _messages(rows: np.ndarray, numbers: np.ndarray, ranks: np.ndarray, anchors: np.ndarray, buckets: int,
              salt: int, kind: type) -> Iterator[tuple]:
    """Runs of suffixes for each bucket. Strings that occur again in this slice are sent once; where
    they stand is known to be repeated already and travels without ranks.

    Which strings are the same is told by all 64 bits of a rank. Only what is sent is shortened to
    ``kind``: there, two strings with one rank make a needless candidate, but none is left out.
    """
    sent = (ranks >> np.uint64(64 - 8 * np.dtype(kind).itemsize)).astype(kind)
    order = np.argsort(ranks, kind="stable")
    again = np.zeros(len(ranks), bool)
    same = ranks[order[1:]] == ranks[order[:-1]]
    again[order[1:][same]] = True
    known = again.copy()
    known[order[:-1][same]] = True
    bucket = (anchors.astype(np.int64) * 0x9E3779B1 >> 8) % buckets
    for chosen, settled in ((np.flatnonzero(~again), False), (np.flatnonzero(known), True)):
        if not len(chosen):
            continue
        to = np.full(len(chosen), salt % buckets) if settled else bucket[chosen]
        chosen = chosen[np.argsort(to, kind="stable")]
        to = np.sort(to)
        joined = np.zeros(len(chosen), bool)
        joined[1:] = (to[1:] == to[:-1]) & (rows[chosen[1:]] == rows[chosen[:-1]]) & (numbers[chosen[1:]] == numbers[chosen[:-1]] + 1)
        first, last = _runs(joined)
        cuts = np.append(np.flatnonzero(np.diff(to[first], prepend=-1)), len(first))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            held = chosen[first[a]:last[b - 1] + 1]
            yield (int(to[first[a]]), None if settled else sent[held].tobytes(), _pack(rows[chosen[first[a:b]]]),
                   _pack(numbers[chosen[first[a:b]]].astype(np.int32)), _pack((last[a:b] - first[a:b] + 1).astype(np.int32)))


def _meet(bucket: pa.Table, kind: type) -> pa.Table:
    """The runs of suffixes in one bucket that share their rank with another suffix."""
    parts = []
    for settled in (False, True):
        held = bucket.filter(pa.compute.is_null(bucket["ranks"]) if settled else pa.compute.is_valid(bucket["ranks"]))
        rows, firsts, sizes = (_unpack(held[name], k) for name, k in (("rows", np.int64), ("firsts", np.int32), ("sizes", np.int32)))
        if settled:
            parts.append((rows, firsts, firsts + sizes - 1))
            continue
        ranks = np.frombuffer(b"".join(held["ranks"].to_pylist()), kind)
        order = np.argsort(ranks)
        same = ranks[order[1:]] == ranks[order[:-1]]
        repeated = np.zeros(len(ranks), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        run = np.repeat(np.arange(len(sizes)), sizes)
        number = np.arange(len(ranks)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + firsts[run]
        found = np.flatnonzero(repeated)
        joined = np.zeros(len(found), bool)
        joined[1:] = (np.diff(found) == 1) & (run[found[1:]] == run[found[:-1]])
        first, last = _runs(joined)
        parts.append((rows[run[found[first]]], number[found[first]], number[found[last]]))
    rows, first, last = map(np.concatenate, zip(*parts, strict=True))
    return pa.table({"row": pa.array(rows, pa.int64()), "first": pa.array(first, pa.int32()), "last": pa.array(last, pa.int32())})


def _meeting(messages: DataFrame, kind: type) -> DataFrame:
    return messages.groupBy("bucket").applyInArrow(lambda bucket: _meet(bucket, kind), _RUN)


_MESSAGE = "bucket int, ranks binary, rows binary, firsts binary, sizes binary"


def _as_batch(messages: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*messages, strict=True)) or [()] * 5
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                                      ["bucket", "ranks", "rows", "firsts", "sizes"])


def _shared_samples(texts: DataFrame, length: int, size: int) -> DataFrame:
    """Runs of difference-cover positions (by their number in the text) whose rank is shared."""
    reach = length - PERIOD + 1
    buckets = max(1, math.ceil(size * len(COVER) / PERIOD / BUCKET))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, piece in enumerate(pieces(batches, most_bytes=2 << 20)):
            data, bounds = flat(piece.column("text"))
            if len(data) < length:
                continue
            sizes = np.diff(bounds)
            counts = np.where(sizes >= length, (sizes // PERIOD + 1) * len(COVER), 0)
            owner = np.repeat(np.arange(len(sizes)), counts)
            sample = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            place = sample // len(COVER) * PERIOD + COVER[sample % len(COVER)]
            inside = place + reach <= sizes[owner]
            owner, sample, place = owner[inside], sample[inside], (place + bounds[owner])[inside]
            ranks = span_hasher(data)(place, place + reach)
            row = piece.column("row").to_numpy()[owner]
            yield _as_batch(list(_messages(row, sample, ranks, _anchors(data, reach)[place], buckets, number, np.uint32)))

    return _meeting(texts.mapInArrow(deal, _MESSAGE), np.uint32)


def _shared_suffixes(texts: DataFrame, length: int, size: int) -> DataFrame:
    """Runs of positions in ``texts`` (row, text, parts) whose next ``length`` bytes start elsewhere too."""
    buckets = max(1, math.ceil(size / BUCKET))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, piece in enumerate(pieces(batches, most_bytes=1 << 20)):
            data, bounds = flat(piece.column("text"))
            cuts = [(row, low, high) for row, parts in enumerate(piece.column("parts").to_pylist()) for low, high in
                    candidate_ranges(np.array([(p["first"], p["last"]) for p in parts]), int(bounds[row + 1] - bounds[row]), length)]
            found = []
            for row, low, high in cuts:
                part = data[bounds[row] + low:bounds[row] + high + length]
                found.append((np.full(high - low + 1, row), np.arange(low, high + 1), hash_windows(part, length), _anchors(part, length)))
            if found:
                owner, place, ranks, anchors = map(np.concatenate, zip(*found, strict=True))
                row = piece.column("row").to_numpy()[owner]
                yield _as_batch(list(_messages(row, place, ranks, anchors, buckets, number, np.uint64)))

    return _meeting(texts.mapInArrow(deal, _MESSAGE), np.uint64)


def candidate_ranges(samples: np.ndarray, size: int, length: int) -> list[tuple[int, int]]:
    """First and last start of the suffixes that have a shared cover position less than PERIOD behind them."""
    place = samples // len(COVER) * PERIOD + COVER[samples % len(COVER)]
    low, high = np.maximum(place[:, 0] - PERIOD + 1, 0), np.minimum(place[:, 1], size - length)
    return merge(low[low <= high], high[low <= high] + 1, less=1)


def merge(starts: np.ndarray, ends: np.ndarray, less: int = 0) -> list[tuple[int, int]]:
    """Spans that overlap or touch, joined; ``less`` is taken from every end."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    first = np.flatnonzero(np.append(True, starts[1:] > reach[:-1])) if len(starts) else np.zeros(0, int)
    last = np.append(first[1:], len(starts)) - 1 if len(first) else first
    return [(int(a), int(b) - less) for a, b in zip(starts[first], reach[last], strict=True)]


def find_repeats(spark: SparkSession, docs: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """Where each distinct text is covered by strings of ``length`` bytes that also start elsewhere.

    A string starts elsewhere if it occurs at another byte of the same text or anywhere in another
    row; no string crosses from one text into the next. Returns rows for texts with repeats only:
    row (``row_key`` of the text), n_removed, n_spans, spans (start and end byte of each maximal run)
    and kept (the remaining bytes, joined). ``length`` is at least 256.
    """
    texts = docs.select(row_key(text_col).alias("row"), F.col(text_col).cast("string").alias("text")) \
        .where(F.octet_length("text") >= length)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    samples = saved(spark, _shared_samples(texts, length, size), "samples")
    parts = samples.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("parts"))
    held = saved(spark, screened(texts, "row", samples.select("row")).join(parts, "row"), "suspects")
    suspected = held.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = _shared_suffixes(held, length, suspected).groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            out: list[tuple] = []
            for row, text, found in zip(*(piece.column(c).to_pylist() for c in ("row", "text", "runs")), strict=True):
                data = text.encode()
                spans = merge(np.array([r["first"] for r in found]), np.array([r["last"] for r in found]) + length)
                edges = [0, *[edge for pair in spans for edge in pair], len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                out.append((row, len(data) - len(kept), len(spans), [{"start": a, "end": b} for a, b in spans], kept))
            columns = list(zip(*out, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.list_(span), pa.binary()), strict=True)], ["row", "n_removed", "n_spans", "spans", "kept"])

    return held.select("row", "text").dropDuplicates(["row"]).join(runs, "row") \
        .mapInArrow(cut, "row long, n_removed long, n_spans long, spans array<struct<start: int, end: int>>, kept binary")


def row_key(text_col: str):
    """The key by which ``find_repeats`` names a text."""
    return F.xxhash64(F.col(text_col).cast("string"))
