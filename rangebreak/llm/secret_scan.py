"""Secrets in texts: known patterns, and strings that look random to character Markov models.

Two first-order models give the likelihood of each character after the one before: one is trained on
random strings, one on ordinary identifiers. Labelled samples come from the documents: values that the
patterns find are random, other identifiers are ordinary. A long unbroken string that no pattern
covers is reported when the log-likelihood ratio of the two models favours random clearly enough.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebreak.llm.text import pieces

#: Pattern, group that holds the secret, and its least length; spans cover the whole match.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
RANDOM = "random"
KINDS = [*PATTERNS, RANDOM]

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
_IDENTIFIER = re.compile(r"[A-Za-z_][A-Za-z0-9_]{7,}")
_CODES = np.full(128, -1)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


@dataclass(frozen=True)
class SecretTraining:
    """About how many documents are sampled for training, and the share of uniform noise mixed into
    each model, so that unseen characters stay possible: more of it for random strings."""

    documents: int = 20_000
    random_noise: float = 0.5
    ordinary_noise: float = 0.02


@dataclass(frozen=True)
class SecretModel:
    """Log-likelihood ratio (random to ordinary) of each character pair; least mean and sum of a secret,
    and how many different characters it must have (rules and padding have few)."""

    ratio: np.ndarray
    least_mean: float = 0.7
    least_sum: float = 20.0
    least_distinct: int = 8


Span = tuple[int, int, int]  # start, number of the kind, end


def pattern_spans(text: str) -> tuple[list[Span], list[str]]:
    """Spans that the patterns find, ordered by start and kind, and the secrets in them."""
    spans, values = [], []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                spans.append((match.start(), kind, match.end()))
                values.append(match[group])
    return sorted(spans), values


def _pairs(string: str) -> np.ndarray:
    """The numbers of the character pairs in a string; pairs with other characters are left out."""
    codes = _CODES[np.frombuffer(string.encode("ascii", "replace"), np.uint8)]
    both = (codes[1:] >= 0) & (codes[:-1] >= 0)
    return (codes[:-1] * len(ALPHABET) + codes[1:])[both]


def _free(spans: list[Span]) -> Callable[[int, int], bool]:
    """Whether a piece of text touches none of the spans, which are ordered by start."""
    starts = [start for start, _, _ in spans]
    reach = [0, *accumulate((end for _, _, end in spans), max)]  # how far the first spans reach
    return lambda start, end: reach[bisect_left(starts, end)] <= start


def train_secrets(docs: DataFrame, text_col: str = "text", training: SecretTraining = SecretTraining()) -> SecretModel:
    """Count character pairs of pattern-found values and of other identifiers in sampled documents."""
    docs = docs.select(F.col(text_col).cast("string").alias("text")).where("text <> ''")
    share = min(1.0, training.documents / max(docs.count(), 1))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(ALPHABET) ** 2
        seen = np.zeros(2 * size, np.int64)
        for piece in pieces(batches):
            for text in piece.column("text").to_pylist():
                spans, values = pattern_spans(text)
                free = _free(spans)
                words = [m[0] for m in _IDENTIFIER.finditer(text) if free(*m.span())]
                for label, strings in ((0, values), (1, words)):
                    seen[label * size:][:size] += np.bincount(_pairs(" ".join(strings)), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(2 * size)), pa.array(seen)], ["pair", "n"])

    counts = np.zeros(2 * len(ALPHABET) ** 2)
    sampled = docs.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))
    for pair, n in sampled.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    random, ordinary = counts.reshape(2, len(ALPHABET), len(ALPHABET))
    chance = lambda seen, noise: (1 - noise) * seen / (seen.sum(1, keepdims=True) + 1) + noise / len(ALPHABET)
    ratio = np.log(chance(random, training.random_noise)) - np.log(chance(ordinary, training.ordinary_noise))
    return SecretModel(ratio.ravel())


def find_secrets(text: str, model: SecretModel) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and all spans: those and the strings that the models call random."""
    base, _ = pattern_spans(text)
    free, found = _free(base), []
    for match in _STRING.finditer(text):
        start, end = match.span()
        if text[start - 1:start].isalnum() or text[end:end + 1].isalnum() or not free(start, end):
            continue  # part of a longer word in another script, or known already
        if len(set(match[0])) < model.least_distinct:
            continue
        evidence = model.ratio[_pairs(match[0])]
        if evidence.sum() >= model.least_sum and evidence.mean() >= model.least_mean:
            found.append((start, KINDS.index(RANDOM), end))
    return base, sorted(base + found)


def scan_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Secrets of every whole text.

    Returns id_col, found and base: arrays of (kind, start, end) in characters, end exclusive, ordered
    by start and then by kind; base has those of the patterns alone. Null and empty texts have none.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    named = lambda spans: [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in spans]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = [find_secrets(text or "", model) for text in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array([named(every) for _, every in found], pa.list_(span)),
                 pa.array([named(base) for base, _ in found], pa.list_(span))], ["id", "found", "base"])

    spans = "array<struct<kind: string, start: int, end: int>>"
    return rows.mapInArrow(scan, f"id {rows.schema['id'].dataType.simpleString()}, found {spans}, base {spans}") \
        .withColumnRenamed("id", id_col)
