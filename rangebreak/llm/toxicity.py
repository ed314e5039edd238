"""Toxicity by multiple-instance learning: documents carry the labels, sentences carry the cause.

A sentence's score is a logistic function of the telling words in it; a document's score joins the
scores of its sentences by noisy-or, so one bad sentence is enough and clean ones do no harm. Weights
are fitted to document labels through that noisy-or; afterwards the sentence scores show where the
offence is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebreak.llm.graph import saved
from rangebreak.llm.screen import screened
from rangebreak.llm.text import LOWER, PUNCTUATION, HashTable, characters, flat, pieces, span_hasher, word_bounds

#: A word counts as itself and by its first bytes, so that unseen endings of a known stem are met.
STEMS = (4, 6)
#: Bytes that end a sentence.
SENTENCE_END = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of telling words, their weights and the logistic offset."""

    hashes: np.ndarray
    weights: np.ndarray
    offset: float


@dataclass(frozen=True)
class ToxicityTraining:
    """Bounds of the fit: toxic documents a word must occur in, how much likelier it must be there
    (log odds) and how surely (standard score), words kept, and about how many labelled documents the
    weights are fitted on."""

    least_docs: int = 3
    least_odds: float = 2.0
    least_score: float = 2.5
    most_words: int = 4096
    most_examples: int = 50_000
    steps: int = 300


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes (one row per kind of feature), document and sentence of every word; the bytes and bounds."""
    data, bounds = flat(texts)
    data = LOWER[data]
    starts, ends, docs = word_bounds(data, bounds, PUNCTUATION)
    hashed = span_hasher(data)
    kinds = np.stack([hashed(starts, ends)] + [hashed(starts, np.minimum(ends, starts + n)) for n in STEMS])
    # Both terms never fall, so their sum is new for every sentence and every document.
    sentences = np.cumsum(SENTENCE_END[data])[starts] + docs if len(starts) else docs
    return kinds, docs, sentences, data, bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each feature occurs."""
    for piece in pieces(batches, most_bytes=4 << 20):
        kinds, docs, _, _, _ = _features(piece.column("text"))
        hashes, owner = kinds.ravel(), np.tile(docs, len(kinds))
        order = np.lexsort((owner, hashes))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        found, counts = np.unique(hashes[new], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts, pa.int64())], ["word", "n"])


def _word_counts(texts: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """In how many texts each word occurs; words that are not in ``wanted`` may be missing."""
    counts = texts.select("text").mapInArrow(_count_words, "word long, n long")
    return (counts if wanted is None else screened(counts, "word", wanted)).groupBy("word").agg(F.sum("n").alias("n"))


def _telling_words(labelled: DataFrame, toxic: int, clean: int, training: ToxicityTraining) -> np.ndarray:
    """Hashes of the words that tell toxic documents most surely, out of all words in enough of them."""
    bad = saved(labelled.sparkSession, _word_counts(labelled.where("toxic = 1"))
                .where(F.col("n") >= training.least_docs).withColumnRenamed("n", "bad"), "words")
    good = _word_counts(labelled.where("toxic = 0"), bad).withColumnRenamed("n", "good")
    odds = F.expr(f"ln((bad + .5d) / ({toxic} - bad + .5d)) - ln((good + .5d) / ({clean} - good + .5d))")
    found = bad.join(good, "word", "left").fillna(0, ["good"]).withColumn("odds", odds) \
        .withColumn("score", F.expr("odds / sqrt(1 / (bad + .5d) + 1 / (good + .5d))")) \
        .where((F.col("odds") >= training.least_odds) & (F.col("score") >= training.least_score))
    best = found.orderBy(F.desc("score"), F.desc("bad"), "word").limit(training.most_words).select("word").toPandas()
    return best["word"].to_numpy(np.int64).view(np.uint64)


def _examples(batches: Iterator[pa.RecordBatch], known: np.ndarray) -> Iterator[pa.RecordBatch]:
    """For each text with telling words: its label, and the sentence and number of each of them."""
    table = HashTable(known)
    for piece in pieces(batches):
        kinds, docs, sentences, _, _ = _features(piece.column("text"))
        at, number = table.find(kinds.ravel())
        word = at % len(docs) if len(docs) else at
        order = np.argsort(docs[word], kind="stable")
        word, number = word[order], number[order]
        having, first = np.unique(docs[word], return_index=True)
        cuts = pa.array(np.append(first, len(word)), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [piece.column("toxic").take(pa.array(having)),
             pa.ListArray.from_arrays(cuts, pa.array(sentences[word], pa.int64())),
             pa.ListArray.from_arrays(cuts, pa.array(number, pa.int32()))], ["toxic", "sentences", "words"])


def _fit(rows: pa.Table, n_words: int, steps: int) -> tuple[np.ndarray, float]:
    """Weights and offset that make the noisy-or of sentence scores agree with the labels (Adam)."""
    lengths = np.diff(rows["sentences"].combine_chunks().offsets.to_numpy()) if len(rows) else np.zeros(0, int)
    doc = np.repeat(np.arange(len(rows)), lengths)
    words = rows["words"].combine_chunks().flatten().to_numpy() if len(rows) else np.zeros(0, int)
    told = rows["sentences"].combine_chunks().flatten().to_numpy() if len(rows) else np.zeros(0, int)
    _, sentence = np.unique(np.stack([doc, told]), axis=1, return_inverse=True)
    sentence = sentence.ravel()
    n_sentences = int(sentence.max()) + 1 if len(sentence) else 0
    owner = np.zeros(n_sentences, int)
    owner[sentence] = doc
    toxic = rows["toxic"].to_numpy().astype(float)[owner] if n_sentences else np.zeros(0)
    values = np.append(np.full(n_words, 1.0), -1.0)
    speed, power = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        z = np.clip(values[-1] + np.bincount(sentence, values[words], n_sentences), -30, 30)
        p = 1 / (1 + np.exp(-z))
        clean = np.exp(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(rows)))[owner]
        slope = np.where(toxic > 0, -clean * p / np.maximum(1 - clean, 1e-12), p)
        gradient = np.append(np.bincount(words, slope[sentence], n_words), slope.sum()) + 0.01 * values
        speed = 0.9 * speed + 0.1 * gradient
        power = 0.99 * power + 0.01 * gradient**2
        values -= 0.1 * (speed / (1 - 0.9**step)) / (np.sqrt(power / (1 - 0.99**step)) + 1e-8)
    return values[:-1], float(values[-1])


def train_toxicity(labelled: DataFrame, training: ToxicityTraining = ToxicityTraining()) -> ToxicityModel:
    """Learn from rows (text, toxic 0 or 1); rows with a null label are ignored.

    Words are counted over all labelled rows; the weights are fitted on about
    ``training.most_examples`` of them. Without toxic rows the model scores every text 0.
    """
    labelled = labelled.where("toxic is not null").select(F.col("text").cast("string"), F.col("toxic").cast("int"))
    totals = dict(labelled.groupBy("toxic").count().collect())
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    words = _telling_words(labelled, toxic, clean, training)
    if not len(words):
        return ToxicityModel(words, np.zeros(0), 0.0)
    share = min(1.0, training.most_examples / max(toxic + clean, 1))
    rows = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)) \
        .mapInArrow(lambda batches: _examples(batches, words), "toxic int, sentences array<long>, words array<int>") \
        .toArrow()
    weights, offset = _fit(rows, len(words), training.steps)
    return ToxicityModel(words, weights, offset)


def _score(texts: pa.Array, model: ToxicityModel, table: HashTable, located: float) -> tuple[np.ndarray, list[list[dict]]]:
    """Score of each text, and its sentences that reach ``located``."""
    kinds, docs, sentences, data, bounds = _features(texts)
    at, number = table.find(kinds.ravel())
    word = at % len(docs) if len(docs) else at
    told, first, sentence = np.unique(sentences[word], return_index=True, return_inverse=True)
    z = model.offset + np.bincount(sentence, model.weights[number], len(told))
    p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    owner = docs[word[first]]
    total = 0.0 - np.expm1(np.bincount(owner, np.log1p(-np.minimum(p, 1 - 1e-12)), len(texts)))
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    bad = np.flatnonzero(p >= located)
    if len(bad):
        count = characters(data)
        edges = np.union1d(bounds, np.flatnonzero(SENTENCE_END[data]) + 1)
        starts = word_bounds(data, bounds, PUNCTUATION)[0][np.searchsorted(sentences, told[bad])]
        left = np.searchsorted(edges, starts, "right") - 1
        for k, a, b in zip(bad, edges[left], edges[left + 1], strict=True):
            base = count[bounds[owner[k]]]
            found[owner[k]].append({"start": count[a] - base, "end": count[b] - base, "score": p[k]})
    return np.clip(total, 0, 1), found


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   located: float = 0.5) -> DataFrame:
    """Toxicity of every whole text and the sentences that cause it.

    Returns id_col, score (0 to 1) and sentences: start and end character and score of each sentence
    that reaches ``located``. Null and empty texts, and texts without telling words, score 0.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashTable(model.hashes)
        for piece in pieces(batches):
            total, found = _score(piece.column("text"), model, table, located)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(total), pa.array(found, pa.list_(span))],
                                             ["id", "score", "sentences"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(score, f"id {kind}, score double, sentences array<struct<start: int, end: int, score: double>>") \
        .withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, least: float, text_col: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below ``least``."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = HashTable(model.hashes)
        for piece in pieces(batches, text_col):
            yield piece.filter(pa.array(_score(piece.column(text_col), model, table, 2.0)[0] < least))

    return docs.mapInArrow(judge, docs.schema)
