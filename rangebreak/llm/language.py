"""Language identification by the nearest of several centroids per language.

Texts become vectors of byte bigrams and trigrams (hashed to a fixed width), weighted by TF-IDF and
scaled to length one. Each language has several centroids, since short notes, tables and prose of
one language differ; the closest centroid by cosine decides, and a text farther from it than nearly
all training texts is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangebreak.llm.text import LOWER, PUNCTUATION, flat, pieces

WIDTH = 4096
#: Digits and punctuation say little about a language: they all count as one space.
_LETTERS = np.where(PUNCTUATION | np.isin(np.arange(256), np.arange(48, 58)), np.uint8(32), LOWER).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Inverse document frequencies; language, direction and reach of each centroid."""

    idf: np.ndarray
    langs: list[str]
    centroids: np.ndarray
    reach: np.ndarray


@dataclass(frozen=True)
class LanguageTraining:
    """About how many texts per language are clustered, into how many centroids, in how many
    rounds, and the share of those texts that may lie beyond a centroid's reach."""

    texts_per_lang: int = 600
    centroids: int = 4
    rounds: int = 12
    beyond: float = 0.005


def _gram_counts(texts: pa.Array) -> np.ndarray:
    """How often each hashed bigram and trigram occurs in each text."""
    data, bounds = flat(texts)
    letters = _LETTERS[data]
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds)) * WIDTH
    counts = np.zeros(len(texts) * WIDTH, np.int64)
    code = np.zeros(len(letters), np.uint32)
    for size in (2, 3):
        code = letters if size == 2 else code
        code = (code[:-1] * np.uint32(0x01000193)) ^ letters[size - 1:] if len(code) > 1 else code[:0]
        inside = owner[:len(code)] == owner[size - 1:]
        slot = (code * np.uint32(0x9E3779B1)) >> np.uint32(20)
        counts += np.bincount((owner[:len(code)] + slot)[inside], minlength=len(counts))
    return counts.reshape(len(texts), WIDTH)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts).astype(np.float32) * idf.astype(np.float32)
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(WIDTH, np.int64)
    for piece in pieces(batches, most_rows=256):
        seen += (_gram_counts(piece.column("text")) > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(WIDTH)), pa.array(seen)], ["gram", "n"])


def _cluster(texts: pd.DataFrame, training: LanguageTraining) -> pd.DataFrame:
    """Spherical k-means over the sampled texts of one language."""
    texts = texts.sort_values("key")
    vectors = np.stack(texts["vector"].to_numpy())
    centres = vectors[:1]
    while len(centres) < min(training.centroids, len(vectors)):  # the next start is the text farthest from all others
        centres = np.vstack([centres, vectors[np.argmin((vectors @ centres.T).max(axis=1))]])
    for _ in range(training.rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k]
                         for k in range(len(centres))])
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    closeness = vectors @ centres.T
    nearest = closeness.argmax(axis=1)
    reach = [float(np.quantile(closeness[nearest == k, k], training.beyond)) if (nearest == k).any() else 0.0
             for k in range(len(centres))]
    return pd.DataFrame({"lang": texts["lang"].iloc[0], "centroid": list(centres), "reach": reach})


def train_language(labelled: DataFrame, training: LanguageTraining = LanguageTraining()) -> LanguageModel:
    """Learn from rows (text, lang); rows with a null lang or without a letter are ignored.

    Document frequencies cover all rows. The centroids come from about ``training.texts_per_lang``
    texts of each language, chosen by a hash of the text.
    """
    labelled = labelled.select(F.col("text").cast("string"), F.col("lang").cast("string")) \
        .where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = dict(labelled.groupBy("lang").count().collect())
    seen = np.zeros(WIDTH)
    for gram, n in labelled.select("text").mapInArrow(_document_frequencies, "gram long, n long") \
            .groupBy("gram").agg(F.sum("n")).collect():
        seen[gram] = n
    idf = np.log((1 + sum(sizes.values())) / (1 + seen)) + 0.1

    def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most_rows=256):
            rows = _vectors(_gram_counts(piece.column("text")), idf)
            yield pa.RecordBatch.from_arrays(
                [piece.column("lang"), piece.column("key"),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, rows.size + 1, WIDTH), pa.int32()), pa.array(rows.ravel()))],
                ["lang", "key", "vector"])

    key = F.xxhash64("text", F.lit("sample"))
    chosen = F.lit(False)
    for lang, size in sizes.items():
        # Keys spread evenly over all 64-bit integers, so a sample of any share can be cut from them.
        below = min(2**64 * training.texts_per_lang // size, 2**64) - 2**63 - 1
        chosen = chosen | ((F.col("lang") == lang) & (key <= F.lit(below)))
    found = labelled.where(chosen).withColumn("key", key).mapInArrow(embed, "lang string, key long, vector array<float>") \
        .groupBy("lang").applyInPandas(lambda texts: _cluster(texts, training),
                                       "lang string, centroid array<float>, reach double") \
        .toPandas().sort_values(["lang", "reach"], kind="stable")
    centroids = np.stack(found["centroid"].to_numpy()) if len(found) else np.zeros((0, WIDTH), np.float32)
    return LanguageModel(idf, found["lang"].tolist(), centroids, found["reach"].to_numpy(float))


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns id_col, lang_pred, score (cosine to the nearest centroid, 0 to 1) and rejected (the text
    lies beyond that centroid's reach). A null text, a text without a letter and every text of a
    model without centroids is ``und`` with score 0, rejected.
    """
    text = docs[text_col].cast("string")
    rows = docs.select(docs[id_col].alias("id"), text.alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("written"))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = np.array([*model.langs, "und"], object)
        for piece in pieces(batches, most_rows=256):
            written = piece.column("written").to_numpy(zero_copy_only=False) & bool(len(model.langs))
            best, score = np.full(len(written), len(model.langs)), np.zeros(len(written))
            if written.any():
                close = _vectors(_gram_counts(piece.column("text")), model.idf) @ model.centroids.T
                best = np.where(written, close.argmax(axis=1), best)
                score = np.where(written, np.clip(close.max(axis=1), 0, 1), 0.0)
            rejected = score < np.append(model.reach, 2.0)[best]
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(langs[best], pa.string()), pa.array(score, pa.float64()), pa.array(rejected)],
                ["id", "lang_pred", "score", "rejected"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(identify, f"id {kind}, lang_pred string, score double, rejected boolean") \
        .withColumnRenamed("id", id_col)
