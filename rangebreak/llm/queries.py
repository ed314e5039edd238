"""Each operator applied to the tables of a data folder, with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebreak.llm import (byte_bpe, decontaminate, graph, language, repeats, screen, secret_scan, simhash,
                            token_alignment, token_counts, token_shards, toxicity, vector_search)
from rangebreak.workspace import new_store_root


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> list[bytes]:
    """The vocabulary of a rank file; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name)) as lines:
        return byte_bpe.read_ranks(lines.read().splitlines())


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The definition of a tokenizer; the folder defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document that lie in a 400-byte string which also starts elsewhere, and a digest of the rest."""
    docs = _table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = repeats.find_repeats(spark, docs, length=400) \
        .select("row", "n_removed", "n_spans", F.sha2("kept", 256).alias("rest_sha256"))
    whole = docs.select("doc_id", repeats.row_key("text").alias("row"), F.octet_length("text").cast("long").alias("n_bytes"),
                        F.sha2("text", 256).alias("text_sha256"))
    none = F.lit(0).cast("long")
    return whole.join(found, "row", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", none).alias("n_removed"), F.coalesce("n_spans", none).alias("n_spans"),
        F.coalesce("rest_sha256", "text_sha256").alias("kept_sha256"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the source name and of every line of every document."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), rank_file(name="byte_bpe_50k.tiktoken"),
                                     ["source", "text"])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontaminate.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each pattern per document, a digest of their spans, and all spans."""
    docs = _table(spark, data_dir, "documents")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.scan_secrets(docs, secret_scan.train_secrets(docs)).select(
        "doc_id", *map(number, secret_scan.PATTERNS), F.sha2(written("base"), 256).alias("base_sha256"),
        written("found").alias("spans"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes of every document."""
    return byte_bpe.encode_documents(_table(spark, data_dir, "documents"), rank_file(), keep_ids=False) \
        .withColumn("n_tokens", F.col("n_tokens").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds."""
    docs = _table(spark, data_dir, "documents")
    model = language.train_language(docs.where(_fold(4) != 2))
    return language.identify_language(docs, model).withColumn("held_out", _fold(4) == 2) \
        .select("doc_id", "held_out", "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector with all others."""
    vectors = vector_search.whole_vectors(_table(spark, data_dir, "embeddings"), 64)
    return vector_search.top_k(vectors, vectors.where("id % 20 = 0"), 20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of three-word shingles of every document and its near-duplicate class."""
    return simhash.near_duplicates(spark, _table(spark, data_dir, "documents"), words=3)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two of three folds."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        "sentences")


def tokenized_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, read back from the shards they were written to."""
    path = new_store_root(spark, "tokens")
    token_shards.write_shards(_table(spark, data_dir, "documents"), tokenizer_file(), path, end_id=2)
    return token_shards.read_documents(spark, path, keep_tokens=False)


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer and of a sentencepiece model correspond in every document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return token_alignment.align_tokens(spark, _table(spark, data_dir, "documents"), tokenizer_file(), model, keep_groups=False)


#: Documents with at least this score count as toxic.
TOXIC = 0.7


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Learned from the labelled documents outside the held-out fold.

    Training reads them several times, so they are joined and written once; documents without a label
    mostly stay out of the join.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    learned = _table(spark, data_dir, "labels").where(_fold(3) != 1).select("doc_id", "toxic")
    labelled = screen.screened(docs, "doc_id", learned).join(learned, "doc_id").select("text", "toxic")
    return toxicity.train_toxicity(graph.saved(spark, labelled, "labelled"))
