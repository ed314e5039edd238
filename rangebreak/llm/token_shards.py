"""Token ids of a corpus in compressed shards that can be searched without decoding them.

Documents are laid out in the order of their ids, each followed by an end token. A shard is one Parquet
file with one row: the wavelet matrix of its tokens (bit planes with their rank counts), the ids of its
documents and where they end. Spark writes the files, so a lost executor or a repeated task leaves
neither gaps nor doubles. The tokens of any document or position, the number of occurrences of a token
and their places all come from that file alone.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangebreak.llm.text import pieces
from rangebreak.llm.wavelet import BitPlane, WaveletMatrix
from rangebreak.llm.word_encoder import word_encoder

#: Tokens after which a shard is full; a longer document has a shard of its own.
SHARD_TOKENS = 1 << 22
#: Bytes of texts encoded together, so that words that repeat in them are looked up once.
TEXT_BYTES = 4 << 20


def write_shards(docs: DataFrame, definition: str, path: str, end_id: int, bits: int = 16,
                 shard_tokens: int = SHARD_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the shards to ``path``.

    ``definition`` is the JSON of a byte-level tokenizer whose ids, and ``end_id``, lie below
    ``2 ** bits``. Null and empty texts are documents of an end token alone. Rows without an id come
    first; rows with the same id follow each other in the order of a hash of their texts. Other columns are
    ignored.
    """
    order = ["id", F.xxhash64("text")]  # Spark samples these to cut the ranges, so no whole texts
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text")) \
        .repartitionByRange(*order).sortWithinPartitions(*order)
    id_type = rows.schema["id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(definition), TaskContext.get().partitionId()
        number, held, ids, tokens = 0, 0, [], []

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.of(np.concatenate(tokens), bits)
            planes = [{"bits": plane.words.tobytes(), "ones": plane.counts.tobytes()} for plane in matrix.planes]
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()),
                "n_tokens": pa.array([held], pa.int64()), "ids": pa.array([ids], pa.list_(id_kind)),
                "ends": pa.array([np.cumsum([*map(len, tokens)])], pa.list_(pa.int64())),
                "planes": pa.array([planes], pa.list_(pa.struct({"bits": pa.binary(), "ones": pa.binary()})))})

        for piece in pieces(batches, most_bytes=TEXT_BYTES):
            id_kind = piece.column("id").type
            texts = [text or "" for text in piece.column("text").to_pylist()]
            for row_id, encoded in zip(piece.column("id").to_pylist(), encoder.encode(texts), strict=True):
                if ids and held + len(encoded) >= shard_tokens:
                    yield shard()
                    number, held, ids, tokens = number + 1, 0, [], []
                ids.append(row_id)
                tokens.append(np.append(encoded, np.uint32(end_id)))
                held += len(encoded) + 1
        if ids:
            yield shard()

    rows.mapInArrow(encode, f"part int, number int, n_tokens long, ids array<{id_type}>, ends array<long>, "
                            "planes array<struct<bits: binary, ones: binary>>") \
        .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path)


def matrix_of(planes: list[dict[str, bytes]], n_tokens: int) -> WaveletMatrix:
    """The wavelet matrix of a shard's row."""
    return WaveletMatrix([BitPlane(np.frombuffer(plane["bits"], np.uint8), np.frombuffer(plane["ones"], np.uint32), n_tokens)
                          for plane in planes])


def _from_shards(spark: SparkSession, path: str, columns: str,
                 read: Callable[[WaveletMatrix, np.ndarray], tuple[np.ndarray, dict[str, pa.Array]]]) -> DataFrame:
    """Rows (doc_id, part, number and ``columns``) that ``read`` finds in each shard.

    ``read`` takes a shard's matrix and the ends of its documents. It returns the number of a document
    for every row, and the columns.
    """
    shards = spark.read.parquet(path).select("part", "number", "n_tokens", "ids", "ends", "planes")
    id_type = shards.schema["ids"].dataType.elementType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, number, size, _, ends, planes = (column[k] for column in batch.columns)
                at, found = read(matrix_of(planes.as_py(), size.as_py()), ends.values.to_numpy())
                same = lambda value, n=len(at): pa.array(np.full(n, value.as_py()), pa.int32())
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("ids")[k].values.take(pa.array(at)),
                                                  "part": same(part), "number": same(number), **found})

    return shards.mapInArrow(rows, f"doc_id {id_type}, part int, number int, {columns}")


def read_documents(spark: SparkSession, path: str, keep_tokens: bool = True) -> DataFrame:
    """Every document of the shards at ``path``, decoded from them.

    Returns doc_id, start (tokens of all documents before it), n_tokens (with the end token),
    ids_crc32 (of all ids as little-endian unsigned 32-bit integers) and, with ``keep_tokens``, the ids.
    """
    def read(matrix: WaveletMatrix, ends: np.ndarray) -> tuple[np.ndarray, dict[str, pa.Array]]:
        tokens = matrix.numbers().astype("<u4")
        starts = np.concatenate([[0], ends[:-1]])
        sums = [zlib.crc32(tokens[start:end]) for start, end in zip(starts, ends, strict=True)]
        bounds = np.append(starts, ends[-1]).astype(np.int32)
        ids = pa.ListArray.from_arrays(bounds, tokens.view(np.int32)) if keep_tokens else pa.nulls(len(ends), pa.list_(pa.int32()))
        return np.arange(len(ends)), {"inner": pa.array(starts), "n_tokens": pa.array(ends - starts),
                                      "ids_crc32": pa.array(sums, pa.int64()), "token_ids": ids}

    # One row per shard, not per document: the bit planes are not read here.
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    before = spark.read.parquet(path).select("part", "number", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    found = _from_shards(spark, path, "inner long, n_tokens long, ids_crc32 long, token_ids array<int>", read)
    return found.join(before, ["part", "number"]).select(
        "doc_id", (F.col("before") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32", *["token_ids"] * keep_tokens)


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token: doc_id and position in the document, from 0. Nothing is decoded."""
    def read(matrix: WaveletMatrix, ends: np.ndarray) -> tuple[np.ndarray, dict[str, pa.Array]]:
        places = matrix.find(token)
        doc = np.searchsorted(ends, places, "right")
        return doc, {"position": pa.array(places - np.concatenate([[0], ends])[doc])}

    return _from_shards(spark, path, "position long", read).select("doc_id", "position")
