"""SimHash near-duplicates: fingerprints of word shingles, linked when few bits differ.

Pairs are found by pigeonring filtering. The 64 bits form a ring of five segments. If two
fingerprints differ in at most two bits, then from some segment on every chain of k consecutive
segments differs in at most 2k/5 bits, rounded down: none in the first two segments, one at most
over the first four. The first condition is a shared key of about 26 bits. Fingerprints that share
one also get a key for each bit of the next two segments, with that bit left out; two fingerprints
meet in such a key only if they agree on four segments but for that bit. What then remains free is
one segment, so a group of keys is bounded however many near-copies a text has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangebreak.llm.graph import components, saved
from rangebreak.llm.text import pieces

SEED = 42
#: First bit and width of each ring segment.
SEGMENTS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]


def fingerprint(text: str, words: int) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 without words."""
    found = text.encode().lower().split()  # on bytes, both know ASCII only
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found]) - 1
    size = min(words, len(found))
    first = np.concatenate([[0], ends[:-1] + 1])[:len(found) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(first, ends[size - 1:].tolist(), strict=True)], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[start:start + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, fingerprint as bigint) of every whole text; null and empty texts have fingerprint 0."""
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            found = np.array([fingerprint(text or "", words) for text in piece.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _mask(*segments: int) -> int:
    """The bits of ring segments, as a signed 64-bit number."""
    bits = sum(((1 << width) - 1) << first for first, width in (SEGMENTS[s % 5] for s in segments))
    return bits - (1 << 64) if bits >> 63 else bits


def close_pairs(prints: DataFrame) -> DataFrame:
    """Every pair a < b of the distinct values in column fingerprint that differ in 1 or 2 bits."""
    starts = [F.struct(F.lit(s).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_mask(s, s + 1))).alias("key"))
              for s in range(5)]
    keyed = prints.select("fingerprint", F.inline(F.array(*starts)))
    shared = keyed.groupBy("start", "key").count().where("count > 1").select("start", "key")
    left_out = F.lit(None)
    for s in range(5):
        free = [1 << bit for first, width in (SEGMENTS[(s + 2) % 5], SEGMENTS[(s + 3) % 5]) for bit in range(first, first + width)]
        free = [bit - (1 << 64) if bit >> 63 else bit for bit in free]
        left_out = F.when(F.col("start") == s, F.array(*map(F.lit, free))).otherwise(left_out)
    chains = F.lit(None)
    for s in range(5):
        chains = F.when(F.col("start") == s, F.lit(_mask(s, s + 1, s + 2, s + 3))).otherwise(chains)
    deep = keyed.join(shared, ["start", "key"]).withColumn("chain", chains) \
        .select("fingerprint", "start", "chain", F.explode(left_out).alias("bit")) \
        .withColumn("key", F.expr("fingerprint & chain & ~bit"))
    a, b = deep.alias("a"), deep.select("fingerprint", "start", "bit", "key").alias("b")
    return a.join(b, ["start", "bit", "key"]) \
        .where("a.fingerprint < b.fingerprint and bit_count(a.fingerprint ^ b.fingerprint) <= 2") \
        .selectExpr("a.fingerprint a", "b.fingerprint b").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, words: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint and the class of documents it can be reached from in steps of at most two bits.

    Returns id_col, fingerprint (16 hex digits) and component_id, the smallest id of the class. Every
    row gives one row; texts without words share fingerprint 0 and are linked like any others.
    """
    prints = saved(spark, fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    found = components(spark, close_pairs(distinct))
    classes = distinct.join(found, distinct.fingerprint == found.node, "left") \
        .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(least, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint") \
        .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
