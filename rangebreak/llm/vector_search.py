"""Exact top-k search by inner product with MaxScore pruning.

Every dimension is a query term with a posting (its value) for every vector. In a shard of vectors,
a term's part of the score has a bound, taken from the largest and smallest posting. Terms whose
bounds together stay under the current k-th score are non-essential: no vector gets in by them
alone. The essential postings are traversed first, and the others are probed only for vectors that
can still compete. The best k of each shard are merged in the end.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per shard and queries per block; a task holds one of each.
SHARD, BLOCK = 32_768, 1024
#: Terms that are probed together.
PROBE = 8


def _kth(scores: np.ndarray, k: int) -> float:
    return float(np.partition(scores, -k)[-k]) if len(scores) >= k else -math.inf


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_id: int, query: np.ndarray, k: int,
                 high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of every vector that can be among the query's best k of the shard, ties included.

    ``high`` and ``low`` hold the largest and smallest posting of each term.
    """
    bound = np.maximum(query * high, query * low)
    spread = np.abs(query) * (high - low)
    order = np.argsort(-spread, kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what terms from each on can add at most
    others = ids != query_id
    first = np.flatnonzero(others)[:max(8 * k, 256)]
    least = _kth(vectors[first] @ query, k)
    essential = int(np.argmax(rest < least)) if (rest < least).any() else len(order)
    essential = max(essential, min(PROBE, len(order)))
    score = vectors[:, order[:essential]] @ query[order[:essential]]
    left = np.flatnonzero(others & (score + rest[essential] >= least))
    score = score[left]
    for start in range(essential, len(order), PROBE):
        terms = order[start:start + PROBE]
        score = score + vectors[np.ix_(left, terms)] @ query[terms]
        keep = score + rest[min(start + PROBE, len(order))] >= least
        left, score = left[keep], score[keep]
    final = score >= _kth(score, k)
    return ids[left[final]], score[final]


def _search(_: tuple, vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    parts = []
    if len(vectors) and len(queries):
        order = np.argsort(vectors["id"].to_numpy(), kind="stable")
        ids, matrix = vectors["id"].to_numpy()[order], np.stack(vectors["vector"].to_numpy())[order]
        asked = np.stack(queries["vector"].to_numpy())
        largest = max(int(np.abs(matrix).max(initial=0)), 1) * max(int(np.abs(asked).max(initial=0)), 1) * max(matrix.shape[1], 1)
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        matrix, asked = matrix.astype(kind), asked.astype(kind)
        high, low = matrix.max(axis=0), matrix.min(axis=0)
        for query_id, query in zip(queries["id"].to_numpy(), asked, strict=True):
            found, score = search_shard(ids, matrix, query_id, query, k, high, low)
            best = np.lexsort((found, -score))[:k]
            parts.append(pd.DataFrame({"query_id": query_id, "vec_id": found[best], "score": score[best].astype(np.int64)}))
    return pd.concat(parts) if parts else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors of largest inner product for every query.

    Both tables have rows (id bigint, vector array<bigint>) of one length. Returns query_id, rank from
    1, vec_id and score; equal scores go to the smaller id, and a query never finds its own id. Fewer
    vectors give fewer rows. A query id that occurs again is answered once, by its smallest vector.
    """
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    shards = max(1, math.ceil(vectors.count() / SHARD))
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    # Both sides need keys of one type, since equal numbers of different types go to different tasks.
    shard, block = (F.pmod(F.xxhash64("id"), F.lit(n)).cast("int") for n in (shards, blocks))
    held = vectors.select("id", "vector", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select("id", "vector", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), block.alias("block"))
    found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInPandas(
        lambda key, left, right: _search(key, left, right, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows (id, vector) with every component multiplied and rounded down; vectors that are null or
    hold a null or non-finite component are left out."""
    valid = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    return table.where(valid).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(F.lit(scale) * x.cast("double"))).alias("vector"))
