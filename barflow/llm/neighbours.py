"""Exact nearest neighbours by cosine, as a join of blocks of vectors.

Queries and candidates meet block by block. In each tile, products of vectors
rounded to 8 bits give every cosine up to a known error. Only pairs that the error
leaves a chance of being among the nearest are computed again from the original
vectors, so the result is exact.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEAREST = 5
QUERY_EVERY = 50
#: Rows of a tile; they bound the memory of a task.
QUERY_ROWS, CANDIDATE_ROWS = 1024, 2048
FOUND = "query_id long, vec_id long, score double"


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers of 8 bits, their scales, and the length of what rounding took off."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(units).max(axis=1) / 127
    whole = np.rint(units / scale[:, None]).astype(np.int8)
    return whole, scale, np.linalg.norm(units - whole * scale[:, None], axis=1)


def nearest_in_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                    nearest: int) -> list[tuple[int, int, float]]:
    """The nearest vectors to each query, without its own: (query, vector, cosine)."""
    whole_q, scale_q, lost_q = rounded(queries)
    whole_c, scale_c, lost_c = rounded(vectors)
    exact = np.float32 if queries.shape[1] * 127**2 < 2**24 else np.float64  # holds any sum of products
    about = (whole_q.astype(exact) @ whole_c.astype(exact).T) * scale_q[:, None] * scale_c
    error = lost_q[:, None] + (1 + lost_q[:, None]) * lost_c + 1e-9
    about[query_ids[:, None] == ids] = -np.inf
    if about.shape[1] > nearest:
        least = -np.partition(error - about, nearest - 1, axis=1)[:, nearest - 1]  # that many are surely as near
        at, found = np.nonzero(about + error >= least[:, None])
    else:
        at, found = np.nonzero(about > -np.inf)
    length_q, length_c = np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1)
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for i in range(0, len(at), 1 << 16):
        a, b = at[i:i + (1 << 16)], found[i:i + (1 << 16)]
        known = ids[b] != query_ids[a]
        a, b = a[known], b[known]
        scores = (queries[a] * vectors[b]).sum(axis=1) / (length_q[a] * length_c[b])
        for k, score, other in zip(a.tolist(), scores.tolist(), ids[b].tolist()):
            if len(heaps[k]) < nearest:
                heapq.heappush(heaps[k], (score, -other))
            elif (score, -other) > heaps[k][0]:
                heapq.heapreplace(heaps[k], (score, -other))
    return [(query, -other, score) for query, heap in zip(query_ids.tolist(), heaps) for score, other in heap]


def usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def find_nearest(vectors: DataFrame, nearest: int = NEAREST, query_every: int = QUERY_EVERY) -> DataFrame:
    """The ``nearest`` neighbours of every row whose vec_id is divisible by ``query_every``, among all other rows.

    Vectors that are null, zero or not finite take no part, nor do rows without a
    vec_id; vectors of different dimensions don't meet. Ties go to the smaller vec_id.
    A repeated vec_id asks once, and never finds itself.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))).withColumn("dimension", F.size("embedding"))
    asked = F.col("vec_id") % query_every == 0
    n, n_asked = rows.agg(F.count("*"), F.count_if(asked)).first()
    blocks, asked_blocks = -(-n // CANDIDATE_ROWS) or 1, -(-n_asked // QUERY_ROWS) or 1
    number = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where(asked).dropDuplicates(["vec_id"]).select(
        "*", number(asked_blocks).alias("asked_block"), every(blocks).alias("block"))
    candidates = rows.select("*", number(blocks).alias("block"), every(asked_blocks).alias("asked_block"))
    tile = ["dimension", "asked_block", "block"]

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            found = nearest_in_tile(queries["vec_id"].to_numpy(), np.stack(queries["embedding"]),
                                    candidates["vec_id"].to_numpy(), np.stack(candidates["embedding"]), nearest)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    found = queries.groupBy(*tile).cogroup(candidates.groupBy(*tile)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector."""
    return find_nearest(spark.read.parquet(f"{tables}/embeddings.parquet"))
