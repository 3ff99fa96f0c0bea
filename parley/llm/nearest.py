"""Nearest neighbours of many query vectors by a block matrix join.

Queries and candidates are dealt into blocks, and each pair of blocks is one tile: a matrix
product of 8-bit integers. Every vector knows how far its rounded form lies from it, so a tile
gives lower and upper bounds of all its distances. Only candidates whose lower bound does not
exceed the k-th smallest upper bound are computed again in double precision; the result is exact.
The best of each tile are merged with heaps.

Blocks bound what a task holds, whatever the number of vectors, and no side is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 1024
CANDIDATES_PER_BLOCK = 16_384
_LEVELS = 127.0

#: The same neighbours by comparing every pair, for a view ``embeddings``.
NEAREST_SQL = """
WITH v AS (
  SELECT vec_id, embedding::DOUBLE[] AS e FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), d AS (
  SELECT q.vec_id AS query_id, c.vec_id, sqrt(list_sum(list_transform(range(1, len(q.e) + 1), lambda i: (q.e[i] - c.e[i]) * (q.e[i] - c.e[i])))) AS score
  FROM v q JOIN v c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER w AS rank, vec_id, score FROM d
WINDOW w AS (PARTITION BY query_id ORDER BY score, vec_id)
QUALIFY row_number() OVER w <= 10
"""


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without repeated rows and rows whose id is null or whose vector is null,
    empty, all zeros or has a null or non-finite part."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0))
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).distinct())


def _rounded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors, the scale of each, and how far each lies from its original."""
    scale = np.abs(x).max(axis=1) / _LEVELS
    small = np.rint(x / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(x - small * scale[:, None], axis=1)


def tile_neighbours(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
                    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its k nearest vectors of the tile with another id: (query id, ids, distances)."""
    (q8, q_scale, q_off), (v8, v_scale, v_off) = _rounded(queries), _rounded(vectors)
    # Sums of products of 8-bit integers are exact in single precision for up to 1040 parts.
    dots = np.zeros((len(queries), len(vectors)), np.float64)
    for part in range(0, queries.shape[1], 1024):
        dots += q8[:, part:part + 1024].astype(np.float32) @ v8[:, part:part + 1024].astype(np.float32).T
    square = lambda small, scale: (small.astype(np.float64) ** 2).sum(axis=1) * scale ** 2
    q_square, v_square = square(q8, q_scale), square(v8, v_scale)
    # Rows that share an id count once, so the bound must cover k different ids.
    need = k * int(np.unique(ids, return_counts=True)[1].max())
    for i, query_id in enumerate(query_ids.tolist()):
        near = np.sqrt(np.maximum(q_square[i] + v_square - 2 * dots[i] * q_scale[i] * v_scale, 0))
        slack = (q_off[i] + v_off) + 1e-7 * (1 + near)
        other = ids != query_id
        upper = np.where(other, near + slack, np.inf)
        bound = np.partition(upper, need - 1)[need - 1] if need < other.sum() else np.inf
        rows = np.flatnonzero(other & (near - slack <= bound))
        exact = np.sqrt(((queries[i] - vectors[rows]) ** 2).sum(axis=1))
        order = np.lexsort((ids[rows], exact))
        _, first = np.unique(ids[rows][order], return_index=True)
        best = order[np.sort(first)[:k]]
        yield query_id, ids[rows][best], exact[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, queries_per_block: int = QUERIES_PER_BLOCK,
            candidates_per_block: int = CANDIDATES_PER_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest rows of each row for which ``is_query`` holds.

    The score is the Euclidean distance in double precision; ties go to the smaller id. A row is
    no neighbour of its own id. Rows that ``usable`` leaves out take no part, and vectors are only
    compared with those of equal length. Rows that share an id are one item, as near as the
    nearest of them.
    """
    rows = usable(vectors).withColumn("size", F.size("embedding"))
    asked = rows.where(is_query)
    n_queries, n_rows = asked.count(), rows.count()
    q_blocks, c_blocks = -(-max(n_queries, 1) // queries_per_block), -(-max(n_rows, 1) // candidates_per_block)
    block = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = asked.select("vec_id", "embedding", "size", block(q_blocks).alias("q_block"), each(c_blocks).alias("c_block"))
    # New names: both sides come from the same table.
    right = rows.select(F.col("vec_id").alias("other_id"), F.col("embedding").alias("vector"), F.col("size").alias("v_size"),
                        block(c_blocks).alias("v_block"), each(q_blocks).alias("for_block"))

    def compare(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [] if queries.empty or candidates.empty else list(tile_neighbours(
            np.stack(queries["embedding"]), queries["vec_id"].to_numpy(), np.stack(candidates["vector"]), candidates["other_id"].to_numpy(), k))
        return pd.DataFrame(found, columns=["query_id", "ids", "scores"], dtype=object).astype({"query_id": "int64"})

    def merge(key: tuple, tiles: pd.DataFrame) -> pd.DataFrame:
        best: dict[int, float] = {}
        for ids, scores in zip(tiles["ids"], tiles["scores"]):
            for i, s in zip(ids.tolist(), scores.tolist()):
                best[i] = min(s, best.get(i, s))
        top = nsmallest(k, ((s, i) for i, s in best.items()))
        return pd.DataFrame({"query_id": key[0], "rank": range(1, len(top) + 1), "vec_id": [i for _, i in top], "score": [s for s, _ in top]})

    tiles = left.groupBy("size", "q_block", "c_block").cogroup(right.groupBy("v_size", "for_block", "v_block")).applyInPandas(
        compare, "query_id bigint, ids array<bigint>, scores array<double>")
    return tiles.groupBy("query_id").applyInPandas(merge, "query_id bigint, rank int, vec_id bigint, score double")
