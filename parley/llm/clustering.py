"""Exact k-means in which only vectors whose bounds expire are looked at again.

Each vector lies nearer to its own centroid than to any other by some gap. When centroids move, a
gap shrinks at most by how far its own centroid went plus the farthest way of another one. Every
cluster adds these ways up in one number, its drift, and keeps its vectors in a heap ordered by gap
plus the drift at the time they came in. Vectors at the top of the heap whose value the drift has
reached are taken out and compared with all centroids; the others stay where they are, untouched.

Vectors are whole numbers, so sums, means (rounded down) and distances are exact and the result
depends neither on the order of rows nor on how they are dealt out. They are kept in blocks, a row
of a table for each, with the heaps beside them; a round reads the blocks, writes them anew and
sends only sums and counts per cluster to the driver.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.plans.storage import cut_lineage, remove_scratch

CLUSTERS = 16
ROUNDS = 3
PARTS = 64
#: Vector parts are whole multiples of one over this number, rounded down.
SCALE = 64
#: Larger whole numbers would give distances beyond 64 bits.
LIMIT = 1 << 27
_BLOCK = "vec_ids binary, vectors binary, cluster binary, heaps binary, sums binary"


def whole_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector) with whole numbers, rounded down, in place of ``scale`` times each part.

    Rows are left out if their vector is null, has not just ``parts`` parts, or has a part that is
    null, not finite or, once scaled, as large as ``LIMIT``.
    """
    fits = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LIMIT)
    return (vectors.where((F.size("embedding") == parts) & F.forall("embedding", fits))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector")))


def first_centroids(whole: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors whose hashed ids are smallest, in that order; fewer if there are fewer vectors."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = whole.where("vec_id is not null").orderBy(key, "vector").limit(clusters).select("vector").collect()
    return np.array([r["vector"] for r in rows], np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector (row) to each centroid (column)."""
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Block:
    """Some vectors, their clusters, and a heap of (expiry, row) for each cluster."""

    def __init__(self, vectors: np.ndarray, clusters: int):
        self.vectors, self.cluster = vectors, np.zeros(len(vectors), np.int32)
        # Nothing is known at first, so everything is due.
        self.heaps = [[(-np.inf, i) for i in range(len(vectors))], *([] for _ in range(clusters - 1))]

    def assign(self, centroids: np.ndarray, drift: np.ndarray) -> int:
        """Move vectors whose gap may have closed to their nearest centroid; returns how many were looked at."""
        due = []
        for heap, limit in zip(self.heaps, drift):
            while heap and heap[0][0] <= limit:
                due.append(heappop(heap)[1])
        if due:
            rows = np.array(due)
            squares = squared_distances(self.vectors[rows], centroids)
            best = squares.argmin(axis=1)
            self.cluster[rows] = best
            ways = np.sqrt(np.sort(squares, axis=1)[:, :2])
            gap = ways[:, 1] - ways[:, 0] if len(centroids) > 1 else np.full(len(rows), np.inf)
            # A little is taken off for rounding in roots and sums.
            expiry = gap + drift[best] - 1e-9 * (1 + ways[:, -1] + drift[best])
            for k, value, i in zip(best.tolist(), expiry.tolist(), due):
                heappush(self.heaps[k], (value, i))
        return len(due)

    def sums(self, clusters: int) -> np.ndarray:
        """Per cluster the sum of its vectors and, last, their number."""
        total = np.zeros((clusters, self.vectors.shape[1] + 1), np.int64)
        np.add.at(total, self.cluster, np.column_stack([self.vectors, np.ones(len(self.vectors), np.int64)]))
        return total


def drift_after(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """By how much the gaps of each cluster can have shrunk when the centroids moved."""
    way = np.sqrt(((after - before) ** 2).sum(axis=1).astype(float))
    if len(way) == 1:
        return way
    others = np.where(np.arange(len(way)) == way.argmax(), np.sort(way)[-2], way.max())
    return (way + others) * (1 + 1e-9)


def _pack_heaps(heaps: list[list[tuple[float, int]]]) -> bytes:
    return pickle.dumps([(np.array([v for v, _ in h]), np.array([i for _, i in h], np.int32)) for h in heaps])


def _unpack_heaps(data: bytes) -> list[list[tuple[float, int]]]:
    return [list(zip(values.tolist(), rows.tolist())) for values, rows in pickle.loads(data)]


def _row(ids: bytes, block: Block, clusters: int) -> list[bytes]:
    return [ids, block.vectors.astype("<i4").tobytes(), block.cluster.tobytes(), _pack_heaps(block.heaps), block.sums(clusters).tobytes()]


def _as_batch(rows: list[list[bytes]]) -> pa.RecordBatch:
    names = [c.split()[0] for c in _BLOCK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(list(c), pa.binary()) for c in zip(*rows)] or [pa.array([], pa.binary())] * len(names), names)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1, parts: int = PARTS) -> DataFrame:
    """One row per usable row of ``vectors`` (vec_id, embedding): vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256.

    Vectors become whole numbers (``whole_vectors``). The first centroids are those of ``first_centroids``;
    each round gives every vector to its nearest centroid (ties: the smaller number) and then moves each
    centroid to the mean of its vectors, rounded down; one without vectors stays. At last vectors are
    assigned once more. ``distance`` is the squared distance to the centroid, summed in ``cluster_inertia``
    and ``inertia``. Repeated rows count as often as they occur. Other columns are not carried over.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, parts)
    centroids = first_centroids(whole, clusters, seed)
    n = len(centroids)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    out = f"vec_id {id_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not n:
        return spark.createDataFrame([], out)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = Block(batch.column("vector").flatten().to_numpy().reshape(-1, parts).astype(np.int64), n)
                block.assign(centroids, np.zeros(n))
                yield _as_batch([_row(pickle.dumps(batch.column("vec_id")), block, n)])

    def advance(centroids: np.ndarray, drift: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, vectors, cluster, heaps, _ in zip(*(c.to_pylist() for c in batch.columns)):
                    block = Block(np.frombuffer(vectors, "<i4").reshape(-1, parts).astype(np.int64), n)
                    block.cluster, block.heaps = np.frombuffer(cluster, np.int32).copy(), _unpack_heaps(heaps)
                    block.assign(centroids, drift)
                    yield _as_batch([_row(ids, block, n)])
        return run

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((np.frombuffer(s, np.int64) for b in batches for s in b.column("sums").to_pylist()), np.zeros(n * (parts + 1), np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(total)], ["place", "part"])

    blocks, folder = cut_lineage(whole.select("vec_id", "vector").mapInArrow(build, _BLOCK), spark, "vector-blocks")
    drift = np.zeros(n)
    for _ in range(rounds):
        summed = blocks.select("sums").mapInArrow(totals, "place bigint, part bigint").groupBy("place").agg(F.sum("part").alias("total"))
        total = np.zeros(n * (parts + 1), np.int64)
        for r in summed.collect():  # one number for each part of each centroid
            total[r["place"]] = r["total"]
        total = total.reshape(n, parts + 1)
        moved = np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), centroids)
        drift, centroids, done = drift + drift_after(centroids, moved), moved, folder
        blocks, folder = cut_lineage(blocks.mapInArrow(advance(centroids, drift), _BLOCK), spark, "vector-blocks")
        remove_scratch(spark, done)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, vectors, cluster in zip(*(batch.column(c).to_pylist() for c in ("vec_ids", "vectors", "cluster"))):
                own = np.frombuffer(cluster, np.int32)
                away = ((np.frombuffer(vectors, "<i4").reshape(-1, parts) - centroids[own]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([pickle.loads(ids), pa.array(own), pa.array(away)], ["vec_id", "cluster", "distance"])

    placed, _ = cut_lineage(blocks.mapInArrow(rows, f"vec_id {id_type}, cluster int, distance bigint"), spark, "clusters")
    remove_scratch(spark, folder)
    inertia = {r["cluster"]: r["d"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    by_cluster = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return placed.select("vec_id", "cluster", "distance", by_cluster([inertia.get(k, 0) for k in range(n)]).cast("long").alias("cluster_inertia"),
                         F.lit(sum(inertia.values())).cast("long").alias("inertia"), by_cluster(digests).alias("centroid_sha256"))
