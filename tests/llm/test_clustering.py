"""Clusters with heap-ordered bounds against plain rounds that compare every vector with every centroid."""

import hashlib
from math import floor, isfinite

import numpy as np
import oracle
import pytest
from parley.llm import clustering


def plain(rows: list[tuple[int, list]], clusters: int = 16, rounds: int = 3) -> list[tuple]:
    kept = [(i, [floor(64 * float(x)) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids, x = np.array([v for _, v in first]), np.array([v for _, v in kept])
    nearest = lambda: np.stack([((x - c) ** 2).sum(axis=1) for c in centroids]).argmin(axis=0)
    for _ in range(rounds):
        own = nearest()
        centroids = np.array([x[own == k].sum(axis=0) // (own == k).sum() if (own == k).any() else c for k, c in enumerate(centroids)])
    own = nearest()
    away = ((x - centroids[own]) ** 2).sum(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    return sorted((i, int(k), int(d), int(away[own == k].sum()), int(away.sum()), digest[k]) for (i, _), k, d in zip(kept, own, away))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_as_plain_rounds(spark, scale):
    vectors = spark.read.parquet(oracle.data_dir(scale) + "/embeddings.parquet")
    got = sorted(tuple(r) for r in clustering.cluster_vectors(vectors).collect())
    assert got == plain([(r.vec_id, r.embedding) for r in vectors.collect()])


def test_ties_copies_unusable_vectors_and_few_rows(spark):
    """Made-up vectors on a coarse grid, so that many lie equally far from two centroids."""
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.integers(0, 2, 64) / 64]) for i in range(300)] + [(7, [0.0] * 64)] * 40
    rows += [(900, None), (901, [1.0] * 63), (902, [float("nan")] * 64), (903, [None] + [0.0] * 63), (904, [float("inf")] * 64)]
    schema = "vec_id long, embedding array<double>"
    frame = spark.createDataFrame(rows, schema).selectExpr("*", "1 as cluster", "2 as distance")
    assert sorted(tuple(r) for r in clustering.cluster_vectors(frame).collect()) == plain(rows)
    assert sorted(tuple(r) for r in clustering.cluster_vectors(spark.createDataFrame(rows[:3], schema)).collect()) == plain(rows[:3])
    assert clustering.cluster_vectors(spark.createDataFrame(rows[-5:], schema)).count() == 0


def test_only_expired_vectors_are_looked_at_again():
    rng = np.random.default_rng(4)
    centres = rng.integers(-1000, 1000, (8, 4))
    vectors = np.repeat(centres, 50, axis=0) + rng.integers(-3, 4, (400, 4))
    block, drift, looked = clustering.Block(vectors, 8), np.zeros(8), []
    for _ in range(5):
        looked.append(block.assign(centres, drift))
        assert (block.cluster == clustering.squared_distances(vectors, centres).argmin(axis=1)).all()
        moved = centres + rng.integers(-2, 3, centres.shape)
        drift, centres = drift + clustering.drift_after(centres, moved), moved
    assert looked[0] == 400 and max(looked[1:]) < 40
