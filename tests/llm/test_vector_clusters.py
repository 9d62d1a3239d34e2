"""Clusters against plain distances between all vectors and centroids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from spendcast.llm import vector_clusters
from spendcast.llm.vector_clusters import Cells, cluster_vectors, intervals, nearest

SCHEMA = "vec_id long, vector array<long>, cluster string, distance double"


def by_hand(ids, vectors, clusters, rounds):
    order = sorted(range(len(ids)), key=lambda k: (ids[k] * 7 % 101, tuple(vectors[k])))[:clusters]
    centroids = vectors[order]
    for left in range(rounds, -1, -1):
        distance = ((vectors[:, None] - centroids) ** 2).sum(2)
        cluster = distance.argmin(1)
        if left:
            centroids = np.array([vectors[cluster == k].sum(0) // (cluster == k).sum() if (cluster == k).any() else c for k, c in enumerate(centroids)])
    return cluster, distance.min(1), centroids


def test_clusters_equal_those_from_all_distances(spark):
    draw = np.random.default_rng(3)
    vectors = draw.integers(-30, 30, (5, 12))[draw.integers(0, 5, 400)] + draw.integers(-6, 7, (400, 12))
    vectors[50:60] = vectors[49]  # ties
    ids = np.arange(400) // 2 * 2  # repeated ids
    odd = [(None, [0] * 12), (900, None), (901, [1] * 11), (902, [None] * 12), (903, [])]
    rows = spark.createDataFrame([(i, v, None, None) for i, v in [*zip(ids.tolist(), vectors.tolist()), *odd]], SCHEMA)
    found = cluster_vectors(rows, 12, 6, 3, F.col("vec_id") * 7 % 101).collect()
    cluster, distance, centroids = by_hand(ids, vectors, 6, 3)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == sorted(zip(ids.tolist(), cluster.tolist(), distance.tolist()))
    for r in found:
        assert r.centroid == centroids[r.cluster].tolist()
        assert (r.cluster_inertia, r.inertia) == (distance[cluster == r.cluster].sum(), distance.sum())


def test_intervals_hold_the_distances_and_spare_most_vectors():
    draw = np.random.default_rng(4)
    centroids = draw.normal(1000, 3000, (16, 64)).astype(np.int64)
    vectors = centroids[draw.integers(0, 16, 3000)] + draw.normal(0, 3000, (3000, 64)).astype(np.int64)
    grid = Cells(vectors.min(0), vectors.max(0))
    cells = grid.of(vectors)
    low, high = intervals(cells, grid, centroids)
    exact = (centroids**2).sum(1) - 2 * vectors @ (centroids - centroids.mean(0).astype(int)).T
    assert (low <= exact).all() and (exact <= high).all()
    found, fetched = nearest(cells, vectors, grid, centroids)
    assert (found == exact.argmin(1)).all()
    assert fetched < len(vectors) / 10


def test_few_no_and_huge_vectors(spark):
    assert cluster_vectors(spark.createDataFrame([], SCHEMA), 3, 4, 2, F.col("vec_id")).count() == 0
    huge = spark.createDataFrame([(1, [2**60, -(2**60)], None, None), (2, [0, 0], None, None)], SCHEMA)
    found = {r.vec_id: r for r in cluster_vectors(huge, 2, 4, 2, F.col("vec_id")).collect()}
    assert found[1].centroid == [vector_clusters.LARGEST, -vector_clusters.LARGEST] and found[1].inertia == 0
