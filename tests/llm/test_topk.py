"""Exact search against all products."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendcast.llm import topk

SCHEMA = "vec_id long, embedding array<float>, score long, rank int"


def brute_force(rows, k):
    vectors = {i: [int(np.floor(float(np.float32(x)) * 1024)) for x in v] for i, v in rows}
    out = []
    for q, a in vectors.items():
        if q % 10 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q and len(a) == len(b))
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def search(spark, rows, k):
    frame = spark.createDataFrame([(i, v, None, None) for i, v in rows], SCHEMA)
    vectors = frame.withColumn("vector", topk.scaled(F.col("embedding")))
    return sorted(tuple(r) for r in topk.top_products(vectors, F.col("vec_id") % 10 == 0, k).collect())


def clustered(n, dimensions, seed=4):
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(6, dimensions))
    return [(k, (centres[k % 6] + 0.2 * draw.normal(size=dimensions)).tolist()) for k in range(n)]


def test_finds_the_best_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "BLOCK", 150)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)
    rows = clustered(600, 8)
    assert search(spark, rows, 10) == brute_force(rows, 10)


def test_trees_leave_out_distant_pairs(monkeypatch):
    monkeypatch.setattr(topk, "LEAF", 16)
    rows = np.array([v for _, v in clustered(3000, 4)])
    compared = []
    compare = topk.Search.compare
    monkeypatch.setattr(topk.Search, "compare", lambda self, query, points: (compared.append(len(query.points) * len(points)), compare(self, query, points)))
    vectors, ids = np.floor(rows * 1024).astype(int), np.arange(3000)
    found = topk.Search(ids[::10], vectors[::10], ids, vectors, 5)
    products = (vectors[::10] @ vectors.T).astype(float)
    products[np.arange(300), ids[::10]] = -np.inf
    assert np.array_equal(found.scores, -np.sort(-products)[:, :5])
    assert sum(compared) < 0.5 * 300 * 3000


def test_odd_vectors(spark):
    same = [(k, [1.0, 0.5]) for k in range(300, 340)]
    rows = [(10, [0.5, 0.25]), (20, [1.0]), (21, [2.0]), (30, [0.0, 0.0]), (40, [1.0, 2.0, 3.0]), *same]
    odd = [(50, None), (51, []), (52, [1.0, None]), (53, [float("nan"), 1.0]), (60, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    assert search(spark, [*rows, *odd, rows[0], same[3]], 4) == brute_force(rows, 4)


@pytest.mark.parametrize("rows", [[], [(10, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_no_partners_or_queries(spark, rows):
    assert search(spark, rows, 4) == []


def test_products_beyond_exact_doubles(spark):
    rows = [(10, [2.0**20 + 0.125, 3.0]), (1, [2.0**20 + 0.125, 1.0]), (2, [2.0**20 + 0.125, 2.0]), (3, [2.0**20, 2.0])]
    assert search(spark, rows, 3) == brute_force(rows, 3)
