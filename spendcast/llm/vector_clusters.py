"""Clustering vectors around centroids, with a compressed copy that decides most of them.

Every vector is also kept as a VA-file entry: one cell of a few bits per dimension. For
each centroid, a table says how little and how much a cell can add to the distance from
it, so a vector's cells give an interval for each centroid. If the nearest interval lies
below all others, the centroid is found; the full vector is compared only with the
centroids whose intervals overlap.

What a vector adds to all its distances alike is left out of the intervals: its own
length, and its product with the centroids' mean ``m``. They hold ``|c|^2 - 2 (c - m).x``
and are far narrower than those of the distances themselves.

Vectors stay where they are stored. Each round reads them once and sends no more than
sums per centroid, whose number and size are parameters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spendcast.llm.storage import kept, measured

#: Bits of a cell.
BITS = 6
#: Components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 1 << 27


class Cells:
    """Equal cells between the least and the greatest value of every dimension."""

    def __init__(self, least: np.ndarray, greatest: np.ndarray):
        self.least, self.span = least, greatest - least + 1

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return (((vectors - self.least) << BITS) // self.span).astype(np.uint8)

    def values(self) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest whole number in each cell, a row per dimension."""
        edge = self.least[:, None] - (-np.arange((1 << BITS) + 1) * self.span[:, None] >> BITS)
        return edge[:, :-1], np.maximum(edge[:, 1:] - 1, edge[:, :-1])


def intervals(cells: np.ndarray, grid: Cells, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of ``|c|^2 - 2 (c - m).x`` for each entry and centroid, summed from lookup tables."""
    apart = centroids - centroids.mean(axis=0).astype(np.int64)
    low = np.zeros((len(cells), len(centroids)), np.int64)
    high = np.zeros_like(low)
    for axis, ends in enumerate(zip(*grid.values())):
        table = [centroids[:, axis] ** 2 - 2 * end[:, None] * apart[:, axis] for end in ends]
        low += np.minimum(*table)[cells[:, axis]]
        high += np.maximum(*table)[cells[:, axis]]
    return low, high


def nearest(cells: np.ndarray, vectors: np.ndarray, grid: Cells, centroids: np.ndarray) -> tuple[np.ndarray, int]:
    """The nearest centroid of each vector, ties to the first, and how many full vectors that took."""
    low, high = intervals(cells, grid, centroids)
    possible = low <= high.min(axis=1)[:, None]
    found = possible.argmax(axis=1)
    open_ = np.flatnonzero(possible.sum(axis=1) > 1)
    best = np.full(len(open_), np.iinfo(np.int64).max)
    for k, centroid in enumerate(centroids):
        asked = np.flatnonzero(possible[open_, k])
        distance = ((vectors[open_[asked]] - centroid) ** 2).sum(axis=1)
        closer = distance < best[asked]
        best[asked[closer]], found[open_[asked[closer]]] = distance[closer], k
    return found, len(open_)


def _matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def cluster_vectors(vectors: DataFrame, dimensions: int, clusters: int, rounds: int, first: Column) -> DataFrame:
    """One row per vector: ``vec_id``, its ``cluster``, the squared ``distance`` from the centroid,
    the distances summed over the cluster and over all (``cluster_inertia``, ``inertia``), and the ``centroid``.

    ``vectors`` has a ``vec_id`` and a ``vector`` of whole numbers. The ``clusters`` smallest
    values of ``first``, ties to the smaller vector, choose the first centroids. In each
    round, vectors go to the nearest centroid, ties to the smaller number, and a centroid
    becomes their mean, rounded down; one without vectors stays. Rows with a null id, and
    vectors that are null, hold a null or have other ``dimensions``, take no part; equal rows
    stay; other columns are ignored; fewer vectors than ``clusters`` give as many centroids;
    an empty table gives no rows.
    """
    whole = F.transform(F.col("vector").cast("array<long>"), lambda x: F.greatest(F.least(x, F.lit(LARGEST)), F.lit(-LARGEST)))
    valid = F.col("vec_id").isNotNull() & (F.size("vector") == dimensions) & ~F.exists("vector", lambda x: x.isNull())
    rows = measured(vectors.where(valid).select(F.col("vec_id").cast("long"), whole.alias("vector"), first.alias("first")))
    centroids = np.array([row["vector"] for row in rows.orderBy("first", "vector").limit(clusters).collect()], np.int64).reshape(-1, dimensions)
    if not len(centroids):
        return rows.selectExpr("vec_id", "0 cluster", "0L distance", "0L cluster_inertia", "0L inertia", "vector centroid")
    ends = rows.agg(*(end(F.get("vector", F.lit(axis))) for end in (F.min, F.max) for axis in range(dimensions))).first()
    grid = Cells(*np.array(ends, np.int64).reshape(2, -1))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = grid.of(_matrix(batch.column(1), dimensions))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes() for row in cells], pa.binary())], ["vec_id", "vector", "cells"])

    entries = measured(rows.select("vec_id", "vector").mapInArrow(coded, "vec_id long, vector array<long>, cells binary"))

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        full = _matrix(batch.column("vector"), dimensions)
        cells = np.frombuffer(b"".join(batch.column("cells").to_pylist()), np.uint8).reshape(-1, dimensions)
        return full, nearest(cells, full, grid, centroids)[0]

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(centroids), dimensions + 1), np.int64)
            for batch in batches:
                full, cluster = assigned(batch, centroids)
                np.add.at(total, cluster, np.column_stack((full, np.ones(len(full), np.int64))))
            cluster, axis = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(axis), pa.array(total.ravel())], ["cluster", "axis", "total"])

        found = entries.mapInArrow(sums, "cluster long, axis long, total long").groupBy("cluster", "axis").agg(F.sum("total").alias("total"))
        total = np.zeros((len(centroids), dimensions + 1), np.int64)
        for row in found.collect():
            total[row["cluster"], row["axis"]] = row["total"]
        count = total[:, -1:]
        centroids = np.where(count > 0, total[:, :-1] // np.maximum(count, 1), centroids)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full, cluster = assigned(batch, centroids)
            distance = ((full - centroids[cluster]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = kept(entries.mapInArrow(measure, "vec_id long, cluster int, distance long"))
    inertia = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia").alias("inertia"))
    centres = rows.sparkSession.createDataFrame([(k, row) for k, row in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    # At most one row per centroid.
    per_cluster = F.broadcast(inertia.join(centres, "cluster").crossJoin(total))
    return found.join(per_cluster, "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
