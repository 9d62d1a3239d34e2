"""Exact search for the vectors with the highest inner products, by a pair of cover trees.

Vectors and queries are dealt into blocks of bounded size, and each pair of blocks is
searched by itself. Both sides are indexed: a node's centres are picked farthest
first, so they lie apart by at least the radius within which they cover its points,
and the first centre is the node's own. The search descends both trees together. By
the centres and covering radii, no product between two nodes can exceed

    q . p + R(p) |q| + R(q) |p| + R(q) R(p)

so a pair of nodes is left out as soon as this is below the worst score that a query
of the group still has among its best. What remains is multiplied in full.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors and queries in a block, on average.
BLOCK, QUERY_BLOCK = 16_384, 4096
#: Points of a leaf, and centres of a node.
LEAF, CENTRES = 128, 16


def scaled(vector: Column, by: int = 1024) -> Column:
    """Whole numbers ``floor(by * x)`` for a vector's components, or null if one is null or not finite."""
    x = vector.cast("array<double>")
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(x, lambda v: F.floor(v * by)))


@dataclass
class Node:
    centre: np.ndarray
    radius: float  # all points lie within it
    points: np.ndarray  # rows, for a leaf
    children: list[Node] = field(default_factory=list)
    worst: float = -np.inf  # of the best scores so far, for queries

    @property
    def norm(self) -> float:
        return float(np.sqrt(self.centre @ self.centre))


def build(vectors: np.ndarray, points: np.ndarray, centre: int) -> Node:
    """The tree over the rows ``points``, of which ``centre`` is one."""
    own = vectors[points]
    nearest = np.sqrt(((own - vectors[centre]) ** 2).sum(1))
    node = Node(vectors[centre], float(nearest.max()), points)
    if len(points) <= LEAF or not node.radius:
        return node
    centres, owner = [centre], np.zeros(len(points), int)
    while len(centres) < CENTRES and nearest.max() > 0:
        centres.append(int(points[nearest.argmax()]))
        distance = np.sqrt(((own - vectors[centres[-1]]) ** 2).sum(1))
        owner[distance < nearest] = len(centres) - 1
        nearest = np.minimum(nearest, distance)
    node.children = [build(vectors, points[owner == k], c) for k, c in enumerate(centres)]
    return node


class Search:
    """The ``k`` best of one block's vectors for each query of another."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.query_ids, self.ids, self.k = query_ids, ids, k
        largest = lambda x: float(np.abs(x.astype(float)).max(initial=0.0))
        # Doubles hold the products exactly up to 2**53; beyond it, Python's numbers do.
        exact = largest(queries) * largest(vectors) * queries.shape[1] < 2**53
        self.queries, self.vectors = (x.astype(float if exact else object) for x in (queries, vectors))
        self.scores = np.full((len(queries), k), -np.inf, float if exact else object)
        self.found = np.full((len(queries), k), np.iinfo(np.int64).max)
        rows = [x.astype(float) for x in (queries, vectors)]
        self.visit(*(build(x, np.arange(len(x)), 0) for x in rows))

    def bound(self, query: Node, node: Node) -> float:
        size = (query.norm + query.radius) * (node.norm + node.radius)
        most = query.centre @ node.centre + node.radius * query.norm + query.radius * node.norm + query.radius * node.radius
        return most + 1e-9 * size  # more than rounding takes away

    def visit(self, query: Node, node: Node) -> None:
        if self.bound(query, node) < query.worst:
            return
        if not query.children and not node.children:
            self.compare(query, node.points)
        elif not query.children or node.children and node.radius >= query.radius:
            for child in sorted(node.children, key=lambda child: -self.bound(query, child)):
                self.visit(query, child)
        else:
            for child in query.children:
                self.visit(child, node)
            query.worst = min(child.worst for child in query.children)

    def compare(self, query: Node, points: np.ndarray) -> None:
        rows = query.points
        for k in range(0, len(points), 4096):
            part = points[k : k + 4096]
            scores = self.queries[rows] @ self.vectors[part].T
            scores[self.query_ids[rows][:, None] == self.ids[part]] = -np.inf
            scores = np.concatenate((self.scores[rows], scores), axis=1)
            found = np.concatenate((self.found[rows], np.broadcast_to(self.ids[part], (len(rows), len(part)))), axis=1)
            order = np.lexsort((found, -scores), axis=1)[:, : self.k]
            self.scores[rows], self.found[rows] = (np.take_along_axis(x, order, 1) for x in (scores, found))
        query.worst = float(self.scores[rows, -1].min())


def _read(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors; of rows with one id, the least vector."""
    table = table.combine_chunks()
    ids = table["vec_id"].to_numpy()
    vectors = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if (np.diff(ids[order]) == 0).any():
        order = np.lexsort((*vectors.T[::-1], ids))
    order = order[np.concatenate(([True], np.diff(ids[order]) != 0))]
    return ids[order], vectors[order]


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each row that ``is_query`` marks, the ``k`` other rows with the highest inner
    products: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id.

    ``vectors`` has a ``vec_id`` and a ``vector`` of whole numbers. Rows with a null
    id or vector, or an empty vector, take no part; vectors are compared with those of
    their own length; rows with one id count as one; other columns are ignored; a query
    without partners, and an empty table, give no rows.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)).select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"), is_query.alias("asked"), F.size("vector").alias("dimensions")
    )
    n, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks, query_blocks = -(-n // BLOCK) or 1, -(-asked // QUERY_BLOCK) or 1
    dealt = lambda into: F.pmod(F.xxhash64("vec_id"), F.lit(into)).cast("int")
    each = lambda into: F.explode(F.sequence(F.lit(0), F.lit(into - 1)))
    keys = ["dimensions", "block", "query_block"]
    data = rows.select("dimensions", "vec_id", "vector", dealt(blocks).alias("block"), each(query_blocks).alias("query_block"))
    queries = rows.where("asked").select("dimensions", "vec_id", "vector", dealt(query_blocks).alias("query_block"), each(blocks).alias("block"))

    def run(asked: pa.Table, given: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not asked.num_rows or not given.num_rows:
            return pa.table([pa.array([], pa.int64())] * 3, names)
        search = Search(*_read(asked), *_read(given), k)
        row, place = np.nonzero(search.scores != -np.inf)
        scores = search.scores[row, place]
        limits = np.iinfo(np.int64)
        scores = scores.astype(np.int64) if scores.dtype == float else np.array([min(max(x, limits.min), limits.max) for x in scores], np.int64)
        return pa.table([search.query_ids[row], search.found[row, place], scores], names)

    best = queries.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInArrow(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
