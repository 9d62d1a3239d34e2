"""Connected components of a graph whose edges lie in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from spendcast.llm.storage import kept


def _hung(edges: DataFrame, ends: str) -> DataFrame:
    """Hang neighbours of each node from the smallest of them, itself included.

    ``ends`` says which: the ``larger`` ones, or the ``smaller`` ones and itself.
    Smallest neighbours are found by partial aggregation, and a node with very many
    edges is an ordinary skewed join key.
    """
    if ends == "larger":
        edges = edges.union(edges.select("low", "high"))
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least")).withColumn("least", F.least("node", "least"))
    joined = edges.join(least, F.col("high") == F.col("node"))
    if ends == "larger":
        hung = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        hung = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least.select("node", "least"))
    return hung.where("high != low").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Each node of the graph but the smallest of its component (``node``), with that
    smallest node (``least``).

    ``edges`` has two columns of numbers. The edges are hung lower and lower, in turns
    over larger and smaller neighbours, until each component is a star; the rounds grow
    with the logarithm of the longest path. Each round is kept in the shared folder.
    """
    a, b = (F.col(name) for name in edges.columns)
    edges = kept(edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where("high != low").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("least"))
        before = state
        edges = kept(_hung(_hung(edges, "larger"), "smaller"))
