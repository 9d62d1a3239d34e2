"""A dataset's manifest as a tree of hashes, with a proof for every row.

Each part of a dataset, such as a language, has a tree over its rows in key order;
the parts' roots, in order, are the leaves of one more tree. ``FANOUT`` nodes in a
row have one parent. Conditional aggregates spread a parent's children into that
many columns: all of them joined give the parent's hash, and those other than a
node's own are its siblings, which prove that it belongs there.

A tree may hold a third of all rows, so it isn't built in one task. Rows are numbered
through ranges of keys, and blocks of neighbours climb some levels by themselves. The
blocks' tops are the nodes of the next climb, until every tree has a single one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from spendcast.functions.numbering import placed
from spendcast.llm.storage import kept

#: Children of a node.
FANOUT = 2
#: Levels that a block climbs by itself; it has ``FANOUT ** LEVELS`` nodes. Each level sorts the
#: block once more in the same task, so more levels take more memory.
LEVELS = 6


def record_hash(fields: Sequence[Column]) -> Column:
    """The SHA-256 of a record: each field's size in bytes, a colon and the field, or ``-`` for a null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    )), 256)


def _climbed(nodes: DataFrame, levels: int) -> DataFrame:
    """``nodes`` with their ``block``, its ``top`` and the ``steps`` up to it: the siblings before and after at each level."""
    rows = nodes.withColumn("block", F.floor(F.col("place") / FANOUT**levels)).repartition("tree", "block")
    rows = rows.withColumn("top", F.col("digest")).withColumn("steps", F.array().cast("array<struct<before:string,after:string>>"))
    children = [f"child_{slot}" for slot in range(FANOUT)]
    for level in range(levels):
        own = F.floor(F.col("place") / FANOUT**level) % FANOUT
        family = Window.partitionBy("tree", "block", F.floor(F.col("place") / FANOUT ** (level + 1)))
        rows = rows.select("*", *(F.max(F.when(own == slot, F.col("top"))).over(family).alias(child) for slot, child in enumerate(children)))
        siblings = lambda wanted: F.concat_ws("", *(F.when(wanted(slot), F.col(child)) for slot, child in enumerate(children)))
        step = F.struct(siblings(lambda slot: own > slot).alias("before"), siblings(lambda slot: own < slot).alias("after"))
        grows = F.col("members") > FANOUT**level  # the tree has several nodes at this level
        rows = rows.withColumns({
            "steps": F.when(grows, F.concat("steps", F.array(step))).otherwise(F.col("steps")),
            "top": F.when(grows, F.sha2(F.concat_ws("", *children), 256)).otherwise(F.col("top")),
        }).drop(*children)
    return rows


def _proved(nodes: DataFrame) -> DataFrame:
    """``row``, the ``steps`` from each node to its tree's root, and that ``root``, with the ``tree``."""
    most = nodes.agg(F.max("members")).first()[0] or 1
    levels = next(k for k in range(LEVELS + 1) if k == LEVELS or FANOUT**k >= most)
    climbed = _climbed(nodes, levels)
    if most <= FANOUT**levels:
        return climbed.select("tree", "row", "steps", F.col("top").alias("root"))
    # The tops are few. The climb is repeated for the rows rather than stored with all their siblings.
    tops = kept(climbed.where(F.col("place") % FANOUT**levels == 0).select(
        "tree", F.col("top").alias("digest"), F.col("block").alias("row"), F.col("block").alias("place"),
        F.ceil(F.col("members") / FANOUT**levels).alias("members"),
    ))
    above = kept(_proved(tops).select("tree", F.col("row").alias("block"), F.col("steps").alias("further"), "root"))
    return climbed.join(above, ["tree", "block"]).select("tree", "row", F.concat("steps", "further").alias("steps"), "root")


def manifest(leaves: DataFrame) -> DataFrame:
    """The ``row`` of each leaf with ``subroot``, its part's root, the dataset's ``root`` and the
    ``steps`` from the leaf to it.

    ``leaves`` has ``part`` (a string), ``key``, ``digest`` and ``row``, a column of any type that
    is carried along. Parts are ordered by their bytes, a null first, and so are keys. Rows with
    one key follow their digests, and equal rows are leaves of their own; other columns are
    ignored; an empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("part")), F.lit(""))
    parts = _proved(placed(leaves.select(tree.alias("tree"), "key", "digest", "row"), "tree", [F.col("key"), F.col("digest")]))
    subroots = kept(parts.groupBy("tree").agg(F.min("root").alias("digest")))
    whole = _proved(placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("row"), "digest"), "tree", [F.col("row")]))
    whole = whole.select(F.col("row").alias("tree"), F.col("steps").alias("last"), F.col("root").alias("whole"))
    return parts.join(whole, "tree").select(
        "row", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("steps", "last").alias("steps")
    )


def proof(steps: Column) -> Column:
    """All siblings on the way to the root as one text."""
    return F.array_join(F.transform(steps, lambda step: F.concat(step["before"], step["after"])), "")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf leads to with these siblings."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))
