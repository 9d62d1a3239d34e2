"""Pairs that a flattened hierarchy implies but lacks, and units that contain each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.shared import kept


def reachable(pairs: DataFrame) -> DataFrame:
    """All distinct ``(root, member)`` joined by a chain of one or more ``pairs``; a unit reaches itself by a cycle or a pair of its own.

    Each turn joins the newly found chains with all known ones, so the longest one at
    least doubles; it ends when nothing new is found, whatever cycles there are.
    """
    known = kept(pairs.distinct())
    new = known
    while not new.isEmpty():
        steps = lambda chains, a, b: chains.where("root != member").select(F.col("root").alias(a), F.col("member").alias(b))
        found = steps(new, "root", "via").join(steps(known, "via", "member"), "via")
        found = found.unionByName(steps(known, "root", "via").join(steps(new, "via", "member"), "via"))
        new = kept(found.select("root", "member").distinct().join(known, ["root", "member"], "left_anti"))
        known = kept(known.unionByName(new))
    return known


def hierarchy_gaps(hierarchy: DataFrame, units: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per ``(root_bu_id, bu_id)`` that is ``missing`` from the hierarchy or ``cyclic``, with the ``cost`` of its member.

    Missing are pairs whose root reaches the member through others, and units of the
    dimension without a pair of their own. ``lines`` are clean cost lines.
    """
    stored = hierarchy.select(F.col("root_bu_id").alias("root"), F.col("bu_id").alias("member")).where("root is not null and member is not null")
    chains = reachable(stored)
    own = units.select(F.col("fo_business_unit_id").alias("root"), F.col("fo_business_unit_id").alias("member")).where("root is not null")
    back = chains.where("root != member").select(F.col("member").alias("root"), F.col("root").alias("member"), F.lit(True).alias("cyclic"))
    marked = (
        chains.unionByName(own).distinct()
        .join(stored.distinct().withColumn("stored", F.lit(True)), ["root", "member"], "left")
        .join(back, ["root", "member"], "left")
        .select("root", "member", F.col("stored").isNull().alias("missing"), F.col("cyclic").isNotNull().alias("cyclic"))
        .where("missing or cyclic")
    )
    costs = lines.groupBy(F.col("business_unit_id").alias("member")).agg(F.sum("cost").cast("decimal(28,2)").alias("cost"))
    return marked.join(costs, "member", "left").select(
        F.col("root").alias("root_bu_id"), F.col("member").alias("bu_id"), "missing", "cyclic",
        F.coalesce("cost", F.lit(0)).cast("decimal(28,2)").alias("cost"),
    )
