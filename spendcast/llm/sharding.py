"""Splitting a corpus into shards of nearly equal bytes that keep equal texts together.

Documents are ordered by a hash of their text and fall into ``GROUPS`` ranges of
that hash; a range is an atomic group, so equal texts never part. The groups'
sizes, a list of fixed length, decide the cuts: a binary search finds the smallest
capacity at which greedy filling needs no more than the given number of shards.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, functions as F

from spendcast.llm.storage import kept

#: Atomic groups that the corpus is cut between; more give finer cuts.
GROUPS = 1 << 16
#: Parts that the rows of one shard are numbered in, each on its own.
CELLS = 1 << 10


def fits(ends: list[int], capacity: int, shards: int) -> bool:
    """Whether shards that greedily take groups up to ``capacity`` hold them all.

    ``ends`` are the running totals of the group sizes, from 0.
    """
    cut = 0
    for _ in range(shards):
        cut = bisect_right(ends, ends[cut] + capacity) - 1
    return cut == len(ends) - 1


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """First groups of shards 1, 2, ... when the ordered groups are cut into runs
    whose largest total is as small as can be.

    One oversized group sets that capacity for all shards. So each cut is the one
    nearest to a fair share of what is left, among those that keep to the capacity.
    """
    ends = [0, *accumulate(sizes)]
    low, high = max(sizes, default=0), ends[-1]
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(ends, middle, shards) else (middle + 1, high)
    earliest = [len(sizes)]
    for _ in range(shards - 1):
        earliest.append(bisect_left(ends, ends[earliest[-1]] - low))
    cuts, cut = [], 0
    for left in range(shards, 1, -1):
        fair = ends[cut] + (ends[-1] - ends[cut]) / left
        near = bisect_left(ends, fair)
        if near > cut and fair - ends[near - 1] < ends[near] - fair:
            near -= 1
        latest = bisect_right(ends, ends[cut] + low) - 1
        cut = min(max(near, earliest[left - 1]), latest)
        cuts.append(cut)
    return cuts


def _stepped(at: Column, values: list[tuple[int, int]]) -> Column:
    """The value of the last ``(first, value)`` whose first isn't beyond ``at``."""
    out = F.lit(values[0][1])
    for first, value in values[1:]:
        out = F.when(at >= first, value).otherwise(out)
    return out


def shard_documents(documents: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` (bytes of the text and one more),
    ``text_crc32``, ``shard`` and ``slot``, its place in the shard from 0 without gaps.

    A null text has one byte and the checksum of an empty one. Equal rows get a slot
    each; a null ``doc_id`` stays null; other columns are ignored; an empty table
    gives no rows. A group of equal texts that is larger than a shard's share fills
    its shard alone with its hash range's few neighbours.
    """
    text = F.encode(F.coalesce(F.col("text").cast("string"), F.lit("")), "UTF-8")
    rows = kept(documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.shiftrightunsigned(F.xxhash64(text), 64 - (GROUPS - 1).bit_length()).cast("int").alias("group"),
        F.pmod(F.xxhash64("doc_id"), F.lit(CELLS)).cast("int").alias("cell"),
    ))
    totals = {row["group"]: row["size"] for row in rows.groupBy("group").agg(F.sum("size").alias("size")).collect()}
    cuts = minimax_cuts([totals.get(group, 0) for group in range(GROUPS)], shards)
    sharded = rows.withColumn("shard", _stepped(F.col("group"), [(0, 0), *((cut, k) for k, cut in enumerate(cuts, 1))]))

    cells = sharded.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    first = cells.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "cell").orderBy("doc_id", "text_crc32", "size")
    return (
        sharded.withColumn("place", F.row_number().over(within) - 1)
        .join(F.broadcast(first), ["shard", "cell"])  # shards x CELLS rows at most
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place")).alias("slot"))
    )
