"""Mixing sources to target weights by repeating or leaving out whole documents.

A source's target divided by its size is the number of copies that each of its documents
should have on average. The whole copies are certain. The fraction left over is rounded
in pairs: probability, weighed by the documents' sizes, moves from one to the other in a
random direction until one of them has none or a whole copy. So the words expected of a
source never change, and each document's chance stays its fraction.

Every pair leaves one document open. Groups of documents are rounded side by side, and
what each leaves open meets in groups of the next level, until a source has one document
left. That one goes to the nearer side, so a source misses its target by half a document
at most. The longest documents are settled first, so the last one tends to be short.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from spendcast.functions.numbering import placed
from spendcast.llm.storage import kept, measured

#: Documents that are rounded in one group at most.
GROUP = 1 << 14
#: A fraction this close to none or a whole copy is that.
NEARLY = 1e-9


def word_count(text: Column) -> Column:
    """Runs of characters other than white space; none in a null text."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_copies: int) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with each source's ``number`` in the order of names and its ``target``.

    Sources have the ``weights`` in turn, a null source last, and share the size of all.
    A target stops at ``most_copies`` times its source's size, and what is beyond goes to
    the others by weight, until none is above.
    """
    listed = placed(sizes.withColumn("all", F.lit(0)), "all", [F.col("source").asc_nulls_last()])
    weight = F.array(*(F.lit(float(weight)) for weight in weights))[(F.col("place") % len(weights)).cast("int")]
    listed = kept(listed.select("source", "source_size", F.col("place").alias("number"), weight.alias("weight")))
    limit = F.col("source_size") * F.lit(float(most_copies))
    total = listed.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, None  # the words for a weight of 1, and the sources that reach their limit
    while True:
        capped = limit <= F.col("weight") * share
        n, held, free = listed.agg(F.count_if(capped), F.sum(F.when(capped, limit)), F.sum(F.when(~capped, F.col("weight")))).first()
        if n == full or not free:
            return listed.select("source", "source_size", "number", F.least(limit, F.col("weight") * share).alias("target") if free else limit.alias("target"))
        share, full = (total - (held or 0.0)) / free, n


def settle(size: np.ndarray, chance: np.ndarray, draw: np.random.Generator, last: bool) -> np.ndarray:
    """``chance`` of one more copy for documents from the longest on, rounded until one of them
    is open; if it is the ``last`` one, it goes to the nearer side.

    A long document meets as many of the next ones as it takes: it wins or loses against
    all of them with one draw, and each gives or takes what it can either way.
    """
    words, size = chance * size, size.astype(float)  # expected of each document
    is_open = lambda k: NEARLY * size[k] < words[k] < (1 - NEARLY) * size[k]
    for k in np.flatnonzero(size > 0):
        if not is_open(k):
            continue
        p, needed, at, most = words[k] / size[k], size[k], k + 1, 16
        wins = draw.random() < p
        while needed > 0 and at < len(size):
            part = slice(at, at + most)
            given = np.minimum(words[part] / (1 - p), (size[part] - words[part]) / p)
            given = np.diff(np.minimum(np.cumsum(given), needed), prepend=0.0)
            moved = given * (1 - p if wins else -p)
            words[part] -= moved
            words[k] += moved.sum()
            needed, at, most = needed - given.sum(), at + most, 2 * most
    left = [k for k in range(len(size)) if is_open(k)]
    while len(left) > 1:  # the others were too short for these: plain pairs
        a, b = left[:2]
        rise, fall = min(size[a] - words[a], words[b]), min(words[a], size[b] - words[b])
        moved = rise if draw.random() * (rise + fall) < fall else -fall
        words[a], words[b] = words[a] + moved, words[b] - moved
        left[:2] = [k for k in (a, b) if is_open(k)]
    rounded = np.round(words / np.maximum(size, 1))
    if left and not last:
        rounded[left[0]] = words[left[0]] / size[left[0]]
    return rounded


def _settled(rows: DataFrame, level: int, last: bool, seed: int) -> DataFrame:
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("place", "ascending")])
        draw = np.random.default_rng([seed, level, table["number"][0].as_py(), table["group"][0].as_py()])
        chance = settle(table["size"].to_numpy(), table["chance"].to_numpy(), draw, last)
        return table.set_column(table.schema.get_field_index("chance"), "chance", pa.array(chance))

    return kept(rows.groupBy("number", "group").applyInArrow(run, rows.schema))


def mix_sources(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_copies: int = 3, seed: int = 12) -> DataFrame:
    """One row per document: ``doc_id``, ``size`` in words, its source's ``source_size`` and
    ``target``, ``copies`` in the mix, and the words ``taken`` with them.

    A null text has no words, a null source is a source of its own, equal rows are documents
    of their own, a null ``doc_id`` stays null, other columns are ignored, and an empty table
    gives no rows. The same documents give the same mix, however they are partitioned.
    """
    rows = kept(documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size")))
    targets = measured(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies))
    targets = targets.withColumnRenamed("source", "name")
    copies = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumn("whole", F.floor(copies + NEARLY))
    rows = rows.withColumn("chance", F.greatest(copies - F.col("whole"), F.lit(0.0))).drop("source", "name")
    divided = (F.col("chance") > NEARLY) & (F.col("size") > 0)
    open_ = placed(rows.where(divided), "number", [F.desc("size"), F.col("doc_id")])
    groups = F.ceil(F.col("members") / GROUP)
    open_ = open_.withColumn("group", F.col("place") % groups).drop("members")
    left = -(-(open_.groupBy("number").count().agg(F.max("count")).first()[0] or 0) // GROUP)
    done, level = [rows.where(~divided).withColumn("chance", F.lit(0.0))], 0
    while left:
        settled = _settled(open_, level, left == 1, seed)
        still = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(settled.where(~still).drop("place", "group"))
        open_ = settled.where(still).withColumn("group", F.floor(F.col("group") / GROUP))
        left, level = 0 if left == 1 else -(-left // GROUP), level + 1
    taken = (F.col("whole") + F.col("chance")).cast("long")
    return reduce(DataFrame.unionByName, done).select(
        "doc_id", "size", "source_size", "target", taken.alias("copies"), (taken * F.col("size")).alias("taken")
    )
