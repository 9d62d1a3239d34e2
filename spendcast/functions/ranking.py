"""Numbering rows by a unique key without moving them into one partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Runs of keys that are numbered side by side.
RUNS = 64


def _run_of(value: Column, cuts: list, before: int = 0) -> Column:
    """How many of the sorted ``cuts`` aren't above ``value``, by halving."""
    if not cuts:
        return F.lit(before)
    middle = len(cuts) // 2
    above = _run_of(value, cuts[middle + 1 :], before + middle + 1)
    return F.when(value >= cuts[middle], above).otherwise(_run_of(value, cuts[:middle], before))


def number_by(df: DataFrame, key: str, name: str, total: str) -> DataFrame:
    """Add ``name``: 1 for the smallest ``key``, 2 for the next, and so on; and ``total``, how many there are.

    ``key`` must be a unique number and not null. Approximate quantiles cut the
    keys into runs; which run a row belongs to depends on its key alone, so it
    comes out the same however the rows are partitioned. A row's number is its
    place in its run plus the sizes of all earlier runs. Only the table of sizes,
    one row per run, is ordered as a whole.
    """
    steps = [k / RUNS for k in range(1, RUNS)]
    cuts = df.agg(F.percentile_approx(key, steps, 10 * RUNS).alias("cuts")).first()["cuts"] or []
    runs = df.withColumn("_run", _run_of(F.col(key), sorted(set(cuts))))
    sizes = runs.groupBy("_run").agg(F.count(F.lit(1)).alias("_size"))
    in_order = Window.orderBy("_run")
    everything = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        "_run",
        (F.sum("_size").over(in_order) - F.col("_size")).alias("_before"),
        F.sum("_size").over(everything).cast("int").alias(total),
    )
    place = F.row_number().over(Window.partitionBy("_run").orderBy(key))
    return (
        runs.withColumn("_place", place)
        .join(F.broadcast(offsets), "_run")  # RUNS rows at most
        .withColumn(name, (F.col("_before") + F.col("_place")).cast("int"))
        .drop("_run", "_place", "_before")
    )
