"""Numbering the rows of each part of a table in order, however large a part is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from spendcast.shared import kept


def placed(rows: DataFrame, part: str, order: list[Column]) -> DataFrame:
    """``rows`` with each one's ``place`` in its ``part`` by ``order``, from 0, and the part's ``members``.

    ``part`` must not be null. The rows are sorted over ranges of keys and stored, so each
    keeps its number whatever is computed again; ties may fall either way.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by = [F.col(part), *order]
    stored = kept(rows.repartitionByRange(ranges, *by).sortWithinPartitions(*by).withColumn("_at", F.monotonically_increasing_id()))
    stored = stored.withColumn("_range", F.shiftright("_at", 33))
    whole = Window.partitionBy(part)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = stored.groupBy(part, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).select(
        part, "_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(whole).alias("members"),
    )
    return stored.join(runs, [part, "_range"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")
