"""Parting rows by a list of hashes."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendcast.llm.storage import parted


def test_parts_rows_by_a_list(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") > 0, F.xxhash64("id")).alias("key"), "id")
    listed = rows.where("id % 100 = 0").select("key")
    without, others = ([r.id for r in part.collect()] for part in parted(rows, "key", listed))
    assert sorted(without + others) == list(range(20_000))
    assert set(range(100, 20_000, 100)) <= set(others) and len(others) < 220
    assert 0 in without
    assert parted(rows, "key", listed.limit(0))[1].count() == 0


def test_the_list_may_be_too_long_to_broadcast(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = spark.range(1000).select(F.xxhash64("id").alias("key"), F.lit("text").alias("text"))
        without, _ = parted(rows, "key", rows.where("key % 7 = 0").select("key"))
        plan = without._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
