"""Numbering rows by key across many partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spendcast.functions.ranking import number_by
from spendcast.operators.charts import chart_index


def test_numbers_follow_key_order_across_partitions(spark):
    # Keys arrive scattered over many partitions, with gaps and negatives.
    ids = spark.range(0, 5000, 1, numPartitions=13).select(
        ((F.col("id") * 7919) % 10007 - 3000).alias("key")
    )
    numbered = number_by(ids.repartition(11), "key", "no", "total").collect()
    ordered = sorted(numbered, key=lambda r: r["key"])
    assert [r["no"] for r in ordered] == list(range(1, 5001))
    assert {r["total"] for r in ordered} == {5000}


def test_single_row(spark):
    one = spark.createDataFrame([(42,)], "key bigint")
    assert number_by(one, "key", "no", "total").collect()[0][1:] == (1, 1)


@pytest.mark.parametrize("partitions", ["7", "64"])
def test_a_million_charts_are_all_numbered(spark, partitions):
    count, before = 1_000_000, spark.conf.get("spark.sql.shuffle.partitions")
    name = F.concat(F.lit("A unit with a rather long display name, number "), F.col("id").cast("string"))
    named = spark.range(count).select(
        (F.col("id") * 3 - 500_000).alias("fo_business_unit_id"), name.alias("business_unit_name"),
        F.lit("202401").alias("year_month"),
    )
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        right = F.col("fo_business_unit_id") == (F.col("chart_no") - 1) * 3 - 500_000
        rows = chart_index(named).agg(F.count("*"), F.count_if(right), F.min("chart_total")).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert tuple(rows) == (count, count, count)
