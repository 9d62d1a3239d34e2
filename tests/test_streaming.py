"""Streaming jobs over small files, restarted after every file."""

from __future__ import annotations

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from spend_rows import tables
from spendcast.plans.forecast import SpendForecast
from spendcast.sources import forecast_table, schemas
from spendcast.streaming import jobs as streaming
from test_rollup import HIERARCHY, LINES, UNITS, cost

# A late line for an old month and a repeated line arrive in later files.
BATCHES = [LINES[:4], LINES[4:8], [cost(11, "AWS", 3, 202401, 5), cost(11, "AWS", 3, 202401, 5)]]


def feed(spark, source, start):
    for rows in BATCHES:
        spark.createDataFrame(rows, schemas.CHARGEBACK).coalesce(1).write.mode("append").parquet(
            source
        )
        query = start()
        query.awaitTermination()
        assert query.exception() is None


def every_line():
    return [row for rows in BATCHES for row in rows]


def test_ingest_appends_each_line_once(spark, scratch):
    source, target = f"{scratch}/source", f"{scratch}/target"
    feed(spark, source, lambda: streaming.ingest(spark, source, target, f"{scratch}/ck", 1))
    got = Counter(tuple(r) for r in spark.read.schema(schemas.CHARGEBACK).parquet(target).collect())
    assert got == Counter(every_line())


def test_streaming_rollup_equals_batch(spark, scratch):
    org = tables(spark, [], UNITS, HIERARCHY)
    source, result = f"{scratch}/source", f"{scratch}/monthly"
    feed(
        spark,
        source,
        lambda: streaming.monthly_spend_stream(
            spark, source, org, result, f"{scratch}/ck", 202404, ["AWS", "GCP"], 1
        ),
    )
    batch_tables = tables(spark, every_line(), UNITS, HIERARCHY)
    batch = SpendForecast(batch_tables, 202404, ["AWS", "GCP"]).monthly
    streamed = streaming.read_monthly_result(spark, result)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


@pytest.mark.parametrize("refresh", [False, True])
def test_stored_sums_do_not_grow_with_months_or_batches(spark, scratch, refresh):
    org = tables(spark, [], UNITS, HIERARCHY, [("AWS", 2, "202301", 1.0, False)])
    source, result, checkpoint = (f"{scratch}/{name}" for name in ("source", "result", "ck"))
    if refresh:
        forecast_table.create_table(org.published_forecast, result)
    stream = streaming.forecast_refresh_stream if refresh else streaming.monthly_spend_stream
    lines = [cost(k, "AWS", 2, 202301 + k, 10) for k in range(12)]
    for _ in range(3):
        spark.createDataFrame(lines, schemas.CHARGEBACK).coalesce(1).write.mode("append").parquet(source)
        stream(spark, source, org, result, checkpoint, 202404, ["AWS"]).awaitTermination()
    stored = [pq.read_metadata(path).num_rows for path in Path(checkpoint).rglob("*.parquet")]
    assert sum(stored) <= 2 * len(lines)
    assert sum(rows > 0 for rows in stored) < len(lines)


def test_a_stop_between_removing_and_writing_a_month_loses_nothing(spark, scratch, monkeypatch):
    org = tables(spark, [], UNITS, HIERARCHY)
    source, result, checkpoint = (f"{scratch}/{name}" for name in ("source", "monthly", "ck"))
    write, stopped = streaming._by_month, []

    def stop_once(df, path, mode):
        if path == result and len(spark.read.parquet(source).inputFiles()) == 3 and not stopped:
            stopped.append(path)
            for month in df.select("month").distinct().collect():
                shutil.rmtree(f"{result}/month={month['month']}")
            raise RuntimeError("stopped")
        write(df, path, mode)

    monkeypatch.setattr(streaming, "_by_month", stop_once)

    def start():
        return streaming.monthly_spend_stream(spark, source, org, result, checkpoint, 202404, ["AWS", "GCP"], 1)

    with pytest.raises(Exception, match="stopped"):
        feed(spark, source, start)
    start().awaitTermination()
    assert stopped
    batch = SpendForecast(tables(spark, every_line(), UNITS, HIERARCHY), 202404, ["AWS", "GCP"]).monthly
    streamed = streaming.read_monthly_result(spark, result)
    assert Counter(map(tuple, streamed.collect())) == Counter(map(tuple, batch.collect()))


def test_streaming_refresh_equals_batch_publish(spark, scratch):
    stored = [("AWS", 2, "202301", 1.0, False), ("aws", 7, "202302", 2.5, True)]
    org = tables(spark, [], UNITS, HIERARCHY, stored)
    path = f"{scratch}/forecast"
    forecast_table.create_table(org.published_forecast, path)
    source = f"{scratch}/source"
    feed(
        spark,
        source,
        lambda: streaming.forecast_refresh_stream(
            spark, source, org, path, f"{scratch}/ck", 202404, ["AWS"], max_files_per_trigger=1
        ),
    )
    batch = SpendForecast(tables(spark, every_line(), UNITS, HIERARCHY), 202404).output
    expected = Counter(map(tuple, batch.collect())) + Counter([stored[1]])
    got = Counter(map(tuple, forecast_table.read_table(spark, path).collect()))
    assert got == expected
