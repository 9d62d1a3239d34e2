"""Column functions against NumPy and plain Python."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spendcast.functions.dates import parse_yyyymm
from spendcast.functions.numeric import (
    linear_intercept,
    linear_slope,
    round_cents,
    sorted_quantile,
)
from spendcast.functions.smoothing import damped_trend_forecast, damped_trend_sql

SERIES = [
    [50.0],
    [10.0, 20.0, 30.0],
    [100.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 80.0],
    [1e6 + 3.0 * k + (k % 5) for k in range(73)],
    [0.0, 0.0, 0.0, 5.0],
]


@pytest.fixture(scope="module")
def arrays(spark):
    rows = [(i, ys, len(ys)) for i, ys in enumerate(SERIES)]
    return spark.createDataFrame(rows, "id int, ys array<double>, n int")


def test_least_squares_matches_polyfit(arrays):
    out = arrays.withColumn("slope", linear_slope("ys", "n")).withColumn(
        "intercept", linear_intercept("ys", "n", "slope")
    )
    for r in out.collect():
        ys = SERIES[r["id"]]
        if len(ys) == 1:
            assert (r["slope"], r["intercept"]) == (0.0, ys[0])
            continue
        slope, intercept = np.polyfit(np.arange(len(ys), dtype=float), ys, 1)
        assert r["slope"] == pytest.approx(slope, rel=1e-9, abs=1e-9)
        assert r["intercept"] == pytest.approx(intercept, rel=1e-9)


@pytest.mark.parametrize("p", [0.0, 0.25, 0.5, 0.75, 1.0])
def test_quantile_matches_numpy(arrays, p):
    out = arrays.withColumn("s", F.array_sort("ys")).withColumn(
        "q", sorted_quantile("s", "n", p)
    )
    for r in out.collect():
        assert r["q"] == pytest.approx(float(np.quantile(SERIES[r["id"]], p)), rel=1e-12)


def holt_by_hand(ys, alpha, beta, phi, horizon, start=10):
    if len(ys) >= start:
        slope, intercept = np.polyfit(np.arange(1, start + 1, dtype=float), ys[:start], 1)
        level, trend = intercept, slope
    else:
        level, trend = ys[0], ys[1] - ys[0]
    for y in ys:
        new_level = alpha * y + (1 - alpha) * (level + phi * trend)
        trend = beta * (new_level - level) + (1 - beta) * phi * trend
        level = new_level
    return [level + sum(phi**k for k in range(1, h + 1)) * trend for h in range(1, horizon + 1)]


def test_damped_trend_matches_recurrence(arrays):
    out = arrays.where("n >= 2").withColumn(
        "f", damped_trend_forecast("ys", "n", 0.6, 0.5, 0.8, 12)
    )
    for r in out.collect():
        expected = holt_by_hand(SERIES[r["id"]], 0.6, 0.5, 0.8, 12)
        assert r["f"] == pytest.approx(expected, rel=1e-9)


def test_round_cents(spark):
    values = [1.005, 1.015, 2.675, -0.004, -1.235, 123456.785, 0.125, 1e-9]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_cents(F.col("x"))).collect()]
    for v, g in zip(values, got):
        assert g == round(round(v * 1e8) / 1e6) / 100 or g == 0.0
        assert math.copysign(1.0, g) == 1.0 or g < 0


def test_round_cents_near_a_half(spark):
    df = spark.createDataFrame([(10.00500004,), (10.01499996,), (10.00499996,)], "x double")
    assert [r[0] for r in df.select(round_cents(F.col("x"))).collect()] == [10.01, 10.01, 10.0]


def test_damped_trend_with_settings_from_columns(arrays):
    df = arrays.where("n >= 2").selectExpr("*", "0.4D AS a", "0.3D AS b", "0.98D AS p")
    for r in df.select("id", F.expr(damped_trend_sql("ys", "n", "a", "b", "p", 12)).alias("f")).collect():
        assert r["f"] == pytest.approx(holt_by_hand(SERIES[r["id"]], 0.4, 0.3, 0.98, 12), rel=1e-9)


def test_parse_yyyymm(spark):
    ok = spark.createDataFrame([(202401,), (None,), (199912,)], "m int")
    got = [r[0] for r in ok.select(parse_yyyymm("m")).collect()]
    assert [d and d.isoformat() for d in got] == ["2024-01-01", None, "1999-12-01"]
    bad = spark.createDataFrame([(202413,)], "m int")
    with pytest.raises(PySparkException):
        bad.select(parse_yyyymm("m")).collect()
