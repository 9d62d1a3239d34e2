"""Forecasts of single series, one per route and branch."""

from __future__ import annotations

import pytest

from spend_rows import monthly_frame
from spendcast.config import ForecastConfig
from spendcast.operators.models import fit_series
from spendcast.operators.series import build_series

# (values, method, f[1], f[2], f[12]); None is a month without a row.
CASES = {
    "single": ([50], "linear", 50, 50, 50),
    "rising": ([10, 20, 30], "linear", 40, 50, 150),
    "falling": ([90, 60, 30], "linear", 0, 0, 0),
    "gap": ([10, None, None, None, None, None, None, 80], "linear", 37.5, 43.3333, 101.6667),
    "credit": ([100, -40, 60], "linear", 13.3333, 0, 0),
    "zero": ([0, -5, 0, 0, 0, 0], "zero", 0, 0, 0),
    "constant": ([100] * 6, "holt", 100, 100, 100),
    "ramp": ([100, 110, 120, 130, 140, 150], "holt", 154.082, 159.4313, 178.5308),
    "spike": ([10, 12, 11, 13, 12, 100], "holt", 14.7094, 15.2626, 17.2377),
    "nine": ([100, 130, 105, 140, 120, 150, 135, 160, 150], "holt", 156.0169, 158.138, 165.7116),
    "ten": (
        [100, 130, 105, 140, 120, 150, 135, 160, 150, 175],
        "holt",
        174.0999,
        179.4117,
        198.3778,
    ),
    "decline": ([600, 500, 400, 300, 200, 100], "holt_log", 94.271, 73.2232, 29.4385),
    "cliff": ([1000, 900, 800, 700, 600, 10], "holt_log", 266.5956, 214.4829, 98.4374),
    "floored": ([900, 1000, 950, 800, 60, 40, 30], "holt_log", 16.1107, 10.0697, 1.5),
    "dormant": ([300, 200, 100, 0, 0, 0], "holt", -40.1801, -56.0407, -112.6709),
    "sparse": ([5, 5, 5] + [None] * 24 + [5, 5, 5], "holt", 0, 0, 0),
}


@pytest.fixture(scope="module")
def fitted(spark):
    ids = {name: i + 1 for i, name in enumerate(CASES)}
    frame = monthly_frame(spark, {ids[name]: case[0] for name, case in CASES.items()})
    rows = fit_series(build_series(frame), ForecastConfig()).collect()
    by_id = {r["bu_id"]: r for r in rows}
    return {name: by_id[ids[name]] for name in CASES}


@pytest.mark.parametrize("name", list(CASES))
def test_series_case(fitted, name):
    _, method, f1, f2, f12 = CASES[name]
    row = fitted[name]
    assert row["method"] == method
    fc = row["forecast_values"]
    assert len(fc) == 12
    assert fc[0] == pytest.approx(f1, abs=1e-4)
    assert fc[1] == pytest.approx(f2, abs=1e-4)
    assert fc[11] == pytest.approx(f12, abs=1e-4)
    assert len(row["actual_values"]) == row["n"]


def test_credit_actual_is_clamped(fitted):
    assert fitted["credit"]["actual_values"] == [100.0, 0.0, 60.0]


def test_spike_quartiles_and_winsorized_actual(fitted):
    row = fitted["spike"]
    assert row["q1"] == pytest.approx(11.25)
    assert row["q3"] == pytest.approx(12.75)
    assert row["actual_values"][-1] == pytest.approx(15.0)


def test_gap_counts_observed_months(fitted):
    row = fitted["gap"]
    assert (row["month_count"], row["n"]) == (2, 8)


def test_sparse_wipes_actuals(fitted):
    assert set(fitted["sparse"]["actual_values"]) == {0.0}


def test_floors(fitted):
    assert fitted["decline"]["floor"] == pytest.approx(5.0)
    assert fitted["cliff"]["floor"] == pytest.approx(0.0)
    assert fitted["floored"]["floor"] == pytest.approx(1.5)


def test_aws_variant_refits_dormant(spark):
    frame = monthly_frame(spark, {1: [300, 200, 100, 0, 0, 0]})
    row = fit_series(build_series(frame), ForecastConfig().aws_variant()).collect()[0]
    assert row["method"] == "holt_log"
    assert row["forecast_values"] == pytest.approx([0.0] * 12, abs=1e-9)
    assert row["collapsed"] is False and row["collapsed_aws"] is True
