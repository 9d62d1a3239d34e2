"""The hierarchy roll-up on a small hand-built organisation."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from spend_rows import tables
from spendcast.operators import filters, rollup, series
from spendcast.plans import reports
from spendcast.plans.forecast import EmptyRunError, SpendForecast, guarded_output

UNITS = [
    (1, "All", True, False),
    (2, "Eng", False, False),
    (3, "Platform", False, False),
    (4, "Unallocated", False, True),
    (5, "Idle", False, False),
    (6, "Unknown", False, None),
]
HIERARCHY = [(1, 2), (1, 3), (2, 2), (2, 3), (2, 3), (3, 3), (4, 4), (5, 5), (6, 6)]
T = dt.datetime(2024, 5, 1)


def cost(line_id, csp, bu, month, amount):
    value = None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))
    return (line_id, csp, bu, month, value, "Usage", "Compute", "000000000000", "r", "{}", T)


# Provider spelled in three cases, a credit, an unallocated unit, an unknown
# unit, a unit with a null flag, the open month, another provider and a line
# without a month.
LINES = [
    cost(1, "aws", 2, 202401, 100),
    cost(2, "AWS", 3, 202401, 40),
    cost(3, "Aws", 3, 202401, -10),
    cost(4, "AWS", 4, 202401, 7),
    cost(5, "AWS", 99, 202401, 3),
    cost(6, "AWS", 6, 202401, 5),
    cost(7, "AWS", 3, 202403, 60),
    cost(8, "AWS", 2, 202404, 999),
    cost(9, "gcp", 2, 202401, 500),
    cost(10, "AWS", 2, None, 1),
]


def monthly_rows(df):
    return sorted(
        (r["bu_id"], r["month"].strftime("%Y%m"), r["monthly_spent"]) for r in df.collect()
    )


@pytest.fixture
def org(spark):
    return tables(spark, LINES, UNITS, HIERARCHY)


def test_monthly_spend(org):
    run = SpendForecast(org, 202404)
    assert monthly_rows(run.monthly) == [
        (1, "202401", 145.0),
        (1, "202403", 60.0),
        (2, "202401", 130.0),
        (2, "202403", 60.0),
        (3, "202401", 30.0),
        (3, "202403", 60.0),
    ]


def test_catalog_and_output(org):
    run = SpendForecast(org, 202404)
    assert sorted(r["bu_id"] for r in run.catalog.collect()) == [1, 2, 3, 5]
    out = run.output.collect()
    assert len(out) == 45
    by_unit = {}
    for r in out:
        by_unit.setdefault(r["fo_business_unit_id"], []).append(r)
    assert set(by_unit) == {1, 2, 3}
    bu3 = sorted(by_unit[3], key=lambda r: r["year_month"])
    actual = [(r["year_month"], r["spend"]) for r in bu3 if not r["forecast_flag"]]
    assert actual == [("202401", 30.0), ("202402", 0.0), ("202403", 60.0)]
    forecast = [r["spend"] for r in bu3 if r["forecast_flag"]]
    assert forecast[:2] == [60.0, 75.0] and forecast[-1] == 225.0
    assert bu3[3]["year_month"] == "202404"
    assert all(r["spend"] == 0.0 for r in by_unit[1] if r["forecast_flag"])


def test_null_total_id_empties_unit_branch(spark):
    t = tables(spark, LINES, UNITS + [(None, "Ghost total", True, False)], HIERARCHY)
    monthly = SpendForecast(t, 202404).monthly
    ids = sorted({r["bu_id"] for r in monthly.collect()}, key=lambda v: (v is None, v))
    assert ids == [1, None]


def test_later_month_stays_and_open_month_is_filled(spark):
    t = tables(spark, LINES + [cost(11, "AWS", 3, 202405, 5)], UNITS, HIERARCHY)
    run = SpendForecast(t, 202404)
    assert (3, "202405", 5.0) in monthly_rows(run.monthly)
    filled = run.rows.where("bu_id = 3 AND NOT is_forecast").collect()
    months = {r["month"].strftime("%Y%m"): r["spend"] for r in filled}
    assert months["202404"] == 0.0


def test_missing_provider_fails_before_writing(org):
    with pytest.raises(EmptyRunError):
        guarded_output(SpendForecast(org, 202404, ["OCI"]))


@pytest.mark.parametrize("with_total", [True, False])
def test_checks_find_spend_with_and_without_a_total_unit(spark, with_total):
    units = [unit for unit in UNITS if with_total or not unit[2]]
    assert not guarded_output(SpendForecast(tables(spark, LINES, units, HIERARCHY), 202404)).isEmpty()
    unmapped = tables(spark, LINES, units, [])
    if with_total:
        assert not guarded_output(SpendForecast(unmapped, 202404)).isEmpty()
    else:
        with pytest.raises(EmptyRunError):
            guarded_output(SpendForecast(unmapped, 202404))


def test_checks_leave_the_roll_up_to_the_forecast(org):
    run = SpendForecast(org, 202404)
    guarded_output(run)
    assert not run.monthly.is_cached


def test_exclude_all_bu_roots_keeps_copies(spark, org):
    kept = rollup.exclude_all_bu_roots(org.bu_hierarchy, org.business_units).collect()
    assert sorted((r["root_bu_id"], r["bu_id"]) for r in kept) == [
        (2, 2), (2, 3), (2, 3), (3, 3), (4, 4), (5, 5), (6, 6)
    ]


def test_exclude_all_bu_roots_without_totals_keeps_all(spark):
    t = tables(spark, LINES, [u for u in UNITS if not u[2]], HIERARCHY)
    assert rollup.exclude_all_bu_roots(t.bu_hierarchy, t.business_units).count() == 9


def test_unit_subsets(org):
    rows = filters.unit_subsets(org.business_units).collect()
    assert sorted(map(tuple, rows)) == [
        ("all_bu", 1, "All"), ("allocated", 1, "All"), ("allocated", 2, "Eng"), ("allocated", 3, "Platform"), ("allocated", 5, "Idle"),
    ]


def test_catalog_with_history(spark):
    later = [cost(20 + k, "AWS", 3, 202305 + k, 1) for k in range(4)]
    run = SpendForecast(tables(spark, LINES + later, UNITS, HIERARCHY), 202404)
    assert sorted(map(tuple, reports.catalog_with_history(run).collect())) == [
        (1, "All", "TOTAL", True), (2, "Eng", "BU Level", True), (3, "Platform", "BU Level", True), (5, "Idle", "BU Level", False),
    ]


def test_ordered_series_ends_with_a_null_unit(spark):
    t = tables(spark, LINES, UNITS + [(None, "Ghost total", True, False)], HIERARCHY)
    rows = reports.ordered_series(SpendForecast(t, 202404)).collect()
    assert [(r["bu_id"], r["month"].month) for r in rows] == [(1, 1), (1, 3), (None, 1), (None, 3)]


def test_series_position(org):
    rows = series.series_position(SpendForecast(org, 202404).series).where("bu_id = 3").collect()
    assert sorted((r["position"], r["month"].month, r["monthly_spent"]) for r in rows) == [(0, 1, 30.0), (1, 2, 0.0), (2, 3, 60.0)]


def test_unattributed_spend(org):
    rows = reports.unattributed_spend(SpendForecast(org, 202404)).collect()
    # In January units 4 (unallocated), 6 (unknown flag) and 99 (unknown) reach no allocated root.
    assert sorted(tuple(r)[2:] for r in rows) == [(60.0, 0.0, 0), (145.0, 15.0, 3)]


def test_providers_to_forecast(org):
    rows = reports.providers_to_forecast(org.chargeback, 202404).collect()
    assert sorted(map(tuple, rows)) == [("AWS", 7, 202401, 202403), ("GCP", 1, 202401, 202401)]


def test_adjusted_actuals(spark):
    amounts = [100, 104, -20, 96, 102, 98, 5000, 101]
    t = tables(spark, [cost(k, "AWS", 3, 202301 + k, a) for k, a in enumerate(amounts)], UNITS, HIERARCHY)
    rows = {r["month"].month: r for r in reports.adjusted_actuals(SpendForecast(t, 202404)).where("bu_id = 3").collect()}
    # The quartiles of the cleaned months are 97.5 and 102.5, so the fences are 90 and 110.
    assert {k: (r["billed"], r["published"], r["reason"]) for k, r in rows.items()} == {3: (-20.0, 90.0, "credit"), 7: (5000.0, 110.0, "spike")}


def test_forecast_vs_billed(spark):
    stored = [
        ("AWS", 3, "202401", 20.0, True), ("aws", 3, "202401", 20.0, True), ("AWS", 3, "202401", 60.0, True), ("AWS", 99, "202402", 0.0, True),
        ("AWS", 3, "202403", 20.0, False), ("AWS", 3, "202404", 20.0, True), ("OCI", 3, "202401", 20.0, True), ("AWS", 3, "202403", None, True),
    ]
    t = tables(spark, LINES, UNITS, HIERARCHY, stored)
    rows = reports.forecast_vs_billed(SpendForecast(t, 202404), t.published_forecast).collect()
    assert sorted(map(tuple, rows)) == [
        ("AWS", 3, "Platform", "202401", 20.0, 30.0, 10.0, 50.0), ("AWS", 3, "Platform", "202401", 60.0, 30.0, -30.0, -50.0),
        ("AWS", 99, None, "202402", 0.0, 0.0, 0.0, None),
    ]


def test_attribution_of_lines(org):
    lines = reports.provider_cost_lines(org, "AWS", 202404)
    attributed = rollup.attribute_to_roots(lines, org.bu_hierarchy, org.business_units)
    per_line = {}
    for r in attributed.collect():
        per_line.setdefault(r["line_id"], set()).add(r["root_bu_id"])
    assert per_line == {1: {2}, 2: {2, 3}, 3: {2, 3}, 4: {4}, 6: {6}, 7: {2, 3}}
    named = rollup.name_allocated_roots(attributed, org.business_units)
    assert sorted({r["root_bu_id"] for r in named.collect()}) == [2, 3]
    totals = rollup.attribute_to_total(lines, org.business_units).collect()
    assert sorted(r["line_id"] for r in totals) == [1, 2, 3, 4, 5, 6, 7]
    assert {r["all_bu_id"] for r in totals} == {1}
