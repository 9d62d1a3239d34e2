"""Chart tables over a stored forecast."""

from __future__ import annotations

import datetime as dt

from spend_rows import tables
from spendcast.operators import charts

# Unit 3 has an empty name, unit 4 a name of spaces, unit 99 no unit row.
UNITS = [
    (3, "", False, False),
    (4, "   ", False, False),
    (13, "Sales", False, False),
]
STORED = [
    ("AWS", 13, "202402", 1234.56, False),
    ("AWS", 13, "202401", 0.4, False),
    ("aws", 13, "202403", -9876.4, True),
    ("AWS", 13, "202404", None, True),
    ("AWS", 3, "202401", 2.5, True),
    ("AWS", 4, "202401", 1.5, False),
    ("AWS", 99, "202312", 3.0, False),
    ("AWS", 99, "202312", 3.0, False),
    ("GCP", 13, "202401", 7.0, False),
]


def named(spark):
    t = tables(spark, [], UNITS, [], STORED)
    return charts.typed_forecast_rows(t.published_forecast, t.business_units, "aws")


def test_read_forecast_order_and_names(spark):
    t = tables(spark, [], UNITS, [], STORED)
    rows = charts.read_forecast(t.published_forecast, t.business_units, "AWS").collect()
    keys = [(r["fo_business_unit_id"], r["year_month"]) for r in rows]
    assert keys == sorted(keys) and len(rows) == 8
    assert {r["business_unit_name"] for r in rows if r["fo_business_unit_id"] == 99} == {None}
    assert rows[0]["month"] == dt.date(2024, 1, 1)


def test_chart_index(spark):
    rows = {r["fo_business_unit_id"]: r for r in charts.chart_index(named(spark)).collect()}
    assert [rows[k]["chart_no"] for k in (3, 4, 13, 99)] == [1, 2, 3, 4]
    assert {r["chart_total"] for r in rows.values()} == {4}
    assert rows[3]["name"] == "BU 3"
    assert rows[4]["name"] == "   "
    assert rows[99]["title"] == "BU 99  (BU ID: 99)"
    assert rows[13]["title"] == "Sales  (BU ID: 13)"


def test_chart_series_order(spark):
    rows = charts.chart_series(named(spark)).collect()
    assert [(r["fo_business_unit_id"], r["series"], r["month"].month) for r in rows] == [
        (3, "Forecast", 1), (4, "Actual", 1), (13, "Actual", 1), (13, "Actual", 2), (13, "Forecast", 3), (13, "Forecast", 4),
        (99, "Actual", 12), (99, "Actual", 12),
    ]


def test_chart_bounds(spark):
    rows = {r["fo_business_unit_id"]: r for r in charts.chart_bounds(named(spark)).collect()}
    assert rows[13]["forecast_start"] == dt.date(2024, 3, 1)
    assert rows[13]["forecast_end"] == dt.date(2024, 4, 1)
    assert rows[13]["boundary"] == dt.date(2024, 2, 1)
    assert rows[3]["boundary"] is None and rows[3]["forecast_start"] == dt.date(2024, 1, 1)
    assert rows[99]["forecast_start"] is None and rows[99]["boundary"] is None


def test_chart_labels(spark):
    labels = {
        (r["fo_business_unit_id"], r["month"]): (r["spend_label"], r["month_label"])
        for r in charts.chart_labels(named(spark)).collect()
    }
    assert labels[(13, dt.date(2024, 2, 1))] == ("$1,235", "Feb 2024")
    assert labels[(13, dt.date(2024, 3, 1))] == ("$-9,876", "Mar 2024")
    assert labels[(13, dt.date(2024, 1, 1))] == ("$0", "Jan 2024")
    assert labels[(13, dt.date(2024, 4, 1))] == (None, "Apr 2024")
    assert labels[(3, dt.date(2024, 1, 1))][0] == "$2"
    assert labels[(4, dt.date(2024, 1, 1))][0] == "$2"


def test_viewer_rows(spark):
    rows = charts.viewer_rows(named(spark)).collect()
    assert len(rows) == 8
    keys = [(r["fo_business_unit_id"], r["month"]) for r in rows]
    assert keys == sorted(keys)
    first = rows[0]
    assert (first["chart_no"], first["chart_total"], first["series"]) == (1, 4, "Forecast")
