"""Builders of small inputs for the tests."""

from __future__ import annotations

import datetime as dt

from spendcast.sources import schemas
from spendcast.sources.tables import SpendTables


def month_date(yyyymm: int) -> dt.date:
    return dt.date(yyyymm // 100, yyyymm % 100, 1)


def add_months(yyyymm: int, k: int) -> int:
    o = (yyyymm // 100) * 12 + yyyymm % 100 - 1 + k
    return (o // 12) * 100 + o % 12 + 1


def monthly_frame(spark, series: dict[int, list], start: int = 202101, csp: str = "AWS"):
    """Monthly spend rows from ``{bu_id: values}``; ``None`` marks a missing month."""
    rows = []
    for bu_id, values in series.items():
        for k, v in enumerate(values):
            if v is None:
                continue
            rows.append((csp, bu_id, f"Unit {bu_id}", month_date(add_months(start, k)), float(v)))
    return spark.createDataFrame(
        rows, "csp string, bu_id bigint, business_unit_name string, month date, monthly_spent double"
    )


def tables(spark, chargeback, units, hierarchy, forecast=None) -> SpendTables:
    """Typed input tables from Python rows."""
    return SpendTables(
        chargeback=spark.createDataFrame(chargeback, schemas.CHARGEBACK),
        business_units=spark.createDataFrame(units, schemas.BUSINESS_UNITS),
        bu_hierarchy=spark.createDataFrame(hierarchy, schemas.BU_HIERARCHY),
        published_forecast=None
        if forecast is None
        else spark.createDataFrame(forecast, schemas.FORECAST_TABLE),
    )
