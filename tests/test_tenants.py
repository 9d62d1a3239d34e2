"""Each tenant's run reads its own database and writes its own table."""

from __future__ import annotations

from collections import Counter

from spend_rows import tables
from spendcast.plans.forecast import SpendForecast
from spendcast.plans.tenants import Tenant, forecast_tenants
from spendcast.sources import forecast_table
from test_rollup import HIERARCHY, LINES, UNITS


def make_database(spark, scratch, name, lines):
    t = tables(spark, lines, UNITS, HIERARCHY)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{scratch}/{name}.db'")
    for table, df in (
        ("chargeback", t.chargeback),
        ("business_units", t.business_units),
        ("bu_hierarchy", t.bu_hierarchy),
    ):
        df.write.mode("overwrite").parquet(f"{scratch}/{name}/{table}")
        spark.catalog.createTable(f"{name}.{table}", path=f"{scratch}/{name}/{table}", source="parquet")
    return t


def test_tenants_stay_apart(spark, scratch):
    first = make_database(spark, scratch, "tenant_one", LINES)
    second = make_database(spark, scratch, "tenant_two", LINES[:3])
    tenants = []
    for name in ("tenant_one", "tenant_two"):
        path = f"{scratch}/{name}_forecast"
        forecast_table.create_table(spark.createDataFrame([], "csp string, fo_business_unit_id bigint, year_month string, spend double, forecast_flag boolean"), path)
        tenants.append(Tenant(name=name, database=name, forecast_table=path))
    rows = forecast_tenants(spark, tenants, 202404)
    for name, t in (("tenant_one", first), ("tenant_two", second)):
        expected = Counter(map(tuple, SpendForecast(t, 202404).output.collect()))
        mine = rows.where(rows.tenant == name).drop("tenant")
        assert Counter(map(tuple, mine.collect())) == expected
        stored = forecast_table.read_table(spark, f"{scratch}/{name}_forecast")
        assert Counter(map(tuple, stored.collect())) == expected
