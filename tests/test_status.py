"""The run log records outcomes, failures included, and keeps the latest per run."""

from __future__ import annotations

import datetime as dt

from spend_rows import tables
from spendcast.plans.forecast import SpendForecast, publish
from spendcast.plans.status import last_outcomes, read_log, record_run
from spendcast.sources import forecast_table
from test_rollup import HIERARCHY, LINES, UNITS


def test_failure_then_success(spark, scratch):
    org = tables(spark, LINES, UNITS, HIERARCHY, [("GCP", 2, "202301", 9.0, False)])
    path, log = f"{scratch}/forecast", f"{scratch}/log"
    forecast_table.create_table(org.published_forecast, path)
    day = dt.date(2024, 4, 10)

    def run(provider):
        return lambda: publish(SpendForecast(org, 202404, [provider]), path)

    assert record_run(spark, log, "acme", "forecast", "prod", run("OCI"), day) is False
    assert record_run(spark, log, "acme", "forecast", "prod", run("AWS"), day) is True
    rows = sorted(read_log(spark, log).collect(), key=lambda r: r["started_at"])
    assert [r["status"] for r in rows] == ["failure", "success"]
    assert "EmptyRunError" in rows[0]["error"] and rows[0]["rows"] is None
    assert rows[1]["rows"] == 45 and rows[1]["error"] is None
    latest = last_outcomes(read_log(spark, log)).collect()
    assert len(latest) == 1 and latest[0]["status"] == "success"
