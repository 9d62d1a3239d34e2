"""Budget alerts, compared with adding up every line in the order of arrival."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from spend_rows import month_date, tables
from spendcast.sources import schemas
from spendcast.streaming import alerts
from test_rollup import HIERARCHY, UNITS, cost

FORECAST = [
    ("aws", 1, "202401", 150.0, True), ("AWS", 2, "202401", 120.0, True), ("AWS", 2, "202401", 90.0, True),
    ("AWS", 3, "202401", 60.0, True), ("AWS", 2, "202402", 50.0, True), ("AWS", 3, "202402", None, True),
    ("GCP", 2, "202401", 10.0, False), ("GCP", 3, "202401", 0.0, True), ("AWS", 5, "202401", 1.0, True),
]
#: The units whose months a line of each unit counts for; 1 is the total.
ABOVE = {2: (2, 1), 3: (2, 3, 1), 4: (1,), 5: (5, 1), None: (1,)}


def made_up_lines():
    """In the order of arrival, with credits, several lines at one time and hours between others."""
    draw, at, lines = np.random.default_rng(3), dt.datetime(2024, 2, 1), []
    for k in range(160):
        at += dt.timedelta(minutes=int(draw.choice([0, 0, 1, 50, 300])))
        unit = [2, 3, 4, 5, None][draw.choice(5, p=[0.3, 0.4, 0.1, 0.1, 0.1])]
        amount = None if k % 40 == 7 else int(draw.integers(-20, 32))
        row = cost(k, ["AWS", "aws", "GCP", "other"][draw.choice(4, p=[0.5, 0.2, 0.2, 0.1])], unit, [202401, 202402, 202403, None][k % 7 % 4], amount)
        lines.append((*row[:-1], at))
    return lines


def expected(lines):
    budgets, spent, found = {}, defaultdict(int), {}
    for csp, unit, month, budget, future in FORECAST:
        if future and budget is not None:
            key = (csp.upper(), unit, int(month))
            budgets[key] = max(budget, budgets.get(key, budget))
    for at in sorted({line[-1] for line in lines}):
        for line in lines:
            if line[-1] == at:
                for unit in ABOVE[line[2]]:
                    spent[line[1].upper(), unit, line[3]] += line[4] or 0
        for key in budgets.keys() & spent.keys() - found.keys():
            if spent[key] > budgets[key]:
                found[key] = (at, float(spent[key]))
    return {(csp, unit, month_date(month), budgets[csp, unit, month], *alert) for (csp, unit, month), alert in found.items()}


@pytest.mark.parametrize("cuts", [[], [40, 41, 97]])
def test_alerts_once_whatever_the_batches(spark, scratch, cuts):
    lines = made_up_lines()
    assert any(lines[cut - 1][-1] == lines[cut][-1] for cut in [40, 41, 97])
    org = tables(spark, [], UNITS, HIERARCHY, FORECAST)
    source, checkpoint = f"{scratch}/source", f"{scratch}/checkpoint"
    for start, end in zip([0, *cuts], [*cuts, len(lines)]):
        spark.createDataFrame(lines[start:end], schemas.CHARGEBACK).coalesce(1).write.mode("append").parquet(source)
        alerts.budget_alert_stream(spark, source, org, checkpoint).awaitTermination()
        got = [tuple(r) for r in alerts.read_budget_alerts(spark, checkpoint).collect()]
        assert len(got) == len(set(got))
        assert set(got) == expected(lines[:end])
    assert len(got) > 3


def test_a_batch_that_stops_runs_again_without_repeating(spark, scratch, monkeypatch):
    lines = made_up_lines()
    org = tables(spark, [], UNITS, HIERARCHY, FORECAST)
    source, checkpoint = f"{scratch}/source", f"{scratch}/checkpoint"
    start = lambda: alerts.budget_alert_stream(spark, source, org, checkpoint).awaitTermination()
    add = lambda rows: spark.createDataFrame(rows, schemas.CHARGEBACK).coalesce(1).write.mode("append").parquet(source)
    add(lines[:80])
    start()
    add(lines[80:])
    # The batch writes its result, but stops before the stream notes that it is done.
    writer = type(spark.range(1).write)
    write = writer.parquet

    def stop_after(self, path, *args, **kwargs):
        write(self, path, *args, **kwargs)
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(writer, "parquet", stop_after)
        with pytest.raises(Exception, match="stopped"):
            start()
    start()
    assert {tuple(r) for r in alerts.read_budget_alerts(spark, checkpoint).collect()} == expected(lines)
