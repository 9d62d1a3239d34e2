"""Reconciled values against a dense solution of the same least-squares problem."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spendcast.operators.reconcile import _handed_down, _summed, reconcile


def frames(spark, own, rollups, members, everything):
    values = "long, month int, base double"
    return (
        spark.createDataFrame(own, f"unit {values}"), spark.createDataFrame(rollups, f"root {values}"),
        spark.createDataFrame(members, "root long, unit long"), spark.createDataFrame(everything, f"root {values}"),
    )


def test_reconciled_values_equal_a_dense_solution(spark):
    draw = random.Random(6)
    units = [None, *range(1, 30)]
    members = list({(100 + draw.randrange(8), draw.randrange(1, 34)) for _ in range(60)})  # some members have no series
    own = [(unit, month, draw.uniform(0, 1e6)) for unit in units for month in (1, 2)]
    rollups = [(100 + k, month, draw.uniform(0, 1e7)) for k in range(9) for month in (1, 2)]  # the last has no members
    everything = [(root, month, draw.uniform(0, 3e7)) for root in (200, 201) for month in (1, 2)]
    found = {(r.level, r.bu_id, r.month): r for r in reconcile(*frames(spark, own, rollups, members, everything)).collect()}
    assert len(found) == len(own) + len(rollups) + len(everything)
    for month in (1, 2):
        roots = sorted({r[0] for r in rollups + everything})
        sums = np.array([[float(root >= 200 or (root, unit) in members) for unit in units] for root in roots])
        b = np.array([v for unit in units for u, m, v in own if u == unit and m == month])
        y = np.array([v for root in roots for u, m, v in rollups + everything if u == root and m == month])
        x = np.linalg.solve(np.eye(len(units)) + sums.T @ sums, b + sums.T @ y)
        assert [found["own", unit, month].reconciled for unit in units] == pytest.approx(x, abs=0.005)
        assert [found["rollup", root, month].reconciled for root in roots] == pytest.approx(sums @ x, abs=0.005)
        assert [found["own", unit, month].base for unit in units] == pytest.approx(b)


def test_forecasts_that_add_up_stay(spark):
    own, members = [(1, 1, 10.0), (2, 1, 20.5), (3, 1, 4.0)], [(10, 1), (10, 2)]
    found = reconcile(*frames(spark, own, [(10, 1, 30.5)], members, [(11, 1, 34.5)])).collect()
    assert len(found) == 5 and all(r.base == pytest.approx(r.reconciled, abs=1e-9) for r in found)


def test_the_hierarchy_is_not_broadcast_in_every_step(spark):
    values = spark.createDataFrame([(1, 1, 2.0), (2, 1, 3.0)], "unit long, month int, r double")
    members = spark.createDataFrame([(10, 1), (10, 2)], "root long, unit long")
    down = _handed_down(_summed(values, members, "r"), members, "r")
    assert sorted(map(tuple, down.collect())) == [(1, 1, 5.0), (2, 1, 5.0)]
    plan = down._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan.split("Initial Plan")[0]
