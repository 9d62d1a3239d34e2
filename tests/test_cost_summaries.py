"""Quantiles from stored summaries against the ranks of all costs."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from spendcast.operators.cost_summaries import RANKS, cost_quantiles, write_summaries


def test_quantiles_of_months_and_years_keep_their_rank(spark, scratch):
    draw = np.random.default_rng(2)
    rows = [("AWS", ("Compute", "Storage")[int(k % 20 == 0)], 202501 + int(draw.integers(0, 12)) + 100 * int(k % 3 == 0), float(x)) for k, x in enumerate(np.round(draw.lognormal(2, 2, 60_000) - 5, 1))]
    write_summaries(spark.createDataFrame(rows, "csp string, service string, month int, cost double").repartition(7), f"{scratch}/summaries")
    costs = defaultdict(list)
    for csp, service, month, cost in rows:
        for period in (str(month), str(month // 100)):
            costs[csp, service, period].append(cost)
    found = cost_quantiles(spark, f"{scratch}/summaries").collect()
    assert {(r.csp, r.service, r.period) for r in found} == set(costs) and len(found) == len(costs)
    for r in found:
        own = np.array(costs[r.csp, r.service, r.period])
        assert (r.lines, r.least, r.most) == (len(own), own.min(), own.max())
        assert r.least <= r.p50 <= r.p90 <= r.p99 <= r.most
        for name, rank in RANKS.items():
            assert (own < r[name]).mean() <= rank + 0.01 and (own <= r[name]).mean() >= rank - 0.01
