"""Ranges of forecasts, and steps in past spend."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from spend_rows import tables
from spendcast.functions.change_points import level_starts
from spendcast.plans import jobs
from test_rollup import cost

AS_OF = 202701


def price_of(values, starts):
    """What a division costs, straight from its definition."""
    z, edges = np.log(1 + np.array(values, float)), [0, *starts, len(values)]
    variance = sum((b - a) ** 2 for a, b in zip(z, z[1:])) / (2 * (len(z) - 1))
    return sum(((z[a:b] - z[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + 3 * variance * np.log(len(z)) * len(starts)


def test_levels_are_the_best_of_all_divisions():
    draw, cut = np.random.default_rng(1), 0
    for _ in range(150):
        n = int(draw.integers(3, 16))
        values = np.round(draw.gamma(2, 50, n) * np.repeat(draw.choice([0, 1, 30], n), 4)[:n], 2)
        every = [
            starts for cuts in range(n // 3) for starts in combinations(range(3, n - 2), cuts)
            if all(b - a >= 3 for a, b in zip((0, *starts), (*starts, n)))
        ]
        prices = [price_of(values, starts) for starts in every]
        fewest = next(len(starts) for starts, price in zip(every, prices) if price <= min(prices) + 1e-9)
        found = level_starts(values)
        assert price_of(values, found) == pytest.approx(min(prices), abs=2e-9) and len(found) == fewest
        cut += bool(found)
    assert cut > 20


@pytest.fixture(scope="module")
def ranges(spark, data_dir):
    return jobs.forecast_intervals(spark, f"{data_dir}/sf0.01", AS_OF).collect()


def test_ranges_hold_most_of_what_was_then_billed(spark, data_dir, ranges):
    run = jobs.run_for(spark, f"{data_dir}/sf0.01", as_of_month=AS_OF, providers=("AWS", "AZURE", "GCP", "OCI"))
    billed = {(r.csp, r.bu_id, r.month.strftime("%Y%m")): max(0.0, r.monthly_spent or 0.0) for r in run.monthly.collect()}
    past = [r for r in ranges if r.cutoff == 202601]
    middle = sorted(r.forecast for r in past)[len(past) // 2]
    held = lambda rows: np.mean([r.low - 1e-6 <= billed.get((r.csp, r.fo_business_unit_id, r.year_month), 0.0) <= r.high + 1e-6 for r in rows])
    for rows in (past, [r for r in past if r.year_month < "202607"], [r for r in past if r.year_month >= "202607"], [r for r in past if r.forecast >= middle]):
        assert len(rows) > 500 and 0.7 <= held(rows) <= 0.9
