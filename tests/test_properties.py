"""Properties of the series steps on generated series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendcast.config import ForecastConfig
from spendcast.operators import series as series_ops
from spendcast.operators.models import fit_series
from spendcast.operators.output import actuals_with_forecast
from spendcast.operators.series import build_series

MONTHLY = "csp string, bu_id bigint, business_unit_name string, month date, monthly_spent double"

# Each series: a list of (month offset, value or None); offsets may repeat
# across series but not within one.
series_strategy = st.dictionaries(
    keys=st.integers(min_value=1, max_value=6),
    values=st.dictionaries(
        keys=st.integers(min_value=0, max_value=40),
        values=st.one_of(
            st.none(), st.floats(min_value=-500, max_value=5000, allow_nan=False)
        ),
        min_size=1,
        max_size=14,
    ),
    min_size=1,
    max_size=4,
)


def frame(spark, data):
    rows = []
    for bu_id, points in data.items():
        for offset, value in points.items():
            year, month = divmod(2022 * 12 + offset, 12)
            rows.append(("AWS", bu_id, f"U{bu_id}", dt.date(year, month + 1, 1), value))
    return spark.createDataFrame(rows, MONTHLY)


SETTINGS = settings(
    max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture]
)


@SETTINGS
@given(data=series_strategy)
def test_series_rows_and_forecasts(spark, data):
    fitted = fit_series(build_series(frame(spark, data)), ForecastConfig())
    rows = actuals_with_forecast(fitted).collect()
    by_unit = {}
    for r in rows:
        by_unit.setdefault(r["bu_id"], []).append(r)
    assert set(by_unit) == set(data)
    for bu_id, points in data.items():
        offsets = sorted(points)
        n = offsets[-1] - offsets[0] + 1
        got = sorted(by_unit[bu_id], key=lambda r: r["month"])
        assert len(got) == n + 12
        assert [r["is_forecast"] for r in got] == [False] * n + [True] * 12
        actual = [r["spend"] for r in got[:n]]
        assert all(v >= 0 for v in actual)
        if len(points) < 6:
            assert all(r["spend"] >= 0 for r in got[n:])
            expected = [max(points.get(offsets[0] + k) or 0.0, 0.0) for k in range(n)]
            assert actual == expected


@SETTINGS
@given(data=series_strategy)
def test_gap_filling_is_idempotent_and_order_free(spark, data):
    df = frame(spark, data)
    filled = series_ops.fill_month_gaps(build_series(df))
    again = series_ops.fill_month_gaps(build_series(filled))
    assert sorted(map(tuple, filled.collect())) == sorted(map(tuple, again.collect()))
    shuffled = series_ops.fill_month_gaps(build_series(df.repartition(3).orderBy("monthly_spent")))
    assert sorted(map(tuple, filled.collect())) == sorted(map(tuple, shuffled.collect()))
