"""Additive damped-trend exponential smoothing as one array expression.

For each series ``y[1..n]`` the recurrence (Gardner and McKenzie, 1985) is

    level[t] = alpha * y[t] + (1 - alpha) * (level[t-1] + phi * trend[t-1])
    trend[t] = beta * (level[t] - level[t-1]) + (1 - beta) * phi * trend[t-1]
    f[h]     = level[n] + (phi + phi^2 + ... + phi^h) * trend[n]

with fixed parameters. The starting state follows the usual default of
exponential-smoothing libraries: below ``start_points`` values it is
``level = y[1]`` and ``trend = y[2] - y[1]``; otherwise the intercept and
slope of the least-squares line through the first ``start_points`` values
at ``x = 1 .. start_points``. The fold runs over all ``n`` values.

The fold is a Spark ``aggregate`` whose finishing step builds the horizon
array, so the state is computed once per series and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendcast.functions.numeric import dbl, intercept_sql, slope_sql


def damping_sums(phi: float, horizon: int) -> list[float]:
    """``phi + phi^2 + ... + phi^h`` for ``h = 1 .. horizon``."""
    sums, acc = [], 0.0
    for k in range(1, horizon + 1):
        acc += phi**k
        sums.append(acc)
    return sums


def damped_trend_sql(
    ys: str,
    n: str,
    alpha: float | str,
    beta: float | str,
    phi: float | str,
    horizon: int,
    start_points: int = 10,
) -> str:
    """SQL of the array of ``horizon`` forecasts of the model fitted to ``ys`` (length ``n``).

    The parameters are numbers, or names of columns that hold them.
    """
    a, b, p = (x if isinstance(x, str) else dbl(x) for x in (alpha, beta, phi))
    head = f"slice({ys}, 1, {start_points})"
    reg_slope = slope_sql(head, str(start_points), x0=1)
    reg_intercept = intercept_sql(head, str(start_points), reg_slope, x0=1)
    level0 = f"CASE WHEN {n} >= {start_points} THEN {reg_intercept} ELSE get({ys}, 0) END"
    trend0 = (
        f"CASE WHEN {n} >= {start_points} THEN {reg_slope} "
        f"ELSE get({ys}, 1) - get({ys}, 0) END"
    )
    if isinstance(phi, str):
        damping = (
            f"transform(sequence(1, {horizon}), h -> "
            f"aggregate(sequence(1, h), 0.0D, (acc, k) -> acc + power({phi}, k)))"
        )
    else:
        damping = f"array({', '.join(dbl(s) for s in damping_sums(phi, horizon))})"
    level = f"({a} * y + (1.0D - {a}) * (s.level + {p} * s.trend))"
    trend = f"({b} * ({level} - s.level) + (1.0D - {b}) * {p} * s.trend)"
    return (
        f"aggregate({ys}, "
        f"named_struct('level', CAST({level0} AS DOUBLE), 'trend', CAST({trend0} AS DOUBLE)), "
        f"(s, y) -> named_struct('level', {level}, 'trend', {trend}), "
        f"s -> transform({damping}, k -> s.level + k * s.trend))"
    )


def damped_trend_forecast(
    ys: str,
    n: str,
    alpha: float,
    beta: float,
    phi: float,
    horizon: int,
    start_points: int = 10,
) -> Column:
    """Array of ``horizon`` forecasts of the damped-trend model fitted to ``ys``.

    ``ys`` (a SQL expression) needs at least two values; ``n`` is its length.
    """
    return F.expr(damped_trend_sql(ys, n, alpha, beta, phi, horizon, start_points))
