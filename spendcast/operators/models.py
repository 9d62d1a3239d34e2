"""Per-series cleaning, routing and forecasting as columns of the series frame.

Routing, with ``m`` observed months and values ``ys`` after clamping
credits to zero:

* ``m < min_long_months``: ``linear`` (least-squares line, clamped at 0);
* otherwise, when every value is 0: ``zero``;
* otherwise the series is winsorized to its 1.5 IQR fences and fitted with
  damped Holt smoothing; when that forecast collapses below recent spend it
  is refitted on ``log(1 + y)`` and floored (``holt_log``), else ``holt``.

Every step is an expression on the series row, so all series are fitted in
parallel with no per-series job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.config import ForecastConfig
from spendcast.functions.numeric import (
    dbl,
    intercept_sql,
    mean_sql,
    quantile_sql,
    slope_sql,
)
from spendcast.functions.smoothing import damped_trend_sql


def _holt_sql(cfg: ForecastConfig, values: str) -> str:
    return damped_trend_sql(
        values, "n", cfg.alpha, cfg.beta, cfg.phi, cfg.horizon, cfg.regression_start_points
    )


def add_routes(series: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Adds ``is_long, all_zero, holt_route``."""
    is_long = F.col("month_count") >= F.lit(cfg.min_long_months)
    all_zero = F.array_max("ys") == F.lit(0.0)
    return series.withColumns(
        {"is_long": is_long, "all_zero": all_zero, "holt_route": is_long & ~all_zero}
    )


def add_fences(series: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Adds quartiles, fences and the winsorized values ``ws`` of holt-route series."""
    k = dbl(cfg.iqr_multiplier)
    s = series.withColumn("_sorted", F.expr("CASE WHEN holt_route THEN array_sort(ys) END"))
    s = s.withColumns(
        {
            "q1": F.expr(quantile_sql("_sorted", "n", 0.25)),
            "q3": F.expr(quantile_sql("_sorted", "n", 0.75)),
        }
    )
    s = s.withColumns(
        {"lower": F.expr(f"q1 - {k} * (q3 - q1)"), "upper": F.expr(f"q3 + {k} * (q3 - q1)")}
    )
    # The fences are bound to a lambda variable first, so they are computed
    # once per series and not once per month.
    ws = (
        "CASE WHEN holt_route THEN transform(array(named_struct('lo', lower, 'hi', upper)), "
        "b -> transform(ys, v -> least(greatest(v, b.lo), b.hi)))[0] END"
    )
    return s.withColumn("ws", F.expr(ws)).drop("_sorted")


def add_trend_stats(series: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Adds ``recent_mean, first_value, last_value, mean_change`` of ``ws``."""
    w = cfg.recent_window
    recent = (
        f"CASE WHEN n >= {w} THEN {mean_sql(f'slice(ws, -{w}, {w})')} ELSE {mean_sql('ws')} END"
    )
    first, last = "get(ws, 0)", "get(ws, n - 1)"
    return series.withColumns(
        {
            "recent_mean": F.expr(f"CASE WHEN holt_route THEN {recent} END"),
            "first_value": F.expr(f"CASE WHEN holt_route THEN {first} END"),
            "last_value": F.expr(f"CASE WHEN holt_route THEN {last} END"),
            "mean_change": F.expr(
                f"CASE WHEN holt_route THEN ({last} - {first}) / CAST(n - 1 AS DOUBLE) END"
            ),
        }
    )


def add_holt(series: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Adds the plain and log-scale damped-trend forecasts and the collapse test."""
    plain = _holt_sql(cfg, "ws")
    log_fit = f"transform({_holt_sql(cfg, 'transform(ws, v -> log1p(v))')}, g -> expm1(g))"
    s = series.withColumns(
        {
            "plain_forecast": F.expr(f"CASE WHEN holt_route THEN {plain} END"),
            "log_forecast": F.expr(f"CASE WHEN holt_route THEN {log_fit} END"),
        }
    )
    s = s.withColumns(
        {
            "forecast_mean": F.expr(mean_sql("plain_forecast")),
            "forecast_min": F.array_min("plain_forecast"),
        }
    )
    low = (
        f"(forecast_mean < {dbl(cfg.collapse_mean_ratio)} * recent_mean "
        f"OR forecast_min < {dbl(cfg.collapse_min_ratio)} * recent_mean)"
    )
    floor = (
        f"CASE WHEN last_value < first_value "
        f"AND last_value < {dbl(cfg.floor_drop_ratio)} * recent_mean THEN 0.0D "
        f"ELSE greatest({dbl(cfg.floor_last_ratio)} * last_value, "
        f"{dbl(cfg.floor_recent_ratio)} * recent_mean, 0.0D) END"
    )
    s = s.withColumns(
        {
            "collapsed": F.expr(f"recent_mean > 0.0D AND {low}"),
            "collapsed_aws": F.expr(low),
            "floor": F.expr(f"CASE WHEN holt_route THEN {floor} END"),
        }
    )
    # Fitted here again rather than read from ``log_forecast``: a run that doesn't
    # ask for that column then fits the log scale for collapsed series only.
    floored = (
        "CASE WHEN collapsed_aws THEN transform(array(floor), "
        f"fl -> transform({log_fit}, f -> greatest(f, fl)))[0] END"
    )
    return s.withColumn("floored_forecast", F.expr(floored))


def add_linear(series: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Adds ``slope, intercept`` and the clamped straight-line forecast of short series."""
    s = series.withColumn("slope", F.expr(f"CASE WHEN NOT is_long THEN {slope_sql('ys', 'n')} END"))
    s = s.withColumn(
        "intercept",
        F.expr(f"CASE WHEN NOT is_long THEN {intercept_sql('ys', 'n', 'slope')} END"),
    )
    line = (
        "CASE WHEN NOT is_long THEN "
        "transform(array(named_struct('c', intercept, 'm', slope, 'n', n)), "
        f"b -> transform(sequence(1, {cfg.horizon}), "
        "h -> greatest(0.0D, b.c + b.m * CAST(b.n - 1 + h AS DOUBLE))))[0] END"
    )
    return s.withColumn("linear_forecast", F.expr(line))


def collapsed_column(cfg: ForecastConfig) -> str:
    return "collapsed" if cfg.require_positive_recent else "collapsed_aws"


def add_choice(series: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """Adds ``method``, ``actual_values`` and ``forecast_values`` under ``cfg``'s rule."""
    collapsed = F.col(collapsed_column(cfg))
    method = (
        F.when(~F.col("is_long"), F.lit("linear"))
        .when(F.col("all_zero"), F.lit("zero"))
        .when(collapsed, F.lit("holt_log"))
        .otherwise(F.lit("holt"))
    )
    zeros = F.array_repeat(F.lit(0.0), cfg.horizon)
    s = series.withColumn("method", method)
    return s.withColumns(
        {
            "actual_values": F.when(F.col("holt_route"), F.col("ws")).otherwise(F.col("ys")),
            "forecast_values": F.when(F.col("method") == "linear", F.col("linear_forecast"))
            .when(F.col("method") == "zero", zeros)
            .when(F.col("method") == "holt_log", F.col("floored_forecast"))
            .otherwise(F.col("plain_forecast")),
        }
    )


def fit_series(series: DataFrame, cfg: ForecastConfig) -> DataFrame:
    """All model columns of every series, and the method chosen under ``cfg``."""
    s = add_routes(series, cfg)
    s = add_fences(s, cfg)
    s = add_trend_stats(s, cfg)
    s = add_holt(s, cfg)
    s = add_linear(s, cfg)
    return add_choice(s, cfg)
