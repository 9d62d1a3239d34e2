"""Monthly series: one row per (csp, bu_id) holding its dense values.

The roll-up has one row per series and month, so each series is bounded by
its calendar span (twelve rows a year) however many cost lines feed it.
Grouping it into arrays therefore costs one shuffle of the monthly rows and
keeps every later step (gap filling, quartiles, fits, forecasts) a narrow
expression on one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import date_to_ordinal, ordinal_to_date
from spendcast.functions.numeric import positions

SERIES_KEYS = ("csp", "bu_id")


def build_series(
    monthly: DataFrame, cutoff: int | None = None, later_months: int = 12
) -> DataFrame:
    """Group monthly rows into series.

    Columns: ``csp, bu_id, business_unit_name`` (the name on the first
    month's row), ``first_ord, last_ord`` (month ordinals), ``first_month,
    last_month`` (dates), ``month_count`` (observed months, before filling),
    ``n`` (dense length), ``raw`` (dense values, 0 for a missing or null
    month) and ``ys`` (``raw`` with negatives raised to 0).

    With a ``cutoff`` (a month ordinal) the series are those that only earlier
    months would give, and ``later`` holds what was then observed: the values
    of the ``later_months`` months from the cutoff, negative or missing ones
    as 0. A backtest thus reads each series once.
    """
    known = F.lit(True) if cutoff is None else F.col("_ord") < F.lit(cutoff)
    known_ord = F.when(known, F.col("_ord"))
    grouped = (
        monthly.withColumn("_ord", date_to_ordinal("month"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min_by("business_unit_name", known_ord).alias("business_unit_name"),
            F.min(known_ord).alias("first_ord"),
            F.max(known_ord).alias("last_ord"),
            F.count(known_ord).alias("month_count"),
            F.map_from_entries(F.collect_list(F.struct("_ord", "monthly_spent"))).alias("_obs"),
        )
    )
    extra = []
    if cutoff is not None:
        grouped = grouped.where(F.col("month_count") > 0)
        extra = [_dense(F.lit(cutoff), F.lit(cutoff + later_months - 1), lowest=0.0).alias("later")]
    raw = _dense(F.col("first_ord"), F.col("last_ord"))
    return (
        grouped.select("*", raw.alias("raw"), *extra)
        .drop("_obs")
        .select(
            *SERIES_KEYS,
            "business_unit_name",
            "first_ord",
            "last_ord",
            ordinal_to_date("first_ord").alias("first_month"),
            ordinal_to_date("last_ord").alias("last_month"),
            "month_count",
            (F.col("last_ord") - F.col("first_ord") + 1).cast("int").alias("n"),
            "raw",
            F.transform("raw", lambda v: F.greatest(v, F.lit(0.0))).alias("ys"),
            *(["later"] if extra else []),
        )
    )


def _dense(first: Column, last: Column, lowest: float | None = None) -> Column:
    """The observed values from one month to another, 0 for a missing or null one."""

    def value(o: Column) -> Column:
        seen = F.coalesce(F.try_element_at(F.col("_obs"), o), F.lit(0.0))
        return seen if lowest is None else F.greatest(seen, F.lit(lowest))

    return F.transform(F.sequence(first, last), value)


def explode_values(
    series: DataFrame, values: str, value_name: str, *extra: str, keep=None
) -> DataFrame:
    """Long rows ``(csp, bu_id, *extra, month, position, value)`` of an array column.

    Series where ``keep`` is false give no rows (see ``explode_forecast``).
    """
    arr = F.col(values) if keep is None else F.when(keep, F.col(values))
    rows = series.select(
        *SERIES_KEYS,
        *extra,
        "first_ord",
        positions(arr).alias("position", value_name),
    )
    if keep is not None:
        rows = rows.where(F.col("position").isNotNull())
    return rows.select(
        *SERIES_KEYS,
        *extra,
        ordinal_to_date(F.col("first_ord") + F.col("position")).alias("month"),
        F.col("position").cast("int").alias("position"),
        value_name,
    )


def fill_month_gaps(series: DataFrame) -> DataFrame:
    return explode_values(series, "raw", "monthly_spent", "business_unit_name").select(
        "csp", "bu_id", "business_unit_name", "month", "monthly_spent"
    )


def clip_negative(series: DataFrame) -> DataFrame:
    return explode_values(series, "ys", "monthly_spent", "business_unit_name").select(
        "csp", "bu_id", "business_unit_name", "month", "monthly_spent"
    )


def series_position(series: DataFrame) -> DataFrame:
    return explode_values(series, "ys", "monthly_spent").select(
        "csp", "bu_id", "month", "position", "monthly_spent"
    )


def series_bounds(series: DataFrame) -> DataFrame:
    return series.select("csp", "bu_id", "business_unit_name", "first_month", "last_month", "n")


def month_counts(series: DataFrame) -> DataFrame:
    return series.select("csp", "bu_id", "month_count")


def history_class(series: DataFrame, min_long_months: int) -> DataFrame:
    return series.select(
        "csp",
        "bu_id",
        "month_count",
        (F.col("month_count") >= F.lit(min_long_months)).alias("is_long_history"),
    )


def future_months(series: DataFrame, horizon: int) -> DataFrame:
    """``horizon`` months after each series' own last month."""
    return series.select(
        *SERIES_KEYS,
        "last_ord",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"),
    ).select(
        *SERIES_KEYS,
        F.col("h").cast("int").alias("h"),
        ordinal_to_date(F.col("last_ord") + F.col("h")).alias("month"),
    )
