"""Turning fitted series into long actual-and-forecast rows and the table format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import ordinal_to_date, to_yyyymm_string
from spendcast.functions.numeric import positions, round_cents
from spendcast.sources.schemas import FORECAST_COLUMNS


def _select_array(arr: Column, keep: Column | None) -> Column:
    return arr if keep is None else F.when(keep, arr)


def _drop_unkept(df: DataFrame, keep: Column | None) -> DataFrame:
    return df if keep is None else df.where(F.col("_pos").isNotNull())


def explode_forecast(
    fitted: DataFrame,
    forecast_col: str,
    value_name: str = "forecast",
    keep: Column | None = None,
) -> DataFrame:
    """``(csp, bu_id, h, month, value)`` rows of a horizon array column.

    Series where ``keep`` is false give no rows. The condition selects the
    array instead of filtering the series, so an expensive condition is not
    pushed below the projection that computes it, where it would run twice.
    """
    rows = fitted.select(
        "csp",
        "bu_id",
        "last_ord",
        positions(_select_array(F.col(forecast_col), keep)).alias("_pos", value_name),
    )
    return _drop_unkept(rows, keep).select(
        "csp",
        "bu_id",
        (F.col("_pos") + 1).cast("int").alias("h"),
        ordinal_to_date(F.col("last_ord") + F.col("_pos") + 1).alias("month"),
        value_name,
    )


def actuals_with_forecast(
    fitted: DataFrame,
    actual_col: str = "actual_values",
    forecast_col: str = "forecast_values",
    keep: Column | None = None,
) -> DataFrame:
    """``n`` actual rows then the forecast rows of every kept series, over consecutive months."""
    arr = _select_array(F.concat(F.col(actual_col), F.col(forecast_col)), keep)
    rows = fitted.select("csp", "bu_id", "first_ord", "n", positions(arr).alias("_pos", "spend"))
    return _drop_unkept(rows, keep).select(
        "csp",
        "bu_id",
        ordinal_to_date(F.col("first_ord") + F.col("_pos")).alias("month"),
        "spend",
        (F.col("_pos") >= F.col("n")).alias("is_forecast"),
    )


def shape_output(rows: DataFrame) -> DataFrame:
    """The five forecast-table columns: cents, ``YYYYMM`` text and the flag."""
    return rows.select(
        F.upper("csp").alias("csp"),
        F.col("bu_id").cast("bigint").alias("fo_business_unit_id"),
        to_yyyymm_string("month").alias("year_month"),
        round_cents(F.col("spend")).alias("spend"),
        F.col("is_forecast").cast("boolean").alias("forecast_flag"),
    ).select(*FORECAST_COLUMNS)
