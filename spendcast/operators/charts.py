"""Chart-ready tables over the stored forecast of one provider.

The viewer draws one chart per unit: an actual line, a forecast line, the
shaded forecast span and a divider at the last actual month. These tables
carry that data so that any plotting tool can draw it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import parse_yyyymm
from spendcast.functions.ranking import number_by
from spendcast.operators.filters import provider_key


def forecast_with_names(stored: DataFrame, units: DataFrame, provider: str) -> DataFrame:
    """Stored rows of ``provider`` (any letter case), with the unit name or null."""
    rows = stored.where(provider_key() == F.lit(provider.upper()))
    names = units.select(
        F.col("fo_business_unit_id").alias("_unit_id"), "business_unit_name"
    )
    return rows.join(names, F.col("fo_business_unit_id") == F.col("_unit_id"), "left").select(
        "fo_business_unit_id", "business_unit_name", "year_month", "spend", "forecast_flag"
    )


def typed_forecast_rows(stored: DataFrame, units: DataFrame, provider: str) -> DataFrame:
    """Named rows of ``provider`` with ``year_month`` parsed into ``month``, unordered."""
    return forecast_with_names(stored, units, provider).select(
        "fo_business_unit_id",
        "business_unit_name",
        "year_month",
        parse_yyyymm("year_month", "year_month").alias("month"),
        F.col("spend").cast("double").alias("spend"),
        "forecast_flag",
    )


def read_forecast(stored: DataFrame, units: DataFrame, provider: str) -> DataFrame:
    """Named rows with the month parsed, ordered by unit, then month."""
    return typed_forecast_rows(stored, units, provider).orderBy(
        "fo_business_unit_id", "year_month"
    )


def _series_label() -> F.Column:
    return F.when(F.col("forecast_flag"), F.lit("Forecast")).otherwise(F.lit("Actual"))


def chart_series(named: DataFrame) -> DataFrame:
    return named.select(
        "fo_business_unit_id", _series_label().alias("series"), "month", "spend"
    ).orderBy("fo_business_unit_id", "series", "month")


def chart_bounds(named: DataFrame) -> DataFrame:
    flag = F.col("forecast_flag")
    has_both = (F.count(F.when(flag, 1)) > 0) & (F.count(F.when(~flag, 1)) > 0)
    return named.groupBy("fo_business_unit_id").agg(
        F.min(F.when(flag, F.col("month"))).alias("forecast_start"),
        F.max(F.when(flag, F.col("month"))).alias("forecast_end"),
        F.when(has_both, F.max(F.when(~flag, F.col("month")))).alias("boundary"),
    )


def chart_index(named: DataFrame) -> DataFrame:
    """Chart number, count and title per unit; a null or empty name becomes ``BU <id>``."""
    units = named.groupBy("fo_business_unit_id").agg(
        F.min_by("business_unit_name", "year_month").alias("_name")
    )
    unit_id = F.col("fo_business_unit_id").cast("string")
    name = F.when(
        F.col("_name").isNull() | (F.col("_name") == F.lit("")),
        F.concat(F.lit("BU "), unit_id),
    ).otherwise(F.col("_name"))
    numbered = number_by(units, "fo_business_unit_id", "chart_no", "chart_total")
    return numbered.select(
        "fo_business_unit_id",
        "chart_no",
        "chart_total",
        name.alias("name"),
        F.concat(name, F.lit("  (BU ID: "), unit_id, F.lit(")")).alias("title"),
    )


def spend_label(spend: F.Column) -> F.Column:
    """``$`` and whole dollars with thousands commas, halves to even; null stays null."""
    return F.concat(F.lit("$"), F.format_number(spend, 0))


def month_label(month: F.Column) -> F.Column:
    return F.date_format(month, "MMM yyyy")


def chart_labels(named: DataFrame) -> DataFrame:
    return named.select(
        "fo_business_unit_id",
        "month",
        "spend",
        spend_label(F.col("spend")).alias("spend_label"),
        month_label(F.col("month")).alias("month_label"),
    )


def viewer_rows(named: DataFrame) -> DataFrame:
    """One titled, labelled chart row per stored row, ordered by unit, then month."""
    index = chart_index(named).drop("name")
    rows = named.select(
        "fo_business_unit_id",
        "month",
        _series_label().alias("series"),
        "spend",
        spend_label(F.col("spend")).alias("spend_label"),
        month_label(F.col("month")).alias("month_label"),
    )
    return (
        rows.join(index, "fo_business_unit_id", "left")
        .select(
            "fo_business_unit_id",
            "chart_no",
            "chart_total",
            "title",
            "month",
            "series",
            "spend",
            "spend_label",
            "month_label",
        )
        .orderBy("fo_business_unit_id", "month")
    )
