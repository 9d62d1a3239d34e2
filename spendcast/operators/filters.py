"""Row filters on the cost lines and the unit dimension."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import parse_yyyymm


def provider_key(csp: str = "csp"):
    """The provider a stored value belongs to: upper case, never trimmed."""
    return F.upper(F.col(csp))


def filter_provider(lines: DataFrame, provider: str) -> DataFrame:
    """Lines whose provider, upper-cased, equals ``provider``; null never matches."""
    return lines.where(provider_key() == F.lit(provider.upper()))


def exclude_open_month(lines: DataFrame, as_of_month: int) -> DataFrame:
    """Drop lines of the month still being billed and lines without a month.

    Later months stay: the test is inequality, not "before".
    """
    return lines.where(F.col("month") != F.lit(int(as_of_month)))


def provider_lines(lines: DataFrame, providers: Iterable[str], as_of_month: int) -> DataFrame:
    """Lines of the given providers outside the open month, with ``csp`` upper-cased."""
    wanted = sorted({p.upper() for p in providers})
    return (
        exclude_open_month(lines, as_of_month)
        .where(provider_key().isin(wanted))
        .withColumn("csp", provider_key())
    )


def normalize_types(lines: DataFrame) -> DataFrame:
    """Lines with the month as its first day and the cost as a double."""
    return lines.select(
        "line_id",
        "csp",
        "business_unit_id",
        parse_yyyymm("month").alias("month"),
        F.col("cost").cast("double").alias("cost"),
    )


def allocated_units(units: DataFrame) -> DataFrame:
    """Units whose ``is_unallocated_bu`` is false (null is not false)."""
    return units.where(F.col("is_unallocated_bu") == F.lit(False)).select(
        F.col("fo_business_unit_id").alias("bu_id"), "business_unit_name"
    )


def all_bu_units(units: DataFrame) -> DataFrame:
    """Total units: ``is_all_bu`` true (null is not true)."""
    return units.where(F.col("is_all_bu") == F.lit(True)).select(
        F.col("fo_business_unit_id").alias("bu_id"), "business_unit_name"
    )


def unit_subsets(units: DataFrame) -> DataFrame:
    """The allocated units and the total units, tagged by subset; a unit can be in both."""
    return allocated_units(units).select(F.lit("allocated").alias("subset"), "*").unionByName(
        all_bu_units(units).select(F.lit("all_bu").alias("subset"), "*")
    )


def unit_catalog(units: DataFrame) -> DataFrame:
    """Units a run may forecast, labelled ``TOTAL`` or ``BU Level``.

    Keeps a unit when it is allocated or a total, under three-valued logic.
    """
    is_total = F.col("is_all_bu") == F.lit(True)
    keep = (F.col("is_unallocated_bu") == F.lit(False)) | is_total
    return units.where(keep).select(
        F.col("fo_business_unit_id").alias("bu_id"),
        "business_unit_name",
        F.when(is_total, F.lit("TOTAL")).otherwise(F.lit("BU Level")).alias("level"),
    )
