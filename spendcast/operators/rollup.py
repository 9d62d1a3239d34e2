"""The hierarchy roll-up: monthly spend per allocated root unit and per total unit.

A cost counts once for every distinct root paired with its unit, so unit
series overlap; the totals bypass the hierarchy and get every line of the
provider. Costs are summed per (provider, unit, month) before any join, so
a unit that carries a large share of the lines reaches the joins as one row
per month, and money stays decimal until the final sum.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendcast.functions.dates import parse_yyyymm
from spendcast.operators.filters import all_bu_units, allocated_units, provider_lines

MONTHLY_COLUMNS = ("csp", "bu_id", "business_unit_name", "month", "monthly_spent")


def distinct_hierarchy(hierarchy: DataFrame) -> DataFrame:
    return hierarchy.select("root_bu_id", "bu_id").distinct()


def exclude_all_bu_roots(hierarchy: DataFrame, units: DataFrame) -> DataFrame:
    """Hierarchy rows whose root is not a total unit, with SQL ``NOT IN`` semantics.

    A null among the total ids empties the result; with no total every row
    stays, a null root included. The null checks are one-row subqueries, so
    the exclusion itself is an ordinary anti join that scales either way.
    """
    totals = units.where(F.col("is_all_bu") == F.lit(True)).select(
        F.col("fo_business_unit_id").alias("_total_id")
    )
    null_total = totals.where(F.col("_total_id").isNull()).exists()
    any_total = totals.exists()
    kept = hierarchy.join(totals, F.col("root_bu_id") == F.col("_total_id"), "left_anti")
    return kept.where(~null_total & (F.col("root_bu_id").isNotNull() | ~any_total))


def root_pairs(hierarchy: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct (root, member) pairs that feed unit-level series."""
    return distinct_hierarchy(exclude_all_bu_roots(hierarchy, units))


def attribute_to_roots(lines: DataFrame, hierarchy: DataFrame, units: DataFrame) -> DataFrame:
    """One row per (line, distinct root above its unit); unmatched lines drop out."""
    pairs = root_pairs(hierarchy, units)
    return lines.join(pairs, lines["business_unit_id"] == pairs["bu_id"], "inner").select(
        "line_id", "business_unit_id", "root_bu_id", "month", "cost"
    )


def name_allocated_roots(attributed: DataFrame, units: DataFrame) -> DataFrame:
    """Attributed lines whose root is an allocated unit, with the root's name."""
    allocated = allocated_units(units).withColumnRenamed("bu_id", "_alloc_id")
    return attributed.join(
        allocated, attributed["root_bu_id"] == allocated["_alloc_id"], "inner"
    ).select("line_id", "business_unit_id", "root_bu_id", "business_unit_name", "month", "cost")


def attribute_to_total(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Every line once per total unit, whatever its own unit.

    This is a product by definition: each total unit receives every line.
    """
    totals = all_bu_units(units).withColumnRenamed("bu_id", "all_bu_id")
    return lines.crossJoin(totals).select(
        "line_id", "all_bu_id", "business_unit_name", "month", "cost"
    )


def costs_by_unit_month(lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Partial sums per (provider, unit, month): the only pass over the lines."""
    return lines.groupBy("csp", "business_unit_id", *extra_keys, "month").agg(
        F.sum("cost").alias("cost")
    )


def _to_monthly(df: DataFrame, id_col: str, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        "csp",
        F.col(id_col).alias("bu_id"),
        "business_unit_name",
        # Named anew, so that the plan below a union doesn't depend on which
        # side it is on, and both sides share the shuffle of the partial sums.
        *(F.col(key).alias(key) for key in extra_keys),
        parse_yyyymm("month").alias("month"),
        F.col("cost").cast("double").alias("monthly_spent"),
    )


def unit_monthly_spend(
    unit_costs: DataFrame,
    hierarchy: DataFrame,
    units: DataFrame,
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """Monthly spend of every allocated root, from per-unit partial sums."""
    pairs = root_pairs(hierarchy, units).where(F.col("bu_id").isNotNull())
    allocated = allocated_units(units).withColumnRenamed("bu_id", "_alloc_id")
    # The pairs side holds no null member, so the null-safe match equals a
    # plain one; it keeps Spark from pushing a not-null filter into the
    # shared partial sums, whose shuffle the total branch then reuses.
    attributed = unit_costs.join(
        pairs, unit_costs["business_unit_id"].eqNullSafe(pairs["bu_id"]), "inner"
    ).join(allocated, F.col("root_bu_id") == F.col("_alloc_id"), "inner")
    summed = attributed.groupBy(
        "csp", "root_bu_id", "business_unit_name", *extra_keys, "month"
    ).agg(F.sum("cost").alias("cost"))
    return _to_monthly(summed, "root_bu_id", extra_keys)


def total_monthly_spend(
    unit_costs: DataFrame, units: DataFrame, extra_keys: tuple[str, ...] = ()
) -> DataFrame:
    """Monthly spend of each total unit: all of the provider's costs of the month.

    Without extra keys the per-month totals hold one row per (provider,
    month): at most the number of requested providers times the months of
    the billing range (twelve a year), whatever the number of cost lines.
    That bound is why they, and not the unit side, are broadcast; each total
    unit gets every month of its provider, which is a product by definition.
    With extra keys the sizes are left to adaptive execution.
    """
    per_month = unit_costs.groupBy("csp", *extra_keys, "month").agg(
        F.sum("cost").alias("cost")
    )
    totals = all_bu_units(units)
    side = per_month if extra_keys else F.broadcast(per_month)
    return _to_monthly(totals.crossJoin(side), "bu_id", extra_keys)


def monthly_spend_from_partials(
    unit_costs: DataFrame, hierarchy: DataFrame, units: DataFrame
) -> DataFrame:
    """Unit-level rows stacked on total rows, from sums per (csp, unit, month).

    ``unit_costs`` has ``csp, business_unit_id, month, cost`` with one row
    per key, as ``costs_by_unit_month`` or a streaming aggregation keeps it.
    """
    unit = unit_monthly_spend(unit_costs, hierarchy, units)
    total = total_monthly_spend(unit_costs, units)
    return unit.unionByName(total).select(*MONTHLY_COLUMNS)


def monthly_spend_from_lines(
    lines: DataFrame, hierarchy: DataFrame, units: DataFrame
) -> DataFrame:
    """Unit-level rows stacked on total rows, from provider lines already selected."""
    return monthly_spend_from_partials(costs_by_unit_month(lines), hierarchy, units)


def monthly_spend_by_service(
    chargeback: DataFrame,
    hierarchy: DataFrame,
    units: DataFrame,
    providers: Iterable[str],
    as_of_month: int,
) -> DataFrame:
    """The roll-up split by service family: one row per (csp, bu_id, service, month).

    The same attribution as ``monthly_spend``; summed over services it gives
    the monthly spend of each unit, so owners can see which service moved.
    """
    lines = provider_lines(
        chargeback.select("csp", "business_unit_id", "month", "cost", "service"),
        providers,
        as_of_month,
    )
    partial = costs_by_unit_month(lines, ("service",))
    unit = unit_monthly_spend(partial, hierarchy, units, ("service",))
    total = total_monthly_spend(partial, units, ("service",))
    return unit.unionByName(total).select(
        "csp", "bu_id", "business_unit_name", "service", "month", "monthly_spent"
    )


def monthly_spend(
    chargeback: DataFrame,
    hierarchy: DataFrame,
    units: DataFrame,
    providers: Iterable[str],
    as_of_month: int,
) -> DataFrame:
    """The complete roll-up of the given providers, one row per (csp, bu_id, month)."""
    lines = provider_lines(
        chargeback.select("csp", "business_unit_id", "month", "cost"), providers, as_of_month
    )
    return monthly_spend_from_lines(lines, hierarchy, units)
