"""What each forecast run saw of the bill, from the times at which its lines arrived."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendcast.operators.filters import provider_key
from spendcast.operators.rollup import total_monthly_spend, unit_monthly_spend


def counted_runs(runs: DataFrame, providers: Iterable[str]) -> DataFrame:
    """The successful runs, numbered per provider in the order of their starts: ``csp, turn, run_id, open_month,
    started_at``, and ``since``, the start before, with ``open_before``, the month that was open then."""
    wanted = sorted({p.upper() for p in providers})
    order = Window.partitionBy("csp").orderBy("started_at", "run_id")
    kept = runs.where((F.col("status") == "success") & provider_key().isin(wanted)).withColumn("csp", provider_key())
    return kept.select(
        "csp", F.row_number().over(order).alias("turn"), "run_id", "open_month", "started_at",
        F.lag("started_at").over(order).alias("since"), F.lag("open_month").over(order).alias("open_before"),
    )


def first_seen(lines: DataFrame, runs: DataFrame) -> DataFrame:
    """``lines`` with the ``turn`` of the first run that began when they were loaded, or later; unseen lines drop out.

    An as-of join by days: each run is listed under the days since the run before it, so a
    line meets the few runs of its own day only. What was loaded before the first run counts
    to that run's day.
    """
    firsts = {r["csp"]: r["day"] for r in runs.where("turn = 1").select("csp", F.to_date("started_at").alias("day")).collect()}  # one per provider
    if not firsts:
        return lines.withColumn("turn", F.lit(0)).limit(0)
    first_day = F.create_map(*(F.lit(x) for pair in firsts.items() for x in pair))[F.col("csp")]
    days = F.sequence(F.to_date(F.coalesce("since", "started_at")), F.to_date("started_at"))
    calendar = (
        runs.select("csp", "started_at", "turn", F.explode(days).alias("day"))
        .groupBy("csp", "day").agg(F.sort_array(F.collect_list(F.struct("started_at", "turn"))).alias("starts"))
    )
    dated = lines.withColumn("day", F.greatest(F.to_date("loaded_at"), first_day))
    seen_by = F.filter("starts", lambda run: run["started_at"] >= F.col("loaded_at"))
    seen = dated.join(calendar, ["csp", "day"]).withColumn("turn", F.get(seen_by, F.lit(0))["turn"])
    return seen.where(F.col("turn").isNotNull()).drop("day", "starts")


def bill_as_of_runs(
    lines: DataFrame, hierarchy: DataFrame, units: DataFrame, runs: DataFrame, providers: Iterable[str]
) -> DataFrame:
    """Every unit month whose amount in the roll-up differs from what the provider's run before saw.

    One row per ``run_id``, ``bu_id`` and ``month``, with the amount the run saw and its
    ``change``; a provider's changes up to a run add up to its whole roll-up. Lines are summed by the run that
    first saw them, and running sums give every later one, so runs and lines are never joined as such.
    A month comes and goes as a whole when it is open for one run and not for its neighbour.
    """
    runs = counted_runs(runs, providers)
    wanted = sorted({p.upper() for p in providers})
    known = lines.select(provider_key().alias("csp"), "business_unit_id", "month", "cost", "loaded_at").where(
        F.col("csp").isin(wanted) & F.col("month").isNotNull()
    )
    sums = first_seen(known, runs).groupBy("csp", "business_unit_id", "turn", "month").agg(F.sum("cost").alias("cost"))
    keys = ["csp", "bu_id", "month"]
    arrived = unit_monthly_spend(sums, hierarchy, units, ("turn",)).unionByName(total_monthly_spend(sums, units, ("turn",)))
    arrived = arrived.select(*keys, "turn", F.coalesce(F.col("monthly_spent"), F.lit(0.0)).cast("decimal(28,2)").alias("new"))

    month_of = lambda name: F.to_date(F.col(name).cast("string"), "yyyyMM").alias("month")
    moved = runs.where(~F.col("open_month").eqNullSafe(F.col("open_before")))
    switches = moved.select("csp", month_of("open_month"), "turn", F.lit(True).alias("open")).unionByName(
        moved.where("open_before is not null").select("csp", month_of("open_before"), "turn", F.lit(False).alias("open"))
    )
    switched = arrived.select(*keys).distinct().join(switches, ["csp", "month"])
    points = arrived.unionByName(switched, allowMissingColumns=True).groupBy(*keys, "turn").agg(
        F.coalesce(F.sum("new"), F.lit(0)).cast("decimal(28,2)").alias("new"), F.max("open").alias("open")
    )
    so_far = Window.partitionBy(*keys).orderBy("turn")
    is_open = F.coalesce(F.last("open", ignorenulls=True).over(so_far), F.lit(False))
    amount = F.when(is_open, F.lit(0)).otherwise(F.sum("new").over(so_far)).cast("decimal(28,2)")
    before = F.coalesce(F.lag("amount").over(so_far), F.lit(0))
    changes = points.withColumn("amount", amount).withColumn("change", F.col("amount") - before).where("change != 0")
    return changes.join(runs.select("csp", "turn", "run_id"), ["csp", "turn"]).select(
        "run_id", *keys, F.col("amount").cast("double").alias("monthly_spent"), F.col("change").cast("double").alias("change")
    )
