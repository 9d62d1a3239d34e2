"""Budget alerts: tell a unit's owner once when a month's spend passes its published forecast.

Each micro-batch brings the lines that arrived since the last one. Their amounts are rolled up
per unit, month and time of arrival, and running sums find the first time at which a month is
above its forecast. The stream keeps one row per unit and month with a forecast: the spend so
far, and the alert once there is one. So its progress grows with units and months, not with lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.config import DEFAULT_PROVIDERS
from spendcast.functions.dates import parse_yyyymm, to_yyyymm_string
from spendcast.operators.filters import provider_key
from spendcast.operators.rollup import total_monthly_spend, unit_monthly_spend
from spendcast.sources.tables import SpendTables
from spendcast.streaming.jobs import _trigger, read_cost_stream

KEYS = ["csp", "bu_id", "month"]
#: A month's spend before its ``latest`` arrival, what arrived then, and its alert.
WATCHED = (
    "csp string, bu_id bigint, month date, before decimal(38,2), latest timestamp, at_latest decimal(38,2), "
    "budget double, alerted_at timestamp, spent double, batch_id bigint"
)


def monthly_budgets(forecast: DataFrame, providers: Iterable[str]) -> DataFrame:
    """The published forecast of each unit and future month: the largest, if it is stored more than once."""
    wanted = sorted({p.upper() for p in providers})
    rows = forecast.where(F.col("forecast_flag") & F.col("spend").isNotNull() & provider_key().isin(wanted))
    return rows.groupBy(
        provider_key().alias("csp"), F.col("fo_business_unit_id").alias("bu_id"), parse_yyyymm("year_month", "year_month").alias("month")
    ).agg(F.max("spend").alias("budget"))


def arrived_spend(lines: DataFrame, tables: SpendTables, budgets: DataFrame) -> DataFrame:
    """What each time of arrival added to the months that have a budget: ``csp, bu_id, month, loaded_at, amount``."""
    months = budgets.select("csp", to_yyyymm_string("month").cast("int").alias("month")).distinct()
    costs = (
        lines.withColumn("csp", provider_key()).join(months, ["csp", "month"], "left_semi")
        .groupBy("csp", "business_unit_id", "month", "loaded_at").agg(F.sum("cost").alias("cost"))
    )
    at = ("loaded_at",)
    rolled = unit_monthly_spend(costs, tables.bu_hierarchy, tables.business_units, at).unionByName(
        total_monthly_spend(costs, tables.business_units, at)
    )
    amount = F.coalesce(F.col("monthly_spent"), F.lit(0)).cast("decimal(28,2)")
    return rolled.join(budgets.select(*KEYS), KEYS, "left_semi").select(*KEYS, "loaded_at", amount.alias("amount"))


def watch(known: DataFrame, arrived: DataFrame, budgets: DataFrame) -> DataFrame:
    """``known`` brought up to date with what ``arrived``; both count together at the latest known time.

    An alert is final once something arrived after it; until then, more lines of the very
    same time may still belong to it. Amounts that come out of order count from the latest
    known time on. Running sums are taken by the hour and then over the hours, so the total
    of a provider, which every line reaches, isn't summed in one task.
    """
    seen = known.select(*KEYS, F.col("latest").alias("loaded_at"), F.col("at_latest").alias("amount"))
    new = arrived.join(known.select(*KEYS, "latest"), KEYS, "left").select(
        *KEYS, F.greatest("loaded_at", "latest").alias("loaded_at"), "amount"
    )
    times = (
        new.unionByName(seen).groupBy(*KEYS, "loaded_at").agg(F.sum("amount").cast("decimal(38,2)").alias("amount"))
        .withColumn("hour", F.date_trunc("hour", "loaded_at"))
    )
    within = times.withColumn("so_far", F.sum("amount").over(Window.partitionBy(*KEYS, "hour").orderBy("loaded_at")))
    final = F.when(F.col("alerted_at") < F.col("latest"), F.struct(F.col("alerted_at").alias("loaded_at"), "spent"))
    earlier = Window.partitionBy(*KEYS).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("decimal(38,2)")
    hours = (
        within.groupBy(*KEYS, "hour").agg(
            F.sum("amount").alias("added"), F.max("so_far").alias("peak"),
            F.max(F.struct("loaded_at", "amount")).alias("last"),
        )
        .join(budgets, KEYS).join(known.select(*KEYS, "before", final.alias("final")), KEYS, "left")
        .withColumn("start", F.coalesce("before", zero) + F.coalesce(F.sum("added").over(earlier), zero))
    )
    above = lambda spent: spent.cast("double") > F.col("budget")
    months = hours.groupBy(*KEYS, "budget").agg(
        F.max(F.struct("hour", (F.col("start") + F.col("added") - F.col("last.amount")).alias("before"), "last")).alias("end"),
        F.min(F.when(above(F.col("start") + F.col("peak")), F.struct("hour", "start"))).alias("passed"),
        F.max("final").alias("final"),
    )
    spent = F.col("passed.start") + F.col("so_far")
    alerts = (
        months.where("passed is not null and final is null").select(*KEYS, "budget", "passed", F.col("passed.hour").alias("hour"))
        .join(within, [*KEYS, "hour"]).where(above(spent))
        .groupBy(*KEYS).agg(F.min(F.struct("loaded_at", spent.cast("double").alias("spent"))).alias("found"))
    )
    alert = F.coalesce("final", "found")
    return months.join(alerts, KEYS, "left").select(
        *KEYS, F.col("end.before").cast("decimal(38,2)").alias("before"), F.col("end.last.loaded_at").alias("latest"),
        F.col("end.last.amount").alias("at_latest"), "budget", alert["loaded_at"].alias("alerted_at"), alert["spent"].alias("spent"),
    )


def budget_alert_stream(
    spark: SparkSession,
    source_dir: str,
    tables: SpendTables,
    checkpoint_dir: str,
    providers: Iterable[str] = DEFAULT_PROVIDERS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the alerts current while cost lines arrive, in the order of ``loaded_at``, in ``source_dir``.

    The open month counts like any other, and later credits don't take an alert back.
    ``tables`` supplies the published forecast, the units and the hierarchy.

    The watched months are part of the stream's progress, in the ``watched`` folder of
    ``checkpoint_dir``; ``read_budget_alerts`` reads the alerts from there. Batches write
    two folders in turn, each from what the batch before left in the other, so a batch
    that stops and runs again neither loses nor repeats anything.
    """
    watched = f"{checkpoint_dir.rstrip('/')}/watched"
    budgets = monthly_budgets(tables.published_forecast, providers)

    def update(lines: DataFrame, batch_id: int) -> None:
        session = lines.sparkSession
        before = session.read.schema(WATCHED).parquet(f"{watched}/{(batch_id - 1) % 2}") if batch_id else session.createDataFrame([], WATCHED)
        now = watch(before, arrived_spend(lines, tables, budgets), budgets)
        now.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(f"{watched}/{batch_id % 2}")

    lines = read_cost_stream(spark, source_dir, max_files_per_trigger)
    return (
        lines.select("csp", "business_unit_id", "month", "cost", "loaded_at")
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**_trigger(trigger))
        .start()
    )


def read_budget_alerts(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """The alerts after the last finished batch: one row per provider, unit and month that passed its forecast."""
    rows = spark.read.schema(WATCHED).parquet(f"{checkpoint_dir.rstrip('/')}/watched/*")
    newest = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(F.broadcast(newest), "batch_id", "left_semi").where("alerted_at is not null").select(
        *KEYS, "budget", "alerted_at", "spent"
    )
