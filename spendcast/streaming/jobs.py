"""Streaming ingest, roll-up and forecast refresh.

Cost lines arrive as Parquet files in a source folder. Each job reads them
with the declared schema and keeps its progress in a checkpoint folder, so
it can be stopped and restarted any number of times without losing or
repeating a line.

The roll-up and the refresh keep one sum per (provider, unit, month), with no
watermark: a line updates its month however late it arrives. The sums are bounded by
providers x units x months rather than by the number of lines.

Each micro-batch adds its lines to the sums that the batch before left and writes the
result beside them, in few files whatever the number of months. The two folders are
written in turn, so a stop at any point loses no sum, and a batch that runs again
begins from the same sums and counts no line twice. The roll-up stream then rewrites
the months that the batch touched, and the forecast refresh republishes the providers
that it touched, both from the stored sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendcast.config import DEFAULT_PROVIDERS, ForecastConfig
from spendcast.operators.filters import provider_lines
from spendcast.operators.rollup import (
    MONTHLY_COLUMNS,
    costs_by_unit_month,
    monthly_spend_from_partials,
)
from spendcast.plans.forecast import SpendForecast, guarded_output
from spendcast.sources import forecast_table, schemas
from spendcast.sources.tables import SpendTables


def _trigger(trigger: dict | None) -> dict:
    """Keyword arguments of ``DataStreamWriter.trigger``.

    The default processes the files present at start and stops, which suits
    scheduled catch-up runs; pass ``{"processingTime": "10 minutes"}`` to
    keep the query running.
    """
    return trigger or {"availableNow": True}


def read_cost_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Cost lines of ``source_dir`` as a stream, under the declared schema."""
    reader = spark.readStream.schema(schemas.CHARGEBACK)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def ingest(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append every arriving line to the Parquet table at ``target_dir``.

    The file sink commits each batch in its log, so readers of the table
    see whole batches only, and a restart resumes after the last one.
    """
    return (
        read_cost_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**_trigger(trigger))
        .start(target_dir)
    )


#: The cost so far of each key, and the last batch that had lines of it.
SUMS = "csp string, business_unit_id bigint, month int, cost decimal(38,2), batch_id bigint"


def _add_to_sums(spark: SparkSession, lines: DataFrame, checkpoint_dir: str, batch_id: int) -> DataFrame:
    """The sums of all lines up to this batch, as stored for the next one."""
    sums = f"{checkpoint_dir.rstrip('/')}/sums"
    added = costs_by_unit_month(lines).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if batch_id:
        added = added.unionByName(spark.read.schema(SUMS).parquet(f"{sums}/{(batch_id - 1) % 2}"))
    now = added.groupBy("csp", "business_unit_id", "month").agg(
        F.sum("cost").cast("decimal(38,2)").alias("cost"), F.max("batch_id").alias("batch_id")
    )
    now.write.mode("overwrite").parquet(f"{sums}/{batch_id % 2}")
    return spark.read.schema(SUMS).parquet(f"{sums}/{batch_id % 2}")


def _by_month(df: DataFrame, path: str, mode: str) -> None:
    """Write ``df`` to ``path``, a folder for each month.

    Rows of a month are gathered into few files; adaptive execution splits a
    month that is too large for one task.
    """
    (
        df.hint("rebalance", F.col("month"))
        .write.option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .mode(mode)
        .parquet(path)
    )


def _start(
    spark: SparkSession,
    source_dir: str,
    providers: Iterable[str],
    as_of_month: int,
    publish: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    max_files_per_trigger: int | None,
    trigger: dict | None,
) -> StreamingQuery:
    """Run ``publish`` for the sums after each micro-batch."""
    lines = read_cost_stream(spark, source_dir, max_files_per_trigger).select(
        "csp", "business_unit_id", "month", "cost"
    )
    return (
        provider_lines(lines, providers, as_of_month)
        .writeStream.foreachBatch(
            lambda batch, batch_id: publish(_add_to_sums(spark, batch, checkpoint_dir, batch_id), batch_id)
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**_trigger(trigger))
        .start()
    )


def monthly_spend_stream(
    spark: SparkSession,
    source_dir: str,
    tables: SpendTables,
    result_dir: str,
    checkpoint_dir: str,
    as_of_month: int,
    providers: Iterable[str] = DEFAULT_PROVIDERS,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the roll-up of every provider current at ``result_dir``.

    ``tables`` supplies the static unit dimension and hierarchy. The result
    is partitioned by month; a micro-batch rewrites only the
    months its lines touched, late months included. The job keeps its sums
    per (provider, unit, month) in the ``sums`` folder of
    ``checkpoint_dir``, as they are part of its progress.
    """

    def publish(sums: DataFrame, batch_id: int) -> None:
        # At most one row per calendar month.
        touched = sums.where(F.col("batch_id") == batch_id).select("month").distinct().collect()
        if touched:
            monthly = monthly_spend_from_partials(
                sums.where(F.col("month").isin([r["month"] for r in touched])).drop("batch_id"),
                tables.bu_hierarchy,
                tables.business_units,
            )
            _by_month(monthly, result_dir, "overwrite")

    return _start(
        spark, source_dir, providers, as_of_month, publish, checkpoint_dir, max_files_per_trigger, trigger
    )


def read_monthly_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The roll-up kept by ``monthly_spend_stream``, in its usual column order."""
    return spark.read.parquet(result_dir).select(*MONTHLY_COLUMNS)


def forecast_refresh_stream(
    spark: SparkSession,
    source_dir: str,
    tables: SpendTables,
    table_path: str,
    checkpoint_dir: str,
    as_of_month: int,
    providers: Iterable[str] = DEFAULT_PROVIDERS,
    config: ForecastConfig | None = None,
    max_files_per_trigger: int | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Republish the forecasts of the providers a micro-batch touched.

    The job keeps its sums in the ``sums`` folder of ``checkpoint_dir``; each touched
    provider is forecast from all of them and its rows in
    the table at ``table_path`` are replaced. Rows of other provider values
    stay as stored.
    """

    def publish(sums: DataFrame, batch_id: int) -> None:
        # At most one row per requested provider.
        touched = [r["csp"] for r in sums.where(F.col("batch_id") == batch_id).select("csp").distinct().collect()]
        if touched:
            run = SpendForecast.from_partials(sums.drop("batch_id"), tables, as_of_month, touched, config)
            forecast_table.replace_providers(guarded_output(run), table_path)

    return _start(
        spark, source_dir, providers, as_of_month, publish, checkpoint_dir, max_files_per_trigger, trigger
    )
