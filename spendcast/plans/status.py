"""A run log: one row per forecast run with its outcome, for schedulers and restarts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STATUS_LOG = StructType(
    [
        StructField("client", StringType()),
        StructField("task", StringType()),
        StructField("environment", StringType()),
        StructField("run_date", DateType()),
        StructField("status", StringType()),
        StructField("error", StringType()),
        StructField("rows", LongType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
    ]
)


def record_run(
    spark: SparkSession,
    log_path: str,
    client: str,
    task: str,
    environment: str,
    job: Callable[[], DataFrame],
    run_date: dt.date | None = None,
) -> bool:
    """Run ``job``, append its outcome to the log at ``log_path`` and return success.

    ``job`` returns the rows it published; their count is logged. A failure
    is logged with its error type and message, then swallowed so the next
    run can start; the return value tells the caller which happened.
    """
    started = dt.datetime.now(dt.timezone.utc)
    status, error, rows = "success", None, None
    try:
        rows = job().count()
    except Exception as exc:  # every failure is recorded, whatever its type
        status, error = "failure", f"{type(exc).__name__}: {exc}"
    finished = dt.datetime.now(dt.timezone.utc)
    record = (
        client,
        task,
        environment,
        run_date or started.date(),
        status,
        error,
        rows,
        started,
        finished,
    )
    spark.createDataFrame([record], STATUS_LOG).coalesce(1).write.mode("append").parquet(
        log_path
    )
    return status == "success"


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(STATUS_LOG).parquet(log_path)


def last_outcomes(log: DataFrame) -> DataFrame:
    """The latest logged outcome of each (client, task, environment, run_date)."""
    keys = ["client", "task", "environment", "run_date"]
    return log.groupBy(*keys).agg(
        F.max_by(F.struct("status", "error", "rows", "finished_at"), "started_at").alias("last")
    ).select(*keys, "last.*")
