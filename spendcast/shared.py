"""Intermediate results in a folder that the driver and all executors reach."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    A session on one machine may leave it unset and then gets a temporary
    folder; on a cluster, an unset folder is an error.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if context.master != "local" and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def kept(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared folder, so that later steps, or a retry
    after a lost executor, read it instead of computing it again."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()
