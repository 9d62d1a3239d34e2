"""Spark settings suited to the forecast jobs on a large cluster.

The jobs read few, narrow columns of a wide cost table and reduce them to
one row per (provider, unit, month) before any join, so most shuffles are
small and the join sides are known only at run time. Adaptive execution
picks broadcast joins from measured sizes, coalesces small partitions and
splits skewed ones; these settings give it room to do so.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(total_cores: int) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores.

    Shuffle partitions start at three per core and adaptive execution
    coalesces them to about 128 MB each; input splits of 256 MB of Parquet
    hold far less once only the four roll-up columns are decoded.
    """
    cores = max(int(total_cores), 1)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
        "spark.sql.shuffle.partitions": str(max(3 * cores, 8)),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Clean checkpoint files once the frame kept in them is no longer referenced.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def apply_recommended(builder: SparkSession.Builder, total_cores: int) -> SparkSession.Builder:
    """``builder`` with every recommended setting."""
    for key, value in recommended_conf(total_cores).items():
        builder = builder.config(key, value)
    return builder
