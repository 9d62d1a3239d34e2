"""Small monthly summaries of line costs that answer for any longer period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Size of a quantile sketch. Its rank error stays below 0.5 %, also after merging, and a sketch
#: holds a few thousand numbers at most, however many lines it saw.
SKETCH_SIZE = 800
#: The reported quantiles.
RANKS = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

KEYS = ("csp", "service")


def write_summaries(lines: DataFrame, folder: str) -> None:
    """Store one row per provider, service and month of the given clean cost lines: their number, extremes and a sketch."""
    cost = F.col("cost").cast("double")
    lines.groupBy(*KEYS, "month").agg(
        F.count(F.lit(1)).alias("lines"), F.min(cost).alias("least"), F.max(cost).alias("most"),
        F.kll_sketch_agg_double(cost, F.lit(SKETCH_SIZE)).alias("sketch"),
    ).write.mode("errorifexists").parquet(folder)


def cost_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and extreme line costs per provider, service and ``period``, a month or a year, from stored summaries alone."""
    stored = spark.read.parquet(folder)
    periods = F.array(F.col("month").cast("string"), F.floor(F.col("month") / 100).cast("string"))
    merged = stored.withColumn("period", F.explode(periods)).groupBy(*KEYS, "period").agg(
        F.sum("lines").alias("lines"), F.min("least").alias("least"), F.max("most").alias("most"),
        F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"),
    )
    quantiles = (F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in RANKS.items())
    return merged.select(*KEYS, "period", "lines", "least", *quantiles, "most")
