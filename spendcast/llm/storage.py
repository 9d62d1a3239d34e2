"""Reading the corpus tables, and keeping results that several stages read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from spendcast.shared import kept, shared_folder

__all__ = ["kept", "measured", "parted", "shared_folder", "table"]

#: The words of 64 bits in the bitmap that parts rows have numbers of this many bits.
WORD_BITS = 20


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def measured(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared folder as Parquet and read again.

    The planner then knows its true size, and joins a short list to texts by
    broadcasting the list instead of shuffling the texts.
    """
    path = f"{shared_folder(frame.sparkSession)}/measured-{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def parted(rows: DataFrame, key: str, listed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` is surely not in ``listed``, and those whose key may be.

    Keys are 64-bit hashes in both frames; a null is in no list. A bitmap decides, which
    is broadcast and has at most 2**``WORD_BITS`` words however long the list is. So only the
    second part, with few rows beside the listed ones, need be shuffled to be joined with it.
    """
    word = F.shiftrightunsigned(key, 64 - WORD_BITS)
    bit = F.expr(f"shiftleft(1L, cast(`{key}` & 63 as int))")
    bitmap = listed.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    marked = rows.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    may = F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))
    return marked.where(~may).select(*rows.columns), marked.where(may).select(*rows.columns)
