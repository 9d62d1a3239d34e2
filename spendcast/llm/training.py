"""Labelled samples that the classifiers learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

#: One in so many documents is never learned from.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring the accuracy."""
    return F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % FOLDS == 0


def picked(labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id`` and ``label`` (0 or 1) of at most ``rows`` documents, picked by a hash of
    their id; rows that are held out or have a null id or label aren't taken."""
    return (
        labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isNotNull() & ~held_out(F.col("doc_id")))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )


def with_texts(sample: DataFrame, documents: DataFrame, longest: int | None = None) -> DataFrame:
    """The picked documents with their texts, without null texts and those of more than ``longest`` bytes."""
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("text is not null")
    if longest is not None:
        texts = texts.where(F.octet_length("text") <= longest)
    return texts.join(F.broadcast(sample), "doc_id").select("doc_id", "text", "label")
