"""From raw documents to training sequences, in five stages.

Each stage takes the session, the documents that the stage before it left, and the
folder of the corpus tables, and returns the documents for the next one; the last
returns the packed pieces. ``run`` writes every stage's result to the session's shared
folder and goes on from there, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spendcast.llm import decontamination, packing, quality, secret_scan, simhash
from spendcast.llm.jobs import GOOD, SHINGLE_WORDS, SIMHASH_BITS, pieces_with_checksum
from spendcast.llm.storage import measured, parted, shared_folder, table


def row_hash() -> Column:
    """Tells rows apart by id and text, as ids may be null or come twice."""
    return F.xxhash64("doc_id", "text")


def keyed(documents: DataFrame) -> DataFrame:
    """Each document as a whole, beside its hash."""
    return documents.select(row_hash().alias("row"), F.struct(*documents.columns).alias("document"))


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    model = quality.fit_quality(documents, table(spark, folder, "labels"))
    return documents.where(quality.quality_score(model, F.col("text")) >= GOOD)


def keep_first_copies(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: that with the smallest id, or any if none has an id."""
    key = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", row_hash().alias("row"))
    found = simhash.near_duplicates(documents, SHINGLE_WORDS, SIMHASH_BITS, key)
    rows = found.groupBy(F.col("doc_id.row").alias("row"), (F.col("doc_id") == F.col("component_id")).alias("first")).count()
    listed = measured(rows.where("not first or count > 1").select("row", "first"))
    # Only rows that may be listed are shuffled with their texts.
    single, others = parted(keyed(documents), "row", listed)
    firsts = others.join(listed.where("not first"), "row", "left_anti").dropDuplicates(["row"])
    return single.union(firsts).select("document.*")


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that repeat a benchmark question."""
    found = decontamination.find_contamination(documents.select(row_hash().alias("doc_id"), "text"), table(spark, folder, "benchmark"))
    leaks = measured(found.select(F.col("doc_id").alias("row")).distinct())
    clean, others = parted(keyed(documents), "row", leaks)
    return clean.union(others.join(leaks, "row", "left_anti")).select("document.*")


def mask_secrets(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    masked = secret_scan.redact(documents, repository=F.col("doc_id"), owner=F.col("source"))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences, token ids included."""
    return pieces_with_checksum(packing.pack_documents(documents))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_first_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of ``documents`` after all stages."""
    folder = f"{shared_folder(spark)}/pipeline-{uuid.uuid4().hex}"
    documents = table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, documents, sf_dir).write.parquet(f"{folder}/{k}")
        documents = spark.read.parquet(f"{folder}/{k}")
    return documents
