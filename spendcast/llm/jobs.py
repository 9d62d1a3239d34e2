"""Ready-made corpus jobs: each takes the session and the folder of the corpus tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from spendcast.llm import (
    decontamination, merkle, mixing, packing, quality, secret_scan, sharding, simhash, topk, toxicity, vector_clusters, warc,
)
from spendcast.llm.storage import shared_folder, table
from spendcast.llm.training import held_out

#: Scores from which a document counts as good, and as toxic.
GOOD, TOXIC = 0.3, 0.5
#: Words in a shingle of a fingerprint, and bits in which near duplicates may differ.
SHINGLE_WORDS, SIMHASH_BITS = 3, 2


def _scored(documents: DataFrame, score: Column, least: float) -> DataFrame:
    scores = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= least).cast("int"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, learned from the labelled ones that aren't held out."""
    documents = table(spark, folder, "documents")
    model = quality.fit_quality(documents, table(spark, folder, "labels"))
    return _scored(documents, quality.quality_score(model, F.col("text")), GOOD)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones that aren't held out."""
    documents = table(spark, folder, "documents")
    network = toxicity.fit_toxicity(documents, table(spark, folder, "labels"))
    return _scored(documents, toxicity.toxicity_score(network, F.col("text")), TOXIC)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document repeats, if any."""
    return decontamination.find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates that it belongs to."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), SHINGLE_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in every document.

    A document stands for a repository, its source for an owner.
    """
    documents = table(spark, folder, "documents")
    return secret_scan.summarise(*secret_scan.find_secrets(documents, repository=F.col("doc_id"), owner=F.col("source")))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences, with a checksum of its token ids."""
    return pieces_with_checksum(packing.pack_documents(table(spark, folder, "documents"))).drop("token_ids")


def pieces_with_checksum(pieces: DataFrame) -> DataFrame:
    """The pieces with a checksum of their ids after the first three columns."""
    first = ["doc_id", "start", "length"]
    return pieces.select(*first, F.crc32("token_ids").alias("ids_crc32"), *(c for c in pieces.columns if c not in first))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, of eight shards with nearly equal bytes."""
    sharded = sharding.shard_documents(table(spark, folder, "documents"), shards=8)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new folder beside the session's checkpoints, and read every record back through the index."""
    pages = table(spark, folder, "pages")
    archive = warc.write_archive(pages, f"{shared_folder(spark)}/archive-{uuid.uuid4().hex}")
    return warc.read_captures(archive, pages).drop("payload")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten embeddings with the highest inner product for every hundredth one."""
    vectors = table(spark, folder, "embeddings").select("vec_id", topk.scaled(F.col("embedding")).alias("vector"))
    return topk.top_products(vectors, F.col("vec_id") % 100 == 0, 10)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's hash, its proof up to the root of all, and whether it still leads there.

    To show that a change is found, one document in seven is checked with one more in ``n_chars``.
    """
    documents = table(spark, folder, "documents")
    leaf = lambda size: merkle.record_hash([F.col("doc_id"), F.col("source"), F.col("lang"), size, F.col("text")])
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    original = leaf(F.col("n_chars"))
    row = F.struct("doc_id", original.alias("leaf"), F.when(altered, leaf(F.col("n_chars") + 1)).otherwise(original).alias("checked"))
    rows = documents.select(F.col("lang").alias("part"), F.col("doc_id").alias("key"), row.alias("row"))
    proved = merkle.manifest(rows.withColumn("digest", F.col("row.leaf")))
    return proved.select(
        "row.doc_id", "row.leaf", "subroot", "root", F.sha2(merkle.proof(F.col("steps")), 256).alias("proof_sha256"),
        merkle.folded(F.col("row.checked"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix in which sources weigh 1, 2, 3 in turn and none comes more than three times."""
    return mixing.mix_sources(table(spark, folder, "documents"), weights=(1, 2, 3), most_copies=3).drop("copies")


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The 64-dimensional embeddings in 16 clusters after three rounds."""
    vectors = table(spark, folder, "embeddings").select("vec_id", topk.scaled(F.col("embedding"), 64).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    found = vector_clusters.cluster_vectors(vectors, dimensions=64, clusters=16, rounds=3, first=drawn)
    return found.withColumn("centroid_sha256", F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)).drop("centroid")
