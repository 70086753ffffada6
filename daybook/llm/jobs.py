"""The corpus jobs, one function of (spark, folder of tables) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm import (
    byte_pairs,
    centroids,
    licences,
    mixing,
    near_duplicates,
    nearest_vectors,
    quality,
    secret_scan,
    sharding,
    token_counts,
    token_files,
    toxicity,
    vocabulary,
)
from daybook.llm.storage import read_table
from daybook.session import new_area

#: Tokens that a training sequence holds.
CONTEXT = 1024
SHARDS = 16
#: The id that ends every document in token files.
END_ID = 2


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Number of shingles and near-duplicate component of every document."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document, and whether adaptive limits keep it."""
    return quality.quality_verdicts(read_table(spark, folder, "documents"))


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences that documents are or name."""
    return licences.scan_licences(read_table(spark, folder, "documents"), licences.known_digests(spark))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one training sequence."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", F.octet_length(text).cast("long").alias("n_bytes"))
    content = vocabulary.read_file(vocabulary.tokenizer_path("byte_bpe_50k.json"))
    counted = token_counts.with_token_counts(docs, content)
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT).alias("over_limit"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and place of every document; shards are near equal in bytes."""
    docs = read_table(spark, folder, "documents")
    placed = sharding.shard_documents(docs, SHARDS, new_area(spark, "shard-map"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"
    )


def source_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document when sources are interleaved to their target weights."""
    return mixing.mixed_positions(read_table(spark, folder, "documents"))


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    content = vocabulary.read_file(vocabulary.tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return byte_pairs.round_trip_digests(read_table(spark, folder, "documents"), content)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction of every document."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return nearest_vectors.nearest_vectors(read_table(spark, folder, "embeddings"), every=20)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids written to ORC files, read back as their place, number and checksum."""
    content = vocabulary.read_file(vocabulary.tokenizer_path("byte_bpe_50k.json"))
    target = new_area(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), target, content, END_ID)
    return token_files.read_token_files(spark, target, checksums=True)


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector, its distance from the centroid and how compact the clusters are."""
    return centroids.cluster_report(read_table(spark, folder, "embeddings"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials, by fixed patterns and as a trained network recognises them."""
    return secret_scan.secret_report(read_table(spark, folder, "documents"))
