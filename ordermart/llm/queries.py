"""Ready-to-run jobs: each applies one operator to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm import decontamination, fingerprints, licences, lines, mixing, near_duplicates, passages, sharding, simhash
from ordermart.llm import tokenizers, toxicity
from ordermart.session import run_folder
from ordermart.sources.tables import read_parquet_table


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are."""
    return fingerprints.edited_fingerprints(read_parquet_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    docs = read_parquet_table(spark, folder, "documents")
    return mixing.schedule(docs).groupBy("doc_id").agg(
        F.first("size").alias("size"),
        F.first("source_size").alias("source_size"),
        F.first("target").alias("target"),
        F.sum("n_words").alias("taken"),
        F.min("slot").alias("first_slot"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 16 shards whose document counts are at most one apart."""
    docs = read_parquet_table(spark, folder, "documents")
    return sharding.balanced_shards(docs, 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its line count, how many repeated lines it lost, and a digest of what is left."""
    docs = read_parquet_table(spark, folder, "documents")
    return lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its word count, how many words of repeated passages it lost, and a digest of the rest."""
    docs = read_parquet_table(spark, folder, "documents")
    return passages.drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the place and similarity of the best match."""
    return decontamination.leaks(*(read_parquet_table(spark, folder, t) for t in ("documents", "benchmark")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two thirds of the ids."""
    docs, labels = (read_parquet_table(spark, folder, t) for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, labels.filter(~held_out))
    return (
        docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model).alias("score"))
        .withColumn("predicted", (F.col("score") >= toxicity.TOXIC).cast("int"))
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, at three-word shingles and a similarity of 0.85."""
    return near_duplicates.near_duplicates(read_parquet_table(spark, folder, "documents"), shingle=3, percent=85)


def licence_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are a known licence text, and lines that are a known licence notice."""
    return licences.find_licences(read_parquet_table(spark, folder, "documents"), licences.known_licences(spark))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of those that near ones connect."""
    found = simhash.simhash_groups(read_parquet_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens line up in every document, and how usual its links are in the corpus."""
    aligned = tokenizers.aligned_tokens(read_parquet_table(spark, folder, "documents"))
    path = f"{run_folder(spark, 'token_alignment')}/aligned"
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned.withColumn("groups_sha256", digest).drop("groups").write.parquet(path)
    stored = spark.read.parquet(path)
    return stored.select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256").join(
        tokenizers.link_counts(stored), "doc_id").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
