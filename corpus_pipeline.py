"""Turn the raw documents into sharded training data.

The stages run in order.  Each reads what its predecessor wrote and works on all
of it: toxic documents go, one document of each near-duplicate group stays,
documents that contain a benchmark item go, sources are mixed to their target
weights, and the mix is put into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from ordermart.session import run_folder
from ordermart.sources.tables import read_parquet_table

SHARDS = 16


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects, trained on the labelled ones."""
    model = toxicity.fit(docs, read_parquet_table(spark, sf_dir, "labels"))
    return docs.filter(toxicity.toxicity(docs, model) < toxicity.TOXIC)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.without_near_duplicates(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return decontamination.without_leaks(docs, read_parquet_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources reach their target weights."""
    return mixing.mixed_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document of the mix its shard, and its slot in it, as further columns."""
    return sharding.with_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is stored and read again."""
    docs, folder = read_parquet_table(spark, sf_dir, "documents"), run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
