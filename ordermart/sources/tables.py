"""Read raw extracts that were already landed as Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.schemas import RAW_TABLES


def read_parquet_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``folder/name.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, folder: str, names=RAW_TABLES) -> dict[str, DataFrame]:
    """The raw order, item, customer and product tables stored under ``folder``."""
    return {n: read_parquet_table(spark, folder, n) for n in names}
