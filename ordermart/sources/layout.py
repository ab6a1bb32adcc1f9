"""Store the order fact laid out for lookups by month, customer and order.

The fact is split into one directory per purchase year and month (undated
orders land in the NULL partition), so a filter on the purchase month reads only
that month.  Inside the split, rows are range-partitioned and sorted by
``customer_id`` then ``order_id``: each file then covers a narrow customer range
whose Parquet min/max statistics let a customer filter skip the other files and
row groups.  Parquet bloom filters on both ids let a lookup of a single order or
customer skip row groups that cannot hold it.  A large month is spread over many
range partitions instead of landing in one file.  The layout changes no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.schemas import FACT_ORDERS

LAYOUT_PARTITIONS = ["purchase_year", "purchase_month"]
BLOOM_FILTER_COLUMNS = ["order_id", "customer_id"]


def layout_options() -> dict[str, str]:
    opts = {}
    for c in BLOOM_FILTER_COLUMNS:
        opts[f"parquet.bloom.filter.enabled#{c}"] = "true"
    return opts


def arrange_fact(fact: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Add the month split columns and range-partition by month, customer and order."""
    keyed = fact.withColumns({
        "purchase_year": F.year("order_date"),
        "purchase_month": F.month("order_date"),
    })
    keys = ["purchase_year", "purchase_month", "customer_id", "order_id"]
    ranged = (
        keyed.repartitionByRange(num_partitions, *keys)
        if num_partitions
        else keyed.repartitionByRange(*keys)
    )
    return ranged.sortWithinPartitions(*keys)


def write_fact_with_layout(fact: DataFrame, path: str, num_partitions: int | None = None) -> None:
    """Write the fact under ``path`` split by purchase month and sorted for lookups."""
    writer = arrange_fact(fact, num_partitions).write.mode("overwrite").partitionBy(*LAYOUT_PARTITIONS)
    for k, v in layout_options().items():
        writer = writer.option(k, v)
    writer.parquet(path)


def read_fact_with_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read the laid-out fact back with exactly the fact's columns and types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FACT_ORDERS.fields])
