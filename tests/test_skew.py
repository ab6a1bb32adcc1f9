"""Hot keys: one person, one product and one order carrying a large share of the rows.

The skewed tables are derived from the odd test tables for this test only: a
third of the customer ids are given one person id, a third of the item lines
one product id and a fifth of the order rows one order id.
"""

import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from ordermart import queries
from ordermart.job_sql import JOB_SQL
from ordermart.schemas import RAW_TABLES
from ordermart.session import checkpoint_root

JOBS = ["top_customers", "customer_rfm", "repeat_customer_rate", "segment_counts", "top_categories",
        "category_revenue_all", "fact_orders", "duplicate_order_ids", "quality_report", "revenue_by_state",
        "monthly_revenue", "business_summary", "seller_revenue"]


@pytest.fixture(scope="module")
def skewed(spark, data_dir):
    src = data_dir / "odd"
    out = f"{checkpoint_root(spark)}/tests/skewed/{uuid.uuid4().hex}"
    bucket = F.abs(F.xxhash64("customer_id")) % 3
    spark.read.parquet(f"{src}/raw_customers.parquet").withColumn(
        "customer_unique_id", F.when(bucket == 0, F.lit("hot-person")).otherwise(F.col("customer_unique_id"))
    ).write.parquet(f"{out}/raw_customers.parquet")
    line = F.abs(F.xxhash64("order_id", "order_item_id", "extracted_at")) % 3
    spark.read.parquet(f"{src}/raw_order_items.parquet").withColumn(
        "product_id", F.when(line == 0, F.lit("hot-product")).otherwise(F.col("product_id"))
    ).write.parquet(f"{out}/raw_order_items.parquet")
    row = F.abs(F.xxhash64("order_id", "extracted_at")) % 5
    spark.read.parquet(f"{src}/raw_orders.parquet").withColumn(
        "order_id", F.when(row == 0, F.lit(" hot-order ")).otherwise(F.col("order_id"))
    ).write.parquet(f"{out}/raw_orders.parquet")
    spark.read.parquet(f"{src}/raw_products.parquet").write.parquet(f"{out}/raw_products.parquet")
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{out}/{t}.parquet/*.parquet')")
    return out, con


@pytest.mark.parametrize("name", JOBS)
def test_hot_keys_give_the_same_answers(spark, skewed, name):
    folder, con = skewed
    got = sorted(repr(tuple(None if x is None else str(x) for x in r))
                 for r in getattr(queries, name)(spark, folder).collect())
    want = sorted(repr(tuple(None if x is None else str(x) for x in r))
                  for r in con.execute(JOB_SQL[name]).fetchall())
    assert got == want
