"""Warehouse jobs: land the extracts, build the star schema, refresh everything.

These are the batch entry points a data team schedules.  Each one writes whole
tables into a ``Warehouse`` namespace and reports row counts read back from
storage, so what it returns describes what was actually stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.functions.cleaning import trimmed
from ordermart.operators.customers import customer_history
from ordermart.operators.dimensions import dim_customers, dim_date, dim_products
from ordermart.operators.facts import fact_orders
from ordermart.plans import kpis, quality
from ordermart.schemas import RAW_TABLES, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from ordermart.sources.extracts import read_raw_extracts
from ordermart.sources.warehouse import Warehouse


#: Columns that joins and lookups use, by table.
INDEXED_COLUMNS = {
    "dim_customers": ["customer_id", "customer_unique_id"],
    "dim_products": ["product_id"],
    "dim_date": ["date_key"],
    "fact_orders": ["order_id", "customer_id", "order_date", "order_status"],
}
#: The fact and the customers are bucketed alike, so that their join moves no row.
BUCKETED_BY = {"dim_customers": ["customer_id"], "fact_orders": ["customer_id"]}
SORTED_BY = {
    "dim_customers": ["customer_id"], "dim_products": ["product_id"], "dim_date": ["date_key"],
    "fact_orders": ["order_date", "order_status"],
}
#: Rows that a bucket should hold at most, and rows of one customer that may be too many for a bucket.
BUCKET_ROWS = 2_000_000
HOT_ROWS = 1_000
BLOOM_FILTERS = {"dim_customers": ["customer_unique_id"], "fact_orders": ["order_id"]}


def star_schema(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four warehouse tables as lazy DataFrames over the raw tables."""
    return {
        "dim_customers": dim_customers(raw["raw_customers"]),
        "dim_products": dim_products(raw["raw_products"]),
        "dim_date": dim_date(raw["raw_orders"]),
        "fact_orders": fact_orders(raw["raw_orders"], raw["raw_order_items"]),
    }


def stored_row_counts(warehouse: Warehouse, names) -> DataFrame:
    """``(table_name, row_count)`` for each stored table, counted from its files."""
    parts = [
        table.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n, table in warehouse.tables(names).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def land_raw_tables(raw: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Store the raw tables unchanged in the namespace, replacing earlier versions."""
    for name in RAW_TABLES:
        warehouse.replace_table(raw[name], name)
    return stored_row_counts(warehouse, RAW_TABLES)


def ingest_raw_extracts(spark: SparkSession, csv_paths: dict[str, str], warehouse: Warehouse) -> DataFrame:
    """Read the four CSV extracts as text, check their columns and land them."""
    return land_raw_tables(read_raw_extracts(spark, csv_paths), warehouse)


def bucket_count(raw_orders: DataFrame) -> int | None:
    """Buckets by customer id for the orders; None if one customer would overfill its bucket.

    There are as many as the session has shuffle partitions, and more for large
    tables.  A bucket is read by one task, so where one customer id holds more rows
    than a bucket should, the tables are split into ranges instead: then several
    files share that customer, and adaptive execution splits it in joins.
    """
    conf = raw_orders.sparkSession.conf
    rows, heaviest = (
        raw_orders.groupBy(trimmed("customer_id")).agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.coalesce(F.sum("rows"), F.lit(0)), F.coalesce(F.max("rows"), F.lit(0))).first()
    )
    buckets = max(int(conf.get("spark.sql.shuffle.partitions")), -(-rows // BUCKET_ROWS))
    buckets = min(buckets, int(conf.get("spark.sql.sources.bucketing.maxBuckets")))
    return None if heaviest > HOT_ROWS and heaviest * buckets > rows else buckets


def build_warehouse(raw: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Build and store the dimensions and the fact as a full refresh.

    Each table is checked against its declared schema before it is written, and
    the builders read only the raw tables, so a rerun on the same input leaves
    identical tables.  They are laid out for ``INDEXED_COLUMNS``: the fact and the
    customers alike by customer id, in buckets or ranges (see ``bucket_count``).
    """
    tables = star_schema(raw)
    buckets = bucket_count(raw["raw_orders"])
    for name in WAREHOUSE_TABLES:
        df = tables[name]
        expected = WAREHOUSE_SCHEMAS[name]
        got = [(f.name, f.dataType) for f in df.schema.fields]
        want = [(f.name, f.dataType) for f in expected.fields]
        if got != want:
            raise TypeError(f"{name} schema {got} differs from {want}")
        keys = BUCKETED_BY.get(name, []) if buckets is None else []
        warehouse.replace_table(
            df, name, sort_by=list(dict.fromkeys(keys + SORTED_BY[name])), bloom_filter_columns=BLOOM_FILTERS.get(name),
            bucket_by=(buckets, BUCKETED_BY[name]) if buckets and name in BUCKETED_BY else None)
    return stored_row_counts(warehouse, WAREHOUSE_TABLES)


def indexed_columns(warehouse: Warehouse) -> DataFrame:
    """(table_name, column_name, row_count, distinct_values) of the stored ``INDEXED_COLUMNS``; each reads one column."""
    tables = warehouse.tables(INDEXED_COLUMNS)
    parts = [
        tables[name].groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        .agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("row_count"), F.count(column).alias("distinct_values"))
        .select(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), "row_count", "distinct_values")
        for name, columns in INDEXED_COLUMNS.items() for column in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def strict_warehouse_build(raw: dict[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Build and store the warehouse only if every typed value parses.

    Returns the malformed values per typed column and whether the tables were
    published.  If any value is malformed nothing is written, and earlier stored
    tables stay as they were.
    """
    found = [tuple(r) for r in quality.malformed_values(raw).collect()]
    clean = all(malformed == 0 for _, _, malformed in found)
    if clean:
        build_warehouse(raw, warehouse)
    return warehouse.spark.createDataFrame(
        [(*row, clean) for row in found],
        "table_name string, column_name string, malformed_values bigint, published boolean")


def stored_quality_report(warehouse: Warehouse) -> DataFrame:
    """The quality suite over the stored fact, customers and calendar."""
    return quality.quality_report(*warehouse.tables(["fact_orders", "dim_customers", "dim_date"]).values())


def full_refresh_run(spark: SparkSession, csv_paths: dict[str, str], warehouse: Warehouse) -> DataFrame:
    """Land the extracts, rebuild the warehouse from them, then check what was stored.

    Violations are reported, never repaired, and do not fail the run.
    """
    warehouse.create_namespace()
    ingest_raw_extracts(spark, csv_paths, warehouse).collect()
    build_warehouse(warehouse.tables(RAW_TABLES), warehouse).collect()
    return stored_quality_report(warehouse)


def kpi_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Every KPI report over the stored warehouse, by name."""
    fact, customers, dates, products, items = warehouse.tables(
        ["fact_orders", "dim_customers", "dim_date", "dim_products", "raw_order_items"]).values()
    return {
        "business_summary": kpis.business_summary(fact),
        "executive_summary": kpis.executive_summary(fact),
        "revenue_totals": kpis.revenue_totals(fact),
        "average_order_value": kpis.average_order_value(fact),
        "delivered_aov": kpis.delivered_aov(fact),
        "revenue_by_status": kpis.revenue_by_status(fact),
        "aov_by_status": kpis.aov_by_status(fact),
        "delivered_split": kpis.delivered_split(fact),
        "aov_precision_check": kpis.aov_precision_check(fact),
        "monthly_revenue": kpis.monthly_revenue(fact, dates),
        "daily_revenue": kpis.daily_revenue(fact),
        "revenue_by_state": kpis.revenue_by_state(fact, customers),
        "revenue_by_weekday": kpis.revenue_by_weekday(fact, dates),
        "monthly_state_revenue": kpis.monthly_state_revenue(fact, dates, customers),
        "top_categories": kpis.top_categories(items, products),
        "category_revenue_all": kpis.category_revenue_all(items, products),
        "top_customers": kpis.top_customers(fact, customers),
        "repeat_customer_rate": kpis.repeat_customer_rate(fact, customers),
        "customer_retention": kpis.customer_retention(fact, customers),
        "customer_rfm": kpis.customer_rfm(fact, customers),
        "customer_segments": kpis.customer_segments(fact, customers),
        "segment_counts": kpis.segment_counts(fact, customers),
        "customer_rfm_all": kpis.customer_rfm_all(fact, customers),
        "customer_personas": kpis.customer_personas(fact, customers),
        "persona_summary": kpis.persona_summary(fact, customers),
        "cohort_retention": kpis.cohort_retention(fact, customers),
        "delivery_performance": kpis.delivery_performance(fact, dates),
        "seller_revenue": kpis.seller_revenue(items),
        "approx_monthly_orders": kpis.approx_monthly_orders(fact, dates),
        "approx_customers_by_state": kpis.approx_customers_by_state(fact, customers),
        "quality_report": quality.quality_report(fact, customers, dates),
    }


def kpi_analysis_run(warehouse: Warehouse, report_namespace: str | None = None) -> DataFrame:
    """Run every KPI report over the stored warehouse and store each one.

    Reports are written as tables of the warehouse (or of ``report_namespace``
    under the same root) and the result lists ``(report_name, row_count)`` read
    back from storage.
    """
    target = warehouse
    if report_namespace:
        root = warehouse.path.rsplit("/", 1)[0]
        target = Warehouse(warehouse.spark, root, report_namespace)
    # Spark finds this per-person history in the plans of the customer reports and reads it from there.
    history = customer_history(*warehouse.tables(["fact_orders", "dim_customers"]).values()).persist()
    reports = kpi_reports(warehouse)
    for name, df in reports.items():
        target.replace_table(df, f"report_{name}")
    history.unpersist()
    counts = stored_row_counts(target, [f"report_{n}" for n in reports])
    return counts.select(
        F.regexp_replace("table_name", "^report_", "").alias("report_name"), "row_count"
    )
