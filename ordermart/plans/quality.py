"""Data-quality checks over the warehouse and the raw extracts.

Checks report problems and never repair them: repeated keys, orphaned rows,
missing values and negative revenue are listed or counted, and the data stays
as it was.  Orphans are found with anti joins, which keep each unmatched row
exactly once however many dimension rows share a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.cleaning import (
    is_bad_amount,
    is_bad_count,
    is_bad_timestamp,
    is_blank,
    is_present,
    parse_amount,
    trimmed,
    with_parsed_timestamps,
)
from ordermart.operators.dimensions import PRODUCT_COUNTS, PRODUCT_MEASURES
from ordermart.schemas import ORDER_TIMESTAMP_COLUMNS


def preview(df: DataFrame, n: int = 100, order_by=None) -> DataFrame:
    """The first ``n`` rows for a visual check, in ``order_by`` order when given.

    Ordered previews plan as a per-partition top-n and one small merge.
    """
    if order_by:
        cols = [order_by] if isinstance(order_by, str) else list(order_by)
        return df.orderBy(*cols).limit(n)
    return df.limit(n)


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def reconcile_counts(raw_orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Raw order rows beside fact rows, to show the fact kept the order grain."""
    return row_count(raw_orders, "raw_orders_count").select(
        "raw_orders_count", row_count(fact).scalar().alias("fact_orders_count")
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values found on more than one row, with their ``row_count``."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def null_profile(df: DataFrame, cols: dict[str, str], total_name: str = "total_rows") -> DataFrame:
    """Row total and, per output name, the count of NULLs in its column, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias(total_name),
        *[F.count_if(F.col(c).isNull()).alias(name) for name, c in cols.items()],
    )


def product_null_profile(products: DataFrame) -> DataFrame:
    """Products and the missing category and size values left after cleaning."""
    return null_profile(
        products,
        {
            "null_category": "product_category_name",
            "null_weight": "product_weight_g",
            "null_length": "product_length_cm",
            "null_height": "product_height_cm",
            "null_width": "product_width_cm",
        },
        "total_products",
    )


def date_coverage(dates: DataFrame) -> DataFrame:
    return dates.agg(F.min("date_key").alias("first_date"), F.max("date_key").alias("last_date"))


def negative_revenue_orders(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("total_revenue") < 0)


def missing_order_dates(fact: DataFrame) -> DataFrame:
    return fact.agg(F.count_if(F.col("order_date").isNull()).alias("missing_order_dates"))


def _count_unmatched(df: DataFrame, key: str, known: DataFrame, name: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no value of ``known``'s ``key``, NULL included.

    The rows are counted per key before the anti join, so only one row per
    distinct key crosses the shuffle and a key shared by a large share of the
    rows costs no more than any other.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    unmatched = per_key.join(known.select(key), key, "left_anti")
    return unmatched.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias(name))


def missing_customer_joins(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows whose customer id has no row in the customer dimension."""
    return _count_unmatched(fact, "customer_id", customers, "missing_customer_joins")


def missing_date_joins(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows whose purchase date has no calendar row, NULL dates included."""
    return _count_unmatched(
        fact, "order_date", dates.select(F.col("date_key").alias("order_date")), "missing_date_joins"
    )


#: How a malformed value is told in each raw column that the warehouse types.
TYPED_COLUMNS = {
    "raw_orders": dict.fromkeys(ORDER_TIMESTAMP_COLUMNS, is_bad_timestamp),
    "raw_order_items": dict.fromkeys(("price", "freight_value"), is_bad_amount),
    "raw_products": dict.fromkeys(PRODUCT_COUNTS, is_bad_count) | dict.fromkeys(PRODUCT_MEASURES, is_bad_amount),
}


def quality_report(fact: DataFrame, customers: DataFrame, dates: DataFrame) -> DataFrame:
    """The five warehouse checks as ``(check, violations)`` rows, zeros included.

    One aggregate per order id answers the fact's own three checks; only the two
    orphan checks need a pass of their own, and those read a single column.
    """
    per_order = fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("total_revenue") < 0).alias("negative"),
        F.count_if(F.col("order_date").isNull()).alias("undated"),
    )
    own = per_order.agg(
        F.count_if((F.col("rows") > 1) & F.col("order_id").isNotNull()).alias("duplicate_order_ids"),
        F.coalesce(F.sum("negative"), F.lit(0)).cast("bigint").alias("negative_revenue"),
        F.coalesce(F.sum("undated"), F.lit(0)).cast("bigint").alias("missing_order_dates"),
    )
    parts = [own, missing_customer_joins(fact, customers), missing_date_joins(fact, dates)]
    return reduce(DataFrame.unionByName, [
        part.select(F.stack(F.lit(len(part.columns)), *[x for c in part.columns for x in (F.lit(c), F.col(c))])
                    .alias("check", "violations"))
        for part in parts
    ])


def malformed_values(raw: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, malformed_values) for every raw column that the warehouse types.

    A value is malformed if it is present but does not parse.  Each table is read
    once.
    """
    parts = []
    for table, columns in TYPED_COLUMNS.items():
        counts = raw[table].agg(*[F.count_if(is_bad(c)).alias(c) for c, is_bad in columns.items()])
        pairs = [x for c in columns for x in (F.lit(c), F.col(c))]
        parts.append(counts.select(F.lit(table).alias("table_name"), F.stack(F.lit(len(columns)), *pairs).alias(
            "column_name", "malformed_values")))
    return reduce(DataFrame.unionByName, parts)


def raw_blank_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Blank ('' or spaces only) and NULL counts per text column of each raw table.

    Each table is profiled in a single aggregate pass and the wide row is turned
    into one row per column with ``stack``, so the work grows with the rows, not
    with rows times columns.
    """
    parts = []
    for name, df in tables.items():
        text_cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        if not text_cols:
            continue
        aggs = [F.count(F.lit(1)).alias("_total")]
        for i, c in enumerate(text_cols):
            aggs.append(F.count_if(is_blank(c)).alias(f"_b{i}"))
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        wide = df.agg(*aggs)
        stack_args = ", ".join(f"'{c}', _b{i}, _n{i}" for i, c in enumerate(text_cols))
        parts.append(
            wide.selectExpr(
                f"'{name}' AS table_name",
                "_total AS total_rows",
                f"stack({len(text_cols)}, {stack_args}) AS (column_name, blank_values, null_values)",
            ).select("table_name", "column_name", "total_rows", "blank_values", "null_values")
        )
    return reduce(DataFrame.unionByName, parts)


def bad_timestamp_rows(raw_orders: DataFrame, cols=ORDER_TIMESTAMP_COLUMNS) -> DataFrame:
    """Present order timestamps that do not parse, one row per row and column.

    Each text is split once (``with_parsed_timestamps``); the raw text rides
    along so the quarantine row can show it exactly as stored.
    """
    cols = list(cols)
    parsed = with_parsed_timestamps(
        raw_orders,
        cols,
        keep=[trimmed("order_id").alias("order_id"), *[F.col(c).alias(f"_raw_{c}") for c in cols]],
    )
    entries = F.array(*[
        F.when(
            is_present(f"_raw_{c}") & F.col(c).isNull(),
            F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("raw_value")),
        )
        for c in cols
    ])
    return parsed.select(
        "order_id", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e")
    ).select("order_id", "e.column_name", "e.raw_value")


def bad_amount_rows(raw_items: DataFrame, cols=("price", "freight_value")) -> DataFrame:
    """Present prices and freights that are not valid amounts, one row per row and column."""
    entries = F.array(*[
        F.when(is_bad_amount(c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
        for c in cols
    ])
    return (
        raw_items.select(
            trimmed("order_id").alias("order_id"),
            trimmed("order_item_id").alias("order_item_id"),
            F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"),
        )
        .select("order_id", "order_item_id", "e.column_name", "e.raw_value")
    )


def unknown_product_items(raw_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Items whose trimmed product id matches no trimmed product id."""
    known = raw_products.select(trimmed("product_id").alias("product_id"))
    items = raw_items.select(
        trimmed("order_id").alias("order_id"),
        trimmed("order_item_id").alias("order_item_id"),
        trimmed("product_id").alias("product_id"),
    )
    return items.join(known, "product_id", "left_anti").select("order_id", "order_item_id", "product_id")


def items_without_orders(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Items whose trimmed order id matches no trimmed order id, with their parsed price."""
    known = raw_orders.select(trimmed("order_id").alias("order_id"))
    items = raw_items.select(
        trimmed("order_id").alias("order_id"),
        trimmed("order_item_id").alias("order_item_id"),
        trimmed("product_id").alias("product_id"),
        parse_amount("price").alias("price"),
    )
    return items.join(known, "order_id", "left_anti")
