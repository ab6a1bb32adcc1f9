"""Fact builders: the per-order item rollup, the order fact and the item fact.

The order fact keeps the grain of the raw order extract: one row per raw order
row, repeats included.  Items are rolled up to one row per order id *before* the
join, so an order's rows never multiply by its item count.  The rollup's output
is already hash-partitioned by order id, so the join only has to shuffle the
orders side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.cleaning import (
    parse_amount,
    trimmed,
    with_parsed_timestamps,
)
from ordermart.schemas import FACT_ORDERS, ORDER_TIMESTAMP_COLUMNS

FACT_MEASURE_TYPE = "decimal(18,2)"


def parsed_items(raw_items: DataFrame, trim_key: bool = True, extra=()) -> DataFrame:
    """Order id (trimmed unless ``trim_key`` is False) with parsed price and freight.

    Columns named in ``extra`` are carried along unchanged.
    """
    key = trimmed("order_id") if trim_key else F.col("order_id")
    return raw_items.select(
        key.alias("order_id"),
        *[F.col(c) for c in extra],
        parse_amount("price").alias("price"),
        parse_amount("freight_value").alias("freight_value"),
    )


def rollup_items(items: DataFrame, keys=("order_id",)) -> DataFrame:
    """Aggregate parsed items (order_id, price, freight_value) per order id.

    ``keys`` may add grouping columns, such as an arrival day.

    ``total_revenue`` sums ``price + freight_value``, so an item missing either
    part adds nothing to it while its other part still counts in its own sum.
    A sum over no parsed values is NULL.
    """
    return items.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_items"),
        F.sum("price").alias("product_revenue"),
        F.sum("freight_value").alias("freight_revenue"),
        F.sum(F.col("price") + F.col("freight_value")).alias("total_revenue"),
    )


def order_revenue_rollup(raw_items: DataFrame, trim_key: bool = True) -> DataFrame:
    """One row per order id of the raw items with item count and revenue sums.

    With ``trim_key=False`` the id is grouped exactly as stored, so a padded copy
    of an id forms its own row; that shows how padding would split an order.
    """
    return rollup_items(parsed_items(raw_items, trim_key))


def clean_orders(raw_orders: DataFrame, extra=()) -> DataFrame:
    """Trimmed ids and status, the five parsed timestamps and the purchase date.

    Columns named in ``extra`` are carried along unchanged, after the others.
    """
    extra = list(extra)
    parsed = with_parsed_timestamps(
        raw_orders,
        ORDER_TIMESTAMP_COLUMNS,
        keep=[
            trimmed("order_id").alias("order_id"),
            trimmed("customer_id").alias("customer_id"),
            trimmed("order_status").alias("order_status"),
            *[F.col(c) for c in extra],
        ],
    )
    return parsed.select(
        "order_id",
        "customer_id",
        F.col("order_purchase_timestamp").cast("date").alias("order_date"),
        "order_status",
        *ORDER_TIMESTAMP_COLUMNS,
        *extra,
    )


def attach_rollup(orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """Left-join cleaned orders to an item rollup and zero-fill the four measures."""
    joined = orders.join(rollup, "order_id", "left")
    measures = ["product_revenue", "freight_revenue", "total_revenue"]
    return joined.select(
        *[F.col(c) for c in FACT_ORDERS.fieldNames() if c not in ("total_items", *measures)],
        F.coalesce(F.col("total_items"), F.lit(0)).cast("bigint").alias("total_items"),
        *[
            F.coalesce(F.col(c), F.lit(0)).cast(FACT_MEASURE_TYPE).alias(c)
            for c in measures
        ],
    )


def fact_orders(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """The order fact: every raw order row with its cleaned attributes and item revenue."""
    return attach_rollup(clean_orders(raw_orders), order_revenue_rollup(raw_items))


def first_purchase_dates(raw_orders: DataFrame) -> DataFrame:
    """(order_id, order_date): the earliest purchase date that parses for each trimmed order id."""
    parsed = with_parsed_timestamps(
        raw_orders, ["order_purchase_timestamp"], keep=[trimmed("order_id").alias("order_id")])
    return parsed.groupBy("order_id").agg(F.min(F.col("order_purchase_timestamp").cast("date")).alias("order_date"))


def fact_order_items(raw_items: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """One typed row per raw order line, with its order's earliest purchase date.

    The order side is first reduced to one row per trimmed order id (its earliest
    parsed purchase date), so the join never multiplies item rows.
    """
    items = with_parsed_timestamps(
        raw_items,
        ["shipping_limit_date"],
        keep=[
            trimmed("order_id").alias("order_id"),
            trimmed("order_item_id").alias("order_item_id"),
            trimmed("product_id").alias("product_id"),
            trimmed("seller_id").alias("seller_id"),
            parse_amount("price").alias("price"),
            parse_amount("freight_value").alias("freight_value"),
        ],
    ).select(
        "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
        "price", "freight_value", (F.col("price") + F.col("freight_value")).alias("item_revenue"),
    )
    return items.join(first_purchase_dates(raw_orders), "order_id", "left")
