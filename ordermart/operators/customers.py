"""Per-person order history: the shared aggregate behind every customer report.

Orders carry an order-level ``customer_id``; the person is ``customer_unique_id``
in the customer dimension.  Orders with no customer row all fall into one NULL
person, which is reported like any other.  The aggregate runs per (person,
order) first and per person second, so one person or the NULL group holding a
large share of orders is still spread over many tasks by order id before it is
reduced to a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.measures import REVENUE_TYPE, ratio
from ordermart.operators.joins import with_customers


def latest_order_date(fact: DataFrame):
    """The latest purchase date in the whole fact, as a scalar subquery column."""
    return fact.agg(F.max("order_date")).scalar()


def customer_history(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per person: orders, joined rows, revenue, last date and recency.

    Columns: ``customer_unique_id``, ``frequency`` (distinct order ids),
    ``joined_rows``, ``total_revenue`` (sum over joined rows), ``monetary``
    (the same, rounded to 2 places), ``avg_order_value`` (revenue per joined row),
    ``first_order_date``, ``last_order_date`` and ``recency_days`` (days from the
    person's last purchase to the latest purchase in the whole fact).
    """
    joined = with_customers(
        fact.select("order_id", "customer_id", "order_date", "total_revenue"),
        customers,
        ["customer_unique_id"],
    )
    per_order = joined.groupBy("customer_unique_id", "order_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("total_revenue").alias("_revenue"),
        F.min("order_date").alias("_first"),
        F.max("order_date").alias("_last"),
    )
    per_person = per_order.groupBy("customer_unique_id").agg(
        F.count("order_id").alias("frequency"),
        F.sum("_rows").alias("joined_rows"),
        F.sum("_revenue").cast(REVENUE_TYPE).alias("total_revenue"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
    )
    return per_person.select(
        "customer_unique_id",
        "frequency",
        "joined_rows",
        "total_revenue",
        F.round("total_revenue", 2).cast(REVENUE_TYPE).alias("monetary"),
        ratio("total_revenue", "joined_rows", 2).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
        F.datediff(latest_order_date(fact), F.col("last_order_date")).alias("recency_days"),
    )
