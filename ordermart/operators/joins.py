"""Star joins between the fact, its dimensions and the raw items.

All joins are left outer equi-joins on one key: a fact row with no dimension row
is kept once with NULL attributes, and a repeated dimension key repeats the fact
row, as the star schema defines.

The customer dimension grows with the orders, so it is never forced into a
broadcast and stays a shuffle join at scale (adaptive execution splits a hot
customer id across tasks).  The calendar holds one row per observed day: a few
thousand rows however many orders there are.  Joining it by shuffling the fact
on ``order_date`` would put every order of a day, and every undated order, into
one task, so the calendar is broadcast instead, but only after its row count
has been checked against ``CALENDAR_BROADCAST_MAX_ROWS``; a calendar beyond that
bound falls back to an ordinary join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.calendar import calendar_columns
from ordermart.functions.cleaning import parse_amount, trimmed


# About 550 years of days: far beyond any real calendar, small enough to ship.
CALENDAR_BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The check is one small job that stops counting past the bound; a larger
    ``df`` is returned unmarked and joins the ordinary way.
    """
    if df.isStreaming:
        return df
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_customers(fact: DataFrame, customers: DataFrame, cols=None) -> DataFrame:
    """Attach customer attributes through the order-level ``customer_id``."""
    cols = cols or ["customer_unique_id", "customer_state", "customer_city"]
    return fact.join(customers.select("customer_id", *cols), "customer_id", "left")


def with_dates(fact: DataFrame, dates: DataFrame | None, cols=None) -> DataFrame:
    """Attach calendar attributes through ``order_date = date_key``.

    ``dates=None`` means the calendar built from the same raw orders as the
    fact.  That calendar has a row for every purchase date the fact holds and
    its attributes are a function of the date, so they are computed in place:
    the same rows as the join, with no join at all.
    """
    cols = cols or ["year", "quarter", "month", "month_name", "day", "day_name", "day_of_week"]
    if dates is None:
        attrs = calendar_columns(F.col("order_date"))
        return fact.withColumns({c: attrs[c] for c in cols})
    cal = dates.select(F.col("date_key").alias("order_date"), *cols)
    return fact.join(broadcast_if_small(cal, CALENDAR_BROADCAST_MAX_ROWS), "order_date", "left")


def orders_with_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows with the person, city and state of their customer id."""
    return with_customers(fact.select("order_id", "order_date", "total_revenue", "customer_id"),
                          customers).select(
        "order_id", "order_date", "total_revenue",
        "customer_unique_id", "customer_city", "customer_state",
    )


def orders_with_dates(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Fact rows with the year, month and day names of their purchase date."""
    return with_dates(
        fact.select("order_id", "order_date", "total_revenue"),
        dates,
        ["year", "month", "month_name", "day_name"],
    ).select("order_id", "order_date", "year", "month", "month_name", "day_name", "total_revenue")


def items_with_products(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Raw items, trimmed, with their parsed price and their product's category."""
    items = raw_items.select(
        trimmed("order_id").alias("order_id"),
        trimmed("product_id").alias("product_id"),
        parse_amount("price").alias("price"),
    )
    return items.join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    ).select("order_id", "product_id", "price", "product_category_name")
