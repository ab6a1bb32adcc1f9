"""Dimension builders: customers, products and the calendar.

Each builder is a projection of one raw extract, so it runs as a single scan with
no shuffle, except the calendar, which keeps one row per distinct purchase day.
Repeated rows and repeated keys are kept as received: the quality checks report
them, and removing them here would hide them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.calendar import calendar_columns
from ordermart.functions.cleaning import (
    blank_to_null,
    parse_amount,
    parse_count,
    trimmed,
    with_parsed_timestamps,
)
from ordermart.schemas import DIM_CUSTOMERS

PRODUCT_COUNTS = ["product_name_length", "product_description_length", "product_photos_qty"]
PRODUCT_MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def dim_customers(raw_customers: DataFrame) -> DataFrame:
    """Trim every customer column; blanks stay '' and NULL stays NULL."""
    return raw_customers.select(*[trimmed(c).alias(c) for c in DIM_CUSTOMERS.fieldNames()])


def dim_products(raw_products: DataFrame) -> DataFrame:
    """Trimmed id, category with blanks as NULL, whole-number counts, two-place measures."""
    return raw_products.select(
        trimmed("product_id").alias("product_id"),
        blank_to_null("product_category_name").alias("product_category_name"),
        *[parse_count(c).alias(c) for c in PRODUCT_COUNTS],
        *[parse_amount(c).alias(c) for c in PRODUCT_MEASURES],
    )


def purchase_dates(raw_orders: DataFrame) -> DataFrame:
    """Distinct calendar days among the purchase timestamps that parse."""
    parsed = with_parsed_timestamps(raw_orders, ["order_purchase_timestamp"])
    return (
        parsed.select(F.col("order_purchase_timestamp").cast("date").alias("date_key"))
        .where(F.col("date_key").isNotNull())
        .distinct()
    )


def dim_date(raw_orders: DataFrame) -> DataFrame:
    """One row of calendar attributes per day with at least one purchase.

    Only observed days appear, so the calendar has gaps.  The distinct runs as a
    partial aggregate per task before the shuffle, so only a few thousand day
    values ever cross the network, however many orders there are.
    """
    return purchase_dates(raw_orders).withColumns(calendar_columns(F.col("date_key")))
