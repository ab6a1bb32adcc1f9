"""Raw extract columns and the typed schemas of the warehouse tables."""

from __future__ import annotations

import re

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}


def _schema(ddl: str) -> StructType:
    """A StructType from ``name type, ...`` text, built without a Spark session."""
    fields = []
    for part in re.split(r",(?![^()]*\))", ddl):
        name, type_name = part.strip().split(" ", 1)
        if type_name.startswith("decimal("):
            p, s = type_name[len("decimal("):-1].split(",")
            dtype = DecimalType(int(p), int(s))
        else:
            dtype = _TYPES[type_name]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


ORDER_TIMESTAMP_COLUMNS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

# Columns each raw extract must carry; extra columns are kept.
RAW_REQUIRED_COLUMNS = {
    "raw_orders": ["order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS],
    "raw_order_items": ["order_id", "product_id", "price", "freight_value"],
    "raw_customers": [
        "customer_id",
        "customer_unique_id",
        "customer_state",
        "customer_city",
        "customer_zip_code_prefix",
    ],
    "raw_products": [
        "product_id",
        "product_category_name",
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ],
}
RAW_TABLES = list(RAW_REQUIRED_COLUMNS)

DIM_CUSTOMERS = _schema(
    "customer_id string, customer_unique_id string, customer_state string, "
    "customer_city string, customer_zip_code_prefix string"
)
DIM_PRODUCTS = _schema(
    "product_id string, product_category_name string, product_name_length bigint, "
    "product_description_length bigint, product_photos_qty bigint, "
    "product_weight_g decimal(10,2), product_length_cm decimal(10,2), "
    "product_height_cm decimal(10,2), product_width_cm decimal(10,2)"
)
DIM_DATE = _schema(
    "date_key date, year int, quarter int, month int, month_name string, day int, "
    "day_name string, day_of_week int"
)
FACT_ORDERS = _schema(
    "order_id string, customer_id string, order_date date, order_status string, "
    "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
    "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
    "order_estimated_delivery_date timestamp_ntz, total_items bigint, "
    "product_revenue decimal(18,2), freight_revenue decimal(18,2), total_revenue decimal(18,2)"
)
ORDER_ROWS = StructType([f for f in FACT_ORDERS.fields if f.name not in (
    "total_items", "product_revenue", "freight_revenue", "total_revenue")])
ORDER_ROLLUP = _schema(
    "order_id string, total_items bigint, product_revenue decimal(20,2), "
    "freight_revenue decimal(20,2), total_revenue decimal(21,2)"
)
REPORT_DELTAS = _schema(
    "report string, year int, month int, order_status string, orders bigint, rows bigint, revenue decimal(38,2)"
)
OVERDUE_ITEMS = _schema(
    "order_id string, order_item_id string, item_arrived_at timestamp_ntz, order_arrived_at timestamp_ntz"
)
LATE_ORDERS = _schema("order_id string, arrived_at timestamp_ntz")
FACT_ORDER_ITEMS = _schema(
    "order_id string, order_item_id string, product_id string, seller_id string, "
    "shipping_limit_date timestamp_ntz, price decimal(10,2), freight_value decimal(10,2), "
    "item_revenue decimal(11,2), order_date date"
)

WAREHOUSE_SCHEMAS = {
    "dim_customers": DIM_CUSTOMERS,
    "dim_products": DIM_PRODUCTS,
    "dim_date": DIM_DATE,
    "fact_orders": FACT_ORDERS,
}
WAREHOUSE_TABLES = list(WAREHOUSE_SCHEMAS)
