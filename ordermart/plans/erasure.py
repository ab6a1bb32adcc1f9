"""Erase people, with everything they ordered, from all stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.cleaning import trimmed
from ordermart.plans.warehouse import build_warehouse, stored_row_counts
from ordermart.schemas import RAW_TABLES, WAREHOUSE_TABLES
from ordermart.sources.warehouse import Warehouse


def _ids(rows: DataFrame, column: str) -> DataFrame:
    """The distinct non-blank trimmed ids of a column, as ``_id``."""
    return rows.select(trimmed(column).alias("_id")).where("_id != ''").distinct()


def _matching(rows: DataFrame, column: str, ids: DataFrame, how: str) -> DataFrame:
    return rows.join(ids, trimmed(column) == F.col("_id"), how)


def without_people(raw: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """The raw tables without the requested people, the orders that name them, and those orders' lines.

    ``requests`` has a column ``customer_unique_id``.  Every row that shares an
    order id with such an order goes too.
    """
    orders, customers = raw["raw_orders"], raw["raw_customers"]
    people = _ids(requests, "customer_unique_id")
    customer_ids = _ids(_matching(customers, "customer_unique_id", people, "left_semi"), "customer_id")
    order_ids = _ids(_matching(orders, "customer_id", customer_ids, "left_semi"), "order_id")
    return raw | {
        "raw_order_items": _matching(raw["raw_order_items"], "order_id", order_ids, "left_anti"),
        "raw_orders": _matching(_matching(orders, "customer_id", customer_ids, "left_anti"), "order_id", order_ids, "left_anti"),
        "raw_customers": _matching(customers, "customer_unique_id", people, "left_anti"),
    }


def erase_customers(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Erase the requested people from the stored raw tables and rebuild the warehouse; rows before and after.

    Lines go first, then orders, then customers, each found through the next.  So a
    run that stopped midway still finds the rest when it is repeated.  Versions that
    this process stored before are removed; those of earlier ones, which
    ``warehouse.versions()`` lists, are for the storage's owner to remove.
    """
    names = [*RAW_TABLES, *WAREHOUSE_TABLES]
    before = dict(tuple(r) for r in stored_row_counts(warehouse, names).collect())
    kept = without_people(warehouse.tables(RAW_TABLES), requests)
    for name in ("raw_order_items", "raw_orders", "raw_customers"):
        warehouse.replace_table(kept[name], name)
    build_warehouse(warehouse.tables(RAW_TABLES), warehouse)
    warehouse.remove_old_versions()
    after = dict(tuple(r) for r in stored_row_counts(warehouse, names).collect())
    return warehouse.spark.createDataFrame(
        [(n, before[n], after[n]) for n in names], "table_name string, rows_before bigint, rows_after bigint")
