"""Orders and order lines that were extracted more than once.

The order fact keeps one row per extracted row.  These builders look through the
repeats instead: the fact of the latest extracts, with one row per order, and the
history of each order's status.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.cleaning import trimmed
from ordermart.operators.facts import fact_orders

EXTRACTED_AT = "extracted_at"


def latest_rows(raw: DataFrame, keys: Sequence[str], time: str = EXTRACTED_AT) -> DataFrame:
    """The latest row of ``raw`` for each combination of trimmed ``keys``, as it was stored.

    Among different rows of the same time the greatest wins, compared column by
    column with NULL lowest, so neither row order nor exact repeats matter.  It is
    one aggregate that combines before the shuffle.
    """
    row = F.struct(F.col(time).alias("time"), F.struct(*raw.columns).alias("row"))
    latest = raw.groupBy(*[trimmed(k).alias(f"_{k}") for k in keys]).agg(F.max(row).alias("_latest"))
    return latest.select("_latest.row.*")


def current_fact_orders(raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """The order fact with one row per order id, from the latest extract of each order and order line."""
    return fact_orders(latest_rows(raw_orders, ["order_id"]), latest_rows(raw_items, ["order_id", "order_item_id"]))


def order_change_feed(raw_orders: DataFrame, raw_items: DataFrame, since) -> DataFrame:
    """Orders that rows extracted from ``since`` on added to or changed in :func:`current_fact_orders`.

    Each comes with its present values, whether it was ``inserted`` or ``updated``,
    and the names of the columns that changed.  Only orders that have a new row or a
    new line are built and compared; all others are equal by construction.
    """
    new = F.col(EXTRACTED_AT) >= F.lit(since).cast("timestamp_ntz")
    key = trimmed("order_id").alias("_touched")
    touched = raw_orders.where(new).select(key).union(raw_items.where(new).select(key)).distinct()
    raw = [r.join(touched, trimmed("order_id") == F.col("_touched"), "left_semi") for r in (raw_orders, raw_items)]
    after = current_fact_orders(*raw)
    values = [c for c in after.columns if c != "order_id"]
    before = current_fact_orders(*[r.where(~new) for r in raw]).select("order_id", F.struct(*values).alias("_before"))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values]))
    inserted = F.col("_before").isNull()
    return (
        after.join(before, "order_id", "left").withColumns({
            "change_type": F.when(inserted, "inserted").otherwise("updated"),
            "changed_columns": F.when(~inserted, F.array_join(changed, ",")),
        }).where(inserted | (F.size(changed) > 0)).drop("_before")
    )


def order_status_history(raw_orders: DataFrame) -> DataFrame:
    """One row per period in which an order kept its status, by the times it was extracted.

    If an order has several statuses at one time, the greatest counts.  A status
    that returns after another one starts a new period.
    """
    by_time = Window.partitionBy("order_id").orderBy("valid_from")
    seen = raw_orders.groupBy(trimmed("order_id").alias("order_id"), F.col(EXTRACTED_AT).alias("valid_from")).agg(
        F.max(trimmed("order_status")).alias("order_status"))
    changes = seen.withColumns({
        "_first": F.row_number().over(by_time) == 1,
        "_before": F.lag("order_status").over(by_time),
    }).where(F.col("_first") | ~F.col("order_status").eqNullSafe(F.col("_before")))
    return changes.withColumn("valid_to", F.lead("valid_from").over(by_time)).select(
        "order_id", "order_status", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))
