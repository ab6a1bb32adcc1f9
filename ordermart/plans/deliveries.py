"""Orders on their way to the customer, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.facts import clean_orders
from ordermart.operators.reextracts import latest_rows


def orders_in_transit(raw_orders: DataFrame) -> DataFrame:
    """For every day, orders handed to the carrier, arrived, and still on their way at its end.

    Each order counts once, from its latest extract, if it was handed over and did
    not arrive before that.  Orders are summed per day before anything else, so the
    running totals see one row per calendar day, quiet days included.
    """
    handover, arrival = F.col("order_delivered_carrier_date"), F.col("order_delivered_customer_date")
    sent = clean_orders(latest_rows(raw_orders, ["order_id"])).where(
        handover.isNotNull() & (arrival.isNull() | (arrival >= handover)))
    events = sent.select(F.inline(F.array(
        F.struct(handover.cast("date").alias("day"), F.lit(1).alias("sent"), F.lit(0).alias("came"),
                 arrival.isNull().cast("int").alias("lost")),
        F.struct(arrival.cast("date").alias("day"), F.lit(0).alias("sent"), F.lit(1).alias("came"), F.lit(0).alias("lost")),
    ))).where("day IS NOT NULL")
    per_day = events.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("sent", "came", "lost")])
    days = per_day.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(
        F.explode(F.sequence("first", "last")).alias("day"))
    upto = Window.partitionBy(F.lit(0)).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.join(per_day, "day", "left").fillna(0).select(
        "day", F.col("sent").alias("handed_over"), F.col("came").alias("arrived"),
        F.sum(F.col("sent") - F.col("came")).over(upto).alias("in_transit"), F.sum("lost").over(upto).alias("no_arrival_known"))
