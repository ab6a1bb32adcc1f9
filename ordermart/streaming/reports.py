"""Monthly and per-status revenue reports maintained incrementally from two streams.

Both reports are sums over fact rows, and a fact row's revenue is its order's
item total, so they change when an order row arrives (it adds a row with the
order's current total) and when an item arrives (every stored row of that order
gains the item's amount).  So each micro-batch is first summed per order: the
revenue of its items, and its order rows per month and status.  Those sums are
stored in buckets by order id, and joined there with the earlier sums of the orders
that the batch touches, so a sum is shuffled only once, in its own batch.  What the
batch changes in each report goes into one small file per batch, and a report is
the sum of those files.

Everything is built-in expressions, and rows are combined per order before they
are shuffled, so an order with a very large share of the rows is never held
whole.  A batch that runs again after a stop reads only the batches before it and
replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.calendar import month_name
from ordermart.functions.cleaning import parse_amount, trimmed, with_parsed_timestamps
from ordermart.functions.measures import REVENUE_TYPE, ratio
from ordermart.schemas import REPORT_DELTAS
from ordermart.streaming.changelog import BATCH_COLUMN, read_log, store_by_key

#: Orders of one micro-batch that may be sent to every task to find their earlier sums.
SMALL_BATCH = 1_000_000

#: Parts that the stored sums are split into by order id, for as long as a store lives.
BUCKETS = 24


def order_events(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Both raw streams as one stream of events keyed by trimmed order id."""
    order_rows = with_parsed_timestamps(
        orders,
        ["order_purchase_timestamp"],
        keep=[trimmed("order_id").alias("order_id"), trimmed("order_status").alias("order_status")],
    ).select(
        "order_id",
        F.lit("order").alias("kind"),
        F.year("order_purchase_timestamp").alias("year"),
        F.month("order_purchase_timestamp").alias("month"),
        "order_status",
        F.lit(None).cast("decimal(10,2)").alias("price"),
        F.lit(None).cast("decimal(10,2)").alias("freight_value"),
    )
    item_rows = items.select(
        trimmed("order_id").alias("order_id"),
        F.lit("item").alias("kind"),
        F.lit(None).cast("int").alias("year"),
        F.lit(None).cast("int").alias("month"),
        F.lit(None).cast("string").alias("order_status"),
        parse_amount("price").alias("price"),
        parse_amount("freight_value").alias("freight_value"),
    )
    return order_rows.unionByName(item_rows)


def report_changes(items: DataFrame, rows: DataFrame, batch_id: int) -> DataFrame:
    """What one micro-batch changes in both reports.

    ``items`` (order_id, revenue) and ``rows`` (order_id, year, month,
    order_status, rows) hold the sums of this batch and all earlier ones.

    An order that the batch does not touch changes nothing, so it may be left out or
    not.  Where few orders are touched, the sums of the others are left out before
    anything is summed, by a hash of the id that an untouched order may share.  Sums
    that are stored in buckets by order id are not shuffled at all.
    """
    new = F.col(BATCH_COLUMN) == batch_id
    touched = items.where(new).select("order_id").union(rows.where(new).select("order_id"))
    touched = touched.select(F.xxhash64("order_id").alias("touched"))
    few = touched.count() <= SMALL_BATCH

    def of_touched(sums: DataFrame, value: str, *keys: str) -> DataFrame:
        """The sums of touched orders before and after this batch."""
        if few:
            sums = sums.join(F.broadcast(touched), F.xxhash64("order_id") == F.col("touched"), "left_semi")
        return (
            sums.groupBy("order_id", *keys)
            .agg(F.coalesce(F.sum(F.when(~new, F.col(value))), F.lit(0)).alias(f"{value}_before"),
                 F.coalesce(F.sum(value), F.lit(0)).alias(f"{value}_after"))
        )

    def worth(when: str) -> Column:
        return F.coalesce(F.col(f"revenue_{when}"), F.lit(0)).cast(REVENUE_TYPE) * F.col(f"rows_{when}")

    per_order = of_touched(rows, "rows", "year", "month", "order_status").join(
        of_touched(items, "revenue"), "order_id", "left"
    ).withColumn("revenue", (worth("after") - worth("before")).cast("decimal(38,2)"))
    # Both reports come from these few rows, so the orders are joined once.
    changed = per_order.groupBy("year", "month", "order_status").agg(
        (F.sum("rows_after") - F.sum("rows_before")).alias("rows"), F.sum("revenue").alias("revenue"))
    first = of_touched(rows, "rows", "year", "month").where("order_id IS NOT NULL AND rows_before = 0 AND rows_after > 0")
    parts = {
        "monthly": changed.drop("order_status").unionByName(
            first.groupBy("year", "month").agg(F.count(F.lit(1)).alias("orders")), allowMissingColumns=True),
        "status": changed.drop("year", "month"),
    }
    monthly, by_status = (part.withColumn("report", F.lit(report)) for report, part in parts.items())
    both = monthly.unionByName(by_status, allowMissingColumns=True).groupBy("report", "year", "month", "order_status").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "rows", "revenue")])
    return both.select(*[F.col(f.name).cast(f.dataType) for f in REPORT_DELTAS.fields])


class StreamedReports:
    """Report deltas stored under ``path``, with the query's checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def start(self, orders: DataFrame, items: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Maintain the report deltas from a stream of raw orders and one of raw items."""
        writer = (
            order_events(orders, items).writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", f"{self.path}/checkpoints/deltas")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's sums per order, then what they change in the reports."""
        sums = {
            "order_items": batch.where("kind = 'item'").groupBy("order_id").agg(
                F.sum(F.col("price") + F.col("freight_value")).alias("revenue")),
            "order_rows": batch.where("kind = 'order'").groupBy("order_id", "year", "month", "order_status").agg(
                F.count(F.lit(1)).alias("rows")),
        }
        # The stream has a session of its own: as many partitions as buckets make one file for each.
        batch.sparkSession.conf.set("spark.sql.shuffle.partitions", BUCKETS)
        stored = [store_by_key(rows, f"{self.path}/{name}", batch_id, "order_id", BUCKETS) for name, rows in sums.items()]
        report_changes(*stored, batch_id).write.mode("overwrite").parquet(
            f"{self.path}/deltas/{BATCH_COLUMN}={batch_id}")

    def _totals(self, report: str, keys: list[str]) -> DataFrame:
        log = read_log(self.spark, f"{self.path}/deltas", REPORT_DELTAS)
        return (
            log.where(F.col("report") == F.lit(report))
            .groupBy(*keys)
            .agg(
                F.sum("orders").alias("total_orders"),
                F.sum("rows").alias("_rows"),
                F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"),
            )
            .where(F.col("_rows") > 0)
        )

    def monthly_revenue(self) -> DataFrame:
        t = self._totals("monthly", ["year", "month"])
        return t.select(
            F.col("year").cast("int").alias("year"),
            F.col("month").cast("int").alias("month"),
            F.when(F.col("month").isNotNull(), month_name(F.make_date(F.lit(2000), F.col("month"), F.lit(1))))
            .alias("month_name"),
            F.col("total_orders").cast("bigint").alias("total_orders"),
            "total_revenue",
            ratio("total_revenue", "_rows", 2).alias("avg_order_value"),
        ).orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))

    def revenue_by_status(self) -> DataFrame:
        t = self._totals("status", ["order_status"])
        return t.select(
            "order_status",
            F.col("_rows").cast("bigint").alias("total_orders"),
            "total_revenue",
            ratio("total_revenue", "_rows", 5).alias("avg_order_value"),
        ).orderBy(F.desc("total_orders"), F.asc_nulls_first("order_status"))
