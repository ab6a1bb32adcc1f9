"""Watch raw orders and items arrive, and report order lines whose order does not come in time.

A line is overdue if its order arrives more than a week after it, or never.  Time
is told by the rows themselves: the latest arrival in either stream is the present.

Each micro-batch stores the first arrivals it brings.  It then looks only at lines
whose week ended since the batch before, and reports those without an order in
time.  Late orders are stored beside the reports they complete.  Nothing is dropped
for being late: where one stream runs ahead of the other, a line may be reported
too early, and the arrival of its order takes the report back.  A batch that runs
again after a stop replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.cleaning import trimmed
from ordermart.operators.reextracts import EXTRACTED_AT
from ordermart.schemas import LATE_ORDERS, OVERDUE_ITEMS
from ordermart.streaming.changelog import BATCH_COLUMN, read_log

ALLOWED_HOURS = 168


class OverdueItems:
    """Reports of overdue lines stored under ``path``, with the query's checkpoint."""

    def __init__(self, spark: SparkSession, path: str, allowed_hours: int = ALLOWED_HOURS):
        self.spark = spark
        self.path = path.rstrip("/")
        self.allowed_hours = allowed_hours

    def _due(self, arrived_at: str) -> Column:
        """When the time that an order may take after its line is over."""
        return F.col(arrived_at) + F.make_dt_interval(hours=F.lit(self.allowed_hours))

    def start(self, orders: DataFrame, items: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Maintain the reports from a stream of raw orders and one of raw items."""
        def arrivals(rows: DataFrame, item: Column) -> DataFrame:
            return rows.select(trimmed("order_id").alias("order_id"), item.alias("order_item_id"), F.col(EXTRACTED_AT).alias("arrived_at"))

        both = arrivals(orders, F.lit(None).cast("string")).withColumn("kind", F.lit("order")).unionByName(
            arrivals(items, trimmed("order_item_id")).withColumn("kind", F.lit("item")))
        writer = both.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", f"{self.path}/checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    def _store(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write one batch's rows and return those of all batches up to it."""
        rows.write.mode("overwrite").parquet(f"{self.path}/{name}/{BATCH_COLUMN}={batch_id}")
        return rows.sparkSession.read.parquet(f"{self.path}/{name}").where(F.col(BATCH_COLUMN) <= batch_id)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's arrivals, the lines that became overdue and the late orders it brought."""
        new = F.col(BATCH_COLUMN) == batch_id
        latest = self._store(batch.agg(F.max("arrived_at").alias("latest")), "clock", batch_id)
        now, before = latest.agg(F.max("latest"), F.max(F.when(~new, F.col("latest")))).first()
        first = F.min("arrived_at").alias("arrived_at")
        arrived = self._store(batch.groupBy("kind", "order_id", "order_item_id").agg(first), "arrivals", batch_id)
        orders = arrived.where("kind = 'order'")

        ended = self._due("arrived_at") <= F.lit(now)
        if before is not None:
            ended = ended & (new | (self._due("arrived_at") > F.lit(before)))
        lines = arrived.where(F.col("kind") == "item").where(ended).groupBy("order_id", "order_item_id").agg(
            F.min("arrived_at").alias("item_arrived_at"))
        known = orders.groupBy("order_id").agg(F.min("arrived_at").alias("order_arrived_at"))
        reported = self._store(self._overdue(lines.join(known, "order_id", "left")), "reports", batch_id)
        self._store(orders.where(new).join(reported, "order_id", "left_semi").select("order_id", "arrived_at"), "late_orders", batch_id)

    def _overdue(self, lines: DataFrame) -> DataFrame:
        came = F.col("order_arrived_at")
        return lines.where(came.isNull() | (came > self._due("item_arrived_at"))).select(*OVERDUE_ITEMS.fieldNames())

    def report(self) -> DataFrame:
        """One row per line that is overdue now, with its order's arrival if it has come since."""
        late = read_log(self.spark, f"{self.path}/late_orders", LATE_ORDERS).groupBy("order_id").agg(F.min("arrived_at").alias("_late"))
        lines = read_log(self.spark, f"{self.path}/reports", OVERDUE_ITEMS).groupBy("order_id", "order_item_id").agg(
            F.min("item_arrived_at").alias("item_arrived_at"), F.min("order_arrived_at").alias("_known"))
        return self._overdue(lines.join(late, "order_id", "left").withColumn("order_arrived_at", F.least("_known", "_late")))
