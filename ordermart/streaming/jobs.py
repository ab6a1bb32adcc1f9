"""Keep the order fact and its reports current while raw rows keep arriving.

Raw order items and raw orders are read as two file streams (new Parquet files
landing in a folder).  Two queries maintain two tables under one store folder:

* ``item_rollup``: a streaming aggregation per trimmed order id (item count,
  product, freight and total revenue).  Its state lives in Spark's state store,
  partitioned by order id; every micro-batch first combines its own rows per
  order id, so an order or product with a very large share of the lines never
  reaches a single state task as raw rows.  No watermark is set: an item may
  arrive any time after its order, and none is dropped.  Each micro-batch emits
  the new totals of the orders it touched.
* ``order_rows``: the cleaned order rows, appended as they arrive.  Repeats and
  re-extracted orders are kept, exactly as in the batch fact.

The fact is then the order rows joined to the current rollup, so a late item
changes its order's measures the next time the fact is read.  The monthly and
per-status reports can be read from that fact here, or maintained on their own
as running deltas by ``streaming.reports.StreamedReports``.  Both queries
record their progress in checkpoints under the store folder: a stopped query
started again with the same store resumes after the last committed batch, and
the batch logs make a retried batch replace its own output instead of adding
to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ordermart.operators.facts import attach_rollup, clean_orders, order_revenue_rollup
from ordermart.plans import kpis
from ordermart.schemas import FACT_ORDERS, ORDER_ROLLUP, ORDER_ROWS
from ordermart.streaming.changelog import appended_rows, current_rows, snapshot, start_log


def raw_stream(spark: SparkSession, path: str, schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files that land in ``path``, oldest first."""
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


class OrderStreamStore:
    """The folder holding the maintained tables and the streams' checkpoints."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _checkpoint(self, name: str) -> str:
        return f"{self.path}/checkpoints/{name}"

    def start_item_rollup(self, items: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Maintain the per-order item rollup from a stream of raw order items."""
        return start_log(
            order_revenue_rollup(items),
            self._log("item_rollup"),
            self._checkpoint("item_rollup"),
            output_mode="update",
            available_now=available_now,
        )

    def start_order_rows(self, orders: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Append the cleaned rows of a stream of raw orders."""
        return start_log(
            clean_orders(orders),
            self._log("order_rows"),
            self._checkpoint("order_rows"),
            output_mode="append",
            available_now=available_now,
        )

    def snapshot_item_rollup(self):
        """Record the current rollup so later reads skip the batches before it."""
        return snapshot(self.spark, self._log("item_rollup"), ["order_id"], ORDER_ROLLUP)

    def item_rollup(self) -> DataFrame:
        """The current rollup: one row per trimmed order id seen so far."""
        return current_rows(self.spark, self._log("item_rollup"), ["order_id"], ORDER_ROLLUP)

    def order_rows(self) -> DataFrame:
        return appended_rows(self.spark, self._log("order_rows"), ORDER_ROWS)

    def fact_orders(self) -> DataFrame:
        """The order fact over every row received so far."""
        fact = attach_rollup(self.order_rows(), self.item_rollup())
        return fact.select(*FACT_ORDERS.fieldNames())

    def monthly_revenue(self) -> DataFrame:
        """Monthly revenue over the fact received so far (its own purchase calendar)."""
        return kpis.monthly_revenue(self.fact_orders(), None)

    def revenue_by_status(self) -> DataFrame:
        """Fact rows and revenue per order status over the fact received so far."""
        return kpis.revenue_by_status(self.fact_orders())


def run_until_caught_up(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")
