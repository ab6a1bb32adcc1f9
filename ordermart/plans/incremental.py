"""Keep the stored order fact current as raw rows arrive, whatever their order.

Rows usually arrive in daily batches, but a day may come in parts, and a row may
come long after its day.  Each call of :meth:`IncrementalFactStore.apply` stores:

* ``raw_orders`` and ``raw_order_items``: the rows that were new, as received;
* ``fact``: the purchase months that hold an order the new rows touch, rewritten;
* ``waiting``: revenue sums of the items whose order has not arrived yet;
* ``runs``: the days and months of the call, written last.

A call works from the new rows and the stored fact.  Revenue only adds up, so an
order's new measures are its stored ones plus those of the new items; no earlier
raw row is read again, but for those of the same days, to tell which rows are new.

Every call writes into folders of its own, and only those named in ``runs`` are
ever read.  So a call that stopped midway has changed nothing and can be repeated.
"""

from __future__ import annotations

import time
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.facts import attach_rollup, clean_orders, fact_orders, order_revenue_rollup
from ordermart.schemas import FACT_ORDERS, ORDER_ROLLUP

DAY = "batch_day"
MONTH = "purchase_month"
MEASURES = ["total_items", "product_revenue", "freight_revenue", "total_revenue"]
RAW = ("raw_orders", "raw_order_items")
_RUNS = "days array<date>, months array<date>, applied_at timestamp, run long"
#: Folder name that Spark gives to the NULL value of a column that splits a table.
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


class IncrementalFactStore:
    """The stored fact and what it was built from, under ``path``."""

    def __init__(self, spark: SparkSession, path: str, day_col: str = "extracted_at"):
        self.spark = spark
        self.path = path.rstrip("/")
        self.day_col = day_col

    def _runs(self) -> DataFrame:
        """The finished calls: their days, the months they wrote and their number."""
        try:
            return self.spark.read.parquet(f"{self.path}/runs")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _RUNS)

    def applied_days(self) -> DataFrame:
        """(batch_day, applied_at): every day of which rows were applied, and when last."""
        days = self._runs().select(F.explode("days").alias(DAY), "applied_at")
        return days.groupBy(DAY).agg(F.max("applied_at").alias("applied_at"))

    def received(self, name: str) -> DataFrame | None:
        """Every raw row applied so far, as it was received; None before the first."""
        runs = self._runs().select("run")
        if runs.isEmpty():
            return None
        return self.spark.read.parquet(f"{self.path}/{name}").join(F.broadcast(runs), "run", "left_semi").drop("run")

    def _new_rows(self, name: str, rows: DataFrame) -> DataFrame:
        """The rows that were not applied before, with repeats counted."""
        known = self.received(name)
        if known is None:
            return rows
        first, last = rows.agg(F.min(self.day_col), F.max(self.day_col)).first()
        same_time = F.col(self.day_col).between(F.lit(first), F.lit(last)) | F.col(self.day_col).isNull()
        return rows.exceptAll(known.where(same_time).select(*rows.columns))

    def apply(self, raw_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
        """Add the rows that were not applied before; return the stored fact.

        Pass only what arrived since the last call, or everything received so far:
        a row is skipped if an equal one, arrival time included, was applied by an
        earlier call.  So exact repeats of a row count only if they come in one call.
        """
        run = time.time_ns()
        new = {}
        for name, rows in zip(RAW, (raw_orders, raw_items)):
            path = f"{self.path}/{name}/run={run}"
            self._new_rows(name, rows).write.parquet(path)
            new[name] = self.spark.read.schema(rows.schema).parquet(path)
        arrived = [r.select(F.to_date(self.day_col).alias(DAY)) for r in new.values()]
        days = [r[0] for r in arrived[0].union(arrived[1]).distinct().collect()]
        if days:
            months = self._update(run, *new.values())
            self.spark.createDataFrame([(days, months)], "days array<date>, months array<date>").coalesce(1).withColumn(
                "applied_at", F.current_timestamp()).write.parquet(f"{self.path}/runs/run={run}")
        return self.fact()

    def _update(self, run: int, raw_orders: DataFrame, raw_items: DataFrame) -> list[date | None]:
        """Write the months and the waiting items that the new rows change; return the months."""
        orders = attach_rollup(clean_orders(raw_orders), self.spark.createDataFrame([], ORDER_ROLLUP))
        added, waiting = order_revenue_rollup(raw_items), self._waiting()
        touched = orders.select("order_id").union(added.select("order_id")).distinct()
        month = F.trunc("order_date", "month").alias(MONTH)
        # Of the whole stored fact, only the ids and dates are looked up.
        held = self.fact().select("order_id", "order_date").join(touched, "order_id", "left_semi")
        months = [r[0] for r in held.select(month).union(orders.select(month)).distinct().collect()]
        stored = self._months(months)
        known = stored.join(touched, "order_id", "left_semi").groupBy("order_id").agg(
            *[F.max(m).alias(m) for m in MEASURES])  # an order's rows agree on its measures
        totals = known.unionByName(waiting).unionByName(added).groupBy("order_id").agg(
            *[F.sum(m).alias(m) for m in MEASURES])
        rows = stored.unionByName(orders)
        fresh = rows.join(totals.select("order_id", F.struct(*MEASURES).alias("_sums")), "order_id", "left").withColumns(
            {m: F.coalesce(f"_sums.{m}", m) for m in MEASURES}).select(*_typed(FACT_ORDERS), month)
        fresh.hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(f"{self.path}/fact/run={run}")
        arrived = known.select("order_id").union(orders.select("order_id"))
        totals.join(arrived, "order_id", "left_anti").select(*_typed(ORDER_ROLLUP)).write.parquet(
            f"{self.path}/waiting/run={run}")
        return months

    def _waiting(self) -> DataFrame:
        last = self._runs().agg(F.max("run")).first()[0]
        if last is None:
            return self.spark.createDataFrame([], ORDER_ROLLUP)
        return self.spark.read.schema(ORDER_ROLLUP).parquet(f"{self.path}/waiting/run={last}")

    def _months(self, wanted: list[date | None] | None = None) -> DataFrame:
        """The stored fact rows of some purchase months, or of all, each from the last call that wrote it."""
        written = self._runs().select(F.explode("months").alias(MONTH), "run").groupBy(MONTH).agg(F.max("run"))
        paths = [f"{self.path}/fact/run={run}/{MONTH}={month or _NO_MONTH}"
                 for month, run in written.collect() if wanted is None or month in wanted]
        if not paths:
            return self.spark.createDataFrame([], FACT_ORDERS)
        return self.spark.read.schema(FACT_ORDERS).parquet(*paths)

    def fact(self) -> DataFrame:
        """The stored fact after the last finished call (empty before the first)."""
        return self._months()

    def fact_as_of(self, day=None) -> DataFrame:
        """The fact of the rows that arrived up to ``day``, or of all, built anew from the received rows."""
        received = [self.received(name) for name in RAW]
        if received[0] is None:
            return self.fact()
        if day is not None:
            received = [rows.where(F.to_date(self.day_col) <= F.lit(day)) for rows in received]
        return fact_orders(*received)


def _typed(schema) -> list:
    return [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
