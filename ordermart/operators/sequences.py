"""Look one row back in a long sequence without holding a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, group: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Add ``previous_<column>``: the value on the row before, by ``order``, of the same ``group``.

    It is NULL on a group's first row.  ``group`` and ``order`` together must tell
    all rows apart and hold no NULL.  Rows are cut into even ranges by group and
    order, so a group with a large share of the rows lies in several; the first row
    of a range looks at the last row of the range before.  The ranges are stored
    first, because running them again could cut them elsewhere.
    """
    ranged = rows.repartitionByRange(group, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    values = F.struct(group, *columns)
    ranges = Window.partitionBy(F.lit(0)).orderBy("_range")  # one row for each range
    ends = (
        ranged.groupBy("_range").agg(F.max_by(values, F.struct(group, *order)).alias("_end"))
        .select("_range", F.lag("_end").over(ranges).alias("_end"))
    )
    inside = Window.partitionBy("_range", group).orderBy(*order)
    before = F.coalesce(F.lag(values).over(inside), F.when(F.col(f"_end.{group}") == F.col(group), F.col("_end")))
    return (
        ranged.join(F.broadcast(ends), "_range").withColumn("_before", before)
        .select(*rows.columns, *[F.col(f"_before.{c}").alias(f"previous_{c}") for c in columns])
    )
