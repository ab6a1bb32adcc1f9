"""Helpers the corpus operators share: word rules, running totals, hash draws."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A word is a run of anything but the ASCII space and the controls 0x09 to 0x0D.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: :func:`running_total` cuts the order range into 2**12 slices.
SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Words in a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def draw(*cols: Column) -> Column:
    """A repeatable pseudo-random whole number from 0 to 2**62 - 1 for the given values."""
    return F.xxhash64(*cols).bitwiseAND(F.lit((1 << 62) - 1))


def running_total(rows: DataFrame, group: str, order: str, tie: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of ``group`` that come before this one.

    ``order`` holds numbers from :func:`draw`; ``tie`` decides between equal
    ones.  The order range is cut into equal slices, each slice is summed, and a
    row's total is its slice's offset plus a sum inside the slice.  So no task
    ever holds a whole group, however large.  ``rows`` is read twice: pass a
    stored table.
    """
    sliced = rows.withColumn("_slice", F.shiftright(order, 62 - SLICE_BITS).cast("int"))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sliced.groupBy(group, "_slice").agg(F.sum(value).alias("_sum"))
        .select(group, "_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    )
    inside = (
        Window.partitionBy(group, "_slice").orderBy(order, tie)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced.join(offsets, [group, "_slice"])
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
        .drop("_slice", "_offset")
    )
