"""Exact measures: rounded ratios, order metrics and spend tiers.

Averages are reported at 2, 5 or 8 decimal places, rounded half away from zero.
Spark's decimal division rounds its quotient to a scale that shrinks as the
operands grow, and rounding that quotient again can move the last digit.  The
ratio here is computed in whole numbers instead: the numerator's unscaled value,
multiplied by a power of ten, is divided by the denominator with integral
division after adding half the denominator.  That is exact for any count, so an
average over billions of orders rounds the same way as one over ten.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order-level report columns: distinct orders, summed revenue, the row average.
ORDER_METRIC_COLUMNS = ["total_orders", "total_revenue", "avg_order_value"]
REVENUE_TYPE = "decimal(28,2)"

# Spend tiers: inclusive lower bound on rounded monetary value, highest first.
SPEND_TIERS = [(1000, "High Value"), (500, "Medium Value")]
DEFAULT_TIER = "Low Value"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column, dp: int, num_scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``dp`` places, as ``decimal(38, dp)``.

    ``num`` is a decimal with at most ``num_scale`` places (or a whole number with
    ``num_scale=0``) and ``den`` a count.  NULL when either is NULL or ``den`` is 0.
    """
    if dp < num_scale:
        raise ValueError("dp must be at least the numerator's scale")
    num, den = _col(num), _col(den)
    unscaled = (num * F.lit(10**num_scale)).cast("decimal(38,0)")
    a = F.abs(unscaled) * F.lit(10 ** (dp - num_scale)).cast("decimal(38,0)")
    n = den.cast("decimal(38,0)")
    q = ((a * F.lit(2) + n) / (n * F.lit(2))).cast("decimal(38,0)")
    # Integral division: the cast above rounds, so subtract when it rounded up.
    q = F.when(q * n * F.lit(2) > a * F.lit(2) + n, q - F.lit(1)).otherwise(q)
    signed = F.when(unscaled < 0, -q).otherwise(q)
    unit = F.expr(f"0.{'0' * (dp - 1)}1BD") if dp > 0 else F.lit(1)
    scaled = signed.cast("decimal(29,0)") * unit
    return F.when(den > 0, scaled.cast(f"decimal(38,{dp})"))


def rounded(c: str | Column, dp: int = 2, type_name: str = REVENUE_TYPE) -> Column:
    """Round half away from zero and cast to ``type_name``."""
    return F.round(_col(c), dp).cast(type_name)


def order_metrics(
    df: DataFrame,
    keys: Sequence[str],
    dp: int = 2,
    order_col: str = "order_id",
    revenue_col: str = "total_revenue",
) -> DataFrame:
    """Distinct orders, summed revenue and the per-row average for each group.

    ``total_orders`` counts distinct non-NULL order ids, ``total_revenue`` sums
    revenue over every row and ``avg_order_value`` divides that sum by the rows.
    NULL keys form their own group.  The aggregate runs in two steps, first per
    (group, order) and then per group, so a group holding a large share of the
    rows is still spread over many tasks in the first step and reaches the second
    already reduced to one row per order; both steps combine map-side first.
    """
    keys = list(keys)
    per_order = df.groupBy(*keys, order_col).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(revenue_col).alias("_revenue"),
    )
    return (
        per_order.groupBy(*keys)
        .agg(
            F.count(order_col).alias("total_orders"),
            F.sum("_revenue").cast(REVENUE_TYPE).alias("total_revenue"),
            F.sum("_rows").alias("_rows"),
        )
        .withColumn("avg_order_value", ratio("total_revenue", "_rows", dp))
        .drop("_rows")
    )


def spend_tier(monetary: str | Column, tiers=SPEND_TIERS, default: str = DEFAULT_TIER) -> Column:
    """The first tier whose inclusive lower bound the value meets; NULL gets the default."""
    m = _col(monetary)
    expr = F.lit(default)
    for bound, label in reversed(list(tiers)):
        expr = F.when(m >= F.lit(bound), F.lit(label)).otherwise(expr)
    return expr


def label_by_threshold(df: DataFrame, col: str, tiers=SPEND_TIERS, default: str = DEFAULT_TIER,
                       out: str = "customer_segment") -> DataFrame:
    """Add ``out``: the first tier whose inclusive lower bound ``col`` meets, else ``default``."""
    return df.withColumn(out, spend_tier(col, tiers, default))
