"""Sales reports over the order lines: by category and month, as a cube, by product and by product pair."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.cleaning import parse_amount, trimmed
from ordermart.functions.measures import REVENUE_TYPE
from ordermart.operators.facts import clean_orders, first_purchase_dates

#: A product is in class A while better-ranked products hold less than this percentage of revenue, then in B.
CLASS_BOUNDS = (("A", 80), ("B", 95))
LAST_CLASS = "C"

#: Months before a forecast that set a category's level, and that show how the shop's revenue grows.
LEVEL_MONTHS = 6
TREND_MONTHS = 24

CUBE_SUMS = ("total_items", "total_orders", "product_revenue", "freight_revenue", "total_revenue")


def category_monthly_revenue(raw_items: DataFrame, raw_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold and product revenue (price only) per purchase month and product category.

    Lines are summed per month and product before the product join, so a
    best-selling product reaches it as one row per month.  Repeated product rows
    multiply their lines, as in the category report.
    """
    lines = raw_items.select(
        trimmed("order_id").alias("order_id"), trimmed("product_id").alias("product_id"), parse_amount("price").alias("price"))
    per_product = (
        lines.join(first_purchase_dates(raw_orders), "order_id", "left")
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "product_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    )
    joined = per_product.join(products.select("product_id", "product_category_name"), "product_id", "left")
    return joined.groupBy("year", "month", "product_category_name").agg(
        F.sum("items").alias("total_items_sold"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_product_revenue"),
    )


def category_revenue_forecast(
    raw_items: DataFrame, raw_orders: DataFrame, products: DataFrame, start: str, months: int = 3
) -> DataFrame:
    """Each category's predicted revenue for the ``months`` from ``start`` on, beside what was sold.

    ``start`` is the first day of a month.  A category keeps its average of the last
    ``LEVEL_MONTHS``, which evens out the ups and downs of small categories, and
    moves with the straight line through the shop's total revenue of the last
    ``TREND_MONTHS``.  Nothing bought from ``start`` on has an influence.
    """
    first = F.to_date(F.lit(start))
    ahead = F.months_between("month", first).cast("int")
    monthly = (
        category_monthly_revenue(raw_items, raw_orders, products).where("year IS NOT NULL")
        .select("product_category_name", F.make_date("year", "month", F.lit(1)).alias("month"),
                F.coalesce("total_product_revenue", F.lit(0)).alias("revenue"))
        .withColumn("ahead", ahead).checkpoint()
    )
    recent = F.col("ahead").between(-LEVEL_MONTHS, -1)
    trend = (
        monthly.where(F.col("ahead").between(-TREND_MONTHS, -1)).groupBy("ahead").agg(F.sum("revenue").cast("double").alias("revenue"))
        .agg(F.struct(F.regr_slope("revenue", "ahead").alias("slope"), F.regr_intercept("revenue", "ahead").alias("base"),
                      (F.sum(F.when(recent, F.col("revenue"))) / LEVEL_MONTHS).alias("level"))).scalar()
    )
    growth = F.greatest(F.lit(0.0), (trend["base"] + trend["slope"] * F.col("_.ahead")) / F.nullif(trend["level"], F.lit(0.0)))
    per_category = monthly.groupBy("product_category_name").agg(
        F.count_if(F.col("ahead") < 0).alias("months_sold"),
        (F.coalesce(F.sum(F.when(recent, F.col("revenue"))), F.lit(0)).cast("double") / LEVEL_MONTHS).alias("level"),
        F.array(*[F.struct(F.lit(i).alias("ahead"), F.coalesce(F.sum(F.when(F.col("ahead") == i, F.col("revenue"))), F.lit(0))
                           .cast("decimal(20,2)").alias("revenue")) for i in range(months)]).alias("actual"),
    ).where("months_sold > 0")
    return per_category.select("product_category_name", "level", F.explode("actual").alias("_")).select(
        "product_category_name", F.add_months(first, F.col("_.ahead")).alias("forecast_month"),
        (F.col("level") * F.coalesce(growth, F.lit(1.0))).alias("forecast_revenue"), F.col("_.revenue").alias("actual_revenue"))


def sales_cube(raw_items: DataFrame, raw_orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Items, distinct orders and revenue for every subset of purchase month, customer state and category.

    A dimension outside the subset is NULL and flagged (``all_months``,
    ``all_states``, ``all_categories``).  Month and state belong to the order, the
    category to the product; a repeated customer or product row never multiplies a
    line, since each id takes its smallest state or category.

    Orders are counted exactly without a distinct count per subset: the lines are
    reduced once to a row per order and category and once to a row per order, and
    the subsets are summed from the few combinations that those leave.
    """
    states = customers.groupBy("customer_id").agg(
        F.min(F.when(F.col("customer_state") != "", F.col("customer_state"))).alias("customer_state"))
    categories = products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))
    orders = (
        clean_orders(raw_orders).select("order_id", "customer_id", "order_date").join(states, "customer_id", "left")
        .groupBy("order_id").agg(F.trunc(F.min("order_date"), "month").alias("sale_month"),
                                 F.min("customer_state").alias("customer_state"))
    )
    price, freight = parse_amount("price"), parse_amount("freight_value")
    lines = raw_items.select(
        trimmed("order_id").alias("order_id"), trimmed("product_id").alias("product_id"),
        F.lit(1).alias("total_items"), price.alias("product_revenue"), freight.alias("freight_revenue"),
        (price + freight).alias("total_revenue"),
    )

    def summed(*names: str) -> list[Column]:
        return [F.sum(n).alias(n) for n in names]

    one_order = F.count("order_id").alias("total_orders")
    measures = [n for n in CUBE_SUMS if n != "total_orders"]
    per_category = (
        lines.join(categories, "product_id", "left").groupBy("order_id", "product_category_name").agg(*summed(*measures))
        .join(orders, "order_id", "left")
    )
    by_category = per_category.groupBy("sale_month", "customer_state", "product_category_name").agg(
        one_order, *summed(*measures)).withColumn("all_categories", F.lit(False))
    by_order = (
        per_category.groupBy("order_id", "sale_month", "customer_state").agg(*summed(*measures))
        .groupBy("sale_month", "customer_state").agg(one_order, *summed(*measures))
        .withColumns({"product_category_name": F.lit(None).cast("string"), "all_categories": F.lit(True)})
    )
    subsets = F.array(*[F.struct(F.lit(m).alias("all_months"), F.lit(s).alias("all_states"))
                        for m, s in product((False, True), repeat=2)])
    spread = by_category.unionByName(by_order).withColumn("_all", F.explode(subsets)).select("*", "_all.*")
    return (
        spread.withColumns({
            "sale_month": F.when(~F.col("all_months"), F.col("sale_month")),
            "customer_state": F.when(~F.col("all_states"), F.col("customer_state")),
        })
        .groupBy("sale_month", "customer_state", "product_category_name", "all_months", "all_states", "all_categories")
        .agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint" if n in CUBE_SUMS[:2] else REVENUE_TYPE).alias(n)
               for n in CUBE_SUMS])
    )


def products_bought_together(raw_items: DataFrame) -> DataFrame:
    """Pairs of products found in one order, with how often, and how much more often than chance (``lift``).

    Lines without an order or product id are left out.  The work grows with the
    pairs that orders really hold: each order's distinct products are joined with
    each other.
    """
    order, item = trimmed("order_id"), trimmed("product_id")
    bought = raw_items.select(order.alias("order_id"), item.alias("product_id")).where(
        "order_id != '' AND product_id != ''").distinct()
    sold = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    orders = bought.select("order_id").distinct().agg(F.count(F.lit(1))).scalar()
    a = bought.withColumnRenamed("product_id", "product_id_a")
    b = bought.withColumnRenamed("product_id", "product_id_b")
    pairs = a.join(b, "order_id").where("product_id_a < product_id_b").groupBy("product_id_a", "product_id_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(
            F.col("product_id").alias(f"product_id_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_id_{side}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def product_abc_classes(raw_items: DataFrame) -> DataFrame:
    """Every sold product's revenue rank, running share of all revenue, and class A, B or C.

    Products are put in order by ranges, one task each; a range starts where the
    ranges before it end, so no task sees all products.  The ranges are stored
    first, because running them again could cut them elsewhere.
    """
    ranking = [F.desc("product_revenue"), F.asc("product_id")]
    ranged = (
        raw_items.groupBy(trimmed("product_id").alias("product_id")).agg(
            F.count(F.lit(1)).alias("items_sold"),
            F.coalesce(F.sum(parse_amount("price")), F.lit(0)).cast("decimal(20,2)").alias("product_revenue"))
        .repartitionByRange(*ranking).withColumn("_range", F.spark_partition_id()).checkpoint()
    )
    everything = Window.partitionBy(F.lit(0))
    earlier = everything.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"), F.sum("product_revenue").alias("_sum")).select(
        "_range",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_ranked"),
        F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_sum").over(everything).alias("_total"),
    )
    inside = Window.partitionBy("_range").orderBy(*ranking).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.join(ranges, "_range").select(
        "product_id", "items_sold", "product_revenue", "_total",
        (F.col("_ranked") + F.row_number().over(inside)).alias("revenue_rank"),
        (F.col("_before") + F.sum("product_revenue").over(inside)).alias("_upto"),
    )
    better = F.col("_upto") - F.col("product_revenue")
    abc = F.lit(LAST_CLASS)
    for name, percent in reversed(CLASS_BOUNDS):
        abc = F.when(better * 100 < F.col("_total") * percent, F.lit(name)).otherwise(abc)
    share = F.when(F.col("_total") != 0, F.col("_upto").cast("double") / F.col("_total").cast("double"))
    return ranked.select("product_id", "items_sold", "product_revenue", "revenue_rank",
                         share.alias("cumulative_share"), abc.alias("abc_class"))
