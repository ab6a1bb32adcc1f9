"""Revenue and customer KPI reports over the star schema.

Every report is a function of warehouse DataFrames (the order fact, the
customer and calendar dimensions, or the raw items with the product dimension)
that returns a DataFrame.  Revenue covers every order status unless a report
says otherwise, orders without items count with revenue 0, and all averages are
exact quotients rounded half away from zero (see ``functions.measures.ratio``).

Reports by calendar attributes take the calendar dimension, or ``None`` for
the calendar of the fact's own purchase dates, whose attributes are then
computed from the date itself (see ``operators.joins.with_dates``).

Two kinds of order count appear:
``total_orders`` is a count of distinct order ids in the summaries, trends and
customer reports, and a count of fact rows in the per-status reports.  They
differ when an order id repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.cleaning import parse_amount, trimmed
from ordermart.functions.measures import REVENUE_TYPE, order_metrics, ratio, spend_tier
from ordermart.operators.customers import customer_history
from ordermart.operators.joins import with_customers, with_dates

DELIVERED = "delivered"


def _per_order(fact: DataFrame, delivered_status: str = DELIVERED) -> DataFrame:
    """Fact reduced to one row per order id, keeping what the summaries need."""
    is_delivered = F.col("order_status") == F.lit(delivered_status)
    return fact.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_revenue").alias("revenue"),
        F.sum(F.when(is_delivered, F.col("total_revenue"))).alias("delivered_revenue"),
        F.max(F.coalesce(is_delivered, F.lit(False))).alias("delivered"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
    )


def business_summary(fact: DataFrame) -> DataFrame:
    """Distinct orders, revenue, average per distinct order, first and last purchase day."""
    return executive_summary(fact).drop("avg_order_value")


def executive_summary(fact: DataFrame) -> DataFrame:
    """The business summary plus the average per fact row beside the per-order one."""
    totals = _per_order(fact).agg(
        F.count("order_id").alias("total_orders"),
        F.sum("revenue").cast(REVENUE_TYPE).alias("total_revenue"),
        F.sum("rows").alias("rows"),
        F.min("first_date").alias("first_order_date"),
        F.max("last_date").alias("last_order_date"),
    )
    return totals.select(
        "total_orders",
        "total_revenue",
        ratio("total_revenue", "total_orders", 2).alias("aov"),
        ratio("total_revenue", "rows", 2).alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
    )


def revenue_totals(fact: DataFrame) -> DataFrame:
    """Total product, freight and overall revenue, for reconciling the measures."""
    return fact.agg(
        F.sum("product_revenue").cast(REVENUE_TYPE).alias("total_product_revenue"),
        F.sum("freight_revenue").cast(REVENUE_TYPE).alias("total_freight_revenue"),
        F.sum("total_revenue").cast(REVENUE_TYPE).alias("total_revenue"),
    )


def average_order_value(fact: DataFrame, dp: int = 5) -> DataFrame:
    """Revenue over all statuses divided by distinct orders."""
    t = _per_order(fact).agg(F.sum("revenue").alias("r"), F.count("order_id").alias("n"))
    return t.select(ratio("r", "n", dp).alias("aov"))


def delivered_aov(fact: DataFrame, status: str = DELIVERED, dp: int = 5) -> DataFrame:
    """The average order value of one exact status (trimmed; case and tabs matter)."""
    t = _per_order(fact.where(F.col("order_status") == F.lit(status))).agg(
        F.sum("revenue").alias("r"), F.count("order_id").alias("n")
    )
    return t.select(ratio("r", "n", dp).alias("delivered_aov"))


def aov_precision_check(fact: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Overall and delivered AOV at 2, 5 and 8 places, with the delivered share."""
    t = _per_order(fact, status).agg(
        F.sum("revenue").alias("r"),
        F.count("order_id").alias("n"),
        F.sum("delivered_revenue").alias("dr"),
        F.count(F.when(F.col("delivered"), F.col("order_id"))).alias("dn"),
    )
    return t.select(
        *[ratio("r", "n", dp).alias(f"aov_{dp}") for dp in (2, 5, 8)],
        *[ratio("dr", "dn", dp).alias(f"delivered_aov_{dp}") for dp in (2, 5, 8)],
        ratio(F.col("dn") * F.lit(100), "n", 2, num_scale=0).alias("delivered_share_pct"),
    )


def _status_metrics(fact: DataFrame, key, dp: int) -> DataFrame:
    return fact.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("total_revenue").cast(REVENUE_TYPE).alias("total_revenue"),
    ).withColumn("avg_order_value", ratio("total_revenue", "total_orders", dp))


def revenue_by_status(fact: DataFrame, dp: int = 5) -> DataFrame:
    """Fact rows, revenue and row average per exact order status, most rows first."""
    return _status_metrics(fact, "order_status", dp).orderBy(
        F.desc("total_orders"), F.asc_nulls_first("order_status")
    )


def aov_by_status(fact: DataFrame, dp: int = 8) -> DataFrame:
    """Row average per order status at 8 places, to expose what rounding hides."""
    return revenue_by_status(fact, dp).select("order_status", "total_orders", "avg_order_value")


def delivered_split(fact: DataFrame, status: str = DELIVERED, dp: int = 5) -> DataFrame:
    """Delivered orders against all others (NULL status included)."""
    group = (
        F.when(F.col("order_status") == F.lit(status), F.lit("delivered"))
        .otherwise(F.lit("not_delivered"))
        .alias("status_group")
    )
    return _status_metrics(fact, group, dp)


def monthly_revenue(fact: DataFrame, dates: DataFrame | None) -> DataFrame:
    """Order metrics per calendar month; undated orders form the NULL month."""
    keys = ["year", "month", "month_name"]
    return order_metrics(with_dates(fact, dates, keys), keys).orderBy(
        F.asc_nulls_first("year"), F.asc_nulls_first("month")
    )


def daily_revenue(fact: DataFrame) -> DataFrame:
    """Order metrics per purchase day, the finest grain of the trend."""
    return order_metrics(fact, ["order_date"]).orderBy(F.asc_nulls_first("order_date"))


def revenue_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Order metrics per customer state, highest revenue first."""
    joined = with_customers(fact, customers, ["customer_state"])
    return order_metrics(joined, ["customer_state"]).orderBy(
        F.desc("total_revenue"), F.asc_nulls_first("customer_state")
    )


def revenue_by_weekday(fact: DataFrame, dates: DataFrame | None) -> DataFrame:
    """Order metrics per day of the week of purchase, highest revenue first."""
    joined = with_dates(fact, dates, ["day_name"])
    return order_metrics(joined, ["day_name"]).orderBy(
        F.desc("total_revenue"), F.asc_nulls_first("day_name")
    )


def monthly_state_revenue(fact: DataFrame, dates: DataFrame | None, customers: DataFrame) -> DataFrame:
    """Order metrics per calendar month and customer state."""
    joined = with_customers(with_dates(fact, dates, ["year", "month"]), customers, ["customer_state"])
    return order_metrics(joined, ["year", "month", "customer_state"]).orderBy(
        F.asc_nulls_first("year"), F.asc_nulls_first("month"), F.asc_nulls_first("customer_state")
    )


def category_revenue(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Items sold and product revenue (price only) per product category, every category.

    Items are first summed per trimmed product id, so a best-selling product that
    carries a large share of all lines is combined inside each map task and
    reaches the product join as one row per task.  The join then multiplies each
    per-product sum by the product rows with that id, exactly as joining every
    item would.  Blank categories and unknown products share the NULL group.
    """
    per_product = (
        raw_items.select(trimmed("product_id").alias("product_id"), parse_amount("price").alias("price"))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"))
    )
    joined = per_product.join(
        products.select("product_id", "product_category_name"), "product_id", "left"
    )
    return joined.groupBy("product_category_name").agg(
        F.sum("items").alias("total_items_sold"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_product_revenue"),
    )


def category_revenue_all(raw_items: DataFrame, products: DataFrame) -> DataFrame:
    """Every category, highest product revenue first."""
    return category_revenue(raw_items, products).orderBy(
        F.desc_nulls_last("total_product_revenue"), F.asc_nulls_first("product_category_name")
    )


def top_categories(raw_items: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` categories with the highest product revenue; NULL revenue ranks lowest."""
    return category_revenue_all(raw_items, products).limit(n)


def _top(df: DataFrame, measure: str, n: int | None) -> DataFrame:
    ordered = df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_first("customer_unique_id"))
    return ordered if n is None else ordered.limit(n)


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` people with the highest revenue, with distinct orders and row average."""
    h = customer_history(fact, customers).select(
        "customer_unique_id",
        F.col("frequency").alias("total_orders"),
        "total_revenue",
        "avg_order_value",
    )
    return _top(h, "total_revenue", n)


def repeat_customer_rate(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """People, people with more than one distinct order, and their share in percent."""
    t = customer_history(fact, customers).agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("frequency") > 1).alias("repeat_customers"),
    )
    return t.select(
        "total_customers",
        "repeat_customers",
        ratio(F.col("repeat_customers") * F.lit(100), "total_customers", 2, num_scale=0).alias(
            "repeat_customer_rate_pct"
        ),
    )


def customer_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """People with exactly one distinct order against all others."""
    kind = (
        F.when(F.col("frequency") == 1, F.lit("One-time Customer"))
        .otherwise(F.lit("Repeat Customer"))
        .alias("customer_type")
    )
    return customer_history(fact, customers).groupBy(kind).agg(
        F.count(F.lit(1)).alias("total_customers")
    )


def customer_rfm_all(fact: DataFrame, customers: DataFrame, tiers=None) -> DataFrame:
    """Recency, frequency, monetary value and spend tier for every person."""
    h = customer_history(fact, customers)
    tier = spend_tier("monetary") if tiers is None else spend_tier("monetary", tiers)
    return h.select(
        "customer_unique_id",
        "last_order_date",
        "recency_days",
        "frequency",
        "monetary",
        tier.alias("customer_segment"),
    )


def customer_rfm(fact: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """Recency, frequency and monetary value of the ``n`` people who spent most."""
    h = customer_history(fact, customers).select(
        "customer_unique_id", "last_order_date", "recency_days", "frequency", "monetary"
    )
    return _top(h, "monetary", n)


def customer_segments(fact: DataFrame, customers: DataFrame, n: int | None = 50, tiers=None) -> DataFrame:
    """Spend tier with recency, frequency and monetary value of the ``n`` top spenders."""
    rfm = customer_rfm_all(fact, customers, tiers).drop("last_order_date")
    return _top(rfm, "monetary", n)


def segment_counts(fact: DataFrame, customers: DataFrame, tiers=None) -> DataFrame:
    """People and their summed spend per spend tier."""
    return (
        customer_rfm_all(fact, customers, tiers)
        .groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("total_customers"),
            F.sum("monetary").cast("decimal(38,2)").alias("total_monetary"),
        )
    )


def approx_monthly_orders(fact: DataFrame, dates: DataFrame | None, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct orders per month (HyperLogLog++) beside exact revenue.

    The estimate needs one shuffle of fixed-size sketches instead of the order-id
    shuffle an exact distinct count takes; at ``rsd=0.01`` its error is about 1%.
    """
    joined = with_dates(fact, dates, ["year", "month"])
    return joined.groupBy("year", "month").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("approx_orders"),
        F.sum("total_revenue").cast(REVENUE_TYPE).alias("total_revenue"),
    )


def approx_customers_by_state(fact: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct people per customer state (HyperLogLog++)."""
    joined = with_customers(fact, customers, ["customer_unique_id", "customer_state"])
    return joined.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_customers")
    )


# Behavioural personas, checked in this order; the first that matches applies.
PERSONAS = [
    ("Unattributed", "orders whose customer id has no customer row"),
    ("Champion", "two or more orders, the last within 180 days, spend in the top tier"),
    ("Loyal", "two or more orders, the last within 180 days"),
    ("Lapsing Regular", "two or more orders, the last more than 180 days ago"),
    ("Big Spender", "one order with spend in the top tier"),
    ("Newcomer", "one order within the last 90 days"),
    ("Dormant", "one order more than 365 days ago"),
    ("Occasional", "one order, none of the above"),
    ("Undated", "no dated purchase"),
]


def _with_persona(h: DataFrame, recent_days: int, new_days: int, dormant_days: int, tiers) -> DataFrame:
    """The per-person history with its ``persona`` column (rules in ``PERSONAS``)."""
    top = spend_tier("monetary") if tiers is None else spend_tier("monetary", tiers)
    top_label = (tiers or [(1000, "High Value")])[0][1]
    high = top == F.lit(top_label)
    freq, rec = F.col("frequency"), F.col("recency_days")
    persona = (
        F.when(F.col("customer_unique_id").isNull(), F.lit("Unattributed"))
        .when(rec.isNull(), F.lit("Undated"))
        .when((freq >= 2) & (rec <= recent_days) & high, F.lit("Champion"))
        .when((freq >= 2) & (rec <= recent_days), F.lit("Loyal"))
        .when(freq >= 2, F.lit("Lapsing Regular"))
        .when(high, F.lit("Big Spender"))
        .when(rec <= new_days, F.lit("Newcomer"))
        .when(rec > dormant_days, F.lit("Dormant"))
        .otherwise(F.lit("Occasional"))
    )
    return h.withColumn("persona", persona)


def _known_people(customers: DataFrame) -> DataFrame:
    """Customers whose blank person id is NULL: the unknown are not one person."""
    person = F.col("customer_unique_id")
    return customers.withColumn("customer_unique_id", F.when(person != "", person))


def customer_personas(fact: DataFrame, customers: DataFrame, recent_days: int = 180,
                      new_days: int = 90, dormant_days: int = 365, tiers=None) -> DataFrame:
    """Assign each person a behavioural persona from frequency, recency and spend.

    Recency is measured against the latest purchase in the data, so a persona
    does not drift with the day the job runs.  The top spend tier uses the same
    bounds as the spend segments.
    """
    h = _with_persona(customer_history(fact, _known_people(customers)), recent_days, new_days, dormant_days, tiers)
    return h.select(
        "customer_unique_id",
        "frequency",
        "monetary",
        "avg_order_value",
        "recency_days",
        F.datediff("last_order_date", "first_order_date").alias("tenure_days"),
        "persona",
    )


def persona_summary(fact: DataFrame, customers: DataFrame, recent_days: int = 180,
                    new_days: int = 90, dormant_days: int = 365, tiers=None) -> DataFrame:
    """People, summed spend and revenue per joined row for each behavioural persona."""
    h = _with_persona(customer_history(fact, _known_people(customers)), recent_days, new_days, dormant_days, tiers)
    totals = h.groupBy("persona").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("monetary").cast("decimal(38,2)").alias("total_monetary"),
        F.sum("total_revenue").alias("_revenue"),
        F.sum("joined_rows").alias("_rows"),
    )
    return totals.select(
        "persona",
        "total_customers",
        "total_monetary",
        ratio("_revenue", "_rows", 2).alias("avg_order_value"),
    ).orderBy(F.desc("total_customers"), F.asc("persona"))


def delivery_performance(fact: DataFrame, dates: DataFrame | None, status: str = DELIVERED) -> DataFrame:
    """Delivery speed and lateness of delivered orders per purchase month.

    Counts orders with the exact delivered status and both a purchase and a
    customer delivery time, each once however many fact rows it has.
    ``avg_delivery_days`` is the mean number of calendar days from purchase to the
    order's last delivery; an order is late when any of its deliveries lands on a
    later day than estimated.
    """
    delivered = fact.where(
        (F.col("order_status") == F.lit(status))
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        "order_date",
        F.datediff(F.col("order_delivered_customer_date").cast("date"), F.col("order_date")).alias("days"),
        (F.col("order_delivered_customer_date").cast("date")
         > F.col("order_estimated_delivery_date").cast("date")).alias("late"),
    )
    joined = with_dates(delivered, dates, ["year", "month"])
    per_order = joined.groupBy("year", "month", "order_id").agg(
        F.max("days").alias("days"), F.bool_or("late").alias("late"),
    )
    totals = per_order.groupBy("year", "month").agg(
        F.count("order_id").alias("delivered_orders"),
        F.sum("days").alias("days"),
        F.count_if("late").alias("late_deliveries"),
    )
    return totals.select(
        "year",
        "month",
        "delivered_orders",
        ratio("days", "delivered_orders", 2, num_scale=0).alias("avg_delivery_days"),
        "late_deliveries",
        ratio(F.col("late_deliveries") * F.lit(100), "delivered_orders", 2, num_scale=0).alias("late_share_pct"),
    ).orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month"))


def seller_revenue(raw_items: DataFrame) -> DataFrame:
    """Items sold, distinct orders and product and freight revenue per seller.

    Lines are first reduced per (seller, order), so a seller carrying a large
    share of all lines is spread over many tasks by order id and combined
    map-side before its single output row is formed.
    """
    items = raw_items.select(
        trimmed("seller_id").alias("seller_id"),
        trimmed("order_id").alias("order_id"),
        parse_amount("price").alias("price"),
        parse_amount("freight_value").alias("freight_value"),
    )
    per_order = items.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
    )
    return per_order.groupBy("seller_id").agg(
        F.sum("items").alias("items_sold"),
        F.count("order_id").alias("total_orders"),
        F.sum("price").cast("decimal(20,2)").alias("product_revenue"),
        F.sum("freight").cast("decimal(20,2)").alias("freight_revenue"),
    ).orderBy(F.desc_nulls_last("product_revenue"), F.asc_nulls_first("seller_id"))


def cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each first-purchase cohort that buys again in each later month.

    People are grouped by the month of their first dated purchase; for every
    month since then, ``active_customers`` counts the people of the cohort with
    at least one purchase in it.  Orders without a customer row or without a
    date belong to no person or month and are left out.  Activity is reduced to
    one row per (person, month) before anything else, so a person with a very
    large share of the orders adds at most one row per month.
    """
    joined = with_customers(
        fact.select("customer_id", "order_date"), _known_people(customers), ["customer_unique_id"])
    active = (
        joined.where(F.col("customer_unique_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_unique_id", F.trunc("order_date", "month").alias("activity_month"))
        .distinct()
    )
    first = active.groupBy("customer_unique_id").agg(F.min("activity_month").alias("cohort_month"))
    cohorts = active.join(first, "customer_unique_id").select(
        "cohort_month",
        F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
    )
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = cohorts.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        ratio(F.col("active_customers") * F.lit(100), "cohort_size", 2, num_scale=0).alias("retention_pct"),
    ).orderBy("cohort_month", "months_since")

