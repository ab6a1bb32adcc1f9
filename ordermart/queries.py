"""Ready-to-run jobs: each takes a session and the folder holding the raw tables.

Every function reads ``raw_orders``, ``raw_order_items``, ``raw_customers`` and
``raw_products`` (as ``<name>.parquet``) from ``folder``, builds the warehouse
tables it needs lazily and returns the report as a DataFrame; the functions in
``plans``, ``operators`` and ``schemas`` describe the columns.  Nothing is collected: the caller
decides whether to show, write or count the result.  Jobs that store tables
write them under a fresh folder inside the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators import dimensions, facts, joins, reextracts
from ordermart.plans import corrections, deliveries, kpis, products, quality, sales
from ordermart.plans import warehouse as wh
from ordermart.session import run_folder
from ordermart.sources import layout
from ordermart.sources.tables import read_parquet_table, read_raw_tables
from ordermart.sources.warehouse import Warehouse


class _Star:
    """Lazy warehouse tables over the raw tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def raw(self, name: str) -> DataFrame:
        return read_parquet_table(self.spark, self.folder, name)

    @property
    def fact(self) -> DataFrame:
        return facts.fact_orders(self.raw("raw_orders"), self.raw("raw_order_items"))

    @property
    def customers(self) -> DataFrame:
        return dimensions.dim_customers(self.raw("raw_customers"))

    @property
    def products(self) -> DataFrame:
        return dimensions.dim_products(self.raw("raw_products"))

    @property
    def dates(self) -> DataFrame:
        return dimensions.dim_date(self.raw("raw_orders"))

    # Reports over the fact take the calendar built from the same raw orders;
    # ``None`` tells them to compute its attributes from the purchase date
    # instead of joining (see ``operators.joins.with_dates``).
    own_calendar = None


# Warehouse tables -----------------------------------------------------------

def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact: one row per raw order row with trimmed ids and status, five parsed timestamps, the purchase date and zero-filled item count and revenue."""
    return _Star(spark, folder).fact


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The customer dimension: every raw customer row with all five columns trimmed."""
    return _Star(spark, folder).customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension: trimmed id, category with blanks as NULL, whole-number counts and two-place measures."""
    return _Star(spark, folder).products


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension: one row of calendar attributes per day with at least one parsed purchase."""
    return _Star(spark, folder).dates


def order_revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Raw items rolled up per trimmed order id: item rows, product, freight and total revenue (NULL when nothing parses)."""
    return facts.order_revenue_rollup(_Star(spark, folder).raw("raw_order_items"))


def order_revenue_rollup_untrimmed(spark: SparkSession, folder: str) -> DataFrame:
    """The same rollup grouped on the order id exactly as stored, showing how padding splits an order."""
    return facts.order_revenue_rollup(_Star(spark, folder).raw("raw_order_items"), trim_key=False)


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per order line with its revenue and the earliest purchase date of its order."""
    s = _Star(spark, folder)
    return facts.fact_order_items(s.raw("raw_order_items"), s.raw("raw_orders"))


def current_fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact with one row per order, from the latest extract of each order and order line."""
    s = _Star(spark, folder)
    return reextracts.current_fact_orders(s.raw("raw_orders"), s.raw("raw_order_items"))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """The periods in which each order kept its status, by the times it was extracted."""
    return reextracts.order_status_history(_Star(spark, folder).raw("raw_orders"))


def order_change_feed(spark: SparkSession, folder: str, since: str = "2021-07-01") -> DataFrame:
    """Orders that rows extracted since a time added or changed, with the columns that changed."""
    s = _Star(spark, folder)
    return reextracts.order_change_feed(s.raw("raw_orders"), s.raw("raw_order_items"), since)


def orders_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with the person, city and state of their customer id; unmatched rows keep NULLs."""
    s = _Star(spark, folder)
    return joins.orders_with_customers(s.fact, s.customers)


def orders_with_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with the year, month and day names of their purchase date."""
    s = _Star(spark, folder)
    return joins.orders_with_dates(s.fact, s.own_calendar)


def items_with_products(spark: SparkSession, folder: str) -> DataFrame:
    """Raw items with trimmed ids, parsed price and their product's category."""
    s = _Star(spark, folder)
    return joins.items_with_products(s.raw("raw_order_items"), s.products)


def preview_calendar(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first hundred calendar rows in date order, for a visual check."""
    return quality.preview(_Star(spark, folder).dates, n, "date_key")


# KPI reports ----------------------------------------------------------------

def business_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row: distinct orders, revenue, revenue per distinct order, first and last purchase date."""
    return kpis.business_summary(_Star(spark, folder).fact)


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The business summary plus revenue per fact row beside revenue per distinct order."""
    return kpis.executive_summary(_Star(spark, folder).fact)


def revenue_totals(spark: SparkSession, folder: str) -> DataFrame:
    """One row: total product, freight and overall revenue across the fact."""
    return kpis.revenue_totals(_Star(spark, folder).fact)


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue over every status per distinct order, at five places."""
    return kpis.average_order_value(_Star(spark, folder).fact)


def delivered_aov(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of delivered rows per distinct delivered order, at five places."""
    return kpis.delivered_aov(_Star(spark, folder).fact)


def revenue_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows, revenue and revenue per row for each exact order status, most rows first."""
    return kpis.revenue_by_status(_Star(spark, folder).fact)


def aov_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per fact row for each order status at eight places."""
    return kpis.aov_by_status(_Star(spark, folder).fact)


def delivered_split(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows, revenue and revenue per row for delivered orders against all others."""
    return kpis.delivered_split(_Star(spark, folder).fact)


def aov_precision_check(spark: SparkSession, folder: str) -> DataFrame:
    """Overall and delivered averages at two, five and eight places with the delivered share of orders."""
    return kpis.aov_precision_check(_Star(spark, folder).fact)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, revenue and revenue per row for each purchase month, in month order."""
    s = _Star(spark, folder)
    return kpis.monthly_revenue(s.fact, s.own_calendar)


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, revenue and revenue per row for each purchase day, in day order."""
    return kpis.daily_revenue(_Star(spark, folder).fact)


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, revenue and revenue per row for each customer state, highest revenue first."""
    s = _Star(spark, folder)
    return kpis.revenue_by_state(s.fact, s.customers)


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, revenue and revenue per row for each weekday of purchase, highest revenue first."""
    s = _Star(spark, folder)
    return kpis.revenue_by_weekday(s.fact, s.own_calendar)


def monthly_state_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, revenue and revenue per row for each purchase month and customer state."""
    s = _Star(spark, folder)
    return kpis.monthly_state_revenue(s.fact, s.own_calendar, s.customers)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty product categories with the highest product revenue, with items sold."""
    s = _Star(spark, folder)
    return kpis.top_categories(s.raw("raw_order_items"), s.products)


def category_revenue_all(spark: SparkSession, folder: str) -> DataFrame:
    """Items sold and product revenue for every product category, highest revenue first."""
    s = _Star(spark, folder)
    return kpis.category_revenue_all(s.raw("raw_order_items"), s.products)


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Items sold and product revenue for each purchase month and product category."""
    s = _Star(spark, folder)
    return sales.category_monthly_revenue(s.raw("raw_order_items"), s.raw("raw_orders"), s.products)


def category_revenue_forecast(spark: SparkSession, folder: str, start: str = "2021-10-01") -> DataFrame:
    """Every category's predicted revenue for the three months from a month on, beside what was sold."""
    s = _Star(spark, folder)
    return sales.category_revenue_forecast(s.raw("raw_order_items"), s.raw("raw_orders"), s.products, start)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Items, orders and revenue by purchase month, customer state and category, with all subtotals."""
    s = _Star(spark, folder)
    return sales.sales_cube(s.raw("raw_order_items"), s.raw("raw_orders"), s.customers, s.products)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every pair of products found in one order, with how often and how much more often than chance."""
    return sales.products_bought_together(_Star(spark, folder).raw("raw_order_items"))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every sold product's revenue rank, running share of all revenue and class A, B or C."""
    return sales.product_abc_classes(_Star(spark, folder).raw("raw_order_items"))


def product_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every sold order line with the price at its product's previous sale."""
    s = _Star(spark, folder)
    return products.product_price_changes(s.raw("raw_order_items"), s.raw("raw_orders"))


def product_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Every product's importance in the network of products bought together."""
    return products.product_importance(_Star(spark, folder).raw("raw_order_items"))


def orders_in_transit(spark: SparkSession, folder: str) -> DataFrame:
    """Orders handed over, arrived and on their way for every day."""
    return deliveries.orders_in_transit(_Star(spark, folder).raw("raw_orders"))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty people with the highest revenue, with distinct orders and revenue per row."""
    s = _Star(spark, folder)
    return kpis.top_customers(s.fact, s.customers)


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """One row: people, people with more than one distinct order, and their share in percent."""
    s = _Star(spark, folder)
    return kpis.repeat_customer_rate(s.fact, s.customers)


def customer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """People with exactly one distinct order against all others."""
    s = _Star(spark, folder)
    return kpis.customer_retention(s.fact, s.customers)


def customer_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Last purchase, recency, frequency and monetary value of the twenty people who spent most."""
    s = _Star(spark, folder)
    return kpis.customer_rfm(s.fact, s.customers)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency, monetary value and spend tier of the fifty people who spent most."""
    s = _Star(spark, folder)
    return kpis.customer_segments(s.fact, s.customers)


def customer_rfm_all(spark: SparkSession, folder: str) -> DataFrame:
    """Last purchase, recency, frequency, monetary value and spend tier of every person."""
    s = _Star(spark, folder)
    return kpis.customer_rfm_all(s.fact, s.customers)


def segment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """People and their summed spend in each spend tier."""
    s = _Star(spark, folder)
    return kpis.segment_counts(s.fact, s.customers)


def customer_personas(spark: SparkSession, folder: str) -> DataFrame:
    """A behavioural persona for every person from frequency, recency and spend."""
    s = _Star(spark, folder)
    return kpis.customer_personas(s.fact, s.customers)


def persona_summary(spark: SparkSession, folder: str) -> DataFrame:
    """People, summed spend and revenue per row for each behavioural persona, largest first."""
    s = _Star(spark, folder)
    return kpis.persona_summary(s.fact, s.customers)


def approx_monthly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders per purchase month (HyperLogLog, about 1% error) beside exact revenue."""
    s = _Star(spark, folder)
    return kpis.approx_monthly_orders(s.fact, s.own_calendar)


def approx_customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct people per customer state (HyperLogLog, about 1% error)."""
    s = _Star(spark, folder)
    return kpis.approx_customers_by_state(s.fact, s.customers)


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered orders, mean days to delivery and late deliveries for each purchase month."""
    s = _Star(spark, folder)
    return kpis.delivery_performance(s.fact, s.own_calendar)


def seller_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Items sold, distinct orders and product and freight revenue per seller, top sellers first."""
    return kpis.seller_revenue(_Star(spark, folder).raw("raw_order_items"))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """People of each first-purchase month cohort active in each later month, with the share."""
    s = _Star(spark, folder)
    return kpis.cohort_retention(s.fact, s.customers)


def city_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """City names that are one character away from a more common one in the same state."""
    return corrections.city_spelling_variants(_Star(spark, folder).raw("raw_customers"))


# Quality checks -------------------------------------------------------------

def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The five warehouse checks as (check, violations) rows, zeros included."""
    s = _Star(spark, folder)
    return quality.quality_report(s.fact, s.customers, s.dates)


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows beside fact rows, which are always equal."""
    s = _Star(spark, folder)
    return quality.reconcile_counts(s.raw("raw_orders"), s.fact)


def duplicate_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids on more than one fact row, with their row count."""
    return quality.duplicate_keys(_Star(spark, folder).fact.select("order_id"), "order_id")


def duplicate_customer_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Customer ids on more than one customer dimension row, with their row count."""
    return quality.duplicate_keys(_Star(spark, folder).customers.select("customer_id"), "customer_id")


def duplicate_product_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Product ids on more than one product dimension row, with their row count."""
    return quality.duplicate_keys(_Star(spark, folder).products.select("product_id"), "product_id")


def product_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Products and the missing category and size values left after cleaning."""
    return quality.product_null_profile(_Star(spark, folder).products)


def date_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day of the calendar dimension."""
    return quality.date_coverage(_Star(spark, folder).dates)


def negative_revenue_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose total revenue is below zero."""
    return quality.negative_revenue_orders(_Star(spark, folder).fact)


def missing_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows without a purchase date."""
    return quality.missing_order_dates(_Star(spark, folder).fact)


def missing_customer_joins(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose customer id has no customer dimension row."""
    s = _Star(spark, folder)
    return quality.missing_customer_joins(s.fact, s.customers)


def missing_date_joins(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose purchase date has no calendar row, undated rows included."""
    s = _Star(spark, folder)
    return quality.missing_date_joins(s.fact, s.dates)


def raw_blank_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Blank and NULL counts for every text column of the four raw tables."""
    return quality.raw_blank_profile(read_raw_tables(spark, folder))


def bad_timestamp_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order timestamps that are present but do not parse, one row per value."""
    return quality.bad_timestamp_rows(_Star(spark, folder).raw("raw_orders"))


def bad_amount_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw prices and freights that are present but not valid amounts, one row per value."""
    return quality.bad_amount_rows(_Star(spark, folder).raw("raw_order_items"))


def unknown_product_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose trimmed product id is not in the product extract."""
    s = _Star(spark, folder)
    return quality.unknown_product_items(s.raw("raw_order_items"), s.raw("raw_products"))


def items_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Items whose trimmed order id is not in the order extract, with their parsed price."""
    s = _Star(spark, folder)
    return quality.items_without_orders(s.raw("raw_order_items"), s.raw("raw_orders"))


# Stored tables --------------------------------------------------------------

def _scratch_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A warehouse of this run alone, so that no existing namespace is touched."""
    folder = run_folder(spark, job)
    return Warehouse(spark, folder, f"{job}_{folder.rsplit('/', 1)[1]}")


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema into a fresh namespace; stored row counts per table."""
    target = _scratch_warehouse(spark, "build_warehouse")
    return wh.build_warehouse(read_raw_tables(spark, folder), target)


def build_warehouse_with_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema into a fresh namespace; rows and distinct values per indexed column."""
    target = _scratch_warehouse(spark, "build_warehouse_with_layout")
    wh.build_warehouse(read_raw_tables(spark, folder), target)
    return wh.indexed_columns(target)


def strict_warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema only if every typed value parses; malformed values per typed column."""
    return wh.strict_warehouse_build(read_raw_tables(spark, folder), _scratch_warehouse(spark, "strict_warehouse_build"))


def write_fact_with_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact split by purchase month and sorted for lookups; read it back."""
    path = f"{run_folder(spark, 'write_fact_with_layout')}/fact_orders"
    layout.write_fact_with_layout(_Star(spark, folder).fact, path)
    return layout.read_fact_with_layout(spark, path)


def kpi_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the warehouse, then run and store every KPI report from it."""
    target = _scratch_warehouse(spark, "kpi_analysis_run")
    raw = read_raw_tables(spark, folder)
    wh.land_raw_tables(raw, target).collect()
    wh.build_warehouse(target.tables(list(raw)), target).collect()
    return wh.kpi_analysis_run(target, f"{target.namespace}_reports")

