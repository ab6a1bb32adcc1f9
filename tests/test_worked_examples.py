"""Reports on a tiny set of extracts, with expected values worked out by hand.

Every row is made up for the test.  Order o1 was extracted twice, with another
status, and so was its first line, with another price.  Product p3, customer c9
and order o8 have no row of their own.
"""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from ordermart.operators import dimensions, facts, joins, reextracts
from ordermart.plans import kpis, quality, sales
from ordermart.plans import warehouse as wh
from ordermart.schemas import RAW_REQUIRED_COLUMNS
from ordermart.session import run_folder
from ordermart.sources.warehouse import Warehouse

JAN6, JAN16, FEB18, MAR1 = datetime(2021, 1, 6), datetime(2021, 1, 16), datetime(2021, 2, 18), datetime(2021, 3, 1)
JAN5, FEB7 = date(2021, 1, 5), date(2021, 2, 7)
ORDERS = [
    ("o1", "c1", "shipped", "05/01/2021 10:00", "", "", "", "20/01/2021 00:00", JAN6),
    ("o1 ", "c1", "delivered", "05/01/2021 10:00", "", "", "15/01/2021 09:00", "20/01/2021 00:00", JAN16),
    ("o2", "c2", "delivered", "7/2/2021 8:05", "soon", "", "17/02/2021 10:00", "15/02/2021 00:00", FEB18),
    ("o3", "c9", "canceled", "", "", "", "", "", MAR1),
]
ITEMS = [
    ("o1", "1", "p1", "s1", "10/01/2021 00:00", "10.00", "1.00", JAN6),
    ("o1", "1", "p1", "s1", "10/01/2021 00:00", "12.00", "1.00", JAN16),
    ("o1", "2", " p2", "s2", "", "30.00", "2.00", JAN6),
    ("o2", "1", "p1", "s1", "", "5,50", "3.00", FEB18),
    ("o2", "2", "p3", "s2", "", "8.00", "", FEB18),
    ("o8", "1", "p1", "s1", "", "100.00", "0", FEB18),
]
CUSTOMERS = [("c1", "u1", "SP", " alfa ", "01000"), ("c2", "u1", "", "beta", "1")]
PRODUCTS = [("p1", "toys", "4", "9", "1", "5", "1", "1", "1"), ("p2", " ", "", "", "", "", "", "", "")]
ITEM_COLUMNS = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]


class Tables:
    def __init__(self, spark, orders=ORDERS, items=ITEMS):
        def table(rows, columns, time=", extracted_at timestamp_ntz"):
            return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + time)

        self.raw = {
            "raw_orders": table(orders, RAW_REQUIRED_COLUMNS["raw_orders"]),
            "raw_order_items": table(items, ITEM_COLUMNS),
            "raw_customers": table(CUSTOMERS, RAW_REQUIRED_COLUMNS["raw_customers"], ""),
            "raw_products": table(PRODUCTS, RAW_REQUIRED_COLUMNS["raw_products"], ""),
        }
        self.orders, self.items = self.raw["raw_orders"], self.raw["raw_order_items"]
        self.fact = facts.fact_orders(self.orders, self.items)
        self.customers = dimensions.dim_customers(self.raw["raw_customers"])
        self.products = dimensions.dim_products(self.raw["raw_products"])
        self.dates = dimensions.dim_date(self.orders)


@pytest.fixture(scope="module")
def t(spark):
    return Tables(spark)


def ordered(df):
    return [tuple(r) for r in df.collect()]


def rows(df):
    return sorted(ordered(df), key=repr)


def same(df, want):
    assert rows(df) == sorted(want, key=repr)


def test_item_fact(t):
    same(facts.fact_order_items(t.items, t.orders).select("order_id", "order_item_id", "item_revenue", "order_date"), [
        ("o1", "1", D("11.00"), JAN5), ("o1", "1", D("13.00"), JAN5), ("o1", "2", D("32.00"), JAN5),
        ("o2", "1", None, FEB7), ("o2", "2", None, FEB7), ("o8", "1", D("100.00"), None)])


def test_star_joins(t):
    same(joins.orders_with_customers(t.fact, t.customers), [
        ("o1", JAN5, D("56.00"), "u1", "alfa", "SP")] * 2 + [
        ("o2", FEB7, D("0.00"), "u1", "beta", ""), ("o3", None, D("0.00"), None, None, None)])
    same(joins.orders_with_dates(t.fact, t.dates), [
        ("o1", JAN5, 2021, 1, "January", "Tuesday", D("56.00"))] * 2 + [
        ("o2", FEB7, 2021, 2, "February", "Sunday", D("0.00")), ("o3", None, None, None, None, None, D("0.00"))])
    same(joins.items_with_products(t.items, t.products), [
        ("o1", "p1", D("10.00"), "toys"), ("o1", "p1", D("12.00"), "toys"), ("o1", "p2", D("30.00"), None),
        ("o2", "p1", None, "toys"), ("o2", "p3", D("8.00"), None), ("o8", "p1", D("100.00"), "toys")])


def test_calendar(t):
    assert [r.date_key for r in quality.preview(t.dates, 100, "date_key").collect()] == [JAN5, FEB7]
    assert ordered(quality.date_coverage(t.dates)) == [(JAN5, FEB7)]


def test_averages(t):
    assert ordered(kpis.aov_by_status(t.fact)) == [
        ("delivered", 2, D("28.00000000")), ("canceled", 1, D("0.00000000")), ("shipped", 1, D("56.00000000"))]
    assert ordered(kpis.aov_precision_check(t.fact)) == [(
        D("37.33"), D("37.33333"), D("37.33333333"), D("28.00"), D("28.00000"), D("28.00000000"), D("66.67"))]


def test_trends(t):
    assert ordered(kpis.daily_revenue(t.fact)) == [
        (None, 1, D("0.00"), D("0.00")), (JAN5, 1, D("112.00"), D("56.00")), (FEB7, 1, D("0.00"), D("0.00"))]
    assert ordered(kpis.monthly_state_revenue(t.fact, t.dates, t.customers)) == [
        (None, None, None, 1, D("0.00"), D("0.00")), (2021, 1, "SP", 1, D("112.00"), D("56.00")),
        (2021, 2, "", 1, D("0.00"), D("0.00"))]


def test_raw_profiles_and_quarantine(t):
    blanks = {(r.table_name, r.column_name): (r.total_rows, r.blank_values, r.null_values)
              for r in quality.raw_blank_profile(t.raw).collect()}
    assert blanks["raw_order_items", "shipping_limit_date"] == (6, 4, 0)
    assert blanks["raw_products", "product_category_name"] == (2, 1, 0)
    assert ordered(quality.bad_timestamp_rows(t.orders)) == [("o2", "order_approved_at", "soon")]
    assert ordered(quality.bad_amount_rows(t.items)) == [("o2", "1", "price", "5,50")]
    assert ordered(quality.unknown_product_items(t.items, t.raw["raw_products"])) == [("o2", "2", "p3")]
    assert ordered(quality.items_without_orders(t.items, t.orders)) == [("o8", "1", "p1", D("100.00"))]


def test_quality_report(t):
    same(quality.quality_report(t.fact, t.customers, t.dates), [
        ("duplicate_order_ids", 1), ("missing_customer_joins", 1), ("missing_date_joins", 1),
        ("negative_revenue", 0), ("missing_order_dates", 1)])


def test_delivery_sellers_and_people(t):
    assert ordered(kpis.delivery_performance(t.fact, t.dates)) == [
        (2021, 1, 1, D("10.00"), 0, D("0.00")), (2021, 2, 1, D("10.00"), 1, D("100.00"))]
    assert ordered(kpis.seller_revenue(t.items)) == [
        ("s1", 4, 3, D("122.00"), D("5.00")), ("s2", 2, 2, D("38.00"), D("2.00"))]
    assert ordered(kpis.cohort_retention(t.fact, t.customers)) == [
        (date(2021, 1, 1), 0, 1, 1, D("100.00")), (date(2021, 1, 1), 1, 1, 1, D("100.00"))]
    assert ordered(kpis.persona_summary(t.fact, t.customers)) == [
        ("Loyal", 1, D("112.00"), D("37.33")), ("Unattributed", 1, D("0.00"), D("0.00"))]


def test_latest_extracts_count_once(t):
    current = reextracts.current_fact_orders(t.orders, t.items)
    same(current.select("order_id", "order_status", "total_items", "product_revenue", "freight_revenue", "total_revenue"), [
        ("o1", "delivered", 2, D("42.00"), D("3.00"), D("45.00")), ("o2", "delivered", 2, D("8.00"), D("3.00"), D("0.00")),
        ("o3", "canceled", 0, D("0.00"), D("0.00"), D("0.00"))])
    same(reextracts.order_status_history(t.orders.union(t.orders)), [
        ("o1", "shipped", JAN6, JAN16, False), ("o1", "delivered", JAN16, None, True),
        ("o2", "delivered", FEB18, None, True), ("o3", "canceled", MAR1, None, True)])


def test_sales_by_category_and_month(t):
    same(sales.category_monthly_revenue(t.items, t.orders, t.products), [
        (2021, 1, "toys", 2, D("22.00")), (2021, 1, None, 1, D("30.00")), (2021, 2, "toys", 1, None),
        (2021, 2, None, 1, D("8.00")), (None, None, "toys", 1, D("100.00"))])
    cube = {tuple(r)[:6]: tuple(r)[6:] for r in sales.sales_cube(t.items, t.orders, t.customers, t.products).collect()}
    january = date(2021, 1, 1)
    assert cube[None, None, None, True, True, True] == (6, 3, D("160.00"), D("7.00"), D("156.00"))
    assert cube[january, "SP", "toys", False, False, False] == (2, 1, D("22.00"), D("2.00"), D("24.00"))
    assert cube[january, "SP", None, False, False, True] == (3, 1, D("52.00"), D("4.00"), D("56.00"))
    assert cube[None, None, "toys", True, True, False] == (4, 3, D("122.00"), D("5.00"), D("124.00"))


def test_products(t):
    assert sorted(ordered(sales.product_abc_classes(t.items)), key=lambda r: r[3]) == [
        ("p1", 4, D("122.00"), 1, 0.7625, "A"), ("p2", 1, D("30.00"), 2, 0.95, "A"), ("p3", 1, D("8.00"), 3, 1.0, "C")]
    same(sales.products_bought_together(t.items), [("p1", "p2", 1, 3, 1, 1.0), ("p1", "p3", 1, 3, 1, 1.0)])


def test_strict_build_publishes_all_or_nothing(spark, t):
    folder = run_folder(spark, "strict")
    target = Warehouse(spark, folder, f"strict_{folder.rsplit('/', 1)[1]}")
    clean = Tables(spark, ORDERS[:2], ITEMS[:3])
    report = wh.strict_warehouse_build(clean.raw, target).collect()
    assert len(report) == 14 and all(r.published and r.malformed_values == 0 for r in report)
    refused = wh.strict_warehouse_build(t.raw, target).collect()
    assert {r.column_name for r in refused if r.malformed_values} == {"order_approved_at", "price"}
    assert not any(r.published for r in refused) and target.table("fact_orders").count() == 2


def test_stored_fact_and_customers_join_without_a_shuffle(spark, t, capsys):
    folder = run_folder(spark, "layout")
    target = Warehouse(spark, folder, f"layout_{folder.rsplit('/', 1)[1]}")
    wh.build_warehouse(t.raw, target)
    same(target.table("fact_orders"), ordered(t.fact))
    capsys.readouterr()
    fact, customers = target.table("fact_orders"), target.table("dim_customers")
    joins.with_customers(fact, customers.hint("merge")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    indexed = {(r.table_name, r.column_name): (r.row_count, r.distinct_values) for r in wh.indexed_columns(target).collect()}
    assert indexed["fact_orders", "order_id"] == (4, 3) and indexed["fact_orders", "order_date"] == (4, 2)
