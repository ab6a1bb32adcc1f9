"""Hand-checked warehouse and report values on a tiny star schema.

Every id, name and amount below is made up for the test.  The rows are chosen
to hit the traps of the cleaning rules: padded keys, an unpadded day-first
timestamp, a blank freight, a three-decimal price, unknown products and orders,
orders without items or customers, and a person with two customer ids.
"""

from datetime import date
from decimal import Decimal as D

import pytest

from ordermart.operators import dimensions, facts
from ordermart.plans import kpis, quality

ORDER_COLS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]
ITEM_COLS = ["order_id", "product_id", "price", "freight_value"]
CUSTOMER_COLS = [
    "customer_id", "customer_unique_id", "customer_state", "customer_city", "customer_zip_code_prefix",
]
PRODUCT_COLS = [
    "product_id", "product_category_name", "product_name_length", "product_description_length",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
]

CUSTOMERS = [
    (" c1 ", "u1", "SP", "campinas", "01001"),
    ("c2", "u1", "SP", "campinas", "01001"),
    ("c3", "u2", " RJ", "niteroi", "24020"),
    ("c4", "u3", "", "", ""),
    ("c5", "u4", "MG", "uberaba", "38010"),
]
PRODUCTS = [
    ("p1", "toys", "40", "300", "2", "500", "20", "10", "15"),
    ("p2", " books ", "35", "120", "1", "250.5", "22", "3", "16"),
    ("p3", "", "", "", "", "", "", "", ""),
]
ORDERS = [
    ("o1", "c1", "delivered", "23/01/2018 13:05", "23/01/2018 14:00", "25/01/2018 08:00",
     "30/01/2018 14:10", "05/02/2018 00:00"),
    ("o2", "c2", "delivered", "5/2/2018 9:05", "", "", "", ""),
    ("o3", "c3", " delivered ", "23/01/2018 23:59", "", "", "", ""),
    ("o4", "c4", "canceled", "", "", "", "", ""),
    ("o5", "c8", "processing", "04/03/2018 00:00", "", "", "", ""),
    ("o6", "c9", "unavailable", "04/03/2018 12:00", "", "", "", ""),
]
ITEMS = [
    ("o1", "p1", "100.00", "10.00"),
    (" o1", " p2 ", "50.00", "5.00"),
    ("o2", "p1", "800.00", "35.00"),
    ("o3", "p2", "480.00", "20.00"),
    ("o3", "p3", "30.00", ""),
    ("o5", "p9", "19.995", "0"),
    ("o7", "p1", "7.00", "1.00"),
]


def _df(spark, rows, cols):
    schema = ", ".join(f"{c} string" for c in cols)
    return spark.createDataFrame(rows, schema)


class Star:
    def __init__(self, spark, orders=ORDERS, items=ITEMS, customers=CUSTOMERS, products=PRODUCTS):
        self.raw_orders = _df(spark, orders, ORDER_COLS)
        self.raw_items = _df(spark, items, ITEM_COLS)
        self.customers = dimensions.dim_customers(_df(spark, customers, CUSTOMER_COLS))
        self.products = dimensions.dim_products(_df(spark, products, PRODUCT_COLS))
        self.dates = dimensions.dim_date(self.raw_orders)
        self.fact = facts.fact_orders(self.raw_orders, self.raw_items)


@pytest.fixture(scope="module")
def star(spark):
    return Star(spark)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def test_fact_orders(star):
    got = {r.order_id: r for r in star.fact.collect()}
    expected = {
        "o1": (date(2018, 1, 23), 2, D("150.00"), D("15.00"), D("165.00")),
        "o2": (date(2018, 2, 5), 1, D("800.00"), D("35.00"), D("835.00")),
        "o3": (date(2018, 1, 23), 2, D("510.00"), D("20.00"), D("500.00")),
        "o4": (None, 0, D("0.00"), D("0.00"), D("0.00")),
        "o5": (date(2018, 3, 4), 1, D("20.00"), D("0.00"), D("20.00")),
        "o6": (date(2018, 3, 4), 0, D("0.00"), D("0.00"), D("0.00")),
    }
    assert set(got) == set(expected)
    for oid, exp in expected.items():
        r = got[oid]
        assert (r.order_date, r.total_items, r.product_revenue, r.freight_revenue, r.total_revenue) == exp
    assert got["o3"].order_status == "delivered"
    assert got["o1"].order_delivered_customer_date.hour == 14


def test_dim_date(star):
    assert rows(star.dates, "date_key", "day_name", "day_of_week") == [
        (date(2018, 1, 23), "Tuesday", 3),
        (date(2018, 2, 5), "Monday", 2),
        (date(2018, 3, 4), "Sunday", 1),
    ]


def test_rollup_trim_key(star):
    assert facts.order_revenue_rollup(star.raw_items).count() == 5
    assert facts.order_revenue_rollup(star.raw_items, trim_key=False).count() == 6


def test_summaries(star):
    s = kpis.executive_summary(star.fact).first()
    assert (s.total_orders, s.total_revenue, s.aov, s.avg_order_value) == (6, D("1520.00"), D("253.33"), D("253.33"))
    assert (s.first_order_date, s.last_order_date) == (date(2018, 1, 23), date(2018, 3, 4))
    t = kpis.revenue_totals(star.fact).first()
    assert tuple(t) == (D("1480.00"), D("70.00"), D("1520.00"))
    assert kpis.average_order_value(star.fact).first().aov == D("253.33333")
    assert kpis.delivered_aov(star.fact).first().delivered_aov == D("500.00000")


def test_status_reports(star):
    by_status = kpis.revenue_by_status(star.fact).collect()
    assert by_status[0].order_status == "delivered"
    assert {(r.order_status, r.total_orders, r.total_revenue, r.avg_order_value) for r in by_status} == {
        ("delivered", 3, D("1500.00"), D("500.00000")),
        ("canceled", 1, D("0.00"), D("0.00000")),
        ("processing", 1, D("20.00"), D("20.00000")),
        ("unavailable", 1, D("0.00"), D("0.00000")),
    }
    assert rows(kpis.delivered_split(star.fact), "status_group", "total_orders", "total_revenue", "avg_order_value") == [
        ("delivered", 3, D("1500.00"), D("500.00000")),
        ("not_delivered", 3, D("20.00"), D("6.66667")),
    ]


def test_monthly_revenue_order_and_values(star):
    got = [tuple(r) for r in kpis.monthly_revenue(star.fact, star.dates).collect()]
    assert got == [
        (None, None, None, 1, D("0.00"), D("0.00")),
        (2018, 1, "January", 2, D("665.00"), D("332.50")),
        (2018, 2, "February", 1, D("835.00"), D("835.00")),
        (2018, 3, "March", 2, D("20.00"), D("10.00")),
    ]


def test_state_and_weekday(star):
    assert [tuple(r) for r in kpis.revenue_by_state(star.fact, star.customers).collect()] == [
        ("SP", 2, D("1000.00"), D("500.00")),
        ("RJ", 1, D("500.00"), D("500.00")),
        (None, 2, D("20.00"), D("10.00")),
        ("", 1, D("0.00"), D("0.00")),
    ]
    assert [tuple(r) for r in kpis.revenue_by_weekday(star.fact, star.dates).collect()] == [
        ("Monday", 1, D("835.00"), D("835.00")),
        ("Tuesday", 2, D("665.00"), D("332.50")),
        ("Sunday", 2, D("20.00"), D("10.00")),
        (None, 1, D("0.00"), D("0.00")),
    ]


def test_categories(star):
    assert [tuple(r) for r in kpis.top_categories(star.raw_items, star.products).collect()] == [
        ("toys", 3, D("907.00")),
        ("books", 2, D("530.00")),
        (None, 2, D("50.00")),
    ]


def test_customer_reports(star):
    assert [tuple(r) for r in kpis.top_customers(star.fact, star.customers).collect()] == [
        ("u1", 2, D("1000.00"), D("500.00")),
        ("u2", 1, D("500.00"), D("500.00")),
        (None, 2, D("20.00"), D("10.00")),
        ("u3", 1, D("0.00"), D("0.00")),
    ]
    r = kpis.repeat_customer_rate(star.fact, star.customers).first()
    assert tuple(r) == (4, 2, D("50.00"))
    assert rows(kpis.customer_retention(star.fact, star.customers), "customer_type", "total_customers") == [
        ("One-time Customer", 2), ("Repeat Customer", 2),
    ]
    seg = [
        (r.customer_unique_id, r.recency_days, r.frequency, r.monetary, r.customer_segment)
        for r in kpis.customer_segments(star.fact, star.customers).collect()
    ]
    assert seg == [
        ("u1", 27, 2, D("1000.00"), "High Value"),
        ("u2", 40, 1, D("500.00"), "Medium Value"),
        (None, 0, 2, D("20.00"), "Low Value"),
        ("u3", None, 1, D("0.00"), "Low Value"),
    ]
    counts = rows(kpis.segment_counts(star.fact, star.customers), "customer_segment", "total_customers")
    assert counts == [("High Value", 1), ("Low Value", 2), ("Medium Value", 1)]


def test_quality_on_clean_fixture(star):
    assert tuple(quality.reconcile_counts(star.raw_orders, star.fact).first()) == (6, 6)
    assert tuple(quality.product_null_profile(star.products).first()) == (3, 1, 1, 1, 1, 1)
    assert quality.duplicate_keys(star.fact, "order_id").count() == 0
    assert quality.negative_revenue_orders(star.fact).count() == 0
    report = dict(rows(quality.quality_report(star.fact, star.customers, star.dates), "check", "violations"))
    assert report == {
        "duplicate_order_ids": 0,
        "missing_customer_joins": 2,
        "missing_date_joins": 1,
        "negative_revenue": 0,
        "missing_order_dates": 1,
    }


def test_repeated_order_changes_the_two_averages(spark):
    s = Star(spark, orders=ORDERS + [ORDERS[1]])
    assert rows(quality.duplicate_keys(s.fact, "order_id"), "order_id", "row_count") == [("o2", 2)]
    r = kpis.executive_summary(s.fact).first()
    assert (r.total_orders, r.total_revenue, r.aov, r.avg_order_value) == (6, D("2355.00"), D("392.50"), D("336.43"))


def test_repeated_customer_multiplies_revenue(spark):
    s = Star(spark, customers=CUSTOMERS + [CUSTOMERS[2]])
    assert rows(quality.duplicate_keys(s.customers, "customer_id"), "customer_id", "row_count") == [("c3", 2)]
    first_two = [tuple(r) for r in kpis.revenue_by_state(s.fact, s.customers).collect()][:2]
    assert first_two == [("RJ", 1, D("1000.00"), D("500.00")), ("SP", 2, D("1000.00"), D("500.00"))]


def test_negative_item_fires(spark):
    s = Star(spark, items=ITEMS + [("o6", "p1", "-5.00", "0")])
    assert [r.order_id for r in quality.negative_revenue_orders(s.fact).collect()] == ["o6"]


def test_impossible_date_counts_as_missing(spark):
    orders = list(ORDERS)
    orders[1] = ("o2", "c2", "delivered", "31/02/2018 10:00", "", "", "", "")
    s = Star(spark, orders=orders)
    assert quality.missing_order_dates(s.fact).first()[0] == 2


def test_empty_tables(spark):
    s = Star(spark, orders=[], items=[], customers=[], products=[])
    r = kpis.business_summary(s.fact).collect()
    assert [tuple(x) for x in r] == [(0, None, None, None, None)]
    assert kpis.monthly_revenue(s.fact, s.dates).count() == 0
    assert tuple(kpis.repeat_customer_rate(s.fact, s.customers).first()) == (0, 0, None)
    assert tuple(quality.product_null_profile(s.products).first()) == (0, 0, 0, 0, 0, 0)


def test_repeated_product_multiplies_category_items(spark):
    s = Star(spark, products=PRODUCTS + [PRODUCTS[0]])
    assert rows(quality.duplicate_keys(s.products, "product_id"), "product_id", "row_count") == [("p1", 2)]
    top = [tuple(r) for r in kpis.top_categories(s.raw_items, s.products).collect()]
    assert top[0] == ("toys", 6, D("1814.00"))


def test_bucketed_layout_changes_no_row(spark, star, tmp_path):
    from ordermart.sources.warehouse import Warehouse

    wh = Warehouse(spark, str(tmp_path), "bucketed")
    wh.replace_table(star.fact, "fact_orders", bucket_by=(4, ["customer_id"]), sort_by=["customer_id"],
                     bloom_filter_columns=["order_id"])
    wh.replace_table(star.customers, "dim_customers", bucket_by=(4, ["customer_id"]))
    stored = spark.table(wh.qualified("fact_orders"))
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, star.fact.collect()))
    joined = stored.join(spark.table(wh.qualified("dim_customers")), "customer_id", "left")
    assert joined.count() == kpis.with_customers(star.fact, star.customers).count()
