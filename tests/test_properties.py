"""Random dirty extracts: the Spark jobs and their plain SQL must agree on any input.

Every value is made up by Hypothesis for the test: ids with and without
padding or case changes, statuses with tabs and odd case, amounts that are
valid, three-decimal, negative, comma-separated, prefixed or overflowing, and
timestamps that are unpadded, impossible, ISO-formatted or carry seconds.
"""

import duckdb
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordermart.operators import dimensions, facts
from ordermart.plans import kpis, quality
from ordermart.job_sql import JOB_SQL

IDS = st.sampled_from(["a1", "a2", "a3", " a1", "a2 ", "A1", ""])
TEXT_AMOUNTS = ["", "  ", "1.005", "-2.50", "19.995", "315,32", "R$ 3.00", "99999999.995", "12",
                "0.00", "7.1", " 4.20 ", "1e3", ".5", "5.", "99999999.99"]
AMOUNTS = st.one_of(
    st.none(), st.sampled_from(TEXT_AMOUNTS),
    st.decimals(min_value=-1000, max_value=100000, places=3, allow_nan=False).map(str),
)
TEXT_TIMES = ["", "31/02/2019 10:00", "5/3/2020 9:7", "2020-03-05 09:07", "06/03/2021 20:18:08",
              " 01/01/2020 00:00 ", "29/02/2020 23:59", "1/1/2020 24:00", "09/06/20 00:06"]
TIMES = st.one_of(
    st.none(), st.sampled_from(TEXT_TIMES),
    st.builds(lambda d, m, y, h, mi: f"{d}/{m}/{y} {h}:{mi}",
              st.integers(1, 31), st.integers(1, 12), st.integers(2019, 2021),
              st.integers(0, 23), st.integers(0, 59)),
)
STATUS = st.sampled_from(["delivered", " delivered", "Delivered", "delivered\t", "", "canceled", None])
CUSTOMER_IDS = st.sampled_from(["c1", "c2", " c3", "c4", ""])

ORDERS = st.lists(st.tuples(IDS, CUSTOMER_IDS, STATUS, TIMES, TIMES, TIMES, TIMES, TIMES), max_size=12)
ITEMS = st.lists(st.tuples(IDS, st.sampled_from(["p1", " p2", "p3", "p9"]), AMOUNTS, AMOUNTS), max_size=15)
CUSTOMERS = st.lists(
    st.tuples(CUSTOMER_IDS, st.sampled_from(["u1", "u2", " u1", ""]), st.sampled_from(["SP", " rj", "", None]),
              st.just("town"), st.just("01001")),
    max_size=6,
)
PRODUCTS = st.lists(
    st.tuples(st.sampled_from(["p1", "p2 ", "p3"]), st.sampled_from(["toys", " books ", "", None, "TOYS"]),
              st.sampled_from(["40", "40.0", "-1", "", "n/a"]), st.just("1"), st.just("2"),
              AMOUNTS, AMOUNTS, AMOUNTS, AMOUNTS),
    max_size=5,
)

COLUMNS = {
    "raw_orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                   "order_delivered_carrier_date", "order_delivered_customer_date",
                   "order_estimated_delivery_date"],
    "raw_order_items": ["order_id", "product_id", "price", "freight_value"],
    "raw_customers": ["customer_id", "customer_unique_id", "customer_state", "customer_city",
                      "customer_zip_code_prefix"],
    "raw_products": ["product_id", "product_category_name", "product_name_length",
                     "product_description_length", "product_photos_qty", "product_weight_g",
                     "product_length_cm", "product_height_cm", "product_width_cm"],
}


def _norm(rows):
    return sorted(repr(tuple(None if x is None else str(x) for x in r)) for r in rows)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=ORDERS, items=ITEMS, customers=CUSTOMERS, products=PRODUCTS)
def test_jobs_agree_with_their_sql(spark, orders, items, customers, products):
    data = {"raw_orders": orders, "raw_order_items": items, "raw_customers": customers, "raw_products": products}
    con = duckdb.connect()
    frames = {}
    for name, rows in data.items():
        cols = COLUMNS[name]
        pdf = pd.DataFrame(rows, columns=cols, dtype=object)
        con.register(f"{name}_data", pdf)
        con.execute(f"CREATE VIEW {name} AS SELECT {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in cols)} "
                    f"FROM {name}_data")
        frames[name] = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    fact = facts.fact_orders(frames["raw_orders"], frames["raw_order_items"])
    customers_dim = dimensions.dim_customers(frames["raw_customers"])
    products_dim = dimensions.dim_products(frames["raw_products"])
    dates = dimensions.dim_date(frames["raw_orders"])
    jobs = {
        "fact_orders": fact,
        "dim_products": products_dim,
        "monthly_revenue": kpis.monthly_revenue(fact, None),
        "revenue_by_status": kpis.revenue_by_status(fact),
        "aov_precision_check": kpis.aov_precision_check(fact),
        "customer_rfm_all": kpis.customer_rfm_all(fact, customers_dim),
        "repeat_customer_rate": kpis.repeat_customer_rate(fact, customers_dim),
        "category_revenue_all": kpis.category_revenue_all(frames["raw_order_items"], products_dim),
        "quality_report": quality.quality_report(fact, customers_dim, dates),
    }
    for name, df in jobs.items():
        assert _norm(df.collect()) == _norm(con.execute(JOB_SQL[name]).fetchall()), name
