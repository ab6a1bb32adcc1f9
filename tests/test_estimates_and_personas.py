"""Reports without exact SQL: estimates checked against exact counts, personas by rule."""

import duckdb
import pytest

from ordermart import queries
from ordermart.plans.kpis import PERSONAS
from ordermart.job_sql import WAREHOUSE_CTES
from ordermart.schemas import RAW_TABLES


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def setup(request, data_dir):
    folder = str(data_dir / request.param)
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_monthly_order_estimate_within_five_percent(spark, setup):
    folder, con = setup
    exact = {
        (r[0], r[1]): (r[2], str(r[3]))
        for r in con.execute(f"""WITH {WAREHOUSE_CTES}
            SELECT d.year, d.month, count(DISTINCT f.order_id), CAST(sum(f.total_revenue) AS DECIMAL(28,2))
            FROM fact_orders f LEFT JOIN dim_date d ON f.order_date = d.date_key GROUP BY 1, 2""").fetchall()
    }
    got = queries.approx_monthly_orders(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        n, revenue = exact[(r.year, r.month)]
        assert abs(r.approx_orders - n) <= 0.05 * n
        assert str(r.total_revenue) == revenue


def test_state_customer_estimate_within_five_percent(spark, setup):
    folder, con = setup
    exact = dict(con.execute(f"""WITH {WAREHOUSE_CTES}
        SELECT customer_state, count(DISTINCT customer_unique_id) FROM fact_people GROUP BY 1""").fetchall())
    got = queries.approx_customers_by_state(spark, folder).collect()
    assert {r.customer_state for r in got} == set(exact)
    for r in got:
        n = exact[r.customer_state]
        assert (r.approx_customers == 0) if n == 0 else abs(r.approx_customers - n) <= 0.05 * n


def test_every_person_gets_one_known_persona(spark, setup):
    folder, _ = setup
    personas = queries.customer_personas(spark, folder)
    rfm = queries.customer_rfm_all(spark, folder)
    named = "coalesce(customer_unique_id, '') != ''"
    assert personas.where(named).count() == rfm.where(named).count()
    assert personas.where("customer_unique_id IS NULL").count() <= 1 and personas.where("customer_unique_id = ''").isEmpty()
    assert personas.select("customer_unique_id").distinct().count() == personas.count()
    known = {name for name, _ in PERSONAS}
    assert {r.persona for r in personas.select("persona").distinct().collect()} <= known
    rows = personas.collect()
    for r in rows:
        if r.customer_unique_id is None:
            assert r.persona == "Unattributed"
        elif r.recency_days is None:
            assert r.persona == "Undated"
        elif r.frequency >= 2:
            expected = ("Champion" if r.recency_days <= 180 and r.monetary >= 1000
                        else "Loyal" if r.recency_days <= 180 else "Lapsing Regular")
            assert r.persona == expected
        elif r.monetary >= 1000:
            assert r.persona == "Big Spender"
        elif r.recency_days <= 90:
            assert r.persona == "Newcomer"
        elif r.recency_days > 365:
            assert r.persona == "Dormant"
        else:
            assert r.persona == "Occasional"


def test_kpi_run_stores_every_report(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    got = {r.report_name: r.row_count for r in queries.kpi_analysis_run(spark, folder).collect()}
    assert got["monthly_revenue"] == queries.monthly_revenue(spark, folder).count()
    assert got["top_customers"] == 20
    assert got["quality_report"] == 5
    assert len(got) == 31
    assert got["persona_summary"] == queries.persona_summary(spark, folder).count()
