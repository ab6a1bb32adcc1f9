"""Reports that are estimates, iterative or built for hot groups, against exact counts."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart import queries
from ordermart.operators.sequences import with_previous


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return str(data_dir / request.param)


def test_importance_is_that_of_the_random_walk(spark, folder):
    pairs = queries.products_bought_together(spark, folder).collect()
    ids = sorted({p for r in pairs for p in r[:2]})
    place = {p: i for i, p in enumerate(ids)}
    weights = np.zeros((len(ids), len(ids)))
    for r in pairs:
        a, b = place[r.product_id_a], place[r.product_id_b]
        weights[a, b] = weights[b, a] = r.orders_together
    walk = np.full(len(ids), 1 / len(ids))
    chances = weights / weights.sum(axis=1, keepdims=True)
    for _ in range(300):
        walk = 0.85 * walk @ chances + 0.15 / len(ids)
    found = queries.product_importance(spark, folder).collect()
    assert sorted(r.product_id for r in found) == ids
    for r in found:
        assert r.related_products == (weights[place[r.product_id]] > 0).sum()
        assert abs(r.importance - walk[place[r.product_id]]) <= 0.001 * walk[place[r.product_id]]


def test_importance_without_pairs_is_empty(spark):
    from ordermart.plans.products import product_importance

    assert product_importance(spark.createDataFrame([("o1", "p1"), ("o2", "p2")], "order_id string, product_id string")).count() == 0


def test_the_row_before_is_found_across_ranges_of_a_hot_group(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 10 < 7, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 90)).alias("g"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = with_previous(rows, "g", ["id"], ["id"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    last, want = {}, set()
    for r in sorted(rows.collect(), key=lambda r: r.id):
        want.add((r.g, r.id, last.get(r.g)))
        last[r.g] = r.id
    assert set(map(tuple, found)) == want


def test_forecasts_beat_last_years_months_and_ignore_later_sales(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    found = {(r.product_category_name, r.forecast_month): r for r in queries.category_revenue_forecast(spark, folder).collect()}
    sold = {(r.product_category_name, dt.date(r.year, r.month, 1)): float(r.total_product_revenue or 0)
            for r in queries.category_monthly_revenue(spark, folder).where("year IS NOT NULL").collect()}
    start = dt.date(2021, 10, 1)
    assert {c for c, _ in found} == {c for c, month in sold if month < start}
    assert {m for _, m in found} == {start, dt.date(2021, 11, 1), dt.date(2021, 12, 1)}
    assert all(float(r.actual_revenue) == sold.get(key, 0) for key, r in found.items())
    error = sum(abs(r.forecast_revenue - float(r.actual_revenue)) for r in found.values())
    repeated = sum(abs(sold.get((c, m.replace(year=m.year - 1)), 0) - float(r.actual_revenue)) for (c, m), r in found.items())
    assert error < repeated

    from ordermart.plans.sales import category_revenue_forecast

    s = queries._Star(spark, folder)
    early = s.raw("raw_orders").where(~F.trim("order_purchase_timestamp").rlike("/1[0-2]/2021 "))
    kept = s.raw("raw_order_items").join(early.select(F.trim("order_id").alias("id")), F.trim("order_id") == F.col("id"), "left_semi")
    again = category_revenue_forecast(kept, early, s.products, "2021-10-01").collect()
    assert {(r.product_category_name, r.forecast_month): round(r.forecast_revenue, 6) for r in again} == {
        key: round(r.forecast_revenue, 6) for key, r in found.items()}
    assert not any(r.actual_revenue for r in again)
