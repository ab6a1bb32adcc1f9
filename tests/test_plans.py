"""Physical plan shapes that matter at scale."""

import pytest

from ordermart import queries

READ_ONLY_JOBS = [
    "fact_orders", "monthly_revenue", "revenue_by_state", "top_categories", "top_customers",
    "customer_segments", "customer_rfm_all", "quality_report", "aov_precision_check",
    "approx_monthly_orders", "bad_timestamp_rows", "raw_blank_profile", "fact_order_items",
]


def plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_the_plan(spark, folder, capsys, name):
    text = plan(getattr(queries, name)(spark, folder), capsys)
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


@pytest.mark.parametrize("name", ["top_categories", "top_customers", "customer_rfm", "customer_segments",
                                  "preview_calendar"])
def test_top_k_is_a_bounded_merge(spark, folder, capsys, name):
    assert "TakeOrderedAndProject" in plan(getattr(queries, name)(spark, folder), capsys)


def test_scans_read_only_needed_columns(spark, folder, capsys):
    text = plan(queries.revenue_totals(spark, folder), capsys)
    schemas = sorted(line.split("ReadSchema: ")[1] for line in text.splitlines() if "ReadSchema: " in line)
    assert schemas == [
        "struct<order_id:string,price:string,freight_value:string>",
        "struct<order_id:string>",
    ]


def test_orphan_checks_are_anti_joins(spark, folder, capsys):
    text = plan(queries.missing_customer_joins(spark, folder), capsys)
    assert "LeftAnti" in text


def test_item_rollup_combines_before_the_shuffle(spark, folder, capsys):
    text = plan(queries.category_revenue_all(spark, folder), capsys)
    assert "partial_sum" in text and "partial_count" in text
