"""Stored tables: CSV ingest, warehouse rebuilds, the laid-out fact, streams and daily refresh."""

import uuid

import pytest
from pyspark.sql import functions as F

from ordermart import queries
from ordermart.operators.facts import fact_orders
from ordermart.plans import warehouse as wh
from ordermart.plans.incremental import IncrementalFactStore
from ordermart.schemas import RAW_TABLES, WAREHOUSE_SCHEMAS
from ordermart.session import checkpoint_root
from ordermart.sources.extracts import MissingColumnsError, read_csv_extract
from ordermart.sources.layout import read_fact_with_layout, write_fact_with_layout
from ordermart.sources.tables import read_raw_tables
from ordermart.sources.warehouse import Warehouse
from ordermart.streaming.jobs import OrderStreamStore, raw_stream, run_until_caught_up


def fresh(spark, name):
    return f"{checkpoint_root(spark)}/tests/{name}/{uuid.uuid4().hex}"


def same_rows(a, b):
    key = lambda r: repr(tuple(r))
    return sorted(map(key, a.collect())) == sorted(map(key, b.collect()))


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


def test_csv_extract_keeps_text_blanks_and_extras(spark, tmp_path):
    # Made-up extract: padded values, a quoted comma, doubled quotes, accents,
    # empty fields quoted and unquoted, and an extra column.
    path = tmp_path / "orders.csv"
    path.write_text(
        'order_id,customer_id,order_status,order_purchase_timestamp,order_approved_at,'
        'order_delivered_carrier_date,order_delivered_customer_date,order_estimated_delivery_date,note\n'
        '" o1 ",c1,delivered,5/2/2018 9:05,,"",,01/03/2018 00:00,"a, ""b"" ção"\n',
        encoding="utf-8",
    )
    from ordermart.schemas import RAW_REQUIRED_COLUMNS

    df = read_csv_extract(spark, str(path), RAW_REQUIRED_COLUMNS["raw_orders"], "raw_orders")
    r = df.first()
    assert r.order_id == " o1 "
    assert r.order_approved_at == "" and r.order_delivered_carrier_date == ""
    assert r.note == 'a, "b" ção'
    assert dict(df.dtypes)["order_id"] == "string"


def test_csv_extract_missing_column_fails_naming_it(spark, tmp_path):
    path = tmp_path / "items.csv"
    path.write_text("order_id,product_id,price\no1,p1,1.00\n", encoding="utf-8")
    with pytest.raises(MissingColumnsError, match="freight_value"):
        read_csv_extract(spark, str(path), ["order_id", "product_id", "price", "freight_value"], "items")


def test_build_warehouse_is_repeatable_and_typed(spark, odd):
    raw = read_raw_tables(spark, odd)
    target = Warehouse(spark, fresh(spark, "build"), "wh")
    first = dict(tuple(r) for r in wh.build_warehouse(raw, target).collect())
    snapshot = {n: target.table(n).collect() for n in WAREHOUSE_SCHEMAS}
    second = dict(tuple(r) for r in wh.build_warehouse(raw, target).collect())
    assert first == second
    assert first["fact_orders"] == raw["raw_orders"].count()
    assert first["dim_customers"] == raw["raw_customers"].count()
    for name, schema in WAREHOUSE_SCHEMAS.items():
        stored = target.table(name)
        assert [(f.name, f.dataType) for f in stored.schema.fields] == [(f.name, f.dataType) for f in schema.fields]
        assert sorted(map(repr, stored.collect())) == sorted(map(repr, snapshot[name]))
    assert spark.table("wh.fact_orders").count() == first["fact_orders"]


def test_full_refresh_from_csv_matches_parquet_build(spark, odd):
    root = fresh(spark, "refresh")
    paths = {}
    for name in RAW_TABLES:
        paths[name] = f"{root}/csv/{name}"
        (spark.read.parquet(f"{odd}/{name}.parquet").coalesce(1).write.option("header", True)
         .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(paths[name]))
    report = wh.full_refresh_run(spark, paths, Warehouse(spark, root, "wh"))
    assert same_rows(report, queries.quality_report(spark, odd))


def test_layout_changes_no_row(spark, odd):
    fact = queries.fact_orders(spark, odd)
    path = fresh(spark, "layout")
    write_fact_with_layout(fact, path)
    back = read_fact_with_layout(spark, path)
    assert back.dtypes == fact.dtypes
    assert same_rows(back, fact)
    months = spark.read.parquet(path).select("purchase_year", "purchase_month").distinct()
    assert months.where(F.col("purchase_year").isNull()).count() == 1


def _land(df, folder, cut, first):
    part = df.where(F.to_date("extracted_at") <= F.lit(cut)) if first else df.where(
        F.to_date("extracted_at") > F.lit(cut))
    part.coalesce(1).write.mode("append").parquet(folder)


def test_streams_survive_a_restart_and_match_the_batch_jobs(spark, odd):
    root = fresh(spark, "streams")
    items = spark.read.parquet(f"{odd}/raw_order_items.parquet")
    orders = spark.read.parquet(f"{odd}/raw_orders.parquet")
    cut = "2020-06-30"
    store = OrderStreamStore(spark, f"{root}/store")
    for first in (True, False):
        _land(items, f"{root}/in/items", cut, first)
        _land(orders, f"{root}/in/orders", cut, first)
        run_until_caught_up(
            store.start_item_rollup(raw_stream(spark, f"{root}/in/items", items.schema, 1)),
            store.start_order_rows(raw_stream(spark, f"{root}/in/orders", orders.schema, 1)),
        )
        if first:
            partial = fact_orders(orders.where(F.to_date("extracted_at") <= F.lit(cut)),
                                  items.where(F.to_date("extracted_at") <= F.lit(cut)))
            assert same_rows(store.fact_orders(), partial)
            assert store.snapshot_item_rollup() is not None
            assert same_rows(store.fact_orders(), partial)
    assert same_rows(store.item_rollup(), queries.order_revenue_rollup(spark, odd))
    assert same_rows(store.fact_orders(), queries.fact_orders(spark, odd))
    assert same_rows(store.monthly_revenue(), queries.monthly_revenue(spark, odd))
    assert same_rows(store.revenue_by_status(), queries.revenue_by_status(spark, odd))


def test_daily_refresh_equals_full_build_after_each_run(spark, odd):
    orders = spark.read.parquet(f"{odd}/raw_orders.parquet")
    items = spark.read.parquet(f"{odd}/raw_order_items.parquet")
    day = F.to_date("extracted_at")
    store = IncrementalFactStore(spark, fresh(spark, "incremental"))
    for cut in ["2019-12-31", "2020-12-31", None]:
        o = orders if cut is None else orders.where(day <= F.lit(cut))
        i = items if cut is None else items.where(day <= F.lit(cut))
        stored = store.apply(o, i)
        assert same_rows(stored, fact_orders(o, i))
    again = store.apply(orders, items)
    assert same_rows(again, fact_orders(orders, items))
    early = store.fact_as_of(F.to_date(F.lit("2019-12-31")))
    assert same_rows(early, fact_orders(orders.where(day <= F.lit("2019-12-31")),
                                        items.where(day <= F.lit("2019-12-31"))))
    assert store.applied_days().select("batch_day").distinct().count() == (
        orders.select(day.alias("d")).union(items.select(day.alias("d"))).distinct().count()
    )


def test_streamed_reports_are_maintained_as_deltas(spark, odd):
    from ordermart.streaming.reports import StreamedReports

    root = fresh(spark, "stream-reports")
    items = spark.read.parquet(f"{odd}/raw_order_items.parquet")
    orders = spark.read.parquet(f"{odd}/raw_orders.parquet")
    cut = "2020-06-30"
    reports = StreamedReports(spark, f"{root}/reports")
    for first in (True, False):
        _land(items, f"{root}/in/items", cut, first)
        _land(orders, f"{root}/in/orders", cut, first)
        run_until_caught_up(reports.start(raw_stream(spark, f"{root}/in/orders", orders.schema, 1),
                                          raw_stream(spark, f"{root}/in/items", items.schema, 1)))
        if first:
            early = fact_orders(orders.where(F.to_date("extracted_at") <= F.lit(cut)),
                                items.where(F.to_date("extracted_at") <= F.lit(cut)))
            from ordermart.plans import kpis

            assert same_rows(reports.revenue_by_status(), kpis.revenue_by_status(early))
    assert same_rows(reports.monthly_revenue(), queries.monthly_revenue(spark, odd))
    assert same_rows(reports.revenue_by_status(), queries.revenue_by_status(spark, odd))


def test_streamed_reports_survive_a_stop_inside_a_micro_batch(spark, odd):
    from ordermart.streaming.reports import StreamedReports

    class Stopping(StreamedReports):
        """Stops after a batch is written and before its progress is."""

        def apply_batch(self, batch, batch_id):
            super().apply_batch(batch, batch_id)
            raise RuntimeError("made to stop")

    root = fresh(spark, "stopped-batch")
    items = spark.read.parquet(f"{odd}/raw_order_items.parquet")
    orders = spark.read.parquet(f"{odd}/raw_orders.parquet")
    for first in (True, False):
        _land(items, f"{root}/in/items", "2020-06-30", first)
        _land(orders, f"{root}/in/orders", "2020-06-30", first)
        streams = [raw_stream(spark, f"{root}/in/{n}", df.schema) for n, df in (("orders", orders), ("items", items))]
        with pytest.raises(Exception, match="made to stop"):
            run_until_caught_up(Stopping(spark, f"{root}/reports").start(*streams))
        reports = StreamedReports(spark, f"{root}/reports")
        run_until_caught_up(reports.start(*streams))
    assert same_rows(reports.monthly_revenue(), queries.monthly_revenue(spark, odd))
    assert same_rows(reports.revenue_by_status(), queries.revenue_by_status(spark, odd))


def stored_sums(spark, name):
    """Sums of one earlier batch with many orders and of a new one with two, one of them known."""
    items = spark.range(3000).selectExpr("cast(id as string) order_id", "cast(2 as decimal(38,2)) revenue", "0 batch_id").union(
        spark.sql("SELECT '7', cast(5 as decimal(38,2)), 1"))
    rows = spark.range(3000).selectExpr("cast(id as string) order_id", "2020 year", "1 month", "'sent' order_status", "1L rows", "0 batch_id").union(
        spark.sql("SELECT 'new', 2020, 2, 'sent', 1L, 1 UNION ALL SELECT NULL, 2020, 2, 'sent', 1L, 1"))
    root = fresh(spark, name)
    for part, df in (("items", items), ("rows", rows)):
        df.write.parquet(f"{root}/{part}")
    return spark.read.parquet(f"{root}/items"), spark.read.parquet(f"{root}/rows")


def test_a_small_batch_shuffles_only_the_sums_of_its_own_orders(spark, monkeypatch, capsys):
    from ordermart.streaming import reports

    def changes():
        found = reports.report_changes(*sums, 1).where("orders != 0 OR rows != 0 OR revenue != 0")
        return found, sorted(map(str, found.select("report", "year", "month", "order_status", "orders", "rows", "revenue").collect()))

    sums = stored_sums(spark, "small-batch")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        small, few = changes()
        small.explain()
        plan = capsys.readouterr().out
        monkeypatch.setattr(reports, "SMALL_BATCH", 0)
        assert changes()[1] == few
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert few == ["Row(report='monthly', year=2020, month=1, order_status=None, orders=0, rows=0, revenue=Decimal('5.00'))",
                   "Row(report='monthly', year=2020, month=2, order_status=None, orders=1, rows=2, revenue=Decimal('0.00'))",
                   "Row(report='status', year=None, month=None, order_status='sent', orders=0, rows=2, revenue=Decimal('5.00'))"]


def test_stored_sums_are_not_shuffled_again_by_later_batches(spark, monkeypatch, capsys):
    from ordermart.streaming import reports
    from ordermart.streaming.changelog import store_by_key

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(reports, "SMALL_BATCH", 0)
    root = fresh(spark, "a store's sums")
    values = {"items": ["cast(2 as decimal(21,2)) revenue"], "rows": ["2020 year", "1 month", "'sent' order_status", "1L rows"]}

    def store(batch):
        """Orders 0 to 99 come in the first batch, 50 to 149 in the second."""
        new = session.range(50 * batch, 50 * batch + 100)
        return [store_by_key(new.selectExpr("cast(id as string) order_id", *v), f"{root}/{name}", batch, "order_id", 4)
                for name, v in values.items()]

    store(0), store(1)
    for entry in session.catalog.listTables():
        if entry.name.startswith("batch_log_"):
            session.sql(f"DROP TABLE {entry.name}")  # as in a new process with a catalog of its own
    kept = store(1)  # the second batch runs again
    assert [log.count() for log in kept] == [200, 200]
    changes = reports.report_changes(*kept, 1)
    changes.explain()
    plan = capsys.readouterr().out
    assert "Exchange hashpartitioning(year" in plan and "Exchange hashpartitioning(order_id" not in plan
    got = sorted(map(tuple, changes.select("report", "orders", "rows", F.col("revenue").cast("int")).collect()))
    # 50 known orders go from 1 row worth 2 to 2 rows worth 4 each; 50 new ones add 1 row worth 2.
    assert got == [("monthly", 50, 100, 50 * 6 + 50 * 2), ("status", 0, 100, 50 * 6 + 50 * 2)]


def test_the_current_rollup_is_read_without_a_sort(spark, capsys):
    from ordermart.schemas import ORDER_ROLLUP
    from ordermart.streaming.changelog import current_rows

    path = fresh(spark, "current-rows")
    for batch, total in enumerate((1, 2)):
        spark.createDataFrame([("a", total, None, None, None)], ORDER_ROLLUP).write.parquet(f"{path}/batch_id={batch}")
    current = current_rows(spark, path, ["order_id"], ORDER_ROLLUP)
    current.explain()
    assert "Sort" not in capsys.readouterr().out
    assert current.collect() == [("a", 2, None, None, None)]


def test_daily_refresh_takes_rows_that_arrive_later_on_an_applied_day(spark, odd):
    orders = spark.read.parquet(f"{odd}/raw_orders.parquet").where(F.to_date("extracted_at") <= F.lit("2019-03-31"))
    items = spark.read.parquet(f"{odd}/raw_order_items.parquet").where(F.to_date("extracted_at") <= F.lit("2019-03-31"))
    until = orders.agg(F.max("extracted_at")).first()[0].replace(hour=0, minute=0, second=0, microsecond=0)
    store = IncrementalFactStore(spark, fresh(spark, "two-parts"))
    for hours in (6, 12, 18):
        part = F.col("extracted_at") < F.lit(until) + F.make_interval(hours=F.lit(hours))
        store.apply(orders.where(part), items.where(part))
    assert same_rows(store.apply(orders, items), fact_orders(orders, items))
    assert same_rows(store.fact_as_of(), fact_orders(orders, items))


def test_days_parts_of_a_day_and_late_rows_add_up_to_the_full_build(spark, odd):
    upto, day = "2019-02-28", F.to_date("extracted_at")
    raw = [spark.read.parquet(f"{odd}/{n}.parquet").where(day <= F.lit(upto)) for n in RAW_TABLES[:2]]
    late = F.xxhash64("order_id") % 7 == 0
    days = [r[0] for r in raw[0].select(day).distinct().orderBy(day).tail(3)]
    parts = [day < F.lit(days[0]), day == F.lit(days[0]),
             (day == F.lit(days[1])) & (F.hour("extracted_at") < 12),
             (day == F.lit(days[1])) & (F.hour("extracted_at") >= 12), day > F.lit(days[1])]
    path = fresh(spark, "daily")
    for part in [p & ~late for p in parts] + [late, late]:
        stored = IncrementalFactStore(spark, path).apply(*[r.where(part) for r in raw])
    assert same_rows(stored, fact_orders(*raw))


def test_a_refresh_that_stopped_changes_nothing_and_can_be_repeated(spark, odd):
    class Stopping(IncrementalFactStore):
        """Stops when everything is written but the record of the call."""

        def _update(self, *args):
            super()._update(*args)
            raise RuntimeError("made to stop")

    raw = [spark.read.parquet(f"{odd}/{n}.parquet") for n in RAW_TABLES[:2]]
    early = [r.where(F.to_date("extracted_at") <= F.lit("2020-06-30")) for r in raw]
    path = fresh(spark, "stopped")
    IncrementalFactStore(spark, path).apply(*early)
    with pytest.raises(RuntimeError, match="made to stop"):
        Stopping(spark, path).apply(*raw)
    assert same_rows(IncrementalFactStore(spark, path).fact(), fact_orders(*early))
    assert same_rows(IncrementalFactStore(spark, path).apply(*raw), fact_orders(*raw))


def test_csv_extract_in_a_folder_with_unusual_characters(spark, tmp_path):
    folder = tmp_path / "my extracts [1] 50%20"
    folder.mkdir()
    (folder / "part {a}.csv").write_text("order_id,price\no1,1.00\n", encoding="utf-8")
    (folder / "part b.csv").write_text("price,order_id\n3.00,o2\n", encoding="utf-8")
    df = read_csv_extract(spark, str(folder).replace("[", "\\[").replace("]", "\\]"), ["order_id", "price"], "items")
    assert sorted(map(tuple, df.select("order_id", "price").collect())) == [("o1", "1.00"), ("o2", "3.00")]


def test_csv_files_of_one_extract_are_read_by_their_own_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("order_id,price\no1,1.00\n", encoding="utf-8")
    (tmp_path / "b.csv").write_text("price,order_id\n3.00,o2\n", encoding="utf-8")
    df = read_csv_extract(spark, str(tmp_path), ["order_id", "price"], "items")
    assert sorted(map(tuple, df.select("order_id", "price").collect())) == [("o1", "1.00"), ("o2", "3.00")]
    (tmp_path / "c.csv").write_text("order_id,freight_value\no3,1.00\n", encoding="utf-8")
    with pytest.raises(MissingColumnsError, match="price"):
        read_csv_extract(spark, str(tmp_path), ["order_id", "price"], "items")


def test_a_failed_replacement_leaves_the_old_table(spark):
    target = Warehouse(spark, fresh(spark, "replace"), f"replace_{uuid.uuid4().hex}")
    target.replace_table(spark.range(100), "numbers")
    broken = spark.range(100).select(F.when(F.col("id") == 99, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        target.replace_table(broken, "numbers")
    assert target.table("numbers").count() == spark.table(target.qualified("numbers")).count() == 100
    target.replace_table(spark.range(5), "numbers")
    assert target.table("numbers").count() == spark.table(target.qualified("numbers")).count() == 5


def test_readers_always_find_a_table_that_is_being_replaced(spark):
    import threading

    target = Warehouse(spark, fresh(spark, "read"), f"read_{uuid.uuid4().hex}")
    target.replace_table(spark.range(1), "numbers")
    seen, done = set(), threading.Event()

    def read():
        while not done.is_set():
            seen.add(spark.table(target.qualified("numbers")).count())

    reader = threading.Thread(target=read)
    reader.start()
    for n in range(2, 7):
        target.replace_table(spark.range(n), "numbers")
    done.set()
    reader.join()
    assert seen and seen <= set(range(1, 7))


def test_old_versions_are_removed_on_request_only(spark):
    root, name = fresh(spark, "versions"), f"versions_{uuid.uuid4().hex}"
    target = Warehouse(spark, root, name)
    target.replace_table(spark.range(3), "numbers")
    Warehouse._written.clear()  # as if another process had written it
    for n in (4, 5):
        target.replace_table(spark.range(n), "numbers")
    listed = [r.version for r in target.versions().orderBy("version").collect()]
    assert target.remove_old_versions() == 1
    held = [spark.read.parquet(target.version_path("numbers", v)).count() for v in listed]
    assert held == [3, 0, 5]
    assert target.remove_old_versions() == 0
    assert target.table("numbers").count() == 5


def test_a_hot_customer_is_spread_over_files(spark):
    # Made-up orders: one customer id holds a fifth of them.
    orders = spark.range(20_000).select(
        F.col("id").cast("string").alias("order_id"),
        F.when(F.col("id") % 5 == 0, "hot").otherwise(F.concat(F.lit("c"), "id")).alias("customer_id"))
    assert wh.bucket_count(orders) is None
    assert wh.bucket_count(orders.where("customer_id != 'hot'")) == 8
    target = Warehouse(spark, fresh(spark, "hot"), f"hot_{uuid.uuid4().hex}")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        target.replace_table(orders, "orders", sort_by=["customer_id", "order_id"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    hot = target.table("orders").where("customer_id = 'hot'").groupBy(F.input_file_name()).count().collect()
    assert len(hot) >= 2 and sum(r["count"] for r in hot) == 4000


def test_erased_people_leave_no_row_even_after_a_stop(spark):
    from ordermart.plans.erasure import erase_customers

    class Stopping(Warehouse):
        """Stops when the orders are to be replaced."""

        def replace_table(self, df, name, **layout):
            if name == "raw_orders":
                raise RuntimeError("made to stop")
            super().replace_table(df, name, **layout)

    def rows(schema, *values):  # made-up rows; columns that do not matter are NULL
        names = [f.name for f in schema.fields]
        return spark.createDataFrame([tuple(v.get(n) for n in names) for v in values], schema)

    empty = {n: spark.read.parquet(f"{queries_folder(spark)}/{n}.parquet").schema for n in RAW_TABLES}
    raw = {
        "raw_customers": rows(empty["raw_customers"], *[
            {"customer_id": c, "customer_unique_id": p} for c, p in
            [(" c1", "ann "), ("c2", "ann"), ("c3", "bob"), ("", "ann"), ("c5", "")]]),
        "raw_orders": rows(empty["raw_orders"], *[
            {"order_id": o, "customer_id": c, "order_status": "created"} for o, c in
            [("o1", "c1"), (" o1", "c3"), ("o2", "c2 "), ("o3", "c3"), ("o4", ""), ("", "c5")]]),
        "raw_order_items": rows(empty["raw_order_items"], *[
            {"order_id": o, "order_item_id": "1"} for o in ["o1 ", "o2", "o2", "o3", "o4", ""]]),
        "raw_products": rows(empty["raw_products"], {"product_id": "p"}),
    }
    root, name = fresh(spark, "erase"), f"erase_{uuid.uuid4().hex}"
    target = Warehouse(spark, root, name)
    wh.land_raw_tables(raw, target)
    wh.build_warehouse(raw, target)
    asked = spark.createDataFrame([("ann",), ("",), ("nobody",)], "customer_unique_id string")
    with pytest.raises(RuntimeError, match="made to stop"):
        erase_customers(Stopping(spark, root, name), asked)
    done = {r.table_name: (r.rows_before, r.rows_after) for r in erase_customers(target, asked).collect()}
    assert done == {"raw_orders": (6, 3), "raw_order_items": (3, 3), "raw_customers": (5, 2), "raw_products": (1, 1),
                    "dim_customers": (5, 2), "dim_products": (1, 1), "dim_date": (0, 0), "fact_orders": (6, 3)}
    assert {r.order_id for r in target.table("fact_orders").collect()} == {"o3", "o4", ""}
    again = erase_customers(target, asked).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    for r in target.versions().where("NOT current").collect():
        assert spark.read.parquet(target.version_path(r.table_name, r.version)).count() == 0


def queries_folder(spark):
    import os

    return f"{os.environ['TEST_DATA_DIR']}/odd"


def test_overdue_lines_follow_the_streams(spark):
    from ordermart.streaming.overdue import OverdueItems

    # Made-up arrivals, in days: the orders' stream lags behind at first.
    def land(folder, name, *rows):
        made = spark.createDataFrame(list(rows), f"{name}, day int").withColumn(
            "extracted_at", F.expr("make_timestamp_ntz(2020, 1, 1, 0, 0, 0) + make_dt_interval(day)")).drop("day")
        made.coalesce(1).write.mode("append").parquet(folder)
        return made.schema

    root = fresh(spark, "overdue")
    watch = OverdueItems(spark, f"{root}/reports")

    def report():
        start = spark.sql("SELECT make_timestamp_ntz(2020, 1, 1, 0, 0, 0)").first()[0]
        return {(r.order_id, r.order_item_id): tuple(t and (t - start).days for t in r[2:]) for r in watch.report().collect()}

    def run():
        streams = [raw_stream(spark, f"{root}/{n}", s) for n, s in schemas.items()]
        run_until_caught_up(watch.start(*streams))

    item, order = "order_id string, order_item_id string", "order_id string"
    schemas = {"orders": land(f"{root}/orders", order, ("early", 0)),
               "items": land(f"{root}/items", item, ("early", "1", 5), ("late", "1", 1), (" late", "1 ", 2), ("never", "1", 1),
                             ("lagging", "1", 1), ("new", "1", 12))}
    run()
    assert report() == {("late", "1"): (1, None), ("never", "1"): (1, None), ("lagging", "1"): (1, None)}
    land(f"{root}/orders", order, ("lagging", 8), ("late", 9), ("late", 11))
    run()
    assert report() == {("late", "1"): (1, 9), ("never", "1"): (1, None)}
    land(f"{root}/items", item, ("new", "2", 19))
    run()
    assert report() == {("late", "1"): (1, 9), ("never", "1"): (1, None), ("new", "1"): (12, None)}
