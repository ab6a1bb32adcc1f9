"""Edge cases of the text parsers, including malformed values made up for the test."""

from datetime import datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ordermart.functions.calendar import DAY_NAMES, MONTH_NAMES, calendar_columns
from ordermart.functions.cleaning import (
    blank_to_null,
    is_blank,
    parse_amount,
    parse_count,
    parse_day_first_timestamp,
    trimmed,
)
from ordermart.functions.measures import ratio


def one(spark, value, expr):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("v")).first().v


@pytest.mark.parametrize(
    "text, expected",
    [
        ("100.00", D("100.00")),
        ("  51.47", D("51.47")),
        ("19.995", D("20.00")),
        ("-1.005", D("-1.01")),
        ("1.004", D("1.00")),
        ("7", D("7.00")),
        ("-53.31", D("-53.31")),
        ("99999999.99", D("99999999.99")),
        ("99999999.995", None),
        ("12345678901.00", None),
        ("315,32", None),
        ("R$ 12.00", None),
        ("1e3", None),
        ("+5.00", None),
        (".5", None),
        ("5.", None),
        ("5.00\t", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_amount(spark, text, expected):
    assert one(spark, text, parse_amount) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("40", 40), (" 7 ", 7), ("007", 7), ("40.0", None), ("-1", None), ("n/a", None), ("", None), (None, None)],
)
def test_parse_count(spark, text, expected):
    assert one(spark, text, parse_count) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("24/08/2018 16:47", datetime(2018, 8, 24, 16, 47)),
        ("5/3/2020 9:7", datetime(2020, 3, 5, 9, 7)),
        ("  03/09/2019 01:17 ", datetime(2019, 9, 3, 1, 17)),
        ("29/02/2020 00:00", datetime(2020, 2, 29, 0, 0)),
        ("29/02/2019 00:00", None),
        ("31/02/2018 10:00", None),
        ("1/1/2020 24:00", None),
        ("1/1/2020 23:60", None),
        ("06/03/2021 20:18:08", None),
        ("09/06/20 00:06", None),
        ("2020-03-05 09:07", None),
        ("05/03/2020", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_timestamp(spark, text, expected):
    assert one(spark, text, parse_day_first_timestamp) == expected


def test_timestamp_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert one(spark, "15/10/2017 00:30", parse_day_first_timestamp) == datetime(2017, 10, 15, 0, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_trim_keeps_tabs_and_blanks(spark):
    assert one(spark, " delivered\t", trimmed) == "delivered\t"
    assert one(spark, "   ", trimmed) == ""
    assert one(spark, "   ", blank_to_null) is None
    assert one(spark, "  ", is_blank) is True
    assert one(spark, "\t", is_blank) is False
    assert one(spark, None, is_blank) is False


def test_calendar_names(spark):
    df = spark.createDataFrame([("2018-01-23",), ("2018-03-04",)], "s string").select(
        F.col("s").cast("date").alias("d")
    )
    got = df.select(*[c.alias(n) for n, c in calendar_columns(F.col("d")).items()]).collect()
    assert (got[0].month_name, got[0].day_name, got[0].day_of_week, got[0].quarter) == ("January", "Tuesday", 3, 1)
    assert (got[1].month_name, got[1].day_name, got[1].day_of_week) == ("March", "Sunday", 1)
    assert len(MONTH_NAMES) == 12 and len(DAY_NAMES) == 7
    empty = spark.createDataFrame([(None,)], "d date").select(
        *[c.alias(n) for n, c in calendar_columns(F.col("d")).items()]
    ).first()
    assert all(v is None for v in empty)


def test_ratio_is_exact_at_every_precision(spark):
    from decimal import ROUND_HALF_UP, getcontext

    getcontext().prec = 60
    cases = [(D("0.06"), 11), (D("1520.00"), 6), (D("-0.05"), 10), (D("2355.00"), 7),
             (D("123456789012.34"), 99999989), (D("0.01"), 3), (D("5.00"), 0), (None, 4)]
    df = spark.createDataFrame(cases, "num decimal(28,2), n long")
    got = df.select("num", "n", *[ratio("num", "n", dp).alias(f"r{dp}") for dp in (2, 5, 8)]).collect()
    for r in got:
        for dp in (2, 5, 8):
            if r.num is None or r.n == 0:
                assert r[f"r{dp}"] is None
            else:
                exp = (r.num / D(r.n)).quantize(D(1).scaleb(-dp), rounding=ROUND_HALF_UP)
                assert r[f"r{dp}"] == exp


def test_table_level_parsers_keep_other_columns(spark):
    from ordermart.functions.cleaning import blanks_to_null, parse_counts, parse_decimals, parse_timestamps

    df = spark.createDataFrame(
        [("a", " 19.995 ", "40", "5/3/2020 9:7", " x "), ("b", "1,5", "-1", "31/02/2020 00:00", "")],
        "k string, amount string, qty string, at string, note string",
    )
    out = blanks_to_null(parse_timestamps(parse_counts(parse_decimals(df, ["amount"]), ["qty"]), ["at"]), ["note"])
    assert out.columns == df.columns
    rows = {r.k: r for r in out.collect()}
    assert (rows["a"].amount, rows["a"].qty, rows["a"].at, rows["a"].note) == (
        D("20.00"), 40, datetime(2020, 3, 5, 9, 7), "x")
    assert (rows["b"].amount, rows["b"].qty, rows["b"].at, rows["b"].note) == (None, None, None, None)


def test_label_by_threshold_with_other_bounds(spark):
    from ordermart.functions.measures import label_by_threshold

    df = spark.createDataFrame([(D("2000000.00"),), (D("1999999.99"),), (D("1000000.00"),), (D("5.00"),), (None,)],
                               "monetary decimal(28,2)")
    tiers = [(2_000_000, "High Value"), (1_000_000, "Medium Value")]
    got = [r.customer_segment for r in label_by_threshold(df, "monetary", tiers).collect()]
    assert got == ["High Value", "Medium Value", "Medium Value", "Low Value", "Low Value"]


def test_strict_parsing_fails_on_malformed_text_only(spark):
    from ordermart.functions.cleaning import parse_counts, parse_decimals, parse_timestamps

    df = spark.createDataFrame([("1.50", "7", "1/2/2020 3:04"), ("", None, " ")], "a string, n string, t string")
    good = parse_timestamps(parse_counts(parse_decimals(df, ["a"], strict=True), ["n"], strict=True), ["t"], strict=True)
    assert [tuple(r) for r in good.collect()] == [(D("1.50"), 7, datetime(2020, 2, 1, 3, 4)), (None, None, None)]
    with pytest.raises(Exception, match="malformed n: 1.5"):
        parse_counts(df.selectExpr("'1.5' AS n"), ["n"], strict=True).collect()
