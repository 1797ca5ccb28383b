"""Column expressions on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from emporium.functions import (
    CSV_NULL_TOKENS,
    date_key,
    full_id,
    is_missing,
    local_timestamp,
    money,
    null_csv_tokens,
    percent,
    rounded_int,
    rounded_quotient,
    short_id,
)
from emporium.plans.dimensions import dim_date


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_date_key_handles_blank_null_tokens_and_spaces(spark):
    df = one_col(spark, ["2017-11-24 23:59:59", "  2017-01-02 00:00:00 ", "", "   ", None, "NA", "null", "2018-05-01T05:00"])
    got = [r[0] for r in df.select(date_key("v")).collect()]
    assert got == [20171124, 20170102, None, None, None, None, None, 20180501]


def test_date_key_rejects_malformed_text(spark):
    with pytest.raises(Exception):
        one_col(spark, ["soon"]).select(date_key("v")).collect()
    with pytest.raises(Exception):
        one_col(spark, ["2017"]).select(date_key("v")).collect()


def test_local_timestamp_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = one_col(spark, ["2017-10-15 00:30:00"]).select(local_timestamp("v").alias("t"), date_key("v").alias("k")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got["t"] == dt.datetime(2017, 10, 15, 0, 30)
    assert got["k"] == 20171015


def test_money_rounds_half_up_and_overflow_fails(spark):
    got = [r[0] for r in one_col(spark, ["1.005", "58.9", "120", "", None, "0.00"]).select(money("v")).collect()]
    assert got == [Decimal("1.01"), Decimal("58.90"), Decimal("120.00"), None, None, Decimal("0.00")]
    with pytest.raises(Exception):
        one_col(spark, ["100000000"]).select(money("v")).collect()


def test_rounded_int_rounds_half_away_from_zero(spark):
    got = [r[0] for r in one_col(spark, ["2.5", "-2.5", "2.4", "NA", "", None, " 7 "]).select(rounded_int("v")).collect()]
    assert got == [3, -3, 2, None, None, None, 7]


def test_percent_is_exact_and_null_on_zero(spark):
    rows = [(1, 3), (2, 3), (-1, 8), (1, 8), (5, 0), (None, 4), (7, None), (987, 4859)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(percent("n", "d")).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("-12.50"), Decimal("12.50"), None, None, None, Decimal("20.31")]


def test_rounded_quotient_on_money(spark):
    df = spark.createDataFrame([(Decimal("10.00"), 3), (Decimal("0.05"), 2), (Decimal("-0.05"), 2)], "s decimal(38,2), n long")
    got = [r[0] for r in df.select(rounded_quotient("s", "n")).collect()]
    assert got == [Decimal("3.33"), Decimal("0.03"), Decimal("-0.03")]


def test_csv_null_tokens_exact_and_space_kept(spark):
    values = ["", " ", "x", "None ", *CSV_NULL_TOKENS]
    got = [r[0] for r in one_col(spark, values).select(null_csv_tokens("v")).collect()]
    assert got[:4] == [None, " ", "x", "None "]
    assert all(v is None for v in got[4:])


def test_is_missing(spark):
    got = [r[0] for r in one_col(spark, [None, "", "  ", "NA", "N/A", "null", "NULL", " NA ", "n/a", "x"]).select(is_missing("v")).collect()]
    assert got == [True, True, True, True, True, True, True, True, False, False]


def test_calendar_iso_week_and_weekday(spark):
    cal = {r["full_date"]: r for r in dim_date(spark, "2016-01-01", "2019-12-31").collect()}
    assert len(cal) == 1461
    jan3 = cal[dt.date(2016, 1, 3)]
    assert (jan3["date_key"], jan3["week_of_year"], jan3["day_of_week"], jan3["day_name"], jan3["is_weekend"]) == (
        20160103, 53, 7, "Sunday", True,
    )
    dec30 = cal[dt.date(2019, 12, 30)]
    assert (dec30["week_of_year"], dec30["day_of_week"], dec30["day_name"], dec30["is_weekend"]) == (1, 1, "Monday", False)
    assert jan3["quarter"] == 1 and dec30["quarter"] == 4


def test_sql_date_key_function_agrees_with_the_column_expression(spark):
    from emporium.functions.sql import register_sql_functions

    register_sql_functions(spark)
    values = ["2017-11-24 23:59:59", " 2017-01-02 00:00:00 ", "", "NA", None, "2018-05-01T05:00"]
    df = one_col(spark, values)
    df.createOrReplaceTempView("date_texts")
    via_sql = [r[0] for r in spark.sql("SELECT date_key(v) FROM date_texts").collect()]
    assert via_sql == [r[0] for r in df.select(date_key("v")).collect()]
    with pytest.raises(Exception):
        spark.sql("SELECT date_key('soon')").collect()


def test_short_ids_keep_ids_apart_and_give_them_back(spark):
    ids = ["0" * 32, "0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "a" * 32 + "\n", "", "x" * 16, "\0", "é", "a" * 31, None]
    df = spark.createDataFrame([(i,) for i in ids], "id string").select("id", short_id("id").alias("short"))
    rows = df.select("id", "short", full_id("short").alias("back")).collect()
    assert [r["back"] for r in rows] == ids
    assert len({r["short"] and bytes(r["short"]) for r in rows}) == len(ids)
    assert len(rows[1]["short"]) == 16
