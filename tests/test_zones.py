"""Zone-less times give the same results in every session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from emporium.functions.dates import date_key
from emporium.functions.sql import register_sql_functions
from emporium.plans.analytics import approval_lag_by_month, seller_monthly_revenue
from emporium.plans.dimensions import customer_locations

KEY = "spark.sql.session.timeZone"


@pytest.fixture(params=["UTC", "America/Sao_Paulo", "Pacific/Apia"])
def zone(spark, request):
    before = spark.conf.get(KEY)
    spark.conf.set(KEY, request.param)
    yield request.param
    spark.conf.set(KEY, before)


def test_day_keys(spark, zone):
    """Samoa had no 2011-12-30, and Brazil no midnight on 2017-10-15."""
    register_sql_functions(spark)
    rows = spark.createDataFrame([("2011-12-30 12:00:00",), ("2017-10-15 00:30:00",), ("\t",), (" \n",)], "t string")
    expected = [20111230, 20171015, None, None]
    assert [r[0] for r in rows.select(date_key("t")).collect()] == expected
    assert [r[0] for r in rows.select(F.expr("date_key(t)")).collect()] == expected


def test_latest_location_and_approval_lag_over_a_clock_change(spark, zone):
    orders = spark.createDataFrame(
        [("a", "2017-10-15 00:50:00", "2017-10-15 03:20:00"), ("b", "2017-10-15 01:10:00", None), ("c", None, None)],
        "customer_id string, order_purchase_timestamp string, order_approved_at string",
    )
    buyers = spark.createDataFrame([(c, "p", f"city {c}", "SP") for c in "abc"], "customer_id string, customer_unique_id string, customer_city string, customer_state string")
    assert [r["customer_city"] for r in customer_locations(orders, buyers).collect()] == ["city b"]
    assert [r["avg_lag_hours"] for r in approval_lag_by_month(orders).collect()] == [2.5]


def test_items_of_a_seller_are_added_up_before_they_meet(spark):
    rows = spark.createDataFrame([("s", 20170105, "o1", 1.0, 0.5), ("t", 20170105, "o1", 1.0, 0.5)], "seller_id string, purchase_date_key int, order_id string, price double, freight_value double")
    found = seller_monthly_revenue(rows, spark.createDataFrame([("s",)], "seller_id string"))
    assert [(r["seller_id"], r["items"]) for r in found.collect()] == [("s", 1)]
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("LeftSemi") < plan.index("partial_sum")  # the join stands above the grouping
