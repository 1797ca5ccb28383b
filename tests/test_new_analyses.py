"""Sales by category and state, and payment delays, on rows made up for these tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from emporium.jobs import analytics as jobs
from emporium.plans.analytics import payment_delay_by_type


def test_an_order_counts_once_per_payment_type(spark):
    orders = spark.createDataFrame(
        [("a", "2017-01-01 00:00:00", "2017-01-02 12:00:00"), ("b", "2017-01-01 00:00:00", " 2017-01-01 12:00:00 "), ("c", "2017-01-01 00:00:00", "NA")],
        "order_id string, order_purchase_timestamp string, order_approved_at string",
    )
    payments = spark.createDataFrame([("a", "card"), ("a", "card"), ("a", "voucher"), ("b", "card"), ("c", "boleto")], "order_id string, payment_type string")
    assert {tuple(r) for r in payment_delay_by_type(payments, orders).collect()} == {("card", 2, 1.0, 1.5), ("voucher", 1, 1.5, 1.5)}


def test_categories_add_up_to_the_states_sales(spark, data_root):
    src = os.path.join(data_root, "odd")
    added = jobs.sales_by_category_and_state(spark, src).groupBy("month", "customer_state").agg(F.sum("items").alias("items"), F.sum("sales").cast("decimal(38,2)").alias("sales"))
    whole = jobs.monthly_sales_by_state(spark, src)
    assert added.count() > 0 and added.exceptAll(whole).count() == 0 == whole.exceptAll(added).count()
