"""The business questions, answered from a stored star.

The stored facts already hold only items of known orders, products and
sellers, so each answer joins just the dimensions whose columns it shows, and
the months in question are the only ones read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.plans import analytics as a
from emporium.plans.star import sold


def figures(df: DataFrame, question: str, period: Column, category: Column, measures: list[str]) -> DataFrame:
    """One row for each measure of each row of ``df``; a NULL value keeps its row."""
    named = df.select(
        F.lit(question).alias("question"), period.alias("period"), category.alias("category"), *[F.col(m).cast(a.MONEY).alias(m) for m in measures]
    )
    return named.unpivot(["question", "period", "category"], measures, "measure", "value")


def business_answers(star: dict[str, DataFrame]) -> DataFrame:
    """Monthly sales, top categories per year and late deliveries: question, period, category, measure, value."""
    items, calendar = star["fact_order_items"], star["dim_date"]
    names = star["dim_product"].select("product_key", "product_category_name_english")
    months = a.monthly_sales(sold(items), calendar)
    tops = a.top_categories_by_year(sold(items).join(names, "product_key"), calendar)
    every = F.lit("all")
    return (
        figures(months, "monthly_sales", F.date_format("month", "yyyy-MM"), every, ["sales", "previous_sales", "change", "change_pct"])
        .unionByName(figures(tops, "top_categories", F.col("year").cast("string"), F.col("category"), ["sales", "position"]))
        .unionByName(figures(a.late_delivery_rate(items), "late_deliveries", every, every, ["orders_with_dates", "late_orders", "late_pct"]))
    )
