"""Dimensions of the star: calendar, customer, product and seller."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import (
    date_parts,
    date_series,
    day_labels,
    label_with_fallback,
    local_timestamp,
    rounded_int,
)
from emporium.functions.dates import date_key_of
from emporium.operators import latest_per_key, surrogate_key

# The calendar the warehouse covers by default: every day of 2016 to 2019.
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2019-12-31"

# English names for category codes that the translation list lacks.
CATEGORY_OVERRIDES = {
    "pc_gamer": "pc_gamer",
    "portateis_cozinha_e_preparadores_de_alimentos": "portable_kitchen_food_preparers",
}
UNKNOWN = "unknown"


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Calendar: one row per day with its YYYYMMDD key, parts and labels."""
    days = date_series(spark, start, end)
    d = F.col("full_date")
    return days.select(date_key_of(d).alias("date_key"), d, *date_parts(d), *day_labels(d))


def purchase_order(ts_col: str = "_purchased_at") -> list:
    """Sort order that puts an order's latest purchase time first and a missing time last."""
    age = F.lit("2000-01-01 00:00:00").cast("timestamp_ntz") - F.col(ts_col)  # an interval of zone-less times
    return [F.col(ts_col).isNull(), age]


def customer_locations(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Each person's city and state from their most recent order (SCD type 1).

    Buyer records join their order on ``customer_id``; people without an
    order are left out.  The latest purchase time wins, a missing time loses
    to any real one, and equal times go to the smallest ``customer_id``.
    """
    joined = buyers.select("customer_id", "customer_unique_id", "customer_city", "customer_state").join(
        orders.select("customer_id", local_timestamp("order_purchase_timestamp").alias("_purchased_at")),
        "customer_id",
    )
    return latest_per_key(
        joined,
        ["customer_unique_id"],
        [*purchase_order(), F.col("customer_id")],
        ["customer_city", "customer_state"],
    )


def dim_customer(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Customer dimension with a dense key in ``customer_unique_id`` order."""
    return surrogate_key(customer_locations(orders, buyers), ["customer_unique_id"], "customer_key")


def product_attributes(
    products: DataFrame,
    translation: DataFrame,
    overrides: Mapping[str, str] = CATEGORY_OVERRIDES,
    default: str = UNKNOWN,
) -> DataFrame:
    """Every product with its category, English category name and whole-gram weight."""
    t = translation.select(
        F.col("product_category_name").alias("_code"),
        F.col("product_category_name_english").alias("_english"),
    )
    p = products.select("product_id", "product_category_name", "product_weight_g")
    joined = p.join(t, p["product_category_name"] == t["_code"], "left")
    category = F.col("product_category_name")
    return joined.select(
        "product_id",
        F.coalesce(F.when(category != "", category), F.lit(default)).alias("product_category_name"),
        label_with_fallback(F.col("_english"), category, overrides, default).alias("product_category_name_english"),
        rounded_int("product_weight_g").alias("product_weight_g"),
    )


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Product dimension with a dense key in ``product_id`` order."""
    return surrogate_key(product_attributes(products, translation), ["product_id"], "product_key")


def seller_attributes(sellers: DataFrame) -> DataFrame:
    """Every seller row with city and state as given (no deduplication)."""
    return sellers.select("seller_id", "seller_city", "seller_state")


def dim_seller(sellers: DataFrame) -> DataFrame:
    """Seller dimension with a dense key in ``seller_id`` order."""
    return surrogate_key(seller_attributes(sellers), ["seller_id"], "seller_key")
