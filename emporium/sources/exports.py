"""The marketplace's export tables as staged Parquet.

Each export is a table of text columns (the CSV values as they were), stored
as ``<folder>/<name>.parquet``.  Columns are selected by name, so a scan
reads only what a query uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from emporium.functions import full_id, short_id

# The seven marketplace exports and the columns the warehouse reads from them.
EXPORT_TABLES = {
    "shop_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_approved_at",
        "order_delivered_carrier_date",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
    ),
    "buyers": ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"),
    "order_items": (
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "shipping_limit_date",
        "price",
        "freight_value",
    ),
    "order_payments": ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    "products": ("product_id", "product_category_name", "product_weight_g"),
    "category_translation": ("product_category_name", "product_category_name_english"),
    "sellers": ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
}

# Ids that are 32 hex digits in the exports.
LONG_IDS = ("order_id", "customer_id", "customer_unique_id", "product_id", "seller_id")


def with_short_ids(df: DataFrame) -> DataFrame:
    """An export with its long ids in their short form, for steps that move its rows."""
    return df.withColumns({c: short_id(c) for c in df.columns if c in LONG_IDS})


def with_full_ids(df: DataFrame) -> DataFrame:
    """The export behind ``with_short_ids``."""
    return df.withColumns({c: full_id(c) for c in df.columns if c in LONG_IDS})


def read_export(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One staged table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_exports(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Several staged tables by name (all seven exports by default)."""
    return {n: read_export(spark, folder, n) for n in (names or list(EXPORT_TABLES))}
