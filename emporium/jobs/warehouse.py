"""Jobs that build the star's dimensions and facts from staged exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.plans import dimensions as dims
from emporium.plans import facts
from emporium.jobs.sql_fragments import day_key as _dk, with_star as _ws
from emporium.session import run_together
from emporium.sources import read_exports


def order_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's five event times as YYYYMMDD day keys."""
    t = read_exports(spark, source_dir, ["shop_orders"])
    return facts.order_date_keys(t["shop_orders"])


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: one row per person with their latest location."""
    t = read_exports(spark, source_dir, ["shop_orders", "buyers"])
    return dims.dim_customer(t["shop_orders"], t["buyers"]).select(
        "customer_key", "customer_unique_id", "customer_city", "customer_state"
    )


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with English category names and whole-gram weights."""
    t = read_exports(spark, source_dir, ["products", "category_translation"])
    return dims.dim_product(t["products"], t["category_translation"]).select(
        "product_key", "product_id", "product_category_name", "product_category_name_english", "product_weight_g"
    )


def dim_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension with a dense key in seller id order."""
    t = read_exports(spark, source_dir, ["sellers"])
    return dims.dim_seller(t["sellers"]).select("seller_key", "seller_id", "seller_city", "seller_state")


def star_dimensions(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The four dimensions, built once from one read of the exports."""
    t = read_exports(spark, source_dir)
    # Each dimension numbers its keys with its own jobs; run them side by side.
    built = run_together(
        {
            "dim_date": lambda: dims.dim_date(spark),
            "dim_customer": lambda: dims.dim_customer(t["shop_orders"], t["buyers"]),
            "dim_product": lambda: dims.dim_product(t["products"], t["category_translation"]),
            "dim_seller": lambda: dims.dim_seller(t["sellers"]),
        }
    )
    return {"tables": t, **built}


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Item fact with surrogate keys and five date keys."""
    s = star_dimensions(spark, source_dir)
    t = s["tables"]
    return facts.fact_order_items(
        t["order_items"], t["shop_orders"], t["buyers"], s["dim_customer"], s["dim_product"], s["dim_seller"]
    )


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Payment fact with customer and purchase date keys."""
    t = read_exports(spark, source_dir, ["order_payments", "shop_orders", "buyers"])
    customers = dims.dim_customer(t["shop_orders"], t["buyers"])
    return facts.fact_payments(t["order_payments"], t["shop_orders"], t["buyers"], customers)


# Reference statements of the results above, in DuckDB SQL over the staged
# tables registered as views under their own names.

ORDER_DATE_KEYS_SQL = f"""
SELECT order_id,
       {_dk('order_purchase_timestamp')} AS purchase_date_key,
       {_dk('order_approved_at')} AS approved_date_key,
       {_dk('order_delivered_carrier_date')} AS shipped_date_key,
       {_dk('order_delivered_customer_date')} AS delivered_date_key,
       {_dk('order_estimated_delivery_date')} AS estimated_delivery_date_key
FROM shop_orders
"""

DIM_CUSTOMER_SQL = _ws(
    "SELECT row_number() OVER (ORDER BY customer_unique_id) AS customer_key, customer_unique_id, customer_city, customer_state FROM customer_locs"
)

DIM_SELLER_SQL = (
    "SELECT row_number() OVER (ORDER BY seller_id, seller_city, seller_state) AS seller_key, "
    "seller_id, seller_city, seller_state FROM sellers"
)

FACT_ORDER_ITEMS_SQL = _ws(
    """
    SELECT r.order_id, r.order_item_id, c.customer_key, p.product_key, s.seller_key,
           r.purchase_date_key, r.approved_date_key, r.shipped_date_key, r.delivered_date_key,
           r.estimated_delivery_date_key, r.order_status, r.price, r.freight_value
    FROM item_rows r
    JOIN (SELECT customer_unique_id, row_number() OVER (ORDER BY customer_unique_id) AS customer_key FROM customer_locs) c
      ON r.customer_unique_id = c.customer_unique_id
    JOIN (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key FROM products) p
      ON r.product_id = p.product_id
    JOIN (SELECT seller_id, row_number() OVER (ORDER BY seller_id, seller_city, seller_state) AS seller_key FROM sellers) s
      ON r.seller_id = s.seller_id
    """
)

FACT_PAYMENTS_SQL = _ws(
    """
    SELECT r.order_id, r.payment_sequential, c.customer_key, r.purchase_date_key, r.payment_type,
           r.payment_installments, r.payment_value
    FROM payment_rows r
    JOIN (SELECT customer_unique_id, row_number() OVER (ORDER BY customer_unique_id) AS customer_key FROM customer_locs) c
      ON r.customer_unique_id = c.customer_unique_id
    """
)
