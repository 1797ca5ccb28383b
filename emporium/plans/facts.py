"""Facts of the star: order items and payments, plus the orders' date keys.

Both facts are built from order-level attributes (status, person, five date
keys) computed once per order and then joined to the much larger item and
payment tables on ``order_id``, so the largest table is shuffled only once.
The two facts are never joined to each other: items times payments would
inflate both amounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions import date_key, full_id, local_timestamp, money, short_id
from emporium.functions.dates import date_key_of
from emporium.functions.text import missing_to_null
from emporium.operators import group_numbers, resolve_keys
from emporium.plans.dimensions import purchase_order

# The five event times of an order and the date keys made from them.
DATE_ROLES = (
    ("purchase_date_key", "order_purchase_timestamp"),
    ("approved_date_key", "order_approved_at"),
    ("shipped_date_key", "order_delivered_carrier_date"),
    ("delivered_date_key", "order_delivered_customer_date"),
    ("estimated_delivery_date_key", "order_estimated_delivery_date"),
)
DATE_KEYS = tuple(k for k, _ in DATE_ROLES)

ITEM_FACT_COLUMNS = (
    "order_id",
    "order_item_id",
    "customer_key",
    "product_key",
    "seller_key",
    *DATE_KEYS,
    "order_status",
    "price",
    "freight_value",
)
PAYMENT_FACT_COLUMNS = (
    "order_id",
    "payment_sequential",
    "customer_key",
    "purchase_date_key",
    "payment_type",
    "payment_installments",
    "payment_value",
)


def _int(c: str):
    """Whole-number text as int; missing text gives NULL, other text fails."""
    return missing_to_null(F.col(c)).cast("int")


def order_date_keys(orders: DataFrame) -> DataFrame:
    """Each order's five event times as integer YYYYMMDD day keys."""
    return orders.select("order_id", *[date_key(src).alias(k) for k, src in DATE_ROLES])


def order_attributes(orders: DataFrame, buyers: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """One row per order that has a buyer record: person, status and date keys.

    ``customers`` is the customer dimension; when given, its ``customer_key``
    is attached.  Every person with an order is in that dimension by
    construction, so callers that need no key can leave it out and save a
    shuffle.
    """
    o = orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[date_key(src).alias(k) for k, src in DATE_ROLES],
    )
    rows = o.join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
    if customers is not None:
        rows = rows.join(customers.select("customer_unique_id", "customer_key"), "customer_unique_id")
    return rows.drop("customer_id")


def item_rows(
    items: DataFrame,
    order_level: DataFrame,
    products: DataFrame | None = None,
    sellers: DataFrame | None = None,
) -> DataFrame:
    """Order items with their order's attributes and their product and seller.

    ``products`` and ``sellers`` are dimension rows whose columns are
    attached; items whose order, product or seller is unknown drop out.
    Leave them out to attach them later (as surrogate keys, for example).
    Prices are exact ``decimal(10,2)``.
    """
    i = items.select(
        "order_id",
        _int("order_item_id").alias("order_item_id"),
        "product_id",
        "seller_id",
        money("price").alias("price"),
        money("freight_value").alias("freight_value"),
    )
    rows = i.join(order_level, "order_id")
    if products is not None:
        rows = rows.join(products, "product_id")
    if sellers is not None:
        rows = rows.join(sellers, "seller_id")
    return rows


def fact_order_items(
    items: DataFrame,
    orders: DataFrame,
    buyers: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    dim_seller: DataFrame,
) -> DataFrame:
    """Item fact at order-item grain with surrogate and date keys."""
    # The customer key is attached per order, before the join to the larger item table.
    rows = item_rows(items, order_attributes(orders, buyers, dim_customer))
    keyed = resolve_keys(rows, [(dim_product, "product_id", "product_key"), (dim_seller, "seller_id", "seller_key")])
    return keyed.select(*ITEM_FACT_COLUMNS)


def payment_rows(payments: DataFrame, order_level: DataFrame) -> DataFrame:
    """Payments of known orders with the order's attributes; repeated rows all kept."""
    p = payments.select(
        "order_id",
        _int("payment_sequential").alias("payment_sequential"),
        "payment_type",
        _int("payment_installments").alias("payment_installments"),
        money("payment_value").alias("payment_value"),
    )
    return p.join(order_level, "order_id")


def fact_payments(payments: DataFrame, orders: DataFrame, buyers: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Payment fact at payment grain with customer and purchase date keys."""
    rows = payment_rows(payments, order_attributes(orders, buyers, dim_customer))
    return rows.select(*PAYMENT_FACT_COLUMNS)


#: Stored dimensions of up to so many rows are sent to every task instead of moving the fact rows to them.
BROADCAST_ROWS = 500_000


def numbered_orders(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders that have a buyer record, with the ``customer_key`` of their person, stored.

    This gives the customer dimension (``people_of``) and what the facts take
    from an order (``level_of``), so orders are joined to their buyers once.
    Order and person ids are in their short form.
    """
    o = orders.select(
        short_id("order_id").alias("order_id"),
        short_id("customer_id").alias("customer_id"),
        "order_status",
        local_timestamp("order_purchase_timestamp").alias("_purchased_at"),
        *[date_key(src).alias(k) for k, src in DATE_ROLES if k != "purchase_date_key"],
    )
    b = buyers.select(
        short_id("customer_id").alias("customer_id"),
        short_id("customer_unique_id").alias("customer_unique_id"),
        "customer_city",
        "customer_state",
    )
    latest = [*purchase_order(), full_id("customer_id"), F.col("customer_city"), F.col("customer_state")]
    keep = [
        "customer_city", "customer_state", "order_id", "order_status",
        date_key_of("_purchased_at").alias("purchase_date_key"), *[k for k in DATE_KEYS if k != "purchase_date_key"],
    ]
    person = full_id("customer_unique_id")
    return group_numbers(b.join(o, "customer_id"), "customer_unique_id", person, latest, keep, "customer_key", "is_latest")


def people_of(numbered: DataFrame) -> DataFrame:
    """The customer dimension: each person with the city and state of their latest order."""
    return numbered.where("is_latest").withColumn("customer_unique_id", full_id("customer_unique_id"))


def level_of(numbered: DataFrame) -> DataFrame:
    """What the facts take from an order; one of an unknown person has no facts."""
    known = numbered.where(F.col("customer_unique_id").isNotNull())
    return known.select("order_id", "customer_key", "order_status", *DATE_KEYS)


def _lookup(dim: DataFrame, business_id: str, key: str) -> DataFrame:
    rows = dim.select(short_id(business_id).alias(business_id), key)
    return F.broadcast(rows) if dim.count() <= BROADCAST_ROWS else rows


def keyed_items(items: DataFrame, level: DataFrame, dim_product: DataFrame, dim_seller: DataFrame) -> DataFrame:
    """Rows of the item fact with short order ids, from the orders' ``level_of``.

    Sellers and products come first, so that only their keys go on to the orders.
    """
    rows = items.select(
        *[short_id(c).alias(c) for c in ("order_id", "product_id", "seller_id")],
        _int("order_item_id").alias("order_item_id"),
        money("price").alias("price"),
        money("freight_value").alias("freight_value"),
    )
    for dim, business_id, key in ((dim_seller, "seller_id", "seller_key"), (dim_product, "product_id", "product_key")):
        rows = rows.join(_lookup(dim, business_id, key), business_id).drop(business_id)
    return rows.join(level, "order_id").select(*ITEM_FACT_COLUMNS)


def keyed_payments(payments: DataFrame, level: DataFrame) -> DataFrame:
    """Rows of the payment fact with short order ids, from the orders' ``level_of``."""
    rows = payment_rows(payments.withColumn("order_id", short_id("order_id")), level.select("order_id", "customer_key", "purchase_date_key"))
    return rows.select(*PAYMENT_FACT_COLUMNS)
