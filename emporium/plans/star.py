"""Assemble fact rows from the staged exports.

Analyses read the facts' rows by business key (person, product, seller)
together with the dimension attributes they need.  Surrogate keys are a
one-to-one renaming of those business keys, so leaving them out changes no
result and saves the work of numbering.  The joins that decide which rows
belong to a fact are always kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.plans import dimensions as dims
from emporium.plans import facts

# Order statuses that do not count as sales.
EXCLUDED_STATUSES = ("canceled", "unavailable")


def item_facts(t: dict[str, DataFrame], with_sellers: bool = True) -> DataFrame:
    """Rows of the item fact with person, product and seller attributes.

    Analyses grouped by seller leave the sellers out and look them up after
    the grouping: joined first, all items of a large seller would stay in the
    task that joined them.
    """
    return facts.item_rows(
        t["order_items"],
        facts.order_attributes(t["shop_orders"], t["buyers"]),
        dims.product_attributes(t["products"], t["category_translation"]),
        dims.seller_attributes(t["sellers"]) if with_sellers else None,
    )


def payment_facts(t: dict[str, DataFrame]) -> DataFrame:
    """Rows of the payment fact with the order's person and date keys."""
    return facts.payment_rows(t["order_payments"], facts.order_attributes(t["shop_orders"], t["buyers"]))


def stored_item_facts(star: dict[str, DataFrame]) -> DataFrame:
    """Rows of a stored item fact with the business keys and attributes analyses use.

    Surrogate keys are swapped back for the person, product and seller they
    stand for; ``purchase_month`` is kept when the fact was read with its
    layout column, so date filters can prune partitions.
    """
    people = star["dim_customer"].select("customer_key", "customer_unique_id")
    products = star["dim_product"].select("product_key", "product_id", "product_category_name_english")
    sellers = star["dim_seller"].select("seller_key", "seller_id", "seller_state")
    return (
        star["fact_order_items"]
        .join(people, "customer_key")
        .join(products, "product_key")
        .join(sellers, "seller_key")
        .drop("customer_key", "product_key", "seller_key")
    )


def sold(rows: DataFrame, excluded: tuple[str, ...] = EXCLUDED_STATUSES) -> DataFrame:
    """Rows whose status counts as a sale; a NULL status does not."""
    return rows.where(~F.col("order_status").isin(*excluded))


def customer_states(t: dict[str, DataFrame]) -> DataFrame:
    """Each person's current city and state (the customer dimension's attributes)."""
    return dims.customer_locations(t["shop_orders"], t["buyers"])
