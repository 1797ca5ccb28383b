"""Build small staged export tables (all text) for tests.

All ids, names and amounts here are made up for the tests.
"""

from __future__ import annotations

ORDER_COLS = (
    "order_id customer_id order_status order_purchase_timestamp order_approved_at "
    "order_delivered_carrier_date order_delivered_customer_date order_estimated_delivery_date"
).split()
BUYER_COLS = "customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state".split()
ITEM_COLS = "order_id order_item_id product_id seller_id shipping_limit_date price freight_value".split()
PAYMENT_COLS = "order_id payment_sequential payment_type payment_installments payment_value".split()
PRODUCT_COLS = "product_id product_category_name product_weight_g".split()
TRANSLATION_COLS = "product_category_name product_category_name_english".split()
SELLER_COLS = "seller_id seller_zip_code_prefix seller_city seller_state".split()


def frame(spark, cols, rows):
    schema = ", ".join(f"{c} string" for c in cols)
    return spark.createDataFrame([tuple(r) for r in rows], schema)


def order(oid, cid, status="delivered", purchase="2017-03-10 10:00:00", delivered="2017-03-15 10:00:00", estimate="2017-03-20 00:00:00", approved="2017-03-10 11:00:00", carrier="2017-03-11 10:00:00"):
    return (oid, cid, status, purchase, approved, carrier, delivered, estimate)


def staged(spark, orders=(), buyers=(), items=(), payments=(), products=(), translation=(), sellers=()):
    return {
        "shop_orders": frame(spark, ORDER_COLS, orders),
        "buyers": frame(spark, BUYER_COLS, buyers),
        "order_items": frame(spark, ITEM_COLS, items),
        "order_payments": frame(spark, PAYMENT_COLS, payments),
        "products": frame(spark, PRODUCT_COLS, products),
        "category_translation": frame(spark, TRANSLATION_COLS, translation),
        "sellers": frame(spark, SELLER_COLS, sellers),
    }
