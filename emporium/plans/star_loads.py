"""A stored star that takes in new orders without being rebuilt.

A full build numbers its keys anew, so keys move when rows arrive.  Here a key is
made from the business id alone: loads may come in any order, and facts that are
stored once stay right.

Every load writes its rows to folders of its own and is then entered in a ledger.
Only entered loads are read, so the tables of one load appear together, and one
that broke off leaves nothing behind in the results.  Orders that the ledger's
loads already brought are passed over, which makes loads safe to repeat.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import date_key, local_timestamp
from emporium.operators import latest_per_key
from emporium.plans.dimensions import product_attributes, purchase_order, seller_attributes
from emporium.plans.facts import DATE_KEYS, DATE_ROLES, item_rows, payment_rows
from emporium.session import path_exists, run_together, scratch_path
from emporium.sources.sinks import insert_if_absent

#: The column by which prepared rows are told apart.
BATCH = "batch"
LEDGER = "number int, run string, kind string"
_DATES = ", ".join(f"{k} int" for k in DATE_KEYS)
#: The stored tables by the kind of load that brings them.
TABLES = {
    "catalogue": {
        "dim_product": "product_key string, product_id string, product_category_name string, product_category_name_english string, product_weight_g int",
        "dim_seller": "seller_key string, seller_id string, seller_city string, seller_state string",
    },
    "orders": {
        "orders": f"order_id string, customer_key string, order_status string, {_DATES}",
        "dim_customer": "customer_key string, customer_unique_id string, customer_city string, customer_state string, customer_id string, _purchased_at timestamp_ntz",
        "fact_order_items": f"order_id string, order_item_id int, customer_key string, product_key string, seller_key string, "
        f"product_id string, seller_id string, {_DATES}, "
        "order_status string, price decimal(10,2), freight_value decimal(10,2)",
        "fact_payments": "order_id string, payment_sequential int, customer_key string, purchase_date_key int, payment_type string, "
        "payment_installments int, payment_value decimal(10,2)",
    },
}


def stable_key(business_id: Column | str) -> Column:
    """A key that depends on the business id alone: 128 bits of its SHA-256 digest, in hex."""
    value = F.col(business_id) if isinstance(business_id, str) else business_id
    return F.substring(F.sha2(F.encode(value, "UTF-8"), 256), 1, 32)


class StoredStar:
    """The star kept in the folder ``root``; one load at a time may run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        path = os.path.join(root, "ledger")
        entered = spark.read.schema(LEDGER).parquet(path).collect() if path_exists(spark, path) else []  # one row for each load
        self.loads = sorted(tuple(r) for r in entered)

    def read(self, table: str) -> DataFrame:
        """All rows of a stored table, of the customer dimension all versions."""
        kind = next(k for k, tables in TABLES.items() if table in tables)
        schema = TABLES[kind][table]
        paths = [os.path.join(self.root, table, run) for _, run, k in self.loads if k == kind]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, table: str, run: str) -> DataFrame:
        schema = next(tables[table] for tables in TABLES.values() if table in tables)
        path = os.path.join(self.root, table, run)
        df.select(*[part.split()[0] for part in schema.replace("(10,2)", "").split(", ")]).write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def _enter(self, run: str, kind: str) -> None:
        load = (len(self.loads) + 1, run, kind)
        self.spark.createDataFrame([load], LEDGER).coalesce(1).write.mode("append").parquet(os.path.join(self.root, "ledger"))
        self.loads.append(load)

    def load_catalogue(self, products: DataFrame, translation: DataFrame, sellers: DataFrame) -> bool:
        """Add the products and sellers that are not stored yet; says whether there were any."""
        run = uuid.uuid4().hex
        new_products = insert_if_absent(self.read("dim_product"), product_attributes(products, translation), ["product_id"])
        new_sellers = insert_if_absent(self.read("dim_seller"), seller_attributes(sellers), ["seller_id"])
        added = run_together(
            {
                "dim_product": lambda: self._write(new_products.withColumn("product_key", stable_key("product_id")), "dim_product", run).isEmpty(),
                "dim_seller": lambda: self._write(new_sellers.withColumn("seller_key", stable_key("seller_id")), "dim_seller", run).isEmpty(),
            }
        )
        if all(added.values()):
            return False
        self._enter(run, "catalogue")
        return True

    def load_orders(self, orders: DataFrame, buyers: DataFrame, items: DataFrame, payments: DataFrame) -> bool:
        """Add a batch of orders with their buyers, items and payments; says whether any order was new.

        An order that is stored is passed over with all that belongs to it.  One
        without a buyer record waits until a batch brings both.  Items of unknown
        products or sellers are left out, as in a full build.
        """
        prepared = self.prepare(orders.withColumn(BATCH, F.lit("all")), buyers, items, payments, scratch_path(self.spark, "order-batch"))
        return self.load_prepared({name: rows.drop(BATCH) for name, rows in prepared.items()})

    def prepare(self, orders: DataFrame, buyers: DataFrame, items: DataFrame, payments: DataFrame, path: str) -> dict[str, DataFrame]:
        """The rows that orders add to ``orders``, ``fact_order_items`` and ``fact_payments``, for any number of batches at once.

        Each order names its ``batch``, and so do the rows made of it; an order
        that several batches bring belongs to the first.  Orders are joined to
        their people, items and payments here only, so loading a batch moves
        none of them again.  The orders are stored under ``path``.
        """
        placed = placed_orders(_once(orders, buyers), buyers)
        store_batches(placed, path)
        level = self.spark.read.schema(placed.schema).parquet(path)
        known = level.select("order_id", BATCH, "customer_key", "order_status", *DATE_KEYS)
        for table, business_id in (("dim_product", "product_id"), ("dim_seller", "seller_id")):
            ids = self.read(table).select(business_id)
            # There are seldom any, and then the items need not be moved to find them.
            if not items.select(business_id).distinct().join(ids, business_id, "left_anti").isEmpty():
                items = items.join(ids, business_id, "left_semi")
        return {
            "orders": level,
            "fact_order_items": item_rows(items, known),
            "fact_payments": payment_rows(payments, known.drop("order_status", *[k for k in DATE_KEYS if k != "purchase_date_key"])),
        }

    def load_prepared(self, rows: dict[str, DataFrame]) -> bool:
        """Add the prepared rows of one batch; says whether any order was new.

        Hashes of the order ids tell whether the batch may hold stored orders.
        Only then are its rows compared with them by id.
        """
        run = uuid.uuid4().hex
        stored, hashed = self.read("orders").select("order_id"), F.xxhash64("order_id").alias("_hash")
        if not stored.select(hashed).join(rows["orders"].select(hashed), "_hash", "left_semi").isEmpty():
            rows = {name: df.join(stored, "order_id", "left_anti") for name, df in rows.items()}
        if rows["orders"].isEmpty():
            return False
        written = {name: df.withColumn("customer_key", _text(F.col("customer_key"))) for name, df in rows.items()}
        for key, business_id in (("product_key", "product_id"), ("seller_key", "seller_id")):
            written["fact_order_items"] = written["fact_order_items"].withColumn(key, stable_key(business_id))
        written["dim_customer"] = _latest(rows["orders"]).withColumn("customer_key", _text(F.col("customer_key")))
        run_together({name: (lambda name=name: self._write(written[name], name, run)) for name in written})
        self._enter(run, "orders")
        return True

    def customers(self) -> DataFrame:
        """The customer dimension as it stands: each person where their latest order went.

        A load stores only the people of its own orders, so a move costs one row
        and not a new copy of the dimension.
        """
        people = _latest(self._keyed("dim_customer"))
        return people.select(_text(F.col("customer_key")).alias("customer_key"), "customer_unique_id", "customer_city", "customer_state")

    def _keyed(self, table: str) -> DataFrame:
        """A stored table with the customer key in its short form."""
        return self.read(table).withColumn("customer_key", F.unhex("customer_key"))

    def sold_items(self) -> DataFrame:
        """The item fact with the business ids behind its keys and each person's present state."""
        people = _latest(self._keyed("dim_customer")).select("customer_key", "customer_unique_id", "customer_state")
        # Product and seller keys follow from their ids, so only the ids are moved.
        rows = self._keyed("fact_order_items").drop("product_key", "seller_key").join(people, "customer_key")
        return rows.select(
            "order_id", "order_item_id", "customer_unique_id", "product_id", "seller_id", _text(F.col("customer_key")).alias("customer_key"),
            stable_key("product_id").alias("product_key"), stable_key("seller_id").alias("seller_key"),
            "customer_state", "purchase_date_key", "order_status", "price", "freight_value",
        )


def _text(short_key: Column) -> Column:
    """A key as it is stored, from the 16 bytes that it takes while rows are moved."""
    return F.lower(F.hex(short_key))


def store_batches(rows: DataFrame, path: str) -> None:
    """Store rows by their batch, so that each batch reads only its own files."""
    rows.write.option("compression", "zstd").partitionBy(BATCH).parquet(path)


def _once(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders without repeated ids: of those with a buyer record, the one of the first batch."""
    if orders.groupBy(F.xxhash64("order_id")).count().where("count > 1").isEmpty():
        return orders
    others = F.struct(*[c for c in orders.columns if c != "order_id"])
    bought = orders.join(buyers.select("customer_id"), "customer_id", "left_semi")
    return bought.groupBy("order_id").agg(F.min_by(others, BATCH).alias("_first")).select("order_id", "_first.*")


def placed_orders(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders that have a buyer record, with the person, their place and the date keys."""
    level = orders.select(
        "order_id", "customer_id", "order_status", *[date_key(source).alias(k) for k, source in DATE_ROLES],
        local_timestamp("order_purchase_timestamp").alias("_purchased_at"), BATCH,
    )
    people = buyers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    return level.join(people, "customer_id").withColumn("customer_key", F.unhex(stable_key("customer_unique_id")))


def _latest(rows: DataFrame) -> DataFrame:
    values = ["customer_unique_id", "customer_city", "customer_state", "_purchased_at"]
    found = latest_per_key(rows.withColumn("_id", F.col("customer_id")), ["customer_key"], [*purchase_order(), F.col("customer_id")], [*values, "_id"])
    return found.withColumnRenamed("_id", "customer_id")
