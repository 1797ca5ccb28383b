"""Filling the stored star from staged exports, one purchase month after another."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import local_timestamp
from emporium.jobs.sql_fragments import with_star
from emporium.plans.star_loads import BATCH, StoredStar, store_batches
from emporium.session import run_together, scratch_path
from emporium.sources import read_exports

UNDATED = "undated"


def monthly_batches(star: StoredStar, tables: dict[str, DataFrame], path: str) -> tuple[list[str], dict[str, DataFrame]]:
    """Prepare all orders, and what belongs to them, and cut the rows by purchase month under ``path``.

    Returns the months in order, orders without a time last, and the rows with
    their ``batch``, by which they are stored, so that a month reads only its own files.
    """
    month = F.coalesce(F.date_format(local_timestamp("order_purchase_timestamp"), "yyyy-MM"), F.lit(UNDATED))
    orders = tables["shop_orders"].withColumn(BATCH, month)
    rows = star.prepare(orders, tables["buyers"], tables["order_items"], tables["order_payments"], os.path.join(path, "orders"))
    facts = {name: df for name, df in rows.items() if name != "orders"}
    run_together({name: (lambda name=name: store_batches(facts[name], os.path.join(path, name))) for name in facts})
    stored = {name: star.spark.read.schema(df.schema).parquet(os.path.join(path, name)) for name, df in rows.items()}
    return sorted(r[BATCH] for r in stored["orders"].select(BATCH).distinct().collect()), stored


def load_star_incrementally(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the exports month by month into the star under ``root`` and return its sold items.

    What the star already has is passed over, so a second run adds only new
    orders.  Without ``root`` the star starts empty in a new folder.
    """
    t = read_exports(spark, source_dir)
    star = StoredStar(spark, root or scratch_path(spark, "stored-star"))
    star.load_catalogue(t["products"], t["category_translation"], t["sellers"])
    months, stored = monthly_batches(star, t, scratch_path(spark, "monthly-batches"))
    for month in months:
        star.load_prepared({name: df.where(F.col(BATCH) == month).drop(BATCH) for name, df in stored.items()})
    return star.sold_items()


# Reference statement of the result above, in DuckDB SQL over the staged tables.
LOAD_STAR_INCREMENTALLY_SQL = with_star(
    """
    SELECT order_id, order_item_id, customer_unique_id, product_id, seller_id,
           left(sha256(customer_unique_id), 32), left(sha256(product_id), 32), left(sha256(seller_id), 32),
           customer_state, purchase_date_key, order_status, price, freight_value
    FROM item_rows JOIN customer_locs USING (customer_unique_id)
    """
)
