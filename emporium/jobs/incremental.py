"""Maintenance of the customer dimension, with and without history, from staged exports."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.jobs.sql_fragments import ts
from emporium.plans.incremental import DIM_COLUMNS, changed_customers, current_customers, customer_candidates, customer_history
from emporium.session import path_exists, scratch_path
from emporium.sources import read_exports

RUN_SCHEMA = "number int, run string"
VERSION_SCHEMA = "customer_key long, customer_unique_id string, customer_city string, customer_state string, _purchased_at timestamp_ntz, customer_id string"
APPLIED_SCHEMA = "customer_id string, _row long, run string"


def customer_dim_incremental(spark: SparkSession, source_dir: str, state_dir: str | None = None) -> DataFrame:
    """Maintain the customer dimension by upserts of new orders, one purchase month after another.

    ``state_dir`` keeps the dimension and the orders applied so far.  Only
    orders that it has not seen are applied, whatever their month, so existing
    keys never change and a run without new orders changes nothing.  An upsert
    counts once its line in ``runs`` is written; one that breaks off before
    leaves no trace in the results.  Without ``state_dir`` the dimension is
    built in a new folder.
    """
    root = state_dir or scratch_path(spark, "customer-dimension")
    t = read_exports(spark, source_dir, ["shop_orders", "buyers"])
    rows = customer_candidates(t["shop_orders"], t["buyers"])
    rows = rows.withColumn("_row", F.xxhash64(*rows.columns))
    entered: list[str] = []
    runs_path = os.path.join(root, "runs")
    if path_exists(spark, runs_path):
        runs = spark.read.schema(RUN_SCHEMA).parquet(runs_path)
        entered = [r["run"] for r in runs.orderBy("number").collect()]  # one row for each upsert
        if entered:
            applied = spark.read.schema(APPLIED_SCHEMA).parquet(os.path.join(root, "orders")).join(runs, "run", "left_semi")
            rows = rows.join(applied, ["customer_id", "_row"], "left_anti")

    arrived_path = scratch_path(spark, "monthly-orders")
    month = F.coalesce(F.date_format("_purchased_at", "yyyy-MM"), F.lit("undated"))  # sorts last
    rows.withColumn("month", month).hint("rebalance", "month").write.partitionBy("month").parquet(arrived_path)
    arrived = spark.read.schema(f"{rows.schema.simpleString()[7:-1].replace(':', ' ')}, month string").parquet(arrived_path)
    for batch in sorted(r["month"] for r in arrived.select("month").distinct().collect()):
        entered.append(_upsert(spark, root, entered, arrived.where(F.col("month") == batch).drop("month")))
    stored = _stored(spark, root, entered)
    dim = changed_customers(None, rows) if stored is None else current_customers(stored)
    return dim.select(*DIM_COLUMNS)


def _stored(spark: SparkSession, root: str, runs: list[str]) -> DataFrame | None:
    """All rows that upserts have stored: a person has one from each that brought orders of theirs."""
    return spark.read.schema(VERSION_SCHEMA).parquet(*[os.path.join(root, "dim", run) for run in runs]) if runs else None


def _upsert(spark: SparkSession, root: str, entered: list[str], orders: DataFrame) -> str:
    """Store one batch of new orders and the people who placed them."""
    run = uuid.uuid4().hex
    orders.select("customer_id", "_row").write.parquet(os.path.join(root, "orders", f"run={run}"))
    changed_customers(_stored(spark, root, entered), orders).write.parquet(os.path.join(root, "dim", run))
    spark.createDataFrame([(len(entered) + 1, run)], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(root, "runs"))
    return run


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with one row for each stay of a person at a place."""
    t = read_exports(spark, source_dir, ["shop_orders", "buyers"])
    return customer_history(t["shop_orders"], t["buyers"])


# Reference statements of the results above, in DuckDB SQL over the staged
# tables registered as views under their own names.
_VISITS = f"""
  WITH visits AS (
    SELECT b.customer_id, b.customer_unique_id, b.customer_city, b.customer_state, {ts('o.order_purchase_timestamp')} AS bought
    FROM buyers b JOIN shop_orders o ON o.customer_id = b.customer_id)
"""

CUSTOMER_DIM_INCREMENTAL_SQL = _VISITS + """
SELECT row_number() OVER (ORDER BY min(date_trunc('month', bought)) NULLS LAST, customer_unique_id), customer_unique_id,
       first(customer_city ORDER BY bought DESC NULLS LAST, customer_id), first(customer_state ORDER BY bought DESC NULLS LAST, customer_id)
FROM visits GROUP BY customer_unique_id
"""

DIM_CUSTOMER_HISTORY_SQL = _VISITS + """,
  compared AS (
    SELECT *, row(customer_city, customer_state) IS DISTINCT FROM lag(row(customer_city, customer_state)) OVER person AS moved
    FROM visits WINDOW person AS (PARTITION BY customer_unique_id ORDER BY bought NULLS FIRST, customer_id DESC)),
  moves AS (SELECT * FROM compared WHERE moved)
SELECT customer_unique_id, row_number() OVER person, customer_city, customer_state, bought, lead(bought) OVER person,
       lead(customer_id) OVER person IS NULL
FROM moves WINDOW person AS (PARTITION BY customer_unique_id ORDER BY bought NULLS FIRST, customer_id DESC)
"""
