"""Streaming daily sales: items priced against staged orders as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emporium.functions import local_timestamp, money
from emporium.functions.text import is_missing
from emporium.session import scratch_path

EXCLUDED_STATUSES = ("canceled", "unavailable")


def priced_days(orders: DataFrame, excluded: tuple[str, ...] = EXCLUDED_STATUSES) -> DataFrame:
    """Orders that count as sales, with their local purchase day."""
    kept = orders.where(~F.col("order_status").isin(*excluded) & ~is_missing("order_purchase_timestamp"))
    return kept.select("order_id", F.to_date(local_timestamp("order_purchase_timestamp")).alias("day"))


def daily_totals(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Items and exact sales per purchase day (works on a stream or a table of items)."""
    joined = items.select("order_id", money("price").alias("price")).join(priced_days(orders), "order_id")
    return joined.groupBy("day").agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(38,2)").alias("sales"))


def write_totals(totals: DataFrame, table_path: str) -> None:
    """Replace the table by ``totals``, one row per day, as one file.

    The totals are shuffled to the writing task; were they only coalesced, that
    task would also do the work of all others that compute them.
    """
    totals.repartition(1).write.mode("overwrite").parquet(table_path)


def daily_sales_stream(
    spark: SparkSession,
    items_dir: str,
    items_schema: StructType,
    orders: DataFrame,
    table_path: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Sum arriving order items per purchase day into a table updated in place.

    The orders are read once, when the stream starts.  Running totals live
    in the streaming state store (one row per day), so
    each item counts once however the stream is split or restarted.  The
    totals are bounded by the number of calendar days, not by the items, so
    every batch rewrites the whole small table with the current totals in
    one file (complete output mode); replaying a batch rewrites the same
    values.
    """
    reader = spark.readStream.schema(items_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Orders are static: parse and filter them once into a narrow table of
    # (order id, purchase day) that every micro-batch joins against.
    days_path = scratch_path(spark, "priced-days")
    priced_days(orders).write.parquet(days_path)
    days = spark.read.parquet(days_path)
    items = reader.parquet(items_dir).select("order_id", money("price").alias("price"))
    totals = items.join(days, "order_id").groupBy("day").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(38,2)").alias("sales")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        write_totals(batch, table_path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
