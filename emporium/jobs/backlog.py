"""Orders that wait for their next step, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions import local_timestamp
from emporium.jobs.sql_fragments import ts
from emporium.sources import read_export

GROUPS = ("awaiting_approval", "awaiting_handover", "in_transit", "overdue")


def order_backlog_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many orders wait for approval, handover or delivery at each day's end, and how many are overdue.

    An order counts by the furthest step it has reached.  Canceled and
    unavailable orders are left out, and so are delivered ones without a
    delivery time.  Each order adds one where it enters a group and takes one
    off where it leaves, so orders are never paired with days.
    """
    steps = {"bought": "purchase_timestamp", "approved": "approved_at", "shipped": "delivered_carrier_date", "delivered": "delivered_customer_date", "due": "estimated_delivery_date"}
    days = read_export(spark, source_dir, "shop_orders").select("order_status", *[F.to_date(local_timestamp(f"order_{c}")).alias(n) for n, c in steps.items()])
    lost = F.col("order_status").isin("canceled", "unavailable") | ((F.col("order_status") == "delivered") & F.col("delivered").isNull())
    days = days.where(~lost & F.col("bought").isNotNull())

    def since(step: Column) -> Column:
        return F.when(step.isNotNull(), F.greatest("bought", step))

    spans = {
        "awaiting_approval": (F.col("bought"), F.least("approved", "shipped", "delivered")),
        "awaiting_handover": (since(F.col("approved")), F.least("shipped", "delivered")),
        "in_transit": (since(F.col("shipped")), F.col("delivered")),
        "overdue": (since(F.date_add("due", 1)), F.col("delivered")),
    }
    changes = []
    for group, (start, end) in spans.items():
        counts = start.isNotNull() & F.coalesce(start < end, F.lit(True))
        changes += [F.when(counts, F.struct(F.lit(group).alias("g"), start.alias("day"), F.lit(1).alias("n"))), F.when(counts & end.isNotNull(), F.struct(F.lit(group).alias("g"), end.alias("day"), F.lit(-1).alias("n")))]
    moved = days.select(F.explode(F.array_compact(F.array(*changes))).alias("c")).groupBy(F.col("c.day").alias("day")).agg(*[F.sum(F.when(F.col("c.g") == g, F.col("c.n"))).alias(g) for g in GROUPS])
    calendar = days.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.orderBy("day")  # one row for each day
    return calendar.join(moved, "day", "left").select("day", *[F.coalesce(F.sum(g).over(so_far), F.lit(0)).alias(g) for g in GROUPS])


# Reference statement of the result above, in DuckDB SQL over the staged tables: every order against every day.
ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH o AS (
  SELECT order_status, {ts('order_purchase_timestamp')}::DATE b, {ts('order_approved_at')}::DATE a, {ts('order_delivered_carrier_date')}::DATE c,
         {ts('order_delivered_customer_date')}::DATE d, {ts('order_estimated_delivery_date')}::DATE e FROM shop_orders),
kept AS (SELECT * FROM o WHERE b IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable') AND NOT (order_status = 'delivered' AND d IS NULL)),
days AS (SELECT unnest(generate_series((SELECT min(b) FROM kept), (SELECT max(b) FROM kept), INTERVAL 1 DAY))::DATE AS day),
open AS (SELECT day, coalesce(c <= day, false) shipped, coalesce(a <= day, false) approved, coalesce(e < day, false) late
         FROM days JOIN kept ON b <= day AND NOT coalesce(d <= day, false))
SELECT day, count(*) FILTER (WHERE NOT shipped AND NOT approved), count(*) FILTER (WHERE NOT shipped AND approved),
       count(*) FILTER (WHERE shipped), count(*) FILTER (WHERE late)
FROM days LEFT JOIN open USING (day) WHERE open.day IS NOT NULL GROUP BY day
UNION ALL SELECT day, 0, 0, 0, 0 FROM days WHERE day NOT IN (SELECT day FROM open)
"""
