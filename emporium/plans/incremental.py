"""Incremental maintenance of the customer dimension.

New orders are upserted month by month: a person's location follows the same
rule as a full build (latest purchase time, a missing time lowest, ties to the
smallest ``customer_id``) over all orders seen so far, existing people keep
their key, and people first seen in a month get the next unused keys in
ascending ``customer_unique_id`` order.  Neither rule needs the months to be
applied one after another: the latest order is the same in any order, and new
people are numbered by their first month.  So one pass applies any number of
months.  The stored dimension keeps the purchase time and ``customer_id`` of
each person's chosen order, so history is never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import local_timestamp, month_start
from emporium.operators import surrogate_key
from emporium.plans.dimensions import purchase_order
from emporium.session import scratch_path

DIM_COLUMNS = ("customer_key", "customer_unique_id", "customer_city", "customer_state")
STATE_COLUMNS = ("_purchased_at", "customer_id")


def customer_candidates(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Buyer records joined to their orders, with the zone-less purchase time."""
    return buyers.select("customer_id", "customer_unique_id", "customer_city", "customer_state").join(
        orders.select("customer_id", local_timestamp("order_purchase_timestamp").alias("_purchased_at")),
        "customer_id",
    )


def current_customers(versions: DataFrame) -> DataFrame:
    """The dimension from all rows that were ever stored for it: each person's key and latest order."""
    return _by_person(versions, F.max("customer_key").alias("customer_key")).select(*DIM_COLUMNS, *STATE_COLUMNS)


def _by_person(rows: DataFrame, *more: Column) -> DataFrame:
    place = ["customer_city", "customer_state", "_purchased_at"]
    latest = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate([*purchase_order(), F.col("customer_id")])], *place)
    people = rows.groupBy("customer_unique_id").agg(F.min(latest).alias("_latest"), *more)
    return people.select("*", *[F.col(f"_latest.{c}").alias(c) for c in place], F.col("_latest._o2").alias("customer_id")).drop("_latest")


def changed_customers(dim: DataFrame | None, orders: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """The rows that new orders add to ``dim``: one for each person who ordered, with their key.

    Of ``dim`` only ids and keys are read, so an upsert costs little more
    than its own orders.  ``current_customers`` tells from the old rows and
    these where each person lives now.
    """
    people, top = _by_person(orders, F.min(month_start("_purchased_at")).alias("_month")), 0
    if dim is None:
        people = people.withColumn("customer_key", F.lit(None).cast("long"))
    else:
        keys = dim.groupBy(F.col("customer_unique_id").alias("_known")).agg(F.max("customer_key").alias("customer_key"))
        people = people.join(keys, F.col("customer_unique_id").eqNullSafe(F.col("_known")), "left").drop("_known")
        path = scratch_path(orders.sparkSession, "people-who-ordered")  # both parts below read it
        people.write.parquet(path)
        people = orders.sparkSession.read.parquet(path)
        top = dim.agg(F.max("customer_key")).first()[0] or 0
    known = people.where(F.col("customer_key").isNotNull())
    fresh = people.where(F.col("customer_key").isNull()).drop("customer_key").withColumn("_undated", F.col("_month").isNull())
    numbered = surrogate_key(fresh, ["_undated", "_month", "customer_unique_id"], "_new", num_ranges)
    fresh = numbered.withColumn("customer_key", F.col("_new") + F.lit(top).cast("long"))
    return known.select(*DIM_COLUMNS, *STATE_COLUMNS).unionByName(fresh.select(*DIM_COLUMNS, *STATE_COLUMNS))


def upsert_customers(dim: DataFrame | None, orders: DataFrame, num_ranges: int | None = None) -> DataFrame:
    """The dimension after applying new orders, one purchase month after another.

    ``dim`` is the stored dimension (``DIM_COLUMNS`` plus ``STATE_COLUMNS``)
    or None at first; ``orders`` holds ``customer_candidates`` rows, of which
    those without a purchase time count as the last month.  Keys are dense,
    so new ones follow the largest so far.  Applying the same orders again
    gives the same dimension.
    """
    changed = changed_customers(dim, orders, num_ranges)
    return changed if dim is None else current_customers(dim.select(*changed.columns).unionByName(changed))


def customer_history(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Every place a person has ordered from, one version for each stay (type 2 history).

    Orders go by purchase time, a missing one first, and equal times by
    descending ``customer_id``.  Neighbouring orders are compared through
    dense numbers over all people, so one person with very many orders is
    spread over tasks like any others.
    """
    place = ["customer_unique_id", "customer_city", "customer_state"]
    order = ["customer_unique_id", "_purchased_at", "customer_id"]
    visits = surrogate_key(customer_candidates(orders, buyers), order, "_at", descending=["customer_id"])
    before = visits.select((F.col("_at") + 1).alias("_at"), *[F.col(c).alias(f"_last_{c}") for c in place])
    stayed = F.lit(True)
    for c in place:
        stayed = stayed & F.col(c).eqNullSafe(F.col(f"_last_{c}"))
    moves = visits.join(before, "_at", "left").where(~stayed).select("_at", *place, F.col("_purchased_at").alias("valid_from"))
    versions = surrogate_key(moves, ["_at"], "_n")
    first = versions.groupBy("customer_unique_id").agg(F.min("_n").alias("_first"))
    after = versions.select((F.col("_n") - 1).alias("_n"), F.col("customer_unique_id").alias("_next_person"), F.col("valid_from").alias("_next_from"))
    followed = F.col("customer_unique_id").eqNullSafe(F.col("_next_person"))
    return versions.join(after, "_n", "left").join(first, "customer_unique_id").select(
        "customer_unique_id",
        (F.col("_n") - F.col("_first") + 1).cast("int").alias("version"),
        "customer_city",
        "customer_state",
        "valid_from",
        F.when(followed, F.col("_next_from")).alias("valid_to"),
        (~followed).alias("is_current"),
    )
