"""The customer dimension over several runs; all people and places are made up for the test."""

from __future__ import annotations

import os

from emporium.jobs.incremental import customer_dim_incremental
from tests.staged import order, staged


def _run(spark, scratch, state, orders):
    """Stage one order for each (id, person, city, purchase time) and apply them."""
    folder = os.path.join(scratch, f"exports-{len(orders)}")
    t = staged(
        spark,
        orders=[order(f"o{i}", f"c{i}", purchase=at) for i, _, _, at in orders],
        buyers=[(f"c{i}", person, "1", city, "A") for i, person, city, _ in orders],
    )
    for name in ("shop_orders", "buyers"):
        t[name].write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return {r["customer_unique_id"]: (r["customer_key"], r["customer_city"]) for r in customer_dim_incremental(spark, folder, state).collect()}


def test_late_orders_leave_keys_alone_and_reruns_change_nothing(spark, scratch):
    state = os.path.join(scratch, "state")
    orders = [(1, "zed", "north", "2017-02-01 10:00:00"), (2, "amy", "south", "2017-03-01 10:00:00")]
    first = {"zed": (1, "north"), "amy": (2, "south")}
    assert _run(spark, scratch, state, orders) == first
    runs = spark.read.parquet(os.path.join(state, "runs")).count()
    assert _run(spark, scratch, state, orders) == first
    assert spark.read.parquet(os.path.join(state, "runs")).count() == runs == 2  # one for each month

    orders += [(3, "abe", "west", "2017-01-05 10:00:00"), (4, "amy", "old", "2017-01-01 10:00:00"), (5, "zed", "east", "2017-04-01 10:00:00")]
    assert _run(spark, scratch, state, orders) == {"zed": (1, "east"), "amy": (2, "south"), "abe": (3, "west")}


def test_an_upsert_stores_only_the_people_who_ordered(spark, scratch):
    state = os.path.join(scratch, "state")
    orders = [(i, f"person {i}", "north", f"2017-0{1 + i // 10}-01 10:00:00") for i in range(30)] + [(30, "person 0", "south", "2017-04-01 10:00:00")]
    found = _run(spark, scratch, state, orders)
    assert found["person 0"] == (1, "south") and sorted(key for key, _ in found.values()) == list(range(1, 31))
    stored = spark.read.option("recursiveFileLookup", True).parquet(os.path.join(state, "dim"))
    assert stored.count() == 31  # one row for each person and month of theirs
