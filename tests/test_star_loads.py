"""The star that is loaded batch by batch; all orders, people and places are made up for these tests."""

from __future__ import annotations

import os

import pytest

from emporium.jobs import star_loads
from emporium.plans.star_loads import StoredStar
from tests.oracle import assert_same, duck, rows_of_spark
from tests.staged import order, staged


def test_months_in_turn_give_the_facts_of_a_full_build(spark, data_root, scratch):
    src, root = os.path.join(data_root, "odd"), os.path.join(scratch, "star")
    assert_same(star_loads.load_star_incrementally(spark, src, root), duck(src), star_loads.LOAD_STAR_INCREMENTALLY_SQL)
    loads = spark.read.parquet(os.path.join(root, "ledger")).count()
    payments = StoredStar(spark, root).read("fact_payments")
    assert payments.count() == duck(src).execute("SELECT count(*) FROM order_payments JOIN shop_orders USING (order_id) JOIN buyers USING (customer_id)").fetchone()[0]
    assert_same(star_loads.load_star_incrementally(spark, src, root), duck(src), star_loads.LOAD_STAR_INCREMENTALLY_SQL)
    assert spark.read.parquet(os.path.join(root, "ledger")).count() == loads


def _batches(spark):
    products, sellers = [("p1", "toys", "10")], [("s1", "1", "here", "A")]
    march = staged(
        spark,
        orders=[order("o1", "c1", purchase="2017-03-01 10:00:00"), order("o2", "c2", purchase="2017-03-02 10:00:00")],
        buyers=[("c1", "ann", "1", "old town", "A"), ("c2", "bob", "1", "north", "B")],
        items=[("o1", "1", "p1", "s1", "", "5.00", "1"), ("o1", "2", "p9", "s1", "", "5.00", "1"), ("o2", "1", "p1", "s1", "", "7.5", "")],
        payments=[("o1", "1", "voucher", "1", "3"), ("o1", "1", "voucher", "1", "3")],
        products=products,
        sellers=sellers,
    )
    april = staged(
        spark,
        orders=[order("o3", "c3", purchase="2017-04-01 10:00:00"), order("o4", "lost")],
        buyers=[("c3", "ann", "1", "new town", "C")],
        items=[("o3", "1", "p1", "s1", "", "9", "0")],
    )
    return march, april


def _load(star, t):
    return star.load_orders(t["shop_orders"], t["buyers"], t["order_items"], t["order_payments"])


def test_keys_and_places_do_not_depend_on_the_order_of_loads(spark, scratch):
    march, april = _batches(spark)
    found = []
    for name, batches in (("forward", (march, april)), ("backward", (april, march))):
        star = StoredStar(spark, os.path.join(scratch, name))
        assert star.load_catalogue(march["products"], march["category_translation"], march["sellers"])
        assert not star.load_catalogue(march["products"], march["category_translation"], march["sellers"])
        assert all(_load(star, t) for t in batches)
        before = rows_of_spark(star.sold_items())
        assert not any(_load(star, t) for t in batches)
        assert rows_of_spark(star.sold_items()) == before
        assert {(r["customer_unique_id"], r["customer_city"]) for r in star.customers().collect()} == {("ann", "new town"), ("bob", "north")}
        assert star.read("fact_payments").count() == 2
        found.append(before)
    assert found[0] == found[1] and len(found[0]) == 3


def test_a_load_that_broke_off_leaves_no_trace(spark, scratch, monkeypatch):
    march, april = _batches(spark)
    star = StoredStar(spark, os.path.join(scratch, "star"))
    star.load_catalogue(march["products"], march["category_translation"], march["sellers"])
    _load(star, march)
    before = rows_of_spark(star.sold_items())
    with monkeypatch.context() as m:
        m.setattr(StoredStar, "_enter", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError, match="lost"):
            _load(star, april)
    assert rows_of_spark(star.sold_items()) == before
    assert _load(star, april)
    assert star.sold_items().count() == len(before) + 1


def test_a_batch_with_stored_and_repeated_orders_adds_each_new_order_once(spark, scratch):
    march, april = _batches(spark)
    star = StoredStar(spark, os.path.join(scratch, "star"))
    star.load_catalogue(march["products"], march["category_translation"], march["sellers"])
    _load(star, march)
    both = {name: march[name].unionByName(april[name]) for name in march}
    both["shop_orders"] = both["shop_orders"].unionByName(april["shop_orders"])
    assert _load(star, both)
    assert sorted(r["order_id"] for r in star.read("orders").collect()) == ["o1", "o2", "o3"]
    assert star.sold_items().count() == 3 and star.read("fact_payments").count() == 2


def test_an_order_of_two_months_belongs_to_the_first_that_has_its_buyer(spark, scratch):
    _, april = _batches(spark)
    again = [order("o3", "c3", status="late", purchase="2017-05-01 10:00:00"), order("o3", "lost", purchase="2017-02-01 10:00:00")]
    april["shop_orders"] = april["shop_orders"].unionByName(staged(spark, orders=again)["shop_orders"])
    star = StoredStar(spark, os.path.join(scratch, "star"))
    months, rows = star_loads.monthly_batches(star, april, os.path.join(scratch, "months"))
    assert months == ["2017-04"] and [(r["order_id"], r["order_status"]) for r in rows["orders"].collect()] == [("o3", "delivered")]


def test_sold_items_move_the_fact_only_to_find_where_people_live(spark, scratch):
    march, _ = _batches(spark)
    star = StoredStar(spark, os.path.join(scratch, "star"))
    star.load_catalogue(march["products"], march["category_translation"], march["sellers"])
    _load(star, march)
    plan = star.sold_items()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 1
