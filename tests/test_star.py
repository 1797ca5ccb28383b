"""Dimension, fact and analysis rules on small hand-made staged tables."""

from __future__ import annotations

from decimal import Decimal

import datetime as dt
import pytest

from emporium.plans import analytics as a
from emporium.plans import dimensions as dims
from emporium.plans import facts, star
from emporium.plans import quality as q
from emporium.plans import warehouse as wh
from tests.staged import order, staged


def test_customer_dimension_keeps_latest_location(spark):
    t = staged(
        spark,
        orders=[
            order("o1", "c1", purchase="2017-01-01 10:00:00"),
            order("o2", "c2", purchase="2017-05-01 10:00:00"),  # the move: latest order
            order("o3", "c3", purchase="2017-02-01 10:00:00"),
            order("o4", "c4", purchase="2017-02-01 10:00:00"),  # same time as o3
            order("o5", "c5", purchase=None),
            order("o6", "c6", purchase="2016-01-01 00:00:00"),
            order("o7", "c7", purchase="NA"),
        ],
        buyers=[
            ("c1", "p1", "01001", "rio", "RJ"),
            ("c2", "p1", "02002", "Sao Paulo ", "SP"),
            ("c4", "p2", "1", "b-city", "BB"),
            ("c3", "p2", "1", "a-city", "AA"),
            ("c5", "p3", "1", "null-time", "NT"),
            ("c6", "p3", "1", "real-time", "RT"),
            ("c7", "p4", "1", "only-missing", "OM"),
            ("c9", "p9", "1", "no-orders", "NO"),
        ],
    )
    d = {r["customer_unique_id"]: r for r in dims.dim_customer(t["shop_orders"], t["buyers"]).collect()}
    assert set(d) == {"p1", "p2", "p3", "p4"}
    assert (d["p1"]["customer_city"], d["p1"]["customer_state"]) == ("Sao Paulo ", "SP")
    assert d["p2"]["customer_city"] == "a-city"  # tie goes to the smallest customer_id
    assert d["p3"]["customer_city"] == "real-time"  # a missing time loses
    assert d["p4"]["customer_city"] == "only-missing"
    assert sorted(r["customer_key"] for r in d.values()) == [1, 2, 3, 4]
    assert d["p1"]["customer_key"] == 1 and d["p4"]["customer_key"] == 4


def test_product_dimension_fallbacks_and_weights(spark):
    t = staged(
        spark,
        products=[
            ("a", None, "2.5"),
            ("b", "", "-2.5"),
            ("c", "moveis", "NA"),
            ("d", "pc_gamer", ""),
            ("e", "sem_nome", None),
            ("f", "vazio", "10"),
        ],
        translation=[("moveis", "furniture"), ("vazio", ""), ("pc_gamer", "")],
    )
    d = {r["product_id"]: r for r in dims.dim_product(t["products"], t["category_translation"]).collect()}
    got = {k: (v["product_category_name"], v["product_category_name_english"], v["product_weight_g"]) for k, v in d.items()}
    assert got == {
        "a": ("unknown", "unknown", 3),
        "b": ("unknown", "unknown", -3),
        "c": ("moveis", "furniture", None),
        "d": ("pc_gamer", "pc_gamer", None),
        "e": ("sem_nome", "unknown", None),
        "f": ("vazio", "unknown", 10),
    }
    untranslated = {r["product_id"] for r in q.untranslated_categories(dims.product_attributes(t["products"], t["category_translation"])).collect()}
    assert untranslated == {"e", "f"}


def _shop(spark, orders, items, payments=()):
    people = {o[1] for o in orders}
    return staged(
        spark,
        orders=orders,
        buyers=[(c, f"person-{c}", "1", "city", "ST") for c in sorted(people)],
        items=items,
        payments=payments,
        products=[("prod", "cat", "1")],
        translation=[("cat", "category")],
        sellers=[("sel", "1", "town", "SS")],
    )


def _item(oid, n, price, freight="1.00"):
    return (oid, str(n), "prod", "sel", "2017-01-01 00:00:00", price, freight)


def test_monthly_sales_fills_gaps_and_guards_percentages(spark):
    t = _shop(
        spark,
        orders=[
            order("o1", "c1", purchase="2017-01-05 10:00:00"),
            order("o2", "c1", purchase="2017-03-05 10:00:00"),
            order("o3", "c1", status="canceled", purchase="2017-03-06 10:00:00"),
            order("o4", "c1", status=None, purchase="2017-03-07 10:00:00"),
        ],
        items=[_item("o1", 1, "100.00"), _item("o2", 1, "50.00"), _item("o3", 1, "999.00"), _item("o4", 1, "999.00")],
    )
    out = a.monthly_sales(star.sold(star.item_facts(t)), dims.dim_date(spark), "2017-01-01", "2017-03-31").collect()
    assert [(r["sales"], r["previous_sales"], r["change_pct"]) for r in out] == [
        (Decimal("100.00"), None, None),
        (Decimal("0.00"), Decimal("100.00"), Decimal("-100.00")),
        (Decimal("50.00"), Decimal("0.00"), None),
    ]


def test_late_delivery_rate_counts_orders_once(spark):
    t = _shop(
        spark,
        orders=[
            order("same-day", "c1", delivered="2017-03-20 23:00:00", estimate="2017-03-20 00:00:00"),
            order("late3", "c1", delivered="2017-03-25 10:00:00"),
            order("late-cancelled", "c2", status="canceled", delivered="2017-03-25 10:00:00"),
            order("undelivered", "c2", delivered=None),
        ],
        items=[
            _item("same-day", 1, "1.00"),
            _item("late3", 1, "1.00"), _item("late3", 2, "1.00"), _item("late3", 3, "1.00"),
            _item("late-cancelled", 1, "1.00"),
            _item("undelivered", 1, "1.00"),
        ],
    )
    r = a.late_delivery_rate(star.item_facts(t)).first()
    assert (r["orders_with_dates"], r["late_orders"], r["late_pct"]) == (3, 2, Decimal("66.67"))
    empty = _shop(spark, orders=[], items=[])
    r = a.late_delivery_rate(star.item_facts(empty)).first()
    assert (r["orders_with_dates"], r["late_orders"], r["late_pct"]) == (0, 0, None)


def test_facts_keep_all_rows_and_gate_catches_a_missing_payment(spark, scratch):
    t = _shop(
        spark,
        orders=[order("o1", "c1")],
        items=[_item("o1", 1, "10.00"), _item("o1", 2, "5.50")],
        payments=[("o1", "1", "card", "2", "5.00"), ("o1", "2", "voucher", "1", "5.00"), ("o1", "3", "voucher", "1", "6.50")],
    )
    built = wh.build_star(spark, t, scratch)
    assert built["fact_order_items"].count() == 2 and built["fact_payments"].count() == 3
    assert all(r["passed"] for r in wh.gate_summary(t, built).collect())
    # Building again gives the same tables.
    first = {n: sorted(map(tuple, built[n].collect())) for n in wh.STAR_TABLES}
    built = wh.build_star(spark, t, scratch)
    assert {n: sorted(map(tuple, built[n].collect())) for n in wh.STAR_TABLES} == first
    broken = dict(built)
    broken["fact_payments"] = built["fact_payments"].where("payment_sequential <> 3")
    with pytest.raises(q.QualityGateError, match="payment_count"):
        q.quality_gate(wh.gate_summary(t, broken))


def test_unknown_product_drops_item_and_fails_reconciliation(spark):
    t = _shop(spark, orders=[order("o1", "c1")], items=[_item("o1", 1, "10.00"), ("o1", "2", "ghost", "sel", "x", "3.00", "1.00")])
    rec = q.reconcile_measure(t["order_items"], facts.money("price"), star.item_facts(t), facts.F.col("price"), "price").first()
    assert (rec["source_rows"], rec["fact_rows"], rec["passed"]) == (2, 1, False)


def test_key_checks_treat_nulls_as_specified(spark):
    df = spark.createDataFrame([("a", "1"), (None, "1"), ("b", None), ("b", None)], "k string, n string")
    assert q.key_uniqueness(df.where("k is null or k = 'a'"), "k").first()["is_unique"] is False
    grain = q.composite_key_uniqueness(df.limit(3), ["k", "n"]).first()
    assert grain["is_unique"] is True
    dups = q.duplicate_keys(df, ["k", "n"], "t").collect()
    assert [(r["key_value"], r["occurrences"]) for r in dups] == [("b|", 2)]


def test_orphans_ignore_null_references(spark):
    child = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "fk string")
    parent = spark.createDataFrame([("a",)], "pk string")
    r = q.orphan_keys(child, "fk", parent, "pk").first()
    assert (r["orphan_rows"], r["orphan_keys"]) == (2, 1)


def test_category_pairs_count_each_order_once(spark):
    t = staged(
        spark,
        orders=[order("o1", "c1"), order("o2", "c1"), order("o3", "c1")],
        buyers=[("c1", "p", "1", "x", "Y")],
        items=[
            ("o1", "1", "p1", "s", "x", "1", "1"), ("o1", "2", "p1", "s", "x", "1", "1"), ("o1", "3", "p2", "s", "x", "1", "1"),
            ("o2", "1", "p2", "s", "x", "1", "1"), ("o2", "2", "p3", "s", "x", "1", "1"), ("o2", "3", "p1", "s", "x", "1", "1"),
            ("o3", "1", "p1", "s", "x", "1", "1"),
        ],
        products=[("p1", "a", "1"), ("p2", "b", "1"), ("p3", None, "1")],
        translation=[("a", "alpha"), ("b", "beta")],
        sellers=[("s", "1", "t", "S")],
    )
    got = {(r["category_a"], r["category_b"]): r["orders"] for r in a.category_pair_counts(star.sold(star.item_facts(t))).collect()}
    assert got == {("alpha", "beta"): 2, ("alpha", "unknown"): 1, ("beta", "unknown"): 1}


def test_reorder_intervals_order_by_time_then_id(spark):
    t = staged(
        spark,
        orders=[
            order("b", "c1", purchase="2017-01-01 10:00:00"),
            order("a", "c2", purchase="2017-01-01 10:00:00"),
            order("c", "c3", purchase="2017-01-11 09:00:00"),
            order("d", "c4", purchase=None),
        ],
        buyers=[("c1", "p", "1", "x", "Y"), ("c2", "p", "1", "x", "Y"), ("c3", "p", "1", "x", "Y"), ("c4", "p", "1", "x", "Y")],
    )
    got = {r["days_between"]: r["pairs"] for r in a.reorder_intervals(t["shop_orders"], t["buyers"]).collect()}
    assert got == {0: 1, 10: 1}


def test_cohorts_and_repeat_rate(spark):
    t = staged(
        spark,
        orders=[
            order("o1", "c1", purchase="2017-01-31 10:00:00"),
            order("o2", "c2", purchase="2017-03-01 10:00:00"),
            order("o3", "c3", status="canceled", purchase="2016-12-01 10:00:00"),
            order("o4", "c4", purchase="2017-02-01 10:00:00"),
        ],
        buyers=[("c1", "p", "1", "x", "Y"), ("c2", "p", "1", "x", "Y"), ("c3", "p", "1", "x", "Y"), ("c4", "q", "1", "x", "Y")],
    )
    got = {(r["cohort_month"], r["months_since"]): r["people"] for r in a.customer_cohort_retention(t["shop_orders"], t["buyers"]).collect()}
    assert got == {(dt.date(2017, 1, 1), 0): 1, (dt.date(2017, 1, 1), 2): 1, (dt.date(2017, 2, 1), 0): 1}
    r = a.repeat_customer_rate(t["shop_orders"], t["buyers"]).first()
    assert (r["people"], r["repeat_people"], r["repeat_pct"]) == (2, 1, Decimal("50.00"))


def test_compare_builds_finds_nothing_for_equal_content_and_one_row_per_side_for_a_change(spark, scratch):
    t = _shop(spark, orders=[order("o1", "c1"), order("o2", "c2")], items=[_item("o1", 1, "10.00"), _item("o2", 1, "2.00")])
    a = wh.build_star(spark, t, scratch + "/a")
    b = wh.build_star(spark, {n: df.repartition(2) for n, df in t.items()}, scratch + "/b")
    assert wh.compare_builds(a, b).count() == 0
    moved = dict(b)
    moved["dim_customer"] = b["dim_customer"].withColumn(
        "customer_city", facts.F.when(facts.F.col("customer_key") == 1, "elsewhere").otherwise(facts.F.col("customer_city"))
    )
    rows = wh.compare_builds(a, moved).collect()
    assert sorted((r["table_name"], r["side"]) for r in rows) == [("dim_customer", "left_only"), ("dim_customer", "right_only")]


def test_builds_with_equal_keys_are_compared_as_stored_and_others_by_business_id(spark, scratch, monkeypatch):
    t = _shop(spark, orders=[order("o1", "c1"), order("o2", "c2")], items=[_item("o1", 1, "10.00"), _item("o2", 1, "2.00")])
    a = wh.build_star(spark, t, scratch)
    other_key = 3 - facts.F.col("customer_key")
    renumbered = a | {n: a[n].withColumn("customer_key", other_key) for n in ("dim_customer", "fact_order_items", "fact_payments")}
    assert wh.compare_builds(a, renumbered).count() == 0
    exchanged = a | {"dim_customer": a["dim_customer"].withColumn("customer_key", other_key)}
    rows = wh.compare_builds(a, exchanged).collect()
    assert sorted((r["table_name"], r["side"]) for r in rows) == [("fact_order_items", "left_only")] * 2 + [("fact_order_items", "right_only")] * 2

    def not_needed(*_, **__):
        raise AssertionError("fact rows were moved to find the ids behind their keys")

    monkeypatch.setattr(wh, "table_diff", not_needed)
    assert wh.compare_builds(a, dict(a)).count() == 0


def test_a_build_reads_the_buyers_once(spark, scratch):
    t = _shop(spark, orders=[order("o1", "c1"), order("o2", "c2")], items=[_item("o1", 1, "10.00")])
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    buyers = spark.createDataFrame(t["buyers"].rdd.map(counted), t["buyers"].schema)
    wh.build_star(spark, t | {"buyers": buyers}, scratch)
    assert read.value == t["buyers"].count()


def test_publish_registers_tables_with_partitions_and_statistics(spark, scratch):
    t = _shop(spark, orders=[order("o1", "c1"), order("o2", "c2", purchase="2017-04-01 10:00:00")],
              items=[_item("o1", 1, "10.00"), _item("o2", 1, "2.00")], payments=[("o1", "1", "card", "1", "10.00")])
    wh.build_star(spark, t, scratch)
    wh.publish_star(spark, scratch, "dw_test")
    assert spark.table("dw_test.fact_order_items").count() == 2
    assert spark.sql("SELECT count(*) FROM dw_test.fact_order_items WHERE purchase_month = DATE'2017-04-01'").first()[0] == 1
    assert spark.table("dw_test.dim_date").count() == 1461


def test_analyses_over_the_stored_star_match_and_prune_months(spark, data_root, scratch):
    import os

    from emporium.sources import read_exports

    src = os.path.join(data_root, "sf0.01")
    staged = read_exports(spark, src)
    wh.build_star(spark, staged, scratch)
    stored = wh.read_star(spark, scratch, with_layout=True)
    rows = star.sold(star.stored_item_facts(stored))
    calendar = dims.dim_date(spark)
    from_star = a.monthly_sales(rows, calendar)
    from_staging = a.monthly_sales(star.sold(star.item_facts(staged)), calendar)
    assert from_star.collect() == from_staging.collect()
    plan = from_star._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan and "purchase_month" in plan
    tops = sorted(map(tuple, a.top_categories_by_year(rows, calendar).collect()))
    assert tops == sorted(map(tuple, a.top_categories_by_year(star.sold(star.item_facts(staged)), calendar).collect()))
