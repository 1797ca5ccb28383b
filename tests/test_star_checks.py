"""Contract rules and model tests of a built star against brute-force counts."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from emporium.jobs import analytics
from emporium.jobs.quality import answer_business_questions, model_test_report, run_model_tests
from emporium.plans import analytics as analyses
from emporium.plans import warehouse as wh
from emporium.plans.star import sold
from emporium.sources import read_exports


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    star = wh.build_star(spark, read_exports(spark, os.path.join(data_root, "odd")), root)
    rows = {n: [r.asDict() for r in df.collect()] for n, df in star.items()}
    return wh.read_star(spark, root, with_layout=True), rows


def _foreign(rows, t, c, p, pk):
    keys = {r[pk] for r in rows[p] if r[pk] is not None}
    return sum(1 for r in rows[t] if r[c] is not None and r[c] not in keys)


def test_contract_report_matches_brute_force(built):
    star, rows = built
    got = {r["rule"]: r["violations"] for r in wh.contract_report(star).collect()}
    want = {}
    for t, keys in wh.PRIMARY.items():
        tuples = [tuple(r[k] for k in keys) for r in rows[t]]
        nulls = sum(1 for k in tuples if any(v is None for v in k))
        c = Counter(k for k in tuples if all(v is not None for v in k))
        want[f"primary:{t}:{'+'.join(keys)}"] = nulls + sum(n - 1 for n in c.values())
    for t, col in wh.UNIQUE:
        c = Counter(r[col] for r in rows[t] if r[col] is not None)
        want[f"unique:{t}:{col}"] = sum(n - 1 for n in c.values())
    for t, col in wh.NOT_NULL:
        want[f"not_null:{t}:{col}"] = sum(1 for r in rows[t] if r[col] is None)
    for t, c, p, pk in wh.FOREIGN:
        want[f"foreign:{t}:{c}"] = _foreign(rows, t, c, p, pk)
    assert got == want


def test_model_tests_match_brute_force(built):
    star, rows = built
    got = {r["test"]: r["failures"] for r in wh.model_tests(star).collect()}
    want = {}
    for t, col in wh.MODEL_UNIQUE:
        c = Counter(r[col] for r in rows[t] if r[col] is not None)
        want[f"unique:{t}.{col}"] = sum(1 for n in c.values() if n > 1)
    for t, col in wh.MODEL_NOT_NULL:
        want[f"not_null:{t}.{col}"] = sum(1 for r in rows[t] if r[col] is None)
    for t, c, p, pk in wh.MODEL_RELATIONSHIPS:
        want[f"relationships:{t}.{c}"] = _foreign(rows, t, c, p, pk)
    for t, keys in wh.GRAIN.items():
        c = Counter(tuple(r[k] for k in keys) for r in rows[t])
        want[f"grain:{t}"] = sum(1 for n in c.values() if n > 1)
    want["translated:dim_product"] = sum(
        1 for r in rows["dim_product"]
        if r["product_category_name"] != "unknown" and r["product_category_name_english"] == "unknown"
    )
    assert got == want
    assert got["grain:fact_payments"] > 0  # the odd tables repeat payment rows


def test_a_failing_model_test_leaves_the_whole_report(spark, data_root, scratch):
    src = os.path.join(data_root, "odd")
    with pytest.raises(wh.ModelTestError, match="grain:fact_payments") as failed:
        run_model_tests(spark, src, scratch)
    stored = {tuple(r) for r in spark.read.parquet(failed.value.report_path).collect()}
    assert ("unique:dim_date.date_key", 0) in stored
    assert stored == {tuple(r) for r in model_test_report(spark, src, scratch).collect()}


def test_stored_answers_equal_those_from_the_exports(spark, small_dir, scratch):
    got = {(r["question"], r["period"], r["category"], r["measure"]): r["value"] for r in answer_business_questions(spark, small_dir, scratch).collect()}
    want = {}
    for r in analytics.monthly_sales(spark, small_dir).collect():
        want |= {("monthly_sales", r["month"].strftime("%Y-%m"), "all", m): r[m] for m in ("sales", "previous_sales", "change", "change_pct")}
    for r in analytics.top_categories_by_year(spark, small_dir).collect():
        want |= {("top_categories", str(r["year"]), r["category"], m): r[m] for m in ("sales", "position")}
    (late,) = analytics.late_delivery_rate(spark, small_dir).collect()
    want |= {("late_deliveries", "all", "all", m): late[m] for m in late.asDict()}
    assert got == want


def test_stored_monthly_sales_read_one_fact_and_the_months_in_range(spark, built):
    star, _ = built
    plan = analyses.monthly_sales(sold(star["fact_order_items"]), star["dim_date"])._jdf.queryExecution().executedPlan().toString()
    assert "fact_order_items" in plan and "dim_product" not in plan and "dim_seller" not in plan
    assert "purchase_month" in plan.split("PartitionFilters:")[1]
