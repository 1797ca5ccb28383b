"""Physical plans: no Python UDFs, no pair blow-ups, no unbounded single-task steps."""

from __future__ import annotations

import inspect

import pytest

from emporium.jobs import analytics, ingest, quality, warehouse, weather

# Jobs that write tables or files are exercised elsewhere; these only read.
WRITERS = {
    "build_star_schema", "gated_build", "answer_business_questions", "run_model_tests", "model_test_report", "star_contract_report", "compare_star_builds",
    "load_latest_weather_snapshot", "load_latest_snapshots", "load_latest_landed_documents", "load_landed_documents", "star_dimensions",
}

# Windows without a partition key that run over small aggregated inputs: the
# months of a fixed range, and the list of categories.
BOUNDED_WINDOWS = {"monthly_sales", "category_monthly_sales"}

READERS = [
    (mod, name)
    for mod in (warehouse, analytics, quality, weather, ingest)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in WRITERS
]


@pytest.mark.parametrize("mod,name", READERS, ids=[n for _, n in READERS])
def test_plan_stays_distributed(spark, small_dir, mod, name):
    plan = getattr(mod, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            assert "Aggregate" in below or name in BOUNDED_WINDOWS, f"single-partition step over raw rows: {below.strip()}"
