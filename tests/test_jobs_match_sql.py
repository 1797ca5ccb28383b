"""Each job against its reference SQL, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from emporium.jobs import analytics, incremental, ingest, quality, warehouse, weather
from tests.oracle import assert_same, duck

CASES = [
    (warehouse, "order_date_keys", "ORDER_DATE_KEYS_SQL"),
    (warehouse, "dim_customer", "DIM_CUSTOMER_SQL"),
    (warehouse, "dim_seller", "DIM_SELLER_SQL"),
    (warehouse, "fact_order_items", "FACT_ORDER_ITEMS_SQL"),
    (warehouse, "fact_payments", "FACT_PAYMENTS_SQL"),
] + [
    (analytics, name[: -len("_SQL")].lower(), name)
    for name in sorted(dir(analytics))
    if name.endswith("_SQL") and not name.startswith("_")
]


def database(spark, src, sql):
    """The staged tables, and the product dimension for statements that read it."""
    con = duck(src)
    if "dim_product" in sql:
        con.register("products_built", warehouse.dim_product(spark, src).toArrow())
        con.execute("CREATE TABLE dim_product AS SELECT * FROM products_built")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", CASES, ids=[c[1] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, module, job, sql):
    src = os.path.join(data_root, folder)
    df = getattr(module, job)(spark, src)
    assert_same(df, database(spark, src, getattr(module, sql)), getattr(module, sql))


QUALITY_CASES = [
    (m, name[: -len("_SQL")].lower(), name)
    for m in (quality, weather, ingest, incremental)
    for name in sorted(dir(m))
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", QUALITY_CASES, ids=[c[1] for c in QUALITY_CASES])
def test_check_matches_reference_sql(spark, data_root, folder, module, job, sql):
    src = os.path.join(data_root, folder)
    df = getattr(module, job)(spark, src)
    assert_same(df, database(spark, src, getattr(module, sql)), getattr(module, sql))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_readings_match_sql_apart_from_load_time(spark, data_root, folder):
    src = os.path.join(data_root, folder)
    df = weather.hourly_readings(spark, src)
    assert df.select("_loaded_at").distinct().count() == 1
    assert_same(df.drop("_loaded_at"), duck(src), weather.HOURLY_READINGS_WITHOUT_LOAD_TIME_SQL)
