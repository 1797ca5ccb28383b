"""Jobs that check staged exports and the built star.

Staged-table checks read the exports directly.  Checks of the built star
build it into a folder under the session's shared checkpoint location first
and read the stored tables back, as a warehouse run would.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions import unrounded_decimal
from emporium.jobs.sql_fragments import missing, money, with_star
from emporium.plans import dimensions as dims
from emporium.plans import quality as q
from emporium.plans import star
from emporium.plans import warehouse as wh
from emporium.plans.answers import business_answers
from emporium.plans.publishing import PublishedStar, table_paths
from emporium.session import shared_root
from emporium.sources import read_exports
from emporium.sources.exports import with_full_ids, with_short_ids

log = logging.getLogger(__name__)

# Declared keys of the staged exports.
STAGED_KEYS = {
    "shop_orders": ("order_id",),
    "buyers": ("customer_id",),
    "order_items": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "products": ("product_id",),
    "category_translation": ("product_category_name",),
    "sellers": ("seller_id",),
}

# Columns the warehouse requires, per staged table.
REQUIRED_COLUMNS = {
    "shop_orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "buyers": ("customer_id", "customer_unique_id"),
    "order_items": ("order_id", "order_item_id", "product_id", "seller_id", "price"),
    "order_payments": ("order_id", "payment_sequential", "payment_value"),
    "products": ("product_id", "product_category_name"),
    "sellers": ("seller_id",),
}

# References between staged exports: child table and column, parent table and column.
STAGED_REFERENCES = (
    ("order_items", "order_id", "shop_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "shop_orders", "order_id"),
    ("shop_orders", "customer_id", "buyers", "customer_id"),
)


def order_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether order_id identifies each staged order exactly once."""
    return q.key_uniqueness(read_exports(spark, source_dir, ["shop_orders"])["shop_orders"], "order_id")


def item_grain_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether (order_id, order_item_id) identifies each staged item exactly once."""
    items = read_exports(spark, source_dir, ["order_items"])["order_items"]
    return q.composite_key_uniqueness(items, ["order_id", "order_item_id"])


def item_price_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The item fact keeps every staged item and the exact total price."""
    t = read_exports(spark, source_dir)
    return q.reconcile_measure(t["order_items"], unrounded_decimal("price"), star.item_facts(t), F.col("price"), "price")


def payment_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment fact keeps one row per staged payment row."""
    t = read_exports(spark, source_dir, ["order_payments", "shop_orders", "buyers"])
    return q.reconcile_count(t["order_payments"], star.payment_facts(t))


def payment_value_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment fact keeps every staged payment row and the exact total value."""
    t = read_exports(spark, source_dir, ["order_payments", "shop_orders", "buyers"])
    return q.reconcile_measure(
        t["order_payments"], unrounded_decimal("payment_value"), star.payment_facts(t), F.col("payment_value"), "value"
    )


def multi_location_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of people seen in more than one city or state."""
    return q.multi_location_count(read_exports(spark, source_dir, ["buyers"])["buyers"])


def product_lookup_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged products lacking a category, a weight or a translation."""
    t = read_exports(spark, source_dir, ["products", "category_translation"])
    return q.lookup_coverage(t["products"], t["category_translation"])


def multi_payment_order_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders paid with more than one payment row, and the most rows of one order."""
    return q.fan_out_count(read_exports(spark, source_dir, ["order_payments"])["order_payments"], "order_id")


def fact_grain_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source and fact row counts and duplicated grain keys for both facts."""
    t = read_exports(spark, source_dir)
    return q.grain_report(t["order_items"], star.item_facts(t), ["order_id", "order_item_id"], "fact_order_items").unionByName(
        q.grain_report(t["order_payments"], star.payment_facts(t), ["order_id", "payment_sequential"], "fact_payments")
    )


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated value of the staged tables' declared keys."""
    t = read_exports(spark, source_dir)
    return q.stack_counts([q.duplicate_keys(t[n], list(k), n) for n, k in STAGED_KEYS.items()])


def null_violation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values in the columns the warehouse requires."""
    t = read_exports(spark, source_dir, list(REQUIRED_COLUMNS))
    return q.stack_counts([q.null_violations(t[n], list(c), n) for n, c in REQUIRED_COLUMNS.items()])


def orphan_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged references that point to no parent row."""
    t = read_exports(spark, source_dir, ["shop_orders", "buyers", "order_items", "order_payments", "products", "sellers"])
    return q.stack_counts(
        [
            q.orphan_keys(t[c], fk, t[p], pk).select(
                F.lit(f"{c}.{fk}->{p}.{pk}").alias("relation"), "orphan_rows", "orphan_keys"
            )
            for c, fk, p, pk in STAGED_REFERENCES
        ]
    )


def untranslated_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with a real category but no English name after all fallbacks."""
    t = read_exports(spark, source_dir, ["products", "category_translation"])
    return q.untranslated_categories(dims.product_attributes(t["products"], t["category_translation"]))


def warehouse_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Informational report: key uniqueness, multi-location people, lookup gaps,
    multi-payment orders and fact grain, one row per metric."""
    t = read_exports(spark, source_dir)
    items, pays = star.item_facts(t), star.payment_facts(t)
    orders = q.key_uniqueness(t["shop_orders"], "order_id").select(
        F.col("rows").alias("order_rows"), F.col("distinct_keys").alias("distinct_order_ids")
    )
    grain = q.composite_key_uniqueness(t["order_items"], ["order_id", "order_item_id"]).select(
        F.col("rows").alias("item_rows"), F.col("distinct_keys").alias("distinct_item_keys")
    )
    people = q.multi_location_count(t["buyers"]).select(F.col("people").alias("people_multi_location"))
    coverage = q.lookup_coverage(t["products"], t["category_translation"]).select(
        F.col("no_category").alias("products_no_category"),
        F.col("no_weight").alias("products_no_weight"),
        F.col("no_translation").alias("products_no_translation"),
    )
    multi = q.fan_out_count(t["order_payments"], "order_id").select(F.col("orders").alias("orders_multi_payment"))
    item_grain = q.duplicate_group_count(items, ["order_id", "order_item_id"], "duplicated_item_keys", rows="fact_item_rows")
    pay_rows = t["order_payments"].agg(F.count(F.lit(1)).alias("payment_rows"))
    pay_grain = q.duplicate_group_count(pays, ["order_id", "payment_sequential"], "duplicated_payment_keys", rows="fact_payment_rows")
    parts = [
        orders, grain, people, coverage, multi,
        item_grain.select("fact_item_rows", "duplicated_item_keys"),
        pay_rows,
        pay_grain.select("fact_payment_rows", "duplicated_payment_keys"),
    ]
    return q.stack_counts([q.metric_rows(p, p.columns) for p in parts])


def _run_folder(spark: SparkSession, name: str, root: str | None) -> str:
    """A new folder for one run, so that results of earlier runs stay readable."""
    run = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]
    return os.path.join(root or os.path.join(shared_root(spark), "emporium", name), "builds", run)


def gated_build(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> str:
    """Build, gate and publish the star; the folder that holds it.

    Builds the calendar, customer, product and seller dimensions and both
    facts into a new folder of this run under ``warehouse_dir`` (by default
    under the shared checkpoint location), then runs the gate: unique order
    ids, unique item grain, item count and exact price total, payment count.
    Any failed check raises with both numbers of every failed check and
    leaves the published star untouched.  A passing build becomes the one that
    ``PublishedStar`` and the ``dw`` namespace show.
    """
    build_root = _run_folder(spark, "warehouse", warehouse_dir)
    staged = read_exports(spark, source_dir)
    wh.build_star(spark, staged, build_root)
    PublishedStar(spark, os.path.dirname(os.path.dirname(build_root))).publish(staged, table_paths(build_root))
    wh.publish_star(spark, build_root, "dw")
    return build_root


def build_star_schema(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build, gate and publish the star; one row per table gives its size."""
    return wh.table_sizes(wh.read_star(spark, gated_build(spark, source_dir, warehouse_dir)))


def answer_business_questions(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Build, gate and publish the star, then answer the three business questions from its stored tables.

    One row per figure: monthly sales with their change, the top categories
    of each year, and how many orders came late.  A failed gate raises, and
    nothing is answered.
    """
    return business_answers(wh.read_star(spark, gated_build(spark, source_dir, warehouse_dir), with_layout=True))


def run_model_tests(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Run the declared data tests on a new build of the star; any failure fails the job.

    The report of all tests is stored beside the build first; the error
    names its folder.
    """
    root = _run_folder(spark, "model-tests", warehouse_dir)
    built = wh.build_star(spark, read_exports(spark, source_dir), root)
    path = os.path.join(root, "model_test_report")
    wh.model_tests(built).coalesce(1).write.parquet(path)
    return wh.raise_on_failures(spark.read.parquet(path), path)


def model_test_report(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """The report that ``run_model_tests`` stores, whether or not its tests pass."""
    try:
        return run_model_tests(spark, source_dir, warehouse_dir)
    except wh.ModelTestError as failed:
        log.warning("model tests failed: %s", failed)
        return spark.read.parquet(failed.report_path)


def star_contract_report(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Primary, unique, not-null and foreign-key violations of every star table,
    including all five date roles against the calendar."""
    root = _run_folder(spark, "contract", warehouse_dir)
    return wh.contract_report(wh.build_star(spark, read_exports(spark, source_dir), root))


def compare_star_builds(spark: SparkSession, source_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Differential check of two builds of the star, ignoring surrogate keys.

    The second build reads the same staged tables shuffled into a different
    number of partitions and numbers keys over a different number of ranges,
    so any dependence of the result on physical layout shows up as rows.
    No rows means the builds agree.
    """
    root = _run_folder(spark, "compare", warehouse_dir)
    staged = read_exports(spark, source_dir)
    first = wh.build_star(spark, staged, os.path.join(root, "a"))
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    other = int(previous) // 2 + 1
    shuffled = {n: with_full_ids(with_short_ids(df).repartition(other)) for n, df in staged.items()}
    spark.conf.set(key, str(other))
    try:
        second = wh.build_star(spark, shuffled, os.path.join(root, "b"))
    finally:
        spark.conf.set(key, previous)
    return wh.compare_builds(first, second)


# Reference statements of the results above, in DuckDB SQL over the staged
# tables registered as views under their own names.
ORDER_KEY_CHECK_SQL = "SELECT count(*), count(DISTINCT order_id), count(*) = count(DISTINCT order_id) FROM shop_orders"

ITEM_GRAIN_CHECK_SQL = """
WITH d AS (SELECT count(*) n FROM (SELECT DISTINCT order_id, order_item_id FROM order_items))
SELECT (SELECT count(*) FROM order_items), n, (SELECT count(*) FROM order_items) = n FROM d
"""

ITEM_PRICE_RECONCILIATION_SQL = with_star(f"""
  SELECT s.n, s.v, f.n, f.v, s.n = f.n AND s.v = f.v FROM
  (SELECT count(*) n, CAST(COALESCE(sum({money('price', 38, 10)}), 0) AS DECIMAL(38,10)) v FROM order_items) s,
  (SELECT count(*) n, CAST(COALESCE(sum(price), 0) AS DECIMAL(38,2)) v FROM item_rows) f""")

PAYMENT_COUNT_RECONCILIATION_SQL = with_star("""
  SELECT s.n, f.n, s.n = f.n FROM (SELECT count(*) n FROM order_payments) s, (SELECT count(*) n FROM payment_rows) f""")

PAYMENT_VALUE_RECONCILIATION_SQL = with_star(f"""
  SELECT s.n, s.v, f.n, f.v, s.n = f.n AND s.v = f.v FROM
  (SELECT count(*) n, CAST(COALESCE(sum({money('payment_value', 38, 10)}), 0) AS DECIMAL(38,10)) v FROM order_payments) s,
  (SELECT count(*) n, CAST(COALESCE(sum(payment_value), 0) AS DECIMAL(38,2)) v FROM payment_rows) f""")

MULTI_LOCATION_COUNT_SQL = """
SELECT count(*) FROM (SELECT customer_unique_id FROM buyers GROUP BY 1
                      HAVING count(DISTINCT customer_city) > 1 OR count(DISTINCT customer_state) > 1)
"""

PRODUCT_LOOKUP_COVERAGE_SQL = f"""
SELECT count(*) FILTER (WHERE {missing('p.product_category_name')}),
       count(*) FILTER (WHERE {missing('p.product_weight_g')}),
       count(*) FILTER (WHERE NOT {missing('p.product_category_name')} AND p.product_category_name NOT IN
                        (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL))
FROM products p
"""

MULTI_PAYMENT_ORDER_COUNT_SQL = """
SELECT count(*) FILTER (WHERE n > 1), max(n) FROM (SELECT order_id, count(*) n FROM order_payments GROUP BY 1)
"""

FACT_GRAIN_REPORT_SQL = with_star("""
  SELECT 'fact_order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM item_rows),
         (SELECT count(*) FROM (SELECT order_id, order_item_id FROM item_rows GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL
  SELECT 'fact_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM payment_rows),
         (SELECT count(*) FROM (SELECT order_id, payment_sequential FROM payment_rows GROUP BY 1, 2 HAVING count(*) > 1))""")

DUPLICATE_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}', concat_ws('|', {', '.join(f'COALESCE({k}, {chr(39) * 2})' for k in keys)}), count(*) "
    f"FROM {t} GROUP BY {', '.join(keys)} HAVING count(*) > 1"
    for t, keys in STAGED_KEYS.items()
)

NULL_VIOLATION_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{t}', '{c}', count(*) FILTER (WHERE {missing(c)}) FROM {t}"
    for t, cols in REQUIRED_COLUMNS.items()
    for c in cols
)

ORPHAN_KEY_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}.{fk}->{p}.{pk}', count(*), count(DISTINCT x.{fk}) FROM {c} x "
    f"WHERE x.{fk} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pk} = x.{fk})"
    for c, fk, p, pk in STAGED_REFERENCES
)

# Over the finished product dimension, ``dim_product``.
UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_id, product_category_name FROM dim_product
WHERE product_category_name <> 'unknown' AND product_category_name_english = 'unknown'
"""
