"""Build, gate and test the star schema.

``build_star`` writes the dimensions first and reads them back for the
facts, so each surrogate key is computed once; facts are laid out by
purchase month.  The gate compares the built facts with the staged source
and raises on any mismatch; model tests and the contract report count
rule violations over the built tables.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from emporium.functions import unrounded_decimal
from emporium.plans import dimensions as dims
from emporium.plans import facts
from emporium.operators import table_diff
from emporium.operators.diff import differing_buckets
from emporium.plans import quality as q
from emporium.session import run_together
from emporium.sources.exports import with_short_ids
from emporium.sources.sinks import ensure_namespace, full_refresh, write_fact_layout


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


_MONEY = DecimalType(10, 2)
STAR_SCHEMAS = {
    "dim_date": _schema(
        ("date_key", IntegerType()), ("full_date", DateType()), ("year", IntegerType()), ("quarter", IntegerType()),
        ("month", IntegerType()), ("day", IntegerType()), ("week_of_year", IntegerType()),
        ("day_of_week", IntegerType()), ("day_name", StringType()), ("is_weekend", BooleanType()),
    ),
    "dim_customer": _schema(
        ("customer_key", LongType()), ("customer_unique_id", StringType()), ("customer_city", StringType()),
        ("customer_state", StringType()),
    ),
    "dim_product": _schema(
        ("product_key", LongType()), ("product_id", StringType()), ("product_category_name", StringType()),
        ("product_category_name_english", StringType()), ("product_weight_g", IntegerType()),
    ),
    "dim_seller": _schema(
        ("seller_key", LongType()), ("seller_id", StringType()), ("seller_city", StringType()), ("seller_state", StringType()),
    ),
    "fact_order_items": _schema(
        ("order_id", StringType()), ("order_item_id", IntegerType()), ("customer_key", LongType()),
        ("product_key", LongType()), ("seller_key", LongType()), ("purchase_date_key", IntegerType()),
        ("approved_date_key", IntegerType()), ("shipped_date_key", IntegerType()), ("delivered_date_key", IntegerType()),
        ("estimated_delivery_date_key", IntegerType()), ("order_status", StringType()), ("price", _MONEY),
        ("freight_value", _MONEY),
    ),
    "fact_payments": _schema(
        ("order_id", StringType()), ("payment_sequential", IntegerType()), ("customer_key", LongType()),
        ("purchase_date_key", IntegerType()), ("payment_type", StringType()), ("payment_installments", IntegerType()),
        ("payment_value", _MONEY),
    ),
}
STAR_TABLES = tuple(STAR_SCHEMAS)
DIMENSIONS = ("dim_date", "dim_customer", "dim_product", "dim_seller")
FACTS = ("fact_order_items", "fact_payments")
LAYOUT_COLUMN = "purchase_month"


def build_star(spark: SparkSession, staged: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Build the six star tables under ``root`` and return them read back.

    Every run replaces all six tables.  Orders are joined to their buyers once,
    which gives the customer dimension and the order columns of both facts.
    Dimensions are written before the facts, which take their keys from them,
    and ids are moved in a short form.  Facts are partitioned by purchase month (``purchase_month``, the
    first day of the month) and sorted by purchase day and product within
    each file.
    """

    def path(name: str) -> str:
        return os.path.join(root, name)

    orders: dict[str, DataFrame] = {}

    def customers() -> DataFrame:
        orders["numbered"] = facts.numbered_orders(staged["shop_orders"], staged["buyers"])
        return facts.people_of(orders["numbered"])

    builders = {
        "dim_date": lambda: dims.dim_date(spark),
        "dim_customer": customers,
        "dim_product": lambda: dims.dim_product(staged["products"], staged["category_translation"]),
        "dim_seller": lambda: dims.dim_seller(staged["sellers"]),
    }

    def write_dimension(name: str):
        return lambda: full_refresh(builders[name]().select(*STAR_SCHEMAS[name].fieldNames()), path(name), STAR_SCHEMAS[name])

    # The dimensions are independent: build and write them side by side.
    run_together({name: write_dimension(name) for name in DIMENSIONS})
    stored = {name: spark.read.schema(STAR_SCHEMAS[name]).parquet(path(name)) for name in DIMENSIONS}

    level = facts.level_of(orders["numbered"])
    fact_frames = {
        "fact_order_items": facts.keyed_items(staged["order_items"], level, stored["dim_product"], stored["dim_seller"]),
        "fact_payments": facts.keyed_payments(staged["order_payments"], level),
    }
    sort_keys = {"fact_order_items": ["purchase_date_key", "product_key"], "fact_payments": ["purchase_date_key", "order_id"]}
    for name in FACTS:
        write_fact_layout(
            fact_frames[name], path(name), "purchase_date_key", sort_keys[name], LAYOUT_COLUMN,
            schema=stored_schema(name), short_ids=["order_id"],
        )
    return read_star(spark, root)


def publish_star(spark: SparkSession, root: str, namespace: str = "dw") -> None:
    """Point the catalog's star at the build stored under ``root``.

    Called only after a build passed its gate.  The build's tables are
    registered under names of their own, with declared columns, month
    partitions and statistics for the optimizer; then each view of the star
    is replaced, so that readers of the catalog always find every table.
    Creates the namespace if missing.
    """
    ensure_namespace(spark, namespace)
    run = re.sub(r"\W", "_", os.path.basename(os.path.normpath(root)))

    def table(name: str) -> str:
        return f"`{namespace}`.`{name}__{run}`"

    for name in STAR_TABLES:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored_schema(name).fields)
        partitioned = f" PARTITIONED BY ({LAYOUT_COLUMN})" if name in FACTS else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table(name)} ({columns}) USING parquet{partitioned} LOCATION '{os.path.join(root, name)}'")
        if name in FACTS:
            spark.sql(f"ALTER TABLE {table(name)} RECOVER PARTITIONS")
        spark.sql(f"ANALYZE TABLE {table(name)} COMPUTE STATISTICS")
    for name in STAR_TABLES:
        spark.sql(f"CREATE OR REPLACE VIEW `{namespace}`.`{name}` AS SELECT * FROM {table(name)}")


def stored_schema(name: str) -> StructType:
    """Schema of a stored star table: facts also carry their layout column."""
    schema = STAR_SCHEMAS[name]
    return StructType([*schema.fields, StructField(LAYOUT_COLUMN, DateType(), True)]) if name in FACTS else schema


def read_star(spark: SparkSession, root: str, with_layout: bool = False) -> dict[str, DataFrame]:
    """The six star tables stored under ``root``, with their declared columns.

    With ``with_layout`` the facts keep ``purchase_month``, their partition
    column, so filters on it prune whole months.  Reading with the declared
    schema also works for a fact with no rows, whose folder holds no files.
    """
    return {name: read_table(spark, name, os.path.join(root, name), with_layout) for name in STAR_TABLES}


def read_table(spark: SparkSession, name: str, path: str, with_layout: bool = False) -> DataFrame:
    """One star table stored at ``path``, with its declared columns."""
    columns = stored_schema(name) if with_layout else STAR_SCHEMAS[name]
    return spark.read.schema(stored_schema(name)).parquet(path).select(*columns.fieldNames())


def gate_summary(staged: dict[str, DataFrame], star: dict[str, DataFrame]) -> DataFrame:
    """One row per gate check: ``check``, ``passed`` and ``detail`` with both numbers."""
    orders = q.key_uniqueness(with_short_ids(staged["shop_orders"]), "order_id").select(
        F.lit("order_key_unique").alias("check"), "is_unique", F.format_string("rows=%d distinct_order_ids=%d", "rows", "distinct_keys")
    )
    grain = q.composite_key_uniqueness(with_short_ids(staged["order_items"]), ["order_id", "order_item_id"]).select(
        F.lit("item_grain_unique").alias("check"), "is_unique", F.format_string("rows=%d distinct_keys=%d", "rows", "distinct_keys")
    )
    items = q.reconcile_measure(
        staged["order_items"], unrounded_decimal("price"), star["fact_order_items"], F.col("price"), "price"
    ).select(
        F.lit("item_count_and_price").alias("check"),
        "passed",
        F.format_string(
            "source_rows=%d fact_rows=%d source_price=%s fact_price=%s",
            "source_rows", "fact_rows", F.col("source_price").cast("string"), F.col("fact_price").cast("string"),
        ),
    )
    pays = q.reconcile_count(staged["order_payments"], star["fact_payments"]).select(
        F.lit("payment_count").alias("check"), "passed", F.format_string("source_rows=%d fact_rows=%d", "source_rows", "fact_rows")
    )
    cols = ["check", "passed", "detail"]
    return q.stack_counts([d.toDF(*cols) for d in (orders, grain, items, pays)])


def table_sizes(star: dict[str, DataFrame]) -> DataFrame:
    """Row count of each star table, one row per table."""
    return q.stack_counts(
        [star[n].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows") for n in STAR_TABLES]
    )


def _unique_value_failures(df: DataFrame, col: str) -> DataFrame:
    """Distinct non-NULL values of ``col`` occurring more than once."""
    per_value = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.count_if(F.col("_n") > 1).alias("failures"))


def _named(df: DataFrame, name: str, col: str = "failures", name_col: str = "test") -> DataFrame:
    return df.select(F.lit(name).alias(name_col), F.col(col).cast("long").alias(col))


MODEL_UNIQUE = (
    ("dim_seller", "seller_key"), ("dim_seller", "seller_id"),
    ("dim_product", "product_key"), ("dim_product", "product_id"),
    ("dim_customer", "customer_key"), ("dim_customer", "customer_unique_id"),
    ("dim_date", "date_key"), ("dim_date", "full_date"),
)
MODEL_NOT_NULL = MODEL_UNIQUE + (
    ("dim_product", "product_category_name"), ("dim_product", "product_category_name_english"),
    ("fact_order_items", "order_id"), ("fact_order_items", "customer_key"), ("fact_order_items", "product_key"),
    ("fact_order_items", "seller_key"), ("fact_order_items", "purchase_date_key"),
    ("fact_payments", "order_id"), ("fact_payments", "customer_key"), ("fact_payments", "purchase_date_key"),
)
MODEL_RELATIONSHIPS = (
    ("fact_order_items", "customer_key", "dim_customer", "customer_key"),
    ("fact_order_items", "product_key", "dim_product", "product_key"),
    ("fact_order_items", "seller_key", "dim_seller", "seller_key"),
    ("fact_order_items", "purchase_date_key", "dim_date", "date_key"),
    ("fact_order_items", "delivered_date_key", "dim_date", "date_key"),
    ("fact_payments", "customer_key", "dim_customer", "customer_key"),
    ("fact_payments", "purchase_date_key", "dim_date", "date_key"),
)
GRAIN = {"fact_order_items": ("order_id", "order_item_id"), "fact_payments": ("order_id", "payment_sequential")}


def model_tests(star: dict[str, DataFrame]) -> DataFrame:
    """The warehouse's declared data tests: one row per test with its failure count."""
    parts = [_named(_unique_value_failures(star[t], c), f"unique:{t}.{c}") for t, c in MODEL_UNIQUE]
    by_table: dict[str, list[str]] = {}
    for t, c in MODEL_NOT_NULL:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        counts = star[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], cols, "_c", "failures").select(
                F.concat(F.lit(f"not_null:{t}."), F.col("_c")).alias("test"), F.col("failures").cast("long")
            )
        )
    for t in FACTS:
        rels = [(c, star[p], pk) for tt, c, p, pk in MODEL_RELATIONSHIPS if tt == t]
        names = [f"relationships:{t}.{c}" for tt, c, p, pk in MODEL_RELATIONSHIPS if tt == t]
        counts = q.missing_references(star[t], rels, names)
        parts.append(counts.toDF("test", "failures"))
    for t, keys in GRAIN.items():
        parts.append(_named(q.duplicate_group_count(star[t], list(keys), "failures"), f"grain:{t}"))
    parts.append(_named(q.untranslated_categories(star["dim_product"]).agg(F.count(F.lit(1)).alias("failures")), "translated:dim_product"))
    return q.stack_counts(parts)


class ModelTestError(RuntimeError):
    """Raised when any declared data test fails; the message lists the failures."""

    def __init__(self, failures: str, report_path: str):
        super().__init__(f"{failures} (all tests: {report_path})")
        self.report_path = report_path


def raise_on_failures(report: DataFrame, path: str) -> DataFrame:
    """The report stored at ``path``, one row per declared test, unless any test failed."""
    failed = report.where("failures > 0").orderBy("test").collect()
    if failed:
        raise ModelTestError("; ".join(f"{r['test']}={r['failures']}" for r in failed), path)
    return report


PRIMARY = {
    "dim_date": ("date_key",), "dim_customer": ("customer_key",), "dim_product": ("product_key",),
    "dim_seller": ("seller_key",), "fact_order_items": ("order_id", "order_item_id"),
    "fact_payments": ("order_id", "payment_sequential"),
}
UNIQUE = (("dim_date", "full_date"), ("dim_customer", "customer_unique_id"), ("dim_product", "product_id"), ("dim_seller", "seller_id"))
NOT_NULL = (
    ("dim_date", "full_date"), ("dim_customer", "customer_unique_id"), ("dim_product", "product_id"), ("dim_seller", "seller_id"),
    ("fact_order_items", "customer_key"), ("fact_order_items", "purchase_date_key"),
    ("fact_order_items", "product_key"), ("fact_order_items", "seller_key"),
    ("fact_payments", "customer_key"), ("fact_payments", "purchase_date_key"),
)
FOREIGN = (
    ("fact_order_items", "customer_key", "dim_customer", "customer_key"),
    ("fact_order_items", "product_key", "dim_product", "product_key"),
    ("fact_order_items", "seller_key", "dim_seller", "seller_key"),
    *[("fact_order_items", k, "dim_date", "date_key") for k in facts.DATE_KEYS],
    ("fact_payments", "customer_key", "dim_customer", "customer_key"),
    ("fact_payments", "purchase_date_key", "dim_date", "date_key"),
)


def contract_report(star: dict[str, DataFrame]) -> DataFrame:
    """Primary, unique, not-null and foreign-key rules of every star table, with violation counts."""
    parts = []
    for t in STAR_TABLES:
        parts.append(
            q.check_contract(
                t,
                star[t],
                primary=PRIMARY.get(t, ()),
                unique=[c for tt, c in UNIQUE if tt == t],
                not_null=[c for tt, c in NOT_NULL if tt == t],
                foreign=[(c, star[p], pk) for tt, c, p, pk in FOREIGN if tt == t],
            )
        )
    return q.stack_counts(parts)


def with_business_keys(star: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The star with surrogate keys replaced by the business keys they stand for.

    Surrogate keys may differ between two builds of the same data; business
    keys do not, so comparisons use these views.
    """
    people = star["dim_customer"].select("customer_key", "customer_unique_id")
    products = star["dim_product"].select("product_key", "product_id")
    sellers = star["dim_seller"].select("seller_key", "seller_id")
    items = (
        star["fact_order_items"]
        .join(people, "customer_key", "left")
        .join(products, "product_key", "left")
        .join(sellers, "seller_key", "left")
        .drop("customer_key", "product_key", "seller_key")
    )
    payments = star["fact_payments"].join(people, "customer_key", "left").drop("customer_key")
    return {
        "dim_date": star["dim_date"],
        "dim_customer": star["dim_customer"].drop("customer_key"),
        "dim_product": star["dim_product"].drop("product_key"),
        "dim_seller": star["dim_seller"].drop("seller_key"),
        "fact_order_items": items,
        "fact_payments": payments,
    }


def compare_builds(a: dict[str, DataFrame], b: dict[str, DataFrame]) -> DataFrame:
    """Rows present in one build of the star and not the other, ignoring surrogate keys.

    One output row per differing row: ``table_name``, ``side``
    (``left_only`` / ``right_only``) and ``row``, the row as JSON.  Row
    multiplicities count, so a duplicated fact row is a difference.  No rows
    means the builds agree.

    Tables are first compared as they are stored, by checksums.  When both
    builds gave out the same keys, facts that are equal with them are equal
    without them, and no fact row is moved to find the ids behind its keys.
    """
    ka, kb = with_business_keys(a), with_business_keys(b)
    equal = run_together({name: (lambda name=name: not differing_buckets(a[name], b[name])) for name in STAR_TABLES})
    same_keys = all(equal[name] for name in DIMENSIONS)

    def differences(name: str) -> DataFrame:
        cols = sorted(ka[name].columns)
        if equal[name] and (same_keys or name in DIMENSIONS):
            none = ka[name].limit(0)
            return none.select(F.lit(name).alias("table_name"), F.lit("left_only").alias("side"), F.to_json(F.struct(*cols)).alias("row"))
        diff = table_diff(ka[name].select(*cols), kb[name].select(*cols), keep_duplicates=True)
        return diff.select(F.lit(name).alias("table_name"), "side", F.to_json(F.struct(*cols)).alias("row"))

    found = run_together({name: (lambda name=name: differences(name)) for name in STAR_TABLES})
    return q.stack_counts([found[name] for name in STAR_TABLES])
