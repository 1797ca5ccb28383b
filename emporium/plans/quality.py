"""Data-quality checks: keys, grain, reconciliation, references and coverage.

Checks return small DataFrames of counts or offending rows.  Only
``quality_gate`` raises, after collecting its one-row-per-check summary.
Several counts over one table are computed in a single aggregate pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions import is_missing
from emporium.operators import distinct_key_count, scalar_summary
from emporium.plans.analytics import multi_location_customers

MONEY = "decimal(38,2)"


def key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct non-NULL keys and whether they match (a NULL key fails it)."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("distinct_keys"))
    return agg.withColumn("is_unique", F.col("rows") == F.col("distinct_keys"))


def composite_key_uniqueness(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows, distinct key tuples (a tuple holding NULL still counts) and whether they match."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"), distinct_key_count(list(keys)).alias("distinct_keys"))
    return agg.withColumn("is_unique", F.col("rows") == F.col("distinct_keys"))


def reconcile_measure(
    source: DataFrame, source_measure: Column, fact: DataFrame, fact_measure: Column, name: str
) -> DataFrame:
    """Row counts and exact sums of a source and its fact side by side, and whether both match."""
    s = source.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.coalesce(F.sum(source_measure), F.lit(0)).cast("decimal(38,10)").alias(f"source_{name}"),
    )
    f = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.coalesce(F.sum(fact_measure), F.lit(0)).cast(MONEY).alias(f"fact_{name}"),
    )
    both = scalar_summary(s, f)
    return both.withColumn(
        "passed",
        (F.col("source_rows") == F.col("fact_rows")) & (F.col(f"source_{name}") == F.col(f"fact_{name}")),
    )


def reconcile_count(source: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts of a source and its fact, and whether they match."""
    both = scalar_summary(source.agg(F.count(F.lit(1)).alias("source_rows")), fact.agg(F.count(F.lit(1)).alias("fact_rows")))
    return both.withColumn("passed", F.col("source_rows") == F.col("fact_rows"))


def multi_location_count(buyers: DataFrame) -> DataFrame:
    """Number of people with more than one distinct city or state."""
    return multi_location_customers(buyers).agg(F.count(F.lit(1)).alias("people"))


def lookup_coverage(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Products lacking a category, a weight, or a translation of their category."""
    codes = translation.select(F.col("product_category_name").alias("_code")).distinct().withColumn("_known", F.lit(True))
    p = products.select("product_category_name", "product_weight_g")
    joined = p.join(codes, p["product_category_name"] == codes["_code"], "left")
    return joined.agg(
        F.count_if(is_missing("product_category_name")).alias("no_category"),
        F.count_if(is_missing("product_weight_g")).alias("no_weight"),
        F.count_if(~is_missing("product_category_name") & F.col("_known").isNull()).alias("no_translation"),
    )


def fan_out_count(df: DataFrame, key: str) -> DataFrame:
    """Keys with more than one row, and the most rows of one key (NULL on empty input)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.count_if(F.col("_n") > 1).alias("orders"), F.max("_n").alias("max_payments"))


def duplicate_group_count(df: DataFrame, keys: Sequence[str], name: str = "duplicated_keys", rows: str | None = None) -> DataFrame:
    """Number of key groups (NULL equal to NULL) occurring more than once.

    With ``rows`` the table's row count is returned too, from the same pass.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    extra = [F.coalesce(F.sum("_n"), F.lit(0)).alias(rows)] if rows else []
    return per_key.agg(*extra, F.count_if(F.col("_n") > 1).alias(name))


def duplicate_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> DataFrame:
    """Every repeated key value: ``table_name``, ``key_value`` (parts joined by ``|``,
    NULL written as empty) and ``occurrences``."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    return grouped.select(
        F.lit(table_name).alias("table_name"),
        F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]).alias("key_value"),
        "occurrences",
    )


def null_violations(df: DataFrame, cols: Sequence[str], table_name: str, missing: bool = True) -> DataFrame:
    """One row per column: how many values are missing (or NULL when ``missing`` is False)."""
    test = (lambda c: is_missing(c)) if missing else (lambda c: F.col(c).isNull())
    counts = df.agg(*[F.count_if(test(c)).alias(c) for c in cols])
    return _columns_to_rows(counts, cols, "column_name", "missing").select(
        F.lit(table_name).alias("table_name"), "column_name", "missing"
    )


def _columns_to_rows(one_row: DataFrame, cols: Sequence[str], name_col: str, value_col: str) -> DataFrame:
    return one_row.unpivot([], list(cols), name_col, value_col)


def orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-NULL reference matches no parent key: rows and distinct values."""
    parents = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    refs = child.select(F.col(fk).alias("_fk")).where(F.col("_fk").isNotNull())
    orphans = refs.join(parents, refs["_fk"] == parents["_pk"], "left_anti")
    return orphans.agg(F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct("_fk").alias("orphan_keys"))


def missing_references(child: DataFrame, refs: Sequence[tuple[str, DataFrame, str]], names: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL reference is absent from its parent, for several references at once.

    ``refs`` lists (child column, parent, parent key).  The child is read
    once: each parent's distinct keys are left-joined with a marker column
    (adaptive execution broadcasts the small parents), and one aggregate
    counts the unmatched references of every relation.
    """
    rows = child
    counts = []
    for i, (fk, parent, pk) in enumerate(refs):
        found = f"_found{i}"
        keys = parent.select(F.col(pk).alias(f"_pk{i}")).where(F.col(f"_pk{i}").isNotNull()).distinct()
        rows = rows.join(keys.withColumn(found, F.lit(True)), rows[fk] == keys[f"_pk{i}"], "left").drop(f"_pk{i}")
        counts.append(F.count_if(F.col(fk).isNotNull() & F.col(found).isNull()).alias(f"_r{i}"))
    return named_counts(rows.agg(*counts), {name: f"_r{i}" for i, name in enumerate(names)})


def named_counts(one_row: DataFrame, names: Mapping[str, str], name_col: str = "name", value_col: str = "count") -> DataFrame:
    """Turn a one-row frame of counts into ``(name, count)`` rows.

    ``names`` maps each output name (which may contain any character) to its
    column in ``one_row``.
    """
    pairs = [F.struct(F.lit(n).alias(name_col), F.col(c).cast("long").alias(value_col)) for n, c in names.items()]
    return one_row.select(F.inline(F.array(*pairs)))


def untranslated_categories(dim_product: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Products with a real category whose English name fell back to ``unknown``."""
    return dim_product.where(
        (F.col("product_category_name") != unknown) & (F.col("product_category_name_english") == unknown)
    ).select("product_id", "product_category_name")


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Row count and missing count (NULL, or NaN for doubles) of every column."""
    cols = list(cols or df.columns)
    types = dict(df.dtypes)

    def gone(c: str) -> Column:
        col = F.col(c)
        if types[c] in ("double", "float"):
            return col.isNull() | F.isnan(col)
        return col.isNull()

    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(gone(c)).alias(c) for c in cols])
    return counts.unpivot(["_rows"], cols, "column_name", "missing").select(
        "column_name", F.col("_rows").alias("rows"), "missing"
    )


def stack_counts(parts: Iterable[DataFrame]) -> DataFrame:
    """Union of report rows with the same columns."""
    parts = list(parts)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def metric_rows(one_row: DataFrame, names: Sequence[str]) -> DataFrame:
    """A one-row frame of counts as ``(metric, value)`` rows."""
    return one_row.select(*[F.col(n).cast("long").alias(n) for n in names]).unpivot([], list(names), "metric", "value")


class QualityGateError(RuntimeError):
    """Raised when a gate check fails; the message lists every failed check."""


def quality_gate(summary: DataFrame) -> None:
    """Raise when any row of ``summary`` (check, passed, detail) failed.

    The summary has one row per check, so collecting it is cheap.
    """
    failed = [r for r in summary.collect() if not r["passed"]]
    if failed:
        lines = "; ".join(f"{r['check']}: {r['detail']}" for r in failed)
        raise QualityGateError(f"{len(failed)} check(s) failed: {lines}")


def grain_report(source: DataFrame, fact: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """One row: source rows, fact rows and fact key groups occurring more than once."""
    counts = source.agg(F.count(F.lit(1)).alias("source_rows"))
    grain = duplicate_group_count(fact, keys, rows="fact_rows")
    return scalar_summary(counts, grain).select(F.lit(name).alias("fact"), "source_rows", "fact_rows", "duplicated_keys")


def _primary_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with a NULL key part plus rows beyond the first of each repeated key."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.max(any_null.cast("int")).alias("_null"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_null") == 1, F.col("_n")).otherwise(F.col("_n") - 1)), F.lit(0)).alias("violations")
    )


def _extra_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows beyond the first of each repeated non-NULL value."""
    per_value = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    return per_value.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("violations"))


def check_contract(
    table: str,
    df: DataFrame,
    primary: Sequence[str] = (),
    unique: Sequence[str] = (),
    not_null: Sequence[str] = (),
    foreign: Sequence[tuple[str, DataFrame, str]] = (),
) -> DataFrame:
    """A table's primary, unique, not-null and foreign-key rules as ``(rule, violations)`` rows.

    Rule names are ``kind:table:columns``.  Primary-key violations count
    rows with a NULL key part plus rows beyond the first of each repeated
    key; unique violations count extra rows per repeated non-NULL value;
    not-null violations count NULL rows (all columns in one pass); foreign
    violations count rows whose non-NULL key is absent from the parent (all
    references in one pass).
    """
    parts = []
    if primary:
        parts.append(_primary_violations(df, primary).select(F.lit(f"primary:{table}:{'+'.join(primary)}").alias("rule"), F.col("violations").cast("long")))
    for c in unique:
        parts.append(_extra_rows(df, c).select(F.lit(f"unique:{table}:{c}").alias("rule"), F.col("violations").cast("long")))
    if not_null:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(not_null)])
        parts.append(named_counts(counts, {f"not_null:{table}:{c}": f"_n{i}" for i, c in enumerate(not_null)}).toDF("rule", "violations"))
    if foreign:
        names = [f"foreign:{table}:{c}" for c, _, _ in foreign]
        parts.append(missing_references(df, list(foreign), names).toDF("rule", "violations"))
    return stack_counts(parts)
