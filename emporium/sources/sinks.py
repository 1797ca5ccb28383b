"""Table writes: full refreshes, the layout of facts, inserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from emporium.functions import date_key_to_date, full_id


def ensure_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the catalog database if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")


def full_refresh(
    df: DataFrame,
    path: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    table: str | None = None,
) -> None:
    """Replace every row of the Parquet table at ``path``; safe to repeat.

    With ``schema`` the rows are cast to the table's declared types first
    (columns stay nullable, as ``DataFrame.to`` requires).  A fact can be
    laid out by partition columns and sorted within files so later filters
    prune directories and row groups.  With ``table`` the location is also
    registered in the catalog as an external table when it is missing.
    """
    out = df.to(schema) if schema is not None else df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    writer = out.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    if table:
        df.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
        df.sparkSession.catalog.refreshTable(table)


def write_fact_layout(
    df: DataFrame,
    path: str,
    date_key: str = "purchase_date_key",
    sort_by: Sequence[str] = (),
    layout_col: str = "purchase_month",
    num_ranges: int | None = None,
    schema: StructType | None = None,
    short_ids: Sequence[str] = (),
) -> None:
    """Write a fact partitioned by the month of ``date_key`` and sorted within files.

    Rows are range-partitioned on (month, sort columns) before the write, so
    each task covers a contiguous slice and a month holding a large share of
    the rows is split over several tasks instead of one; each month gets few
    files whose row groups are ordered by ``sort_by``.  Filters on the
    month prune directories; filters on the sort columns skip row groups.
    Columns in ``short_ids`` hold ids in their short form and are written in full.
    """
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    month = F.trunc(date_key_to_date(F.col(date_key)), "month")
    laid_out = df.repartitionByRange(n, month, *sort_by).withColumns({layout_col: month} | {c: full_id(c) for c in short_ids})
    full_refresh(laid_out, path, schema, partition_by=[layout_col], sort_within=[layout_col, *sort_by])


def insert_if_absent(target: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose keys are not yet in ``target`` (one per key), ready to append."""
    return rows.dropDuplicates(list(keys)).join(target.select(*keys), list(keys), "left_anti")


__all__ = ["ensure_namespace", "full_refresh", "write_fact_layout", "insert_if_absent"]
