"""Differences between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups of rows that are compared by their checksums.
BUCKETS = 4096


def bucket_checksums(df: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Row count and checksum of each bucket of rows; the order of rows doesn't matter.

    Rows are dealt by a hash of all their columns.  The checksum adds up a
    second hash, so only one small row for each bucket is shuffled.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets)).cast("int")
    second = F.xxhash64(F.lit("checksum"), *df.columns).cast("decimal(20,0)")
    return df.select(bucket.alias("bucket"), second.alias("h")).groupBy("bucket").agg(F.count(F.lit(1)).alias("rows"), F.sum("h").alias("checksum"))


def differing_buckets(a: DataFrame, b: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """Buckets whose rows differ between two tables with equal columns; at most ``buckets`` numbers."""
    x, y = bucket_checksums(a, buckets).alias("x"), bucket_checksums(b, buckets).alias("y")
    same = F.col("x.rows").eqNullSafe(F.col("y.rows")) & F.col("x.checksum").eqNullSafe(F.col("y.checksum"))
    found = x.join(y, F.col("x.bucket") == F.col("y.bucket"), "full").where(~same)
    return [r[0] for r in found.select(F.coalesce("x.bucket", "y.bucket")).collect()]


def table_diff(a: DataFrame, b: DataFrame, ignore: Sequence[str] = (), keep_duplicates: bool = False, buckets: int = BUCKETS) -> DataFrame:
    """Rows of ``a`` missing from ``b`` and rows of ``b`` missing from ``a``.

    Tagged by ``side`` (``left_only`` / ``right_only``); ``ignore`` drops
    columns such as surrogate keys first.  By default duplicates are ignored
    (set difference); ``keep_duplicates`` compares row multiplicities.

    Checksums of buckets are compared first, when this is called.  Only rows
    of buckets that differ are then compared in full, so equal tables shuffle
    no rows.  Two different buckets pass as equal with a chance of about 1 in 2^64.
    """
    cols = [c for c in a.columns if c not in ignore]
    left, right = a.select(*cols), b.select(*cols)
    changed = differing_buckets(left, right, buckets)
    if not changed:
        return left.limit(0).withColumn("side", F.lit("left_only"))
    bucket = F.pmod(F.xxhash64(*cols), F.lit(buckets)).cast("int")
    if len(changed) < buckets:
        left, right = left.where(bucket.isin(changed)), right.where(bucket.isin(changed))
    minus = (lambda x, y: x.exceptAll(y)) if keep_duplicates else (lambda x, y: x.subtract(y))
    return minus(left, right).withColumn("side", F.lit("left_only")).unionByName(
        minus(right, left).withColumn("side", F.lit("right_only"))
    )
