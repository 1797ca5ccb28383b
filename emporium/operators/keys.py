"""Dense surrogate keys and latest-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from emporium.session import scratch_path


def surrogate_key(
    df: DataFrame, order_by: Sequence[str], name: str, num_ranges: int | None = None, descending: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``: 1..N without gaps in ascending order of ``order_by``.

    Columns that are also in ``descending`` sort from the largest down.

    A global ``row_number`` would sort every row in one task.  Instead the
    rows are range-partitioned on the ordering columns and sorted within each
    range (remaining columns break ties, so the order is total).  In that
    same pass each row records its range (``spark_partition_id``) and its
    position in the range (``monotonically_increasing_id``), and the rows are
    written once as a Parquet table in the shared checkpoint folder, which
    fixes the assignment even if tasks are retried later.  The row count of
    each range (one small row per range) gives the range's offset, applied
    from a literal array.  Keys depend only on the data, never on its
    partitioning.
    """
    spark = df.sparkSession
    n = num_ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ties = [F.col(c).asc_nulls_first() for c in df.columns if c not in order_by]
    order = [F.col(c).desc_nulls_last() if c in descending else F.col(c).asc_nulls_first() for c in order_by]
    laid_out = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order, *ties)
        .select("*", F.spark_partition_id().alias("_range"), F.monotonically_increasing_id().alias("_position"))
    )
    path = scratch_path(spark, "surrogate-keys")
    laid_out.write.parquet(path)
    stored = spark.read.parquet(path)
    local = F.col("_position") - F.shiftleft(F.col("_range").cast("long"), 33) + 1
    return stored.select(_over_ranges(stored, local).alias(name), *df.columns)


def _over_ranges(stored: DataFrame, local: Column) -> Column:
    """Numbers that start at 1 in each ``_range``, carried on from range to range."""
    # One row per range: few rows reach the driver.
    sizes = dict(stored.groupBy("_range").agg(F.max(local).alias("_rows")).collect())
    offsets, total = [], 0
    for r in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(r, 0)
    if not offsets:
        return F.lit(None).cast("long")
    return (F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), F.col("_range") + 1) + local).cast("long")


def group_numbers(
    df: DataFrame, key: str, sort_key: Column, order: Sequence[Column], keep: Sequence[Column | str], name: str, first: str
) -> DataFrame:
    """All rows with the dense number of their group as ``name``, and ``first``, which marks one row a group.

    Of the given columns, ``key`` and those in ``keep`` are returned.

    Rows with equal ``key`` form a group (NULL is one too).  Groups are numbered
    1..N in ascending order of ``sort_key``, a function of the key that differs
    between keys.  The marked row is the one that sorts first by ``order``.

    Rows are moved once, to ranges of the key, and numbered there as a stream,
    so a group may be of any size.  They are stored in the shared checkpoint
    folder, which fixes the numbers even if tasks are retried later.
    """
    spark = df.sparkSession
    by_key = sort_key.asc_nulls_first()
    ranges = df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), by_key).sortWithinPartitions(by_key, *order)
    placed = ranges.select(key, *keep, F.spark_partition_id().alias("_range"))
    schema = StructType([*placed.schema.fields, StructField("_local", LongType()), StructField(first, BooleanType())])

    def number(batches):
        last, count = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)  # NULL becomes None, which equals itself
            starts = np.append(count == 0 or keys[0] != last, keys[1:] != keys[:-1]).astype(bool)
            numbers = count + np.cumsum(starts)
            last, count = keys[-1], int(numbers[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers), pa.array(starts)], names=schema.names)

    path = scratch_path(spark, "group-numbers")
    placed.mapInArrow(number, schema).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    return stored.withColumn(name, _over_ranges(stored, F.col("_local"))).drop("_range", "_local")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    keep: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the ``keep`` values of the row that sorts first.

    ``order`` lists sortable expressions, compared in turn, smallest first
    (negate a value to prefer the largest).  The choice is made with ``min``
    over a struct, an ordinary aggregate, so Spark combines partial results
    before the shuffle and a key holding a large share of the rows costs no
    more than any other.
    """
    packed = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in keep])
    return df.groupBy(*keys).agg(F.min(packed).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in keep]
    )
