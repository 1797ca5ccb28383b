"""Aggregation helpers that keep the exact semantics of the checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_key_count(cols: Sequence[str]) -> Column:
    """Count of distinct tuples, where a tuple holding NULL is still a value."""
    if len(cols) == 1:
        c = F.col(cols[0])
        return F.count_distinct(c) + F.max(F.when(c.isNull(), 1).otherwise(0))
    return F.count_distinct(F.struct(*[F.col(c) for c in cols]))


def reduce_grain(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per ``keys`` holding each column's maximum."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])
