"""Ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_rank_in_group(df: DataFrame, keys: Sequence[str], measure: str, name: str = "position") -> DataFrame:
    """Dense rank of ``measure`` within ``keys``, largest first, NULL ranking first."""
    w = Window.partitionBy(*keys).orderBy(F.col(measure).desc_nulls_first())
    return df.withColumn(name, F.dense_rank().over(w))


def top_n_with_ties(df: DataFrame, keys: Sequence[str], measure: str, n: int, name: str = "position") -> DataFrame:
    """Rows whose dense rank within ``keys`` is at most ``n``; ties may give more rows.

    Spark plans the rank filter as a group limit ahead of the window, so each
    group's candidates are trimmed before the full sort.  Callers aggregate
    first, so ranking sees one row per group member.
    """
    return dense_rank_in_group(df, keys, measure, name).where(F.col(name) <= n)
