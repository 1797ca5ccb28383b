"""Period spines, gap filling and previous-period values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def period_spine(calendar: DataFrame, date_col: str, start: str, end: str, name: str = "month") -> DataFrame:
    """Distinct month starts of the calendar days between start and end (inclusive).

    The calendar is one row per day of a fixed range, so its distinct months
    are few and are found with one aggregate over the days in range.
    """
    in_range = calendar.where(F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    bounds = in_range.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence(F.trunc("_lo", "month"), F.trunc("_hi", "month"), F.expr("interval 1 month"))).alias(name)
    )


def fill_gaps(spine: DataFrame, totals: DataFrame, on: Sequence[str], fill: dict[str, Column]) -> DataFrame:
    """Left join totals onto a complete spine, replacing missing measures."""
    joined = spine.join(totals, list(on), "left")
    return joined.select(
        *[F.col(c) for c in joined.columns if c not in fill],
        *[F.coalesce(F.col(c), v).alias(c) for c, v in fill.items()],
    )


def previous_period(df: DataFrame, order: str, measure: str, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Value of ``measure`` on the previous row by ``order``; NULL on the first.

    Used on aggregated series (one row per period), which are small.
    """
    w = Window.orderBy(order)
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(order)
    return df.withColumn(name, F.lag(F.col(measure)).over(w))
