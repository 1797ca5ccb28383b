"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scalar_summary(*metrics: DataFrame) -> DataFrame:
    """Put one-row aggregates with distinct column names side by side in one row.

    The rows are stacked (each filling only its own columns) and folded with
    ``max``, which skips the NULL padding; no join is needed.
    """
    stacked = metrics[0]
    for m in metrics[1:]:
        stacked = stacked.unionByName(m, allowMissingColumns=True)
    names = [c for m in metrics for c in m.columns]
    return stacked.agg(*[F.max(c).alias(c) for c in names])


def resolve_keys(rows: DataFrame, lookups: Sequence[tuple[DataFrame, str, str]]) -> DataFrame:
    """Swap business keys for surrogate keys through chained inner joins.

    ``lookups`` lists (dimension, business key, surrogate key); only those two
    columns of each dimension are read.  Rows whose business key is not in
    the dimension drop out, as an inner join does.
    """
    out = rows
    for dim, business, surrogate in lookups:
        out = out.join(dim.select(business, surrogate), business).drop(business)
    return out


def star_join(
    fact: DataFrame,
    dims: Sequence[tuple[DataFrame, str, Sequence[str]]],
    calendar: DataFrame | None = None,
    date_role: str = "purchase_date_key",
    calendar_columns: Sequence[str] = ("full_date",),
) -> DataFrame:
    """Attach dimension attributes to fact rows.

    ``dims`` lists (dimension, key, attribute columns).  The calendar plays
    any of the date roles; it is one row per day of a fixed range, so it is
    broadcast.
    """
    out = fact
    for dim, key, attrs in dims:
        out = out.join(dim.select(key, *attrs), key)
    if calendar is not None:
        days = calendar.select(F.col("date_key").alias(date_role), *calendar_columns)
        out = out.join(F.broadcast(days), date_role)
    return out
