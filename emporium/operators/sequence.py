"""Consecutive rows within groups, without putting a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.operators.keys import surrogate_key


def consecutive_pairs(df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], carry: Sequence[str]) -> DataFrame:
    """Each row with the previous row of its group, as ``prev_<col>`` columns.

    A window partitioned by the group would sort a whole group in one task,
    so a group holding a large share of the rows would stall the job.
    Instead all rows are numbered densely in (group, order) order with the
    range-partitioned numbering of ``surrogate_key``, and each row is joined
    to the row numbered one less; the join key is unique, so the work is
    spread evenly however the groups are sized.  The first row of a group
    has no pair and is left out.
    """
    cols = list(dict.fromkeys([*group_by, *order_by, *carry]))
    numbered = surrogate_key(df.select(*cols), [*group_by, *order_by], "_seq")
    previous = numbered.select(
        (F.col("_seq") + 1).alias("_seq"), *[F.col(c).alias(f"prev_{c}") for c in cols]
    )
    same_group = F.lit(True)
    for g in group_by:
        same_group = same_group & F.col(g).eqNullSafe(F.col(f"prev_{g}"))
    return numbered.join(previous, "_seq").where(same_group).drop("_seq", *[f"prev_{g}" for g in group_by])
