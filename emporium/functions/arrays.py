"""Parallel arrays to rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unzip_arrays(df: DataFrame, struct_col: str, fields: list[str], carry: list[str]) -> DataFrame:
    """One row per array position of the parallel arrays ``struct_col.<field>``.

    ``carry`` columns repeat on every row.  A NULL element yields a NULL
    value in its row.  When the arrays of one row differ in length the query
    fails instead of padding, because positions would no longer line up.
    """
    arrays = [F.col(f"{struct_col}.{f}") for f in fields]
    sizes = [F.coalesce(F.size(a), F.lit(0)) for a in arrays]
    same_length = F.lit(True)
    for s in sizes[1:]:
        same_length = same_length & (s == sizes[0])
    checked = df.select(
        *carry,
        F.when(same_length, F.arrays_zip(*arrays))
        .otherwise(F.raise_error(F.lit(f"parallel arrays of {struct_col} differ in length")))
        .alias("_zipped"),
    )
    return checked.select(*carry, F.inline(F.col("_zipped")))
