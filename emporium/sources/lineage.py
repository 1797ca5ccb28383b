"""Lineage columns: source file and load time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def source_file_name(path: str = "_metadata.file_path") -> Column:
    """Base name of the file a row was read from (decoded from the file URI in ``path``).

    A plus sign stands for itself there, though decoding would make it a space.
    """
    return F.regexp_extract(F.url_decode(F.replace(F.col(path), F.lit("+"), F.lit("%2B"))), r"([^/]+)$", 1)


def with_lineage(df: DataFrame, loaded_at: _dt.datetime | None = None, file_col: str = "_source_file") -> DataFrame:
    """Add the base file name and, when given, one UTC load time for the whole load."""
    out = df.withColumn(file_col, source_file_name())
    if loaded_at is not None:
        out = out.withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp"))
    return out
