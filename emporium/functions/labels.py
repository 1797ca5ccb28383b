"""Lookup labels with ordered fallbacks."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_with_fallback(
    label: Column, code: Column, overrides: Mapping[str, str], default: str
) -> Column:
    """First of: the looked-up label when not NULL or empty, a manual override
    for the code, and the default."""
    looked_up = F.when(label != "", label)
    override = F.try_element_at(
        F.create_map(*[F.lit(x) for kv in overrides.items() for x in kv]), code
    ) if overrides else F.lit(None).cast("string")
    return F.coalesce(looked_up, override, F.lit(default))
