"""Audit that exported files landed intact at their expected location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LANDING_PREFIX = "raw/marketplace"


def expected_landing_path(path_col: str = "path", prefix: str = LANDING_PREFIX):
    """``<prefix>/<stem>/<name>`` for a source file ``.../<name>``: the stem is the
    name without ``.csv`` and then without a final ``_dataset``."""
    name = F.regexp_extract(F.col(path_col), r"([^/]+)$", 1)
    stem = F.regexp_replace(F.regexp_replace(name, r"\.csv$", ""), r"_dataset$", "")
    return F.concat(F.lit(prefix + "/"), stem, F.lit("/"), name)


def landing_audit(listing: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Source files that did not land intact: ``missing`` or ``size_mismatch``.

    ``listing`` has ``path``, ``listing`` (``source`` or ``landed``) and
    ``size_bytes``; repeated identical rows count once.  Zero-byte files are
    ordinary files.
    """
    rows = listing.select("path", "listing", "size_bytes").distinct()
    sources = rows.where(F.col("listing") == "source").select(
        F.col("path").alias("source_path"),
        expected_landing_path("path", prefix).alias("expected_path"),
        F.col("size_bytes").alias("source_bytes"),
    )
    landed = rows.where(F.col("listing") == "landed").select(
        F.col("path").alias("expected_path"), F.col("size_bytes").alias("landed_bytes")
    )
    joined = sources.join(landed, "expected_path", "left")
    problem = (
        F.when(F.col("landed_bytes").isNull(), F.lit("missing"))
        .when(F.col("landed_bytes") != F.col("source_bytes"), F.lit("size_mismatch"))
    )
    return joined.select("source_path", "expected_path", "source_bytes", "landed_bytes", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )
