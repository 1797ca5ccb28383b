"""Jobs over landed files: the landing audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporium.sources.exports import read_export
from emporium.sources.landing import landing_audit


def audit_landed_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exported CSV files that did not land at their expected location intact."""
    return landing_audit(read_export(spark, source_dir, "file_listing"))


# Reference statement of the result above, in DuckDB SQL over the listing.
AUDIT_LANDED_FILES_SQL = r"""
WITH r AS (SELECT DISTINCT path, listing, size_bytes FROM file_listing),
s AS (SELECT path, regexp_extract(path, '([^/]+)$', 1) AS n, size_bytes FROM r WHERE listing = 'source'),
e AS (SELECT path, 'raw/marketplace/' || regexp_replace(regexp_replace(n, '\.csv$', ''), '_dataset$', '') || '/' || n AS x,
             size_bytes FROM s),
l AS (SELECT path, size_bytes FROM r WHERE listing = 'landed')
SELECT e.path, e.x, e.size_bytes, l.size_bytes,
       CASE WHEN l.size_bytes IS NULL THEN 'missing' ELSE 'size_mismatch' END
FROM e LEFT JOIN l ON l.path = e.x
WHERE l.size_bytes IS NULL OR l.size_bytes <> e.size_bytes
"""
