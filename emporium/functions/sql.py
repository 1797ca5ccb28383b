"""The day-key rule as a SQL function, for queries written in SQL."""

from __future__ import annotations

from pyspark.sql import SparkSession

from emporium.functions.text import MISSING_TOKENS

_TOKENS = ", ".join(f"'{t}'" for t in ("", *MISSING_TOKENS))
_TEXT = r"btrim(t, ' \t\n\r\u000b\f')"
_TIME = f"CAST({_TEXT} AS TIMESTAMP_NTZ)"

DATE_KEY_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION date_key(t STRING) RETURNS INT
RETURN CASE
  WHEN {_TEXT} IS NULL OR {_TEXT} IN ({_TOKENS}) THEN NULL
  WHEN length({_TEXT}) >= 10 THEN year({_TIME}) * 10000 + month({_TIME}) * 100 + day({_TIME})
  ELSE raise_error(concat('not a date-time: ', {_TEXT}))
END
"""


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``date_key(text)`` for this session: YYYYMMDD of zone-less
    date-time text, NULL when missing, an error when malformed."""
    spark.sql(DATE_KEY_FUNCTION)
