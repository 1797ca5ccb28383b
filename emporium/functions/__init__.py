"""Column expressions: text cleaning, calendar keys, exact money and ratios, arrays."""

from emporium.functions.text import (
    CSV_NULL_TOKENS,
    MISSING_TOKENS,
    full_id,
    is_missing,
    missing_to_null,
    null_csv_tokens,
    short_id,
)
from emporium.functions.dates import (
    date_key,
    date_key_to_date,
    date_parts,
    date_series,
    day_labels,
    local_timestamp,
    month_start,
)
from emporium.functions.numeric import (
    money,
    percent,
    rounded_int,
    rounded_quotient,
    unrounded_decimal,
)
from emporium.functions.arrays import unzip_arrays
from emporium.functions.labels import label_with_fallback

__all__ = [
    "CSV_NULL_TOKENS",
    "MISSING_TOKENS",
    "full_id",
    "short_id",
    "is_missing",
    "missing_to_null",
    "null_csv_tokens",
    "date_key",
    "date_key_to_date",
    "date_parts",
    "date_series",
    "day_labels",
    "local_timestamp",
    "month_start",
    "money",
    "percent",
    "rounded_int",
    "rounded_quotient",
    "unrounded_decimal",
    "unzip_arrays",
    "label_with_fallback",
]
