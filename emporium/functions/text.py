"""Text cleaning for raw exports.

Two rules of "missing" exist:

* CSV staging nulls an empty field or any of the standard CSV null tokens,
  compared exactly (no trimming), quoted or not.
* Warehouse loads treat text as missing when it is NULL, empty, only spaces,
  or one of a short list of null tokens after trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that CSV staging turns into NULL, in addition to the empty field.
# These are the default NA markers of the common CSV readers.
CSV_NULL_TOKENS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Tokens that warehouse loads read as a missing value (after trimming spaces).
MISSING_TOKENS = ("NA", "N/A", "null", "NULL")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_csv_tokens(c: Column | str) -> Column:
    """NULL for an empty field or an exact CSV null token; other text unchanged.

    A single space is not empty and stays a space.
    """
    c = _col(c)
    return F.when(~((c == "") | c.isin(*CSV_NULL_TOKENS)), c)


def stripped(c: Column) -> Column:
    """The text without white space around it; ``trim`` alone would leave tabs and line ends."""
    return F.btrim(c, F.lit(" \t\n\r\v\f"))


def is_missing(c: Column | str) -> Column:
    """True when text is NULL, empty, only spaces or a missing-value token."""
    return F.coalesce(stripped(_col(c)).isin("", *MISSING_TOKENS), F.lit(True))


def missing_to_null(c: Column | str, trim: bool = True) -> Column:
    """The text with surrounding spaces removed, or NULL when it is missing.

    ``isin`` on NULL text is NULL, so NULL stays NULL without a separate test.
    """
    c = _col(c)
    t = stripped(c)
    return F.when(~t.isin("", *MISSING_TOKENS), t if trim else c)


def short_id(c: Column | str) -> Column:
    """An id in the form that takes least room while rows are moved.

    Ids of 32 hex digits become their 16 bytes.  Any other text follows 17 zero
    bytes, which compress well, so no two ids share a form.  NULL stays NULL.
    """
    text = _col(c)
    return F.when(text.rlike(r"^[0-9a-f]{32}\z"), F.unhex(text)).otherwise(F.concat(F.lit(bytes(17)), text.cast("binary")))


def full_id(c: Column | str) -> Column:
    """The id behind its short form."""
    short = _col(c)
    return F.when(F.octet_length(short) == 16, F.lower(F.hex(short))).otherwise(short.substr(18, 2**31 - 1).cast("string"))
