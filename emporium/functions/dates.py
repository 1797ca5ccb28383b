"""Calendar expressions.

Event times are zone-less wall-clock text, so they are read as
``timestamp_ntz``: the result never depends on the session time zone.
Calendar days are keyed by the integer ``YYYYMMDD``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.text import MISSING_TOKENS, stripped

# Shortest date-time text accepted: a full date such as 2017-01-31.
_MIN_DATE_TIME_LENGTH = 10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_timestamp(c: Column | str) -> Column:
    """Read date-time text as a zone-less timestamp.

    Surrounding white space is ignored; missing text gives NULL.  Present text is
    cast with ANSI rules, so malformed text fails the query; text shorter
    than a full date (a bare year or month, which Spark would accept) fails
    too instead of being guessed at.
    """
    t = stripped(_col(c))
    return (
        F.when(t.isin("", *MISSING_TOKENS) | t.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(F.length(t) >= _MIN_DATE_TIME_LENGTH, t.cast("timestamp_ntz"))
        .otherwise(F.raise_error(F.concat(F.lit("not a date-time: "), t)).cast("timestamp_ntz"))
    )


def date_key(c: Column | str) -> Column:
    """Integer YYYYMMDD of the local date of date-time text; NULL when missing."""
    return date_key_of(local_timestamp(c))


def date_key_of(d: Column | str) -> Column:
    """Integer YYYYMMDD of a date or zone-less timestamp column."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def date_key_to_date(c: Column | str) -> Column:
    """The date of an integer YYYYMMDD key."""
    k = _col(c)
    return F.make_date(
        (k / 10000).cast("int"), ((k % 10000) / 100).cast("int"), (k % 100).cast("int")
    )


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def date_parts(d: Column | str) -> list[Column]:
    """Year, quarter, month, day, ISO week and ISO weekday (Monday = 1).

    The ISO week is paired with the calendar year, so 2016-01-03 is week 53
    of 2016.
    """
    d = _col(d)
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        F.weekofyear(d).alias("week_of_year"),
        (F.weekday(d) + 1).alias("day_of_week"),
    ]


def day_labels(d: Column | str) -> list[Column]:
    """Full English day name and the weekend flag (ISO days 6 and 7)."""
    d = _col(d)
    return [
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
    ]


def date_series(spark: SparkSession, start: _dt.date | str, end: _dt.date | str) -> DataFrame:
    """One row per day from start to end, both included, in column ``full_date``.

    The calendar is generated by Spark itself (``sequence`` + ``explode``),
    so it is spread over tasks like any other DataFrame.
    """
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
        ).alias("full_date")
    )
