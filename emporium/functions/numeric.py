"""Exact decimal money and exactly rounded ratios.

Money is read from text as ``decimal(10,2)`` rounding half up to cents, so
sums are exact.  Ratios are rounded half away from zero with integral
division on scaled values, so neither binary floating point nor an
intermediate decimal rounding can move the last digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from emporium.functions.text import missing_to_null


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Decimal text as ``decimal(precision, scale)``, rounding half up.

    Missing text gives NULL; a value that does not fit fails the query
    (ANSI casts).
    """
    return missing_to_null(_col(c)).cast(f"decimal({precision},{scale})")


def unrounded_decimal(c: Column | str) -> Column:
    """Decimal text read without rounding to cents, as ``decimal(38,10)``."""
    return money(c, 38, 10)


def rounded_int(c: Column | str) -> Column:
    """Numeric text rounded half away from zero to an int (2.5 -> 3, -2.5 -> -3)."""
    return F.round(missing_to_null(_col(c)).cast("decimal(38,18)"), 0).cast("int")


def rounded_quotient(
    numer: Column | str, denom: Column | str, scale: int = 2, input_scale: int = 2
) -> Column:
    """``numer / denom`` rounded half away from zero to ``scale`` decimals.

    NULL when either side is NULL or the denominator is 0.  Inputs are
    integral or decimal with at most ``input_scale`` decimals; both are scaled
    to integers and the quotient is taken with SQL's exact integral ``div``.
    """
    factor = F.lit(10**input_scale)
    n = (_col(numer) * factor).cast("decimal(38,0)")
    d = (_col(denom) * factor).cast("decimal(38,0)")
    # round(|n| / |d|) = floor((2 * |n| * 10^scale + |d|) / (2 * |d|))
    twice_scaled = (F.abs(n) * F.lit(2 * 10**scale) + F.abs(d)).cast("decimal(38,0)")
    magnitude = F.call_function("div", twice_scaled, (F.abs(d) * F.lit(2)).cast("decimal(38,0)"))
    units = F.when(F.signum(n) * F.signum(d) < 0, -magnitude).otherwise(magnitude)
    value = (units.cast("decimal(38,0)") / F.lit(10**scale)).cast(f"decimal(38,{scale})")
    return F.when(d != 0, value)


def percent(numer: Column | str, denom: Column | str, scale: int = 2) -> Column:
    """``100 * numer / denom`` rounded half away from zero; NULL when denom is 0."""
    return rounded_quotient(_col(numer) * F.lit(100), denom, scale)
