"""Exact arithmetic helpers: ratios, percentages and rounding on decimals.

Spark's ``round`` on DECIMAL rounds half away from zero, the rule every
report here uses. Ratios are formed in DECIMAL with 18 fractional digits, so
an exact half (say 12.345) is never lost to binary floating point or to an
early rounding step before the final rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(numerator: str | Column, denominator: str | Column, places: int,
                  precision: int = 20) -> Column:
    """numerator / denominator rounded half away from zero to ``places``,
    as DECIMAL(precision, places); NULL when the denominator is 0 or NULL."""
    q = F.try_divide(_col(numerator).cast("decimal(38,18)"), _col(denominator).cast("decimal(20,0)"))
    return F.round(q, places).cast(f"decimal({precision},{places})")


def percent(numerator: str | Column, denominator: str | Column, places: int,
            precision: int = 20) -> Column:
    """100 * numerator / denominator, rounded half away from zero to ``places``."""
    return rounded_ratio(_col(numerator).cast("decimal(20,0)") * F.lit(100), denominator, places, precision)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """``end - start`` in seconds as DOUBLE, exact to the microsecond, time-zone free."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)
