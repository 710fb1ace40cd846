"""Recurring date series as array columns, built per row inside the JVM.

A generator cannot sit inside a ``CASE`` in Spark, so each rule returns an
array of dates that the caller picks with ``F.when`` and then explodes. The
arrays hold one entry per billing period up to the end date (a few dozen for
a monthly plan over years), so they stay small whatever the table size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def months_between(start: Column, end: Column) -> Column:
    """Calendar months from ``start``'s month to ``end``'s month."""
    return (F.year(end) * 12 + F.month(end)) - (F.year(start) * 12 + F.month(start))


def drifting_dates(start: Column, end: Column, step_months: int) -> Column:
    """Dates from ``start``, each ``step_months`` after the previous one
    (month-end clamped, so the day can only drift down), up to ``end`` inclusive."""
    steps = F.floor(months_between(start, end) / F.lit(step_months)).cast("int") + F.lit(1)
    grown = F.aggregate(
        F.sequence(F.lit(1), F.greatest(steps, F.lit(1))),
        F.array(start),
        lambda acc, _k: F.concat(acc, F.array(F.add_months(F.element_at(acc, -1), step_months))),
    )
    return F.when(end >= start, F.filter(grown, lambda d: d <= end)).otherwise(F.array().cast("array<date>"))


def anchored_dates(start: Column, end: Column, step_months: int, inclusive: bool) -> Column:
    """``start`` plus k * ``step_months`` months (day clamped to month end), up to ``end``."""
    steps = F.floor(months_between(start, end) / F.lit(step_months)).cast("int") + F.lit(1)
    dates = F.transform(F.sequence(F.lit(0), F.greatest(steps, F.lit(0))),
                        lambda k: F.add_months(start, k * F.lit(step_months)))
    keep = (lambda d: d <= end) if inclusive else (lambda d: d < end)
    return F.when(end >= start, F.filter(dates, keep)).otherwise(F.array().cast("array<date>"))
