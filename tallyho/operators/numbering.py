"""Dense global row numbers (1..n) in a sort order, computed in parallel.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into a
single task. Here the table is sorted in parts of about equal size, and a row's
number is its place within its part plus the rows of all earlier parts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.ordering import PART, PLACE, sorted_parts

_ARRIVAL = "_arrival"
_BEFORE = "_before"


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Return ``df`` with a BIGINT column ``name`` numbering rows 1..n by ``order``.

    Rows equal in ``order`` are numbered as they were read. That place takes part
    in the sort, so even a very large group of equal rows spreads over many parts.
    """
    arrived = df.withColumn(_ARRIVAL, F.monotonically_increasing_id())
    parts = sorted_parts(arrived, [*order, F.col(_ARRIVAL)])
    earlier = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    # one row per part, so it can be broadcast
    sizes = parts.groupBy(PART).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(PART, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias(_BEFORE))
    number = F.col(_BEFORE) + F.col(PLACE) + F.lit(1)
    return parts.join(F.broadcast(offsets), PART).select(number.cast("bigint").alias(name), *df.columns)
