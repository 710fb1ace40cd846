"""Top-k and per-group extremes without single-task windows.

A per-group "keep the rows at the maximum" is usually written with
``rank() OVER (PARTITION BY g ORDER BY v DESC) = 1``; that sorts every row of
a group in one task. Here the extreme is found by a partial (map-side
combined) aggregate and the matching rows are recovered with an equi-join on
``(group, value)``, which spreads a large group over as many tasks as it has
distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_EXTREME = "_extreme"


def rows_at_extreme(df: DataFrame, group: Sequence[str], value: str, how: str = "min") -> DataFrame:
    """Rows of ``df`` whose ``value`` equals the min (or max) of their group.

    Ties and repeated rows are all kept. Rows with a NULL value never match.
    """
    agg = F.min if how == "min" else F.max
    if how not in ("min", "max"):
        raise ValueError("how must be 'min' or 'max'")
    group = list(group)
    best = df.groupBy(*group).agg(agg(value).alias(_EXTREME))
    best = best.withColumnRenamed(_EXTREME, value)
    return df.join(best, on=[*group, value], how="left_semi").select(*df.columns)


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (a total order the caller supplies).

    Planned as ``TakeOrderedAndProject``: each task keeps its own best ``k``
    and only ``k`` rows per task reach the final merge.
    """
    return df.orderBy(*order).limit(k)
