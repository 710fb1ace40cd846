"""Collapse identical rows into counted rows, and expand them back.

Fact tables here have no key: identical rows are separate events. Collapsing
them to ``(row, copies)`` with a partial aggregate before a join or a window
bounds what a single popular key (or a burst of re-sent copies) can put in one
task. Expanding back is streamed in chunks so a row with a huge copy count is
never materialised as one array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CHUNK = "_copy_chunk"
_STEP = "_copy_step"


def collapse_copies(df: DataFrame, cols: Sequence[str] | None = None, name: str = "copies") -> DataFrame:
    """``df`` grouped on ``cols`` (default: all columns) with a BIGINT row count ``name``."""
    cols = list(cols) if cols is not None else df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def expand_copies(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Repeat each row ``count_col`` times and drop the count column."""
    n = F.col(count_col).cast("bigint")
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / F.lit(chunk)).cast("bigint"))
    stepped = df.where(n > 0).withColumn(_CHUNK, F.explode(chunks))
    size = F.least(F.lit(chunk).cast("bigint"), n - F.col(_CHUNK) * F.lit(chunk))
    stepped = stepped.withColumn(_STEP, F.explode(F.sequence(F.lit(1).cast("bigint"), size)))
    return stepped.drop(_CHUNK, _STEP, count_col)
