"""Sort a whole table in parallel and look across its parts.

``ORDER BY`` windows without a partition move every row into one task. Here rows
are range-partitioned on the full sort order, so parts follow each other and hold
about as many rows each, whatever the values look like. The sorted table is
stored once, since the ranges are sampled and must not change between reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.sources.sinks import checkpoint_root

PART, PLACE = "_part", "_place"


def sorted_parts(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted by ``order`` over all parts, with each row's part in ``_part``
    and its place there, from 0, in ``_place``."""
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # the lower 33 bits of these ids count the rows of a partition
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.withColumn(PART, F.spark_partition_id()).withColumn(PLACE, place).checkpoint()


def following_values(df: DataFrame, column: str, name: str = "following") -> DataFrame:
    """Each distinct value of ``column`` with the next larger one; the largest is
    followed by the smallest. NULLs are left out."""
    parts = sorted_parts(df.select(column).where(F.col(column).isNotNull()).distinct(), [F.col(column)])
    # one row per part
    firsts = parts.groupBy(PART).agg(F.min(column).alias("_first"))
    everything = Window.partitionBy()
    heads = firsts.select(
        PART, F.coalesce(F.lead("_first").over(Window.orderBy(PART)), F.min("_first").over(everything)).alias("_head")
    )
    within = F.lead(column).over(Window.partitionBy(PART).orderBy(column))
    return parts.withColumn("_within", within).join(heads, PART).select(column, F.coalesce("_within", "_head").alias(name))
