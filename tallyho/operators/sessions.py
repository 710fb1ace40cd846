"""Group a key's events into sessions that end with a pause.

A window over the whole key would sort all events of a very busy key in one task. Here
the window covers one day of a key. Only the session in progress at midnight has to be
carried on, and that takes one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _close(earlier: str | Column, later: str | Column, pause_seconds: int) -> Column:
    """Whether ``later`` follows in less than the pause; false without an ``earlier``."""
    apart = F.timestamp_diff("MICROSECOND", F.col(earlier) if isinstance(earlier, str) else earlier, F.col(later) if isinstance(later, str) else later)
    return F.coalesce(apart < pause_seconds * 1_000_000, F.lit(False))


def with_session_start(df: DataFrame, key: str, time: str, pause_seconds: int, name: str = "session_start") -> DataFrame:
    """Add ``name``: the time of the first event in the row's session.

    A session is a maximal run of a key's events in which each follows the one before in
    less than ``pause_seconds``; it may last for days. Rows without a key or time belong to
    no session and are left out.
    """
    in_day = Window.partitionBy(key, "_day").orderBy(time)
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).withColumn("_day", F.to_date(time))
    opening = days.withColumn("_before", F.lag(time).over(in_day)).withColumn("_opens", F.when(~_close("_before", time, pause_seconds), F.col(time)))
    own = opening.withColumn("_own", F.last("_opens", ignorenulls=True).over(so_far))

    across = Window.partitionBy(key).orderBy("_day")
    edges = own.groupBy(key, "_day").agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.max("_opens").alias("_latest"))
    edges = edges.withColumn("_goes_on", _close(F.lag("_last").over(across), "_first", pause_seconds))
    # NULL on days that one session from an earlier day fills
    edges = edges.withColumn("_opened", F.when(~F.col("_goes_on") | (F.col("_latest") > F.col("_first")), F.col("_latest")))
    running = F.last("_opened", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    carried = edges.withColumn("_running", running).where("_goes_on").select(key, "_day", "_first", "_running")

    start = F.when(F.col("_own") == F.col("_first"), F.col("_running")).otherwise(F.col("_own"))
    return own.join(carried, [key, "_day"], "left").select(*df.columns, start.alias(name))
