"""Stateful streams: running counts and current-value tables kept by key.

Running counts live in Spark's state store (checkpointed with the query), so
a restart resumes from the last committed batch without recounting. Current
values need no state of their own: each micro-batch is reduced to one row per
key and compared with the stored table.

``merge_by_key`` merges the keys that a batch changed, with their full new
values, into the keyed table: only the hash buckets holding changed keys are
rewritten. Because a batch carries full values rather than increments,
merging a replayed batch again leaves the same table, so restarts are
exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyho.plans.ratings import first_violation
from tallyho.sources.tables import read_table
from tallyho.streaming.io import (
    bucket_count,
    merge_by_key,
    read_keyed,
    read_stream,
    require_progress,
    run_to_end,
    source_of,
    stream_locations,
)

AVAILABLE_NOW = {"availableNow": True}

HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("items", T.LongType()),
])
CURRENT_PLAN_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("plan_id", T.IntegerType()),
    T.StructField("plan_name", T.StringType()),
    T.StructField("since", T.DateType()),
])
LATEST_RATING_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review", T.StringType()),
])


def _merge_each_batch(changes: DataFrame, key: list[str], table: str, checkpoint: str, trigger: dict,
                      shape: Callable[[DataFrame], DataFrame], output_mode: str, buckets: int | None = None,
                      greatest_by: Sequence[str] = ()) -> StreamingQuery:
    require_progress(changes.sparkSession, table, checkpoint)
    # The merge's own files belong to the progress, so a new checkpoint never meets an old batch number.
    staging, incoming = f"{checkpoint}/merge/staging", f"{checkpoint}/merge/incoming"

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Evaluate the micro-batch once (it may carry a state update) by storing
        # its changes; the merge then reads that small table as often as it needs.
        shaped = shape(batch)
        shaped.write.mode("overwrite").parquet(incoming)
        changes = batch.sparkSession.read.schema(shaped.schema).parquet(incoming)
        merge_by_key(changes, table, key, staging=staging, batch_id=batch_id, greatest_by=greatest_by,
                     buckets=buckets or bucket_count(changes, f"{checkpoint}/merge/buckets"))

    return (
        changes.writeStream.outputMode(output_mode).foreachBatch(merge)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def start_items_by_hour(spark: SparkSession, source: str, table: str, checkpoint: str,
                        trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of pizzas per hour of day; late rows always count."""
    s = read_stream(spark, source, "customer_orders", max_files_per_trigger)
    counts = s.where(F.col("order_time").isNotNull()).groupBy(
        F.hour("order_time").alias("hour_of_day")
    ).agg(F.count(F.lit(1)).alias("items"))
    return _merge_each_batch(counts, ["hour_of_day"], table, checkpoint, trigger,
                             lambda b: b.select("hour_of_day", "items"), "update", buckets=4)


def start_current_plan(spark: SparkSession, source: str, plans: DataFrame, table: str, checkpoint: str,
                       trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
                       buckets: int | None = None) -> StreamingQuery:
    """Each customer's current plan: the row last by (start_date, plan_id).

    The table itself holds the greatest (start_date, plan_id) so far, so a late
    row older than the stored one, or a repeated row, changes nothing. Without
    ``buckets`` their number follows the size of the first batch; it can't
    change later, so name one for a table that will outgrow its first batch.
    """
    s = read_stream(spark, source, "subscriptions", max_files_per_trigger)

    def shape(batch: DataFrame) -> DataFrame:
        last = batch.groupBy("customer_id").agg(F.max(F.struct("start_date", "plan_id")).alias("cur"))
        rows = last.select("customer_id", F.col("cur.plan_id").alias("plan_id"), F.col("cur.start_date").alias("since"))
        named = rows.join(plans.select("plan_id", "plan_name"), "plan_id", "left")
        return named.select("customer_id", "plan_id", "plan_name", "since")

    return _merge_each_batch(s, ["customer_id"], table, checkpoint, trigger, shape, "append", buckets, ("since", "plan_id"))


def start_latest_rating(spark: SparkSession, source: str, table: str, checkpoint: str,
                        trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None,
                        buckets: int | None = None) -> StreamingQuery:
    """One current rating per order: a valid rating replaces any earlier one.

    Arrival order decides: a later batch replaces the stored rating, and
    within a batch the row of the newer file, then the later row, wins. Ratings
    that break the table rules never replace a stored rating. ``buckets`` as in
    :func:`start_current_plan`.
    """
    s = read_stream(spark, source, "rating_system", max_files_per_trigger)
    file = "_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"
    s = s.select("*", F.struct(*file).alias("arrival"))

    def shape(batch: DataFrame) -> DataFrame:
        return batch.where(first_violation().isNull()).groupBy("order_id").agg(
            F.max_by(F.struct("rating", "review"), "arrival").alias("r")
        ).select("order_id", "r.rating", "r.review")

    return _merge_each_batch(s, ["order_id"], table, checkpoint, trigger, shape, "append", buckets)


# ---- jobs ----

def run_items_by_hour_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of pizzas per hour of day over arriving order lines."""
    source = source_of(tables_dir, "customer_orders")
    table, checkpoint = stream_locations(spark, "items_by_hour", source)
    run_to_end(start_items_by_hour(spark, source, table, checkpoint))
    return read_keyed(spark, table, HOURLY_SCHEMA)


def run_current_plan_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's current plan, merged from arriving plan changes (late rows included)."""
    source = source_of(tables_dir, "subscriptions")
    table, checkpoint = stream_locations(spark, "current_plan", source)
    plans = read_table(spark, tables_dir, "plans")
    run_to_end(start_current_plan(spark, source, plans, table, checkpoint))
    return read_keyed(spark, table, CURRENT_PLAN_SCHEMA)


def run_latest_rating_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current rating per order; a later valid rating replaces an earlier one."""
    source = source_of(tables_dir, "rating_system")
    table, checkpoint = stream_locations(spark, "latest_rating", source)
    run_to_end(start_latest_rating(spark, source, table, checkpoint))
    return read_keyed(spark, table, LATEST_RATING_SCHEMA)


# ---- reference SQL (DuckDB dialect): the final tables once every row has arrived ----

ITEMS_BY_HOUR_STREAM_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, COUNT(*) AS items
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
"""

CURRENT_PLAN_UPSERT_SQL = """
WITH r AS (SELECT customer_id, plan_id, start_date,
                  row_number() OVER (PARTITION BY customer_id ORDER BY start_date DESC, plan_id DESC) AS rn
           FROM subscriptions)
SELECT r.customer_id, r.plan_id, p.plan_name, r.start_date AS since
FROM r LEFT JOIN plans p ON p.plan_id = r.plan_id WHERE rn = 1
"""
