"""Streams that combine each batch with what is already stored for the same keys.

A batch is joined only with the stored rows of its own keys, read from the buckets it
touches. The result is the full new state of those keys, which replaces the old one.
Combining the same rows again changes nothing, so neither repeated rows, late rows nor a
replayed batch matter, and no row is ever too late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyho.functions.numeric import seconds_between
from tallyho.functions.text import is_successful
from tallyho.plans.orders import clean_delivery_rows
from tallyho.plans.ratings import first_violation
from tallyho.streaming.io import (
    bucket_count,
    merge_by_key,
    read_keyed,
    read_stream,
    require_progress,
    run_to_end,
    source_of,
    stored_beside,
    stream_locations,
)
from tallyho.streaming.state import AVAILABLE_NOW

RATING_HISTORY_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("review", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])
PICKUP_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("order_time", T.TimestampNTZType()),
    T.StructField("pickup_time", T.TimestampNTZType()),
])


def combine_each_batch(rows: DataFrame, key: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame],
                       table: str, checkpoint: str, trigger: dict,
                       summarise: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Keep ``table`` equal to ``combine(all rows so far)``.

    ``combine`` takes rows of whole keys, new and stored ones together, and returns the
    columns of ``schema``; it must accept its own results as input. Where it can't read the
    stream's own rows, ``summarise`` first brings a batch into its form.
    """
    require_progress(rows.sparkSession, table, checkpoint)
    # these files belong to the progress, so a new checkpoint never meets an old batch number
    merge_dir = f"{checkpoint}/merge"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def stored(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{merge_dir}/{name}")
            return spark.read.schema(df.schema).parquet(f"{merge_dir}/{name}")

        new = stored((summarise or combine)(batch), "new")
        buckets = bucket_count(new, f"{merge_dir}/buckets")
        old = stored_beside(new, table, [key], buckets)
        whole = new if old is None else stored(combine(old.unionByName(new)), "whole")
        merge_by_key(whole, table, [key], staging=f"{merge_dir}/staging", batch_id=batch_id, buckets=buckets)

    return (
        rows.writeStream.outputMode("append").foreachBatch(merge)
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()
    )


def rating_periods(ratings: DataFrame) -> DataFrame:
    """One row per order and time with the time of the order's next rating. Of ratings at the
    same time the highest stays, then the greatest review."""
    best = F.max(F.struct("rating", "review")).alias("best")
    once = ratings.groupBy("order_id", "valid_from").agg(best)
    following = F.lead("valid_from").over(Window.partitionBy("order_id").orderBy("valid_from"))
    return once.select("order_id", "best.rating", "best.review", "valid_from", following.alias("valid_to"))


def start_rating_history(spark: SparkSession, source: str, table: str, checkpoint: str,
                         trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Every valid rating with the period in which it was the order's current one. A late
    rating splits the period that it falls into."""
    s = read_stream(spark, source, "rating_submissions", max_files_per_trigger)
    valid = s.where(first_violation().isNull()).select("order_id", "rating", "review", F.col("received_at").alias("valid_from"))
    return combine_each_batch(valid, "order_id", RATING_HISTORY_SCHEMA, rating_periods, table, checkpoint, trigger)


def first_times(rows: DataFrame) -> DataFrame:
    """Earliest order and pickup time of each order."""
    return rows.groupBy("order_id").agg(F.min("order_time").alias("order_time"), F.min("pickup_time").alias("pickup_time"))


def start_pickup_waits(spark: SparkSession, orders: str, deliveries: str, table: str, checkpoint: str,
                       trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Earliest order and pickup time per order, whichever arrives first and however late.

    A join of the two streams would have to give up on a pickup after some time. Here both
    streams fill in the same row, so an order changes from waiting to picked up in place.
    """
    never = F.lit(None).cast("timestamp_ntz")
    placed = read_stream(spark, orders, "customer_orders", max_files_per_trigger).select("order_id", "order_time", never.alias("pickup_time"))
    trips = clean_delivery_rows(read_stream(spark, deliveries, "runner_orders", max_files_per_trigger))
    picked = trips.where(is_successful("cancellation") & F.col("pickup_time").isNotNull()).select("order_id", never.alias("order_time"), "pickup_time")
    return combine_each_batch(placed.union(picked), "order_id", PICKUP_SCHEMA, first_times, table, checkpoint, trigger)


def pickup_waits(times: DataFrame) -> DataFrame:
    """Seconds from order to pickup of every order; NULL while it hasn't been picked up."""
    wait = seconds_between("order_time", "pickup_time").cast("bigint")
    return times.where("order_time is not null").select("order_id", "order_time", "pickup_time", wait.alias("wait_seconds"))


# ---- jobs ----

def run_rating_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating that orders have had, with the time in which it was current."""
    source = source_of(tables_dir, "rating_submissions")
    table, checkpoint = stream_locations(spark, "rating_history", source)
    run_to_end(start_rating_history(spark, source, table, checkpoint))
    return read_keyed(spark, table, RATING_HISTORY_SCHEMA)


def run_pickup_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each order waited for its runner, orders never picked up included."""
    orders, deliveries = source_of(tables_dir, "customer_orders"), source_of(tables_dir, "runner_orders")
    table, checkpoint = stream_locations(spark, "pickup_waits", orders)
    run_to_end(start_pickup_waits(spark, orders, deliveries, table, checkpoint))
    return pickup_waits(read_keyed(spark, table, PICKUP_SCHEMA))


# ---- reference SQL (DuckDB dialect): the final tables once every row has arrived ----

RATING_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT order_id, rating, review, received_at FROM rating_submissions
           WHERE (rating IS NULL OR rating BETWEEN 1 AND 5) AND (review IS NULL OR length(review) <= 150)),
o AS (SELECT *, row_number() OVER (PARTITION BY order_id, received_at
                                   ORDER BY rating DESC NULLS LAST, review DESC NULLS LAST) AS place FROM v)
SELECT order_id, rating, review, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY order_id ORDER BY received_at) AS valid_to
FROM o WHERE place = 1
"""

PICKUP_WAITS_SQL = """
WITH o AS (SELECT order_id, MIN(order_time) AS order_time FROM customer_orders GROUP BY order_id),
p AS (SELECT order_id, MIN(TRY_CAST(pickup_time AS TIMESTAMP)) AS pickup_time FROM runner_orders
      WHERE (cancellation IS NULL OR NOT contains(cancellation, 'Cancel'))
        AND regexp_full_match(pickup_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}') GROUP BY order_id)
SELECT o.order_id, o.order_time, p.pickup_time, CAST(epoch(p.pickup_time) - epoch(o.order_time) AS BIGINT) AS wait_seconds
FROM o LEFT JOIN p ON p.order_id = o.order_id
"""
