"""Continuous cleaning and loading of arriving rows.

The streamed jobs apply exactly the batch cleaning and validation
expressions (``plans.orders`` and ``plans.ratings``); only the plumbing
differs. No watermark is set: no row is ever dropped for arriving late.

Each ``start_*`` function returns the running query, so a service can keep it
running with a processing-time trigger; each ``run_*`` job drains everything
available (``availableNow``) and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyho.plans.orders import clean_delivery_rows, clean_lines
from tallyho.plans.ratings import split_ratings
from tallyho.sources.tables import SCHEMAS
from tallyho.streaming.io import (
    read_batches,
    read_stream,
    require_progress,
    run_to_end,
    source_of,
    stream_locations,
    write_batch,
)

AVAILABLE_NOW = {"availableNow": True}


def _empty(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], SCHEMAS[table])


def _append_to_files(cleaned: DataFrame, table: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    require_progress(cleaned.sparkSession, table, checkpoint)
    return (
        cleaned.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start(table)
    )


def start_order_lines_clean(spark: SparkSession, source: str, table: str, checkpoint: str,
                            trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append cleaned order lines (missing-list spellings unified) to ``table``."""
    s = read_stream(spark, source, "customer_orders", max_files_per_trigger)
    return _append_to_files(clean_lines(s), table, checkpoint, trigger)


def start_deliveries_clean(spark: SparkSession, source: str, table: str, checkpoint: str,
                           trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append typed dispatch rows to ``table``."""
    s = read_stream(spark, source, "runner_orders", max_files_per_trigger)
    return _append_to_files(clean_delivery_rows(s), table, checkpoint, trigger)


def start_ratings_load(spark: SparkSession, source: str, ratings_table: str, quarantine_table: str,
                       checkpoint: str, trigger: dict = AVAILABLE_NOW,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Validate arriving ratings: valid rows to ``ratings_table``, rejected rows
    with their reason to ``quarantine_table``. A batch may be any size, so it is
    read twice rather than held in memory."""
    require_progress(spark, ratings_table, checkpoint)
    s = read_stream(spark, source, "rating_system", max_files_per_trigger)

    def load(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = split_ratings(batch)
        write_batch(valid, ratings_table, batch_id)
        write_batch(rejected, quarantine_table, batch_id)

    return s.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint).trigger(**trigger).start()


# ---- jobs ----

def run_order_lines_stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean arriving order lines into an append-only table; resumes exactly once."""
    source = source_of(tables_dir, "customer_orders")
    table, checkpoint = stream_locations(spark, "order_lines_clean", source)
    run_to_end(start_order_lines_clean(spark, source, table, checkpoint))
    return spark.read.schema(clean_lines(_empty(spark, "customer_orders")).schema).parquet(table)


def run_deliveries_stream_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type arriving dispatch rows into an append-only table; resumes exactly once."""
    source = source_of(tables_dir, "runner_orders")
    table, checkpoint = stream_locations(spark, "deliveries_clean", source)
    run_to_end(start_deliveries_clean(spark, source, table, checkpoint))
    return spark.read.schema(clean_delivery_rows(_empty(spark, "runner_orders")).schema).parquet(table)


def run_ratings_stream_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate arriving ratings into a ratings table and a quarantine table;
    returns the ratings table."""
    source = source_of(tables_dir, "rating_system")
    root, checkpoint = stream_locations(spark, "ratings_load", source)
    run_to_end(start_ratings_load(spark, source, f"{root}/ratings", f"{root}/quarantine", checkpoint))
    valid_schema = split_ratings(_empty(spark, "rating_system"))[0].schema
    return read_batches(spark, f"{root}/ratings", valid_schema).select(*valid_schema.fieldNames())


# ---- reference SQL (DuckDB dialect): the final tables once every row has arrived ----

ORDER_LINES_STREAM_CLEAN_SQL = """
SELECT order_id, customer_id, pizza_id,
       CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
       CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
       order_time
FROM customer_orders
"""

RATINGS_STREAM_LOAD_SQL = """
SELECT order_id, rating, review FROM rating_system
WHERE (rating IS NULL OR rating BETWEEN 1 AND 5) AND (review IS NULL OR length(review) <= 150)
"""
