"""Streams that sum up days and months: diners over the last months, and orders per day that become final."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tallyho.sources.tables import SCHEMAS
from tallyho.streaming.io import BATCH_COL, read_keyed, read_stream, require_progress, run_to_end, source_of, stream_locations, write_batch
from tallyho.streaming.state import AVAILABLE_NOW
from tallyho.streaming.versions import combine_each_batch

MONTH_SCHEMA = T.StructType([T.StructField("month", T.DateType()), T.StructField("diners", T.BinaryType())])
#: 2^15 registers: a standard error of 0.6 %, in at most 32 kB a month.
SKETCH_SIZE = 15
WINDOWS = (1, 3, 12)

DELAY_DAYS = 2
SEEN_SCHEMA = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("order_id", T.LongType())])
FINAL_SCHEMA = T.StructType([T.StructField("order_date", T.DateType()), T.StructField("final_orders", T.LongType())])
CLOCK_SCHEMA = T.StructType([T.StructField("latest", T.TimestampNTZType())])


def start_monthly_diners(spark: SparkSession, source: str, table: str, checkpoint: str,
                         trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """One sketch of the different customers of each month.

    New sales, late ones too, are merged into the stored sketches; old sales are not read
    again. A customer who is added twice changes nothing.
    """
    sales = read_stream(spark, source, "dish_sales", max_files_per_trigger).where("order_date is not null")

    def of_sales(batch: DataFrame) -> DataFrame:
        month = F.trunc("order_date", "month").alias("month")
        return batch.groupBy(month).agg(F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("diners"))

    def merged(sketches: DataFrame) -> DataFrame:
        return sketches.groupBy("month").agg(F.hll_union_agg("diners").alias("diners"))

    return combine_each_batch(sales, "month", MONTH_SCHEMA, merged, table, checkpoint, trigger, summarise=of_sales)


def active_customers(months: DataFrame) -> DataFrame:
    """Different customers in the 1, 3 and 12 months up to each month, from the months' sketches."""
    span = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first is not null")
    every = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 month"))).alias("month"))
    ages = F.explode(F.sequence(F.lit(0), F.lit(max(WINDOWS) - 1))).alias("age")
    reached = months.select("month", "diners", ages).select(F.add_months("month", F.col("age")).alias("month"), "age", "diners")

    def active(n: int):
        sketch = F.hll_union_agg(F.when(F.col("age") < n, F.col("diners")))
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias(f"active_{n}m")

    return every.join(reached, "month", "left").groupBy("month").agg(*[active(n) for n in WINDOWS])


def _batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Stored batches with their number; empty before the first."""
    numbered = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    try:
        return spark.read.schema(numbered).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], numbered)


def start_orders_per_day(spark: SparkSession, source: str, table: str, checkpoint: str, delay_days: int = DELAY_DAYS,
                         trigger: dict = AVAILABLE_NOW, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Orders of each day, counted once an order more than ``delay_days`` after its end has
    been read. Lines that arrive for a day after that go whole to ``late``.

    Below ``table`` lie ``seen`` (orders that came in time), ``late``, ``final`` (the counts)
    and ``clock`` (the latest order time of each batch). Each batch writes its own folder in
    these and reads only earlier ones, so a repeated batch writes the same again.
    """
    require_progress(spark, table, checkpoint)
    lines = read_stream(spark, source, "customer_orders", max_files_per_trigger).where("order_time is not null")

    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = _batches(spark, f"{table}/clock", CLOCK_SCHEMA).where(F.col(BATCH_COL) < batch_id)
        before = clock.agg(F.max("latest")).first()[0]
        now = max(filter(None, [before, batch.agg(F.max("order_time")).first()[0]]), default=None)

        def is_final(at):
            # more than the delay after midnight at the day's end
            return F.coalesce(F.date_add("order_date", delay_days + 1).cast("timestamp_ntz") < F.lit(at).cast("timestamp_ntz"), F.lit(False))

        dated = batch.withColumn("order_date", F.to_date("order_time"))
        write_batch(dated.where(is_final(before)).drop("order_date"), f"{table}/late", batch_id)
        write_batch(dated.where(~is_final(before)).select("order_date", "order_id").distinct(), f"{table}/seen", batch_id)
        seen = _batches(spark, f"{table}/seen", SEEN_SCHEMA).where(F.col(BATCH_COL) <= batch_id)
        closed = seen.where(is_final(now) & ~is_final(before))
        write_batch(closed.groupBy("order_date").agg(F.count_distinct("order_id").alias("final_orders")), f"{table}/final", batch_id)
        write_batch(spark.range(1).select(F.lit(now).cast("timestamp_ntz").alias("latest")), f"{table}/clock", batch_id)

    return lines.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def orders_per_day(spark: SparkSession, table: str) -> DataFrame:
    """Orders of each day: those in its final count, and those seen only afterwards. Days that
    are still open count as if they closed now."""
    final, seen, late = (_batches(spark, f"{table}/{name}", schema) for name, schema in
                         (("final", FINAL_SCHEMA), ("seen", SEEN_SCHEMA), ("late", SCHEMAS["customer_orders"])))
    open_days = seen.join(final, "order_date", "left_anti").groupBy("order_date").agg(F.count_distinct("order_id").alias("final_orders"))
    counts = final.select("order_date", "final_orders").union(open_days)
    after = late.select(F.to_date("order_time").alias("order_date"), "order_id").distinct().join(seen, ["order_date", "order_id"], "left_anti")
    later = after.groupBy("order_date").agg(F.count(F.lit(1)).alias("late_orders"))
    on_time, too_late = F.coalesce("final_orders", F.lit(0)), F.coalesce("late_orders", F.lit(0))
    return counts.join(later, "order_date", "full").select(
        "order_date", (on_time + too_late).alias("orders"), on_time.alias("final_orders"), too_late.alias("late_orders")
    )


# ---- jobs ----

def run_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate number of different diners over the last 1, 3 and 12 months."""
    source = source_of(tables_dir, "dish_sales")
    table, checkpoint = stream_locations(spark, "monthly_diners", source)
    run_to_end(start_monthly_diners(spark, source, table, checkpoint))
    return active_customers(read_keyed(spark, table, MONTH_SCHEMA))


def run_orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per day, with late ones set aside."""
    source = source_of(tables_dir, "customer_orders")
    table, checkpoint = stream_locations(spark, "orders_per_day", source)
    run_to_end(start_orders_per_day(spark, source, table, checkpoint))
    return orders_per_day(spark, table)


# ---- reference SQL (DuckDB dialect) ----

# all rows arrive in one batch here, so none is late
ORDERS_PER_DAY_SQL = """
SELECT CAST(order_time AS DATE) AS order_date, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT order_id) AS final_orders,
       CAST(0 AS BIGINT) AS late_orders
FROM customer_orders GROUP BY 1
"""
