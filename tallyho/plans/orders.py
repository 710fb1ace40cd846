"""Pizza order lines and dispatch rows: cleaning jobs and order metrics.

``customer_orders`` has one row per pizza and no key: identical rows are
separate pizzas. ``runner_orders`` holds dispatch rows as typed by runners;
"deliveries" are its distinct rows. A line counts as delivered once for every
successful delivery row of its order (cancellation NULL or free of the
case-sensitive text ``Cancel``), so every "delivered" metric here weighs a
line by that per-order count.

Scale notes. The per-order delivery weight is a two-step partial aggregate
(distinct rows, then one row per order), so repeated dispatch rows collapse
before any shuffle. Lines join it on ``order_id``, which spreads a very large
customer over all of its orders. Lookups (``pizzas``) are broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.text import (
    is_present,
    is_successful,
    missing_to_null,
    parse_distance_km,
    parse_duration_minutes,
    parse_pickup_time,
)
from tallyho.operators.numbering import number_rows
from tallyho.sources.sinks import source_tag, table_root, write_table
from tallyho.sources.tables import Tables

LINE_ORDER = ("order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time")


# ---- cleaning ----

def clean_lines(customer_orders: DataFrame) -> DataFrame:
    """Order lines with the three missing-value spellings of the modifier lists unified to NULL."""
    return customer_orders.select(
        "order_id", "customer_id", "pizza_id",
        missing_to_null("exclusions").alias("exclusions"),
        missing_to_null("extras").alias("extras"),
        "order_time",
    )


def number_lines(lines: DataFrame, name: str = "row_number_order") -> DataFrame:
    """Number lines 1..n by order_id, customer_id, pizza_id, exclusions, extras,
    order_time (ascending, NULLs last, text by code point)."""
    return number_rows(lines, [F.col(c).asc_nulls_last() for c in LINE_ORDER], name)


def clean_order_lines(customer_orders: DataFrame) -> DataFrame:
    """Cleaned, numbered order lines (one per input row, identical rows kept)."""
    return number_lines(clean_lines(customer_orders))


def clean_delivery_rows(runner_orders: DataFrame) -> DataFrame:
    """Dispatch rows with typed trip values; one row per input row."""
    return runner_orders.select(
        "order_id", "runner_id",
        parse_pickup_time("pickup_time").alias("pickup_time"),
        parse_distance_km("distance").alias("distance"),
        parse_duration_minutes("duration").alias("duration"),
        missing_to_null("cancellation").alias("cancellation"),
    )


def deliveries(runner_orders: DataFrame) -> DataFrame:
    """The distinct dispatch rows, raw."""
    return runner_orders.distinct()


def clean_deliveries_distinct(runner_orders: DataFrame) -> DataFrame:
    """Distinct dispatch rows, then typed, with a ``success`` flag on the raw cancellation."""
    # Cleaning maps '' and 'null' to NULL, neither of which contains 'Cancel',
    # so success can be read off the cleaned column.
    return clean_delivery_rows(deliveries(runner_orders)).withColumn("success", is_successful("cancellation"))


def successes_per_order(runner_orders: DataFrame) -> DataFrame:
    """order_id -> number of successful distinct dispatch rows (orders with none are absent)."""
    return (
        deliveries(runner_orders)
        .where(is_successful("cancellation"))
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("deliveries"))
    )


def delivered_lines(lines: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Lines of orders with a successful dispatch, with the number of times each counts."""
    return lines.join(successes_per_order(runner_orders), "order_id")


# ---- order metrics ----

def items_ordered(customer_orders: DataFrame) -> DataFrame:
    """Pizzas ordered (lines with an order id), cancelled orders included."""
    return customer_orders.agg(F.count("order_id").alias("items"))


def ordering_customers(customer_orders: DataFrame) -> DataFrame:
    """Distinct customers who placed orders."""
    return customer_orders.agg(F.count_distinct("customer_id").alias("customers"))


def unique_orders(customer_orders: DataFrame) -> DataFrame:
    """Distinct orders placed, whatever became of them."""
    return customer_orders.agg(F.count_distinct("order_id").alias("orders"))


def successful_deliveries(runner_orders: DataFrame) -> DataFrame:
    """Successful distinct dispatch rows over all runners."""
    return deliveries(runner_orders).agg(F.count_if(is_successful("cancellation")).alias("deliveries"))


def successful_deliveries_by_runner(runner_orders: DataFrame) -> DataFrame:
    """Successful distinct dispatch rows per runner, 0 for runners with none."""
    return deliveries(runner_orders).groupBy("runner_id").agg(
        F.count_if(is_successful("cancellation")).alias("deliveries")
    )


def delivered_by_product(customer_orders: DataFrame, runner_orders: DataFrame, pizzas: DataFrame) -> DataFrame:
    """Delivered pizzas per pizza name (unknown pizza types drop out)."""
    d = delivered_lines(customer_orders.select("order_id", "pizza_id"), runner_orders)
    per_pizza = d.groupBy("pizza_id").agg(F.sum("deliveries").alias("items"))
    named = per_pizza.join(pizzas.select("pizza_id", "pizza_name"), "pizza_id")
    return named.groupBy("pizza_name").agg(F.sum("items").cast("bigint").alias("items"))


def ordered_by_customer_product(customer_orders: DataFrame, pizzas: DataFrame) -> DataFrame:
    """Pizzas of each type ordered by each customer, cancelled orders included."""
    per_pizza = customer_orders.groupBy("customer_id", "pizza_id").agg(F.count(F.lit(1)).alias("items"))
    named = per_pizza.join(pizzas.select("pizza_id", "pizza_name"), "pizza_id")
    return named.groupBy("customer_id", "pizza_name").agg(F.sum("items").cast("bigint").alias("items"))


def largest_order(customer_orders: DataFrame) -> DataFrame:
    """Most pizzas in one order, cancelled orders included."""
    per_order = customer_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(F.max("n").alias("max_items"))


def largest_delivered_order(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Most pizzas in one delivered order, each line counted once; NULL if none is delivered."""
    per_order = customer_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    delivered = per_order.join(successes_per_order(runner_orders), "order_id", "left_semi")
    return delivered.agg(F.max("n").alias("max_items"))


def delivered_with_both_changes(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Delivered pizzas that had both exclusions and extras."""
    both = is_present("exclusions") & is_present("extras")
    d = delivered_lines(customer_orders.where(both).select("order_id"), runner_orders)
    return d.agg(F.coalesce(F.sum("deliveries"), F.lit(0)).cast("bigint").alias("items"))


def items_by_hour(customer_orders: DataFrame) -> DataFrame:
    """Pizzas ordered per hour of day (hours with none are absent)."""
    return (
        customer_orders.where(F.col("order_time").isNotNull())
        .groupBy(F.hour("order_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("items"))
    )


def orders_by_weekday(customer_orders: DataFrame) -> DataFrame:
    """Distinct orders per English weekday name of the order time."""
    return (
        customer_orders.where(F.col("order_time").isNotNull())
        .groupBy(F.date_format("order_time", "EEEE").alias("weekday"))
        .agg(F.count_distinct("order_id").alias("number_of_orders"))
    )


def changes_by_customer(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Per customer, delivered pizzas without any change and with at least one."""
    changed = is_present("exclusions") | is_present("extras")
    lines = customer_orders.select("order_id", "customer_id", changed.alias("changed"))
    d = delivered_lines(lines, runner_orders)
    w = F.col("deliveries")
    return d.groupBy("customer_id").agg(
        F.sum(F.when(~F.col("changed"), w).otherwise(0)).cast("bigint").alias("no_change"),
        F.sum(F.when(F.col("changed"), w).otherwise(0)).cast("bigint").alias("atleast_1_change"),
    )


# ---- jobs ----

def run_clean_order_lines(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean and number the order lines and store them, replacing an earlier copy."""
    out = out or f"{table_root(spark)}/clean_order_lines-{source_tag(tables_dir)}"
    return write_table(clean_order_lines(Tables(spark, tables_dir).customer_orders), out)


def run_clean_deliveries(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Type the dispatch rows and store them, replacing an earlier copy."""
    out = out or f"{table_root(spark)}/clean_deliveries-{source_tag(tables_dir)}"
    return write_table(clean_delivery_rows(Tables(spark, tables_dir).runner_orders), out)


def run_items_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_ordered(Tables(spark, tables_dir).customer_orders)


def run_ordering_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering_customers(Tables(spark, tables_dir).customer_orders)


def run_unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unique_orders(Tables(spark, tables_dir).customer_orders)


def run_successful_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return successful_deliveries(Tables(spark, tables_dir).runner_orders)


def run_successful_deliveries_by_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return successful_deliveries_by_runner(Tables(spark, tables_dir).runner_orders)


def run_delivered_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return delivered_by_product(t.customer_orders, t.runner_orders, t.pizzas)


def run_ordered_by_customer_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ordered_by_customer_product(t.customer_orders, t.pizzas)


def run_largest_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return largest_order(Tables(spark, tables_dir).customer_orders)


def run_largest_delivered_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return largest_delivered_order(t.customer_orders, t.runner_orders)


def run_delivered_with_both_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return delivered_with_both_changes(t.customer_orders, t.runner_orders)


def run_items_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return items_by_hour(Tables(spark, tables_dir).customer_orders)


def run_orders_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders_by_weekday(Tables(spark, tables_dir).customer_orders)


def run_changes_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return changes_by_customer(t.customer_orders, t.runner_orders)


# ---- reference SQL (DuckDB dialect) ----

# Successful distinct dispatch rows per order, shared by the delivered-line metrics.
_SUCCESS_CTE = """
succ AS (SELECT order_id, COUNT(*) AS deliveries
         FROM (SELECT DISTINCT * FROM runner_orders) d
         WHERE cancellation IS NULL OR NOT contains(cancellation, 'Cancel')
         GROUP BY order_id)
"""

CLEAN_ORDER_LINES_SQL = """
SELECT row_number() OVER (ORDER BY order_id ASC NULLS LAST, customer_id ASC NULLS LAST,
         pizza_id ASC NULLS LAST, exclusions ASC NULLS LAST, extras ASC NULLS LAST,
         order_time ASC NULLS LAST) AS row_number_order, *
FROM (SELECT order_id, customer_id, pizza_id,
             CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
             CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
             order_time
      FROM customer_orders) c
"""

# DuckDB's regexp_replace needs the 'g' flag to replace every match.
_CLEAN_DELIVERY_COLS = """
order_id, runner_id,
CASE WHEN regexp_full_match(pickup_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
     THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
TRY_CAST(trim(regexp_replace(CASE WHEN distance IN ('', 'null') THEN NULL ELSE distance END, '[a-z]', '', 'g'))
         AS DECIMAL(12,2)) AS distance,
CASE WHEN regexp_full_match(trim(regexp_replace(CASE WHEN duration IN ('', 'null') THEN NULL ELSE duration END, '[a-z]', '', 'g')), '[+-]?[0-9]+')
     THEN TRY_CAST(trim(regexp_replace(duration, '[a-z]', '', 'g')) AS INTEGER) END AS duration,
CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
"""

CLEAN_DELIVERIES_SQL = f"SELECT {_CLEAN_DELIVERY_COLS} FROM runner_orders"

ITEMS_ORDERED_SQL = "SELECT COUNT(order_id) AS items FROM customer_orders"
ORDERING_CUSTOMERS_SQL = "SELECT COUNT(DISTINCT customer_id) AS customers FROM customer_orders"
UNIQUE_ORDERS_SQL = "SELECT COUNT(DISTINCT order_id) AS orders FROM customer_orders"

SUCCESSFUL_DELIVERIES_SQL = """
SELECT COUNT(*) FILTER (WHERE cancellation IS NULL OR NOT contains(cancellation, 'Cancel')) AS deliveries
FROM (SELECT DISTINCT * FROM runner_orders) d
"""

SUCCESSFUL_DELIVERIES_BY_RUNNER_SQL = """
SELECT runner_id,
       COUNT(*) FILTER (WHERE cancellation IS NULL OR NOT contains(cancellation, 'Cancel')) AS deliveries
FROM (SELECT DISTINCT * FROM runner_orders) d GROUP BY runner_id
"""

DELIVERED_BY_PRODUCT_SQL = f"""
WITH {_SUCCESS_CTE}
SELECT p.pizza_name, CAST(SUM(s.deliveries) AS BIGINT) AS items
FROM customer_orders c JOIN succ s ON c.order_id = s.order_id JOIN pizzas p ON c.pizza_id = p.pizza_id
GROUP BY p.pizza_name
"""

ORDERED_BY_CUSTOMER_PRODUCT_SQL = """
SELECT c.customer_id, p.pizza_name, COUNT(*) AS items
FROM customer_orders c JOIN pizzas p ON c.pizza_id = p.pizza_id
GROUP BY c.customer_id, p.pizza_name
"""

LARGEST_ORDER_SQL = """
SELECT MAX(n) AS max_items FROM (SELECT order_id, COUNT(*) AS n FROM customer_orders GROUP BY order_id) t
"""

LARGEST_DELIVERED_ORDER_SQL = f"""
WITH {_SUCCESS_CTE}
SELECT MAX(n) AS max_items
FROM (SELECT order_id, COUNT(*) AS n FROM customer_orders GROUP BY order_id) t
WHERE order_id IN (SELECT order_id FROM succ)
"""

DELIVERED_WITH_BOTH_CHANGES_SQL = f"""
WITH {_SUCCESS_CTE}
SELECT CAST(COALESCE(SUM(s.deliveries), 0) AS BIGINT) AS items
FROM customer_orders c JOIN succ s ON c.order_id = s.order_id
WHERE COALESCE(c.exclusions NOT IN ('', 'null'), FALSE) AND COALESCE(c.extras NOT IN ('', 'null'), FALSE)
"""

ITEMS_BY_HOUR_SQL = """
SELECT CAST(hour(order_time) AS INTEGER) AS hour_of_day, COUNT(*) AS items
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
"""

ORDERS_BY_WEEKDAY_SQL = """
SELECT dayname(order_time) AS weekday, COUNT(DISTINCT order_id) AS number_of_orders
FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1
"""

CHANGES_BY_CUSTOMER_SQL = f"""
WITH {_SUCCESS_CTE},
l AS (SELECT c.customer_id, s.deliveries,
             COALESCE(c.exclusions NOT IN ('', 'null'), FALSE) OR COALESCE(c.extras NOT IN ('', 'null'), FALSE) AS changed
      FROM customer_orders c JOIN succ s ON c.order_id = s.order_id)
SELECT customer_id,
       CAST(SUM(CASE WHEN NOT changed THEN deliveries ELSE 0 END) AS BIGINT) AS no_change,
       CAST(SUM(CASE WHEN changed THEN deliveries ELSE 0 END) AS BIGINT) AS atleast_1_change
FROM l GROUP BY customer_id
"""
