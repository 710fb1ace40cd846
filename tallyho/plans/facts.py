"""Tables for all later reporting: one row per order, and the links between tables that are broken."""

from __future__ import annotations

from collections import Counter

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyho.plans.orders import clean_deliveries_distinct
from tallyho.plans.pricing import DEFAULT_PRICE, PER_KM, PREMIUM_NAME, PREMIUM_PRICE
from tallyho.plans.ratings import first_violation
from tallyho.sources.sinks import source_tag, table_root, write_table
from tallyho.sources.tables import Tables

#: Table and column whose values should occur in the same column of another table.
LINKS = (
    ("dish_sales", "product_id", "menu"),
    ("customer_orders", "pizza_id", "pizzas"),
    ("customer_orders", "order_id", "runner_orders"),
    ("runner_orders", "order_id", "customer_orders"),
    ("runner_orders", "runner_id", "runners"),
    ("rating_system", "order_id", "customer_orders"),
    ("rating_submissions", "order_id", "customer_orders"),
    ("subscriptions", "plan_id", "plans"),
    ("customer_nodes", "region_id", "regions"),
    ("customer_transactions", "customer_id", "customer_nodes"),
)


def order_facts(customer_orders: DataFrame, pizzas: DataFrame, deliveries: DataFrame, ratings: DataFrame) -> DataFrame:
    """Size, price, outcome, runner pay and current rating of every order.

    Everything is first brought to one row per order, so the joins multiply nothing.
    ``deliveries`` are distinct cleaned dispatch rows with their ``success``. The current
    rating is the valid one received last; of several at that time, the highest.
    """
    price = F.when(F.col("pizza_name") == PREMIUM_NAME, PREMIUM_PRICE).when(F.col("pizza_name").isNotNull(), DEFAULT_PRICE).otherwise(0)
    lines = customer_orders.join(pizzas.select("pizza_id", "pizza_name"), "pizza_id", "left").groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("pizzas"), F.sum(price).alias("price"),
    )
    trips = deliveries.groupBy("order_id").agg(F.max("success").alias("delivered"), F.sum("distance").alias("km"))
    current = ratings.where(first_violation().isNull()).groupBy("order_id").agg(
        F.max(F.struct("received_at", "rating", "review")).rating.alias("rating")
    )
    outcome = F.when(F.col("delivered"), "delivered").when(~F.col("delivered"), "cancelled").otherwise("not dispatched")
    return lines.join(trips, "order_id", "left").join(current, "order_id", "left").select(
        "order_id", "customer_id", "order_time", "pizzas", "price", outcome.alias("outcome"),
        F.coalesce((F.col("km") * F.lit(PER_KM)).cast("double"), F.lit(0.0)).alias("runner_pay"), "rating",
    )


def broken_rows(rows: DataFrame, target: DataFrame, column: str, counts: Observation | None = None) -> DataFrame:
    """Rows, whole and as often as they occur, whose ``column`` has a value that ``target`` lacks.

    Writing them also fills ``counts``, if given, with the number of all rows, of those
    without a value and of those returned.
    """
    known = target.select(column).distinct().withColumn("_known", F.lit(True))
    missing = F.col(column).isNull()
    broken = ~missing & F.col("_known").isNull()
    checked = rows.join(known, column, "left")
    if counts:
        # After the join, so in the tasks that write: Spark counts those once, even if some are run again.
        checked = checked.observe(
            counts, F.count(F.lit(1)).alias("total_rows"), F.count_if(missing).alias("missing"), F.count_if(broken).alias("broken")
        )
    return checked.where(broken).select(*rows.columns)


def broken_links(tables: Tables, folder: str) -> DataFrame:
    """Rows of each link in all, without a value and pointing nowhere. The last are set aside
    in ``folder``, in one table per link with the link in a column of its own."""
    # Values that several links look for are worked out once and kept on disk meanwhile: Spark
    # takes them from there wherever ``broken_rows`` asks for the same distinct values.
    uses = Counter((target, column) for _, column, target in LINKS)
    kept = [getattr(tables, t).select(c).distinct().persist(StorageLevel.DISK_ONLY) for (t, c), n in uses.items() if n > 1]
    found = []
    try:
        for name, column, target in LINKS:
            link, counts = f"{name}.{column}", Observation()
            aside = broken_rows(getattr(tables, name), getattr(tables, target), column, counts)
            write_table(aside.withColumn("link", F.lit(link)), f"{folder}/{link}")
            figures = [F.lit(counts.get[n]).cast("bigint").alias(n) for n in ("total_rows", "missing", "broken")]
            found.append(F.struct(F.lit(link).alias("link"), F.lit(target).alias("target"), *figures))
    finally:
        for values in kept:
            values.unpersist()
    return tables.spark.range(1).select(F.inline(F.array(*found)))


# ---- jobs ----

def run_order_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the order facts, replacing any earlier copy, and return the stored table."""
    t = Tables(spark, tables_dir)
    facts = order_facts(t.customer_orders, t.pizzas, clean_deliveries_distinct(t.runner_orders), t.rating_submissions)
    return write_table(facts, f"{table_root(spark)}/order_facts-{source_tag(tables_dir)}")


def run_broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return broken_links(Tables(spark, tables_dir), f"{table_root(spark)}/broken_links-{source_tag(tables_dir)}")


# ---- reference SQL (DuckDB dialect) ----

ORDER_FACTS_SQL = """
WITH o AS (SELECT order_id, MAX(customer_id) AS customer_id, MIN(order_time) AS order_time, COUNT(*) AS pizzas,
                  CAST(SUM(CASE WHEN pizza_name = 'Meatlovers' THEN 12 WHEN pizza_name IS NULL THEN 0 ELSE 10 END) AS BIGINT) AS price
           FROM customer_orders LEFT JOIN pizzas USING (pizza_id) GROUP BY order_id),
d AS (SELECT order_id, bool_or(cancellation IS NULL OR NOT contains(cancellation, 'Cancel')) AS delivered,
             SUM(TRY_CAST(trim(regexp_replace(distance, '[a-z]', '', 'g')) AS DECIMAL(12,2))) AS km
      FROM (SELECT DISTINCT * FROM runner_orders) r GROUP BY order_id),
r AS (SELECT order_id, rating, row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, rating DESC NULLS LAST) AS place
      FROM rating_submissions WHERE (rating IS NULL OR rating BETWEEN 1 AND 5) AND (review IS NULL OR length(review) <= 150))
SELECT o.*, CASE WHEN delivered THEN 'delivered' WHEN NOT delivered THEN 'cancelled' ELSE 'not dispatched' END AS outcome,
       CAST(COALESCE(km * 0.30, 0) AS DOUBLE) AS runner_pay, r.rating
FROM o LEFT JOIN d USING (order_id) LEFT JOIN r ON r.order_id = o.order_id AND r.place = 1
"""

BROKEN_LINKS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}.{column}' AS link, '{target}' AS target, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE {column} IS NULL) AS missing,
       COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {target} WHERE {column} IS NOT NULL)) AS broken
FROM {name}"""
    for name, column, target in LINKS
)
