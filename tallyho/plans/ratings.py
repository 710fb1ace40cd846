"""Order ratings: validation, a validated load with a rejects table, and the delivery report.

The ratings table rules: ``rating`` is NULL or an integer 1 to 5, and
``review`` is NULL or at most 150 characters (Unicode code points; blanks and
emoji count one each). Instead of aborting a whole insert on the first bad
row, the load keeps every valid row and sets each rejected row aside with the
first rule it broke, so stored plus rejected rows always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.validation import first_broken_rule
from tallyho.plans.orders import clean_delivery_rows, clean_lines
from tallyho.sources.sinks import source_tag, table_root, write_table
from tallyho.sources.tables import Tables

RATING_MIN, RATING_MAX = 1, 5
REVIEW_MAX_CHARS = 150

def rating_rules() -> list[tuple[str, Column]]:
    """(name, condition that must hold) in checking order; a NULL result passes."""
    return [
        ("rating_range", F.col("rating").isNull() | F.col("rating").between(RATING_MIN, RATING_MAX)),
        ("review_length", F.col("review").isNull() | (F.length("review") <= REVIEW_MAX_CHARS)),
    ]


def first_violation(rules: list[tuple[str, Column]] | None = None) -> Column:
    """Name of the first ratings rule a row breaks, NULL when it breaks none."""
    return first_broken_rule(rules or rating_rules())


def validated_ratings(rating_system: DataFrame) -> DataFrame:
    """Every rating row, unchanged, with the first rule it breaks (or NULL)."""
    return rating_system.select("order_id", "rating", "review", first_violation().alias("violation"))


def split_ratings(rating_system: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with ``reason``)."""
    v = validated_ratings(rating_system)
    valid = v.where(F.col("violation").isNull()).select("order_id", "rating", "review")
    rejected = v.where(F.col("violation").isNotNull()).withColumnRenamed("violation", "reason")
    return valid, rejected


def delivery_report(ratings: DataFrame, clean_deliveries: DataFrame, order_lines: DataFrame) -> DataFrame:
    """One row per (valid rating, uncancelled delivery, order summary) match on order_id."""
    d = clean_deliveries.distinct().where(F.col("cancellation").isNull()).drop("cancellation")
    summary = order_lines.groupBy("order_id").agg(
        F.max("customer_id").alias("customer_id"),
        F.max("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("num_pizza"),
    )
    j = ratings.join(d, "order_id").join(summary, "order_id")
    dist = F.col("distance").cast("double")
    return j.select(
        "order_id", "rating", "review", "runner_id", "pickup_time", dist.alias("distance"), "duration",
        "customer_id", "order_time", "num_pizza",
        F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time")).alias("cook_seconds"),
        F.when(F.col("duration") != 0, dist / F.col("duration")).alias("avg_speed"),
    )


# ---- jobs ----

def run_validated_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validated_ratings(Tables(spark, tables_dir).rating_system)


def run_load_validated_ratings(spark: SparkSession, tables_dir: str, out: str | None = None,
                               rejects: str | None = None) -> DataFrame:
    """Store valid ratings (replacing the table) and rejected rows with their
    reason; return the stored ratings table."""
    root, tag = table_root(spark), source_tag(tables_dir)
    out = out or f"{root}/ratings-{tag}"
    rejects = rejects or f"{root}/ratings_rejected-{tag}"
    valid, rejected = split_ratings(Tables(spark, tables_dir).rating_system)
    write_table(rejected, rejects)
    return write_table(valid, out)


def run_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the valid ratings into a table of the report's own, with the rejected ones beside
    it, and report from there. Order lines are counted, not numbered."""
    t = Tables(spark, tables_dir)
    folder = f"{table_root(spark)}/delivery_report-{source_tag(tables_dir)}"
    stored = run_load_validated_ratings(spark, tables_dir, f"{folder}/ratings", f"{folder}/rejected")
    return delivery_report(stored, clean_delivery_rows(t.runner_orders), clean_lines(t.customer_orders))


# ---- reference SQL (DuckDB dialect) ----

VALIDATED_RATINGS_SQL = """
SELECT order_id, rating, review,
       CASE WHEN NOT (rating IS NULL OR rating BETWEEN 1 AND 5) THEN 'rating_range'
            WHEN NOT (review IS NULL OR length(review) <= 150) THEN 'review_length' END AS violation
FROM rating_system
"""

LOAD_VALIDATED_RATINGS_SQL = """
SELECT order_id, rating, review FROM rating_system
WHERE (rating IS NULL OR rating BETWEEN 1 AND 5) AND (review IS NULL OR length(review) <= 150)
"""

DELIVERY_REPORT_SQL = """
WITH r AS (SELECT order_id, rating, review FROM rating_system
           WHERE (rating IS NULL OR rating BETWEEN 1 AND 5) AND (review IS NULL OR length(review) <= 150)),
d AS (SELECT DISTINCT order_id, runner_id,
             CASE WHEN regexp_full_match(pickup_time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                  THEN TRY_CAST(pickup_time AS TIMESTAMP) END AS pickup_time,
             TRY_CAST(trim(regexp_replace(CASE WHEN distance IN ('', 'null') THEN NULL ELSE distance END,
                                          '[a-z]', '', 'g')) AS DECIMAL(12,2)) AS distance,
             CASE WHEN regexp_full_match(trim(regexp_replace(CASE WHEN duration IN ('', 'null') THEN NULL ELSE duration END,
                                                             '[a-z]', '', 'g')), '[+-]?[0-9]+')
                  THEN TRY_CAST(trim(regexp_replace(duration, '[a-z]', '', 'g')) AS INTEGER) END AS duration,
             CASE WHEN cancellation IN ('', 'null') THEN NULL ELSE cancellation END AS cancellation
      FROM runner_orders),
s AS (SELECT order_id, MAX(customer_id) AS customer_id, MAX(order_time) AS order_time, COUNT(*) AS num_pizza
      FROM customer_orders GROUP BY order_id)
SELECT r.order_id, r.rating, r.review, d.runner_id, d.pickup_time, CAST(d.distance AS DOUBLE) AS distance,
       d.duration, s.customer_id, s.order_time, s.num_pizza,
       CAST(epoch(d.pickup_time) - epoch(s.order_time) AS BIGINT) AS cook_seconds,
       CASE WHEN d.duration <> 0 THEN CAST(d.distance AS DOUBLE) / d.duration END AS avg_speed
FROM r JOIN d ON d.order_id = r.order_id JOIN s ON s.order_id = r.order_id
WHERE d.cancellation IS NULL
"""
