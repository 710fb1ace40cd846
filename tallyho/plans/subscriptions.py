"""Video subscription analyses: sign-ups, trials, churn, plan moves and journeys.

``subscriptions`` has one row per plan change. Identical repeated rows are
read once, and rows join the ``plans`` lookup (unknown plan ids drop out).
A customer's history is ordered by ``start_date`` then ``plan_id``; "next"
and "previous" refer to that order.

Scale notes. Next/previous plans come from ``operators.sequence``, which
windows over (customer, month) and stitches month edges, so no task ever
holds a whole customer history. Counts per customer avoid joins by
aggregating twice (per customer-day, then per customer). ``plans`` is a
five-row lookup, broadcast after a row-count check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.numeric import percent, rounded_ratio
from tallyho.operators.sequence import month_bucket, with_neighbour
from tallyho.sources.tables import Tables

TRIAL_PLAN_ID = 0
AS_OF = dt.date(2020, 12, 31)
YEAR = 2020
FIXED_CUSTOMER_BASE = 1000
PATH_SEPARATOR = " > "

HISTORY_KEY = ["customer_id"]
HISTORY_ORDER = ["start_date", "plan_id"]


def history(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Distinct plan changes with plan_name and price."""
    return subscriptions.distinct().join(plans, "plan_id").select(
        "customer_id", "plan_id", "start_date", "plan_name", "price"
    )


def _with_next(h: DataFrame, carry=("plan_name", "start_date")) -> DataFrame:
    return with_neighbour(h, HISTORY_KEY, HISTORY_ORDER, list(carry), direction="next", short=True)


def _with_prev(h: DataFrame, carry=("plan_name",)) -> DataFrame:
    return with_neighbour(h, HISTORY_KEY, HISTORY_ORDER, list(carry), direction="previous", short=True)


def _in_year(df: DataFrame, year: int) -> DataFrame:
    # A date range (not year()) so the bound reaches the Parquet scan.
    return df.where(F.col("start_date").between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31))))


def subscriber_count(subscriptions: DataFrame) -> DataFrame:
    """Distinct customers the service has ever had."""
    return subscriptions.agg(F.count_distinct("customer_id").alias("customers"))


def subscriber_count_approx(subscriptions: DataFrame, rsd: float = 0.0065) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers: fixed memory per task,
    mergeable partial sketches, and the same answer for the same input.

    rsd 0.0065 gives 2^15 registers, a standard error of about 0.57%, so a 2%
    error bound sits about 3.5 standard errors out (small counts are nearly
    exact). The sketch's cost is per task, not per row; 2^16 registers would
    halve the risk at twice that fixed cost.
    """
    return subscriptions.agg(F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("customers"))


def trials_by_month_name(subscriptions: DataFrame, trial_plan_id: int = TRIAL_PLAN_ID) -> DataFrame:
    """Trial starts per English month name, years merged."""
    trials = subscriptions.where(F.col("plan_id") == trial_plan_id).distinct()
    return trials.groupBy(F.date_format("start_date", "MMMM").alias("month_name")).agg(
        F.count(F.lit(1)).alias("trials")
    )


def trials_by_month_start(subscriptions: DataFrame, trial_plan_id: int = TRIAL_PLAN_ID) -> DataFrame:
    """Trial starts per calendar month, keyed by the month's first day."""
    trials = subscriptions.where(F.col("plan_id") == trial_plan_id).distinct()
    return trials.groupBy(F.trunc("start_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("trials")
    )


def plan_starts_after_year(subscriptions: DataFrame, plans: DataFrame, year: int = YEAR) -> DataFrame:
    """Plan changes dated after ``year``, per plan name."""
    later = subscriptions.where(F.col("start_date") >= F.lit(dt.date(year + 1, 1, 1)))
    return history(later, plans).groupBy("plan_name").agg(F.count(F.lit(1)).alias("events"))


def churn_rate(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Churn rows as a percentage of distinct customers, to one decimal place."""
    h = history(subscriptions, plans)
    agg = h.agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_if(F.col("plan_name") == "churn").alias("churned"),
    )
    return agg.select("customers", "churned", percent("churned", "customers", 1, precision=10).alias("churn_pct"))


def _trial_then_churn(h: DataFrame) -> DataFrame:
    n = _with_next(h, ("plan_name",))
    return n.where((F.col("plan_name") == "trial") & (F.col("next_plan_name") == "churn"))


def trial_churn(subscriptions: DataFrame, plans: DataFrame, denominator: int = FIXED_CUSTOMER_BASE) -> DataFrame:
    """Trials followed directly by churn, as a whole percentage of a fixed base."""
    churned = _trial_then_churn(history(subscriptions, plans)).agg(F.count(F.lit(1)).alias("churned"))
    return churned.select("churned", percent("churned", F.lit(denominator), 0).cast("bigint").alias("churn_pct"))


def trial_churn_share(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Trials followed directly by churn, as a whole percentage of all customers."""
    h = history(subscriptions, plans)
    n = _with_next(h, ("plan_name",))
    agg = n.agg(
        F.count_if((F.col("plan_name") == "trial") & (F.col("next_plan_name") == "churn")).alias("churned"),
        F.count_distinct("customer_id").alias("customers"),
    )
    return agg.select("churned", percent("churned", "customers", 0).cast("bigint").alias("churn_pct"))


def plan_change_count(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows dated after each customer's first start date, summed over customers."""
    per_day = history(subscriptions, plans).groupBy("customer_id", "start_date").agg(F.count(F.lit(1)).alias("n"))
    per_customer = per_day.groupBy("customer_id").agg(
        (F.sum("n") - F.min_by("n", "start_date")).alias("later")
    )
    return per_customer.agg(F.coalesce(F.sum("later"), F.lit(0)).cast("bigint").alias("changes"))


def _share_of_total(counts: DataFrame, count_col: str, places: int, precision: int) -> DataFrame:
    # The grouped table has one row per plan name (a handful), so a global
    # window over it is a bounded, single-task step.
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn("pct", percent(F.col(count_col), total, places, precision=precision))


def post_trial_plan_mix(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Plans taken directly after a trial, with counts and percentage of such moves."""
    n = _with_next(history(subscriptions, plans), ("plan_name",))
    moves = n.where((F.col("plan_name") == "trial") & F.col("next_plan_name").isNotNull())
    counts = moves.groupBy(F.col("next_plan_name").alias("plan_name")).agg(F.count(F.lit(1)).alias("transitions"))
    return _share_of_total(counts, "transitions", 2, 5)


def plan_starts_to_date(subscriptions: DataFrame, plans: DataFrame, as_of: dt.date = AS_OF,
                        denominator: int = FIXED_CUSTOMER_BASE) -> DataFrame:
    """Cumulative starts per plan up to ``as_of`` as a percentage of a fixed base."""
    h = history(subscriptions.where(F.col("start_date") <= F.lit(as_of)), plans)
    counts = h.groupBy("plan_name").agg(F.count(F.lit(1)).alias("events"))
    return counts.withColumn("pct", percent("events", F.lit(denominator), 2, precision=12))


def plan_snapshot(subscriptions: DataFrame, plans: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Plan held by each customer at ``as_of`` (their last row by then), counted per plan."""
    h = history(subscriptions.where(F.col("start_date") <= F.lit(as_of)), plans)
    held = h.groupBy("customer_id").agg(F.max_by("plan_name", F.struct(*HISTORY_ORDER)).alias("plan_name"))
    counts = held.groupBy("plan_name").agg(F.count(F.lit(1)).alias("customers"))
    return _share_of_total(counts, "customers", 2, 5)


def annual_upgrades(subscriptions: DataFrame, plans: DataFrame, year: int = YEAR) -> DataFrame:
    """Rows of ``year`` whose next row of the same year is 'pro annual'."""
    n = _with_next(history(_in_year(subscriptions, year), plans), ("plan_name",))
    return n.agg(F.count_if(F.col("next_plan_name") == "pro annual").alias("upgrades"))


def _trial_annual_gaps(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    h = history(subscriptions, plans).where(F.col("plan_name").isin("trial", "pro annual"))
    n = _with_next(h, ("start_date",))
    return n.where(F.col("next_start_date").isNotNull()).select(
        F.datediff("next_start_date", "start_date").alias("gap")
    )


def days_to_annual(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Mean gap between consecutive trial / pro-annual rows of a customer."""
    return _trial_annual_gaps(subscriptions, plans).agg(F.avg("gap").alias("avg_days"))


def days_to_annual_buckets(subscriptions: DataFrame, plans: DataFrame, width: int = 30,
                           max_days: int = 360) -> DataFrame:
    """The gaps of ``days_to_annual`` in ``width``-day periods; longer than
    ``max_days`` falls in a NULL period. Mean per period to whole days."""
    g = F.col("gap")
    upper = F.greatest(F.ceil(g / F.lit(width)), F.lit(1)) * F.lit(width)
    label = F.when(g <= max_days, F.when(g <= width, F.lit(f"0-{width} days")).otherwise(
        F.concat((upper - width + 1).cast("string"), F.lit("-"), upper.cast("string"), F.lit(" days"))))
    gaps = _trial_annual_gaps(subscriptions, plans)
    agg = gaps.groupBy(label.alias("bucket")).agg(F.sum("gap").alias("s"), F.count(F.lit(1)).alias("n"))
    return agg.select("bucket", rounded_ratio("s", "n", 0).cast("bigint").alias("avg_days"))


def downgrades(subscriptions: DataFrame, plans: DataFrame, year: int = YEAR) -> DataFrame:
    """'basic monthly' rows of ``year`` directly after a 'pro monthly' row of the same year."""
    p = _with_prev(history(_in_year(subscriptions, year), plans))
    return p.agg(
        F.count_if((F.col("plan_name") == "basic monthly") & (F.col("prev_plan_name") == "pro monthly"))
        .alias("downgrades")
    )


def customer_journey(subscriptions: DataFrame, plans: DataFrame, customers: Iterable[int] | None = None) -> DataFrame:
    """Ordered plan history (with names and prices) of ``customers`` (default: all)."""
    subs = subscriptions
    if customers is not None:
        subs = subs.where(F.col("customer_id").isin(list(customers)))
    h = history(subs, plans)
    return h.select(
        "customer_id", "plan_id", "start_date", "plan_name", F.col("price").cast("double").alias("price")
    ).orderBy("customer_id", "start_date", "plan_id")


def plan_path_counts(subscriptions: DataFrame, plans: DataFrame, separator: str = PATH_SEPARATOR) -> DataFrame:
    """Customers per complete plan sequence ('trial > basic monthly > churn').

    A path is built in two steps: one piece per (customer, month), then the
    pieces in month order, so no single step gathers a customer's raw rows.
    """
    h = history(subscriptions, plans).withColumn("_m", month_bucket("start_date"))
    pieces = h.groupBy("customer_id", "_m").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(*HISTORY_ORDER, "plan_name"))),
                        lambda s: s["plan_name"]),
            separator,
        ).alias("piece")
    )
    paths = pieces.groupBy("customer_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_m", "piece"))), lambda s: s["piece"]),
                     separator).alias("path")
    )
    return paths.groupBy("path").agg(F.count(F.lit(1)).alias("customers"))


# ---- jobs ----

def run_subscriber_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriber_count(Tables(spark, tables_dir).subscriptions)


def run_subscriber_count_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscriber_count_approx(Tables(spark, tables_dir).subscriptions)


def run_trials_by_month_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trials_by_month_name(Tables(spark, tables_dir).subscriptions)


def run_trials_by_month_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trials_by_month_start(Tables(spark, tables_dir).subscriptions)


def run_plan_starts_after_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_starts_after_year(t.subscriptions, t.plans)


def run_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return churn_rate(t.subscriptions, t.plans)


def run_trial_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trial_churn(t.subscriptions, t.plans)


def run_trial_churn_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return trial_churn_share(t.subscriptions, t.plans)


def run_plan_change_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_change_count(t.subscriptions, t.plans)


def run_post_trial_plan_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return post_trial_plan_mix(t.subscriptions, t.plans)


def run_plan_starts_to_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_starts_to_date(t.subscriptions, t.plans)


def run_plan_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_snapshot(t.subscriptions, t.plans)


def run_annual_upgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return annual_upgrades(t.subscriptions, t.plans)


def run_days_to_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return days_to_annual(t.subscriptions, t.plans)


def run_days_to_annual_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return days_to_annual_buckets(t.subscriptions, t.plans)


def run_downgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return downgrades(t.subscriptions, t.plans)


def run_customer_journey(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_journey(t.subscriptions, t.plans)


def run_plan_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_path_counts(t.subscriptions, t.plans)


# ---- reference SQL (DuckDB dialect) ----

# Distinct rows joined to plans, with next and previous plan in history order.
_H = """
h AS (SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name, p.price
      FROM (SELECT DISTINCT * FROM subscriptions) s JOIN plans p ON p.plan_id = s.plan_id),
hn AS (SELECT *, lead(plan_name) OVER w AS next_plan_name, lead(start_date) OVER w AS next_start_date,
              lag(plan_name) OVER w AS prev_plan_name
       FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))
"""


def _pct_sql(num: str, den: str, places: int) -> str:
    """Exact half-up percentage with integer arithmetic, as DOUBLE."""
    scale = 10 ** places
    return f"(({num}) * {200 * scale} + ({den})) // (2 * ({den})) / {float(scale)}"


SUBSCRIBER_COUNT_SQL = "SELECT COUNT(DISTINCT customer_id) AS customers FROM subscriptions"

TRIALS_BY_MONTH_NAME_SQL = """
SELECT monthname(start_date) AS month_name, COUNT(*) AS trials
FROM (SELECT DISTINCT * FROM subscriptions) s WHERE plan_id = 0 GROUP BY 1
"""

TRIALS_BY_MONTH_START_SQL = """
SELECT CAST(date_trunc('month', start_date) AS DATE) AS month_start, COUNT(*) AS trials
FROM (SELECT DISTINCT * FROM subscriptions) s WHERE plan_id = 0 GROUP BY 1
"""

PLAN_STARTS_AFTER_YEAR_SQL = f"""
WITH {_H}
SELECT plan_name, COUNT(*) AS events FROM h WHERE year(start_date) > 2020 GROUP BY plan_name
"""

CHURN_RATE_SQL = f"""
WITH {_H}, a AS (SELECT COUNT(DISTINCT customer_id) AS customers,
                        COUNT(*) FILTER (WHERE plan_name = 'churn') AS churned FROM h)
SELECT customers, churned, {_pct_sql('churned', 'customers', 1)} AS churn_pct FROM a
"""

TRIAL_CHURN_SQL = f"""
WITH {_H}, a AS (SELECT COUNT(*) AS churned FROM hn WHERE plan_name = 'trial' AND next_plan_name = 'churn')
SELECT churned, CAST({_pct_sql('churned', '1000', 0)} AS BIGINT) AS churn_pct FROM a
"""

TRIAL_CHURN_SHARE_SQL = f"""
WITH {_H}, a AS (SELECT COUNT(*) FILTER (WHERE plan_name = 'trial' AND next_plan_name = 'churn') AS churned,
                        COUNT(DISTINCT customer_id) AS customers FROM hn)
SELECT churned, CAST({_pct_sql('churned', 'customers', 0)} AS BIGINT) AS churn_pct FROM a
"""

PLAN_CHANGE_COUNT_SQL = f"""
WITH {_H}, f AS (SELECT customer_id, MIN(start_date) AS d FROM h GROUP BY customer_id)
SELECT COUNT(*) AS changes FROM h JOIN f ON f.customer_id = h.customer_id WHERE h.start_date > f.d
"""

POST_TRIAL_PLAN_MIX_SQL = f"""
WITH {_H}, c AS (SELECT next_plan_name AS plan_name, COUNT(*) AS transitions FROM hn
                 WHERE plan_name = 'trial' AND next_plan_name IS NOT NULL GROUP BY 1)
SELECT plan_name, transitions, {_pct_sql('transitions', '(SELECT SUM(transitions) FROM c)', 2)} AS pct FROM c
"""

PLAN_STARTS_TO_DATE_SQL = f"""
WITH {_H}, c AS (SELECT plan_name, COUNT(*) AS events FROM h WHERE start_date <= DATE '2020-12-31' GROUP BY 1)
SELECT plan_name, events, {_pct_sql('events', '1000', 2)} AS pct FROM c
"""

PLAN_SNAPSHOT_SQL = f"""
WITH {_H},
held AS (SELECT customer_id, arg_max(plan_name, (start_date, plan_id)) AS plan_name
         FROM h WHERE start_date <= DATE '2020-12-31' GROUP BY customer_id),
c AS (SELECT plan_name, COUNT(*) AS customers FROM held GROUP BY plan_name)
SELECT plan_name, customers, {_pct_sql('customers', '(SELECT SUM(customers) FROM c)', 2)} AS pct FROM c
"""

_YEAR_H = """
y AS (SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name
      FROM (SELECT DISTINCT * FROM subscriptions) s JOIN plans p ON p.plan_id = s.plan_id
      WHERE year(s.start_date) = 2020),
yn AS (SELECT *, lead(plan_name) OVER w AS next_plan_name, lag(plan_name) OVER w AS prev_plan_name
       FROM y WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))
"""

ANNUAL_UPGRADES_SQL = f"""
WITH {_YEAR_H}
SELECT COUNT(*) FILTER (WHERE next_plan_name = 'pro annual') AS upgrades FROM yn
"""

DOWNGRADES_SQL = f"""
WITH {_YEAR_H}
SELECT COUNT(*) FILTER (WHERE plan_name = 'basic monthly' AND prev_plan_name = 'pro monthly') AS downgrades FROM yn
"""

_GAPS = f"""
{_H},
k AS (SELECT customer_id, start_date,
             lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS nxt
      FROM h WHERE plan_name IN ('trial', 'pro annual')),
g AS (SELECT nxt - start_date AS gap FROM k WHERE nxt IS NOT NULL)
"""

DAYS_TO_ANNUAL_SQL = f"WITH {_GAPS} SELECT AVG(gap) AS avg_days FROM g"

DAYS_TO_ANNUAL_BUCKETS_SQL = f"""
WITH {_GAPS},
b AS (SELECT gap, CASE WHEN gap <= 30 THEN '0-30 days'
                       WHEN gap <= 360 THEN (30 * ceil(gap / 30.0) - 29)::BIGINT || '-' || (30 * ceil(gap / 30.0))::BIGINT || ' days'
                  END AS bucket FROM g)
SELECT bucket, CAST((SUM(gap) * 2 + COUNT(*)) // (2 * COUNT(*)) AS BIGINT) AS avg_days FROM b GROUP BY bucket
"""

CUSTOMER_JOURNEY_SQL = f"""
WITH {_H}
SELECT customer_id, plan_id, start_date, plan_name, CAST(price AS DOUBLE) AS price FROM h
ORDER BY customer_id, start_date, plan_id
"""

PLAN_PATH_COUNTS_SQL = f"""
WITH {_H}, p AS (SELECT customer_id, string_agg(plan_name, ' > ' ORDER BY start_date, plan_id) AS path
                 FROM h GROUP BY customer_id)
SELECT path, COUNT(*) AS customers FROM p GROUP BY path
"""
