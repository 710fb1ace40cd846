"""Recurring billing: expand plan changes into dated payments with upgrade credits.

Two schedules are offered.

``payment_schedule`` uses the drifting rule: monthly dates are produced by
adding one month to the *previous* date (so 31 Jan, 29 Feb, 29 Mar: the day
drifts down and stays down), the last date may fall on the next plan's start
date, and plan pairs without a billing rule (a churn row, a downgrade, an
annual plan followed by another change) yield a single row with no date.

``payment_schedule_anchored`` bills on each plan's anniversary day
(31 Jan, 29 Feb, 31 Mar), stops strictly before the next change, and emits
no undated rows.

In both, a pro payment whose previous payment row was on basic monthly is
credited the basic monthly price. Dates are built per plan row as a short
array (at most one entry per month up to the cut-off) and exploded; the
previous-row lookup and the per-customer payment rank use the bucketed
operators in ``operators.sequence``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.schedule import anchored_dates, drifting_dates
from tallyho.operators.sequence import with_history, with_neighbour
from tallyho.plans.subscriptions import HISTORY_KEY, HISTORY_ORDER, history
from tallyho.sources.tables import Tables

THROUGH = dt.date(2020, 12, 31)
PRO_PLANS = ("pro monthly", "pro annual")
_FAR = dt.date(9999, 12, 31)


def _paid_spells(subscriptions: DataFrame, plans: DataFrame, through: dt.date) -> DataFrame:
    """Non-trial plan rows up to ``through`` with the next row's plan and date."""
    h = history(subscriptions.where(F.col("start_date") <= F.lit(through)), plans)
    h = h.where(F.col("plan_name") != "trial")
    return with_neighbour(h, HISTORY_KEY, HISTORY_ORDER, ["plan_name", "start_date"], direction="next", short=True)


def _credit_and_rank(payments: DataFrame) -> DataFrame:
    """Apply the basic-to-pro credit and number payments per customer by date."""
    sort = F.coalesce(F.col("payment_date"), F.lit(_FAR))
    p = payments.withColumn("_pay_sort", sort)
    # Previous payment (by date, then plan start) and the rank by date, in one pass.
    order = ["_pay_sort", "start_date", "plan_id"]
    p = with_history(p, HISTORY_KEY, order, prev_cols=["plan_name", "price"], rank="payment_order", short=True)
    credit = F.col("plan_name").isin(*PRO_PLANS) & (F.col("prev_plan_name") == "basic monthly")
    p = p.withColumn("payment", F.when(credit, F.col("price") - F.col("prev_price")).otherwise(F.col("price")))
    return p.select(
        "customer_id", "plan_id", "plan_name", F.col("payment").cast("double").alias("payment"),
        "payment_date", "payment_order",
    )


def payment_schedule(subscriptions: DataFrame, plans: DataFrame, through: dt.date = THROUGH) -> DataFrame:
    """Payments under the drifting rule (drifting days, inclusive ends, one
    undated row for plan pairs without a billing rule)."""
    s = _paid_spells(subscriptions, plans, through)
    plan, nxt, nxt_date = F.col("plan_name"), F.col("next_plan_name"), F.col("next_start_date")
    start, cut = F.col("start_date"), F.lit(through)
    dates = (
        F.when((plan == "basic monthly") & nxt.isin("pro monthly", "pro annual", "churn"),
               drifting_dates(start, nxt_date, 1))
        .when((plan == "basic monthly") & nxt.isNull(), drifting_dates(start, cut, 1))
        .when((plan == "pro monthly") & nxt.isin("pro annual", "churn"), drifting_dates(start, nxt_date, 1))
        .when((plan == "pro monthly") & nxt.isNull(), drifting_dates(start, cut, 1))
        .when((plan == "pro annual") & nxt.isNull(), drifting_dates(start, cut, 12))
        .otherwise(F.array(F.lit(None).cast("date")))
    )
    payments = s.withColumn("payment_date", F.explode(dates))
    return _credit_and_rank(payments)


def payment_schedule_anchored(subscriptions: DataFrame, plans: DataFrame, through: dt.date = THROUGH) -> DataFrame:
    """Payments on each plan's anniversary day, stopping before the next change."""
    s = _paid_spells(subscriptions, plans, through)
    plan, nxt_date, start = F.col("plan_name"), F.col("next_start_date"), F.col("start_date")

    def until(step):
        return F.when(nxt_date.isNull(), anchored_dates(start, F.lit(through), step, inclusive=True)) \
            .otherwise(anchored_dates(start, nxt_date, step, inclusive=False))

    dates = (
        F.when(plan.isin("basic monthly", "pro monthly"), until(1))
        .when(plan == "pro annual", until(12))
        .otherwise(F.array().cast("array<date>"))
    )
    payments = s.withColumn("payment_date", F.explode(dates))
    return _credit_and_rank(payments)


# ---- jobs ----

def run_payment_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payment_schedule(t.subscriptions, t.plans)


def run_payment_schedule_anchored(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return payment_schedule_anchored(t.subscriptions, t.plans)


# ---- reference SQL (DuckDB dialect) ----

_SPELLS = """
h AS (SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name, p.price
      FROM (SELECT DISTINCT * FROM subscriptions) s JOIN plans p ON p.plan_id = s.plan_id
      WHERE p.plan_name <> 'trial' AND s.start_date <= DATE '2020-12-31'),
n AS (SELECT *, lead(plan_name) OVER w AS next_plan, lead(start_date) OVER w AS next_date
      FROM h WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, plan_id))
"""

_CREDIT_AND_RANK = """
pv AS (SELECT *, lag(plan_name) OVER w AS prev_plan, lag(price) OVER w AS prev_price
       FROM pay WINDOW w AS (PARTITION BY customer_id ORDER BY payment_date NULLS LAST, start_date, plan_id))
SELECT customer_id, plan_id, plan_name,
       CAST(CASE WHEN plan_name IN ('pro monthly', 'pro annual') AND prev_plan = 'basic monthly'
                 THEN price - prev_price ELSE price END AS DOUBLE) AS payment,
       payment_date,
       rank() OVER (PARTITION BY customer_id ORDER BY payment_date NULLS LAST) AS payment_order
FROM pv
"""

# Drifting dates: in the month of start + k steps, on the smallest day any
# earlier step landed on (each step adds a month to the previous date).
PAYMENT_SCHEDULE_SQL = f"""
WITH {_SPELLS},
e AS (SELECT *,
             CASE WHEN plan_name = 'basic monthly' AND next_plan IN ('pro monthly', 'pro annual', 'churn') THEN 1
                  WHEN plan_name = 'basic monthly' AND next_plan IS NULL THEN 1
                  WHEN plan_name = 'pro monthly' AND next_plan IN ('pro annual', 'churn') THEN 1
                  WHEN plan_name = 'pro monthly' AND next_plan IS NULL THEN 1
                  WHEN plan_name = 'pro annual' AND next_plan IS NULL THEN 12 END AS step,
             CASE WHEN next_plan IS NULL THEN DATE '2020-12-31' ELSE next_date END AS stop
      FROM n),
k AS (SELECT *, unnest(range(0, CAST(datediff('month', start_date, stop) // step + 2 AS BIGINT))) AS k
      FROM e WHERE step IS NOT NULL),
a AS (SELECT *, CAST(start_date + to_months(CAST(k * step AS INTEGER)) AS DATE) AS anchored FROM k),
d AS (SELECT *, make_date(year(anchored), month(anchored),
                          MIN(day(anchored)) OVER (PARTITION BY customer_id, start_date, plan_id ORDER BY k)) AS payment_date
      FROM a),
pay AS (SELECT customer_id, plan_id, plan_name, price, start_date, payment_date FROM d WHERE payment_date <= stop
        UNION ALL
        SELECT customer_id, plan_id, plan_name, price, start_date, CAST(NULL AS DATE) FROM e WHERE step IS NULL),
{_CREDIT_AND_RANK}
"""

PAYMENT_SCHEDULE_ANCHORED_SQL = f"""
WITH {_SPELLS},
e AS (SELECT *, CASE WHEN plan_name IN ('basic monthly', 'pro monthly') THEN 1
                     WHEN plan_name = 'pro annual' THEN 12 END AS step,
             COALESCE(next_date, DATE '2020-12-31') AS stop
      FROM n),
k AS (SELECT *, unnest(range(0, CAST(datediff('month', start_date, stop) // step + 2 AS BIGINT))) AS k
      FROM e WHERE step IS NOT NULL),
a AS (SELECT *, CAST(start_date + to_months(CAST(k * step AS INTEGER)) AS DATE) AS payment_date FROM k),
pay AS (SELECT customer_id, plan_id, plan_name, price, start_date, payment_date FROM a
        WHERE (next_date IS NULL AND payment_date <= stop) OR (next_date IS NOT NULL AND payment_date < stop)),
{_CREDIT_AND_RANK}
"""
