"""Plan histories that follow a pattern, and how likely subscribers are to leave."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.plans.subscriptions import HISTORY_KEY, HISTORY_ORDER, PATH_SEPARATOR, history
from tallyho.sources.tables import Tables

PAID = ("basic monthly", "pro monthly", "pro annual")
#: Steps of a pattern: the plans that fit, and "" for one row or "+" for one or more.
TRIAL_PAID_CHURN = ((("trial",), ""), (PAID, "+"), (("churn",), ""))
WITHIN_DAYS = 90

AS_OF = dt.date(2022, 6, 30)
FORECAST_DAYS = 90
#: Days on a plan are read in steps of this length.
STEP_DAYS = 30
#: Earlier dates to learn from, each ``FORECAST_DAYS`` before the next.
LOOKS_BACK = 4
#: Weight of a plan's overall rate, in customers, in the rate of each step.
PRIOR_CUSTOMERS = 20


def plan_pattern_matches(subscriptions: DataFrame, plans: DataFrame, steps: Sequence[tuple[Sequence[str], str]] = TRIAL_PAID_CHURN,
                         within_days: int = WITHIN_DAYS) -> DataFrame:
    """Runs of directly following plan changes that match ``steps`` in ``within_days``.

    Each change is written as one letter, so a customer's history is a short text and the
    pattern a regular expression. One row per change at which a match begins, with the
    longest match from there.
    """
    letters = {name: chr(ord("a") + i) for i, name in enumerate(dict.fromkeys(n for names, _ in steps for n in names))}
    pattern = "^" + "".join(f"[{''.join(letters[n] for n in names)}]{times}" for names, times in steps)
    letter = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in letters.items() for x in pair]), F.col("plan_name")), F.lit("-"))
    changes = history(subscriptions, plans).select("customer_id", F.struct("start_date", "plan_id", "plan_name", letter.alias("letter")).alias("change"))
    whole = changes.groupBy("customer_id").agg(F.array_sort(F.collect_list("change")).alias("changes"))
    text = whole.withColumn("text", F.array_join("changes.letter", ""))
    starts = text.select("customer_id", "changes", "text", F.explode(F.sequence(F.lit(1), F.length("text"))).alias("at"))
    length = F.length(F.regexp_extract(F.substring("text", F.col("at"), F.length("text")), pattern, 0))
    matches = starts.withColumn("length", length).where("length > 0").select("customer_id", F.slice("changes", F.col("at"), F.col("length")).alias("run"))
    first, last = F.element_at("run", 1).start_date, F.element_at("run", -1).start_date
    return matches.select(
        "customer_id", first.alias("trial_date"), last.alias("churn_date"), F.datediff(last, first).alias("days"),
        F.array_join("run.plan_name", PATH_SEPARATOR).alias("path"),
    ).where(F.col("days") <= within_days)


def churn_forecast(subscriptions: DataFrame, plans: DataFrame, as_of: dt.date = AS_OF, days: int = FORECAST_DAYS) -> DataFrame:
    """Chance of each customer subscribed on ``as_of`` to churn in the next ``days``.

    It is the share of customers who churned that soon among those who, on earlier dates, had
    been on the same plan for about as long. Where few had, the plan's overall share counts
    more. Nothing dated after ``as_of`` is read.
    """
    in_order = Window.partitionBy(*HISTORY_KEY).orderBy(*HISTORY_ORDER)
    churned = F.min(F.when(F.col("plan_name") == "churn", F.col("start_date")))
    held = history(subscriptions.where(F.col("start_date") <= F.lit(as_of)), plans).select(
        "customer_id", "plan_name", "start_date", F.lead("start_date").over(in_order).alias("until"),
        churned.over(in_order.rowsBetween(1, Window.unboundedFollowing)).alias("churned"),
    ).where("plan_name != 'churn'")
    dates = F.array(*[F.lit(as_of - dt.timedelta(days=days * k)) for k in range(LOOKS_BACK + 1)])
    on_plan = F.filter(dates, lambda date: (date >= F.col("start_date")) & (F.col("until").isNull() | (date < F.col("until"))))
    seen = held.withColumn("date", F.explode(on_plan)).withColumn("step", F.floor(F.datediff("date", "start_date") / STEP_DAYS))

    soon = F.count_if(F.col("churned") <= F.date_add("date", days))
    earlier = seen.where(F.col("date") < F.lit(as_of)).groupBy("plan_name", "step").agg(F.count(F.lit(1)).alias("n"), soon.alias("left"))
    share = F.sum("left") / F.sum("n")
    by_plan = earlier.groupBy("plan_name").agg(share.alias("plan_share"))
    prior = F.coalesce("plan_share", earlier.agg(share).scalar(), F.lit(0.0)) * PRIOR_CUSTOMERS
    chance = (F.coalesce("left", F.lit(0)) + prior) / (F.coalesce("n", F.lit(0)) + PRIOR_CUSTOMERS)
    current = seen.where(F.col("date") == F.lit(as_of)).select("customer_id", "plan_name", "step")
    return current.join(earlier, ["plan_name", "step"], "left").join(by_plan, "plan_name", "left").select(
        "customer_id", "plan_name", chance.alias("churn_probability")
    )


# ---- jobs ----

def run_plan_pattern_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return plan_pattern_matches(t.subscriptions, t.plans)


def run_churn_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return churn_forecast(t.subscriptions, t.plans)


# ---- reference SQL (DuckDB dialect) ----

PLAN_PATTERN_MATCHES_SQL = """
WITH h AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS place
           FROM (SELECT DISTINCT * FROM subscriptions) s JOIN plans USING (plan_id)),
t AS (SELECT customer_id, place, start_date FROM h WHERE plan_name = 'trial'),
c AS (SELECT t.customer_id, t.place, t.start_date, MIN(h.place) AS stop FROM t JOIN h ON h.customer_id = t.customer_id
      AND h.place > t.place AND h.plan_name NOT IN ('basic monthly', 'pro monthly', 'pro annual') GROUP BY ALL)
SELECT c.customer_id, c.start_date AS trial_date, MAX(h.start_date) AS churn_date,
       CAST(MAX(h.start_date) - c.start_date AS INTEGER) AS days, string_agg(h.plan_name, ' > ' ORDER BY h.place) AS path
FROM c JOIN h ON h.customer_id = c.customer_id AND h.place BETWEEN c.place AND c.stop
GROUP BY c.customer_id, c.place, c.start_date, c.stop
HAVING c.stop > c.place + 1 AND arg_max(h.plan_name, h.place) = 'churn' AND MAX(h.start_date) - c.start_date <= 90
"""
