"""How customers join, move between plans, wait and hold money over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.functions.numeric import percent, seconds_between
from tallyho.operators.schedule import anchored_dates, months_between
from tallyho.operators.sequence import long_keys, month_bucket, with_history
from tallyho.plans.allocation import OPEN_END
from tallyho.plans.orders import clean_delivery_rows
from tallyho.plans.subscriptions import HISTORY_KEY, HISTORY_ORDER, history
from tallyho.sources.tables import Tables


def joining_to_annual(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Days from a customer's first row to their first annual plan: mean and
    customers per 30-day period, and over all ("all")."""
    annual = plans.where("plan_name = 'pro annual'").select("plan_id", F.lit(True).alias("annual"))
    firsts = subscriptions.join(annual, "plan_id", "left").groupBy("customer_id").agg(
        F.min("start_date").alias("joined"), F.min(F.when(F.col("annual"), F.col("start_date"))).alias("upgraded")
    )
    days = firsts.where("upgraded is not null").select(F.datediff("upgraded", "joined").alias("days"))
    # 0 to 30 days, then 31 to 60, 61 to 90 and so on
    k = F.greatest(F.ceil(F.col("days") / 30).cast("int"), F.lit(1)) - 1
    period = F.concat(F.when(k == 0, 0).otherwise(k * 30 + 1), F.lit("-"), k * 30 + 30, F.lit(" days"))
    sums = F.count("days").alias("customers"), F.avg("days").alias("avg_days")
    return days.groupBy(period.alias("period")).agg(*sums).union(days.agg(*sums).select(F.lit("all"), "customers", "avg_days"))


def subscriber_changes_by_year(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers who joined, upgraded to annual, downgraded or churned in each year,
    and the share of all customers so far who have ever churned."""
    h = with_history(history(subscriptions, plans), HISTORY_KEY, HISTORY_ORDER, prev_cols=["plan_name", "start_date"], short=True)
    plan, before = F.col("plan_name"), F.col("prev_plan_name")
    flags = {
        "joined": F.col("prev_start_date").isNull(),
        "upgraded": (plan == "pro annual") & (before != "pro annual"),
        "downgraded": (plan == "basic monthly") & (before == "pro monthly"),
        "churned": plan == "churn",
    }
    # a row per customer and year; the first churn of a customer counts towards the running share
    yearly = h.groupBy("customer_id", F.year("start_date").alias("year")).agg(
        *[F.max(F.coalesce(f, F.lit(False))).alias(c) for c, f in flags.items()]
    )
    first_churn = F.min(F.when(F.col("churned"), F.col("year"))).over(Window.partitionBy("customer_id"))
    counted = yearly.withColumn("_first", first_churn == F.col("year")).groupBy("year").agg(
        *[F.count_if(F.col(c)).alias(c) for c in flags], F.count_if(F.coalesce("_first", F.lit(False))).alias("_churners")
    )
    # one row per year
    so_far = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = counted.withColumn("customers_to_date", F.sum("joined").over(so_far)).withColumn("churned_to_date", F.sum("_churners").over(so_far))
    pct = F.round(F.col("churned_to_date").cast("decimal(20,0)") * 100 / F.col("customers_to_date"), 1).cast("decimal(10,1)")
    return total.select("year", *flags, "customers_to_date", "churned_to_date", pct.alias("churned_pct"))


def prep_time_by_order_size(customer_orders: DataFrame, runner_orders: DataFrame) -> DataFrame:
    """Mean seconds from order to pickup by number of pizzas; each order counts once."""
    sizes = customer_orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("num_pizzas"), F.min("order_time").alias("order_time"))
    failed = F.coalesce(F.col("cancellation").contains("Cancel"), F.lit(False))
    typed = clean_delivery_rows(runner_orders.where(~failed))
    picked = typed.groupBy("order_id").agg(F.min("pickup_time").alias("pickup_time")).where("pickup_time is not null")
    return sizes.join(picked, "order_id").groupBy("num_pizzas").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(seconds_between("order_time", "pickup_time")).alias("avg_prep_seconds")
    )


def monthly_balances(transactions: DataFrame) -> DataFrame:
    """Net change and closing balance of each customer for every month from their
    first transaction to the latest month in the table."""
    kind = F.lower(F.trim("txn_type"))
    signed = F.when(kind == "deposit", F.col("txn_amount")).when(kind.isin("purchase", "withdrawal"), -F.col("txn_amount"))
    month = F.trunc("txn_date", "month")
    moved = transactions.distinct().groupBy("customer_id", month.alias("month")).agg(
        F.coalesce(F.sum(signed), F.lit(0)).cast("decimal(22,2)").alias("net_change")
    )
    last = transactions.agg(F.max(month).alias("last"))  # a single row
    firsts = moved.groupBy("customer_id").agg(F.min("month").alias("first")).join(F.broadcast(last))
    months = firsts.select("customer_id", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    net = F.coalesce("net_change", F.lit(0)).cast("decimal(22,2)")
    so_far = Window.partitionBy("customer_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(moved, ["customer_id", "month"], "left").select(
        "customer_id", "month", net.alias("net_change"), F.sum(net).over(so_far).cast("decimal(22,2)").alias("closing_balance")
    )


def subscription_revenue_by_month(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Payments and revenue per calendar month and plan, upgrade credits deducted.

    Plans pay on their start date and every month or year after it, strictly before
    the customer's next change, or through the month of the latest change in the
    table. The first pro payment after a basic monthly one is reduced by the latter.
    """
    through = subscriptions.agg(F.date_add(F.last_day(F.max("start_date")), 1)).scalar()
    h = history(subscriptions, plans).where("plan_name != 'trial'").withColumn("price", F.coalesce("price", F.lit(0)))
    spells = with_history(h, HISTORY_KEY, HISTORY_ORDER, next_cols=["start_date"], short=True).withColumn(
        "stop", F.coalesce("next_start_date", through)
    )
    plan, start, stop = F.col("plan_name"), F.col("start_date"), F.col("stop")
    dates = F.when(plan.isin("basic monthly", "pro monthly"), anchored_dates(start, stop, 1, inclusive=False)).when(
        plan == "pro annual", anchored_dates(start, stop, 12, inclusive=False)
    )
    paid = spells.select("customer_id", "plan_id", "plan_name", "price", F.explode(dates).alias("paid_on"))
    paid = with_history(paid, HISTORY_KEY, ["paid_on", "plan_id"], prev_cols=["plan_name", "price"], short=True)
    credit = plan.isin("pro monthly", "pro annual") & (F.col("prev_plan_name") == "basic monthly")
    payment = F.col("price") - F.when(credit, F.col("prev_price")).otherwise(0)
    return paid.groupBy(F.trunc("paid_on", "month").alias("month"), "plan_name").agg(
        F.count(F.lit(1)).alias("payments"), F.sum(payment).cast("double").alias("revenue")
    )


def cohort_retention(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers by joining month who are subscribed at the end of each month since.

    Only changes of a customer's state are counted, by cohort and month; running
    sums over that small table give the customers subscribed.
    """
    month = F.trunc("start_date", "month")
    last = subscriptions.agg(F.max(month)).scalar()
    # a row per customer and month with a change: the plan held at its end
    held = history(subscriptions, plans).groupBy("customer_id", month.alias("month")).agg(
        (F.max_by("plan_name", F.struct(*HISTORY_ORDER)) != "churn").cast("int").alias("subscribed")
    )
    by_month = Window.partitionBy("customer_id").orderBy("month")
    before = F.lag("subscribed").over(by_month)
    moved = held.select(
        F.first("month").over(by_month).alias("cohort_month"), "month",
        (F.col("subscribed") - F.coalesce(before, F.lit(0))).alias("change"), before.isNull().cast("int").alias("joined"),
    )
    changes = moved.groupBy("cohort_month", "month").agg(F.sum("change").alias("change"), F.sum("joined").alias("joined"))
    sizes = changes.groupBy("cohort_month").agg(F.sum("joined").alias("customers"))
    months = sizes.withColumn("month", F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))))
    so_far = Window.partitionBy("cohort_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return months.join(changes.drop("joined"), ["cohort_month", "month"], "left").withColumn(
        "subscribed", F.sum(F.coalesce("change", F.lit(0))).over(so_far)
    ).select(
        "cohort_month", months_between(F.col("cohort_month"), F.col("month")).cast("int").alias("months_since"),
        "customers", "subscribed", percent("subscribed", "customers", 1, precision=10).alias("retention_pct"),
    )


def activity_around_moves(customer_nodes: DataFrame, transactions: DataFrame, window: int = 7) -> DataFrame:
    """Transactions in the days around customers' moves to another node, by day.

    Transactions are first counted per customer and day, so that a move meets at most one
    row a day. They meet by calendar month: a move is copied only into the months that
    its days reach.
    """
    # A repeated spell comes right after its copy, on the same node, and so is no move.
    spells = customer_nodes.select(
        "customer_id", "node_id", "start_date", F.coalesce("end_date", F.lit(OPEN_END)).alias("_end"), F.col("end_date").isNull().alias("_open")
    )
    order = ["start_date", "_end", "_open", "node_id"]
    long = long_keys(customer_nodes, "customer_id")
    moves = with_history(spells, ["customer_id"], order, prev_cols=["node_id"], long=long).where("prev_node_id != node_id")
    daily = transactions.distinct().groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("txns"), F.sum("txn_amount").alias("amount")
    ).withColumn("month", month_bucket("txn_date"))
    # Besides, each move has one copy with its month negated, which meets no transaction and counts the move.
    first, last = (month_bucket(F.date_add("start_date", days)) for days in (-window, window))
    months = F.array_append(F.sequence(first, last), -month_bucket("start_date"))
    copies = moves.select("customer_id", "start_date", F.explode_outer(months).alias("month"))
    offset, counts_move = F.datediff("txn_date", "start_date"), F.coalesce(F.col("month") < 0, F.lit(True))
    near = copies.join(daily, ["customer_id", "month"], "left").where(counts_move | offset.between(-window, window))
    sums = near.groupBy(offset.alias("day_offset")).agg(
        F.count_if(counts_move).alias("moves"), F.sum("txns").alias("transactions"), F.sum("amount").alias("amount")
    )
    offsets = customer_nodes.sparkSession.range(-window, window + 1).select(F.col("id").cast("int").alias("day_offset"))

    def filled(c: str, kind: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c)

    # The row without an offset has the number of moves, which every day shows.
    days = offsets.join(sums, "day_offset", "full").withColumn("moves", F.sum("moves").over(Window.partitionBy()))
    return days.where("day_offset is not null").select(
        "day_offset", filled("moves", "bigint"), filled("transactions", "bigint"), filled("amount", "decimal(22,2)"),
        (F.coalesce("transactions", F.lit(0)) / F.col("moves")).alias("per_move"),
    )


def subscription_survival(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers still subscribed after each number of
    days after which someone left.

    A customer leaves with their first churn. The others are counted for as long as they have
    been observed, which is until the latest plan change of all.
    """
    observed_until = subscriptions.agg(F.max("start_date")).scalar()
    customers = subscriptions.join(plans.select("plan_id", "plan_name"), "plan_id").groupBy("customer_id").agg(
        F.min("start_date").alias("joined"), F.min(F.when(F.col("plan_name") == "churn", F.col("start_date"))).alias("left")
    )
    days = F.datediff(F.coalesce("left", observed_until), F.col("joined"))
    # a row per number of days from here on
    counted = customers.groupBy(days.alias("days")).agg(F.count(F.lit(1)).alias("customers"), F.count("left").alias("churned"))
    at_risk = F.sum("customers").over(Window.orderBy(F.desc("days")))
    stay = counted.withColumn("at_risk", at_risk).where("churned > 0").withColumn("stay", 1 - F.col("churned") / F.col("at_risk"))
    return stay.select("days", "at_risk", "churned", F.product("stay").over(Window.orderBy("days")).alias("survival"))


def sales_totals(dish_sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Dishes sold and revenue by year, month and dish, and by every part of these down to the
    grand total. Columns that a total runs over are NULL.

    Sales are summed per day and dish before they are expanded into the eight groupings.
    """
    daily = dish_sales.groupBy("order_date", "product_id").agg(F.count(F.lit(1)).alias("n")).join(menu.select("product_id", "price"), "product_id")
    totals = daily.cube(F.year("order_date").alias("year"), F.month("order_date").alias("month"), "product_id").agg(
        F.sum("n").alias("items"), F.sum(F.col("price") * F.col("n")).cast("decimal(22,2)").alias("revenue")
    )
    named = totals.join(menu.select("product_id", "product_name"), "product_id", "left")
    return named.select("year", "month", "product_id", "product_name", "items", "revenue")


# ---- jobs ----

def run_subscription_revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return subscription_revenue_by_month(t.subscriptions, t.plans)


def run_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cohort_retention(t.subscriptions, t.plans)


def run_activity_around_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return activity_around_moves(t.customer_nodes, t.customer_transactions)


def run_joining_to_annual(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return joining_to_annual(t.subscriptions, t.plans)


def run_subscriber_changes_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return subscriber_changes_by_year(t.subscriptions, t.plans)


def run_prep_time_by_order_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return prep_time_by_order_size(t.customer_orders, t.runner_orders)


def run_monthly_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_balances(Tables(spark, tables_dir).customer_transactions)


def run_subscription_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return subscription_survival(t.subscriptions, t.plans)


def run_sales_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales_totals(t.dish_sales, t.menu)


# ---- reference SQL (DuckDB dialect) ----

SUBSCRIPTION_REVENUE_BY_MONTH_SQL = """
WITH h AS (SELECT s.customer_id, s.plan_id, s.start_date, p.plan_name, COALESCE(p.price, 0) AS price
           FROM (SELECT DISTINCT * FROM subscriptions) s JOIN plans p ON p.plan_id = s.plan_id
           WHERE p.plan_name <> 'trial'),
n AS (SELECT *, lead(start_date) OVER (PARTITION BY customer_id ORDER BY start_date, plan_id) AS next_date,
             CASE WHEN plan_name IN ('basic monthly', 'pro monthly') THEN 1 WHEN plan_name = 'pro annual' THEN 12 END AS step
      FROM h),
e AS (SELECT *, COALESCE(next_date, (SELECT CAST(date_trunc('month', MAX(start_date)) + INTERVAL 1 MONTH AS DATE)
                                     FROM subscriptions)) AS stop
      FROM n WHERE step IS NOT NULL),
k AS (SELECT *, unnest(range(0, CAST(datediff('month', start_date, stop) // step + 2 AS BIGINT))) AS k FROM e),
a AS (SELECT *, CAST(start_date + to_months(CAST(k * step AS INTEGER)) AS DATE) AS paid_on FROM k),
p AS (SELECT *, lag(plan_name) OVER w AS prev_plan, lag(price) OVER w AS prev_price
      FROM (SELECT * FROM a WHERE paid_on < stop) b WINDOW w AS (PARTITION BY customer_id ORDER BY paid_on, plan_id))
SELECT CAST(date_trunc('month', paid_on) AS DATE) AS month, plan_name, COUNT(*) AS payments,
       CAST(SUM(CASE WHEN plan_name IN ('pro monthly', 'pro annual') AND prev_plan = 'basic monthly'
                     THEN price - prev_price ELSE price END) AS DOUBLE) AS revenue
FROM p GROUP BY 1, 2
"""

COHORT_RETENTION_SQL = """
WITH h AS (SELECT s.customer_id, s.start_date, arg_max(p.plan_name, s.plan_id) AS plan_name
           FROM subscriptions s JOIN plans p ON p.plan_id = s.plan_id GROUP BY 1, 2),
c AS (SELECT customer_id, CAST(date_trunc('month', MIN(start_date)) AS DATE) AS cohort_month FROM h GROUP BY 1),
g AS (SELECT *, unnest(range(0, datediff('month', cohort_month, (SELECT MAX(start_date) FROM subscriptions)) + 1)) AS k FROM c),
e AS (SELECT *, CAST(cohort_month + to_months(CAST(k + 1 AS INTEGER)) AS DATE) AS next_month FROM g),
r AS (SELECT e.cohort_month, CAST(e.k AS INTEGER) AS months_since, COUNT(*) AS customers,
             COUNT(*) FILTER (WHERE h.plan_name <> 'churn') AS subscribed
      FROM e ASOF JOIN h ON h.customer_id = e.customer_id AND e.next_month > h.start_date GROUP BY 1, 2)
SELECT *, CAST((2000 * subscribed + customers) // (2 * customers) * 0.1 AS DECIMAL(10,1)) AS retention_pct FROM r
"""

ACTIVITY_AROUND_MOVES_SQL = """
WITH s AS (SELECT customer_id, node_id, start_date,
                  lag(node_id) OVER (PARTITION BY customer_id ORDER BY start_date, end_date NULLS LAST, node_id) AS prev_node
           FROM (SELECT DISTINCT * FROM customer_nodes) n),
m AS (SELECT customer_id, start_date AS moved_on FROM s WHERE prev_node <> node_id),
p AS (SELECT datediff('day', m.moved_on, t.txn_date) AS day_offset, t.txn_amount
      FROM m JOIN (SELECT DISTINCT * FROM customer_transactions) t ON t.customer_id = m.customer_id
      WHERE abs(datediff('day', m.moved_on, t.txn_date)) <= 7),
o AS (SELECT CAST(unnest(range(-7, 8)) AS INTEGER) AS day_offset),
c AS (SELECT COUNT(*) AS moves FROM m)
SELECT o.day_offset, c.moves, COUNT(p.day_offset) AS transactions,
       CAST(COALESCE(SUM(p.txn_amount), 0) AS DECIMAL(22,2)) AS amount, COUNT(p.day_offset) / NULLIF(c.moves, 0) AS per_move
FROM o CROSS JOIN c LEFT JOIN p ON p.day_offset = o.day_offset GROUP BY o.day_offset, c.moves
"""

SUBSCRIPTION_SURVIVAL_SQL = """
WITH c AS (SELECT customer_id, MIN(start_date) AS joined, MIN(start_date) FILTER (WHERE plan_name = 'churn') AS gone
           FROM subscriptions JOIN plans USING (plan_id) GROUP BY customer_id),
d AS (SELECT COALESCE(gone, (SELECT MAX(start_date) FROM subscriptions)) - joined AS days, gone IS NOT NULL AS churned FROM c),
n AS (SELECT CAST(days AS INTEGER) AS days, COUNT(*) FILTER (WHERE churned) AS churned,
             (SELECT COUNT(*) FROM d later WHERE later.days >= d.days) AS at_risk FROM d GROUP BY d.days)
SELECT days, at_risk, churned, product(1 - churned / at_risk) OVER (ORDER BY days) AS survival FROM n WHERE churned > 0
"""

SALES_TOTALS_SQL = """
SELECT year(order_date) AS year, month(order_date) AS month, s.product_id,
       CASE WHEN s.product_id IS NOT NULL THEN MAX(m.product_name) END AS product_name,
       COUNT(*) AS items, CAST(SUM(m.price) AS DECIMAL(22,2)) AS revenue
FROM dish_sales s JOIN menu m ON m.product_id = s.product_id
GROUP BY CUBE (year(order_date), month(order_date), s.product_id)
"""
