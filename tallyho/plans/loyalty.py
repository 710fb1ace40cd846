"""Restaurant loyalty analyses: spend, visits, favourite dishes, points.

Inputs are the raw ``dish_sales`` (one row per dish sold, no key, repeats are
real sales), the ``menu`` lookup and the ``members`` register. Customer ids
match exactly as stored. Sales whose product is NULL or not on the menu count
for nothing wherever a price or a name is needed.

Scale notes. ``menu`` is a fixed lookup and is broadcast after a row-count
check. Most member analyses first collapse sales to one row per
``(customer, day, product)`` with a copy count: that partial aggregate caps
what a single very busy customer can send through the member join at
(days x products) rows, however many sales they have.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.operators.asof import nearest_events
from tallyho.operators.copies import collapse_copies, expand_copies
from tallyho.operators.ranking import rows_at_extreme, top_k
from tallyho.sources.tables import Tables

BONUS_PRODUCT = "sushi"
POINTS_RATE = 10
BONUS_MULTIPLIER = 2
PROMO_START = dt.date(2021, 1, 1)
PROMO_END = dt.date(2021, 1, 31)
#: Sales that a task of the member summary holds, about.
SALES_PER_TASK = 1_250_000
#: Tasks that share the sales of one customer and day.
DAY_PARTS = 16


def _priced(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales joined to the menu; NULL and unknown products drop out."""
    return sales.join(menu, "product_id")


def _daily(sales: DataFrame) -> DataFrame:
    """Sales collapsed to (customer_id, order_date, product_id, copies)."""
    return collapse_copies(sales.select("customer_id", "order_date", "product_id"))


def customer_spend(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Total menu price of each customer's sales."""
    return (
        _priced(sales, menu)
        .groupBy("customer_id")
        .agg(F.sum("price").cast("double").alias("total_spent"))
    )


def visit_days(sales: DataFrame) -> DataFrame:
    """Distinct days on which each customer bought anything (any product)."""
    return sales.groupBy("customer_id").agg(F.count_distinct("order_date").alias("visit_days"))


def first_purchase(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Every sale on each customer's earliest priced-sale date, repeats kept."""
    daily = _priced(_daily(sales), menu)
    first = rows_at_extreme(daily, ["customer_id"], "order_date", "min")
    return expand_copies(first.select("customer_id", "product_name", "copies"), "copies")


def top_product(sales: DataFrame, menu: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most purchased product names (exact text), ties by name."""
    counts = _priced(sales, menu).groupBy("product_name").agg(F.count(F.lit(1)).alias("purchases"))
    return top_k(counts, k, [F.desc("purchases"), F.asc("product_name")])


def favourite_product(sales: DataFrame, menu: DataFrame) -> DataFrame:
    """Each customer's most purchased product name(s); all ties kept."""
    counts = (
        _priced(sales, menu)
        .groupBy("customer_id", "product_name")
        .agg(F.count(F.lit(1)).alias("purchases"))
    )
    return rows_at_extreme(counts, ["customer_id"], "purchases", "max")


def _member_sales(sales: DataFrame, members: DataFrame) -> DataFrame:
    """Collapsed sales of members, with the member's join_date."""
    return _daily(sales).join(members.select("customer_id", "join_date"), "customer_id")


def _purchase_at_join_edge(sales: DataFrame, members: DataFrame, menu: DataFrame, after: bool) -> DataFrame:
    edge = nearest_events(
        _daily(sales), members.select("customer_id", "join_date"), ["customer_id"],
        "order_date", "join_date", direction="forward" if after else "backward",
    )
    named = edge.join(menu, "product_id").select(
        "customer_id", "product_id", "order_date", "join_date", "product_name",
        F.col("price").cast("double").alias("price"), "copies",
    )
    return expand_copies(named, "copies")


def first_purchase_as_member(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales on each member's first purchase date on or after joining.

    The date is chosen over all of the member's sales (whatever the product);
    rows whose product is unknown then drop out at the menu join.
    """
    return _purchase_at_join_edge(sales, members, menu, after=True)


def last_purchase_before_member(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Sales on each member's last purchase date strictly before joining."""
    return _purchase_at_join_edge(sales, members, menu, after=False)


def spend_before_member(sales: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Money spent and items bought by each member strictly before joining."""
    before = _priced(_member_sales(sales, members), menu).where(F.col("order_date") < F.col("join_date"))
    return before.groupBy("customer_id").agg(
        F.sum(F.col("price") * F.col("copies")).cast("double").alias("money_spent"),
        F.sum("copies").cast("bigint").alias("items"),
    )


def _points(price: str, name: str, doubled, bonus_product: str, rate: int, multiplier: int):
    base = F.col(price) * F.lit(rate)
    bonus = doubled | (F.col(name) == F.lit(bonus_product)) if doubled is not None \
        else F.col(name) == F.lit(bonus_product)
    return F.when(bonus, base * F.lit(multiplier)).otherwise(base)


def loyalty_points(
    sales: DataFrame, menu: DataFrame,
    bonus_product: str = BONUS_PRODUCT, rate: int = POINTS_RATE, multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """Points per customer: price x rate, times multiplier for the bonus dish."""
    pts = _points("price", "product_name", None, bonus_product, rate, multiplier)
    return _priced(sales, menu).groupBy("customer_id").agg(F.sum(pts).cast("double").alias("points"))


def promo_points(
    sales: DataFrame, members: DataFrame, menu: DataFrame,
    period: tuple[dt.date, dt.date] = (PROMO_START, PROMO_END), promo_days: int = 8,
    bonus_product: str = BONUS_PRODUCT, rate: int = POINTS_RATE, multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """Members' points over ``period`` with every dish doubled during the
    ``promo_days`` days starting on the join date (the join date counts as day
    one). Outside that window the ordinary bonus-dish rule applies; bonuses
    never stack."""
    start, end = period
    # Filter on the raw date first so the Parquet scan can skip row groups.
    in_period = sales.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    rows = _priced(_member_sales(in_period, members), menu)
    window = F.col("order_date").between(
        F.col("join_date"), F.date_add("join_date", promo_days - 1)
    )
    pts = _points("price", "product_name", window, bonus_product, rate, multiplier) * F.col("copies")
    return rows.groupBy("customer_id").agg(F.sum(pts).cast("double").alias("points"))


def promo_points_seven_days(sales: DataFrame, members: DataFrame, menu: DataFrame, **kw) -> DataFrame:
    """``promo_points`` with a seven-day window (join date plus six days)."""
    return promo_points(sales, members, menu, promo_days=7, **kw)


def _daily_spend(sales: DataFrame, menu: DataFrame, bonus_product: str, tasks: int) -> DataFrame:
    """Per customer and day: ``spent``, and ``bonus`` for what went to the bonus dish.

    Most customers buy little on a day, so summing before the shuffle would hold
    nearly all of a file's sales in memory. They are dealt to ``tasks`` tasks first, a
    busy customer's day to several.
    """
    part = F.pmod(F.monotonically_increasing_id(), F.lit(DAY_PARTS)).alias("part")
    known = sales.where("customer_id is not null").select("customer_id", "order_date", "product_id", part)
    dealt = known.repartition(tasks, "customer_id", "order_date", "part")
    priced = dealt.join(menu.select("product_id", "product_name", "price"), "product_id", "left")
    parts = priced.groupBy("customer_id", "order_date", "part").agg(
        F.sum("price").alias("spent"),
        F.sum(F.when(F.col("product_name") == F.lit(bonus_product), F.col("price"))).alias("bonus"),
    )
    return parts.repartition(tasks, "customer_id").groupBy("customer_id", "order_date").agg(
        F.sum("spent").alias("spent"), F.coalesce(F.sum("bonus"), F.lit(0)).alias("bonus"),
    )


def loyalty_member_summary(
    sales: DataFrame, menu: DataFrame, members: DataFrame,
    period: tuple[dt.date, dt.date] = (PROMO_START, PROMO_END), promo_days: int = 8,
    bonus_product: str = BONUS_PRODUCT, rate: int = POINTS_RATE, multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """One row per member: total spend, visit days, spend before joining and
    promotion points, from the member's spend per day. The number of tasks follows
    the number of sales, so that each holds about ``SALES_PER_TASK``."""
    start, end = period
    tasks = sales.count() // SALES_PER_TASK + 1
    members = members.select("customer_id", "join_date").repartition(tasks, "customer_id")
    days = _daily_spend(sales, menu, bonus_product, tasks).join(collapse_copies(members), "customer_id")
    window = F.col("order_date").between(F.col("join_date"), F.date_add("join_date", promo_days - 1))
    in_period = F.col("order_date").between(F.lit(start), F.lit(end))
    doubled = F.when(window, F.col("spent")).otherwise(F.col("bonus"))
    pts = (F.col("spent") + doubled * F.lit(multiplier - 1)) * F.lit(rate)
    # a member registered twice has one row here, so days are distinct without another pass
    per_date = days.groupBy("customer_id", "join_date", "copies").agg(
        F.sum("spent").alias("spent"),
        F.count("order_date").alias("days"),
        F.sum(F.when(F.col("order_date") < F.col("join_date"), F.col("spent"))).alias("before"),
        F.sum(F.when(in_period, pts)).alias("points"),
    )
    per_member = per_date.groupBy("customer_id").agg(
        F.sum(F.col("spent") * F.col("copies")).alias("total_spent"),
        F.max("days").alias("visit_days"),
        F.sum(F.col("before") * F.col("copies")).alias("spent_before"),
        F.sum(F.col("points") * F.col("copies")).alias("promo_points"),
    )
    zero = F.lit(0).cast("double")
    return members.join(per_member, "customer_id", "left").select(
        "customer_id", "join_date",
        F.coalesce(F.col("total_spent").cast("double"), zero).alias("total_spent"),
        F.coalesce(F.col("visit_days"), F.lit(0).cast("bigint")).alias("visit_days"),
        F.coalesce(F.col("spent_before").cast("double"), zero).alias("spent_before"),
        F.coalesce(F.col("promo_points").cast("double"), zero).alias("promo_points"),
    )


def _daily_membership(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """``sales_with_membership`` with repeated sales of a day as one row and their number in ``copies``."""
    daily = _priced(_daily(sales), menu).join(members.select("customer_id", "join_date"), "customer_id", "left")
    member = F.when(F.col("order_date") >= F.col("join_date"), F.lit("Y")).otherwise(F.lit("N"))
    return daily.select(
        "customer_id", "order_date", "product_name", F.col("price").cast("double").alias("price"),
        member.alias("member"), "copies",
    )


def sales_with_membership(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """Every priced sale with product name, price and ``member``: 'Y' when the
    customer had joined the loyalty scheme by the sale date, else 'N'."""
    return expand_copies(_daily_membership(sales, menu, members), "copies")


def member_purchase_ranking(sales: DataFrame, menu: DataFrame, members: DataFrame) -> DataFrame:
    """``sales_with_membership`` plus ``ranking``: for member sales, the dense
    rank of the sale date among that member's member-period purchase days
    (sales on one day share a rank); NULL for sales before joining.

    The rank is computed on distinct (customer, day) pairs, so a window holds
    at most one row per calendar day of one customer, however many sales.
    Repeated sales are joined as one row and expanded last.
    """
    flagged = _daily_membership(sales, menu, members)
    days = flagged.where(F.col("member") == "Y").select("customer_id", "order_date").distinct()
    ranked = days.withColumn(
        "ranking", F.dense_rank().over(Window.partitionBy("customer_id").orderBy("order_date")).cast("bigint")
    )
    rows = flagged.join(ranked, ["customer_id", "order_date"], "left").select(
        "customer_id", "order_date", "product_name", "price", "member",
        F.when(F.col("member") == "Y", F.col("ranking")).alias("ranking"), "copies",
    )
    return expand_copies(rows, "copies")


# ---- jobs: read the source tables under ``tables_dir`` and run one analysis ----

def run_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return customer_spend(t.dish_sales, t.menu)


def run_visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_days(Tables(spark, tables_dir).dish_sales)


def run_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return first_purchase(t.dish_sales, t.menu)


def run_top_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_product(t.dish_sales, t.menu)


def run_favourite_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return favourite_product(t.dish_sales, t.menu)


def run_first_purchase_as_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return first_purchase_as_member(t.dish_sales, t.members, t.menu)


def run_last_purchase_before_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return last_purchase_before_member(t.dish_sales, t.members, t.menu)


def run_spend_before_member(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return spend_before_member(t.dish_sales, t.members, t.menu)


def run_loyalty_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return loyalty_points(t.dish_sales, t.menu)


def run_promo_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return promo_points(t.dish_sales, t.members, t.menu)


def run_promo_points_seven_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return promo_points_seven_days(t.dish_sales, t.members, t.menu)


def run_loyalty_member_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return loyalty_member_summary(t.dish_sales, t.menu, t.members)


def run_sales_with_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return sales_with_membership(t.dish_sales, t.menu, t.members)


def run_member_purchase_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return member_purchase_ranking(t.dish_sales, t.menu, t.members)


# ---- reference SQL (DuckDB dialect) stating each result over the source tables ----

CUSTOMER_SPEND_SQL = """
SELECT s.customer_id, CAST(SUM(m.price) AS DOUBLE) AS total_spent
FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""

VISIT_DAYS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS visit_days
FROM dish_sales GROUP BY customer_id
"""

FIRST_PURCHASE_SQL = """
WITH j AS (SELECT s.customer_id, s.order_date, m.product_name
           FROM dish_sales s JOIN menu m ON s.product_id = m.product_id),
f AS (SELECT customer_id, MIN(order_date) AS d FROM j GROUP BY customer_id)
SELECT j.customer_id, j.product_name FROM j JOIN f ON j.customer_id = f.customer_id AND j.order_date = f.d
"""

TOP_PRODUCT_SQL = """
SELECT m.product_name, COUNT(*) AS purchases
FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY m.product_name ORDER BY purchases DESC, m.product_name LIMIT 1
"""

FAVOURITE_PRODUCT_SQL = """
WITH c AS (SELECT s.customer_id, m.product_name, COUNT(*) AS purchases
           FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
           GROUP BY s.customer_id, m.product_name)
SELECT customer_id, product_name, purchases
FROM (SELECT *, MAX(purchases) OVER (PARTITION BY customer_id) AS best FROM c) t
WHERE purchases = best
"""

FIRST_PURCHASE_AS_MEMBER_SQL = """
WITH e AS (SELECT s.customer_id, s.product_id, s.order_date, b.join_date
           FROM dish_sales s JOIN members b ON s.customer_id = b.customer_id
           WHERE s.order_date >= b.join_date),
f AS (SELECT customer_id, MIN(order_date) AS d FROM e GROUP BY customer_id)
SELECT e.customer_id, e.product_id, e.order_date, e.join_date, m.product_name,
       CAST(m.price AS DOUBLE) AS price
FROM e JOIN f ON e.customer_id = f.customer_id AND e.order_date = f.d
JOIN menu m ON e.product_id = m.product_id
"""

LAST_PURCHASE_BEFORE_MEMBER_SQL = """
WITH e AS (SELECT s.customer_id, s.product_id, s.order_date, b.join_date
           FROM dish_sales s JOIN members b ON s.customer_id = b.customer_id
           WHERE s.order_date < b.join_date),
f AS (SELECT customer_id, MAX(order_date) AS d FROM e GROUP BY customer_id)
SELECT e.customer_id, e.product_id, e.order_date, e.join_date, m.product_name,
       CAST(m.price AS DOUBLE) AS price
FROM e JOIN f ON e.customer_id = f.customer_id AND e.order_date = f.d
JOIN menu m ON e.product_id = m.product_id
"""

SPEND_BEFORE_MEMBER_SQL = """
SELECT s.customer_id, CAST(SUM(m.price) AS DOUBLE) AS money_spent, COUNT(*) AS items
FROM dish_sales s JOIN members b ON s.customer_id = b.customer_id
JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date < b.join_date
GROUP BY s.customer_id
"""

LOYALTY_POINTS_SQL = """
SELECT s.customer_id,
       CAST(SUM(CASE WHEN m.product_name = 'sushi' THEN m.price * 10 * 2 ELSE m.price * 10 END) AS DOUBLE) AS points
FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
GROUP BY s.customer_id
"""

_PROMO_SQL = """
SELECT s.customer_id,
       CAST(SUM(CASE WHEN s.order_date BETWEEN b.join_date AND b.join_date + {last_day} THEN m.price * 20
                     WHEN m.product_name = 'sushi' THEN m.price * 20
                     ELSE m.price * 10 END) AS DOUBLE) AS points
FROM dish_sales s JOIN members b ON s.customer_id = b.customer_id
JOIN menu m ON s.product_id = m.product_id
WHERE s.order_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'
GROUP BY s.customer_id
"""
PROMO_POINTS_SQL = _PROMO_SQL.format(last_day=7)
PROMO_POINTS_SEVEN_DAYS_SQL = _PROMO_SQL.format(last_day=6)

LOYALTY_MEMBER_SUMMARY_SQL = """
WITH j AS (SELECT s.customer_id, s.order_date, m.product_name, m.price
           FROM dish_sales s LEFT JOIN menu m ON s.product_id = m.product_id),
a AS (SELECT b.customer_id,
             SUM(j.price) AS total_spent,
             COUNT(DISTINCT j.order_date) AS visit_days,
             SUM(CASE WHEN j.order_date < b.join_date THEN j.price END) AS spent_before,
             SUM(CASE WHEN j.order_date BETWEEN DATE '2021-01-01' AND DATE '2021-01-31' THEN
                   CASE WHEN j.order_date BETWEEN b.join_date AND b.join_date + 7 THEN j.price * 20
                        WHEN j.product_name = 'sushi' THEN j.price * 20
                        ELSE j.price * 10 END END) AS promo_points
      FROM members b JOIN j ON j.customer_id = b.customer_id
      GROUP BY b.customer_id)
SELECT b.customer_id, b.join_date,
       COALESCE(CAST(a.total_spent AS DOUBLE), 0) AS total_spent,
       COALESCE(a.visit_days, 0) AS visit_days,
       COALESCE(CAST(a.spent_before AS DOUBLE), 0) AS spent_before,
       COALESCE(CAST(a.promo_points AS DOUBLE), 0) AS promo_points
FROM members b LEFT JOIN a ON a.customer_id = b.customer_id
"""

SALES_WITH_MEMBERSHIP_SQL = """
SELECT s.customer_id, s.order_date, m.product_name, CAST(m.price AS DOUBLE) AS price,
       CASE WHEN s.order_date >= b.join_date THEN 'Y' ELSE 'N' END AS member
FROM dish_sales s JOIN menu m ON s.product_id = m.product_id
LEFT JOIN members b ON b.customer_id = s.customer_id
"""

MEMBER_PURCHASE_RANKING_SQL = f"""
WITH f AS ({SALES_WITH_MEMBERSHIP_SQL}),
d AS (SELECT customer_id, order_date, dense_rank() OVER (PARTITION BY customer_id ORDER BY order_date) AS ranking
      FROM (SELECT DISTINCT customer_id, order_date FROM f WHERE member = 'Y') x)
SELECT f.customer_id, f.order_date, f.product_name, f.price, f.member,
       CASE WHEN f.member = 'Y' THEN d.ranking END AS ranking
FROM f LEFT JOIN d ON d.customer_id = f.customer_id AND d.order_date = f.order_date
"""
