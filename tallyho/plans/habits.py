"""How customers order: orders in quick succession, and extras chosen together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.text import id_list, is_present
from tallyho.operators.sessions import with_session_start
from tallyho.sources.sinks import checkpoint_root
from tallyho.sources.tables import Tables

SESSION_GAP_SECONDS = 30 * 60
MIN_SHARE = 0.01


def ordering_sessions(customer_orders: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Runs of orders by one customer, each less than ``gap_seconds`` after the one before."""
    lines = customer_orders.groupBy("customer_id", "order_id", "order_time").agg(F.count(F.lit(1)).alias("pizzas"))
    sessions = with_session_start(lines, "customer_id", "order_time", gap_seconds)
    return sessions.groupBy("customer_id", "session_start").agg(
        F.max("order_time").alias("session_end"), F.count_distinct("order_id").alias("orders"), F.sum("pizzas").alias("pizzas")
    )


def topping_sets(customer_orders: DataFrame, toppings: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Sets of two or more extras found together on at least ``min_share`` of the pizzas with
    extras, and how much more often than chance (``lift``).

    Sets grow by one topping at a time, and only frequent sets grow on, since no set is more
    frequent than its parts. Pizzas with the same extras are counted together throughout.
    """
    checkpoint_root(customer_orders.sparkSession)
    known = toppings.agg(F.collect_set("topping_id")).scalar()
    texts = customer_orders.where(is_present("extras")).groupBy("extras").agg(F.count(F.lit(1)).alias("n"))
    extras = texts.select(F.array_intersect(F.array_sort(id_list("extras")), known).alias("extras"), "n")
    pizzas = extras.where(F.size("extras") > 0).groupBy("extras").agg(F.sum("n").alias("n")).checkpoint()
    base = pizzas.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]

    def frequent(grown: DataFrame) -> DataFrame:
        counts = grown.groupBy("chosen").agg(F.sum("n").alias("pizzas"))
        return counts.withColumn("share", F.col("pizzas") / F.lit(base)).where(F.col("share") >= min_share).checkpoint()

    grown = pizzas.select("n", "extras", F.explode("extras").alias("one")).select("n", "extras", F.array("one").alias("chosen"))
    singles = level = frequent(grown)
    found = singles.limit(0)
    while not level.isEmpty():
        kept = grown.join(level.select("chosen"), "chosen", "left_semi")
        later = F.filter("extras", lambda one: one > F.element_at("chosen", -1))
        grown = kept.select("n", "extras", "chosen", F.explode(later).alias("one")).select("n", "extras", F.concat("chosen", F.array("one")).alias("chosen"))
        level = frequent(grown)
        found = found.union(level)

    # at most 1 / min_share times the mean number of extras are frequent alone
    shares = singles.agg(F.map_from_entries(F.collect_list(F.struct(F.col("chosen")[0], "share")))).scalar()
    names = toppings.agg(F.map_from_entries(F.collect_list(F.struct("topping_id", "topping_name")))).scalar()
    by_chance = F.aggregate("chosen", F.lit(1.0), lambda product, one: product * F.element_at("shares", one))
    return found.select("*", shares.alias("shares"), names.alias("names")).select(
        F.array_join(F.col("chosen").cast("array<string>"), ", ").alias("topping_ids"),
        F.array_join(F.transform("chosen", lambda one: F.element_at("names", one)), ", ").alias("topping_names"),
        "pizzas", "share", (F.col("share") / by_chance).alias("lift"),
    )


# ---- jobs ----

def run_ordering_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering_sessions(Tables(spark, tables_dir).customer_orders)


def run_topping_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return topping_sets(t.customer_orders, t.pizza_toppings)


# ---- reference SQL (DuckDB dialect) ----

ORDERING_SESSIONS_SQL = """
WITH g AS (SELECT *, order_time - lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time) AS gap FROM customer_orders),
s AS (SELECT *, COUNT(*) FILTER (WHERE gap IS NULL OR gap >= INTERVAL 30 MINUTE)
                OVER (PARTITION BY customer_id ORDER BY order_time RANGE UNBOUNDED PRECEDING) AS place FROM g)
SELECT customer_id, MIN(order_time) AS session_start, MAX(order_time) AS session_end,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS pizzas
FROM s GROUP BY customer_id, place
"""

# every subset of every pizza's extras, without pruning
TOPPING_SETS_SQL = """
WITH RECURSIVE lines AS (SELECT row_number() OVER () AS line, extras FROM customer_orders WHERE extras NOT IN ('', 'null')),
ids AS (SELECT DISTINCT line, TRY_CAST(trim(unnest(string_split(extras, ','))) AS INTEGER) AS topping_id FROM lines),
known AS (SELECT line, list(topping_id ORDER BY topping_id) AS extras FROM ids JOIN pizza_toppings USING (topping_id) GROUP BY line),
pizzas AS (SELECT extras, COUNT(*) AS n FROM known GROUP BY extras),
sets AS (SELECT extras, n, [one] AS chosen FROM (SELECT extras, n, unnest(extras) AS one FROM pizzas) a
         UNION ALL
         SELECT extras, n, list_append(chosen, one) FROM (SELECT *, unnest(extras) AS one FROM sets) b WHERE one > chosen[-1]),
counts AS (SELECT chosen, CAST(SUM(n) AS BIGINT) AS pizzas, SUM(n) / (SELECT SUM(n) FROM pizzas) AS share FROM sets GROUP BY chosen),
parts AS (SELECT *, unnest(chosen) AS one FROM counts WHERE len(chosen) > 1 AND share >= 0.01)
SELECT array_to_string(p.chosen, ', ') AS topping_ids, string_agg(t.topping_name, ', ' ORDER BY t.topping_id) AS topping_names,
       p.pizzas, p.share, p.share / product(s.share) AS lift
FROM parts p JOIN counts s ON s.chosen = [p.one] JOIN pizza_toppings t ON t.topping_id = p.one GROUP BY p.chosen, p.pizzas, p.share
"""
