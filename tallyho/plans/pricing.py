"""Pizza revenue: fixed prices, extra-topping fees and runner pay per km.

A line's price is ``premium_price`` when its pizza_name is exactly
``premium_name`` and ``default_price`` otherwise; lines of unknown pizzas
drop out. Revenue counts a line once per matching dispatch row, as the
delivered-line metrics do.

Scale notes. Lines are reduced to one row per order (line count and price
sum, plus fees) with a partial aggregate before they meet the dispatch rows,
so the join moves one row per order instead of one per pizza.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.text import id_tokens, is_present, parse_distance_km
from tallyho.plans.orders import deliveries, successes_per_order
from tallyho.sources.tables import Tables

PREMIUM_NAME = "Meatlovers"
PREMIUM_PRICE = 12
DEFAULT_PRICE = 10
EXTRA_FEE = 1
PER_KM = Decimal("0.30")


def priced_lines(customer_orders: DataFrame, pizzas: DataFrame,
                 premium_name: str = PREMIUM_NAME, premium_price: int = PREMIUM_PRICE,
                 default_price: int = DEFAULT_PRICE) -> DataFrame:
    """Lines of known pizzas with their fixed price."""
    p = pizzas.select(
        "pizza_id",
        F.when(F.col("pizza_name") == F.lit(premium_name), F.lit(premium_price))
        .otherwise(F.lit(default_price)).cast("bigint").alias("price"),
    )
    return customer_orders.join(p, "pizza_id")


def _delivered_revenue(lines: DataFrame, runner_orders: DataFrame, line_value) -> DataFrame:
    per_order = lines.groupBy("order_id").agg(F.sum(line_value).alias("value"))
    j = per_order.join(successes_per_order(runner_orders), "order_id")
    return j.agg(F.coalesce(F.sum(F.col("value") * F.col("deliveries")), F.lit(0)).cast("bigint").alias("revenue"))


def gross_revenue(customer_orders: DataFrame, runner_orders: DataFrame, pizzas: DataFrame, **prices) -> DataFrame:
    """Fixed-price revenue over delivered lines, no charge for changes or delivery."""
    return _delivered_revenue(priced_lines(customer_orders, pizzas, **prices), runner_orders, F.col("price"))


def revenue_with_extras(customer_orders: DataFrame, runner_orders: DataFrame, pizzas: DataFrame,
                        extra_fee: int = EXTRA_FEE, **prices) -> DataFrame:
    """Delivered revenue plus ``extra_fee`` per extra, the number of extras read
    from the text length as floor(length / 3) + 1 (so '10, 11' counts 3)."""
    fee = F.when(is_present("extras"), F.lit(extra_fee) * (F.floor(F.length("extras") / F.lit(3)) + F.lit(1))) \
        .otherwise(F.lit(0))
    return _delivered_revenue(priced_lines(customer_orders, pizzas, **prices), runner_orders, F.col("price") + fee)


def revenue_with_counted_extras(customer_orders: DataFrame, runner_orders: DataFrame, pizzas: DataFrame,
                                extra_fee: int = EXTRA_FEE, **prices) -> DataFrame:
    """Delivered revenue plus ``extra_fee`` for each extra id actually listed."""
    fee = F.lit(extra_fee) * F.size(id_tokens("extras"))
    return _delivered_revenue(priced_lines(customer_orders, pizzas, **prices), runner_orders, F.col("price") + fee)


def _trips_with_distance(runner_orders: DataFrame) -> DataFrame:
    d = deliveries(runner_orders).select("order_id", parse_distance_km("distance").alias("distance"))
    return d.where(F.col("distance").isNotNull())


def _per_order_prices(customer_orders: DataFrame, pizzas: DataFrame, **prices) -> DataFrame:
    return priced_lines(customer_orders, pizzas, **prices).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("price_sum")
    )


def net_revenue(customer_orders: DataFrame, runner_orders: DataFrame, pizzas: DataFrame,
                per_km: Decimal = PER_KM, **prices) -> DataFrame:
    """Revenue less runner pay, paying each trip's distance once per pizza."""
    j = _per_order_prices(customer_orders, pizzas, **prices).join(_trips_with_distance(runner_orders), "order_id")
    term = F.col("price_sum") - F.col("n") * F.col("distance") * F.lit(per_km)
    return j.agg(F.sum(term).cast("double").alias("net_revenue"))


def net_revenue_per_trip(customer_orders: DataFrame, runner_orders: DataFrame, pizzas: DataFrame,
                         per_km: Decimal = PER_KM, **prices) -> DataFrame:
    """Revenue less runner pay, paying each trip's distance once."""
    j = _per_order_prices(customer_orders, pizzas, **prices).join(_trips_with_distance(runner_orders), "order_id")
    term = F.col("price_sum") - F.col("distance") * F.lit(per_km)
    return j.agg(F.sum(term).cast("double").alias("net_revenue"))


# ---- jobs ----

def run_gross_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return gross_revenue(t.customer_orders, t.runner_orders, t.pizzas)


def run_revenue_with_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return revenue_with_extras(t.customer_orders, t.runner_orders, t.pizzas)


def run_revenue_with_counted_extras(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return revenue_with_counted_extras(t.customer_orders, t.runner_orders, t.pizzas)


def run_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return net_revenue(t.customer_orders, t.runner_orders, t.pizzas)


def run_net_revenue_per_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return net_revenue_per_trip(t.customer_orders, t.runner_orders, t.pizzas)


# ---- reference SQL (DuckDB dialect) ----

_PRICED = """
pl AS (SELECT c.*, CASE WHEN p.pizza_name = 'Meatlovers' THEN 12 ELSE 10 END AS price
       FROM customer_orders c JOIN pizzas p ON p.pizza_id = c.pizza_id),
dd AS (SELECT DISTINCT * FROM runner_orders)
"""

GROSS_REVENUE_SQL = f"""
WITH {_PRICED}
SELECT CAST(COALESCE(SUM(pl.price), 0) AS BIGINT) AS revenue
FROM pl JOIN dd ON dd.order_id = pl.order_id
WHERE dd.cancellation IS NULL OR NOT contains(dd.cancellation, 'Cancel')
"""

REVENUE_WITH_EXTRAS_SQL = f"""
WITH {_PRICED}
SELECT CAST(COALESCE(SUM(pl.price + CASE WHEN pl.extras IS NULL OR pl.extras IN ('', 'null') THEN 0
                                         ELSE length(pl.extras) // 3 + 1 END), 0) AS BIGINT) AS revenue
FROM pl JOIN dd ON dd.order_id = pl.order_id
WHERE dd.cancellation IS NULL OR NOT contains(dd.cancellation, 'Cancel')
"""

REVENUE_WITH_COUNTED_EXTRAS_SQL = f"""
WITH {_PRICED}
SELECT CAST(COALESCE(SUM(pl.price + CASE WHEN pl.extras IS NULL OR pl.extras IN ('', 'null') THEN 0
       ELSE len(list_filter(list_transform(string_split(pl.extras, ','), lambda t: trim(t)), lambda t: t <> '')) END), 0)
       AS BIGINT) AS revenue
FROM pl JOIN dd ON dd.order_id = pl.order_id
WHERE dd.cancellation IS NULL OR NOT contains(dd.cancellation, 'Cancel')
"""

_TRIPS = """
tr AS (SELECT order_id,
              TRY_CAST(trim(regexp_replace(CASE WHEN distance IN ('', 'null') THEN NULL ELSE distance END,
                                           '[a-z]', '', 'g')) AS DECIMAL(12,2)) AS distance
       FROM dd)
"""

NET_REVENUE_SQL = f"""
WITH {_PRICED}, {_TRIPS}
SELECT CAST(SUM(pl.price - tr.distance * 0.30) AS DOUBLE) AS net_revenue
FROM pl JOIN tr ON tr.order_id = pl.order_id WHERE tr.distance IS NOT NULL
"""

NET_REVENUE_PER_TRIP_SQL = f"""
WITH {_PRICED}, {_TRIPS},
po AS (SELECT order_id, SUM(price) AS price_sum FROM pl GROUP BY order_id)
SELECT CAST(SUM(po.price_sum - tr.distance * 0.30) AS DOUBLE) AS net_revenue
FROM po JOIN tr ON tr.order_id = po.order_id WHERE tr.distance IS NOT NULL
"""
