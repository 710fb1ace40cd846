"""Ingredients: recipes, popular modifiers, order-item labels and topping usage.

A list field (``exclusions``, ``extras``, ``toppings``) is missing when NULL,
'' or 'null'; otherwise its ids are the comma-separated tokens, trimmed, with
empty tokens ignored, in list order. Ids absent from ``pizza_toppings`` are
ignored wherever a name is needed.

Scale notes. Labels are built in each line's own projection: pizzas are
broadcast, and topping names are looked up in one map. Lines therefore never
shuffle for their labels, however often one combination is ordered. Counts of
toppings run once per distinct combination, weighed by its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.text import id_list, is_present
from tallyho.operators.ranking import top_k
from tallyho.plans.orders import clean_lines, number_lines, successes_per_order
from tallyho.sources.tables import Tables

COMBO = ("pizza_id", "exclusions", "extras")


def _names_by_id(toppings: DataFrame) -> Column:
    """The topping list as one map value, to be used in any projection."""
    entries = F.collect_list(F.struct("topping_id", "topping_name"))
    return toppings.agg(F.map_from_entries(entries)).scalar()


def _known_names(ids: Column, names: Column) -> Column:
    """Names of the known ids of a list, in list order."""
    return F.filter(F.transform(ids, lambda i: F.try_element_at(names, i)), lambda name: name.isNotNull())


def _multiset_ids(recipe: str, exclusions: str, extras: str) -> Column:
    """Recipe ids with every excluded id removed, then every extra id appended."""

    def without(excluded: Column) -> Column:
        return F.filter(id_list(recipe), lambda x: ~F.coalesce(F.array_contains(excluded, x), F.lit(False)))

    # as the one element of an array, the exclusions are parsed once and not for every topping
    return F.concat(F.flatten(F.transform(F.array(id_list(exclusions)), without)), id_list(extras))


def standard_ingredients(pizzas: DataFrame, toppings: DataFrame) -> DataFrame:
    """Each pizza's recipe topping names, sorted by code point and joined by ', '."""
    ex = pizzas.select("pizza_id", F.explode(id_list("toppings")).alias("topping_id"))
    names = ex.join(toppings, "topping_id").groupBy("pizza_id").agg(
        F.array_join(F.array_sort(F.collect_list("topping_name")), ", ").alias("ingredients")
    )
    return pizzas.select("pizza_id", "pizza_name").join(names, "pizza_id", "left").select(
        "pizza_id", "pizza_name", F.coalesce("ingredients", F.lit("")).alias("ingredients")
    )


def _top_modifier(customer_orders: DataFrame, toppings: DataFrame, list_col: str, k: int) -> DataFrame:
    # Identical list texts collapse map-side before any id is parsed.
    texts = customer_orders.where(is_present(list_col)).groupBy(list_col).agg(F.count(F.lit(1)).alias("n"))
    ids = texts.select(F.explode(id_list(list_col)).alias("topping_id"), "n")
    counts = ids.join(toppings, "topping_id").groupBy("topping_id", "topping_name").agg(
        F.sum("n").cast("bigint").alias("cnt")
    )
    best = top_k(counts, k, [F.desc("cnt"), F.asc("topping_name"), F.asc("topping_id")])
    return best.select("topping_name", "cnt")


def top_extra(customer_orders: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most often added extra toppings."""
    return _top_modifier(customer_orders, toppings, "extras", k)


def top_exclusion(customer_orders: DataFrame, toppings: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` most often excluded toppings."""
    return _top_modifier(customer_orders, toppings, "exclusions", k)


def modifier_labels(customer_orders: DataFrame, pizzas: DataFrame, toppings: DataFrame) -> DataFrame:
    """One label per (extra, exclusion) pair of each line:
    '<pizza>[ include <extra>][ exclude <exclusion>]'. A missing list acts as
    the single unknown id 0; unknown ids omit their clause."""
    names = _names_by_id(toppings)

    def ids_or_zero(c: str) -> Column:
        return F.when(F.col(c).isNull(), F.array(F.lit(0))).otherwise(id_list(c))

    pairs = (
        clean_lines(customer_orders).join(pizzas.select("pizza_id", "pizza_name"), "pizza_id")
        .withColumn("extra_id", F.explode(ids_or_zero("extras")))
        .withColumn("excl_id", F.explode(ids_or_zero("exclusions")))
    )
    # a clause with an unknown name is NULL, which concat_ws leaves out
    label = F.concat_ws(
        "",
        F.col("pizza_name"),
        F.concat(F.lit(" include "), F.try_element_at(names, F.col("extra_id"))),
        F.concat(F.lit(" exclude "), F.try_element_at(names, F.col("excl_id"))),
    )
    return pairs.select("order_id", label.alias("label"))


def order_item_labels(customer_orders: DataFrame, pizzas: DataFrame, toppings: DataFrame) -> DataFrame:
    """One label per line: '<pizza>[ - Exclude a, b][ - Extra c, d]', names in list order."""
    lines = number_lines(clean_lines(customer_orders)).join(pizzas.select("pizza_id", "pizza_name"), "pizza_id")
    lines = lines.withColumn("names", _names_by_id(toppings))

    def clause(c: str, title: str) -> Column:
        known = _known_names(id_list(c), F.col("names"))
        return F.when(F.size(known) > 0, F.concat(F.lit(title), F.array_join(known, ", ")))

    label = F.concat_ws("", F.col("pizza_name"), clause("exclusions", " - Exclude "), clause("extras", " - Extra "))
    return lines.select("row_number_order", "order_id", label.alias("label"))


def ingredient_list(customer_orders: DataFrame, pizzas: DataFrame, toppings: DataFrame) -> DataFrame:
    """Per line: '<pizza>: ' then its ingredient names sorted by code point, each
    prefixed 'Nx' when it occurs N >= 2 times."""
    lines = number_lines(clean_lines(customer_orders)).join(pizzas, "pizza_id")
    lines = lines.withColumn("names", _names_by_id(toppings))
    used = _known_names(_multiset_ids("toppings", "exclusions", "extras"), F.col("names"))
    named = lines.select("row_number_order", "order_id", "pizza_name", used.alias("used"))

    def item(name: Column) -> Column:
        n = F.size(F.filter("used", lambda other: other == name))
        return F.when(n >= 2, F.concat(n.cast("string"), F.lit("x"), name)).otherwise(name)

    items = F.array_join(F.transform(F.array_sort(F.array_distinct("used")), item), ", ")
    return named.select("row_number_order", "order_id", F.concat("pizza_name", F.lit(": "), items).alias("label"))


def ingredient_usage(customer_orders: DataFrame, runner_orders: DataFrame,
                     pizzas: DataFrame, toppings: DataFrame) -> DataFrame:
    """Total use of each topping over delivered lines, most used first."""
    lines = clean_lines(customer_orders).select("order_id", *COMBO)
    delivered = lines.join(successes_per_order(runner_orders), "order_id")
    weights = delivered.groupBy(*COMBO).agg(F.sum("deliveries").alias("w"))
    combos = weights.join(pizzas.select("pizza_id", "toppings"), "pizza_id")
    ids = combos.select("w", F.explode(_multiset_ids("toppings", "exclusions", "extras")).alias("topping_id"))
    used = ids.join(toppings.select("topping_id", "topping_name"), "topping_id")
    totals = used.groupBy("topping_name").agg(F.sum("w").cast("bigint").alias("quantity"))
    return totals.orderBy(F.desc("quantity"), F.asc("topping_name"))


# ---- jobs ----

def run_standard_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return standard_ingredients(t.pizzas, t.pizza_toppings)


def run_top_extra(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_extra(t.customer_orders, t.pizza_toppings)


def run_top_exclusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_exclusion(t.customer_orders, t.pizza_toppings)


def run_modifier_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return modifier_labels(t.customer_orders, t.pizzas, t.pizza_toppings)


def run_order_item_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return order_item_labels(t.customer_orders, t.pizzas, t.pizza_toppings)


def run_ingredient_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingredient_list(t.customer_orders, t.pizzas, t.pizza_toppings)


def run_ingredient_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ingredient_usage(t.customer_orders, t.runner_orders, t.pizzas, t.pizza_toppings)


# ---- reference SQL (DuckDB dialect) ----

def _ids_sql(x: str) -> str:
    """DuckDB expression: the parsed id list of text column ``x`` (empty when missing)."""
    return (
        f"(CASE WHEN {x} IS NULL OR {x} IN ('', 'null') THEN []::INTEGER[] ELSE "
        f"list_transform(list_filter(list_transform(string_split({x}, ','), lambda t: trim(t)), lambda t: t <> ''), "
        f"lambda t: TRY_CAST(t AS INTEGER)) END)"
    )


# Topping id -> name as one map value, cross-joined in as ``tm.m``.
_TOPPING_MAP_CTE = "tm AS (SELECT map(list(topping_id), list(topping_name)) AS m FROM pizza_toppings)"
_TOPPING_MAP = "tm.m"

STANDARD_INGREDIENTS_SQL = f"""
WITH e AS (SELECT pizza_id, unnest({_ids_sql('toppings')}) AS topping_id FROM pizzas),
n AS (SELECT e.pizza_id, list_sort(list(t.topping_name)) AS names
      FROM e JOIN pizza_toppings t ON t.topping_id = e.topping_id GROUP BY e.pizza_id)
SELECT p.pizza_id, p.pizza_name, COALESCE(array_to_string(n.names, ', '), '') AS ingredients
FROM pizzas p LEFT JOIN n ON n.pizza_id = p.pizza_id
"""

_TOP_SQL = """
WITH e AS (SELECT unnest({ids}) AS topping_id FROM customer_orders)
SELECT t.topping_name, COUNT(*) AS cnt FROM e JOIN pizza_toppings t ON t.topping_id = e.topping_id
GROUP BY t.topping_id, t.topping_name ORDER BY cnt DESC, t.topping_name, t.topping_id LIMIT 1
"""
TOP_EXTRA_SQL = _TOP_SQL.format(ids=_ids_sql("extras"))
TOP_EXCLUSION_SQL = _TOP_SQL.format(ids=_ids_sql("exclusions"))

MODIFIER_LABELS_SQL = f"""
WITH l AS (SELECT c.order_id, p.pizza_name,
                  CASE WHEN c.extras IS NULL OR c.extras IN ('', 'null') THEN [0] ELSE {_ids_sql('c.extras')} END AS ex,
                  CASE WHEN c.exclusions IS NULL OR c.exclusions IN ('', 'null') THEN [0]
                       ELSE {_ids_sql('c.exclusions')} END AS xc
           FROM customer_orders c JOIN pizzas p ON p.pizza_id = c.pizza_id),
a AS (SELECT order_id, pizza_name, unnest(ex) AS e, xc FROM l),
b AS (SELECT order_id, pizza_name, e, unnest(xc) AS x FROM a)
SELECT b.order_id,
       b.pizza_name || COALESCE(' include ' || te.topping_name, '') || COALESCE(' exclude ' || tx.topping_name, '') AS label
FROM b LEFT JOIN pizza_toppings te ON te.topping_id = b.e LEFT JOIN pizza_toppings tx ON tx.topping_id = b.x
"""

_NUMBERED_LINES = """
SELECT row_number() OVER (ORDER BY order_id ASC NULLS LAST, customer_id ASC NULLS LAST,
         pizza_id ASC NULLS LAST, exclusions ASC NULLS LAST, extras ASC NULLS LAST,
         order_time ASC NULLS LAST) AS row_number_order, *
FROM (SELECT order_id, customer_id, pizza_id,
             CASE WHEN exclusions IN ('', 'null') THEN NULL ELSE exclusions END AS exclusions,
             CASE WHEN extras IN ('', 'null') THEN NULL ELSE extras END AS extras,
             order_time
      FROM customer_orders) c
"""

ORDER_ITEM_LABELS_SQL = f"""
WITH n AS ({_NUMBERED_LINES}), {_TOPPING_MAP_CTE},
l AS (SELECT n.row_number_order, n.order_id, p.pizza_name,
             list_filter(list_transform({_ids_sql('n.exclusions')}, lambda i: {_TOPPING_MAP}[i]), lambda s: s IS NOT NULL) AS xn,
             list_filter(list_transform({_ids_sql('n.extras')}, lambda i: {_TOPPING_MAP}[i]), lambda s: s IS NOT NULL) AS en
      FROM n JOIN pizzas p ON p.pizza_id = n.pizza_id CROSS JOIN tm)
SELECT row_number_order, order_id,
       pizza_name
       || CASE WHEN len(xn) > 0 THEN ' - Exclude ' || array_to_string(xn, ', ') ELSE '' END
       || CASE WHEN len(en) > 0 THEN ' - Extra ' || array_to_string(en, ', ') ELSE '' END AS label
FROM l
"""

# Multiset of ingredient names of a line: recipe minus excluded ids, plus extras.
_MULTISET = f"""
list_filter(list_transform(
  list_concat(list_filter({_ids_sql('p.toppings')},
                          lambda i: NOT COALESCE(list_contains({_ids_sql('{line}.exclusions')}, i), FALSE)),
              {_ids_sql('{line}.extras')}),
  lambda i: {_TOPPING_MAP}[i]), lambda s: s IS NOT NULL)
"""

INGREDIENT_LIST_SQL = f"""
WITH n AS ({_NUMBERED_LINES}), {_TOPPING_MAP_CTE},
l AS (SELECT n.row_number_order, n.order_id, p.pizza_name, {_MULTISET.format(line='n')} AS names
      FROM n JOIN pizzas p ON p.pizza_id = n.pizza_id CROSS JOIN tm),
u AS (SELECT row_number_order, unnest(names) AS name FROM l),
c AS (SELECT row_number_order, name, COUNT(*) AS k FROM u GROUP BY row_number_order, name),
s AS (SELECT row_number_order,
             string_agg(CASE WHEN k >= 2 THEN k || 'x' || name ELSE name END, ', ' ORDER BY name) AS items
      FROM c GROUP BY row_number_order)
SELECT l.row_number_order, l.order_id, l.pizza_name || ': ' || COALESCE(s.items, '') AS label
FROM l LEFT JOIN s ON s.row_number_order = l.row_number_order
"""

INGREDIENT_USAGE_SQL = f"""
WITH succ AS (SELECT order_id, COUNT(*) AS deliveries
              FROM (SELECT DISTINCT * FROM runner_orders) d
              WHERE cancellation IS NULL OR NOT contains(cancellation, 'Cancel')
              GROUP BY order_id), {_TOPPING_MAP_CTE},
l AS (SELECT s.deliveries, {_MULTISET.format(line='c')} AS names
      FROM customer_orders c JOIN succ s ON s.order_id = c.order_id JOIN pizzas p ON p.pizza_id = c.pizza_id
      CROSS JOIN tm),
u AS (SELECT deliveries, unnest(names) AS name FROM l)
SELECT name AS topping_name, CAST(SUM(deliveries) AS BIGINT) AS quantity FROM u
GROUP BY name ORDER BY quantity DESC, topping_name
"""
