"""Properties that must hold whatever the data: partitioning independence, totals that add up."""

import datetime as dt

from pyspark.sql import functions as F

from tallyho.plans import allocation, billing, ingredients, orders, subscriptions
from tallyho.sources.tables import Tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_repartitioning_changes_no_result(spark, sf001):
    t = Tables(spark, sf001)
    shuffled_subs = t.subscriptions.repartition(7)
    assert _rows(billing.payment_schedule(t.subscriptions, t.plans)) == \
        _rows(billing.payment_schedule(shuffled_subs, t.plans))
    assert _rows(subscriptions.plan_path_counts(t.subscriptions, t.plans)) == \
        _rows(subscriptions.plan_path_counts(shuffled_subs, t.plans))
    nodes = t.customer_nodes
    assert _rows(allocation.node_stay_days(nodes)) == _rows(allocation.node_stay_days(nodes.repartition(5)))
    lines = t.customer_orders
    assert _rows(orders.clean_order_lines(lines)) == _rows(orders.clean_order_lines(lines.repartition(9)))


def test_changes_by_customer_adds_up_to_delivered_lines(spark, sf001):
    t = Tables(spark, sf001)
    per_customer = orders.changes_by_customer(t.customer_orders, t.runner_orders).agg(
        F.sum(F.col("no_change") + F.col("atleast_1_change"))).first()[0]
    weights = orders.delivered_lines(t.customer_orders.select("order_id"), t.runner_orders).agg(
        F.sum("deliveries")).first()[0]
    assert per_customer == weights


def test_plan_snapshot_counts_each_started_customer_once(spark, sf001):
    t = Tables(spark, sf001)
    as_of = dt.date(2021, 6, 30)
    snap = subscriptions.plan_snapshot(t.subscriptions, t.plans, as_of=as_of)
    started = subscriptions.history(t.subscriptions.where(F.col("start_date") <= F.lit(as_of)), t.plans) \
        .select("customer_id").distinct().count()
    assert snap.agg(F.sum("customers")).first()[0] == started


def test_one_label_and_one_ingredient_list_per_known_line(spark, sf001):
    t = Tables(spark, sf001)
    known = t.customer_orders.join(t.pizzas.select("pizza_id"), "pizza_id").count()
    labels = ingredients.order_item_labels(t.customer_orders, t.pizzas, t.pizza_toppings)
    lists = ingredients.ingredient_list(t.customer_orders, t.pizzas, t.pizza_toppings)
    assert labels.count() == lists.count() == known
    assert labels.select("row_number_order").distinct().count() == known
