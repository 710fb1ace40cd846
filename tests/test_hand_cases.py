"""Hand-worked cases on small made-up tables, with the odd rows real data carries."""

import datetime as dt
from decimal import Decimal

from tallyho.operators import sequence
from tallyho.plans import allocation, ingredients, loyalty, orders, pricing
from tallyho.sources.tables import SCHEMAS

T0 = dt.datetime(2021, 1, 4, 18, 0, 0)


def _df(spark, table, rows):
    return spark.createDataFrame(rows, SCHEMAS[table])


def _pizza_lookups(spark):
    # Made-up recipes and toppings (topping 9 appears twice in one recipe).
    pizzas = _df(spark, "pizzas", [(1, "Meatlovers", "1, 2, 3"), (2, "Garden", "4,5, 9, 9"), (3, "Plain", "")])
    toppings = _df(spark, "pizza_toppings", [(1, "Bacon"), (2, "Beef"), (3, "Salami"), (4, "Olives"),
                                             (5, "Basil"), (9, "Cheese")])
    return pizzas, toppings


def test_labels_and_ingredients(spark):
    pizzas, toppings = _pizza_lookups(spark)
    # Made-up order lines: missing-list spellings, an unknown id (77), a repeated extra,
    # an extra that is also excluded, a pizza type that does not exist (8).
    lines = _df(spark, "customer_orders", [
        (1, 10, 1, "null", "", T0),
        (1, 10, 1, "2", "1, 1", T0),
        (2, 11, 2, "9", "9,77", T0),
        (3, 12, 3, None, None, T0),
        (4, 13, 8, None, None, T0),
        (5, 14, 2, "4 , 5", "77", T0),
    ])
    labels = {r["row_number_order"]: (r["order_id"], r["label"])
              for r in ingredients.order_item_labels(lines, pizzas, toppings).collect()}
    # Within order 1, exclusions '2' sorts before the missing (NULL) list.
    assert labels == {
        1: (1, "Meatlovers - Exclude Beef - Extra Bacon, Bacon"),
        2: (1, "Meatlovers"),
        3: (2, "Garden - Exclude Cheese - Extra Cheese"),
        4: (3, "Plain"),
        6: (5, "Garden - Exclude Olives, Basil"),
    }
    lists = {r["row_number_order"]: r["label"] for r in ingredients.ingredient_list(lines, pizzas, toppings).collect()}
    assert lists == {
        1: "Meatlovers: 3xBacon, Salami",
        2: "Meatlovers: Bacon, Beef, Salami",
        3: "Garden: Basil, Cheese, Olives",
        4: "Plain: ",
        6: "Garden: 2xCheese",
    }
    pairs = sorted((r["order_id"], r["label"]) for r in ingredients.modifier_labels(lines, pizzas, toppings).collect())
    assert pairs == sorted([
        (1, "Meatlovers"),
        (1, "Meatlovers include Bacon exclude Beef"), (1, "Meatlovers include Bacon exclude Beef"),
        (2, "Garden include Cheese exclude Cheese"), (2, "Garden exclude Cheese"),
        (3, "Plain"),
        (5, "Garden exclude Olives"), (5, "Garden exclude Basil"),
    ])
    std = {r["pizza_id"]: r["ingredients"] for r in ingredients.standard_ingredients(pizzas, toppings).collect()}
    assert std == {1: "Bacon, Beef, Salami", 2: "Basil, Cheese, Cheese, Olives", 3: ""}


def test_delivered_line_weights_and_revenue(spark):
    pizzas, toppings = _pizza_lookups(spark)
    # Made-up orders: order 1 has a repeated dispatch row (counts once) and order 2
    # two different dispatch rows (counts twice); order 3 is cancelled; order 4 has no row.
    lines = _df(spark, "customer_orders", [
        (1, 10, 1, None, "1, 2", T0), (1, 10, 2, None, None, T0),
        (2, 11, 1, "3", "4", T0),
        (3, 12, 2, None, None, T0),
        (4, 13, 1, None, None, T0),
    ])
    runs = _df(spark, "runner_orders", [
        (1, 7, "2021-01-04 18:20:00", "10km", "20 mins", None),
        (1, 7, "2021-01-04 18:20:00", "10km", "20 mins", None),
        (2, 8, "2021-01-04 18:25:00", "5 km", "10", "cancelled by runner"),
        (2, 9, "2021-01-04 18:26:00", "5", "12", ""),
        (3, 8, "null", "null", "null", "Kitchen Cancellation"),
    ])
    by_product = {r["pizza_name"]: r["items"] for r in orders.delivered_by_product(lines, runs, pizzas).collect()}
    assert by_product == {"Meatlovers": 3, "Garden": 1}
    assert orders.delivered_with_both_changes(lines, runs).first()["items"] == 2
    assert orders.largest_delivered_order(lines, runs).first()["max_items"] == 2
    changes = {r["customer_id"]: (r["no_change"], r["atleast_1_change"])
               for r in orders.changes_by_customer(lines, runs).collect()}
    assert changes == {10: (1, 1), 11: (0, 2)}
    assert pricing.gross_revenue(lines, runs, pizzas).first()["revenue"] == 12 + 10 + 2 * 12
    # '1, 2' has length 4: 4 div 3 + 1 = 2 extras by length; '4' counts 1 (twice, two rows).
    assert pricing.revenue_with_extras(lines, runs, pizzas).first()["revenue"] == 46 + 2 + 2 * 1
    assert pricing.revenue_with_counted_extras(lines, runs, pizzas).first()["revenue"] == 46 + 2 + 2 * 1
    # Trips with a distance: order 1 (10 km, two pizzas), order 2 twice (5 km, one pizza each).
    net = pricing.net_revenue(lines, runs, pizzas).first()["net_revenue"]
    assert abs(net - (22 - 2 * 3.0 + 2 * (12 - 1.5))) < 1e-9
    per_trip = pricing.net_revenue_per_trip(lines, runs, pizzas).first()["net_revenue"]
    assert abs(per_trip - (22 - 3.0 + 2 * (12 - 1.5))) < 1e-9


def test_loyalty_matching_is_exact(spark):
    # Made-up card codes: one keyed in lower case, one with blanks; a voided line
    # (NULL product) and a retired dish (99) that the menu does not know.
    sales = _df(spark, "dish_sales", [
        ("LC01", dt.date(2021, 1, 1), 1), ("LC01", dt.date(2021, 1, 1), 1), ("LC01", dt.date(2021, 1, 2), 2),
        ("lc01", dt.date(2021, 1, 3), 1), (" LC01 ", dt.date(2021, 1, 3), 2),
        ("LC02", dt.date(2021, 1, 5), None), ("LC02", dt.date(2021, 1, 6), 99), ("LC02", dt.date(2021, 1, 7), 3),
    ])
    menu = _df(spark, "menu", [(1, "sushi", Decimal("10.00")), (2, "curry", Decimal("15.00")),
                               (3, "Sushi", Decimal("10.00"))])
    members = _df(spark, "members", [("LC01", dt.date(2021, 1, 2)), ("LC03", dt.date(2021, 1, 1))])
    spend = {r["customer_id"]: r["total_spent"] for r in loyalty.customer_spend(sales, menu).collect()}
    assert spend == {"LC01": 35.0, "lc01": 10.0, " LC01 ": 15.0, "LC02": 10.0}
    visits = {r["customer_id"]: r["visit_days"] for r in loyalty.visit_days(sales).collect()}
    assert visits["LC02"] == 3
    points = {r["customer_id"]: r["points"] for r in loyalty.loyalty_points(sales, menu).collect()}
    assert points["LC01"] == 2 * 200.0 + 150.0 and points["LC02"] == 100.0
    before = [tuple(r) for r in loyalty.spend_before_member(sales, members, menu).collect()]
    assert before == [("LC01", 20.0, 2)]
    first = sorted(tuple(r) for r in loyalty.first_purchase(sales, menu).collect())
    assert first == [(" LC01 ", "curry"), ("LC01", "sushi"), ("LC01", "sushi"), ("LC02", "Sushi"), ("lc01", "sushi")]
    summary = {r["customer_id"]: tuple(r)[2:] for r in loyalty.loyalty_member_summary(sales, menu, members).collect()}
    # LC01 joined on 2 January: two sushi before joining earn the bonus (2 x 200),
    # the curry on the join date is inside the double-points week (300).
    assert summary == {"LC01": (35.0, 2, 20.0, 700.0), "LC03": (0.0, 0, 0.0, 0.0)}



def test_member_summary_uses_more_tasks_for_more_sales(spark, monkeypatch):
    monkeypatch.setattr(loyalty, "SALES_PER_TASK", 20)
    # Made-up sales: one customer buys the same dish 90 times on a day, and is registered twice.
    sales = _df(spark, "dish_sales", [("LC01", dt.date(2021, 1, 5), 1)] * 90 + [("LC01", None, 2), ("LC02", dt.date(2021, 1, 9), 2)])
    menu = _df(spark, "menu", [(1, "sushi", Decimal("10.00")), (2, "curry", Decimal("15.00"))])
    members = _df(spark, "members", [("LC01", dt.date(2021, 1, 6))] * 2 + [("LC02", dt.date(2021, 1, 2)), (None, None)])
    summary = loyalty.loyalty_member_summary(sales, menu, members)
    assert "hashpartitioning(customer_id" in (plan := summary._jdf.queryExecution().executedPlan().toString())
    assert ", 5), REPARTITION_BY_NUM" in plan
    rows = sorted((tuple(r) for r in summary.collect()), key=str)
    twice = ("LC01", dt.date(2021, 1, 6), 1830.0, 1, 1800.0, 36000.0)
    assert rows == [twice, twice, ("LC02", dt.date(2021, 1, 2), 15.0, 1, 0.0, 300.0), (None, None, 0.0, 0, 0.0, 0.0)]


def test_node_stays_join_back_to_back_spells(spark):
    # Made-up spells: customer 1 stays on node 2 across two spells, then node 3
    # (open); customer 2 has a repeated row and a NULL open end.
    rows = [
        (1, 1, 2, dt.date(2020, 1, 1), dt.date(2020, 1, 10)),
        (1, 1, 2, dt.date(2020, 1, 11), dt.date(2020, 1, 20)),
        (1, 1, 3, dt.date(2020, 1, 21), dt.date(9999, 12, 31)),
        (2, 1, 4, dt.date(2020, 2, 1), dt.date(2020, 2, 5)),
        (2, 1, 4, dt.date(2020, 2, 1), dt.date(2020, 2, 5)),
        (2, 1, 5, dt.date(2020, 2, 6), None),
    ]
    nodes = _df(spark, "customer_nodes", rows)
    assert allocation.node_stay_days(nodes).first()["avg_days"] == (19 + 4) / 2
    assert allocation.mean_dwell(nodes).first()["avg_days"] == (9 + 9 + 4) / 3
    assert allocation.allocations_by_region(nodes).first()["allocations"] == 5
    p = allocation.dwell_percentiles(nodes).first()
    assert (p["p50"], p["p80"], p["p95"]) == (9.0, 9.0, 9.0)


def test_node_stays_of_odd_spells(spark, monkeypatch):
    # Made-up spells: a stay over a month's end, an open end before the last spell, no customer, and no node.
    jan, feb, mar = (lambda day, month=month: dt.date(2020, month, day) for month in (1, 2, 3))
    nodes = _df(spark, "customer_nodes", [
        (1, 1, 2, jan(20), jan(29)), (1, 4, 2, jan(30), feb(20)), (1, 1, 3, feb(21), None), (1, 1, 2, mar(1), mar(11)),
        (None, 1, 1, jan(1), jan(4)), (None, 1, 1, feb(1), feb(11)),
        (3, 1, 1, jan(1), jan(5)), (3, 1, None, jan(6), jan(7)), (3, 1, 1, jan(8), jan(10)),
    ])
    for longest in (sequence.LONG_HISTORY, 1):  # short histories, then the same ones taken for long
        monkeypatch.setattr(sequence, "LONG_HISTORY", longest)
        assert allocation.node_stay_days(nodes).first()["avg_days"] == (31 + 10 + 41 + 4 + 2) / 5
    assert allocation.node_stay_days(nodes.limit(0)).first()["avg_days"] is None


def test_node_stays_read_the_spells_once(spark):
    nodes = _df(spark, "customer_nodes", [(1, 1, 2, dt.date(2020, 1, 1), None)])
    plan = allocation.node_stay_days(nodes)._jdf.queryExecution().executedPlan().toString()
    # shuffled for the distinct rows, by customer, and for the mean
    assert plan.count("Scan ExistingRDD") == 1 and plan.count("Exchange") == 3
