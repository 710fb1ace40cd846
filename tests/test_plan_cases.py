"""Hand-worked cases for single analyses: ties, repeats, unknown ids and missing values. All rows are made up."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallyho.plans import allocation, ingredients, loyalty, orders, ratings, subscriptions
from tallyho.sources.tables import SCHEMAS


def d(text):
    return dt.date.fromisoformat(text)


def t(text):
    return dt.datetime.fromisoformat(f"2021-01-{text}")


def rows(df):
    return [tuple(r) for r in df.collect()]


def table(spark, name, values):
    return spark.createDataFrame(values, SCHEMAS[name]).coalesce(1)


# ---- loyalty ----

@pytest.fixture(scope="module")
def sales(spark):
    return table(spark, "dish_sales", [
        ("A", d("2021-01-02"), 1),
        ("A", d("2021-01-05"), 2), ("A", d("2021-01-05"), 2), ("A", d("2021-01-05"), 9),  # 9: not on the menu
        ("A", d("2021-01-10"), 3), ("A", d("2021-01-17"), 2), ("A", d("2021-01-18"), 2), ("A", d("2021-01-31"), 1),
        ("A", d("2021-02-01"), 1),
        ("B", d("2021-01-20"), None), ("B", d("2021-01-21"), 4),
        ("a", d("2021-01-11"), 1),  # another card than A
        ("C", d("2021-01-11"), 1),
    ])


@pytest.fixture(scope="module")
def menu(spark):
    return table(spark, "menu", [(1, "sushi", D(10)), (2, "curry", D(15)), (3, "ramen", D(12)), (4, "Sushi", D(10))])


@pytest.fixture(scope="module")
def members(spark):
    return table(spark, "members", [("A", d("2021-01-10")), ("B", d("2021-01-20")), ("D", d("2021-01-01"))])


def test_top_and_favourite_products(sales, menu):
    assert rows(loyalty.top_product(sales, menu)) == [("sushi", 5)]
    assert rows(loyalty.top_product(sales, menu, k=4)) == [("sushi", 5), ("curry", 4), ("Sushi", 1), ("ramen", 1)]
    assert sorted(rows(loyalty.favourite_product(sales, menu))) == [
        ("A", "curry", 4), ("B", "Sushi", 1), ("C", "sushi", 1), ("a", "sushi", 1)]


def test_purchases_around_joining(sales, members, menu):
    # B's first purchase as a member is a voided line, which has no product to show.
    first = rows(loyalty.first_purchase_as_member(sales, members, menu))
    assert first == [("A", 3, d("2021-01-10"), d("2021-01-10"), "ramen", 12.0)]
    last = rows(loyalty.last_purchase_before_member(sales, members, menu))
    assert last == [("A", 2, d("2021-01-05"), d("2021-01-10"), "curry", 15.0)] * 2


def test_promotion_points(sales, members, menu):
    # A in January: 200 for sushi, 150 twice before joining, then 240, 300 on day eight, 150 a day later, 200 for sushi.
    # B: doubled in the join week whatever the spelling.
    before, after = 200 + 150 + 150 + 240, 150 + 200
    assert sorted(rows(loyalty.promo_points(sales, members, menu))) == [("A", before + 300.0 + after), ("B", 200.0)]
    assert sorted(rows(loyalty.promo_points_seven_days(sales, members, menu))) == [("A", before + 150.0 + after), ("B", 200.0)]


def test_sales_with_membership_and_ranking(sales, members, menu):
    flagged = loyalty.sales_with_membership(sales, menu, members)
    by_flag = {}
    for r in flagged.collect():
        by_flag.setdefault((r.customer_id, r.member), []).append(r.product_name)
    assert {k: len(v) for k, v in by_flag.items()} == {("A", "N"): 3, ("A", "Y"): 5, ("B", "Y"): 1, ("C", "N"): 1, ("a", "N"): 1}
    ranked = loyalty.member_purchase_ranking(sales, menu, members).where("customer_id = 'A'").collect()
    assert sorted((str(r.order_date), r.ranking) for r in ranked) == [
        ("2021-01-02", None), ("2021-01-05", None), ("2021-01-05", None),
        ("2021-01-10", 1), ("2021-01-17", 2), ("2021-01-18", 3), ("2021-01-31", 4), ("2021-02-01", 5)]


# ---- orders and deliveries ----

@pytest.fixture(scope="module")
def lines(spark):
    return table(spark, "customer_orders", [
        (1, 10, 1, None, "1", t("04 18:00")), (1, 10, 1, None, "1", t("04 18:00")), (1, 10, 2, "null", "", t("04 18:00")),
        (2, 10, 2, "4", "1, 77, 1", t("05 12:00")),
        (3, 11, 1, "1,2", None, t("05 13:00")),
        (4, 12, 8, "2", None, t("06 09:00")),  # 8: no such pizza
        (None, None, 1, None, None, t("06 10:00")),
    ])


@pytest.fixture(scope="module")
def trips(spark):
    return table(spark, "runner_orders", [
        (1, 7, "2021-01-04 18:10:00", "10km", "20 minutes", None), (1, 7, "2021-01-04 18:10:00", "10km", "20 minutes", None),
        (2, 7, "2021-01-05 11:59:00", "12.3..5km", "25mins", "null"),
        (3, 8, "null", "null", "null", "Kitchen Cancellation"),
        (4, 9, "", "4 km", "0", "cancelled by runner"),
        (5, 9, "2021-01-07 10:00:00", "6", "12 minute", ""),  # no such order
    ])


def test_order_counts(lines, spark):
    pizzas = table(spark, "pizzas", [(1, "Meatlovers", "1, 2"), (2, "Garden", "4")])
    assert rows(orders.items_ordered(lines)) == [(6,)]
    assert rows(orders.ordering_customers(lines)) == [(3,)]
    assert rows(orders.unique_orders(lines)) == [(4,)]
    assert rows(orders.largest_order(lines)) == [(3,)]
    by_day = dict(rows(orders.orders_by_weekday(lines)))
    assert by_day == {"Monday": 1, "Tuesday": 2, "Wednesday": 1}
    known = lines.where("order_id is not null")
    assert sorted(rows(orders.ordered_by_customer_product(known, pizzas))) == [(10, "Garden", 2), (10, "Meatlovers", 2), (11, "Meatlovers", 1)]


def test_clean_deliveries(trips):
    assert rows(orders.clean_delivery_rows(trips)) == [
        (1, 7, t("04 18:10"), D("10.00"), 20, None), (1, 7, t("04 18:10"), D("10.00"), 20, None),
        (2, 7, t("05 11:59"), None, 25, None),
        (3, 8, None, None, None, "Kitchen Cancellation"),
        (4, 9, None, D("4.00"), 0, "cancelled by runner"),
        (5, 9, t("07 10:00"), D("6.00"), 12, None)]


def test_successful_deliveries(trips):
    assert rows(orders.successful_deliveries(trips)) == [(4,)]
    assert dict(rows(orders.successful_deliveries_by_runner(trips))) == {7: 2, 8: 0, 9: 2}


def test_topping_counts(lines, trips, spark):
    toppings = table(spark, "pizza_toppings", [(1, "Bacon"), (2, "Beef"), (4, "Olives")])
    pizzas = table(spark, "pizzas", [(1, "Meatlovers", "1, 2"), (2, "Garden", "4")])
    assert rows(ingredients.top_extra(lines, toppings)) == [("Bacon", 4)]
    assert rows(ingredients.top_exclusion(lines, toppings, k=3)) == [("Beef", 2), ("Bacon", 1), ("Olives", 1)]
    # Delivered: two Meatlovers with extra bacon, a plain Garden, and a Garden without olives but with bacon twice.
    assert rows(ingredients.ingredient_usage(lines, trips, pizzas, toppings)) == [("Bacon", 6), ("Beef", 2), ("Olives", 1)]


def test_delivery_report(lines, trips, spark):
    given = table(spark, "rating_system", [(1, 5, "great"), (1, 3, None), (2, None, ""), (3, 4, "never came"), (4, 2, None), (5, 5, None)])
    report = ratings.delivery_report(given, orders.clean_delivery_rows(trips), lines)
    got = sorted(((r.order_id, r.rating, r.runner_id, r.customer_id, r.num_pizza, r.cook_seconds, r.avg_speed) for r in report.collect()), key=str)
    # Cancelled in any words: no row. Order 5 has no lines.
    assert got == [(1, 3, 7, 10, 3, 600, 0.5), (1, 5, 7, 10, 3, 600, 0.5), (2, None, 7, 10, 1, -60, None)]


# ---- subscriptions ----

@pytest.fixture(scope="module")
def plans(spark):
    names = [(0, "trial", D(0)), (1, "basic monthly", D("7.90")), (2, "pro monthly", D("15.90")), (3, "pro annual", D(159)), (4, "churn", None)]
    return table(spark, "plans", names)


@pytest.fixture(scope="module")
def changes(spark):
    return table(spark, "subscriptions", [
        (1, 0, d("2020-01-01")), (1, 0, d("2020-01-01")), (1, 1, d("2020-01-08")), (1, 3, d("2020-01-31")), (1, 3, d("2021-01-30")),
        (2, 0, d("2021-01-05")), (2, 4, d("2021-01-12")), (2, 0, d("2021-02-11")), (2, 4, d("2021-02-18")),
        (3, 0, d("2020-12-31")), (3, 3, d("2021-01-31")), (3, 9, d("2021-03-01")),  # 9: no such plan
    ])


def test_trials_by_month(changes):
    assert dict(rows(subscriptions.trials_by_month_name(changes))) == {"January": 2, "February": 1, "December": 1}
    assert dict(rows(subscriptions.trials_by_month_start(changes))) == {
        d("2020-01-01"): 1, d("2021-01-01"): 1, d("2021-02-01"): 1, d("2020-12-01"): 1}


def test_plan_starts(changes, plans):
    assert dict(rows(subscriptions.plan_starts_after_year(changes, plans))) == {"trial": 2, "churn": 2, "pro annual": 2}
    assert sorted(rows(subscriptions.plan_starts_to_date(changes, plans))) == [
        ("basic monthly", 1, D("0.10")), ("pro annual", 1, D("0.10")), ("trial", 2, D("0.20"))]


def test_churn(changes, plans):
    assert rows(subscriptions.churn_rate(changes, plans)) == [(3, 2, D("66.7"))]
    assert rows(subscriptions.trial_churn_share(changes, plans)) == [(2, 67)]


def test_days_to_annual(changes, plans):
    # Gaps between trial and annual rows: 30 and 365 days, 37 days, 31 days.
    assert rows(subscriptions.days_to_annual(changes, plans)) == [((30 + 365 + 37 + 31) / 4,)]
    assert dict(rows(subscriptions.days_to_annual_buckets(changes, plans))) == {"0-30 days": 30, "31-60 days": 34, None: 365}


def test_customer_journey(changes, plans):
    assert rows(subscriptions.customer_journey(changes, plans, [3, 2]))[3:] == [
        (2, 4, d("2021-02-18"), "churn", None), (3, 0, d("2020-12-31"), "trial", 0.0), (3, 3, d("2021-01-31"), "pro annual", 159.0)]
    assert len(rows(subscriptions.customer_journey(changes, plans))) == 10


# ---- nodes ----

def test_nodes(spark):
    nodes = table(spark, "customer_nodes", [
        (1, 1, 3, d("2020-01-01"), d("2020-01-05")), (1, 1, 3, d("2020-01-01"), d("2020-01-05")), (1, 1, 3, d("2020-02-01"), d("2020-02-11")),
        (1, 1, 4, d("2020-03-01"), None), (2, 2, 3, d("2020-01-01"), d("9999-12-31")), (3, 2, None, d("2020-01-01"), d("2020-01-01")),
    ])
    assert rows(allocation.node_count(nodes)) == [(2,)]
    assert dict(rows(allocation.nodes_by_region(nodes))) == {1: 2, 2: 1}
    assert dict(rows(allocation.customers_by_region(nodes))) == {1: 1, 2: 2}
    dwell = {(r[0], r[1]): r[2] for r in rows(allocation.dwell_by_customer_node(nodes))}
    assert dwell == {(1, 3): 7.0, (1, 4): None, (2, 3): float((d("9999-12-31") - d("2020-01-01")).days), (3, None): 0.0}
