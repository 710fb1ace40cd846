"""Hand-worked cases for plan changes, waits and balances."""

import datetime as dt
import re
from decimal import Decimal as D

from tallyho.operators import sequence
from tallyho.plans import growth
from tallyho.sources.tables import SCHEMAS

PLANS = [(0, "trial", D(0)), (1, "basic monthly", D("7.90")), (2, "pro monthly", D("15.90")), (3, "pro annual", D(159)), (4, "churn", None)]


def d(text):
    return dt.date.fromisoformat(text)


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def subscriptions(spark):
    rows = [
        (1, 0, d("2020-01-01")), (1, 3, d("2020-01-31")), (1, 4, d("2021-02-01")), (1, 4, d("2022-02-01")),
        (2, 0, d("2020-12-20")), (2, 2, d("2020-12-27")), (2, 1, d("2021-01-05")), (2, 3, d("2021-01-20")), (2, 3, d("2022-01-20")),
        (3, 0, d("2021-03-01")), (3, 0, d("2021-03-01")), (3, 9, d("2021-03-02")),
    ]
    return table(spark, "subscriptions", rows), table(spark, "plans", PLANS)


def test_joining_to_annual(spark):
    got = {r.period: (r.customers, r.avg_days) for r in growth.joining_to_annual(*subscriptions(spark)).collect()}
    assert got == {"0-30 days": (1, 30.0), "31-60 days": (1, 31.0), "all": (2, 30.5)}
    s, p = subscriptions(spark)
    assert [tuple(r) for r in growth.joining_to_annual(s.limit(0), p).collect()] == [("all", 0, None)]


def test_subscriber_changes_by_year(spark):
    got = sorted(tuple(r) for r in growth.subscriber_changes_by_year(*subscriptions(spark)).collect())
    assert got == [(2020, 2, 1, 0, 0, 2, 0, D("0.0")), (2021, 1, 1, 1, 1, 3, 1, D("33.3")), (2022, 0, 0, 0, 1, 3, 1, D("33.3"))]


def test_subscription_revenue_by_month(spark):
    # Made-up changes: a basic plan from the 31st, upgraded in March, and a churned customer.
    rows = [(1, 0, d("2020-01-24")), (1, 1, d("2020-01-31")), (1, 3, d("2020-03-30")), (2, 2, d("2020-02-10")), (2, 2, d("2020-02-10")), (2, 4, d("2020-03-10"))]
    out = growth.subscription_revenue_by_month(table(spark, "subscriptions", rows), table(spark, "plans", PLANS))
    assert sorted(tuple(r) for r in out.collect()) == [
        (d("2020-01-01"), "basic monthly", 1, 7.9), (d("2020-02-01"), "basic monthly", 1, 7.9), (d("2020-02-01"), "pro monthly", 1, 15.9),
        (d("2020-03-01"), "pro annual", 1, 151.1),
    ]


def test_cohort_retention(spark):
    # Made-up changes: customer 1 leaves and comes back, customer 2 stays, customer 3 joins later and leaves at once.
    rows = [(1, 0, d("2020-01-05")), (1, 4, d("2020-02-29")), (1, 1, d("2020-04-01")), (2, 1, d("2020-01-31")), (3, 0, d("2020-03-01")), (3, 4, d("2020-03-08"))]
    out = growth.cohort_retention(table(spark, "subscriptions", rows), table(spark, "plans", PLANS))
    jan, mar = d("2020-01-01"), d("2020-03-01")
    assert sorted(tuple(r) for r in out.collect()) == [
        (jan, 0, 2, 2, D(100)), (jan, 1, 2, 1, D(50)), (jan, 2, 2, 1, D(50)), (jan, 3, 2, 2, D(100)), (mar, 0, 1, 0, D(0)), (mar, 1, 1, 0, D(0)),
    ]


def test_activity_around_moves(spark):
    # Made-up spells: two moves three days apart, and a spell that stays on its node.
    nodes = [(1, 1, 2, d("2020-01-01"), d("2020-01-09")), (1, 1, 3, d("2020-01-10"), d("2020-01-12")), (1, 1, 2, d("2020-01-13"), None),
             (2, 1, 5, d("2020-01-01"), d("2020-01-09")), (2, 1, 5, d("2020-01-10"), None)]
    moves = [(1, 1, d("2020-01-12"), "deposit", D(10)), (2, 1, d("2020-01-12"), "purchase", None), (3, 1, d("2020-01-21"), "deposit", D(5)), (4, 2, d("2020-01-10"), "deposit", D(9))]
    nodes, txns = table(spark, "customer_nodes", nodes), table(spark, "customer_transactions", moves)
    got = {r.day_offset: tuple(r)[1:] for r in growth.activity_around_moves(nodes, txns).collect()}
    quiet = (2, 0, D(0), 0.0)
    assert got == {k: quiet for k in range(-7, 8)} | {2: (2, 2, D(10), 1.0), -1: (2, 2, D(10), 1.0)}
    none = growth.activity_around_moves(nodes.limit(0), txns).collect()
    assert [tuple(r)[1:] for r in none] == [(0, 0, D(0), None)] * 15


def test_moves_of_odd_spells(spark, monkeypatch):
    # Made-up spells: repeats, missing customers, dates and nodes, an open end beside a far one, and moves across a month's end.
    far = d("9999-12-31")
    nodes = [(1, 1, 2, d("2020-01-20"), d("2020-01-29")), (1, 1, 2, d("2020-01-20"), d("2020-01-29")), (1, 1, 3, d("2020-01-30"), far),
             (1, 2, 4, d("2020-01-30"), None), (1, 1, 4, d("2020-03-01"), None), (1, 1, 5, d("2020-03-02"), None), (1, 1, 5, d("2020-03-02"), None),
             (None, 1, 1, d("2020-01-01"), None), (None, 1, 2, d("2020-02-01"), None), (2, 1, 1, None, None), (2, 1, 2, None, None),
             (3, 1, 1, d("2020-01-01"), None), (3, 1, None, d("2020-01-02"), None), (3, 1, 2, d("2020-01-03"), None)]
    txns = [(1, 1, d("2020-02-02"), "deposit", D(10)), (1, 1, d("2020-02-02"), "deposit", D(10)), (2, 1, d("2020-02-28"), "deposit", D(1)),
            (3, None, d("2020-02-01"), "deposit", D(7)), (4, 2, None, "deposit", D(7)), (5, 3, d("2020-01-03"), "deposit", D(7))]
    nodes, txns = table(spark, "customer_nodes", nodes), table(spark, "customer_transactions", txns)
    quiet = (5, 0, D(0), 0.0)
    want = {k: quiet for k in range(-7, 8)} | {3: (5, 2, D(20), 0.4), -3: (5, 1, D(1), 0.2)}
    for longest in (sequence.LONG_HISTORY, 1):  # short histories, then the same ones taken for long
        monkeypatch.setattr(sequence, "LONG_HISTORY", longest)
        assert {r.day_offset: tuple(r)[1:] for r in growth.activity_around_moves(nodes, txns).collect()} == want


def test_moves_read_the_spells_once(spark):
    nodes = table(spark, "customer_nodes", [(1, 1, 2, d("2020-01-01"), None), (1, 1, 3, d("2020-01-10"), None)])
    out = growth.activity_around_moves(nodes, table(spark, "customer_transactions", [(1, 1, d("2020-01-12"), "deposit", D(10))]))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Scan ExistingRDD|LocalTableScan", plan)) == 2


def test_prep_time_by_order_size(spark):
    at = dt.datetime(2021, 1, 1, 18)
    lines = [(o, 1, 1, None, None, at) for o in (1, 1, 2, 3, 4, 5)]
    trips = [(1, 1, "2021-01-01 18:10:00", "1km", "5", None), (1, 2, "2021-01-01 18:20:00", "1km", "5", ""), (2, 1, "2021-01-01 18:05:00", "1", "5", "cancelled by runner"),
             (3, 1, "2021-01-01 17:55:00", "1", "5", "null"), (4, 1, "null", None, None, None), (5, 1, "2021-01-01 18:05:00", "1", "5", "Client Cancellation")]
    out = growth.prep_time_by_order_size(table(spark, "customer_orders", lines), table(spark, "runner_orders", trips))
    assert sorted(tuple(r) for r in out.collect()) == [(1, 2, 0.0), (2, 1, 600.0)]


def test_monthly_balances(spark):
    rows = [(1, 1, d("2020-01-05"), "deposit", D(100)), (1, 1, d("2020-01-05"), "deposit", D(100)), (2, 1, d("2020-03-01"), " Purchase", D("30.50")),
            (3, 1, d("2020-03-31"), "withdrawal", None), (4, 2, d("2020-03-02"), "fee waived", D(5)), (5, 2, d("2020-04-02"), "withdrawal", D(5))]
    out = sorted(tuple(r) for r in growth.monthly_balances(table(spark, "customer_transactions", rows)).collect())
    assert out == [
        (1, d("2020-01-01"), D(100), D(100)), (1, d("2020-02-01"), D(0), D(100)), (1, d("2020-03-01"), D("-30.50"), D("69.50")), (1, d("2020-04-01"), D(0), D("69.50")),
        (2, d("2020-03-01"), D(0), D(0)), (2, d("2020-04-01"), D(-5), D(-5)),
    ]
