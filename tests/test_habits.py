"""Sessions, topping sets, plan patterns, forecasts and daily streams against plain loops over made-up rows."""

import datetime as dt
import random
import re

from tallyho.operators.sessions import with_session_start
from tallyho.plans import facts, habits, outlook
from tallyho.sources.tables import SCHEMAS, Tables
from tallyho.streaming import daily
from tallyho.streaming.io import read_keyed

MINUTE = dt.timedelta(minutes=1)
NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}


def table(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def plans(spark):
    return table(spark, "plans", [(i, name, None) for i, name in NAMES.items()])


def test_sessions_go_on_over_midnight_and_for_days(spark):
    draw = random.Random(3)
    times = {1: [dt.datetime(2021, 1, 1, 9) + k * 29 * MINUTE for k in range(200)], 2: [dt.datetime(2021, 1, 1, 23, 45), dt.datetime(2021, 1, 2, 0, 15), dt.datetime(2021, 1, 2, 0, 44, 59)]}
    times[3] = [dt.datetime(2021, 1, 1) + draw.randrange(9000) * MINUTE for _ in range(400)]
    want = {}
    for customer, at in times.items():
        before = start = None
        for t in sorted(at):
            start = start if before and t - before < 30 * MINUTE else t
            want[customer, t], before = start, t
    rows = spark.createDataFrame([(c, t) for c, at in times.items() for t in at] + [(None, times[1][0]), (4, None)], "customer long, at timestamp_ntz")
    got = with_session_start(rows, "customer", "at", 1800).collect()
    assert len(got) == 603 and {(r.customer, r["at"]): r.session_start for r in got} == want
    assert len({s for (c, _), s in want.items() if c == 1}) == 1 and len({s for (c, _), s in want.items() if c == 2}) == 2


def test_topping_sets_of_any_size(spark):
    texts = ["1, 2,3,9", "3,2 ,1,1", "1,2,3", "4", "4,1", None, "", "null", "77"]
    orders = table(spark, "customer_orders", [(i, 1, 1, None, text, None) for i, text in enumerate(texts)])
    toppings = table(spark, "pizza_toppings", [(i, f"topping {i}") for i in range(1, 10)])
    got = {r.topping_ids: (r.topping_names, r.pizzas, r.share, round(r.lift, 9)) for r in habits.topping_sets(orders, toppings, 0.4).collect()}
    assert got.keys() == {"1, 2", "1, 3", "2, 3", "1, 2, 3"}
    assert got["1, 2, 3"] == ("topping 1, topping 2, topping 3", 3, 0.6, round(0.6 / (0.8 * 0.6 * 0.6), 9))
    assert habits.topping_sets(orders.limit(0), toppings).count() == 0


def test_patterns_with_other_steps(spark):
    draw = random.Random(5)
    rows = [(c, draw.randrange(6), dt.date(2021, 1, 1) + dt.timedelta(days=draw.randrange(300))) for c in range(80) for _ in range(9)]
    changes = table(spark, "subscriptions", rows + rows[:30])
    steps = ((("pro monthly", "basic monthly"), "+"), (("pro annual",), ""))
    want = set()
    for customer in range(80):
        held = sorted({(day, plan) for c, plan, day in rows if c == customer and plan in NAMES})
        for at in range(len(held)):
            found = re.match("[12]+3", "".join(str(plan) for _, plan in held[at:]))
            run = held[at:at + len(found[0])] if found else []
            if run and (run[-1][0] - run[0][0]).days <= 60:
                want.add((customer, run[0][0], run[-1][0], (run[-1][0] - run[0][0]).days, " > ".join(NAMES[p] for _, p in run)))
    got = outlook.plan_pattern_matches(changes, plans(spark), steps, 60).collect()
    assert len(got) == len(want) > 10 and {tuple(r) for r in got} == want


def test_forecast_ranks_leavers_first_and_reads_no_later_rows(spark, sf001):
    t = Tables(spark, sf001)
    day = dt.date(2022, 3, 31)
    chance = {r.customer_id: r.churn_probability for r in outlook.churn_forecast(t.subscriptions, t.plans, day).collect()}
    earlier = outlook.churn_forecast(t.subscriptions.where(f"start_date <= '{day}'"), t.plans, day)
    assert chance == {r.customer_id: r.churn_probability for r in earlier.collect()}
    rows = {tuple(r) for r in t.subscriptions.collect()}
    last = {}
    for customer, plan, at in sorted(rows, key=lambda r: (r[2], r[1])):
        if at <= day:
            last[customer] = plan
    assert chance.keys() == {c for c, plan in last.items() if plan != 4}
    left = {c for c, plan, at in rows if plan == 4 and 0 < (at - day).days <= 90} & chance.keys()
    gone, stayed = [chance[c] for c in left], [p for c, p in chance.items() if c not in left]
    better = sum((g > s) + (g == s) / 2 for g in gone for s in stayed) / (len(gone) * len(stayed))
    assert better >= 0.75 and 0.7 < sum(chance.values()) / len(chance) / (len(left) / len(chance)) < 1.3


def test_no_history_gives_no_forecast(spark):
    none = table(spark, "subscriptions", [])
    assert outlook.churn_forecast(none, plans(spark)).count() == 0
    new = table(spark, "subscriptions", [(1, 0, outlook.AS_OF)])
    assert [tuple(r) for r in outlook.churn_forecast(new, plans(spark)).collect()] == [(1, "trial", 0.0)]


def test_broken_rows_are_set_aside_whole(spark, sf0001, scratch_dir):
    counts = {r.link: r for r in facts.broken_links(Tables(spark, sf0001), scratch_dir).collect()}
    assert len(counts) == len(facts.LINKS) and any(r.broken for r in counts.values())
    for (name, _, _), (link, r) in zip(facts.LINKS, counts.items()):
        aside = spark.read.parquet(f"{scratch_dir}/{link}")
        assert aside.columns == [*SCHEMAS[name].names, "link"] and aside.where(f"link = '{link}'").count() == r.broken


def test_broken_links_of_odd_rows(spark, scratch_dir):
    # Made-up rows: a repeated order line without a delivery, missing ids on both sides, and tables without rows.
    day, at = dt.date(2021, 1, 1), dt.datetime(2021, 1, 1, 18)
    rows = {
        "menu": [(1, "sushi", None), (None, "ramen", None)], "dish_sales": [("A", day, 1), ("A", day, None), ("A", day, None), ("B", day, 7)],
        "customer_orders": [(1, 5, 1, None, None, at), (2, 5, 1, None, None, at), (2, 5, 1, None, None, at), (None, 5, 1, None, None, at)],
        "runner_orders": [(1, 1, None, None, None, None), (1, 1, None, None, None, None), (None, 1, None, None, None, None), (9, None, None, None, None, None)],
        "rating_system": [(1, 5, None), (8, 5, None), (8, 5, None)], "plans": [(0, "trial", None)], "subscriptions": [(1, 0, day), (1, 3, day)],
    }
    for name in SCHEMAS:
        table(spark, name, rows.get(name, [])).write.parquet(f"{scratch_dir}/in/{name}.parquet")
    out = facts.broken_links(Tables(spark, f"{scratch_dir}/in"), f"{scratch_dir}/out")
    assert {r.link: tuple(r)[2:] for r in out.collect()} == {
        "dish_sales.product_id": (4, 2, 1), "customer_orders.pizza_id": (4, 0, 4), "customer_orders.order_id": (4, 1, 2),
        "runner_orders.order_id": (4, 1, 1), "runner_orders.runner_id": (4, 1, 3), "rating_system.order_id": (3, 0, 2),
        "rating_submissions.order_id": (0, 0, 0), "subscriptions.plan_id": (2, 0, 1), "customer_nodes.region_id": (0, 0, 0),
        "customer_transactions.customer_id": (0, 0, 0),
    }
    aside = spark.read.parquet(f"{scratch_dir}/out/customer_orders.order_id")
    assert [tuple(r) for r in aside.collect()] == [(2, 5, 1, None, None, at, "customer_orders.order_id")] * 2
    # the tables were counted while their broken rows were written, and nothing stays in the cache
    assert "FileScan" not in out._jdf.queryExecution().executedPlan().toString()
    assert "InMemoryTableScan" not in Tables(spark, f"{scratch_dir}/in").customer_orders.select("order_id").distinct()._jdf.queryExecution().executedPlan().toString()


def test_monthly_diners_merge_late_sales(spark, scratch_dir):
    draw = random.Random(6)
    rows = [(f"LC{draw.randrange(3000)}", dt.date(2021 + draw.randrange(2), draw.choice([1, 2, 3, 7, 12]), draw.randrange(1, 28)), 1) for _ in range(12000)]
    source, sketches, progress = (f"{scratch_dir}/{n}" for n in ("in", "table", "progress"))
    for part in (rows[:7000], rows[7000:], rows[:500]):
        table(spark, "dish_sales", part).write.mode("append").parquet(source)
        daily.start_monthly_diners(spark, source, sketches, progress).awaitTermination()
    got = {r.month: tuple(r)[1:] for r in daily.active_customers(read_keyed(spark, sketches, daily.MONTH_SCHEMA)).collect()}
    assert len(got) == 24
    for month, estimates in got.items():
        for n, estimate in zip(daily.WINDOWS, estimates):
            exact = len({c for c, day, _ in rows if 0 <= (month.year - day.year) * 12 + month.month - day.month < n})
            assert abs(estimate - exact) <= max(1, 0.03 * exact), (month, n)


def test_final_days_keep_their_count(spark, scratch_dir):
    draw = random.Random(7)
    rows = sorted((draw.randrange(30) * 8640 + draw.randrange(8640), draw.randrange(60)) for _ in range(300))
    rows = [(order, 1, 1, None, None, dt.datetime(2021, 1, 1) + dt.timedelta(seconds=10 * at)) for at, order in rows]
    late = [r for i, r in enumerate(rows) if i % 7 == 0]
    arriving = [r for i, r in enumerate(rows) if i % 7] + late + rows[:20]
    batches = [arriving[i:i + 60] for i in range(0, len(arriving), 60)]
    source, counts, progress = (f"{scratch_dir}/{n}" for n in ("in", "table", "progress"))
    clock, seen, after, final = None, {}, {}, {}
    for batch in batches:
        table(spark, "customer_orders", batch).coalesce(1).write.mode("append").parquet(source)
        daily.start_orders_per_day(spark, source, counts, progress, delay_days=1).awaitTermination()
        for order, *_, at in batch:
            over = clock and clock > dt.datetime.combine(at.date(), dt.time()) + dt.timedelta(days=2)
            (after if over else seen).setdefault(at.date(), set()).add(order)
        clock = max([clock or batch[0][-1], *[r[-1] for r in batch]])
        now = {r.order_date: r.final_orders for r in spark.read.parquet(f"{counts}/final").collect()}
        assert final.items() <= now.items()
        final = now
    want = {(day, len(seen.get(day, set()) | after.get(day, set())), len(seen.get(day, ())), len(after.get(day, set()) - seen.get(day, set()))) for day in seen | after}
    assert {tuple(r) for r in daily.orders_per_day(spark, counts).collect()} == want and any(r[3] for r in want)
    assert spark.read.parquet(f"{counts}/late").count() > 20
