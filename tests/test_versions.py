"""Streams that combine batches with stored rows, against plain loops over made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tallyho.plans.allocation import transactions_by_node
from tallyho.sources.tables import SCHEMAS
from tallyho.streaming import versions
from tallyho.streaming.io import read_keyed


def minute(n):
    return dt.datetime(2023, 5, 1) + dt.timedelta(minutes=n)


def arrive(spark, folder, table, batches):
    """Each batch of rows becomes a file, in order."""
    for rows in batches:
        spark.createDataFrame(rows, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(folder)


def test_late_ratings_split_periods_across_restarts(spark, scratch_dir):
    draw = random.Random(4)
    rows = [(draw.randrange(6), draw.choice([None, 1, 4, 5, 5, 9]), draw.choice([None, "", "a", "b", "x" * 151]), minute(draw.randrange(8))) for _ in range(90)]
    rows += rows[:15]
    source, table, progress = (f"{scratch_dir}/{n}" for n in ("in", "table", "progress"))
    for part in (rows[:50], rows[50:52], rows[52:]):  # the stream stops after each part
        arrive(spark, source, "rating_submissions", [part[::2], part[1::2]])
        versions.start_rating_history(spark, source, table, progress, max_files_per_trigger=1).awaitTermination()

    best = {}
    for order, rating, review, at in rows:
        if rating != 9 and len(review or "") <= 150:
            value = (rating is not None, rating or 0, review is not None, review or "", rating, review)
            best[order, at] = max(best.get((order, at), value), value, key=lambda v: v[:4])
    times = {o: sorted(at for x, at in best if x == o) for o, _ in best}
    want = {(o, v[4], v[5], at, next((t for t in times[o] if t > at), None)) for (o, at), v in best.items()}
    got = [tuple(r) for r in read_keyed(spark, table, versions.RATING_HISTORY_SCHEMA).collect()]
    assert len(got) == len(want) > 20 and set(got) == want


@pytest.mark.parametrize("first", ["orders", "trips"])
def test_pickups_meet_their_orders_in_either_order(spark, scratch_dir, first):
    lines = [(o, 1, 1, None, None, minute(10 * o + k)) for o in range(1, 8) for k in (3, 0, 0)]
    trips = [(1, 9, "2023-05-01 00:30:00", None, None, None), (1, 9, "2023-05-01 00:20:00", None, None, ""), (1, 9, "2023-05-01 00:20:00", None, None, ""),
             (2, 9, "2023-05-01 00:25:00", None, None, "Client Cancellation"), (3, 9, "null", None, None, None), (4, 9, "2023-05-01 00:35:30", None, None, "cancelled"), (99, 9, "2023-05-01 00:35:30", None, None, None)]
    orders, deliveries, table, progress = (f"{scratch_dir}/{n}" for n in ("orders", "trips", "table", "progress"))
    steps = [("customer_orders", orders, lines[:9]), ("runner_orders", deliveries, trips)]
    arrive(spark, orders, "customer_orders", [[]])
    arrive(spark, deliveries, "runner_orders", [[]])
    for name, folder, rows in [*(steps if first == "orders" else steps[::-1]), ("customer_orders", orders, lines[9:])]:
        arrive(spark, folder, name, [rows])
        versions.start_pickup_waits(spark, orders, deliveries, table, progress).awaitTermination()
    got = versions.pickup_waits(read_keyed(spark, table, versions.PICKUP_SCHEMA)).collect()
    waits = {1: 600, 4: -270}
    assert sorted((r.order_id, r.order_time, r.wait_seconds) for r in got) == [(o, minute(10 * o), waits.get(o)) for o in range(1, 8)]


def test_transactions_fall_to_the_latest_spell(spark):
    day = dt.date(2020, 1, 1)
    draw = random.Random(8)

    def date(n):
        return day + dt.timedelta(days=n)

    spells = [(draw.randrange(4), draw.randrange(3), draw.randrange(3), date(s := draw.randrange(200)), draw.choice([None, dt.date(9999, 12, 31), date(s + draw.randrange(-3, 90))])) for _ in range(60)]
    moves = [(i // 2, draw.randrange(5), date(draw.randrange(220)), "deposit", draw.choice([None, 5, 7])) for i in range(300)]
    moves += moves[:20]
    want = {}
    for _, customer, on, _, amount in set(moves):
        fits = [(s, e or dt.date(9999, 12, 31), e is None, r, n) for c, r, n, s, e in spells if c == customer and s <= on and (e is None or on <= e)]
        place = max(fits)[3:] if fits else (None, None)
        n, total = want.get(place, (0, 0))
        want[place] = n + 1, total + (amount or 0)
    made = {
        "customer_transactions": [(*m[:4], None if m[4] is None else Decimal(m[4])) for m in moves],
        "customer_nodes": spells, "regions": [(0, "North"), (1, "South")],
    }
    got = transactions_by_node(*[spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in made.items()]).collect()
    assert {(r.region_id, r.node_id): (r.transactions, int(r.amount)) for r in got} == want and len(got) == len(want)
    assert all(r.region_name == {0: "North", 1: "South"}.get(r.region_id) for r in got)
