"""Stored tables, streaming restarts, approximate answers, hand-worked cases and plan shape."""

import datetime as dt
import os
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallyho.plans import allocation, billing, ingredients, orders, ratings, subscriptions
from tallyho.plans.orders import clean_delivery_rows, clean_lines
from tallyho.plans.ratings import split_ratings
from tallyho.sources.sinks import source_tag, table_root
from tallyho.sources.tables import SCHEMAS, Tables, read_table
from tallyho.streaming import cleaning, state
from tallyho.streaming.io import merge_by_key, read_batches, read_keyed


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


# ---- stored tables are replaced, never appended ----

def test_clean_order_lines_rerun_replaces(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/lines"
    first = orders.run_clean_order_lines(spark, sf0001, out).count()
    second = orders.run_clean_order_lines(spark, sf0001, out)
    n = Tables(spark, sf0001).customer_orders.count()
    assert first == second.count() == n
    assert sorted(r[0] for r in second.select("row_number_order").collect()) == list(range(1, n + 1))


def test_load_validated_ratings_splits_and_reruns(spark, sf0001, scratch_dir):
    out, rejects = f"{scratch_dir}/ratings", f"{scratch_dir}/rejected"
    stored = ratings.run_load_validated_ratings(spark, sf0001, out, rejects).count()
    again = ratings.run_load_validated_ratings(spark, sf0001, out, rejects).count()
    rejected = spark.read.parquet(rejects)
    total = Tables(spark, sf0001).rating_system.count()
    assert stored == again
    assert stored + rejected.count() == total
    assert {r[0] for r in rejected.select("reason").distinct().collect()} <= {"rating_range", "review_length"}


# ---- streams resume exactly once ----

def _split_source(src_file, dest_dir, parts):
    """Write a table as ``parts`` part files, returning their paths (written later by the test)."""
    t = pq.read_table(src_file)
    os.makedirs(dest_dir, exist_ok=True)
    size = -(-t.num_rows // parts)
    return [(t.slice(i * size, size), f"{dest_dir}/part-{i:03d}.parquet") for i in range(parts)]


_ARROW = {"LongType()": "int64", "IntegerType()": "int32", "DateType()": "date32", "StringType()": "string"}


def _write_rows(rows, schema, path):
    """Land made-up rows as one Parquet file, as an upstream writer would."""
    import pyarrow as pa

    cols = list(zip(*rows))
    arrays = {f.name: pa.array(list(c), type=getattr(pa, _ARROW[str(f.dataType)])()) for f, c in zip(schema.fields, cols)}
    pq.write_table(pa.table(arrays), path)


def _land(chunk):
    table, path = chunk
    pq.write_table(table, path)


def test_order_lines_stream_resumes_exactly_once(spark, sf0001, scratch_dir):
    src = f"{scratch_dir}/src"
    chunks = _split_source(f"{sf0001}/customer_orders.parquet", src, 3)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(chunks[0])
    cleaning.start_order_lines_clean(spark, src, out, ckpt).awaitTermination()
    for c in chunks[1:]:
        _land(c)
    cleaning.start_order_lines_clean(spark, src, out, ckpt).awaitTermination()
    cleaning.start_order_lines_clean(spark, src, out, ckpt).awaitTermination()  # nothing new: no change
    got = spark.read.parquet(out)
    want = clean_lines(read_table(spark, sf0001, "customer_orders"))
    assert _rows(got) == _rows(want)


def test_deliveries_stream_resumes_exactly_once(spark, sf0001, scratch_dir):
    src = f"{scratch_dir}/src"
    chunks = _split_source(f"{sf0001}/runner_orders.parquet", src, 2)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(chunks[0])
    cleaning.start_deliveries_clean(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    _land(chunks[1])
    cleaning.start_deliveries_clean(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    want = clean_delivery_rows(read_table(spark, sf0001, "runner_orders"))
    assert _rows(spark.read.parquet(out)) == _rows(want)


def test_ratings_stream_partitions_every_row_once(spark, sf0001, scratch_dir):
    src = f"{scratch_dir}/src"
    chunks = _split_source(f"{sf0001}/rating_system.parquet", src, 3)
    good, bad, ckpt = f"{scratch_dir}/good", f"{scratch_dir}/bad", f"{scratch_dir}/ckpt"
    _land(chunks[0])
    cleaning.start_ratings_load(spark, src, good, bad, ckpt).awaitTermination()
    for c in chunks[1:]:
        _land(c)
    cleaning.start_ratings_load(spark, src, good, bad, ckpt).awaitTermination()
    valid, rejected = split_ratings(read_table(spark, sf0001, "rating_system"))
    got_good = read_batches(spark, good, valid.schema).select(*valid.columns)
    got_bad = read_batches(spark, bad, rejected.schema).select(*rejected.columns)
    assert _rows(got_good) == _rows(valid)
    assert _rows(got_bad) == _rows(rejected)


def test_ratings_stream_replays_a_crashed_batch_without_duplicates(spark, sf0001, scratch_dir, monkeypatch):
    src = f"{scratch_dir}/src"
    for chunk in _split_source(f"{sf0001}/rating_system.parquet", src, 2):
        _land(chunk)
    good, bad, ckpt = f"{scratch_dir}/good", f"{scratch_dir}/bad", f"{scratch_dir}/ckpt"
    real = cleaning.write_batch
    calls = []

    def crash_after_first_write(df, path, batch_id):
        real(df, path, batch_id)
        calls.append(path)
        if len(calls) == 1:
            raise RuntimeError("simulated failure between the two writes of a batch")

    monkeypatch.setattr(cleaning, "write_batch", crash_after_first_write)
    with pytest.raises(Exception):
        cleaning.start_ratings_load(spark, src, good, bad, ckpt).awaitTermination()
    monkeypatch.setattr(cleaning, "write_batch", real)
    cleaning.start_ratings_load(spark, src, good, bad, ckpt).awaitTermination()
    valid, rejected = split_ratings(read_table(spark, sf0001, "rating_system"))
    assert _rows(read_batches(spark, good, valid.schema).select(*valid.columns)) == _rows(valid)
    assert _rows(read_batches(spark, bad, rejected.schema).select(*rejected.columns)) == _rows(rejected)


def test_merge_by_key_is_idempotent_and_local(spark, scratch_dir):
    from pyspark.sql import types as T

    from tallyho.streaming.io import merge_by_key

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table, staging = f"{scratch_dir}/t", f"{scratch_dir}/t.staging"
    merge_by_key(spark.createDataFrame([(i, "a") for i in range(50)], schema), table, ["k"],
                 staging=staging, buckets=8)
    change = spark.createDataFrame([(3, "b"), (77, "c")], schema)
    merge_by_key(change, table, ["k"], staging=staging, buckets=8)
    once = _rows(read_keyed(spark, table, schema))
    merge_by_key(change, table, ["k"], staging=staging, buckets=8)  # a replayed batch
    assert _rows(read_keyed(spark, table, schema)) == once
    assert once == sorted([(i, "a") for i in range(50) if i != 3] + [(3, "b"), (77, "c")], key=str)


def test_merge_by_key_recovers_a_swap_cut_short(spark, scratch_dir):
    import glob
    import shutil

    from pyspark.sql import types as T

    from tallyho.streaming.io import BUCKET_COL, merge_by_key

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.StringType())])
    table, staging = f"{scratch_dir}/t", f"{scratch_dir}/t.staging"
    merge_by_key(spark.createDataFrame([(i, "a") for i in range(40)], schema), table, ["k"],
                 staging=staging, buckets=4, batch_id=0)
    change = spark.createDataFrame([(1, "b")], schema)
    merge_by_key(change, table, ["k"], staging=staging, buckets=4, batch_id=1)
    expected = _rows(read_keyed(spark, table, schema))
    # Simulate a failure in the middle of the swap: the touched bucket was
    # removed from the table but its replacement never arrived.
    touched = spark.createDataFrame([(1,)], "k long").select(F.pmod(F.hash("k"), F.lit(4))).first()[0]
    for d in glob.glob(f"{table}/{BUCKET_COL}={touched}"):
        shutil.rmtree(d)
    merge_by_key(change, table, ["k"], staging=staging, buckets=4, batch_id=1)  # the replay
    assert _rows(read_keyed(spark, table, schema)) == expected
    assert len(expected) == 40


def test_items_by_hour_stream_counts_survive_restart(spark, sf0001, scratch_dir):
    src = f"{scratch_dir}/src"
    chunks = _split_source(f"{sf0001}/customer_orders.parquet", src, 2)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(chunks[0])
    state.start_items_by_hour(spark, src, out, ckpt).awaitTermination()
    _land(chunks[1])
    state.start_items_by_hour(spark, src, out, ckpt).awaitTermination()
    got = read_keyed(spark, out, state.HOURLY_SCHEMA)
    want = orders.items_by_hour(read_table(spark, sf0001, "customer_orders"))
    assert _rows(got) == _rows(want)


def test_current_plan_upsert_ignores_late_older_rows(spark, sf0001, scratch_dir):
    # Made-up plan changes: the second file brings a late, older row and a repeat.
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    schema = SCHEMAS["subscriptions"]
    first = [(1, 0, dt.date(2020, 1, 1)), (1, 1, dt.date(2020, 1, 8)), (2, 0, dt.date(2020, 2, 1))]
    later = [(1, 0, dt.date(2019, 12, 1)), (1, 1, dt.date(2020, 1, 8)), (2, 4, dt.date(2020, 3, 1)),
             (3, 9, dt.date(2020, 3, 1))]
    _write_rows(first, schema, f"{src}/a.parquet")
    plans = read_table(spark, sf0001, "plans")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    state.start_current_plan(spark, src, plans, out, ckpt).awaitTermination()
    _write_rows(later, schema, f"{src}/b.parquet")
    state.start_current_plan(spark, src, plans, out, ckpt).awaitTermination()
    got = _rows(read_keyed(spark, out, state.CURRENT_PLAN_SCHEMA))
    assert got == sorted([(1, 1, "basic monthly", dt.date(2020, 1, 8)), (2, 4, "churn", dt.date(2020, 3, 1)),
                          (3, 9, None, dt.date(2020, 3, 1))], key=str)


def test_late_plan_changes_leave_the_table_files_alone(spark, sf0001, scratch_dir):
    # Made-up plan changes: the second file holds late and repeated rows only, the third changes one customer.
    src, schema = f"{scratch_dir}/src", SCHEMAS["subscriptions"]
    os.makedirs(src)
    plans = read_table(spark, sf0001, "plans")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    newest = [(i, 1, dt.date(2020, 5, 1)) for i in range(200)]
    late = [(i, 2, dt.date(2020, 4, 1)) for i in range(200)] + newest[:50] + [(7, 0, dt.date(2020, 5, 1)), (8, 2, None)]
    files = []
    for name, rows in (("a", newest), ("b", late), ("c", [(9, 2, dt.date(2020, 5, 1))])):
        _write_rows(rows, schema, f"{src}/{name}.parquet")
        query = state.start_current_plan(spark, src, plans, out, ckpt)
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
        files.append({str(f.relative_to(out)) for f in Path(out).rglob("*.parquet")})
    assert files[0] == files[1]
    assert len({f.split("/")[0] for f in files[1] ^ files[2]}) == 1
    got = {r.customer_id: (r.plan_id, r.since) for r in read_keyed(spark, out, state.CURRENT_PLAN_SCHEMA).collect()}
    assert got == {i: (2 if i == 9 else 1, dt.date(2020, 5, 1)) for i in range(200)}


def test_latest_rating_replaces_earlier_rating(spark, scratch_dir):
    # Made-up ratings arriving in two files; order 10 is rated again, order 11 gets an invalid re-rating.
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    schema = SCHEMAS["rating_system"]
    _write_rows([(10, 2, "cold"), (11, 4, "fine")], schema, f"{src}/a.parquet")
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    state.start_latest_rating(spark, src, out, ckpt).awaitTermination()
    _write_rows([(10, 5, "hot now"), (11, 9, "typo"), (12, None, None)], schema, f"{src}/b.parquet")
    state.start_latest_rating(spark, src, out, ckpt).awaitTermination()
    got = _rows(read_keyed(spark, out, state.LATEST_RATING_SCHEMA))
    assert got == sorted([(10, 5, "hot now"), (11, 4, "fine"), (12, None, None)], key=str)


def test_newer_rating_in_a_larger_file_wins_within_a_batch(spark, scratch_dir):
    # Made-up ratings. Large files are read first, so reading order isn't arrival order.
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    schema = SCHEMAS["rating_system"]
    _write_rows([(10, 2, "old")], schema, f"{src}/b.parquet")
    _write_rows([(10, 4, "new"), *((i, 3, f"review {i}") for i in range(100, 3000))], schema, f"{src}/a.parquet")
    os.utime(f"{src}/b.parquet", (1_600_000_000, 1_600_000_000))
    state.start_latest_rating(spark, src, f"{scratch_dir}/out", f"{scratch_dir}/ckpt").awaitTermination()
    got = read_keyed(spark, f"{scratch_dir}/out", state.LATEST_RATING_SCHEMA).where("order_id = 10").collect()
    assert [tuple(r) for r in got] == [(10, 4, "new")]


def test_streams_refuse_output_without_its_progress(spark, sf0001, scratch_dir):
    plans = read_table(spark, sf0001, "plans")
    lines, trips, ratings, subs = (f"{sf0001}/{t}.parquet" for t in ("customer_orders", "runner_orders", "rating_system", "subscriptions"))
    starts = [
        lambda out, c: cleaning.start_order_lines_clean(spark, lines, out, c),
        lambda out, c: cleaning.start_deliveries_clean(spark, trips, out, c),
        lambda out, c: cleaning.start_ratings_load(spark, ratings, out, f"{out}-rejected", c),
        lambda out, c: state.start_items_by_hour(spark, lines, out, c),
        lambda out, c: state.start_current_plan(spark, subs, plans, out, c),
        lambda out, c: state.start_latest_rating(spark, ratings, out, c),
    ]
    for i, start in enumerate(starts):
        out = f"{scratch_dir}/out{i}"
        start(out, f"{out}-progress").awaitTermination()
        start(out, f"{out}-progress").awaitTermination()
        with pytest.raises(ValueError, match="no progress"):
            start(out, f"{out}-new")


def test_latest_rating_upsert_matches_a_plain_loop(spark, sf0001):
    got = state.run_latest_rating_upsert(spark, sf0001)
    latest = {}
    for r in pq.read_table(f"{sf0001}/rating_system.parquet").to_pylist():
        valid = (r["rating"] is None or 1 <= r["rating"] <= 5) and (r["review"] is None or len(r["review"]) <= 150)
        if valid:
            latest[r["order_id"]] = (r["order_id"], r["rating"], r["review"])
    assert _rows(got) == sorted(latest.values(), key=str)


# ---- approximate answers stay inside their promised error ----

def test_subscriber_count_approx_within_two_percent(spark, sf001):
    subs = Tables(spark, sf001).subscriptions
    exact = subscriptions.subscriber_count(subs).first()[0]
    approx = subscriptions.subscriber_count_approx(subs).first()[0]
    assert abs(approx - exact) <= 0.02 * exact
    assert approx == subscriptions.subscriber_count_approx(subs).first()[0]


def test_dwell_percentiles_approx_rank_error(spark, sf001):
    nodes = Tables(spark, sf001).customer_nodes
    closed = nodes.distinct().where(F.col("end_date").isNotNull() & (F.col("end_date") != F.lit(dt.date(9999, 12, 31))))
    lengths = {}
    for r in closed.select("region_id", F.datediff("end_date", "start_date").alias("x")).collect():
        lengths.setdefault(r["region_id"], []).append(r["x"])
    for r in allocation.dwell_percentiles_approx(nodes).collect():
        xs = sorted(lengths[r["region_id"]])
        n = len(xs)
        for p, v in ((0.5, r["p50"]), (0.8, r["p80"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


# ---- hand-worked cases the generated tables do not exercise ----


def test_subscription_edge_cases(spark):
    # Made-up histories: repeated churn rows, a second trial in a later year.
    subs = spark.createDataFrame([
        (1, 0, dt.date(2020, 1, 1)), (1, 4, dt.date(2020, 1, 8)), (1, 4, dt.date(2020, 1, 8)),
        (1, 0, dt.date(2021, 5, 1)), (1, 1, dt.date(2021, 5, 8)),
        (2, 0, dt.date(2020, 3, 1)), (2, 2, dt.date(2020, 3, 8)), (2, 1, dt.date(2020, 6, 8)),
    ], SCHEMAS["subscriptions"])
    plans = spark.createDataFrame([(0, "trial", None), (1, "basic monthly", None), (2, "pro monthly", None),
                                   (3, "pro annual", None), (4, "churn", None)], SCHEMAS["plans"])
    assert subscriptions.trial_churn(subs, plans, denominator=2).first()["churned"] == 1
    assert subscriptions.downgrades(subs, plans).first()["downgrades"] == 1
    assert subscriptions.plan_change_count(subs, plans).first()["changes"] == 5
    paths = {r["path"]: r["customers"] for r in subscriptions.plan_path_counts(subs, plans).collect()}
    assert paths == {"trial > churn > trial > basic monthly": 1, "trial > pro monthly > basic monthly": 1}
    mix = {r["plan_name"]: r["transitions"] for r in subscriptions.post_trial_plan_mix(subs, plans).collect()}
    assert mix == {"churn": 1, "basic monthly": 1, "pro monthly": 1}


def test_payment_schedule_upgrade_credit(spark):
    # Made-up customer: basic monthly from 31 Jan, pro monthly from 15 Mar, churn in May.
    subs = spark.createDataFrame([(1, 0, dt.date(2020, 1, 24)), (1, 1, dt.date(2020, 1, 31)),
                                  (1, 2, dt.date(2020, 3, 15)), (1, 4, dt.date(2020, 5, 20))],
                                 SCHEMAS["subscriptions"])
    from decimal import Decimal
    plans = spark.createDataFrame([(0, "trial", Decimal("0")), (1, "basic monthly", Decimal("7.90")),
                                   (2, "pro monthly", Decimal("15.90")), (4, "churn", None)], SCHEMAS["plans"])
    got = [(r["plan_name"], r["payment_date"], r["payment"], r["payment_order"])
           for r in billing.payment_schedule_anchored(subs, plans).orderBy("payment_order").collect()]
    assert got == [
        ("basic monthly", dt.date(2020, 1, 31), 7.9, 1), ("basic monthly", dt.date(2020, 2, 29), 7.9, 2),
        ("pro monthly", dt.date(2020, 3, 15), 8.0, 3), ("pro monthly", dt.date(2020, 4, 15), 15.9, 4),
        ("pro monthly", dt.date(2020, 5, 15), 15.9, 5),
    ]
    drift = [(r["payment_date"], r["payment_order"]) for r in billing.payment_schedule(subs, plans).collect()]
    # Five dated payments, then the churn row's single undated row ranked last.
    assert sorted(drift, key=lambda r: r[1]) == [
        (dt.date(2020, 1, 31), 1), (dt.date(2020, 2, 29), 2), (dt.date(2020, 3, 15), 3),
        (dt.date(2020, 4, 15), 4), (dt.date(2020, 5, 15), 5), (None, 6),
    ]


def test_source_tables_as_sql_views(spark, sf0001):
    Tables(spark, sf0001).register_views(["plans", "subscriptions"])
    got = spark.sql("SELECT p.plan_name, COUNT(*) AS n FROM subscriptions s JOIN plans p USING (plan_id) "
                    "GROUP BY p.plan_name").collect()
    assert sum(r["n"] for r in got) == Tables(spark, sf0001).subscriptions.join(
        Tables(spark, sf0001).plans, "plan_id").count()


def test_command_line_finds_every_job():
    from tallyho.__main__ import jobs

    found = jobs()
    assert {"customer_spend", "payment_schedule", "current_plan_upsert", "delivery_report"} <= set(found)
    assert "to_end" not in found and len(found) >= 88


# ---- plan shape ----

def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_history_shuffles_the_data_once(spark):
    from tallyho.operators.sequence import with_history

    df = spark.createDataFrame([(1, dt.date(2020, 1, 1), 1)], "k long, d date, p int")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(with_history(df, ["k"], ["d"], next_cols=["p"], prev_cols=["p"], rank="r"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    # One exchange of the rows for the window; the edge summary is exchanged for
    # its aggregate, its window over buckets, and the join. Never the rows again.
    on_bucket = [e for e in exchanges if "_seq_bucket" in e]
    assert len(on_bucket) == 3, exchanges
    assert len(exchanges) == 4, exchanges


def test_numbering_never_gathers_the_rows(spark, sf0001):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        cleaned = orders.clean_order_lines(Tables(spark, sf0001).customer_orders)
        plan, parts = _plan(cleaned), cleaned.select(F.spark_partition_id()).distinct().count()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # Only the per-range totals (one row per range) meet in a single partition.
    assert plan.count("Exchange SinglePartition") == 1
    assert parts > 1


def test_year_filter_reaches_the_scan(spark, sf0001):
    plan = _plan(subscriptions.run_annual_upgrades(spark, sf0001))
    assert "PushedFilters: [IsNotNull(start_date), GreaterThanOrEqual(start_date" in plan


def test_lookups_are_broadcast(spark, sf0001):
    plan = _plan(orders.run_delivered_by_product(spark, sf0001))
    assert "BroadcastExchange" in plan


def test_exclusions_are_parsed_once_a_line(spark):
    lines = spark.createDataFrame([(1, "1, 2,3,2", "2", "3")], "id int, toppings string, exclusions string, extras string")
    used = lines.select(ingredients._multiset_ids("toppings", "exclusions", "extras").alias("ids"))
    assert used.first().ids == [1, 3, 3]
    # the test of each topping names the parsed list and doesn't parse it
    for inner in re.findall(r"lambdafunction\(NOT coalesce\((.*?)\), lambda", _plan(used)):
        assert "split" not in inner and "exclusions" not in inner


def test_delivery_report_leaves_the_loaded_ratings(spark, sf0001):
    rows = ratings.run_delivery_report(spark, sf0001).count()
    folder = f"{table_root(spark)}/delivery_report-{source_tag(sf0001)}"
    given = Tables(spark, sf0001).rating_system.count()
    stored, rejected = (spark.read.parquet(f"{folder}/{t}") for t in ("ratings", "rejected"))
    assert 0 < rows and 0 < rejected.count() and stored.count() + rejected.count() == given


def test_a_merge_reads_only_the_buckets_it_touches(spark, scratch_dir, monkeypatch):
    table, staging = f"{scratch_dir}/table", f"{scratch_dir}/staging"
    first = spark.createDataFrame([(i, 5) for i in range(200)], "id int, at int")
    merge_by_key(first, table, ["id"], staging=staging, buckets=16, greatest_by=["at"])
    plans, join = [], type(first).join

    def watched(self, *args, **kwargs):
        plans.append(_plan(out := join(self, *args, **kwargs)))
        return out

    monkeypatch.setattr(type(first), "join", watched)
    merge_by_key(spark.createDataFrame([(7, 9), (8, 1)], "id int, at int"), table, ["id"], staging=staging, buckets=16, greatest_by=["at"])
    assert len(plans) == 2 and all(re.search(r"PartitionFilters: \[[^\]]*key_bucket", p) for p in plans)
    monkeypatch.undo()
    stored = dict(spark.read.parquet(table).select("id", "at").collect())
    assert stored == {i: 5 for i in range(200)} | {7: 9}
