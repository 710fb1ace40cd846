"""Next and previous rows, and ranks, inside an ordered history, without a hot-key task.

``lead``/``lag``/``rank`` over ``Window.partitionBy(key)`` send every row of
a key to one task. When one key holds a large share of a table (a single
account with a third of all rows), that task becomes the whole job. Here the
window runs over ``(key, bucket)`` instead, where the bucket is a coarse,
order-preserving slice of the ordering column (a calendar month by default).
Only the rows at the edge of a bucket need something from another bucket:
the first or last row of the neighbouring non-empty bucket, or the number of
rows in earlier buckets. Those come from a one-row-per-bucket summary whose
per-key size is bounded by the number of buckets (months in the history),
not by the number of rows.

What stays in one task is one (key, bucket). In the histories built here that
is bounded by construction: de-duplicated plan changes hold at most one row
per plan per customer-day, payments at most one per plan row per month, and
node spells a handful per customer-month. A caller with denser histories
passes a finer ``bucket`` (a day, an hour).

Most tables have few long histories or none. ``long_keys`` finds them, and then
only these are cut into buckets: every other key is one plain window, and the
edge summary covers the long histories alone.

Plan shape: one exchange of the data on ``(key, bucket)`` for the window,
one partial aggregate of bucket edges, a small window over the edges, and a
join that re-uses the window's partitioning on the large side. Next values,
previous values and ranks all come out of that single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_seq_bucket"

#: Rows that one task sorts with ease, whatever the table.
LONG_HISTORY = 10_000
#: Most keys that are cut into buckets. Every other key then has less than a thousandth of all rows.
MOST_LONG_KEYS = 1_000


def month_bucket(c: str | Column) -> Column:
    """Months since year 0 of a date column; preserves date order."""
    c = F.col(c) if isinstance(c, str) else c
    return F.year(c) * F.lit(12) + F.month(c)


def long_keys(df: DataFrame, key: str) -> list:
    """The keys with the longest histories, for ``with_history``: those of more than
    ``LONG_HISTORY`` rows, and of these the ``MOST_LONG_KEYS`` longest."""
    sizes = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") > LONG_HISTORY)
    return [row[key] for row in sizes.orderBy(F.desc("count")).limit(MOST_LONG_KEYS).collect()]


def with_history(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    next_cols: Sequence[str] = (),
    prev_cols: Sequence[str] = (),
    rank: str | None = None,
    next_prefix: str = "next_",
    prev_prefix: str = "prev_",
    bucket: Column | None = None,
    short: bool = False,
    long: Sequence | None = None,
) -> DataFrame:
    """Add, per row, values from the next and previous rows of the same ``key``
    in ascending ``order``, and optionally ``rank``: the ``rank()`` of
    ``order[0]`` within the key (ties share a rank).

    ``order`` must be a total order within a key (de-duplicate first) and
    non-decreasing in ``bucket`` (an integral column); ``bucket`` defaults to
    the calendar month of ``order[0]``. Rows with no next (previous) row get
    NULLs.

    ``short`` says that no key has more rows than a task can sort, as with a
    customer's distinct plan changes. One plain window does the work then, and
    the input is read once.

    ``long`` names the values of a single ``key`` column whose histories are too
    long for that, as ``long_keys`` finds them; all others count as short.
    """
    key = list(key)
    if short or (long is not None and not long):
        by_order = Window.partitionBy(*key).orderBy(*order)
        added = [F.lead(c).over(by_order).alias(next_prefix + c) for c in next_cols]
        added += [F.lag(c).over(by_order).alias(prev_prefix + c) for c in prev_cols]
        if rank:
            added.append(F.rank().over(Window.partitionBy(*key).orderBy(order[0])).cast("bigint").alias(rank))
        return df.select("*", *added)
    bucket = bucket if bucket is not None else month_bucket(order[0])
    # A NULL leading order value sorts first in the window; give it the lowest
    # bucket so the bucket order agrees and its edges still join.
    bucket = F.coalesce(bucket.cast("long"), F.lit(-(2 ** 62)))
    # The window groups NULL keys into one history, but the edge join below
    # cannot match NULL keys; so a NULL-key history is kept in a single bucket.
    any_null_key = F.lit(False)
    for k in key:
        any_null_key = any_null_key | F.col(k).isNull()
    whole = any_null_key if long is None else any_null_key | ~F.col(key[0]).isin(list(long))
    bucket = F.when(whole, F.lit(0)).otherwise(bucket)
    order_cols = [F.col(c) for c in order]
    sort_key = F.struct(*order_cols)
    b = df.withColumn(_BUCKET, bucket)

    in_bucket = Window.partitionBy(*key, _BUCKET).orderBy(*order_cols)
    inner, edge_aggs, edge_cols = [], [], []
    across = Window.partitionBy(*key).orderBy(_BUCKET)
    if next_cols:
        payload = F.struct(*[F.col(c) for c in next_cols])
        inner.append(F.lead(payload, 1).over(in_bucket).alias("_seq_in_next"))
        edge_aggs.append(F.min_by(payload, sort_key).alias("_seq_first"))
        edge_cols.append(F.lead("_seq_first", 1).over(across).alias("_seq_x_next"))
    if prev_cols:
        payload = F.struct(*[F.col(c) for c in prev_cols])
        inner.append(F.lag(payload, 1).over(in_bucket).alias("_seq_in_prev"))
        edge_aggs.append(F.max_by(payload, sort_key).alias("_seq_last"))
        edge_cols.append(F.lag("_seq_last", 1).over(across).alias("_seq_x_prev"))
    if rank:
        by_first = Window.partitionBy(*key, _BUCKET).orderBy(order_cols[0])
        inner.append(F.rank().over(by_first).alias("_seq_in_rank"))
        edge_aggs.append(F.count(F.lit(1)).alias("_seq_n"))
        earlier = across.rowsBetween(Window.unboundedPreceding, -1)
        edge_cols.append(F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_x_off"))
    if not edge_aggs:
        return df

    with_inner = b.select("*", *inner)
    cut = b if long is None else b.where(F.col(key[0]).isin(list(long)))
    edges = cut.groupBy(*key, _BUCKET).agg(*edge_aggs).select(*key, _BUCKET, *edge_cols)
    # A plain equi-join on the window's own partitioning keys: the large side is
    # not shuffled again. (Rows with a NULL key sit in one bucket, see above, so
    # they never need an edge from another bucket.)
    joined = with_inner.join(edges, on=[*key, _BUCKET], how="left")

    out = [F.col(c) for c in df.columns]
    if next_cols:
        nxt = F.coalesce(F.col("_seq_in_next"), F.col("_seq_x_next"))
        out += [nxt.getField(c).alias(next_prefix + c) for c in next_cols]
    if prev_cols:
        prv = F.coalesce(F.col("_seq_in_prev"), F.col("_seq_x_prev"))
        out += [prv.getField(c).alias(prev_prefix + c) for c in prev_cols]
    if rank:
        offset = F.coalesce(F.col("_seq_x_off"), F.lit(0))
        out.append((offset + F.col("_seq_in_rank")).cast("bigint").alias(rank))
    return joined.select(*out)


def with_neighbour(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    *,
    direction: str = "next",
    prefix: str | None = None,
    bucket: Column | None = None,
    short: bool = False,
    long: Sequence | None = None,
) -> DataFrame:
    """Add ``<prefix><c>`` for each ``c`` in ``carry`` from the next (or
    previous) row of the same ``key``; see ``with_history``."""
    if direction == "next":
        return with_history(df, key, order, next_cols=carry, next_prefix=prefix or "next_", bucket=bucket, short=short, long=long)
    if direction == "previous":
        return with_history(df, key, order, prev_cols=carry, prev_prefix=prefix or "prev_", bucket=bucket, short=short, long=long)
    raise ValueError("direction must be 'next' or 'previous'")


def with_rank(df: DataFrame, key: Sequence[str], order: str, name: str, *, bucket: Column | None = None) -> DataFrame:
    """Add ``name``: ``rank()`` of ``order`` within ``key``; see ``with_history``."""
    return with_history(df, key, [order], rank=name, bucket=bucket)
