"""Bank node allocation: nodes per region, customers per region, and how long
customers stay on a node before being reallocated.

``customer_nodes`` holds one row per spell of a customer on a node.
Identical repeated rows are read once wherever spells are counted or
measured (the distinct-count reports are unaffected by repeats). A spell is
*closed* when its end date is neither NULL nor the open-end marker
(9999-12-31); its length is end minus start in days (negative lengths from
bad rows are kept as they are).

Scale notes. Exact percentiles use Spark's ``percentile`` aggregate, which
keeps one counter per distinct value (spell lengths take few values), merges
partial results map-side, and so never gathers a region's rows in one task.
The approximate variant uses a Greenwald-Khanna sketch of fixed size.
Back-to-back stays on a node are found with the neighbour operator, which
spreads the customers of very many spells over tasks by month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators.sequence import long_keys, with_history, with_neighbour
from tallyho.sources.tables import Tables

OPEN_END = dt.date(9999, 12, 31)
PERCENTILES = (0.5, 0.8, 0.95)


def spells(customer_nodes: DataFrame) -> DataFrame:
    """Distinct allocation spells."""
    return customer_nodes.distinct()


def _closed(df: DataFrame, open_end: dt.date) -> DataFrame:
    return df.where(F.col("end_date").isNotNull() & (F.col("end_date") != F.lit(open_end)))


def _length() -> F.Column:
    return F.datediff("end_date", "start_date")


def node_count(customer_nodes: DataFrame) -> DataFrame:
    """Distinct node ids, whatever the region."""
    return customer_nodes.agg(F.count_distinct("node_id").alias("nodes"))


def nodes_by_region(customer_nodes: DataFrame) -> DataFrame:
    """Distinct node ids per region."""
    return customer_nodes.groupBy("region_id").agg(F.count_distinct("node_id").alias("num_nodes"))


def allocations_by_region(customer_nodes: DataFrame) -> DataFrame:
    """Distinct allocation spells with a customer per region (a customer counts once per spell)."""
    return spells(customer_nodes).groupBy("region_id").agg(F.count("customer_id").alias("allocations"))


def customers_by_region(customer_nodes: DataFrame) -> DataFrame:
    """Distinct customers allocated to each region."""
    return customer_nodes.groupBy("region_id").agg(F.count_distinct("customer_id").alias("customers"))


def dwell_by_customer_node(customer_nodes: DataFrame) -> DataFrame:
    """Mean spell length per (customer, node); open spells ending 9999-12-31 included."""
    return spells(customer_nodes).groupBy("customer_id", "node_id").agg(
        F.avg(_length()).alias("avg_num_days")
    )


def mean_dwell(customer_nodes: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Mean length of closed spells."""
    return _closed(spells(customer_nodes), open_end).agg(F.avg(_length()).alias("avg_days"))


def node_stay_days(customer_nodes: DataFrame, open_end: dt.date = OPEN_END) -> DataFrame:
    """Mean length of stays: maximal runs of consecutive spells on one node,
    from the run's first start to its last end, counting runs whose last
    spell is closed."""
    s = spells(customer_nodes).select(
        "customer_id", "node_id", "start_date",
        F.coalesce("end_date", F.lit(open_end)).alias("end"), F.col("end_date").isNull().alias("_end_null"),
    )
    # Spells ordered by start, then end (NULL last); node only breaks exact ties.
    order = ["start_date", "end", "_end_null", "node_id"]
    key = ["customer_id"]
    long = long_keys(customer_nodes, "customer_id")
    s = with_history(s, key, order, prev_cols=["node_id"], next_cols=["node_id"], long=long)
    starts_run = F.col("prev_node_id").isNull() | (F.col("prev_node_id") != F.col("node_id"))
    ends_run = F.col("next_node_id").isNull() | (F.col("next_node_id") != F.col("node_id"))
    edges = s.where(starts_run | ends_run).select(*key, *order, starts_run.alias("is_start"), ends_run.alias("is_end"))
    edges = with_neighbour(edges, key, order, ["end"], direction="next", long=long)
    runs = edges.where("is_start").select(
        "start_date", F.when(F.col("is_end"), F.col("end")).otherwise(F.col("next_end")).alias("last_end")
    )
    return runs.where(F.col("last_end") != F.lit(open_end)).agg(F.avg(F.datediff("last_end", "start_date")).alias("avg_days"))


def dwell_percentiles(customer_nodes: DataFrame, open_end: dt.date = OPEN_END,
                      percentiles=PERCENTILES) -> DataFrame:
    """Exact, linearly interpolated percentiles of closed spell length per region."""
    closed = _closed(spells(customer_nodes), open_end)
    p = closed.groupBy("region_id").agg(F.percentile(_length(), list(percentiles)).alias("_p"))
    return p.select("region_id", *[F.col("_p")[i].alias(f"p{round(q * 100)}") for i, q in enumerate(percentiles)])


def dwell_percentiles_approx(customer_nodes: DataFrame, open_end: dt.date = OPEN_END,
                             percentiles=PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles (rank error at most n / ``accuracy``) per region,
    each an actual spell length."""
    closed = _closed(spells(customer_nodes), open_end)
    p = closed.groupBy("region_id").agg(
        F.percentile_approx(_length(), list(percentiles), accuracy).alias("_p")
    )
    return p.select(
        "region_id", *[F.col("_p")[i].cast("bigint").alias(f"p{round(q * 100)}") for i, q in enumerate(percentiles)]
    )


def transactions_by_node(transactions: DataFrame, customer_nodes: DataFrame, regions: DataFrame) -> DataFrame:
    """Number and amount of transactions per node, by the spell that covers the day of each.

    Of several such spells the latest start counts, then the latest end, the highest region
    and node. Transactions outside every spell are counted with a NULL region and node.

    Customers, days and spells meet by calendar month, so neither a busy customer nor a spell
    of many years makes one large group. A day's transactions are summed before that.
    """
    days = transactions.distinct().groupBy("customer_id", "txn_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("money")
    ).withColumn("month", F.trunc("txn_date", "month"))
    span = days.agg(F.struct(F.min("txn_date").alias("first"), F.max("txn_date").alias("last"))).scalar()
    end = F.coalesce("end_date", F.lit(OPEN_END))
    # spells last as long as there are transactions
    first, last = F.greatest("start_date", span["first"]), F.least(end, span["last"])
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))
    spell = F.struct(F.col("start_date").alias("start"), end.alias("end"), F.col("end_date").isNull().alias("open"), "region_id", "node_id")
    covering = spells(customer_nodes).where(first <= last).select(
        F.col("customer_id").alias("of"), spell.alias("spell"), F.explode(months).alias("in_month")
    )
    covers = (F.col("customer_id") == F.col("of")) & (F.col("month") == F.col("in_month"))
    covers &= F.col("txn_date").between(F.col("spell.start"), F.col("spell.end"))
    placed = days.join(covering, covers, "left").groupBy("customer_id", "txn_date").agg(
        F.max("spell").alias("spell"), F.first("n").alias("n"), F.first("money").alias("money")
    )
    totals = placed.groupBy("spell.region_id", "spell.node_id").agg(
        F.sum("n").alias("transactions"), F.coalesce(F.sum("money"), F.lit(0)).cast("decimal(22,2)").alias("amount")
    )
    return totals.join(regions, "region_id", "left").select("region_id", "region_name", "node_id", "transactions", "amount")


# ---- jobs ----

def run_node_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return node_count(Tables(spark, tables_dir).customer_nodes)


def run_nodes_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nodes_by_region(Tables(spark, tables_dir).customer_nodes)


def run_allocations_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return allocations_by_region(Tables(spark, tables_dir).customer_nodes)


def run_customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers_by_region(Tables(spark, tables_dir).customer_nodes)


def run_dwell_by_customer_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwell_by_customer_node(Tables(spark, tables_dir).customer_nodes)


def run_mean_dwell(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_dwell(Tables(spark, tables_dir).customer_nodes)


def run_node_stay_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return node_stay_days(Tables(spark, tables_dir).customer_nodes)


def run_dwell_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwell_percentiles(Tables(spark, tables_dir).customer_nodes)


def run_dwell_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dwell_percentiles_approx(Tables(spark, tables_dir).customer_nodes)


def run_transactions_by_node(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return transactions_by_node(t.customer_transactions, t.customer_nodes, t.regions)


# ---- reference SQL (DuckDB dialect) ----

_CLOSED = """
c AS (SELECT region_id, end_date - start_date AS len
      FROM (SELECT DISTINCT * FROM customer_nodes) d
      WHERE end_date IS NOT NULL AND end_date <> DATE '9999-12-31')
"""

NODE_COUNT_SQL = "SELECT COUNT(DISTINCT node_id) AS nodes FROM customer_nodes"
NODES_BY_REGION_SQL = "SELECT region_id, COUNT(DISTINCT node_id) AS num_nodes FROM customer_nodes GROUP BY region_id"
ALLOCATIONS_BY_REGION_SQL = """
SELECT region_id, COUNT(customer_id) AS allocations FROM (SELECT DISTINCT * FROM customer_nodes) d GROUP BY region_id
"""
CUSTOMERS_BY_REGION_SQL = """
SELECT region_id, COUNT(DISTINCT customer_id) AS customers FROM customer_nodes GROUP BY region_id
"""
DWELL_BY_CUSTOMER_NODE_SQL = """
SELECT customer_id, node_id, AVG(end_date - start_date) AS avg_num_days
FROM (SELECT DISTINCT * FROM customer_nodes) d GROUP BY customer_id, node_id
"""
MEAN_DWELL_SQL = f"WITH {_CLOSED} SELECT AVG(len) AS avg_days FROM c"

NODE_STAY_DAYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM customer_nodes),
o AS (SELECT *, lag(node_id) OVER w AS pn,
             row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, end_date NULLS LAST, node_id, region_id)),
r AS (SELECT *, SUM(CASE WHEN pn IS NULL OR pn <> node_id THEN 1 ELSE 0 END)
                  OVER (PARTITION BY customer_id ORDER BY rn ROWS UNBOUNDED PRECEDING) AS run
      FROM o),
b AS (SELECT customer_id, run, MIN(rn) AS r0, MAX(rn) AS r1 FROM r GROUP BY customer_id, run),
s AS (SELECT f.start_date AS first_start, l.end_date AS last_end
      FROM b JOIN r f ON f.customer_id = b.customer_id AND f.rn = b.r0
             JOIN r l ON l.customer_id = b.customer_id AND l.rn = b.r1)
SELECT AVG(last_end - first_start) AS avg_days FROM s
WHERE last_end IS NOT NULL AND last_end <> DATE '9999-12-31'
"""

DWELL_PERCENTILES_SQL = f"""
WITH {_CLOSED}
SELECT region_id, quantile_cont(len, 0.5) AS p50, quantile_cont(len, 0.8) AS p80, quantile_cont(len, 0.95) AS p95
FROM c GROUP BY region_id
"""

TRANSACTIONS_BY_NODE_SQL = """
WITH t AS (SELECT row_number() OVER () AS row_id, * FROM (SELECT DISTINCT * FROM customer_transactions)),
s AS (SELECT DISTINCT * FROM customer_nodes),
m AS (SELECT t.row_id, t.txn_amount, s.region_id, s.node_id,
             row_number() OVER (PARTITION BY t.row_id ORDER BY s.start_date DESC NULLS LAST, s.end_date DESC NULLS FIRST,
                                s.region_id DESC, s.node_id DESC) AS place
      FROM t LEFT JOIN s ON s.customer_id = t.customer_id AND t.txn_date >= s.start_date
                        AND (s.end_date IS NULL OR t.txn_date <= s.end_date))
SELECT m.region_id, r.region_name, m.node_id, COUNT(*) AS transactions,
       CAST(COALESCE(SUM(m.txn_amount), 0) AS DECIMAL(22,2)) AS amount
FROM m LEFT JOIN regions r ON r.region_id = m.region_id WHERE place = 1 GROUP BY ALL
"""
