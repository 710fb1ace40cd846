"""Declared schemas and readers for the source tables.

Every table is read with its declared schema, never inferred, so a file
with a drifted type fails loudly instead of silently changing results.
Tables live as ``<root>/<name>.parquet`` (a file or a directory of part
files); ``root`` is any Hadoop-compatible path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # restaurant loyalty
    "dish_sales": _schema(("customer_id", _S), ("order_date", _D), ("product_id", _I)),
    "menu": _schema(("product_id", _I), ("product_name", _S), ("price", _MONEY)),
    "members": _schema(("customer_id", _S), ("join_date", _D)),
    # pizza delivery
    "customer_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("pizza_id", _I),
        ("exclusions", _S), ("extras", _S), ("order_time", _TS),
    ),
    "runner_orders": _schema(
        ("order_id", _L), ("runner_id", _L), ("pickup_time", _S),
        ("distance", _S), ("duration", _S), ("cancellation", _S),
    ),
    "runners": _schema(("runner_id", _L), ("registration_date", _D)),
    "pizzas": _schema(("pizza_id", _I), ("pizza_name", _S), ("toppings", _S)),
    "pizza_toppings": _schema(("topping_id", _I), ("topping_name", _S)),
    "rating_system": _schema(("order_id", _L), ("rating", _I), ("review", _S)),
    "rating_submissions": _schema(("order_id", _L), ("rating", _I), ("review", _S), ("received_at", _TS)),
    # video subscriptions
    "plans": _schema(("plan_id", _I), ("plan_name", _S), ("price", _MONEY)),
    "subscriptions": _schema(("customer_id", _L), ("plan_id", _I), ("start_date", _D)),
    # bank node allocation
    "customer_nodes": _schema(
        ("customer_id", _L), ("region_id", _I), ("node_id", _I),
        ("start_date", _D), ("end_date", _D),
    ),
    "regions": _schema(("region_id", _I), ("region_name", _S)),
    "customer_transactions": _schema(
        ("txn_id", _L), ("customer_id", _L), ("txn_date", _D), ("txn_type", _S), ("txn_amount", _MONEY),
    ),
}

# Fixed-size lookup tables. Their row counts do not grow with the fact
# tables, so they may be broadcast once a row-count check confirms the bound.
LOOKUPS = frozenset({"menu", "pizzas", "pizza_toppings", "plans", "regions"})

# Largest lookup we agree to broadcast. Far above any real menu or plan list,
# far below what would stress executor memory.
MAX_BROADCAST_ROWS = 100_000


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


# (application id, lookup path) -> whether the row-count check allowed a broadcast.
# The check is a ``limit(MAX_BROADCAST_ROWS + 1).count()``, whose cost is bounded
# whatever the table size. Above the bound the lookup is joined like any other
# table (a shuffle join, which adaptive execution may still turn into a
# broadcast from measured sizes).
_SMALL_LOOKUPS: dict[tuple[str, str], bool] = {}


class Tables:
    """Source tables under one root, read lazily with declared schemas.

    Lookup tables are size-checked once per application and path, then
    broadcast; fact tables are plain scans so Catalyst can prune columns and
    push filters into the Parquet reader.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def register_views(self, names: list[str] | None = None) -> list[str]:
        """Register source tables (default: all) as temporary views of the
        same name, read with their declared schemas, for ad-hoc ``spark.sql``."""
        names = list(names or SCHEMAS)
        for name in names:
            getattr(self, name).createOrReplaceTempView(name)
        return names

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        df = read_table(self.spark, self.root, name)
        if name in LOOKUPS:
            key = (self.spark.sparkContext.applicationId, table_path(self.root, name))
            if key not in _SMALL_LOOKUPS:
                _SMALL_LOOKUPS[key] = df.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS
            return F.broadcast(df) if _SMALL_LOOKUPS[key] else df
        return df
