"""Compare a Spark result with a DuckDB query over the same Parquet tables.

Used by the test suite to check each analysis against its reference SQL.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import DataFrame


def duckdb_views(tables_dir: str):
    """A DuckDB connection with one view per source table under ``tables_dir``."""
    import duckdb

    con = duckdb.connect()
    for f in sorted(os.listdir(tables_dir)):
        if f.endswith(".parquet"):
            name = f[: -len(".parquet")]
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{f}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    """Sort key: exact values first, so that rows which differ by rounding only meet."""
    exact = [None if isinstance(x, float) else x for x in row]
    rounded = [round(x, 3) if isinstance(x, float) else None for x in row]
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0) for x in (*exact, *rounded, *row))


def _same(a, b, places: int) -> bool:
    """Equal rows, where floating-point numbers may differ by one in the last place compared."""
    return all(
        abs(x - y) <= 10.0**-places if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b, strict=True)
    )


def normalise(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def compare(df: DataFrame, con, sql: str, places: int = 6, ordered: bool = False) -> list[str]:
    """Return a list of differences (empty when the results agree)."""
    problems = []
    spark_cols = df.columns
    rel = con.sql(sql)
    duck_cols = rel.columns
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        problems.append(f"columns differ: spark={spark_cols} duckdb={duck_cols}")
    got = normalise([tuple(r) for r in df.collect()], ordered)
    want = normalise(rel.fetchall(), ordered)
    if len(got) != len(want):
        problems.append(f"row counts differ: spark={len(got)} duckdb={len(want)}")
    unlike = [(g, w) for g, w in zip(got, want) if not _same(g, w, places)]
    if unlike and len(got) == len(want):
        problems.append(f"values differ; (spark, duckdb) rows: {unlike[:5]}")
    return problems
