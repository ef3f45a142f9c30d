"""Helpers that compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ("payments", "accounts", "payment_pages", "signal_weights", "payment_reviews")


def data_dir(name: str) -> str:
    """A folder of tables; TEST_DATA_DIR names the folder that holds sf0.001, sf0.01, sf0.1 and odd."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL over views named after the input tables; return column names and rows."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return float(f"{float(v):.9g}")
    if isinstance(v, list | tuple):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    """A multiset of rows with floats rounded to nine significant digits and times in naive UTC."""
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = normalise(spark_rows), normalise(ref_rows)
    only_spark = list((a - b).elements())[:limit]
    only_ref = list((b - a).elements())[:limit]
    return f"spark has {sum(a.values())} rows, reference {sum(b.values())}; only in spark: {only_spark}; only in reference: {only_ref}"


def same_rows(spark_rows, ref_rows) -> bool:
    return normalise(spark_rows) == normalise(ref_rows)
