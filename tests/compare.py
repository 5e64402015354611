"""Comparing a Spark result with the same query stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = [
    "play_log", "song_meta", "film", "store", "staff", "inventory", "renter", "rental",
    "payment", "trips", "stations", "access_log", "region", "nation", "customer", "supplier",
    "part", "orders", "lineitem", "documents", "product_review",
]


def duckdb_for(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if hasattr(v, "asDict"):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.asDict().items())))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, bytes):
        return ("b", v.hex())
    return ("v", v)


def _sort_key(row):
    def k(x):
        tag, v = x
        if tag == "f":
            return ("f", round(v, 4) if math.isfinite(v) else str(v))
        return (tag, str(v))
    return tuple((v is None, k(v) if v is not None else None) for v in row)


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if a[0] == "f" or b[0] == "f":
        try:
            x, y = float(a[1]), float(b[1])
        except (TypeError, ValueError):
            return False
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) if v is not None else None for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql):
    return [tuple(_norm(v) if v is not None else None for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows, sql_rows, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two row lists (empty when they are equal as multisets)."""
    problems = []
    if len(spark_rows) != len(sql_rows):
        problems.append(f"row count {len(spark_rows)} != {len(sql_rows)}")
    a = spark_rows if ordered else sorted(spark_rows, key=_sort_key)
    b = sql_rows if ordered else sorted(sql_rows, key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_same(p, q) for p, q in zip(x, y)):
            problems.append(f"row {i}: spark={x} sql={y}")
            if len(problems) >= limit:
                break
    return problems
