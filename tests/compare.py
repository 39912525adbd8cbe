"""Compare a Spark result with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "order_messages", "payment_messages", "minute_metrics", "product_window_metrics", "api_requests", "offset_snapshots",
)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", value.isoformat())
    if isinstance(value, float):
        if math.isnan(value):
            return ("f", "nan")
        if math.isinf(value):
            return ("f", str(value))
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, bytes):
        return ("b", value)
    if value is None:
        return ("n", "")
    return (type(value).__name__, value)


def _close(a, b) -> bool:
    if a == b:
        return True
    if a[0] == "f" and b[0] == "f" and isinstance(a[1], float) and isinstance(b[1], float):
        return abs(a[1] - b[1]) <= 1e-6 * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] in ("int", "f") and b[0] in ("int", "f"):
        return float(a[1]) == float(b[1])
    return a == b


def rows_match(spark_rows, sql_rows) -> tuple[bool, str]:
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=repr)
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=repr)
    if len(left) != len(right):
        return False, f"{len(left)} rows from Spark, {len(right)} from SQL"
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return False, f"first difference: {a} != {b}"
    return True, ""
