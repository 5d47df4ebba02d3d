"""Compare a Spark result with reference SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "warehouse", "room", "rack", "shelf", "details", "counteragent", "employee", "invoice",
    "invoice_detail", "invoice_employee", "log_table", "change_requests", "label_requests",
    "note_edits",
]


def duck_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def multiset(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df, root: str, sql: str, limit: int = 5) -> int:
    got = multiset(spark_rows(df))
    want = multiset(duck_rows(root, sql))
    extra = got - want
    missing = want - got
    assert not extra and not missing, (
        f"spark has {sum(extra.values())} extra, misses {sum(missing.values())}; "
        f"extra e.g. {list(extra)[:limit]}; missing e.g. {list(missing)[:limit]}"
    )
    return sum(got.values())
