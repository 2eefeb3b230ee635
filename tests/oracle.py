"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "order_items", "shop_orders", "customers", "products", "categories",
    "departments", "order_updates", "order_events", "bronze_lines",
)


def duck(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, digits: int = 6) -> list[tuple]:
    rows = [tuple(_norm(v, digits) for v in r) for r in df.collect()]
    return sorted(rows, key=_key)


def sql_rows(data_dir: str, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v, digits) for v in r) for r in cur.fetchall()]
    return cols, sorted(rows, key=_key)


def assert_matches_sql(df, data_dir: str, sql: str, digits: int = 6) -> None:
    cols, expected = sql_rows(data_dir, sql, digits)
    assert df.columns == cols, (df.columns, cols)
    got = rows_of(df, digits)
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
