"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

LANDED_TABLES = ["trade_exports", "client_exports", "provider_exports", "landed_files", "ingest_log",
                 "warehouse_trades"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int = 9):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.{digits}g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], name: str = "") -> None:
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    assert len(a) == len(b), f"{name}: {len(a)} rows from Spark, {len(b)} from SQL"
    for x, y in zip(a, b):
        assert len(x) == len(y), f"{name}: width {len(x)} vs {len(y)}"
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=1e-8, abs_tol=1e-9), f"{name}: {x} != {y}"
            else:
                assert u == v, f"{name}: {x} != {y}"
