"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ["dept_sales_raw", "store_raw", "factor_raw", "sales_adjustment", "landed_lines"]


def duck(feed_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{feed_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()) if v == v.to_integral() else str(v.normalize()))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v).normalize()))
    if isinstance(v, (dt.datetime, dt.date)):
        return ("t", v.isoformat())
    return v


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df):
    return normalize([tuple(r) for r in df.collect()])


def sql_rows(con, sql):
    return normalize(con.sql(sql).fetchall())


def same_rows(a, b) -> bool:
    key = lambda r: repr(r)
    return sorted(a, key=key) == sorted(b, key=key)


def first_difference(a, b, n=5):
    from collections import Counter
    ca, cb = Counter(map(repr, a)), Counter(map(repr, b))
    only_a = list((ca - cb).elements())[:n]
    only_b = list((cb - ca).elements())[:n]
    return f"spark-only {only_a}\nsql-only {only_b}\ncounts {len(a)} vs {len(b)}"
