"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from tests.conftest import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in values)


def compare(df, sql: str, tables_dir: str) -> tuple[bool, str]:
    """True when the DataFrame and the SQL result hold the same rows (as a multiset)."""
    con = duck(tables_dir)
    got_rows = [tuple(r) for r in df.collect()]
    res = con.execute(sql)
    want_rows = res.fetchall()
    want_cols = [d[0] for d in res.description]
    got, want = rows_of(got_rows), rows_of(want_rows)
    if len(df.columns) != len(want_cols):
        return False, f"columns differ: {df.columns} vs {want_cols}"
    if got == want:
        return True, f"{sum(got.values())} rows"
    extra = list((got - want).elements())[:3]
    missing = list((want - got).elements())[:3]
    return False, (
        f"spark {sum(got.values())} rows, sql {sum(want.values())} rows; "
        f"only in spark: {extra}; only in sql: {missing}"
    )
