"""Compare a Spark result with an equivalent DuckDB query over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = (
    "states", "cities", "categories", "addresses", "stores", "employees", "customers",
    "legacy_customers", "products", "suppliers", "purchases", "sale_records",
    "employee_roles", "shelf_labels", "sale_corrections", "door_counts",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duck(source_dir)
    try:
        return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]
    finally:
        con.close()


def assert_same_bag(spark_df, source_dir: str, sql: str, float_tol: float = 1e-6):
    got = rows_of(spark_df)
    want = duck_rows(source_dir, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cg, cw = Counter(got), Counter(want)
    if cg == cw:
        return
    # Floats may differ in the last digits; compare sorted rows with tolerance.
    key = lambda r: tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 3)) for x in r)
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
