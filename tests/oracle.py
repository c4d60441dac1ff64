"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["trip_records", "trip_requests", "trip_outcomes", "tuning_grid"]


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x, digits) for x in v)
    return v


def canonical_rows(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_canon(v, digits) for v in row) for row in rows)


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_matches(df, tables_dir: str, sql: str, digits: int = 6) -> None:
    """Same column names and the same multiset of rows, values compared canonically."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert df.columns == list(cols), (df.columns, cols)
    got = canonical_rows([tuple(r) for r in df.collect()], digits)
    want = canonical_rows(expected, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
