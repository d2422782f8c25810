"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from lendbook.sources.tables import TABLES, table_path


def duckdb_rows(sql: str, base_dir: str, extra_views: dict | None = None):
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    for name, rows_sql in (extra_views or {}).items():
        con.execute(f"CREATE VIEW {name} AS {rows_sql}")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("dec", v.normalize() if v == v else v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return ("num", round(v, 6))
    if isinstance(v, int):
        return ("dec", Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def assert_same_rows(df, sql: str, base_dir: str, extra_views: dict | None = None):
    cols, expected = duckdb_rows(sql, base_dir, extra_views)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns], (cols, df.columns)
    got = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
    return sum(want.values())
