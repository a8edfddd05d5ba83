"""Helpers that compare a Spark result with a DuckDB result as multisets."""

from __future__ import annotations

import contextlib
import datetime as dt
import decimal
import io
import math
import os
from collections import Counter

import duckdb

TABLES = ["user_visit_action", "user_info", "city_info", "product_info", "ads_log",
          "blocked_users", "blacklist_additions"]


def data_dir(name: str) -> str:
    """A folder of the test tables: ``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> int:
    """Assert the Spark DataFrame and the SQL give the same rows; return the count."""
    if columns is not None:
        assert df.columns == columns, (df.columns, columns)
    got, want = rows_of_spark(df), rows_of_duck(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{sum(got.values())} vs {sum(want.values())} rows; "
                             f"only in Spark: {extra}; only in SQL: {missing}")
    return sum(got.values())


def plan_text(df, mode: str | None = None) -> str:
    """The physical plan of ``df`` as ``explain()`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode) if mode else df.explain()
    return out.getvalue()
