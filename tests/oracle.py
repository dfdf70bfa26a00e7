"""Comparing a job's rows with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 if not isinstance(x, tuple) else (False, "tuple", str(x)) for x in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_sql(con, sql: str):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql: str, rel: float = 1e-9, abs_: float = 1e-9, columns=True):
    """Same multiset of rows (doubles within tolerance) and the same column names."""
    expected_rel = con.execute(sql)
    names = [d[0] for d in expected_rel.description]
    expected = [tuple(_norm(v) for v in r) for r in expected_rel.fetchall()]
    if columns:
        assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = rows_of_spark(df.select(*df.columns))
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got_sorted = sorted(got, key=_key)
    exp_sorted = sorted(expected, key=_key)
    for g, e in zip(got_sorted, exp_sorted):
        assert _close(g, e, rel, abs_), f"row {g} != {e}"


def assert_same_frames(got_df, expected_df, rel: float = 1e-9, abs_: float = 1e-9):
    """Two DataFrames hold the same multiset of rows, doubles within tolerance."""
    got = sorted(rows_of_spark(got_df), key=_key)
    exp = sorted(rows_of_spark(expected_df.select(*got_df.columns)), key=_key)
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    for g, e in zip(got, exp):
        assert _close(g, e, rel, abs_), f"row {g} != {e}"
