"""Comparing a DataFrame with the result of reference SQL in DuckDB."""

import math
import os
from collections.abc import Sequence

import duckdb


def duck(directory: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the passenger tables registered as views under their names."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("manifest", "manifest_csv", "ship_weather"):
        path = os.path.join(directory, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def _sort_key(row):
    return tuple((x is None, "" if x is None else (x if not isinstance(x, float) else round(x, 6))) for x in row)


def assert_same_rows(actual: Sequence, expected: Sequence, rel=1e-9, abs_tol=1e-9):
    """Multiset equality of rows with a float tolerance."""
    a = sorted([tuple(_norm(x) for x in r) for r in actual], key=lambda r: tuple(
        (x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in r))
    e = sorted([tuple(_norm(x) for x in r) for r in expected], key=lambda r: tuple(
        (x is None, str(type(x)), round(x, 6) if isinstance(x, float) else x) for x in r))
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_), (ra, re_)
        for x, y in zip(ra, re_):
            if isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (ra, re_)
            else:
                assert x == y, (ra, re_)


def compare_with_sql(df, directory: str, sql: str, **kw):
    rows = df.collect()
    expected = duck(directory).execute(sql).fetchall()
    assert_same_rows([tuple(r) for r in rows], expected, **kw)
