"""Sketch-based quantiles stay within their rank-error bound on the stored tables."""

import duckdb
import numpy as np

from shipshape.plans import profiling

PROBS = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]


def _within_bound(sorted_values: np.ndarray, value: float, p: float) -> bool:
    n = len(sorted_values)
    first = np.searchsorted(sorted_values, value, side="left") + 1
    last = np.searchsorted(sorted_values, value, side="right")
    if first > last:
        return False  # not a value of the column
    target = p * n
    nearest = min(max(target, first), last)
    return abs(nearest - target) <= 0.001 * n + 1


def _column(directory, name):
    rows = duckdb.sql(
        f"SELECT {name} FROM read_parquet('{directory}/manifest.parquet') WHERE {name} IS NOT NULL"
    ).fetchall()
    return np.sort(np.array([r[0] for r in rows], dtype=float))


def test_approx_quantiles_respect_rank_bound(spark, sf001):
    out = profiling.approx_quantiles(spark, sf001).collect()
    values = {c: _column(sf001, c) for c in ("Age", "Fare")}
    assert len(out) == 18
    for r in out:
        assert _within_bound(values[r.column_name], r.value, r.p), r


def test_approx_median_fill_uses_a_bounded_median(spark, sf001):
    rows = profiling.approx_median_fill(spark, sf001).collect()
    raw = duckdb.sql(
        f"SELECT PassengerId, Age, Fare FROM read_parquet('{sf001}/manifest.parquet')"
    ).fetchall()
    assert len(rows) == len(raw)
    assert sorted(r.PassengerId for r in rows) == sorted(t[0] for t in raw)
    fills = {}
    by_id = {}
    for pid, age, fare in raw:
        by_id.setdefault(pid, []).append((age, fare))
    for r in rows:
        for col, raw_index in (("Age", 0), ("Fare", 1)):
            originals = [v[raw_index] for v in by_id[r.PassengerId]]
            if all(o is None for o in originals):
                fills.setdefault(col, set()).add(getattr(r, col))
            else:
                assert getattr(r, col) in originals
    for col, used in fills.items():
        assert len(used) == 1
        assert _within_bound(_column(sf001, col), used.pop(), 0.5)
