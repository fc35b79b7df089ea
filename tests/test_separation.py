"""Separated outcomes and penalised fits, against all extreme rays and a NumPy fit."""

import itertools

import numpy as np
import pytest

from shipshape.operators.features import term_column
from shipshape.operators.separation import find_separation, fit_firth, independent_terms
from shipshape.plans import model_checks


def frame(spark, x, y):
    schema = "y int, " + ", ".join(f"{term_column(i)} double" for i in range(x.shape[1]))
    return spark.createDataFrame([(int(b), *map(float, a)) for a, b in zip(x, y)], schema).coalesce(2)


def plain_status(x, y):
    """By every direction in which one row fewer than there are terms has sum 0."""
    ranks = [0, *(np.linalg.matrix_rank(x[:, : j + 1]) for j in range(x.shape[1]))]
    kept = [j for j in range(x.shape[1]) if ranks[j + 1] > ranks[j]]
    signed = x[:, kept] * (2 * y - 1)[:, None]
    infinite = set()
    for rows in itertools.combinations(range(len(x)), len(kept) - 1):
        part = signed[list(rows)]
        if np.linalg.matrix_rank(part) < len(kept) - 1:
            continue
        ray = np.linalg.svd(part)[2][-1]
        for direction in (ray, -ray):
            if (signed @ direction > -1e-9).all():
                infinite |= {kept[j] for j in np.flatnonzero(np.abs(direction) > 1e-9)}
    return ["infinite" if j in infinite else "finite" if j in kept else "redundant" for j in range(x.shape[1])]


def made_up_design(seed):
    rng = np.random.default_rng(seed)
    n = 14
    level = rng.integers(0, 3, n)
    x = np.column_stack([np.ones(n), rng.integers(0, 4, n), level == 1, level == 2, level > 0])
    return x.astype(float), rng.integers(0, 2, n)


def test_status_equals_that_by_extreme_rays(spark):
    seen = set()
    for seed in (0, 1, 2, 3):
        x, y = made_up_design(seed)
        expected = plain_status(x, y)
        got = find_separation(frame(spark, x, y), "y", list("abcde"))
        assert got.status == expected, seed
        assert got.n == [int((c != 0).sum()) for c in x.T]
        seen |= set(expected)
    assert seen == {"finite", "infinite", "redundant"}


def test_separated_only_by_terms_together(spark):
    # Outcome 1 exactly where a + b is above 3, which neither tells alone; c has nothing to do with it.
    grid = np.array([(1, a, b, c) for a in range(4) for b in range(4) for c in (0, 1)], float)
    y = (grid[:, 1] + grid[:, 2] > 3).astype(int)
    assert find_separation(frame(spark, grid, y), "y", list("kabc")).status == ["infinite"] * 4
    # With both outcomes on the border, c is fixed by the rows there.
    border = grid[grid[:, 1] + grid[:, 2] == 3]
    x = np.concatenate([grid, border, border[:3]])
    y = np.concatenate([y, np.ones(len(border)), [0, 0, 0]]).astype(int)
    assert find_separation(frame(spark, x, y), "y", list("kabc")).status == ["infinite"] * 3 + ["finite"]


def plain_firth(x, y):
    beta = np.zeros(x.shape[1])
    for _ in range(2000):
        p = 1 / (1 + np.exp(-x @ beta))
        w = p * (1 - p)
        inverse = np.linalg.inv((x * w[:, None]).T @ x)
        h = w * np.einsum("ij,jk,ik->i", x, inverse, x)
        step = inverse @ (x.T @ (y - p + h * (0.5 - p)))
        beta += 0.5 * step
        if np.abs(step).max() < 1e-12:
            break
    return beta, np.sqrt(np.diag(inverse))


@pytest.mark.parametrize("separated", [False, True])
def test_penalised_fit_equals_numpy(spark, separated):
    rng = np.random.default_rng(4)
    x = np.column_stack([np.ones(400), rng.normal(30, 12, 400), rng.random(400) < 0.04])
    y = (rng.random(400) < 1 / (1 + np.exp(1 - x[:, 1] / 40))).astype(int)
    if separated:
        y[x[:, 2] == 1] = 0
    beta, errors = plain_firth(x, y)
    wide = np.column_stack([x, 2 * x[:, 0] - x[:, 2], 1000 * (x[:, 1] % 7)])[:, :4]
    rows = fit_firth(frame(spark, wide, y), "y", list("kabr")).coefficient_rows()
    assert np.allclose([r[2] for r in rows[:3]], beta, atol=1e-7)
    assert np.allclose([r[3] for r in rows[:3]], errors, rtol=1e-6)
    assert rows[3] == ("r", 3, *[None] * 6)


def test_independent_terms():
    x = np.column_stack([np.ones(6), np.arange(6), np.zeros(6), 3 - 2 * np.arange(6), np.arange(6) ** 2])
    assert independent_terms(x.T @ x) == [0, 1, 4]


def test_rare_spellings_separate_the_stored_manifest(spark, sf001):
    rows = {r.term: r for r in model_checks.separation_report(spark, sf001).collect()}
    assert rows["const"].status == rows["Age"].status == "finite"
    for r in rows.values():
        if r.n and "_" in r.term and r.survivors in (0, r.n):
            assert r.status == "infinite", r
    assert rows["Sex_MALE"].status == "infinite"
    fitted = {r.term: r for r in model_checks.penalised_logit(spark, sf001).collect()}
    assert [t for t, r in fitted.items() if r.coef is None] == [t for t, r in rows.items() if r.status == "redundant"]
    assert all(abs(r.coef) < 20 for r in fitted.values() if r.coef is not None)
