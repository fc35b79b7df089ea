"""Model fits against a NumPy Newton solver, statistical tests against direct formulas."""

import math

import numpy as np
import pytest

from shipshape.operators.features import term_column
from shipshape.operators.impute import bayesian_ridge, impute_iterative
from shipshape.operators.models import fit_binary
from shipshape.operators.stats import anova_oneway, chi_square_tests, pairwise_correlations


def _normal_cdf(x):
    return 0.5 * np.vectorize(math.erfc)(-x / math.sqrt(2.0))


def _newton(X, y, link, steps=100):
    """Independent maximum-likelihood fit by Newton's method with the observed Hessian."""
    beta = np.zeros(X.shape[1])
    for _ in range(steps):
        eta = X @ beta
        if link == "logit":
            mu = 1 / (1 + np.exp(-eta))
            grad = X.T @ (y - mu)
            hess = (X * (mu * (1 - mu))[:, None]).T @ X
        else:
            q = 2 * y - 1
            pdf = np.exp(-((q * eta) ** 2) / 2) / math.sqrt(2 * math.pi)
            lam = q * pdf / _normal_cdf(q * eta)
            grad = X.T @ lam
            hess = (X * (lam * (lam + eta))[:, None]).T @ X
        step = np.linalg.solve(hess, grad)
        beta = beta + step
        if np.max(np.abs(step)) < 1e-12:
            break
    eta = X @ beta
    mu = 1 / (1 + np.exp(-eta)) if link == "logit" else _normal_cdf(eta)
    llf = float(np.sum(y * np.log(mu) + (1 - y) * np.log(1 - mu)))
    return beta, np.sqrt(np.diag(np.linalg.inv(hess))), llf


@pytest.fixture(scope="module")
def design(spark):
    rng = np.random.default_rng(3)
    n = 3000
    x1 = rng.normal(size=n)
    x2 = rng.integers(0, 2, size=n).astype(float)
    eta = -0.4 + 0.9 * x1 - 0.7 * x2
    y = (rng.random(n) < 1 / (1 + np.exp(-eta))).astype(int)
    X = np.column_stack([np.ones(n), x1, x2])
    rows = [(i, int(y[i]), 1.0, float(x1[i]), float(x2[i])) for i in range(n)]
    schema = f"id long, y long, {term_column(0)} double, {term_column(1)} double, {term_column(2)} double"
    return spark.createDataFrame(rows, schema).repartition(4), X, y.astype(float)


@pytest.mark.parametrize("link", ["logit", "probit"])
def test_fit_matches_newton(design, link):
    df, X, y = design
    fit = fit_binary(df, "y", ["const", "x1", "x2"], link)
    beta, se, llf = _newton(X, y, link)
    assert fit.converged
    assert np.allclose(fit.coef, beta, rtol=1e-6, atol=1e-8)
    assert np.allclose(fit.std_err, se, rtol=1e-5)
    assert math.isclose(fit.llf, llf, rel_tol=1e-9)
    rows = fit.coefficient_rows()
    assert [r[0] for r in rows] == ["const", "x1", "x2"]
    stats = fit.statistics_row()
    assert stats[1] == 3000 and stats[2] == 2 and stats[3] == 2997


def test_single_binary_predictor_reproduces_group_rates(spark):
    rows = [(i, 1 if i % 4 == 0 else 0, 1.0, 0.0) for i in range(400)]
    rows += [(400 + i, 1 if i % 4 != 0 else 0, 1.0, 1.0) for i in range(400)]
    schema = f"id long, y long, {term_column(0)} double, {term_column(1)} double"
    df = spark.createDataFrame(rows, schema)
    fit = fit_binary(df, "y", ["const", "g"], "logit")
    assert math.isclose(fit.coef[0], math.log(0.25 / 0.75), rel_tol=1e-7)
    assert math.isclose(fit.coef[0] + fit.coef[1], math.log(0.75 / 0.25), rel_tol=1e-7)


def test_collinear_design_is_an_error(spark):
    rows = [(i, i % 2, 1.0, float(i % 3), 2.0 * (i % 3)) for i in range(60)]
    schema = f"id long, y long, {term_column(0)} double, {term_column(1)} double, {term_column(2)} double"
    with pytest.raises(ValueError, match="rank deficient"):
        fit_binary(spark.createDataFrame(rows, schema), "y", ["const", "a", "b"], "logit")


def test_anova_matches_formula(spark):
    groups = {1: [1.0, 2.0, 3.0, 4.0], 2: [2.0, 4.0, 6.0], 3: [10.0, 11.0, 9.0, 10.5, 12.0]}
    df = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in vs], "g long, v double")
    f, dfb, dfw, p = anova_oneway(df, "v", "g")
    allv = np.concatenate([np.array(v) for v in groups.values()])
    ssb = sum(len(v) * (np.mean(v) - allv.mean()) ** 2 for v in groups.values())
    ssw = sum(((np.array(v) - np.mean(v)) ** 2).sum() for v in groups.values())
    assert (dfb, dfw) == (2, 9)
    assert math.isclose(f, (ssb / 2) / (ssw / 9), rel_tol=1e-12)
    assert 0 < p < 1e-4


def test_chi_square_matches_formula(spark):
    data = [("a", 0)] * 30 + [("a", 1)] * 10 + [("b", 0)] * 20 + [("b", 1)] * 20 + [(None, 1)] * 5
    df = spark.createDataFrame(data, "f string, y long")
    (name, n, chi2, dof, p), = chi_square_tests(df, ["f"], "y")
    obs = np.array([[30, 10], [20, 20]])
    exp = obs.sum(1)[:, None] * obs.sum(0)[None, :] / obs.sum()
    assert (name, n, dof) == ("f", 80, 1)
    assert math.isclose(chi2, ((obs - exp) ** 2 / exp).sum(), rel_tol=1e-12)
    assert math.isclose(p, math.erfc(math.sqrt(chi2 / 2)), rel_tol=1e-9)


def test_correlations_pairwise_complete_and_constant(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, None, 5.0), (4.0, 7.9, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = {(a, b): (n, r) for a, b, n, r in pairwise_correlations(df, ["a", "b", "c"])}
    assert out[("a", "b")][0] == 3
    assert math.isclose(out[("a", "b")][1], np.corrcoef([1, 2, 4], [2, 4.1, 7.9])[0, 1], rel_tol=1e-12)
    assert out[("a", "c")] == (4, None)


def test_bayesian_ridge_approaches_least_squares():
    rng = np.random.default_rng(0)
    X = rng.normal(size=(2000, 2))
    y = X @ np.array([2.0, -1.0]) + rng.normal(scale=0.1, size=2000)
    Xc, yc = X - X.mean(0), y - y.mean()
    w = bayesian_ridge(2000, Xc.T @ Xc, Xc.T @ yc, float(yc @ yc))
    assert np.allclose(w, np.linalg.lstsq(Xc, yc, rcond=None)[0], atol=1e-3)


def test_iterative_fill_learns_and_keeps_observed(spark):
    rng = np.random.default_rng(1)
    n = 600
    a = rng.normal(size=n)
    b = 3.0 * a + rng.normal(scale=0.01, size=n)
    rows = [(i, float(a[i]), None if i % 5 == 0 else float(b[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, a double, b double")
    filled, report = impute_iterative(df, ["a", "b"])
    out = {r.id: r for r in filled.collect()}
    assert report.order == ["b"]
    assert all(out[i].b is not None for i in out)
    for i in range(n):
        if i % 5:
            assert out[i].b == rows[i][2]
        else:
            assert abs(out[i].b - 3.0 * a[i]) < 0.05
