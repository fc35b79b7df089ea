"""The model job on stored tables against a fit and metrics computed with NumPy."""

import os

import numpy as np
from pyspark.sql import functions as F

from shipshape.operators.features import term_column
from shipshape.plans import modelling, tables


def _logit(x, y):
    """Coefficients, standard errors and log-likelihood, by Newton steps on scaled columns."""
    scale = np.sqrt((x * x).mean(axis=0))
    x = x / scale
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        mu = 1 / (1 + np.exp(-(x @ beta)))
        information = (x * (mu * (1 - mu))[:, None]).T @ x
        step = np.linalg.solve(information, x.T @ (y - mu))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    loglik = -np.logaddexp(0, -(2 * y - 1) * (x @ beta)).sum()
    return beta / scale, np.sqrt(np.diag(np.linalg.inv(information))) / scale, loglik


def _auc(y, score):
    """Share of (positive, negative) pairs in the right order, ties counting half."""
    values, place, n = np.unique(score, return_inverse=True, return_counts=True)
    rank = (np.cumsum(n) - (n - 1) / 2)[place]
    positives = y.sum()
    return (rank[y == 1].sum() - positives * (positives + 1) / 2) / (positives * (len(y) - positives))


def test_logit_job_matches_numpy(spark, data_root):
    prep = modelling.prepare(tables.manifest(spark, os.path.join(data_root, "sf0.1")))
    terms = [term_column(i) for i in range(len(prep.encoder.terms))]
    rows = prep.design.select(F.col(prep.target).cast("double").alias("y"), "is_test", *terms).toPandas()
    train, test = rows[~rows["is_test"]], rows[rows["is_test"]]
    beta, error, loglik = _logit(train[terms].to_numpy(), train["y"].to_numpy())

    fit = modelling.fit_binary(prep.train, prep.target, prep.encoder.terms, "logit")
    assert fit.converged and fit.n_obs == len(train)
    assert np.allclose(fit.coef, beta, rtol=1e-6, atol=1e-8)
    assert np.allclose(fit.std_err, error, rtol=1e-5)
    assert np.isclose(fit.llf, loglik, rtol=1e-9)

    y, score = test["y"].to_numpy(), 1 / (1 + np.exp(-(test[terms].to_numpy() @ beta)))
    said = score >= 0.5
    hits = (said & (y == 1)).sum()
    precision, recall = hits / said.sum(), hits / y.sum()
    got = modelling.evaluation(prep, {"logit": fit}).first()
    assert (got.n_train, got.n_test) == (len(train), len(test))
    want = [(said == y).mean(), precision, recall, 2 * precision * recall / (precision + recall)]
    assert np.allclose([got.accuracy, got.precision, got.recall, got.f1], want, atol=1e-4)
    assert np.isclose(got.auc, _auc(y, score), atol=1e-6)
