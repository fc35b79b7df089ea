import numpy as np
from pyspark.sql import functions as F

from shipshape.operators.bootstrap import class_shares, draws, metric_intervals


def plain_metrics(y, p):
    said = p >= 0.5
    hits = (said & (y == 1)).sum()
    precision, recall = hits / max(said.sum(), 1), hits / y.sum()
    pos, neg = p[y == 1][:, None], p[y == 0]
    auc = ((pos > neg) + 0.5 * (pos == neg)).mean()
    return np.array([(said == y).mean(), precision, recall, 2 * precision * recall / (precision + recall), auc])


def scored(seed, n):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=n)
    y = (rng.random(n) < 1 / (1 + np.exp(-x))).astype(int)
    a = np.round(1 / (1 + np.exp(-x - rng.normal(0, 0.5, n))), 2)
    return y, a, np.round(1 / (1 + np.exp(-x - rng.normal(0, 1.5, n))), 2)


def test_draws_have_the_moments_of_single_rows():
    times = draws(np.arange(500), 2000)
    assert times.shape == (500, 2000)
    assert abs(times.mean() - 1) < 0.005 and abs(times.var() - 1) < 0.01
    assert np.abs(np.corrcoef(times[:40])[np.triu_indices(40, 1)]).max() < 0.12


def test_intervals_near_those_of_a_plain_bootstrap(spark):
    y, a, b = scored(1, 500)
    rows = [(i, int(y[i]), float(a[i]), float(b[i])) for i in range(len(y))]
    df = spark.createDataFrame(rows, "id int, y int, a double, b double")
    got = metric_intervals(df, "y", "id", {"a": "a", "b": "b"})
    assert got == metric_intervals(df.repartition(5, "a"), "y", "id", {"a": "a", "b": "b"})
    rng = np.random.default_rng(2)
    drawn = []
    for _ in range(4000):
        i = rng.integers(0, len(y), len(y))
        drawn.append((plain_metrics(y[i], a[i]), plain_metrics(y[i], b[i])))
    drawn = np.array(drawn)
    plain = {"a": drawn[:, 0], "b": drawn[:, 1], "difference": drawn[:, 0] - drawn[:, 1]}
    exact = plain_metrics(y, a), plain_metrics(y, b)
    exact = {"a": exact[0], "b": exact[1], "difference": exact[0] - exact[1]}
    for model, metrics in got.items():
        assert np.allclose([m[0] for m in metrics.values()], exact[model], atol=1e-6)
        low, high = np.quantile(plain[model], [0.025, 0.975], axis=0)
        allowed = 0.1 * (high - low) + 5 / len(y)
        assert (np.abs(np.array([m[1] for m in metrics.values()]) - low) < allowed).all()
        assert (np.abs(np.array([m[2] for m in metrics.values()]) - high) < allowed).all()


def test_shares_with_ties_and_copies(spark):
    rows = [(1, 1, 0.9), (2, 0, 0.9), (3, 0, 0.2), (4, 1, 0.1), (4, 1, 0.1)]
    df = spark.createDataFrame(rows, "id int, y int, p double")
    got = sorted((r.id, round(r.s, 4)) for r in class_shares(df, "y", "p", "s").collect())
    assert got == [(1, 0.75), (2, 0.1667), (3, 0.3333), (4, 0.0), (4, 0.0)]


def test_one_class_and_no_rows(spark):
    df = spark.createDataFrame([(1, 1, 0.9), (2, 1, 0.2)], "id int, y int, p double")
    assert metric_intervals(df, "y", "id", {"p": "p"})["p"]["auc"] == (None, None, None)
    assert metric_intervals(df.where(F.lit(False)), "y", "id", {"p": "p"})["p"]["accuracy"] == (None, None, None)
