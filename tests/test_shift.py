import numpy as np
import pandas as pd

from shipshape.operators.shift import distribution_distances, running_sums
from shipshape.plans import auditing
from shipshape.plans.tables import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def plain_distance(before, after):
    before, after = before.dropna(), after.dropna()
    if before.dtype.kind in "if":
        at = np.unique(np.concatenate([before, after]))
        shares = [np.searchsorted(np.sort(v), at, "right") / len(v) for v in (before, after)]
        return np.abs(shares[0] - shares[1]).max()
    shares = [v.value_counts(normalize=True) for v in (before, after)]
    return shares[0].sub(shares[1], fill_value=0).abs().sum() / 2


def test_running_sums(spark):
    df = spark.range(100).selectExpr("id * 37 % 100 k", "id n").repartition(5)
    got = {r.k: r.n for r in running_sums(df, ["k"], ["n"]).collect()}
    n = {i * 37 % 100: i for i in range(100)}
    assert got == {k: sum(n[j] for j in range(k + 1)) for k in range(100)}


def test_distances_of_made_up_columns(spark):
    rng = np.random.default_rng(1)
    frames = []
    for shift in (0, 1):
        frames.append(pd.DataFrame({
            "b": rng.normal(shift, 1, 300), "a": rng.integers(0, 5, 300).astype(float), "t": rng.choice(["x", "y", "z"][shift:], 300),
        }))
    frames[0].loc[:20, "b"] = np.nan
    before, after = (spark.createDataFrame(f).selectExpr("nullif(b, double('nan')) b", "a", "t") for f in frames)
    got = distribution_distances(before, after, ["b", "a"], ["t"])
    for c, distance in got.items():
        assert np.isclose(distance, plain_distance(frames[0][c], frames[1][c])), c
    assert set(got) == {"a", "b", "t"}


def test_shift_of_the_stored_manifest(spark, sf001):
    rows = {(r.method, r.column_name): r for r in auditing.imputation_shift(spark, sf001).collect()}
    raw = pd.read_parquet(f"{sf001}/manifest.parquet")
    assert len(rows) == 14
    for c in NUMERIC_COLUMNS:
        r, filled = rows["simple", c], raw[c].fillna(raw[c].median())
        assert r.n_filled == rows["iterative", c].n_filled == raw[c].isna().sum()
        expected = [raw[c].mean(), filled.mean(), raw[c].std(), filled.std(), plain_distance(raw[c], filled)]
        assert np.allclose([r.mean_before, r.mean_after, r.std_before, r.std_after, r.distance], expected)
    for c in CATEGORICAL_COLUMNS:
        r = rows["simple", c]
        assert (r.n_filled, r.mean_before) == (raw[c].isna().sum(), None)
        assert np.isclose(r.distance, plain_distance(raw[c], raw[c].fillna(raw[c].value_counts().index[0])))
