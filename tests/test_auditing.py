import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shipshape.operators.clean import drop_columns
from shipshape.operators.effects import average_effects
from shipshape.operators.features import FeatureSpec, fit_design
from shipshape.operators.models import fit_binary
from shipshape.plans import auditing, cleaning, profiling, tables


def test_complete_rows(spark, sf001):
    rows = auditing.complete_rows(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/manifest.parquet")[list(rows.columns)]
    assert list(rows.columns) == tables.ANALYSIS_COLUMNS
    expected = raw.dropna()
    assert sorted(map(str, rows.itertuples(index=False, name=None))) == sorted(
        map(str, expected.astype(rows.dtypes.to_dict()).itertuples(index=False, name=None))
    )
    assert profiling.complete_case_rate(spark, sf001).first()["n_complete"] == len(rows)


def test_unknown_column_to_drop(spark):
    with pytest.raises(ValueError, match="Nmae"):
        drop_columns(spark.range(1), "id", "Nmae")


def test_log_applied_to_the_manifest_gives_the_clean_rows(spark, sf001):
    manifest = tables.manifest(spark, sf001).dropDuplicates(["PassengerId"])
    log = auditing.change_log(manifest).toPandas()
    raw = manifest.select("PassengerId", *tables.ANALYSIS_COLUMNS).toPandas().set_index("PassengerId").astype(object)
    assert set(log.action) == {"filled", "corrected", "repaired", "dropped"}
    for r in log.itertuples():
        if r.action == "dropped":
            assert raw.loc[r.PassengerId, "Age"] == r.number_before < 0
            continue
        before = raw.loc[r.PassengerId, r.column_name]
        text = r.column_name in ("Sex", "Embarked")
        assert pd.isna(before) == (r.action == "filled")
        assert pd.isna(before) or before == (r.text_before if text else r.number_before)
        raw.loc[r.PassengerId, r.column_name] = r.text_after if text else r.number_after
    raw = raw.drop(index=log[log.action == "dropped"].PassengerId)
    clean = cleaning.clean(manifest).rows.toPandas().set_index("PassengerId").loc[raw.index, tables.ANALYSIS_COLUMNS]
    assert len(clean) == len(raw)
    for c in clean:
        assert (clean[c].astype(raw[c].infer_objects().dtype) == raw[c].infer_objects()).all(), c


@pytest.mark.parametrize("link", ["logit", "probit"])
def test_effects_equal_differences_of_mean_probabilities(spark, link):
    rng = np.random.default_rng(6)
    rows = [(float(a), int(f), s, int(a + f + (s == "c") + rng.normal() > 1)) for a, f, s in zip(
        rng.normal(size=900), rng.integers(0, 2, 900), rng.choice(list("abc"), 900))]
    df = spark.createDataFrame(rows, "age double, flag int, s string, y int").coalesce(3)
    encoder = fit_design(df, FeatureSpec(["age", "flag"], ["s"]))
    design = encoder.transform(df, ["y"])
    fit = fit_binary(design, "y", encoder.terms, link)
    got = {r[0]: r[1:] for r in average_effects(design, fit, encoder, ["flag"])}

    def mean(coef, **changes):
        changed = df.withColumns({c: F.lit(v) if isinstance(v, (int, str)) else F.col(c) + v for c, v in changes.items()})
        fitted = type(fit)(**{**vars(fit), "coef": np.array(coef)})
        return encoder.transform(changed, []).select(fitted.probability().alias("p")).agg(F.avg("p")).first()[0]

    def effects(coef):
        return {
            "age": (mean(coef, age=1e-4) - mean(coef, age=-1e-4)) / 2e-4,
            "flag": mean(coef, flag=1) - mean(coef, flag=0),
            "s_c": mean(coef, s="c") - mean(coef, s="a"),
        }

    plain = effects(fit.coef)
    steps = np.eye(len(fit.coef)) * 1e-4
    sides = [(effects(fit.coef + s), effects(fit.coef - s)) for s in steps]
    for term, effect in plain.items():
        gradient = np.array([(up[term] - down[term]) / 2e-4 for up, down in sides])
        assert np.isclose(got[term][0], effect, atol=1e-6)
        assert np.isclose(got[term][1], np.sqrt(gradient @ fit.covariance @ gradient), rtol=1e-3)
