"""Refilling impossible values, the feature table and the model on it."""


import numpy as np
import pandas as pd
import pytest
from sql_comparison import assert_same_rows, compare_with_sql

from shipshape.functions.text import closest_valid
from shipshape.plans import cleaning, refilling
from shipshape.sources.csv import MISSING_TOKENS


@pytest.fixture(scope="module")
def manifest(sf001):
    return pd.read_parquet(f"{sf001}/manifest.parquet")


def test_outlier_watch(spark, sf001):
    compare_with_sql(refilling.outlier_watch(spark, sf001), sf001, refilling.OUTLIER_WATCH_SQL)


def test_refilled_rows_have_no_impossible_values(spark, sf001, manifest):
    out = refilling.clean_rows_nulling(spark, sf001).toPandas()
    valid = manifest.Age.where(manifest.Age.between(0, 100)), manifest.Fare.where(manifest.Fare >= 0)
    assert len(out) == len(manifest)
    for column, known in zip(("Age", "Fare"), valid):
        expected = known.fillna(known.median())
        assert np.allclose(np.sort(out[column]), np.sort(expected))


def _ages(manifest):
    known = manifest.Age.where(manifest.Age.between(0, 100))
    sex = manifest.Sex.map(lambda s: closest_valid(s, ["male", "female"], 0.6) if isinstance(s, str) else None)
    group = pd.DataFrame({"c": manifest.Pclass, "s": sex, "a": known})
    medians = group.groupby(["c", "s"]).a.transform("median")
    return known.fillna(medians).fillna(known.median()), known.isna()


def test_ages_by_class_and_sex(spark, sf001, manifest):
    out = refilling.impute_age_by_class_sex(spark, sf001).toPandas()
    ages, filled = _ages(manifest)
    expected = zip(manifest.PassengerId, ages, filled)
    assert_same_rows(list(out[["PassengerId", "Age", "was_filled"]].itertuples(index=False, name=None)), list(expected))


def test_feature_table_is_complete(spark, sf001, manifest):
    out = refilling.feature_table(spark, sf001).toPandas()
    assert len(out) == len(manifest)
    assert not out.drop(columns=["Survived", "AgeGroup", "Barco"]).isna().any().any()
    assert np.allclose(np.sort(out.Age), np.sort(_ages(manifest)[0]))
    assert ((out.FamilySize == 1) == (out.IsAlone == 1)).all()


def test_policies_agree_on_who_is_counted(spark, sf001):
    rows = refilling.cleaning_policy_effect(spark, sf001).collect()
    assert len(rows) == 6
    assert all(r.n_null >= r.n_drop > 0 for r in rows)


def test_age_bands_are_in_order(spark, sf001):
    rows = sorted(refilling.age_band_report(spark, sf001).collect())
    assert [r.position for r in rows] == list(range(1, 13))
    assert [r.AgeGroup.split()[0] for r in rows[::3]] == ["Niño", "Adolescente", "Joven", "Adulto"]


def test_export_profile_matches_the_exported_rows(spark, sf001):
    profile = {r.column_name: r for r in refilling.export_profile(spark, sf001).collect()}
    rows = cleaning.clean_export(spark, sf001).toPandas()
    assert [c for c, _ in sorted(profile.items(), key=lambda p: p[1].position)] == list(rows.columns)
    for c, r in profile.items():
        known = rows[c][rows[c].notna() & ~rows[c].isin(MISSING_TOKENS)]
        assert (r.n_rows, r.n_missing, r.n_distinct) == (len(rows), len(rows) - len(known), known.nunique())
        assert r.data_type == ("string" if rows[c].dtype == object or str(rows[c].dtype) in ("str", "string") else "double")


def test_text_profile_of_awkward_fields(spark):
    text = spark.createDataFrame([("1", "a\nb,"), ("1.0", ""), ("1e0", "a\nb, "), ("NA", None)], "n string, t string")
    rows = {r.column_name: tuple(r)[2:] for r in refilling.profile_text(text).collect()}
    assert rows == {"n": ("double", 4, 1, 1), "t": ("string", 4, 2, 2)}


def test_engineered_model_has_its_terms(spark, sf001):
    rows = refilling.engineered_model(spark, sf001).toPandas()
    for _, model in rows.groupby("model"):
        terms = list(model.sort_values("position").term)
        assert terms[:8] == ["const", "Pclass", "Age", "Fare", "FamilySize", "IsAlone", "Sex_male", "Embarked_Q"]
        assert all(t.startswith("Title_") for t in terms[9:])
