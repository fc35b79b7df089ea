import numpy as np
import pytest
from pyspark.sql import functions as F

from shipshape.plans import model_checks, modelling, scoring, tables
from shipshape.session import new_scratch_path


@pytest.fixture(scope="module")
def saved(spark, data_root):
    path = new_scratch_path(spark, "test-model")
    model = scoring.fit_survival_model(tables.manifest(spark, f"{data_root}/sf0.1"))
    model.save(path)
    return model, scoring.SurvivalModel.load(spark, path)


def test_saved_model_scores_as_the_fitted_one(spark, data_root, saved):
    model, loaded = saved
    assert loaded.coefficients == model.coefficients and loaded.encoder == model.encoder
    records = tables.manifest(spark, f"{data_root}/sf0.01")
    rows = loaded.score(records).toPandas().sort_values("PassengerId", kind="stable")
    assert len(rows) == records.count()
    assert rows.probability.dropna().between(0, 1).all() and rows.probability.notna().mean() > 0.9
    assert (rows.predicted.dropna() == (rows.probability.dropna() >= 0.5)).all()


def test_score_does_not_depend_on_other_rows(spark, data_root, saved):
    typed = modelling.load_model_input_frame(spark, f"{data_root}/sf0.01")[0].withColumn("Barco", F.lit(None).cast("string"))
    together = {r.PassengerId: r.probability for r in saved[1].score(typed).collect()}
    few = [r.PassengerId for r in typed.where("Age IS NULL OR Fare < 0").limit(3).collect()]
    for key in few:
        alone = saved[1].score(typed.where(F.col("PassengerId") == key)).first()
        assert alone.probability == together[key]


def test_unknown_sex_port_and_title(spark, saved):
    rows = [(1, "Doe, Grand Duke. X", "male", "S"), (2, "Doe, Mr. X", "unknown", "S"), (3, "Doe, Mr. X", "fem", "zz"), (4, "x", None, None)]
    made_up = spark.createDataFrame(rows, "PassengerId bigint, Name string, Sex string, Embarked string").selectExpr(
        "*", "bigint(null) Survived", "bigint(3) Pclass", "double(null) Age", "bigint(0) SibSp", "bigint(null) Parch",
        "double(-1) Fare", "string(null) Barco",
    )
    got = {r.PassengerId: r.probability for r in saved[1].score(made_up).collect()}
    assert got[1] is not None and got[2] is None and got[3] is None and got[4] is not None


def test_weather_terms_against_numpy(spark):
    rng = np.random.default_rng(1)
    n = 600
    a, b = rng.normal(size=n), rng.integers(0, 3, n)
    y = (rng.random(n) < 1 / (1 + np.exp(-a))).astype(int)
    x = np.column_stack([np.ones(n), a, b == 1, b == 2, b > 0, 2 * a])
    schema = "y int, " + ", ".join(f"{model_checks.term_column(i)} double" for i in range(6))
    df = spark.createDataFrame([(int(l), *map(float, r)) for l, r in zip(y, x)], schema).coalesce(2)

    def loglik(x):
        beta = np.zeros(x.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-x @ beta))
            beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
        return -np.logaddexp(0, -(2 * y - 1) * (x @ beta)).sum()

    rows = {r.model: r for r in model_checks.compare_nested(df, "y", ["k", "a"], ["b1", "b2", "b12", "2a"]).collect()}
    base, full = loglik(x[:, :2]), loglik(x[:, :4])
    assert rows["logit"].dof == 2 and rows["logit"].n_obs == n
    assert np.allclose([rows["logit"].llf_base, rows["logit"].llf_weather, rows["logit"].llr], [base, full, 2 * (full - base)], atol=1e-7)
    assert np.isclose(rows["logit"].p_value, np.exp(-rows["logit"].llr / 2))
    only_known = df.select("y", model_checks.term_column(0), model_checks.term_column(1), *[
        F.col(model_checks.term_column(5)).alias(model_checks.term_column(2))])
    row = model_checks.compare_nested(only_known, "y", ["k", "a"], ["2a"]).first()
    assert (row.dof, row.llr, row.p_value) == (0, 0.0, None)


def test_weather_test_on_stored_tables(spark, sf001):
    rows = model_checks.weather_value_test(spark, sf001).collect()
    assert [r.model for r in rows] == ["logit", "probit"]
    assert all(r.llr >= 0 and r.dof > 0 and 0 <= r.p_value <= 1 and r.n_obs > 500 for r in rows)
