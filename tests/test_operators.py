"""Edge cases of the operators on small tables built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipshape.functions.bands import bin_column
from shipshape.functions.distributions import chi2_sf, f_sf, normal_two_sided
from shipshape.functions.text import closest_valid, extract_title, similarity
from shipshape.operators.aggregates import binned_rate
from shipshape.operators.clean import (
    count_duplicates,
    drop_duplicates,
    fix_typos,
    iqr_fences,
    repair_by_group_mean,
    winsorize,
)
from shipshape.operators.features import (
    FeatureSpec,
    class_quotas,
    fit_design,
    stratified_split,
    term_column,
)
from shipshape.operators.impute import column_modes, impute_median
from shipshape.operators.joins import lookup_join
from shipshape.operators.metrics import classification_metrics, confusion_matrix, roc_auc
from shipshape.operators.profile import histogram
from shipshape.operators.quantiles import exact_quantiles
from shipshape.session import join_small


@pytest.mark.parametrize(
    "value,valid,expected",
    [
        ("mal", ["male", "female"], "male"),
        ("mael", ["male", "female"], "male"),
        ("Male", ["male", "female"], "male"),
        ("malee", ["male", "female"], "male"),
        (" male", ["male", "female"], "male"),
        ("femal", ["male", "female"], "female"),
        ("fmale", ["male", "female"], "female"),
        ("emale", ["male", "female"], "female"),
        ("fale", ["male", "female"], "female"),
        ("fem", ["male", "female"], "female"),
        ("Female", ["male", "female"], "female"),
        ("MALE", ["male", "female"], "MALE"),
        ("FEMALE", ["male", "female"], "FEMALE"),
        ("m", ["male", "female"], "m"),
        ("f", ["male", "female"], "f"),
        ("unknown", ["male", "female"], "unknown"),
        ("", ["male", "female"], ""),
        ("SS", ["C", "Q", "S"], "S"),
        ("CQ", ["C", "Q", "S"], "Q"),
        ("QS", ["C", "Q", "S"], "S"),
        ("s", ["C", "Q", "S"], "s"),
        ("SSS", ["C", "Q", "S"], "SSS"),
        (" S", ["C", "Q", "S"], "S"),
        (None, ["C", "Q", "S"], None),
    ],
)
def test_closest_valid(value, valid, expected):
    assert closest_valid(value, valid, 0.6) == expected


def test_similarity_is_asymmetric():
    assert similarity("tide", "diet") == 0.25
    assert similarity("diet", "tide") == 0.5


def test_fix_typos_keeps_rows_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [(1, "mael", "SS"), (2, None, "CQ"), (3, "male", None), (4, "FEMALE", "s")],
        "id long, Sex string, Embarked string",
    )
    rules = {"Sex": ["male", "female"], "Embarked": ["C", "Q", "S"]}
    once = fix_typos(df, rules)
    twice = fix_typos(once, rules)
    expected = {(1, "male", "S"), (2, None, "Q"), (3, "male", None), (4, "FEMALE", "s")}
    assert {tuple(r) for r in once.collect()} == expected
    assert {tuple(r) for r in twice.collect()} == expected


def test_fix_typos_without_broadcast_matches(spark):
    df = spark.createDataFrame([(1, "mael"), (2, "fem"), (3, "x")], "id long, Sex string")
    rules = {"Sex": ["male", "female"]}
    a = {tuple(r) for r in fix_typos(df, rules).collect()}
    b = {tuple(r) for r in fix_typos(df, rules, max_broadcast_rows=0).collect()}
    assert a == b == {(1, "male"), (2, "female"), (3, "x")}


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.25, 0.5, 0.75])["x"] == [1.75, 2.5, 4.75]


def test_quantiles_match_numpy_with_a_hot_value_at_the_median(spark):
    rng = np.random.default_rng(7)
    values = np.round(rng.lognormal(3, 1, 5000), 3)
    values[:2600] = 20.0  # fills the middle ranks
    df = spark.createDataFrame([(float(v),) for v in values], "x double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.9, 0.999, 1.0]
    exact = exact_quantiles(df, ["x"], probs)["x"]
    expected = np.quantile(values, probs)
    assert np.allclose(exact, expected)


def test_all_null_column_gives_null_quantiles(spark):
    df = spark.createDataFrame([(None,), (None,)], "x double")
    assert exact_quantiles(df, ["x"], [0.5])["x"] == [None]


def test_median_fill_casts_before_filling(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (4,)], "x long")
    out = impute_median(df, ["x"])
    assert out.schema["x"].dataType.simpleString() == "double"
    assert sorted(r.x for r in out.collect()) == [1.0, 2.0, 2.0, 4.0]


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert column_modes(df, ["s"]) == {"s": "a"}


def test_repair_by_group_mean(spark):
    df = spark.createDataFrame(
        [(1, 1, 0.0), (2, 1, 10.0), (3, 1, -13.0), (4, 2, -13.0), (5, None, -1.0)],
        "id long, cls long, fare double",
    )
    out = {r.id: r.fare for r in repair_by_group_mean(df, "fare", "cls").collect()}
    assert out == {1: 0.0, 2: 10.0, 3: 5.0, 4: -13.0, 5: -1.0}


def test_winsorize_keeps_nulls_and_rows(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    fences = iqr_fences(df, ["x"])
    assert (fences["x"].lower, fences["x"].upper) == (-1.0, 7.0)
    out = [r.x for r in winsorize(df, fences).collect()]
    assert sorted(out, key=lambda v: (v is None, v)) == [1.0, 2.0, 3.0, 4.0, 7.0, None]


def test_duplicates_treat_null_and_signed_zero_as_equal(spark):
    df = spark.createDataFrame([(1, None), (2, None), (3, 0.0), (4, -0.0)], "k long, x double")
    row = count_duplicates(df, ["x"]).first()
    assert (row.n_rows, row.n_distinct, row.n_duplicates) == (4, 2, 2)
    kept = sorted(r.k for r in drop_duplicates(df, ["x"], "k").collect())
    assert kept == [1, 3]


def test_histogram_bins(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    rows = histogram(df, "x", 4).orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 1, 1, 2]
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = histogram(const, "x", 2).orderBy("bin").collect()
    assert [(r.lower, r.upper, r.n) for r in rows] == [(4.5, 5.0, 0), (5.0, 5.5, 2)]


def test_lookup_join_multiplies_and_ignores_null_keys(spark):
    left = spark.createDataFrame([("A",), (None,), ("Meeresgruß",), ("x ",)], "k string")
    right = spark.createDataFrame(
        [(None, 1), ("a", 2), ("A", 3), ("MEERESGRUSS", 4), ("X", 5)], "name string, v long"
    )
    rows = lookup_join(left, right, "k", "name", ["v"]).collect()
    got = sorted((r.k or "", r.v or 0) for r in rows)
    assert got == [("", 0), ("A", 2), ("A", 3), ("Meeresgruß", 4), ("x ", 0)]


def test_bands_are_right_closed(spark):
    ages = [0, 0.42, 12, 12.5, 18, 35, 60, 60.1, None]
    df = spark.createDataFrame([(float(a) if a is not None else None,) for a in ages], "age double")
    labels = [r.b for r in df.select(bin_column(F.col("age")).alias("b")).collect()]
    assert labels == [
        None, "Niño (0-12)", "Niño (0-12)", "Adolescente (13-18)", "Adolescente (13-18)",
        "Joven (19-35)", "Adulto (36-60)", None, None,
    ]


def test_binned_rate_includes_empty_cells(spark):
    df = spark.createDataFrame([(5.0, 1, 1), (5.0, 2, 0), (70.0, 3, 1), (20.0, 1, 0)], "age double, cls long, y long")
    df = df.withColumn("band", bin_column(F.col("age")))
    rows = binned_rate(df, "band", ["Niño (0-12)", "Adolescente (13-18)", "Joven (19-35)", "Adulto (36-60)"], "cls", "y").collect()
    assert len(rows) == 12
    empty = [r for r in rows if r.Total == 0]
    assert len(empty) == 9 and all(r.pct_superv is None and r.Sobrevivientes == 0 for r in empty)


def test_one_hot_drops_first_level_and_zeroes_unseen(spark):
    fit_df = spark.createDataFrame([("S",), ("C",), ("Q",)], "Embarked string")
    enc = fit_design(fit_df, FeatureSpec([], ["Embarked"]))
    assert enc.terms == ["const", "Embarked_Q", "Embarked_S"]
    new = spark.createDataFrame([(1, "C"), (2, "Q"), (3, "X")], "id long, Embarked string")
    rows = {r.id: (r[term_column(1)], r[term_column(2)]) for r in enc.transform(new, ["id"]).collect()}
    assert rows == {1: (0.0, 0.0), 2: (1.0, 0.0), 3: (0.0, 0.0)}


def test_class_quotas_use_largest_remainder():
    assert class_quotas({0: 70, 1: 31}, 0.2) == {0: 15, 1: 6}
    assert class_quotas({0: 1, 1: 1}, 0.2) == {0: 1, 1: 0}


def test_stratified_split_counts_and_order(spark):
    rows = [(i, 1 if i % 10 < 3 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id long, y long").repartition(5)
    out = stratified_split(df, "y", "id", prefix_digits=1).collect()
    test = [r for r in out if r.is_test]
    assert len(out) == 1000 and len(test) == 200
    assert sum(r.y for r in test) == 60
    # Within a class the test rows are exactly the first by md5('42:<id>').
    import hashlib

    for label, quota in ((0, 140), (1, 60)):
        ids = sorted((r for r in rows if r[1] == label), key=lambda r: hashlib.md5(f"42:{r[0]}".encode()).hexdigest())
        expected = {r[0] for r in ids[:quota]}
        assert {r.id for r in test if r.y == label} == expected


def test_metrics_on_known_scores(spark):
    df = spark.createDataFrame(
        [("m", 0, 0.1), ("m", 0, 0.5), ("m", 1, 0.5), ("m", 1, 0.9)], "model string, y long, p double"
    ).withColumn("pred", (F.col("p") >= 0.5).cast("int"))
    m = classification_metrics(df, "y", "pred", "model").first()
    assert m.accuracy == 0.75 and math.isclose(m.precision, 2 / 3) and m.recall == 1.0
    assert math.isclose(m.f1, 0.8)
    cells = {(r.actual, r.predicted): r.n for r in confusion_matrix(df, "y", "pred", "model").collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 0, (1, 1): 2}
    assert math.isclose(roc_auc(df, "y", "p"), 0.875)
    none = df.withColumn("pred", F.lit(0))
    m = classification_metrics(none, "y", "pred", "model").first()
    assert (m.precision, m.recall, m.f1) == (0.0, 0.0, 0.0)
    assert roc_auc(df.where("y = 1"), "y", "p") is None


def test_distribution_tails():
    assert math.isclose(normal_two_sided(1.959964), 0.05, rel_tol=1e-5)
    assert math.isclose(chi2_sf(3.841458820694124, 1), 0.05, rel_tol=1e-9)
    assert math.isclose(chi2_sf(18.307038053275146, 10), 0.05, rel_tol=1e-9)
    assert math.isclose(f_sf(3.8852938346523933, 2, 12), 0.05, rel_tol=1e-8)
    assert math.isclose(f_sf(1.0, 5, 5), 0.5, rel_tol=1e-12)


@pytest.mark.parametrize(
    "name,title",
    [
        ("Aa, Mr. Bb", "Mr"),
        ("  Aa,  Mrs.  Bb ", "Mrs"),
        ("Bb Aa", None),
        ("Aa, Bb", None),
        ("Aa, . Bb", None),
        ("Ñu, Sr. Ö. Pé", "Sr"),
        (None, None),
    ],
)
def test_extract_title(spark, name, title):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(extract_title(F.col("n")).alias("t")).first().t == title


def test_stratified_split_divides_large_buckets(spark):
    """However few rows a task may rank, the split is the same, also with repeated keys."""
    rows = [(i // 2, i % 3 == 0, i) for i in range(600)] + [(7, True, 1000 + i) for i in range(50)]
    df = spark.createDataFrame(rows, "id long, y boolean, x long")
    whole = sorted(tuple(r) for r in stratified_split(df, "y", "id").collect())
    divided = stratified_split(df, "y", "id", prefix_digits=1, max_ranked_rows=1)
    assert sorted(tuple(r) for r in divided.collect()) == whole
    assert sum(r[-1] for r in whole) == 130


def test_tails_at_large_degrees_of_freedom():
    """With two degrees above, the F tail has a closed form."""
    for n in (7.0, 1e3, 1e6, 1e9, 1e12):
        for f in (0.01, 1.0, 9.0):
            assert math.isclose(f_sf(f, 2, n), math.exp(-n / 2 * math.log1p(2 * f / n)), rel_tol=1e-5)
    assert abs(chi2_sf(1e8, 1e8) - 0.5) < 1e-4 and f_sf(math.inf, 2, 3) == chi2_sf(math.inf, 3) == 0


def test_small_side_is_broadcast_within_rows_and_bytes(spark):
    big = spark.range(20).withColumn("extra", F.lit(1))
    small = spark.range(5).select("id", F.array(F.lit("x" * 50)).alias("notes"), F.repeat(F.lit("y"), 50).alias("text"))

    def hinted(**bounds):
        joined = join_small(big, small, "id", "inner", **bounds)
        assert joined.count() == 5
        return "strategy=broadcast" in joined._jdf.queryExecution().logical().toString()

    assert hinted()
    assert not hinted(max_broadcast_rows=4)
    assert not hinted(max_broadcast_bytes=400)
    assert hinted(max_broadcast_bytes=700)
