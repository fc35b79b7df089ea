"""Results do not depend on how the input is partitioned."""

from pyspark.sql import functions as F

from shipshape.plans import tables
from shipshape.plans.cleaning import clean, survival_table
from shipshape.operators.clean import drop_duplicates


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_cleaning_is_partition_invariant(spark, sf001):
    m = tables.manifest(spark, sf001)
    shuffled = m.repartition(13, F.rand(seed=5))
    a = clean(m, winsorize_outliers=True, deduplicate=True).rows
    b = clean(shuffled, winsorize_outliers=True, deduplicate=True).rows
    assert _rows(a) == _rows(b)
    assert _rows(survival_table(clean(m).rows)) == _rows(survival_table(clean(shuffled).rows))


def test_deduplication_keeps_smallest_key_whatever_the_order(spark):
    rows = [(k, 1.0 if k % 3 else 0.0, f"ship{k}") for k in range(300)]
    df = spark.createDataFrame(rows, "PassengerId long, Survived double, Barco string")
    out = {r.Survived: (r.PassengerId, r.Barco) for r in drop_duplicates(df.repartition(7), ["Survived"], "PassengerId").collect()}
    assert out == {0.0: (0, "ship0"), 1.0: (1, "ship1")}
    # Without room for a dictionary the text column is carried as it is; same rows.
    uncoded = drop_duplicates(df.repartition(7), ["Survived"], "PassengerId", max_codes=0)
    assert {r.Survived: (r.PassengerId, r.Barco) for r in uncoded.collect()} == out
    assert uncoded.columns == df.columns
