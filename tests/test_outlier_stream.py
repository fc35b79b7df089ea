import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shipshape.plans import cleaning
from shipshape.session import new_scratch_path
from shipshape.streaming import manifest as streams


def assert_within_bound(fences, seen):
    """Every quartile is a value whose rank is near the wanted one."""
    first = seen.drop_duplicates("PassengerId")
    valid = {"Age": first.Age.between(0, 100), "Fare": first.Fare >= 0}
    groups = {(c, name): first[name][mask & (first.Pclass == c)] for name, mask in valid.items() for c in (1, 2, 3)}
    assert {(r.Pclass, r.column_name) for r in fences} == {k for k, v in groups.items() if len(v)}
    for r in fences:
        values = np.sort(groups[r.Pclass, r.column_name])
        assert r.n == len(values)
        for quartile, p in ((r.q1, 0.25), (r.q3, 0.75)):
            low, high = np.searchsorted(values, quartile, "left") + 1, np.searchsorted(values, quartile, "right")
            assert low <= high and low - 0.001 * r.n - 1 <= p * r.n <= high + 0.001 * r.n + 1
        assert r.lower == r.q1 - 1.5 * (r.q3 - r.q1) and r.upper == r.q3 + 1.5 * (r.q3 - r.q1)


def test_fences_after_every_batch_and_a_restart(spark, data_root):
    source = f"{data_root}/sf0.1/manifest.parquet"
    rows = spark.read.parquet(source).withColumn("part", F.pmod(F.xxhash64("Name"), F.lit(3)))
    seen = pd.read_parquet(source, columns=["PassengerId", "Pclass", "Age", "Fare"])
    parts = rows.select("PassengerId", "part").toPandas().drop_duplicates("PassengerId").set_index("PassengerId").part
    landing = new_scratch_path(spark, "landing")
    paths = streams.StreamPaths(f"{landing}/*", new_scratch_path(spark, "fences"), new_scratch_path(spark, "progress"))
    for i in range(3):
        rows.where(F.col("part") == i).drop("part").write.parquet(f"{landing}/part={i}")
        if i == 2:  # copies of the first records arrive late
            rows.where("part = 0").drop("part").write.parquet(f"{landing}/part=3")
        # Each run goes on from where the last one stopped.
        streams.start_outlier_fences(spark, paths).awaitTermination()
        fences = streams.read_outlier_fences(spark, paths).collect()
        assert_within_bound(fences, seen[seen.PassengerId.map(parts) <= i])


def test_export_keeps_line_breaks_commas_and_quotes(spark, sf001):
    ships = ["Sea\nLion", 'The "Quay", II', "a\r\nb", "", " x ", None]
    rows = spark.createDataFrame([(s, 1.0) for s in ships], "Barco string, Fare double")
    back = cleaning.export_csv(rows, new_scratch_path(spark, "export"))
    assert sorted(map(str, map(tuple, back.collect()))) == sorted(map(str, map(tuple, rows.collect())))
