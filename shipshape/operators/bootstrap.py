"""Bootstrap intervals of classification metrics, all replicates in one pass over the scored rows.

A draw with replacement gives each row a number of times that is close to Poisson with mean 1. Here
the number follows from a hash of the row's key and the replicate, so tasks need no shared draw and
results don't depend on how the table is split. Every model is judged on the same draws.

The area under the ROC curve is the mean share of rows of the other class that a row is on the right
side of, over either class. These shares are computed once, from counts of the distinct scores. A
replicate then only adds them up, which is exact to first order in the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipshape.session import join_small, materialize

METRICS = ["accuracy", "precision", "recall", "f1", "auc"]
REPLICATES = 2000
ROWS_AT_ONCE = 1000
#: Shares are rounded to this part, so that their sums don't depend on the order of rows.
_PART = 2.0**24
_SUMS = ["right", "hits", "said", "above", "below"]


def _poisson_table() -> np.ndarray:
    """How often a row is drawn, for each value of 16 random bits."""
    steps = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
    return np.searchsorted(steps, (np.arange(1 << 16) + 0.5) / (1 << 16)).astype(np.float64)


def draws(keys: np.ndarray, replicates: int) -> np.ndarray:
    """How often each row (by the hash of its key) is drawn in each replicate."""
    rounds = np.arange(1, -(-replicates // 4) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = keys.astype(np.uint64)[:, None] + rounds
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    mixed ^= mixed >> np.uint64(31)
    return _poisson_table()[mixed.view(np.uint16)][:, :replicates]


def class_shares(df: DataFrame, label: str, score: str, name: str) -> DataFrame:
    """Add ``name``: of the rows of the other class, the share that ``score`` puts on the right side.

    Rows with an equal score count half. Rows are counted by score first, and the counts are summed
    up in ranges of scores. Only each range's total passes through the Spark driver.
    """
    counts = df.groupBy(F.col(score).alias("__score")).agg(
        F.count_if(F.col(label) == 1).alias("__pos"), F.count_if(F.col(label) == 0).alias("__neg")
    )
    ranged = materialize(counts.repartitionByRange("__score").withColumn("__range", F.spark_partition_id()))
    ranges = ranged.groupBy("__range").agg(F.min("__score").alias("at"), F.sum("__pos").alias("pos"), F.sum("__neg").alias("neg"))
    before, pos, neg = [], 0, 0
    for r in sorted(ranges.collect(), key=lambda r: r["at"]):
        before.append((r["__range"], pos, neg))
        pos, neg = pos + r["pos"], neg + r["neg"]
    start = df.sparkSession.createDataFrame(before, "__range int, __pos_before bigint, __neg_before bigint")
    upto = Window.partitionBy("__range").orderBy("__score")
    summed = ranged.join(F.broadcast(start), "__range").select(
        "__score",
        ((F.col("__neg_before") + F.sum("__neg").over(upto) - F.col("__neg") / 2) / max(neg, 1)).alias("__higher"),
        (1 - (F.col("__pos_before") + F.sum("__pos").over(upto) - F.col("__pos") / 2) / max(pos, 1)).alias("__lower"),
    )
    rows = join_small(df, summed, F.col(score) == F.col("__score"), "inner")
    share = F.when(F.col(label) == 1, F.col("__higher")).otherwise(F.col("__lower"))
    return rows.withColumn(name, F.round(share * _PART) / _PART).drop("__score", "__higher", "__lower")


def _metrics(total, positives, sums) -> dict[str, np.ndarray]:
    """Metrics from sums over rows, each an array with an entry for every draw."""

    def ratio(a, b):
        return np.divide(a, b, out=np.zeros_like(a), where=b > 0)

    right, hits, said, above, below = sums
    precision, recall = ratio(hits, said), ratio(hits, positives)
    # In the table itself, the first entry, both classes' mean shares equal the area.
    higher, lower = ratio(above, positives), ratio(below, total - positives)
    return {
        "accuracy": ratio(right, total), "precision": precision, "recall": recall,
        "f1": ratio(2 * precision * recall, precision + recall), "auc": higher + lower - lower[0],
    }


def metric_intervals(
    df: DataFrame, label: str, key: str, scores: dict[str, str], replicates: int = REPLICATES, cutoff: float = 0.5
) -> dict[str, dict[str, tuple[float, float, float]]]:
    """Per model and metric: its value, and its 2.5% and 97.5% quantiles over draws of the rows.

    ``scores`` maps a model to its column of probabilities. With two models, ``difference`` is the
    first minus the second. Copies of a row are drawn one by one. Draws with one class only are
    left out; without any other draw, or with one class in the table, there is no interval.
    """
    rows = df.groupBy(key, label, *scores.values()).agg(F.count("*").cast("int").alias("copies"))
    rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    for i, column in enumerate(scores.values()):
        rows = class_shares(rows, label, column, f"share{i}")
    y = (F.col(label) == 1).cast("double")
    columns = [F.xxhash64(key, "copy").alias("key"), y.alias("y")]
    for i, column in enumerate(scores.values()):
        columns += [(F.col(column) >= cutoff).cast("double").alias(f"said{i}"), F.col(f"share{i}")]
    names = [f"{s}{i}" for i in range(len(scores)) for s in _SUMS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2 + len(names), replicates + 1))
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                keys, y, *rest = (c.to_numpy() for c in batch.slice(at, ROWS_AT_ONCE).columns)
                parts = [np.ones(len(y)), y]
                for said, share in zip(rest[::2], rest[1::2]):
                    parts += [(said == y) * 1.0, said * y, said, share * y, share * (1 - y)]
                # The first replicate is the table itself.
                times = np.column_stack([np.ones(len(y)), draws(keys, replicates)])
                sums += np.array(parts) @ times
        columns = [pa.array(np.arange(replicates + 1)), *map(pa.array, sums)]
        yield pa.RecordBatch.from_arrays(columns, ["replicate", "total", "positives", *names])

    schema = "replicate bigint, " + ", ".join(f"{n} double" for n in ["total", "positives", *names])
    summed = rows.select(*columns).mapInArrow(run, schema).groupBy("replicate")
    found = summed.agg(*[F.sum(n).alias(n) for n in ["total", "positives", *names]]).orderBy("replicate").collect()
    return _intervals(np.array([r[1:] for r in found], float).T, list(scores))


def _intervals(sums: np.ndarray, models: list[str]) -> dict[str, dict[str, tuple]]:
    if not sums.size:
        sums = np.zeros((2 + len(_SUMS) * len(models), 1))
    total, positives = sums[:2]
    both = (positives > 0) & (positives < total)
    values = {m: _metrics(total, positives, sums[2 + len(_SUMS) * i :][: len(_SUMS)]) for i, m in enumerate(models)}
    if len(models) == 2:
        first, second = (values[m] for m in models)
        values["difference"] = {m: first[m] - second[m] for m in METRICS}
    result: dict[str, dict[str, tuple]] = {}
    for model, own in values.items():
        for metric in METRICS:
            drawn = own[metric][1:][both[1:]]
            low, high = np.quantile(drawn, [0.025, 0.975]).tolist() if len(drawn) and both[0] else (None, None)
            estimate = float(own[metric][0]) if both[0] or total[0] and metric != "auc" else None
            result.setdefault(model, {})[metric] = (estimate, low, high)
    return result
