"""Classification metrics on scored rows: counts, rates, confusion matrix and exact AUC."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def classification_metrics(df: DataFrame, label: str, predicted: str, group: str) -> DataFrame:
    """Per group: n, accuracy, and precision, recall and F1 of class 1.

    The four confusion counts come from one aggregation; a zero denominator gives 0.
    """
    y, p = F.col(label), F.col(predicted)
    counts = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return counts.select(
        group,
        "n",
        _ratio(F.col("tp") + F.col("tn"), F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(F.lit(2.0) * precision * recall, precision + recall).alias("f1"),
    )


def confusion_matrix(df: DataFrame, label: str, predicted: str, group: str) -> DataFrame:
    """(group, actual, predicted, n) for every cell of {0, 1} × {0, 1}, zero cells included."""
    counts = df.groupBy(
        group, F.col(label).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted")
    ).agg(F.count(F.lit(1)).alias("n"))
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(b).alias("predicted"))
            for a in (0, 1)
            for b in (0, 1)
        ]
    )
    grid = df.select(group).distinct().select(group, F.inline(cells))
    return grid.join(counts, [group, "actual", "predicted"], "left").select(
        group, "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def roc_auc(df: DataFrame, label: str, score: str) -> float | None:
    """Exact area under the ROC curve: the share of (positive, negative) pairs ordered
    correctly by the score, ties counting one half. NULL with a single class.

    Uses MLlib's evaluator without binning, which sorts the distinct scores across the cluster
    and accumulates the curve from per-partition counts.
    """
    classes = df.agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).first()
    if not classes["pos"] or not classes["neg"]:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="__score", labelCol="__label", metricName="areaUnderROC", numBins=0
    )
    data = df.select(
        F.col(score).cast("double").alias("__score"), F.col(label).cast("double").alias("__label")
    )
    return float(evaluator.evaluate(data))
