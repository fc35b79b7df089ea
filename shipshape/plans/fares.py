"""Fare distribution on a log scale, by class."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.operators.quantiles import group_quantiles
from shipshape.plans import tables


def log_fare_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of log(1 + Fare) per class over the raw manifest's valid fares.

    Fares are right-skewed by class, so their spread reads better on a log scale. Negative
    fares are left out, as log(1 + Fare) is undefined below −1 and a negative price is invalid.
    Per class: n, mean, sample std, and exact quartiles of log(1 + Fare).
    """
    m = tables.manifest(spark, data_dir).where(
        F.col("Pclass").isNotNull() & (F.col("Fare") >= 0)
    )
    log_fare = F.log1p(F.col("Fare"))
    moments = m.groupBy("Pclass").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(log_fare).alias("mean_log_fare"),
        F.stddev_samp(log_fare).alias("std_log_fare"),
    )
    quartiles = group_quantiles(m, log_fare, "Pclass", probs=[0.25, 0.5, 0.75])
    return moments.join(quartiles, "Pclass").select(
        "Pclass",
        "n",
        "mean_log_fare",
        "std_log_fare",
        F.col("q")[0].alias("q25_log_fare"),
        F.col("q")[1].alias("median_log_fare"),
        F.col("q")[2].alias("q75_log_fare"),
    )


# DuckDB statement of the same summary, used by the tests.
LOG_FARE_BY_CLASS_SQL = """
SELECT Pclass, count(*) AS n, avg(ln(1 + Fare)) AS mean_log_fare,
  stddev_samp(ln(1 + Fare)) AS std_log_fare,
  quantile_cont(ln(1 + Fare), 0.25) AS q25_log_fare,
  quantile_cont(ln(1 + Fare), 0.5) AS median_log_fare,
  quantile_cont(ln(1 + Fare), 0.75) AS q75_log_fare
FROM manifest WHERE Pclass IS NOT NULL AND Fare >= 0 GROUP BY Pclass
"""
