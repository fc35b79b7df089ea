"""Impossible values turned into missing ones, the alternative to dropping their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.plans import tables

# Ages above this many years are treated as impossible.
MAX_AGE = 100


def null_impossible(df: DataFrame) -> DataFrame:
    """Set negative or over-100 ages and negative fares to NULL, keeping every row.

    A later fill then treats them like any other gap instead of letting them pull the median
    or forcing their rows out of the table. ``age_nulled`` and ``fare_nulled`` flag the rows
    that changed.
    """
    bad_age = (F.col("Age") < 0) | (F.col("Age") > MAX_AGE)
    bad_fare = F.col("Fare") < 0
    return df.withColumns(
        {
            "age_nulled": F.coalesce(bad_age, F.lit(False)),
            "fare_nulled": F.coalesce(bad_fare, F.lit(False)),
        }
    ).withColumns(
        {
            "Age": F.when(~F.col("age_nulled"), F.col("Age")),
            "Fare": F.when(~F.col("fare_nulled"), F.col("Fare")),
        }
    )


def null_impossible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest row's PassengerId, Age and Fare with impossible values set to NULL."""
    rows = tables.manifest(spark, data_dir).select("PassengerId", "Age", "Fare")
    return null_impossible(rows).select("PassengerId", "Age", "Fare", "age_nulled", "fare_nulled")


# DuckDB statement of the same rows, used by the tests.
NULL_IMPOSSIBLE_VALUES_SQL = """
SELECT PassengerId,
  CASE WHEN Age < 0 OR Age > 100 THEN NULL ELSE Age END AS Age,
  CASE WHEN Fare < 0 THEN NULL ELSE Fare END AS Fare,
  coalesce(Age < 0 OR Age > 100, false) AS age_nulled,
  coalesce(Fare < 0, false) AS fare_nulled
FROM manifest
"""
