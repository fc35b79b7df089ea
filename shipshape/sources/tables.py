"""Reading the stored tables a job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into SQL NULL so that missing values behave as missing.

    In Spark ``NaN >= 0`` is true and NaN sorts above every number, which would let a missing
    value pass range filters and distort quantiles. Applied once on entry.
    """
    floats = [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    ]
    if not floats:
        return df
    return df.withColumns(
        {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in floats}
    )


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read table ``name`` stored as parquet under ``directory``, with NaN read as NULL."""
    return nan_to_null(spark.read.parquet(f"{directory.rstrip('/')}/{name}.parquet"))
