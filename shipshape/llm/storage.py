"""Keeping intermediate tables on the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shipshape.session import new_scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and return the written table.

    Costly columns are then computed once, later jobs read only the columns they need, and a lost
    executor never repeats the work. The folder is new for every call.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
