"""Running a per-text function over a column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "string": pa.string(),
    "array<bigint>": pa.list_(pa.int64()),
}

#: Rows whose texts and results a Python worker holds as objects at one time.
ROWS_AT_ONCE = 500


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session from now on hands Python workers at most ``ROWS_AT_ONCE`` rows at a time.

    Spark's default of 10,000 rows is meant for numbers. With whole texts, a batch of that many
    fills the memory of the executor twice: once beside the JVM's heap and once in Python.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(df.sparkSession.conf.get(setting)) <= ROWS_AT_ONCE:
        df.sparkSession.conf.set(setting, str(ROWS_AT_ONCE))
    return df


def utf8(column: Column) -> Column:
    """The column's text as UTF-8 bytes; missing text counts as empty."""
    return F.coalesce(column.cast("binary"), F.lit(b""))


def map_texts(
    column: Column, prepare: Callable[[], Callable[[bytes], tuple]], fields: dict[str, str]
) -> Column:
    """A struct of ``fields`` (name to type), computed for each text by a Python function.

    ``prepare`` runs once per task and returns that function, so tables and models are set up
    once. Texts cross to Python in Arrow batches; the other columns of a row stay in the JVM.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = prepare()
        for batch in batches:
            for start in range(0, max(len(batch), 1), ROWS_AT_ONCE):
                rows = [function(text) for text in batch.slice(start, ROWS_AT_ONCE).to_pylist()]
                values = zip(*rows) if rows else ([] for _ in fields)
                yield pa.StructArray.from_arrays(
                    [pa.array(list(v), ARROW_TYPES[t]) for v, t in zip(values, fields.values())],
                    names=list(fields),
                )

    ddl = ", ".join(f"{name}: {kind}" for name, kind in fields.items())
    return F.arrow_udf(run, f"struct<{ddl}>")(utf8(column))
