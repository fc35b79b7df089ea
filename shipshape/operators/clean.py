"""Cleaning operators: typo correction, group-mean repair, IQR clipping and deduplication."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipshape.functions.text import typo_corrector
from shipshape.operators.quantiles import exact_quantiles
from shipshape.session import DEFAULT_BROADCAST_ROWS, join_small, materialize

# Valid category values and the similarity cutoff used to correct passenger records.
SEX_VALUES = ["male", "female"]
PORT_VALUES = ["C", "Q", "S"]
TYPO_CUTOFF = 0.6


def typo_mapping(
    df: DataFrame, rules: dict[str, list[str]], cutoff: float = TYPO_CUTOFF
) -> DataFrame:
    """(column_name, raw_value, corrected_value, n) for every distinct non-null raw value.

    Distinct values are found with a map-side combined count, so hot values cost nothing, and
    each is scored once by the vectorised similarity UDF on the executors.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in rules]
    )
    distinct = (
        df.select(F.inline(pairs))
        .where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return typo_mapping_from_counts(distinct, rules, cutoff)


def typo_mapping_from_counts(
    distinct: DataFrame, rules: dict[str, list[str]], cutoff: float = TYPO_CUTOFF
) -> DataFrame:
    """Add ``corrected_value`` to a (column_name, raw_value, n) table of distinct values."""
    corrected = None
    for c, valid in rules.items():
        fix = typo_corrector(valid, cutoff)
        expr = F.when(F.col("column_name") == c, fix(F.col("raw_value")))
        corrected = expr if corrected is None else F.coalesce(corrected, expr)
    return distinct.withColumn("corrected_value", corrected)


def fix_typos(
    df: DataFrame,
    rules: dict[str, list[str]],
    cutoff: float = TYPO_CUTOFF,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    mapping: DataFrame | None = None,
) -> DataFrame:
    """Replace each value by the closest valid value of its column when similar enough.

    ``rules`` maps a column to its valid values. A value becomes the valid value with the
    highest Ratcliff/Obershelp score of at least ``cutoff`` (ties: the greater string), else it
    stays; NULL stays NULL. Idempotent.

    The mapping of changed values is computed on distinct values only, checkpointed, and joined
    back: by broadcast when within ``max_broadcast_rows`` (the usual case: categories have few
    spellings), else by a shuffle join, whose hot values adaptive execution splits. ``mapping``
    may supply a precomputed :func:`typo_mapping` of ``df`` to save its scan.
    """
    mapping = materialize(
        (mapping if mapping is not None else typo_mapping(df, rules, cutoff))
        .where(F.col("corrected_value") != F.col("raw_value"))
        .select("column_name", "raw_value", "corrected_value")
    )
    small = mapping.count() <= max_broadcast_rows
    out = df
    for i, c in enumerate(rules):
        side = mapping.where(F.col("column_name") == c).select(
            F.col("raw_value").alias(f"__raw_{i}"), F.col("corrected_value").alias(f"__fix_{i}")
        )
        out = (
            out.join(F.broadcast(side) if small else side, out[c] == side[f"__raw_{i}"], "left")
            .withColumn(c, F.coalesce(F.col(f"__fix_{i}"), F.col(c)))
            .drop(f"__raw_{i}", f"__fix_{i}")
        )
    return out


def group_mean_of_valid(df: DataFrame, value: str, group: str, lower: float = 0.0) -> DataFrame:
    """(group, mean_valid, n_invalid): mean of values ≥ ``lower`` and count of values below."""
    return (
        df.where(F.col(group).isNotNull())
        .groupBy(group)
        .agg(
            F.avg(F.when(F.col(value) >= lower, F.col(value))).alias("mean_valid"),
            F.count_if(F.col(value) < lower).alias("n_invalid"),
        )
    )


def repair_by_group_mean(
    df: DataFrame,
    value: str,
    group: str,
    lower: float = 0.0,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Replace values below ``lower`` by the mean of the valid values of the same group.

    A value at ``lower`` is valid. An invalid value stays as it is when its group is NULL or has
    no valid value. The per-group means are one small aggregation, joined back by broadcast when
    the number of groups is within bound, so the big side is never shuffled.
    """
    means = group_mean_of_valid(df, value, group, lower).select(
        F.col(group).alias("__group"), F.col("mean_valid").alias("__mean")
    )
    joined = join_small(
        df, means, F.col(group) == F.col("__group"), "left", max_broadcast_rows
    )
    return joined.withColumn(
        value,
        F.when(F.col(value) < lower, F.coalesce(F.col("__mean"), F.col(value))).otherwise(
            F.col(value)
        ),
    ).drop("__group", "__mean")


@dataclass
class Fences:
    """Interquartile fences of one column."""

    q1: float | None
    q3: float | None

    @property
    def iqr(self):
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self):
        return None if self.q1 is None else self.q1 - 1.5 * self.iqr

    @property
    def upper(self):
        return None if self.q3 is None else self.q3 + 1.5 * self.iqr


def iqr_fences(df: DataFrame, columns: list[str], **kw) -> dict[str, Fences]:
    """Q1 − 1.5·IQR and Q3 + 1.5·IQR of each column from exact interpolated quartiles."""
    q = exact_quantiles(df, columns, [0.25, 0.75], **kw)
    return {c: Fences(q[c][0], q[c][1]) for c in columns}


def fences_frame(spark, fences: dict[str, Fences]) -> DataFrame:
    """The fences as a table: column_name, q1, q3, iqr, lower, upper."""
    rows = [(c, f.q1, f.q3, f.iqr, f.lower, f.upper) for c, f in fences.items()]
    return spark.createDataFrame(
        rows, "column_name string, q1 double, q3 double, iqr double, lower double, upper double"
    )


def winsorize(df: DataFrame, fences: dict[str, Fences]) -> DataFrame:
    """Clip each column to its fences, keeping every row; NULL stays NULL.

    ``least(greatest(x, lo), hi)`` would turn NULL into ``lo``, hence explicit conditions.
    """
    exprs = {}
    for c, f in fences.items():
        if f.q1 is None:
            continue
        x = F.col(c)
        exprs[c] = (
            F.when(x < F.lit(f.lower), F.lit(f.lower))
            .when(x > F.lit(f.upper), F.lit(f.upper))
            .otherwise(x)
        )
    return df.withColumns(exprs) if exprs else df


def winsorize_iqr(df: DataFrame, columns: list[str]) -> DataFrame:
    """Clip columns to their interquartile fences computed on ``df`` itself."""
    return winsorize(df, iqr_fences(df, columns))


def _fixed_width(dt) -> bool:
    return isinstance(
        dt, (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)
    ) and not isinstance(dt, T.DecimalType)


def drop_duplicates(
    df: DataFrame, compare: list[str], key: str, max_codes: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """One row per distinct tuple of ``compare``: the row with the smallest ``key``.

    NULL equals NULL and 0.0 equals −0.0. Columns outside ``compare`` come from the kept row
    (rows sharing the smallest key are taken to be copies). The aggregation combines map-side,
    so a tuple shared by a third of all rows is reduced to one candidate per partition before
    the shuffle.

    To keep the aggregation hash-based, every carried column must have a fixed-width type.
    Text columns are replaced by integer codes first: their distinct values (one column read,
    combined map-side) are checkpointed, numbered and joined by broadcast, then decoded the
    same way after the aggregation. A text column with more than ``max_codes`` distinct values
    is carried as it is, which makes Spark fall back to a sort-based aggregation.
    """
    rest = [c for c in df.columns if c not in compare]
    if key not in rest:
        raise ValueError(f"key column {key!r} must not be compared")
    types = {f.name: f.dataType for f in df.schema.fields}
    others = [c for c in rest if c != key]
    dictionaries = {}
    for c in others:
        if _fixed_width(types[c]):
            continue
        values = materialize(df.select(c).where(F.col(c).isNotNull()).distinct())
        if values.count() > max_codes:
            continue
        dictionaries[c] = materialize(values.withColumn(f"__code_{c}", F.monotonically_increasing_id()))
    encoded = df
    for c, codes in dictionaries.items():
        encoded = encoded.join(F.broadcast(codes), c, "left").drop(c)
    carried = {c: (f"__code_{c}" if c in dictionaries else c) for c in others}
    kept = (
        encoded.groupBy(*compare)
        .agg(
            F.min(key).alias(key),
            *[F.min_by(F.col(src), F.col(key)).alias(src) for src in carried.values()],
        )
    )
    for c, codes in dictionaries.items():
        kept = kept.join(F.broadcast(codes), f"__code_{c}", "left").drop(f"__code_{c}")
    return kept.select(*df.columns)


def count_duplicates(df: DataFrame, compare: list[str]) -> DataFrame:
    """(n_rows, n_distinct, n_duplicates) on the compared columns, one row."""
    return (
        df.groupBy(*compare)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct"),
        )
        .withColumn("n_duplicates", F.col("n_rows") - F.col("n_distinct"))
    )


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """All columns but these; a name that the table lacks is an error, as it is likely misspelled."""
    unknown = [n for n in names if n not in df.columns]
    if unknown:
        raise ValueError(f"no such columns to drop: {unknown}; the table has {df.columns}")
    return df.drop(*names)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """The rows without a missing value in any column; empty text is a value."""
    return df.dropna("any")
