"""Whole-table profiling: counts, missing values, summaries, and the data behind charts.

Each report is a DataFrame. Reports over many columns compute all of them in one aggregation
and unpivot the single wide row, so a table is scanned once per report, not once per column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.operators.quantiles import exact_quantiles
from shipshape.session import join_small


def _unpivot_row(wide: DataFrame, names: list[str], fields: dict[str, str]) -> DataFrame:
    """Turn one wide row into one row per name; ``fields`` maps output field to a suffix."""
    rows = [
        F.struct(
            F.lit(n).alias("column_name"),
            *[F.col(f"`{n}{suffix}`").alias(field) for field, suffix in fields.items()],
        )
        for n in names
    ]
    return wide.select(F.inline(F.array(*rows)))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: SQL type name, non-null count (empty strings count) and the row count."""
    wide = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count(F.col(f"`{c}`")).alias(f"{c}__nn") for c in df.columns],
    )
    rows = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"`{f.name}__nn`").alias("non_null"),
            F.col("__rows").alias("n_rows"),
        )
        for f in df.schema.fields
    ]
    return wide.select(F.inline(F.array(*rows)))


def missing_percent(df: DataFrame, columns: list[str]) -> DataFrame:
    """Percentage of NULLs in each column (empty strings are values, not missing)."""
    wide = df.agg(
        *[
            (F.avg(F.col(c).isNull().cast("double")) * F.lit(100.0)).alias(f"{c}__pct")
            for c in columns
        ]
    )
    return _unpivot_row(wide, columns, {"pct_missing": "__pct"})


def _complete(columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_case_rate(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, complete rows, and the percentages kept and lost by dropping incomplete rows."""
    return (
        df.agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(_complete(columns)).alias("n_complete"),
        )
        .withColumn(
            "pct_kept", F.try_divide(F.col("n_complete") * F.lit(100.0), F.col("n_rows"))
        )
        .withColumn("pct_lost", F.lit(100.0) - F.col("pct_kept"))
    )


def has_missing(df: DataFrame, columns: list[str]) -> Column:
    """Aggregate expression: whether any of the columns is NULL in any row (false if empty)."""
    return F.coalesce(F.bool_or(~_complete(columns)), F.lit(False))


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n): frequency of each non-null value, exact strings."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def describe(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each numeric column.

    The moments come from one aggregation and the quartiles from :func:`exact_quantiles`; an
    all-NULL column gives count 0 and NULLs.
    """
    spark = df.sparkSession
    moments = df.agg(
        *[
            agg(F.col(c).cast("double")).alias(f"{c}__{name}")
            for c in columns
            for name, agg in (
                ("count", F.count),
                ("mean", F.avg),
                ("std", F.stddev_samp),
                ("min", F.min),
                ("max", F.max),
            )
        ]
    ).first()
    quarts = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        q = quarts[c]
        rows.append(
            (
                c,
                moments[f"{c}__count"],
                moments[f"{c}__mean"],
                moments[f"{c}__std"],
                moments[f"{c}__min"],
                q[0],
                q[1],
                q[2],
                moments[f"{c}__max"],
            )
        )
    return spark.createDataFrame(
        rows,
        "column_name string, count bigint, mean double, std double, min double, "
        "q25 double, q50 double, q75 double, max double",
    )


def quantile_table(df: DataFrame, columns: list[str], probs: list[float], exact: bool = True) -> DataFrame:
    """(column_name, p, value) for each column and probability."""
    from shipshape.operators.quantiles import approx_quantiles

    spark = df.sparkSession
    q = exact_quantiles(df, columns, probs) if exact else approx_quantiles(df, columns, probs)
    rows = [(c, float(p), q[c][i]) for c in columns for i, p in enumerate(probs)]
    return spark.createDataFrame(rows, "column_name string, p double, value double")


def _bin_index(x: Column, lo: Column, w: Column, bins: int) -> Column:
    """Bin of ``x`` among [lo + i·w, lo + (i+1)·w), the last bin closed on the right.

    The first guess from the division is checked against the edges themselves, so values on
    an edge land where the edge definition puts them despite rounding.
    """
    guess = F.least(F.greatest(F.floor((x - lo) / w).cast("int"), F.lit(0)), F.lit(bins - 1))
    return (
        F.when(x < lo + guess * w, guess - 1)
        .when((x >= lo + (guess + 1) * w) & (guess < bins - 1), guess + 1)
        .otherwise(guess)
    )


def histogram(
    df: DataFrame, column: str, bins: int = 30, group: str | None = None
) -> DataFrame:
    """Counts in equal-width bins spanning [min, max], empty bins included.

    A constant column spans value ± 0.5. With ``group`` the bins are computed separately for
    each non-null group value, from that group's own range. Output: (group,) bin, lower, upper,
    n. Ranges are one small aggregation joined back by broadcast; the counts are a grouped
    count on (group, bin), combined map-side.
    """
    keys = [group] if group else []
    rows = df.where(F.col(column).isNotNull())
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    rows = rows.select(*keys, F.col(column).cast("double").alias("__x"))
    ranges = rows.groupBy(*keys).agg(F.min("__x").alias("__mn"), F.max("__x").alias("__mx"))
    ranges = ranges.select(
        *keys,
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mn") - 0.5).otherwise(F.col("__mn")).alias("__lo"),
        F.when(F.col("__mn") == F.col("__mx"), F.col("__mx") + 0.5).otherwise(F.col("__mx")).alias("__hi"),
    ).withColumn("__w", (F.col("__hi") - F.col("__lo")) / F.lit(bins))
    if keys:
        binned = join_small(rows, ranges, keys, "inner")
    else:
        r = ranges.first()
        if r is None or r["__lo"] is None:
            return df.sparkSession.createDataFrame(
                [], "bin int, lower double, upper double, n bigint"
            )
        ranges = df.sparkSession.createDataFrame(
            [(r["__lo"], r["__hi"], r["__w"])], "__lo double, __hi double, __w double"
        )
        binned = rows.withColumns(
            {"__lo": F.lit(r["__lo"]), "__w": F.lit(r["__w"])}
        )
    counts = binned.groupBy(*keys, _bin_index(F.col("__x"), F.col("__lo"), F.col("__w"), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = ranges.select(
        *keys, "__lo", "__w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    )
    return grid.join(counts, [*keys, "bin"], "left").select(
        *keys,
        F.col("bin").cast("int").alias("bin"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("lower"),
        (F.col("__lo") + (F.col("bin") + 1) * F.col("__w")).alias("upper"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def kde(df: DataFrame, column: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density of a column on ``points`` evenly spaced points over [min, max].

    Bandwidth h = s·n^(−1/5) with s the sample standard deviation. ``scaled`` multiplies the
    density by n and the width of one of ``bins`` histogram bins, to overlay the histogram.
    The sum over values runs on the executors: each distinct value, with its count,
    contributes to every point, and contributions are summed per point with map-side
    combining. Output: point, x, density, scaled.
    """
    x = F.col(column).cast("double")
    stats = df.where(x.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.stddev_samp(x).alias("s"),
        F.min(x).alias("mn"),
        F.max(x).alias("mx"),
    ).first()
    n, s, mn, mx = stats["n"], stats["s"], stats["mn"], stats["mx"]
    spark = df.sparkSession
    if not n:
        return spark.createDataFrame([], "point int, x double, density double, scaled double")
    h = s * n ** (-0.2) if s else None
    step = (mx - mn) / (points - 1)
    width = (mx - mn) / bins
    values = (
        df.where(x.isNotNull())
        .groupBy(x.alias("a"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    point = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    grid = F.lit(mn) + F.col("point") * F.lit(step)
    if h:
        norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
        contrib = F.col("c") * F.exp(-F.pow(grid - F.col("a"), 2) / F.lit(2.0 * h * h))
        dens = values.select("a", "c", point).groupBy("point").agg(
            (F.sum(contrib) * F.lit(norm)).alias("density")
        )
    else:
        dens = spark.range(points).select(
            F.col("id").cast("int").alias("point"), F.lit(None).cast("double").alias("density")
        )
    return dens.select(
        F.col("point").cast("int").alias("point"),
        (F.lit(mn) + F.col("point") * F.lit(step)).alias("x"),
        F.col("density"),
        (F.col("density") * F.lit(float(n) * width)).alias("scaled"),
    )


def box_stats(df: DataFrame, columns: list[str]) -> list[tuple]:
    """Per column: q1, median, q3, fences, whiskers (extreme values inside the fences) and the
    number of values outside them. Returns plain tuples; one quantile pass plus one aggregation.
    """
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    aggs = []
    fences = {}
    for c in columns:
        q1, q2, q3 = q[c]
        if q1 is None:
            fences[c] = (None, None)
            continue
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        fences[c] = (lo, hi)
        x = F.col(c).cast("double")
        aggs += [
            F.min(F.when(x >= lo, x)).alias(f"{c}__wl"),
            F.max(F.when(x <= hi, x)).alias(f"{c}__wh"),
            F.count_if((x < lo) | (x > hi)).alias(f"{c}__out"),
        ]
    row = df.agg(*aggs).first() if aggs else None
    out = []
    for c in columns:
        q1, q2, q3 = q[c]
        lo, hi = fences[c]
        if lo is None:
            out.append((c, None, None, None, None, None, None, None, 0))
        else:
            out.append((c, q1, q2, q3, lo, hi, row[f"{c}__wl"], row[f"{c}__wh"], row[f"{c}__out"]))
    return out
