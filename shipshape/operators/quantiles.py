"""Exact and approximate quantiles that stay distributed at any table size.

Exact quantiles use linear interpolation between order statistics: with sorted values
x0..x(n-1) and h = p(n-1), the quantile is x⌊h⌋ + (h - ⌊h⌋)(x⌊h⌋+1 - x⌊h⌋). The quartiles of
1, 2, 3, 10 are 1.75, 2.5 and 4.75 (``percentile_approx`` and ``summary()`` give 1, 2, 3).

Values are first counted per distinct value, with map-side combining, so a value that fills most
rows costs nothing. The counts are then range-partitioned by value. Their sums per partition tell
which partition holds a wanted rank, and only there are values ranked. The same steps serve any
number of rows, distinct values and groups, and no task holds a whole column or group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipshape.session import materialize


def long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stack numeric columns into (name, value) rows, dropping NULLs; one scan of ``df``."""
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value"))
            for c in columns
        ]
    )
    return (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def value_histogram(df: DataFrame, columns: list[str]) -> DataFrame:
    """(name, value, n): how many rows hold each distinct value of each column."""
    return long_values(df, columns).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))


def ranked_quantiles(hist: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    """(keys, q): exact interpolated quantiles per key from counts ``n`` of each ``value``."""
    parts = materialize(hist.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id()))
    by_key = Window.partitionBy(*keys)
    sums = (
        parts.groupBy(*keys, "part").agg(F.sum("n").alias("here"))
        .withColumn("total", F.sum("here").over(by_key))
        .withColumn("before", F.sum("here").over(by_key.orderBy("part")) - F.col("here"))
    )
    place = [F.struct(F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("total") - 1)).alias("h")) for i, p in enumerate(probs)]
    wanted = (
        sums.withColumn("p", F.explode(F.array(*place)))
        .select(*keys, "part", "before", "here", "total", "p.i", F.floor("p.h").alias("k"), (F.col("p.h") - F.floor("p.h")).alias("share"))
        .withColumn("rank", F.explode(F.array("k", F.least(F.col("k") + 1, F.col("total") - 1))))
        .where((F.col("rank") >= F.col("before")) & (F.col("rank") < F.col("before") + F.col("here")))
        .select(*keys, "part", "i", "share", (F.col("rank") - F.col("before")).alias("rank"))
    )
    running = F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value"))
    ranked = parts.join(wanted.select(*keys, "part").distinct(), [*keys, "part"], "left_semi").withColumn("upto", running)
    found = ranked.join(wanted, [*keys, "part"]).where("rank < upto AND rank >= upto - n")
    low, high = F.min("value"), F.max("value")
    value = F.when(F.first("share") > 0, low + F.first("share") * (high - low)).otherwise(low)
    each = found.groupBy(*keys, "i").agg(value.alias("v"))
    ordered = F.array_sort(F.collect_list(F.struct("i", "v")))
    return each.groupBy(*keys).agg(F.transform(ordered, lambda x: x["v"]).alias("q"))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles of each column at each probability.

    Returns ``{column: [value per probability]}``; an all-NULL column gives NULLs. NULL and NaN
    are ignored.
    """
    if not columns:
        return {}
    return histogram_quantiles(value_histogram(df, columns), columns, probs)


def histogram_quantiles(hist: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """:func:`exact_quantiles` from an existing (name, value, n) histogram."""
    found = {r["name"]: list(r["q"]) for r in ranked_quantiles(hist, ["name"], probs).collect()}
    return {c: found.get(c, [None] * len(probs)) for c in columns}


def group_quantiles(df: DataFrame, value: Column, *group: str, probs: list[float]) -> DataFrame:
    """(group columns, q): exact interpolated quantiles of ``value`` in each group without nulls."""
    x = value.cast("double")
    hist = (
        df.dropna(subset=list(group)).where(x.isNotNull() & ~F.isnan(x))
        .groupBy(*group, x.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return ranked_quantiles(hist, list(group), probs)


def exact_median(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column."""
    return {c: v[0] for c, v in exact_quantiles(df, columns, [0.5]).items()}


def approx_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10_000
) -> dict[str, list[float | None]]:
    """Quantiles from Spark's mergeable sketch: each is a value of the column whose rank is
    within n/accuracy of p·n. One pass, bounded memory per task, for very large tables."""
    if not columns:
        return {}
    row = df.agg(
        *[
            F.percentile_approx(
                F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")),
                list(probs),
                accuracy,
            ).alias(c)
            for c in columns
        ]
    ).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}
