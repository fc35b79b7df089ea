"""Grouped reports: rates of a 0/1 outcome and summary statistics by group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rate(numerator: Column, denominator: Column) -> Column:
    """100 × numerator / denominator; NULL when the denominator is 0 (never raises)."""
    return F.try_divide(numerator * F.lit(100.0), denominator.cast("double"))


def group_rate(
    df: DataFrame,
    keys: list[str],
    outcome: str,
    n_name: str = "n",
    sum_name: str = "survivors",
    pct_name: str = "pct_survived",
    count_rows: bool = True,
    positives_only: bool = False,
) -> DataFrame:
    """Rows, positives and percentage of a 0/1 outcome per group.

    Rows with a NULL key are left out, as a grouped report has no place for them. With
    ``count_rows`` the group size counts every row, otherwise only non-null outcomes.
    ``positives_only`` counts rows with outcome exactly 1 instead of summing the outcome.
    A sum over no row is 0. Partial aggregation keeps hot groups cheap.
    """
    y = F.col(outcome)
    size = F.count(F.lit(1)) if count_rows else F.count(y)
    positives = F.count_if(y == 1) if positives_only else F.coalesce(F.sum(y), F.lit(0))
    filtered = df
    for k in keys:
        filtered = filtered.where(F.col(k).isNotNull())
    return (
        filtered.groupBy(*keys)
        .agg(size.alias(n_name), positives.alias(sum_name))
        .withColumn(pct_name, rate(F.col(sum_name), F.col(n_name)))
    )


def binned_rate(
    df: DataFrame,
    band: str,
    labels: list[str],
    group: str,
    outcome: str,
    n_name: str = "Total",
    sum_name: str = "Sobrevivientes",
    pct_name: str = "pct_superv",
) -> DataFrame:
    """Rates per (band, group) with every band label × every group value present.

    The group values are those seen in any row (even rows without a band). Empty cells get
    count 0, sum 0 and NULL percentage. The label grid is a literal array exploded against the
    distinct group values, so its size is |labels| × |groups|, never a product of rows.
    """
    y = F.col(outcome)
    counts = (
        df.where(F.col(band).isNotNull() & F.col(group).isNotNull())
        .groupBy(band, group)
        .agg(F.count(F.lit(1)).alias("__n"), F.sum(y).alias("__s"))
    )
    grid = (
        df.where(F.col(group).isNotNull())
        .select(group)
        .distinct()
        .select(F.explode(F.array(*[F.lit(x) for x in labels])).alias(band), group)
    )
    return (
        grid.join(counts, [band, group], "left")
        .select(
            band,
            group,
            F.coalesce(F.col("__n"), F.lit(0)).cast("bigint").alias(n_name),
            F.coalesce(F.col("__s"), F.lit(0)).cast("double").alias(sum_name),
        )
        .withColumn(pct_name, rate(F.col(sum_name), F.col(n_name)))
    )


def group_stats(df: DataFrame, keys: list[str], value: str, stats: list[str]) -> DataFrame:
    """Mean, min, max and sample std (NULL for one row) of ``value`` per group."""
    funcs = {
        "mean": F.avg,
        "min": F.min,
        "max": F.max,
        "std": F.stddev_samp,
    }
    filtered = df
    for k in keys:
        filtered = filtered.where(F.col(k).isNotNull())
    return filtered.groupBy(*keys).agg(
        *[funcs[s](F.col(value)).alias(f"{s}_{value.lower()}") for s in stats]
    )
