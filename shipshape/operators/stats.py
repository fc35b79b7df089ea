"""Statistical tests over tables: one-way ANOVA, chi-square independence and correlations.

Groups and cells are counted and summed up in Spark, however many there are. Only the sums of a
whole test reach the Spark driver, which computes the tail probability.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.functions.distributions import chi2_sf, f_sf
from shipshape.session import join_small, materialize


def anova_oneway(df: DataFrame, value: str, group: str) -> tuple:
    """(f_stat, df_between, df_within, p_value) of a one-way ANOVA of ``value`` across groups.

    Rows with a NULL value or group are left out. Per group: size, mean and population
    variance from one grouped aggregation; F = (SSB/(k − 1)) / (SSW/(N − k)). The F statistic is
    NULL when SSW is 0 or either degree of freedom is not positive.
    """
    x = F.col(value).cast("double")
    per_group = (
        df.where(x.isNotNull() & F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.count(F.lit(1)).alias("n"), F.avg(x).alias("m"), F.var_pop(x).alias("v"))
    )
    per_group = materialize(per_group)
    k, n, total = per_group.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0)), F.sum(F.col("n") * F.col("m"))
    ).first()
    dfb, dfw = k - 1, n - k
    if dfb <= 0 or dfw <= 0:
        return None, dfb, dfw, None
    ssb, ssw = per_group.agg(
        F.sum(F.col("n") * F.pow(F.col("m") - F.lit(total / n), 2)), F.sum(F.col("n") * F.col("v"))
    ).first()
    if ssw == 0:
        return None, dfb, dfw, None
    f = (ssb / dfb) / (ssw / dfw)
    return f, dfb, dfw, f_sf(f, dfb, dfw)


def chi_square_tests(df: DataFrame, factors: list[str], outcome: str) -> list[tuple]:
    """Pearson chi-square test of independence between each factor and ``outcome``.

    Rows with a NULL factor or outcome are left out of that factor's table. Levels are exact
    values. Cells are counted in one grouped aggregation over all factors; the expected counts
    use the full level × outcome grid, zero cells included. Returns (factor, n, chi2, dof, p).
    """
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("factor"), F.col(c).cast("string").alias("level"))
            for c in factors
        ]
    )
    cells = (
        df.select(F.inline(pairs), F.col(outcome).cast("string").alias("y"))
        .where(F.col("level").isNotNull() & F.col("y").isNotNull())
        .groupBy("factor", "level", "y")
        .agg(F.count(F.lit(1)).alias("o"))
    )
    cells = materialize(cells)
    levels = cells.groupBy("factor", "level").agg(F.sum("o").alias("of_level"))
    outcomes = cells.groupBy("factor", "y").agg(F.sum("o").alias("of_outcome"))
    sizes = (
        levels.groupBy("factor").agg(F.count(F.lit(1)).alias("rows"), F.sum("of_level").alias("total"))
        .join(outcomes.groupBy("factor").agg(F.count(F.lit(1)).alias("cols")), "factor")
    )
    seen = join_small(cells.join(levels, ["factor", "level"]), outcomes, ["factor", "y"], "inner")
    seen = seen.join(F.broadcast(sizes), "factor")  # one row per factor
    expected = F.col("of_level") * F.col("of_outcome") / F.col("total")
    found = {
        r["factor"]: r
        for r in seen.withColumn("e", expected)
        .groupBy("factor")
        .agg(
            *[F.first(c).alias(c) for c in ("rows", "cols", "total")],
            F.count(F.lit(1)).alias("filled"),
            F.sum(F.pow(F.col("o") - F.col("e"), 2) / F.col("e")).alias("chi2"),
            F.sum("e").alias("e"),
        )
        .collect()
    }
    out = []
    for f in factors:
        r = found.get(f)
        if r is None:
            out.append((f, 0, None, 0, None))
            continue
        # An empty cell adds its expected count, and all expected counts add up to the total.
        empty = r["total"] - r["e"] if r["filled"] < r["rows"] * r["cols"] else 0.0
        chi2, dof = r["chi2"] + empty, (r["rows"] - 1) * (r["cols"] - 1)
        out.append((f, r["total"], chi2, dof, chi2_sf(chi2, dof) if dof > 0 else None))
    return out


def pairwise_correlations(df: DataFrame, columns: list[str]) -> list[tuple]:
    """Pearson correlation of every column pair over rows where both are non-null.

    One aggregation computes, per pair, the count, covariance and standard deviations on the
    pair's complete rows. Returns (col_a, col_b, n, corr); corr is NULL when n < 2 or a
    standard deviation is 0.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa = F.when(both, F.col(a).cast("double"))
        xb = F.when(both, F.col(b).cast("double"))
        aggs += [
            F.count_if(both).alias(f"n{i}"),
            F.covar_samp(xa, xb).alias(f"c{i}"),
            F.stddev_samp(xa).alias(f"sa{i}"),
            F.stddev_samp(xb).alias(f"sb{i}"),
        ]
    row = df.agg(*aggs).first()
    out = []
    for i, (a, b) in enumerate(pairs):
        n, c, sa, sb = row[f"n{i}"], row[f"c{i}"], row[f"sa{i}"], row[f"sb{i}"]
        corr = None
        if n >= 2 and sa and sb:
            corr = max(-1.0, min(1.0, c / (sa * sb)))
        out.append((a, b, n, corr))
    return out
