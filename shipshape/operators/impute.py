"""Filling missing values: column median, column mode, and iterative regression.

Each filler has a fit step, which computes a few statistics per column with one or two
aggregations, and a transform step, which is a plain projection. The statistics are scalars,
so a fitted filler can be applied to any number of tables without another pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.operators.quantiles import exact_median, group_quantiles
from shipshape.session import materialize


@dataclass
class MedianFill:
    """Fitted medians; ``transform`` makes the columns double and fills their NULLs."""

    medians: dict[str, float | None]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double"))
                for c, m in self.medians.items()
            }
        )


def fit_median_fill(df: DataFrame, columns: list[str]) -> MedianFill:
    """Exact interpolated median of each column over its non-null values.

    Impossible values count towards the median. A column with no value keeps its NULLs.
    """
    return MedianFill(exact_median(df, columns))


def impute_median(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill numeric gaps with the column median; the columns become double."""
    return fit_median_fill(df, columns).transform(df)


def group_medians(df: DataFrame, column: str, *group: str) -> DataFrame:
    """(group columns, median): exact interpolated median of ``column`` in each group without nulls."""
    medians = group_quantiles(df, F.col(column), *group, probs=[0.5])
    return medians.select(*group, F.col("q")[0].alias("median"))


def impute_group_median(df: DataFrame, column: str, *group: str) -> DataFrame:
    """Fill gaps of ``column`` with the median of the row's group.

    Rows with a NULL in the group columns, or whose group has no value, take the median of all rows. The
    per-group medians are a small table joined back by broadcast after a size check.
    """
    from shipshape.session import join_small

    overall = exact_median(df, [column])[column]
    names = [f"__g{i}" for i in range(len(group))]
    medians = group_medians(df, column, *group).toDF(*names, "__m")
    joined = join_small(df, medians, [F.col(g) == F.col(n) for g, n in zip(group, names)], "left")
    return joined.withColumn(
        column,
        F.coalesce(F.col(column).cast("double"), F.col("__m"), F.lit(overall).cast("double")),
    ).drop(*names, "__m")


@dataclass
class ModeFill:
    """Fitted modes; ``transform`` fills NULLs with them."""

    modes: dict[str, str | None]

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {c: F.coalesce(F.col(c), F.lit(m)) for c, m in self.modes.items() if m is not None}
        )


def column_modes(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column (exact strings; ties: smallest value).

    Values are counted per (column, value) with map-side combining, so a value held by a third
    of all rows is pre-aggregated before the shuffle; the winner per column is then chosen by a
    declarative ``min_by`` that also combines partially.
    """
    if not columns:
        return {}
    pairs = F.array(
        *[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns]
    )
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return modes_from_counts(counts, columns)


def modes_from_counts(counts: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """Modes from a (name, value, n) count table of non-null values (ties: smallest value)."""
    best = counts.groupBy("name").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode")
    )
    found = {r["name"]: r["mode"] for r in best.collect()}
    return {c: found.get(c) for c in columns}


def fit_mode_fill(df: DataFrame, columns: list[str]) -> ModeFill:
    return ModeFill(column_modes(df, columns))


def impute_mode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Fill categorical gaps with the most frequent value of the column."""
    return fit_mode_fill(df, columns).transform(df)


# ---------------------------------------------------------------------------------------------
# Iterative imputation with Bayesian ridge regression
# ---------------------------------------------------------------------------------------------


def bayesian_ridge(
    n: int,
    xtx: np.ndarray,
    xty: np.ndarray,
    yty: float,
    max_iter: int = 300,
    tol: float = 1e-3,
    alpha_1: float = 1e-6,
    alpha_2: float = 1e-6,
    lambda_1: float = 1e-6,
    lambda_2: float = 1e-6,
) -> np.ndarray:
    """Coefficients of a Bayesian ridge fit from centred sufficient statistics.

    ``xtx``, ``xty`` and ``yty`` are the centred cross products of the predictors and target over
    ``n`` rows. The noise precision α and weight precision λ are re-estimated by evidence
    maximisation (MacKay 1992): w = (XᵀX + λ/α I)⁻¹Xᵀy, γ = Σ αeᵢ/(λ + αeᵢ), λ = (γ + 2λ₁) /
    (wᵀw + 2λ₂), α = (n − γ + 2α₁)/(RSS + 2α₂), until the weights move less than ``tol``.
    """
    p = xtx.shape[0]
    var_y = yty / n if n else 0.0
    alpha = 1.0 / (var_y + np.finfo(float).eps)
    lam = 1.0
    eig = np.clip(np.linalg.eigvalsh(xtx), 0.0, None)

    def solve(lam_, alpha_):
        return np.linalg.solve(xtx + (lam_ / alpha_) * np.eye(p), xty)

    w_old = None
    for it in range(max_iter):
        w = solve(lam, alpha)
        rss = float(yty - 2.0 * w @ xty + w @ xtx @ w)
        rss = max(rss, 0.0)
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        lam = (gamma + 2 * lambda_1) / (float(w @ w) + 2 * lambda_2)
        alpha = (n - gamma + 2 * alpha_1) / (rss + 2 * alpha_2)
        if w_old is not None and np.sum(np.abs(w_old - w)) < tol:
            break
        w_old = w
    return solve(lam, alpha)


@dataclass
class IterativeFillReport:
    rounds: int
    converged: bool
    order: list[str]


def impute_iterative(
    df: DataFrame,
    columns: list[str],
    max_rounds: int = 10,
    tol: float = 1e-3,
) -> tuple[DataFrame, IterativeFillReport]:
    """Fill numeric gaps by regressing each incomplete column on all the others, in rounds.

    Start from column means. In each round, visit the incomplete columns from fewest gaps to
    most; fit a Bayesian ridge regression of the column on the current values of the others over
    the rows where it was observed, and overwrite only its gaps with the predictions. Stop after
    ``max_rounds`` or when no filled cell moved by more than ``tol`` times the largest absolute
    observed value. There is no sampling and no clipping: a filled value may lie outside the
    observed range.

    Each fit is one aggregation producing the centred cross-product matrix; the small solve runs
    on the Spark driver. Every round ends with a checkpoint, so the plan does not grow with the
    number of rounds and a lost executor replays at most one round.
    """
    data = df.withColumns({c: F.col(c).cast("double") for c in columns})
    stats = data.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"miss_{i}") for i, c in enumerate(columns)],
        *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(columns)],
        *[F.max(F.abs(F.col(c))).alias(f"amax_{i}") for i, c in enumerate(columns)],
    ).first()
    missing = {c: stats[f"miss_{i}"] for i, c in enumerate(columns)}
    incomplete = sorted(
        [c for c in columns if missing[c] > 0 and stats[f"mean_{columns.index(c)}"] is not None],
        key=lambda c: (missing[c], columns.index(c)),
    )
    scale = max([abs(stats[f"amax_{i}"] or 0.0) for i in range(len(columns))] + [0.0])
    if not incomplete:
        return data, IterativeFillReport(0, True, [])

    flags = {c: f"__was_null_{i}" for i, c in enumerate(columns)}
    current = data.withColumns({flags[c]: F.col(c).isNull() for c in incomplete}).withColumns(
        {c: F.coalesce(F.col(c), F.lit(stats[f"mean_{columns.index(c)}"])) for c in incomplete}
    )
    current = materialize(current)
    converged = False
    rounds = 0
    prev = {c: f"__prev_{i}" for i, c in enumerate(incomplete)}
    for rounds in range(1, max_rounds + 1):
        current = current.withColumns({prev[c]: F.col(c) for c in incomplete})
        for target in incomplete:
            current = _refit_column(current, target, [c for c in columns if c != target], flags)
        current = materialize(current)
        delta = current.agg(
            F.max(
                F.greatest(
                    *[F.abs(F.col(c) - F.col(prev[c])) for c in incomplete], F.lit(0.0)
                )
            ).alias("d")
        ).first()["d"]
        if (delta or 0.0) < tol * scale:
            converged = True
            break
    result = current.drop(*[flags[c] for c in incomplete], *prev.values())
    return result, IterativeFillReport(rounds, converged, incomplete)


def _refit_column(current: DataFrame, target: str, predictors: list[str], flags) -> DataFrame:
    """One Bayesian ridge fit of ``target`` on ``predictors`` and the update of its gaps.

    A single aggregation gathers the count, sums and raw cross products; they are centred on
    the Spark driver (XᵀX − n·x̄x̄ᵀ), which is one pass instead of a pass for the means and
    another for the centred products.
    """
    observed = current.where(~F.col(flags[target]))
    if not predictors:
        return current
    cols = [F.col(c) for c in predictors] + [F.col(target)]
    k = len(cols)
    sums = observed.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)],
        *[F.sum(cols[i] * cols[j]).alias(f"c{i}_{j}") for i in range(k) for j in range(i, k)],
    ).first()
    n = sums["n"]
    if n == 0:
        return current
    mean = np.array([sums[f"s{i}"] for i in range(k)]) / n
    raw = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            raw[i, j] = raw[j, i] = sums[f"c{i}_{j}"]
    centred = raw - n * np.outer(mean, mean)
    p = len(predictors)
    xm, ym = mean[:p], float(mean[p])
    w = bayesian_ridge(n, centred[:p, :p], centred[:p, p], float(centred[p, p]))
    prediction = F.lit(ym - float(np.dot(w, xm)))
    for c, wi in zip(predictors, w):
        prediction = prediction + F.lit(float(wi)) * F.col(c)
    return current.withColumn(
        target, F.when(F.col(flags[target]), prediction).otherwise(F.col(target))
    )
