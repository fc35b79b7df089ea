"""Binary-outcome models: logit and probit by maximum likelihood, with coefficient tables.

Both links are fitted by Newton's method from zero, at most 35 steps, stopping when no
coefficient moves by 1e-8 or more. Each step is one distributed pass over the training rows, which
gives the gradient Σ λ·x, the log-likelihood and the observed information Σ w·xxᵀ; only the p × p
system is solved on the Spark driver. Standard errors come from the observed information at the
estimate (for logit it equals the expected one; for probit it does not). Where a term separates
the outcome there is no finite estimate, and the fit ends after the last step without converging.

Per row, with q = 2y − 1 and z = qη:

* logit: λ = y − μ, w = μ(1 − μ), log-likelihood −log(1 + e^(−z));
* probit: λ = qφ(z)/Φ(z), w = λ(λ + η), log-likelihood log Φ(z).

Φ uses the JVM's complementary error function; where Φ(z) underflows (z < −30) the Mills
ratio series takes over, so badly predicted rows stay finite.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.distributions import chi2_sf, normal_two_sided
from shipshape.operators.features import term_column

MAX_NEWTON_STEPS = 35
TOLERANCE = 1e-8
Z_95 = 1.959964
# Rows weigh at least this much in the information, so that dividing by their weight is defined.
_LEAST_WEIGHT = 1e-24
_LOG_SQRT_2PI = 0.5 * math.log(2.0 * math.pi)
# Beyond this distance into the lower tail, Φ is taken from the Mills ratio series.
_TAIL = 30.0


def erfc(x: Column) -> Column:
    """Complementary error function, computed by the JVM's numerical library.

    Evaluated through ``reflect``; callers project it into a column before aggregating.
    """
    return F.call_function(
        "reflect", F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), x
    ).cast("double")


def normal_cdf(x: Column) -> Column:
    """Φ(x) = erfc(−x/√2)/2."""
    return F.lit(0.5) * erfc(-x / F.lit(math.sqrt(2.0)))


def linear(beta: np.ndarray, columns: list[str]) -> Column:
    """The linear predictor x·β."""
    eta = F.lit(float(beta[0])) * F.col(columns[0])
    for b, c in zip(beta[1:], columns[1:]):
        eta = eta + F.lit(float(b)) * F.col(c)
    return eta


def row_terms(df: DataFrame, beta: np.ndarray, columns: list[str], link: str) -> DataFrame:
    """Add ``__eta``, ``__lam`` (gradient weight), ``__w`` (information weight), ``__ll``."""
    y = F.col("__label")
    q = F.lit(2.0) * y - F.lit(1.0)
    with_eta = df.withColumn("__eta", linear(beta, columns))
    eta = F.col("__eta")
    z = q * eta
    if link == "logit":
        mu = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
        t = -z
        softplus = F.when(t > 30, t).otherwise(F.log1p(F.exp(t)))
        return with_eta.withColumns(
            {"__lam": y - mu, "__w": mu * (F.lit(1.0) - mu), "__ll": -softplus}
        )
    if link != "probit":
        raise ValueError(f"unknown link {link!r}")
    with_cdf = with_eta.withColumn("__cdf", normal_cdf(z))
    x = -z
    mills = (F.lit(1.0) / x) * (
        F.lit(1.0) - F.pow(x, -2) + F.lit(3.0) * F.pow(x, -4) - F.lit(15.0) * F.pow(x, -6)
    )
    pdf = F.exp(-z * z / F.lit(2.0) - F.lit(_LOG_SQRT_2PI))
    tail = x > F.lit(_TAIL)
    lam = q * F.when(tail, F.lit(1.0) / mills).otherwise(pdf / F.col("__cdf"))
    ll = F.when(tail, -z * z / F.lit(2.0) - F.lit(_LOG_SQRT_2PI) + F.log(mills)).otherwise(
        F.log(F.col("__cdf"))
    )
    return with_cdf.withColumn("__lam", lam).withColumns(
        {"__w": F.col("__lam") * (F.col("__lam") + eta), "__ll": ll}
    )


def gramian(rows: DataFrame) -> np.ndarray:
    """XᵀX of the rows' columns: one tree aggregation of BLAS rank-one updates on the executors.

    The rows are handed to MLlib's distributed row matrix inside the JVM, so none passes
    through Python.
    """
    vectors = VectorAssembler(inputCols=rows.columns, outputCol="__v", handleInvalid="keep").transform(rows)
    vectors = MLUtils.convertVectorColumnsFromML(vectors.select("__v"), "__v")
    return RowMatrix(vectors, 0, len(rows.columns)).computeGramianMatrix().toArray()


@dataclass
class StepStatistics:
    llf: float
    gradient: np.ndarray
    information: np.ndarray

    def newton_step(self) -> np.ndarray:
        """Information⁻¹ · gradient, with every term scaled to unit information first."""
        unit = 1.0 / np.sqrt(np.diag(self.information))
        scaled = self.information * np.outer(unit, unit)
        try:
            return unit * np.linalg.solve(scaled, unit * self.gradient)
        except np.linalg.LinAlgError:
            return unit * np.linalg.lstsq(scaled, unit * self.gradient, rcond=None)[0]


def step_statistics(rows: DataFrame, columns: list[str]) -> StepStatistics:
    """The log-likelihood, the gradient Σλx and the information Σw·xxᵀ from one Gramian pass.

    A row enters with s·x, λ/s and ll/s, where s = √w. So the Gramian holds Σw·xxᵀ, beside it
    Σλx, and, as the first term is the constant 1, Σll in its first row.
    """
    p = len(columns)
    scaled = rows.withColumn("__s", F.sqrt(F.greatest(F.col("__w"), F.lit(_LEAST_WEIGHT)))).select(
        *[(F.col("__s") * F.col(c)).alias(c) for c in columns],
        (F.col("__lam") / F.col("__s")).alias("__lam"),
        (F.col("__ll") / F.col("__s")).alias("__ll"),
    )
    g = gramian(scaled)
    return StepStatistics(float(g[0, p + 1]), g[:p, p], g[:p, :p])


def check_full_rank(df: DataFrame, columns: list[str], names: list[str] | None = None) -> None:
    """Raise when the design's columns are exactly collinear (rank of XᵀX below p).

    The message names all-zero terms (a level absent from the fitted rows) when there are any.
    """
    _require_full_rank(gramian(df.select(*columns)), names or columns)


def _require_full_rank(g: np.ndarray, names: list[str]) -> None:
    rank = np.linalg.matrix_rank(g)
    if rank < len(names):
        empty = [names[i] for i in range(len(names)) if abs(g[i, i]) == 0]
        detail = f"; all-zero terms: {empty}" if empty else ""
        raise ValueError(
            f"design matrix is rank deficient: rank {rank} for {len(names)} terms{detail}"
        )


@dataclass
class BinaryFit:
    """A fitted logit or probit model and its statistics."""

    link: str
    terms: list[str]
    coef: np.ndarray
    std_err: np.ndarray
    n_obs: int
    n_pos: int
    llf: float
    converged: bool
    iterations: int
    history: list[float] = field(default_factory=list)
    covariance: np.ndarray | None = None

    @property
    def llnull(self) -> float:
        n1, n0 = self.n_pos, self.n_obs - self.n_pos
        m = n1 / self.n_obs if self.n_obs else float("nan")
        total = 0.0
        if n1:
            total += n1 * math.log(m)
        if n0:
            total += n0 * math.log(1.0 - m)
        return total

    def coefficient_rows(self) -> list[tuple]:
        rows = []
        for i, t in enumerate(self.terms):
            b, se = float(self.coef[i]), float(self.std_err[i])
            z = b / se if se > 0 else None
            rows.append(
                (t, i, b, se, z, normal_two_sided(z), b - Z_95 * se, b + Z_95 * se)
            )
        return rows

    def statistics_row(self) -> tuple:
        k = len(self.terms)
        llnull = self.llnull
        pseudo = 1.0 - self.llf / llnull if llnull else None
        llr = 2.0 * (self.llf - llnull)
        return (
            self.link, self.n_obs, k - 1, self.n_obs - k, self.llf, llnull, pseudo, llr,
            chi2_sf(llr, k - 1) if k > 1 else None, self.converged,
        )

    def probability(self) -> Column:
        """Fitted P(label = 1) as an expression over the design columns."""
        return fitted_probability(self.coef, self.link)


def fitted_probability(coef: np.ndarray, link: str) -> Column:
    """P(label = 1) under these coefficients, one for each design column."""
    eta = linear(coef, [term_column(i) for i in range(len(coef))])
    if link == "logit":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    return normal_cdf(eta)


def fit_binary(df: DataFrame, label: str, terms: list[str], link: str) -> BinaryFit:
    """Unpenalised maximum-likelihood fit of P(label = 1) under the ``logit`` or ``probit`` link.

    ``df`` holds the label and one double column per term, named by
    :func:`~shipshape.operators.features.term_column`; the first term is the constant. Exactly
    collinear designs are rejected before fitting. The training columns are kept in executor
    memory (spilling to disk) while the steps scan them.
    """
    columns = [term_column(i) for i in range(len(terms))]
    data = df.select(F.col(label).cast("double").alias("__label"), *columns)
    data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, n_pos = data.agg(F.count(F.lit(1)), F.sum("__label")).first()
        if n == 0:
            raise ValueError("no training rows to fit")
        beta = np.zeros(len(columns))
        converged = False
        history = []
        steps = 0
        for steps in range(1, MAX_NEWTON_STEPS + 1):
            stats = step_statistics(row_terms(data, beta, columns, link), columns)
            if steps == 1:
                # At β = 0 every row has the same weight (1/4 for logit, 2/π for probit),
                # so the first information matrix is a multiple of XᵀX.
                _require_full_rank(stats.information, terms)
            history.append(stats.llf)
            step = stats.newton_step()
            if not np.all(np.isfinite(step)):
                break
            beta = beta + step
            if np.max(np.abs(step)) < TOLERANCE:
                converged = True
                break
        # After a converged step the estimate moved by less than the tolerance, so the step's
        # statistics already describe it; otherwise they are recomputed at the last estimate.
        final = stats if converged else step_statistics(row_terms(data, beta, columns, link), columns)
    finally:
        data.unpersist()
    try:
        covariance = np.linalg.inv(final.information)
    except np.linalg.LinAlgError:
        covariance = np.full((len(terms), len(terms)), float("nan"))
    se = np.sqrt(np.clip(np.diag(covariance), 0.0, None))
    return BinaryFit(
        link=link,
        terms=list(terms),
        coef=beta,
        std_err=se,
        n_obs=n,
        n_pos=int(n_pos),
        llf=final.llf,
        converged=converged,
        iterations=steps,
        history=history,
        covariance=covariance,
    )


def predict(fit: BinaryFit, df: DataFrame, keep: list[str]) -> DataFrame:
    """The ``keep`` columns, ``probability`` = fitted P(label = 1) and ``predicted`` (≥ 0.5)."""
    scored = df.select(*keep, fit.probability().alias("probability"))
    return scored.withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))
