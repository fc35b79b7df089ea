"""What a binary-outcome design can tell: dependent terms, separated outcomes, and fits in spite of them.

A term is redundant if in every row its value is the same weighted sum of the earlier terms' values.
The outcome is separated if weights exist under which no row with outcome 1 has a negative sum and no
row with outcome 0 a positive one. Along such weights the likelihood never falls, so the terms that
take part have no finite maximum-likelihood estimate.

:func:`find_separation` sets aside the rows that can be separated. First those that a single term
tells apart, by counting, until there are none. Then those that only several terms together tell
apart: Newton's method settles on a finite estimate exactly when nothing is left to separate, and
otherwise its steps soon move along separating weights by an even amount. What remains fixes all
finite estimates. A term is infinite if the remaining rows leave it free.

:func:`fit_firth` maximises the likelihood times the square root of the information's determinant,
which has a finite maximum even then.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipshape.functions.distributions import normal_two_sided
from shipshape.operators.features import term_column
from shipshape.operators.models import Z_95, gramian, linear, row_terms, step_statistics

#: Share of a term's sum of squares that other terms must leave unexplained.
INDEPENDENT = 1e-9
MAX_STEPS = 60


def _sided(weights: np.ndarray, columns: list[str]) -> Column:
    """The weighted sum of a row's terms, with its sign turned for outcome 0."""
    return (2 * F.col("__label") - 1) * linear(weights, columns)


def independent_terms(gram: np.ndarray) -> list[int]:
    """Positions of the terms that are no weighted sum of earlier ones, from the design's XᵀX.

    A Cholesky factor grows by one row for every term that earlier ones leave unexplained.
    """
    norms = np.sqrt(np.diag(gram))
    kept: list[int] = []
    factor = np.zeros((len(gram), len(gram)))
    for j in np.flatnonzero(norms > 0):
        k = len(kept)
        shared = gram[kept, j] / (norms[kept] * norms[j])
        row = np.linalg.solve(factor[:k, :k], shared) if k else shared
        left = 1.0 - row @ row
        if left > INDEPENDENT:
            factor[k, :k], factor[k, k] = row, np.sqrt(left)
            kept.append(int(j))
    return kept


def _free_terms(gram: np.ndarray) -> np.ndarray:
    """Which terms have a part in weights under which every row's sum is 0."""
    norms = np.sqrt(np.diag(gram))
    unit = np.divide(1.0, norms, out=np.ones_like(norms), where=norms > 0)
    _, vectors = np.linalg.eigh(gram * np.outer(unit, unit))
    null = vectors[:, : len(gram) - len(independent_terms(gram))]
    return np.sqrt((null**2).sum(axis=1)) > 1e-6


def _separating_weights(rows: DataFrame, columns: list[str], gram: np.ndarray) -> np.ndarray | None:
    """Weights that separate some of the rows, or None if all terms have a finite estimate."""
    beta = np.zeros(len(columns))
    for step in range(1, MAX_STEPS + 1):
        change = step_statistics(row_terms(rows, beta, columns, "logit"), columns).newton_step()
        moved = change @ gram @ change
        if moved < 1e-8:
            return None
        beta = beta + change
        # Rows that can be separated go on by about 1 a step, while the others come to rest.
        if step >= 8 and moved > 0.1:
            by = rows.select(_sided(change, columns).alias("by"))
            least, between = by.agg(F.min("by"), F.count_if(F.col("by").between(1e-3, 0.25))).first()
            if least > -1e-3 and not between:
                return change
    raise ValueError(f"the fit neither settled nor separated rows in {MAX_STEPS} steps")


@dataclass
class Separation:
    """Per term: ``redundant``, ``infinite`` or ``finite``, its rows other than 0, and those with outcome 1."""

    status: list[str]
    n: list[int]
    positives: list[int]


def _design(df: DataFrame, label: str, terms: list[str]) -> tuple[DataFrame, list[str]]:
    columns = [term_column(i) for i in range(len(terms))]
    data = df.select(F.col(label).cast("double").alias("__label"), *columns)
    return data.persist(StorageLevel.MEMORY_AND_DISK), columns


def find_separation(df: DataFrame, label: str, terms: list[str]) -> Separation:
    """Which terms of the design have a finite logit estimate; the first term is the constant.

    Without rows every term is redundant.
    """
    data, columns = _design(df, label, terms)
    try:
        sizes = [F.count_if(F.col(c) != 0) for c in columns]
        positives = [F.count_if((F.col(c) != 0) & (F.col("__label") == 1)) for c in columns]
        counted = list(data.agg(*sizes, *positives).first())
        n, positives = counted[: len(terms)], counted[len(terms) :]
        if not n[0]:
            return Separation(["redundant"] * len(terms), n, positives)
        kept = independent_terms(gramian(data.select(*columns)))
        own = [columns[i] for i in kept]

        rest = data
        while True:
            up = [F.count_if(_sided([1.0], [c]) > 0) for c in own]
            down = [F.count_if(_sided([1.0], [c]) < 0) for c in own]
            sides = list(rest.agg(*up, *down).first())
            told = [c for c, a, b in zip(own, sides, sides[len(own) :]) if (a == 0) != (b == 0)]
            if not told:
                break
            for c in told:
                rest = rest.where(F.col(c) == 0)
        left = np.zeros((len(own), len(own)))
        while rest.count():
            left = gramian(rest.select(*own))
            part = independent_terms(left)
            names = [own[i] for i in part]
            weights = _separating_weights(rest, names, left[np.ix_(part, part)])
            if weights is None:
                break
            rest = rest.where(_sided(weights, names) < 0.1)
            left = np.zeros_like(left)
        free = dict(zip(kept, _free_terms(left)))
    finally:
        data.unpersist()
    names = {None: "redundant", True: "infinite", False: "finite"}
    status = [names[bool(free[i]) if i in free else None] for i in range(len(terms))]
    return Separation(status, n, positives)


def _leverage_gradient(data: DataFrame, columns: list[str], beta: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """Σ h(½ − p)·x, the penalty's part of the gradient, with each row's leverage h = p(1 − p)·xᵀI⁻¹x."""
    names = [f"g{i}" for i in range(len(columns))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(beta))
        for batch in batches:
            x = np.column_stack([c.to_numpy() for c in batch.columns])
            p = 1.0 / (1.0 + np.exp(-np.clip(x @ beta, -700, 700)))
            leverage = p * (1.0 - p) * np.einsum("ij,ij->i", x @ covariance, x)
            total += (leverage * (0.5 - p)) @ x
        yield pa.RecordBatch.from_arrays([pa.array([t]) for t in total], names=names)

    parts = data.select(*columns).mapInArrow(run, ", ".join(f"{n} double" for n in names))
    return np.array(parts.agg(*[F.sum(n) for n in names]).first(), float)


@dataclass
class FirthFit:
    """Coefficients and standard errors by term position; redundant terms have none."""

    terms: list[str]
    estimates: dict[int, tuple[float, float]]
    steps: int

    def coefficient_rows(self) -> list[tuple]:
        rows = []
        for i, term in enumerate(self.terms):
            if i not in self.estimates:
                rows.append((term, i, *[None] * 6))
                continue
            b, se = self.estimates[i]
            rows.append((term, i, b, se, b / se, normal_two_sided(b / se), b - Z_95 * se, b + Z_95 * se))
        return rows


def fit_firth(df: DataFrame, label: str, terms: list[str], tolerance: float = 1e-8, max_steps: int = 200) -> FirthFit:
    """Logit with Firth's penalty on the terms that aren't redundant; the first term is the constant.

    Steps go along the inverse information times the penalised gradient. A step that lowers the
    penalised likelihood is halved. The fit ends when no coefficient moves by more than
    ``tolerance`` of its standard error.
    """
    data, columns = _design(df, label, terms)
    try:
        if not data.count():
            raise ValueError("no training rows to fit")
        kept = independent_terms(gramian(data.select(*columns)))
        own = [columns[i] for i in kept]
        beta, change, best = np.zeros(len(own)), np.zeros(len(own)), -np.inf
        for step in range(1, max_steps + 1):
            stats = step_statistics(row_terms(data, beta, own, "logit"), own)
            unit = 1.0 / np.sqrt(np.diag(stats.information))
            scaled = stats.information * np.outer(unit, unit)
            value = stats.llf + 0.5 * np.linalg.slogdet(scaled)[1] - np.log(unit).sum()
            if value < best - 1e-10 * abs(best):
                change = change / 2
                beta = beta - change
                continue
            best = value
            covariance = np.linalg.inv(scaled) * np.outer(unit, unit)
            errors = np.sqrt(np.diag(covariance))
            change = covariance @ (stats.gradient + _leverage_gradient(data, own, beta, covariance))
            if np.max(np.abs(change) / errors) < tolerance:
                break
            beta = beta + change
        else:
            raise ValueError(f"the penalised fit did not settle in {max_steps} steps")
    finally:
        data.unpersist()
    return FirthFit(list(terms), {i: (float(b), float(e)) for i, b, e in zip(kept, beta, errors)}, step)
