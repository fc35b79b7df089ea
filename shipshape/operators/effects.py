"""Average effects of a fitted model's terms on the probability, in one pass over the rows."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipshape.operators.features import DesignEncoder, term_column
from shipshape.operators.models import Z_95, BinaryFit

_ERFC = np.frompyfunc(math.erfc, 1, 1)


def _curves(link: str, eta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The probability at each linear predictor, and its first and second derivative."""
    if link == "logit":
        p = 1.0 / (1.0 + np.exp(-np.clip(eta, -700, 700)))
        slope = p * (1.0 - p)
        return p, slope, slope * (1.0 - 2.0 * p)
    slope = np.exp(-eta * eta / 2.0) / math.sqrt(2.0 * math.pi)
    return 0.5 * _ERFC(-eta / math.sqrt(2.0)).astype(float), slope, -eta * slope


def average_effects(design: DataFrame, fit: BinaryFit, encoder: DesignEncoder, flags: list[str]) -> list[tuple]:
    """(term, effect, std_err, ci_low, ci_high) of every term but the constant.

    For a number it is the mean derivative of the probability. For one of ``flags`` it is the mean
    difference between all rows having it and none, and for a level between all rows being at that
    level and all at the dropped one. Standard errors follow from the coefficients' covariance by the
    delta method.
    """
    beta, columns = np.array(fit.coef), [term_column(i) for i in range(len(fit.terms))]
    # Terms that are 0 while another of the same column is 1.
    siblings, at = {}, 1
    for name in encoder.numeric:
        if name in flags:
            siblings[at] = [at]
        at += 1
    for name in encoder.categorical:
        own = list(range(at, at + len(encoder.levels[name]) - 1))
        siblings |= {i: own for i in own}
        at += len(own)
    link, names = fit.link, [f"s{i}" for i in range(len(beta) + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(beta), len(beta) + 1))
        for batch in batches:
            x = np.column_stack([c.to_numpy() for c in batch.columns])
            eta = x @ beta
            _, slope, bend = _curves(link, eta)
            for i in range(1, len(beta)):
                if i not in siblings:
                    gradient = beta[i] * (bend @ x)
                    gradient[i] += slope.sum()
                    sums[i] += [beta[i] * slope.sum(), *gradient]
                    continue
                without = x.copy()
                without[:, siblings[i]] = 0.0
                low, low_slope, _ = _curves(link, without @ beta)
                high, high_slope, _ = _curves(link, without @ beta + beta[i])
                gradient = (high_slope - low_slope) @ without
                gradient[i] += high_slope.sum()
                sums[i] += [(high - low).sum(), *gradient]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(beta))), *map(pa.array, sums.T)], ["term", *names])

    parts = design.select(*columns).mapInArrow(run, "term bigint, " + ", ".join(f"{n} double" for n in names))
    rows = {r["term"]: np.array(r[1:]) / fit.n_obs for r in parts.groupBy("term").agg(*[F.sum(n).alias(n) for n in names]).collect()}
    found = []
    for i, term in enumerate(fit.terms[1:], 1):
        effect, gradient = float(rows[i][0]), rows[i][1:]
        error = float(np.sqrt(max(gradient @ fit.covariance @ gradient, 0.0)))
        found.append((term, effect, error, effect - Z_95 * error, effect + Z_95 * error))
    return found
