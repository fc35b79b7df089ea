"""Tail probabilities of the normal, chi-square and F distributions.

These run on the Spark driver over a handful of aggregated statistics (a test statistic and its
degrees of freedom), never over rows. The incomplete gamma and beta functions use the classic
power-series and continued-fraction expansions.
"""

from __future__ import annotations

import itertools
import math

_EPS = 1e-15
_TINY = 1e-300
# From here on log-gamma is taken from Stirling's series, in which large terms cancel exactly.
_LARGE = 30.0


def normal_two_sided(z: float | None) -> float | None:
    """P(|Z| > |z|) for a standard normal Z."""
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


def normal_cdf(x: float) -> float:
    """Standard normal distribution function."""
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def _stirling_rest(x: float) -> float:
    """What ln Γ(x) has beyond (x − ½) ln x − x + ½ ln 2π, for large x."""
    return 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)


def _log_gamma_ratio(a: float, b: float) -> float:
    """ln Γ(a + b) − ln Γ(b)."""
    if b < _LARGE:
        return math.lgamma(a + b) - math.lgamma(b)
    return (b - 0.5) * math.log1p(a / b) + a * (math.log(a + b) - 1) + _stirling_rest(a + b) - _stirling_rest(b)


def _gamma_front(a: float, x: float) -> float:
    """x^a e^(−x) / Γ(a)."""
    if a < _LARGE:
        return math.exp(-x + a * math.log(x) - math.lgamma(a))
    return math.exp(a * math.log(x / a) + (a - x) - _stirling_rest(a)) * math.sqrt(a / (2 * math.pi))


def _lower_gamma_series(a: float, x: float) -> float:
    term = 1.0 / a
    total = term
    ap = a
    while abs(term) >= abs(total) * _EPS:
        ap += 1.0
        term *= x / ap
        total += term
    return total * _gamma_front(a, x)


def _upper_gamma_fraction(a: float, x: float) -> float:
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in itertools.count(1):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if not abs(delta - 1.0) >= _EPS:
            break
    return _gamma_front(a, x) * h


def gamma_upper_regularized(a: float, x: float) -> float:
    """Q(a, x) = Γ(a, x) / Γ(a)."""
    if x <= 0:
        return 1.0
    if math.isinf(x):
        return 0.0
    if x < a + 1.0:
        return 1.0 - _lower_gamma_series(a, x)
    return _upper_gamma_fraction(a, x)


def chi2_sf(x: float | None, dof: float) -> float | None:
    """Upper tail P(X > x) of a chi-square distribution with ``dof`` degrees of freedom."""
    if x is None or dof is None or dof <= 0 or math.isnan(x):
        return None
    return gamma_upper_regularized(dof / 2.0, x / 2.0)


def _beta_fraction(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c = 1.0
    d = 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in itertools.count(1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = _TINY if abs(d) < _TINY else d
        c = 1.0 + aa / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if not abs(delta - 1.0) >= _EPS:
            break
    return h


def beta_regularized(a: float, b: float, x: float, rest: float | None = None) -> float:
    """I_x(a, b), the regularized incomplete beta function.

    ``rest`` is 1 − x, for callers that know it more precisely than the difference would be.
    """
    rest = 1.0 - x if rest is None else rest
    if x <= 0:
        return 0.0
    if rest <= 0:
        return 1.0
    small, large = sorted((a, b))
    log_x = math.log(x) if x < 0.5 else math.log1p(-rest)
    log_rest = math.log(rest) if rest < 0.5 else math.log1p(-x)
    front = math.exp(_log_gamma_ratio(small, large) - math.lgamma(small) + a * log_x + b * log_rest)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, rest) / b


def f_sf(f: float | None, d1: float, d2: float) -> float | None:
    """Upper tail P(F > f) of an F distribution with (d1, d2) degrees of freedom."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    if math.isinf(f):
        return 0.0
    total = d2 + d1 * f
    return beta_regularized(d2 / 2.0, d1 / 2.0, d2 / total, d1 * f / total)
