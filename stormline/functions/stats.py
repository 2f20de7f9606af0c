"""Tail probabilities of the drift tests.

Spark SQL has no error or gamma function, so the p-values are computed by
these small helpers on per-feature summary rows (one row per feature), never
per data row.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def ks_pvalue(statistic: float, en: float) -> float:
    """Asymptotic two-sample KS p-value: Q(sqrt(en) * D), the Kolmogorov survival function, in [0, 1]."""
    if statistic is None or en is None or math.isnan(statistic) or math.isnan(en):
        return float("nan")
    if statistic <= 0:
        return 1.0
    lam = math.sqrt(en) * statistic
    if lam < 1.18:
        # The Jacobi-transformed series converges fast for small arguments.
        y = math.exp(-(math.pi**2) / (8.0 * lam * lam))
        total = 0.0
        for j in range(1, 200):
            term = y ** ((2 * j - 1) ** 2)
            total += term
            if term < 1e-18:
                break
        p = 1.0 - math.sqrt(2.0 * math.pi) / lam * total
    else:
        total = 0.0
        for j in range(1, 200):
            term = (-1) ** (j - 1) * math.exp(-2.0 * j * j * lam * lam)
            total += term
            if abs(term) < 1e-18:
                break
        p = 2.0 * total
    return min(1.0, max(0.0, p))


def _upper_gamma_regularized(a: float, x: float) -> float:
    """Q(a, x) = Gamma(a, x) / Gamma(a) by series or continued fraction."""
    if x <= 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


def chi2_sf(statistic: float, dof: float) -> float:
    """Upper tail of the chi-square distribution."""
    if statistic is None or dof is None or math.isnan(statistic):
        return float("nan")
    if dof <= 0:  # a single category leaves nothing to differ in
        return 1.0 if abs(statistic) < 1e-9 else float("nan")
    return _upper_gamma_regularized(dof / 2.0, statistic / 2.0)


def normal_two_sided(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    if z is None or math.isnan(z):
        return float("nan")
    return math.erfc(abs(z) / math.sqrt(2.0))


@pandas_udf(DoubleType())
def ks_pvalue_udf(statistic: pd.Series, en: pd.Series) -> pd.Series:
    return pd.Series([ks_pvalue(d, e) for d, e in zip(statistic, en)], dtype="float64")


@pandas_udf(DoubleType())
def chi2_sf_udf(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series([chi2_sf(s, k) for s, k in zip(statistic, dof)], dtype="float64")


@pandas_udf(DoubleType())
def normal_two_sided_udf(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided(v) for v in z], dtype="float64")
