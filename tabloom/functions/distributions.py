"""Upper tails of the chi-square and F distributions.

Test statistics are computed by Spark aggregates; their p-values are a
vectorised projection over the (small) statistic table, evaluated by a
pandas UDF with the standard series and continued-fraction expansions of
the regularised incomplete gamma and beta functions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = 1e-15
_TINY = 1e-300
_MAX_ITER = 500


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x)."""
    if x is None or a is None or not np.isfinite(x) or a <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    log_pre = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(_MAX_ITER):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * _EPS:
                break
        return max(0.0, 1.0 - total * math.exp(log_pre))
    b = x + 1.0 - a
    c = 1.0 / _TINY
    d = 1.0 / b
    h = d
    for i in range(1, _MAX_ITER):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        d = _TINY if abs(d) < _TINY else d
        c = b + an / c
        c = _TINY if abs(c) < _TINY else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < _EPS:
            break
    return min(1.0, math.exp(log_pre) * h)


def _beta_cf(a: float, b: float, x: float) -> float:
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = _TINY if abs(d) < _TINY else d
    d = 1.0 / d
    h = d
    for m in range(1, _MAX_ITER):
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
        if abs(delta - 1.0) < _EPS:
            break
    return h


def _beta_i(a: float, b: float, x: float) -> float:
    """Regularised incomplete beta I_x(a, b)."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    log_bt = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
              + a * math.log(x) + b * math.log(1.0 - x))
    if x < (a + 1.0) / (a + b + 2.0):
        return math.exp(log_bt) * _beta_cf(a, b, x) / a
    return 1.0 - math.exp(log_bt) * _beta_cf(b, a, 1.0 - x) / b


def chi2_sf(stat: float, dof: float) -> float:
    if stat is None or dof is None or pd.isna(stat) or pd.isna(dof) or dof <= 0:
        return float("nan")
    return _gamma_q(dof / 2.0, stat / 2.0)


def f_sf(stat: float, d1: float, d2: float) -> float:
    if any(v is None or pd.isna(v) for v in (stat, d1, d2)) or d1 <= 0 or d2 <= 0:
        return float("nan")
    if stat <= 0:
        return 1.0
    return _beta_i(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * stat))


@F.pandas_udf(T.DoubleType())
def _chi2_sf_udf(stat: pd.Series, dof: pd.Series) -> pd.Series:
    out = [chi2_sf(s, d) for s, d in zip(stat, dof)]
    return pd.Series(out, dtype="float64").where(lambda s: s.notna(), None)


@F.pandas_udf(T.DoubleType())
def _f_sf_udf(stat: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    out = [f_sf(s, a, b) for s, a, b in zip(stat, d1, d2)]
    return pd.Series(out, dtype="float64").where(lambda s: s.notna(), None)


def chi2_pvalue(stat: Column, dof: Column) -> Column:
    """Upper-tail probability of a chi-square statistic."""
    return F.when(stat.isNotNull() & (dof > 0), _chi2_sf_udf(stat.cast("double"), dof.cast("double")))


def f_pvalue(stat: Column, d1: Column, d2: Column) -> Column:
    """Upper-tail probability of an F statistic."""
    return F.when(stat.isNotNull() & (d2 > 0), _f_sf_udf(stat.cast("double"), d1.cast("double"),
                                                         d2.cast("double")))
