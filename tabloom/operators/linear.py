"""Least squares from one aggregate of the normal equations.

X'X and X'y are sums over rows, so the fit is a single partially
aggregated pass whatever the row count; the (p+1) x (p+1) system is solved
on the driver.  Prediction is a column expression.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import col


def normal_equations(df: DataFrame, features: Sequence[Column], label: Column,
                     weight: Column | None = None) -> tuple[np.ndarray, np.ndarray, float]:
    xs = [F.lit(1.0)] + [f.cast("double") for f in features]
    y = label.cast("double")
    w = weight.cast("double") if weight is not None else F.lit(1.0)
    p = len(xs)
    aggs = []
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.sum(w * xs[i] * xs[j]).alias(f"a_{i}_{j}"))
        aggs.append(F.sum(w * xs[i] * y).alias(f"b_{i}"))
    aggs.append(F.sum(w * y * y).alias("yy"))
    r = df.agg(*aggs).collect()[0]
    a = np.zeros((p, p))
    b = np.zeros(p)
    for i in range(p):
        for j in range(i, p):
            a[i, j] = a[j, i] = r[f"a_{i}_{j}"] or 0.0
        b[i] = r[f"b_{i}"] or 0.0
    return a, b, r["yy"] or 0.0


class LinearRegression:
    """Ordinary (optionally ridge) least squares with an intercept."""

    def __init__(self, features: Sequence[str], label: str, ridge: float = 0.0):
        self.features, self.label, self.ridge = list(features), label, ridge
        self.coef: np.ndarray | None = None

    def fit(self, df: DataFrame, weight: Column | None = None) -> "LinearRegression":
        a, b, _ = normal_equations(df, [col(f) for f in self.features], col(self.label), weight)
        if self.ridge:
            a = a + self.ridge * np.diag([0.0] + [1.0] * len(self.features))
        self.coef = np.linalg.lstsq(a, b, rcond=None)[0]
        return self

    def predict(self) -> Column:
        out = F.lit(float(self.coef[0]))
        for c, f in zip(self.coef[1:], self.features):
            out = out + F.lit(float(c)) * col(f).cast("double")
        return out

    def terms(self) -> list[tuple[str, float]]:
        return [("intercept", float(self.coef[0]))] + [(f, float(c)) for f, c in zip(self.features, self.coef[1:])]
