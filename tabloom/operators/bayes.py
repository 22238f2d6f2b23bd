"""Naive Bayes classifiers fitted by one grouped aggregate.

The fitted state is a few numbers per (class, feature); scoring is a column
expression, so prediction is a projection that fuses into whole-stage
code generation and needs no model broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import col, fit_scalars


def _softmax_prob(logs: dict, target) -> Column:
    m = F.greatest(*logs.values()) if len(logs) > 1 else list(logs.values())[0]
    den = sum((F.exp(v - m) for v in logs.values()), F.lit(0.0))
    return F.exp(logs[target] - m) / den


class GaussianNB:
    """Class priors, means and population variances, smoothed by
    ``var_smoothing`` times the largest feature variance."""

    def __init__(self, features: Sequence[str], label: str, var_smoothing: float = 1e-9):
        self.features, self.label, self.var_smoothing = list(features), label, var_smoothing
        self.classes: list = []
        self.prior: dict = {}
        self.mean: dict = {}
        self.var: dict = {}

    def fit(self, df: DataFrame) -> "GaussianNB":
        xs = {f: col(f).cast("double") for f in self.features}
        eps_r = fit_scalars(df, *[F.var_pop(x).alias(f) for f, x in xs.items()])
        eps = self.var_smoothing * max((v for v in eps_r.values() if v is not None), default=0.0)
        rows = df.groupBy(col(self.label).alias("_c")).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(xs.values())],
            *[F.var_pop(x).alias(f"v_{i}") for i, x in enumerate(xs.values())]).collect()
        total = sum(r["_n"] for r in rows)
        self.classes = sorted(r["_c"] for r in rows if r["_c"] is not None)
        for r in rows:
            if r["_c"] is None:
                continue
            c = r["_c"]
            self.prior[c] = r["_n"] / total
            self.mean[c] = [r[f"m_{i}"] for i in range(len(self.features))]
            self.var[c] = [(r[f"v_{i}"] or 0.0) + eps for i in range(len(self.features))]
        return self

    def log_joint(self, c) -> Column:
        total = F.lit(math.log(self.prior[c]))
        for i, f in enumerate(self.features):
            m, v = self.mean[c][i], self.var[c][i]
            if m is None or v <= 0:
                continue
            x = col(f).cast("double")
            total = total + (-0.5 * math.log(2 * math.pi * v) - (x - F.lit(m)) ** 2 / F.lit(2 * v))
        return total

    def probability(self, c) -> Column:
        return _softmax_prob({k: self.log_joint(k) for k in self.classes}, c)


class BernoulliNB:
    """Bernoulli naive Bayes on 0/1 flags with additive (Laplace) smoothing."""

    def __init__(self, features: Sequence[str], label: str, alpha: float = 1.0):
        self.features, self.label, self.alpha = list(features), label, alpha
        self.classes: list = []
        self.prior: dict = {}
        self.p1: dict = {}

    def fit(self, df: DataFrame) -> "BernoulliNB":
        rows = df.groupBy(col(self.label).alias("_c")).agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.sum(col(f).cast("double")).alias(f"s_{i}") for i, f in enumerate(self.features)]).collect()
        total = sum(r["_n"] for r in rows)
        self.classes = sorted(r["_c"] for r in rows)
        for r in rows:
            c, n = r["_c"], r["_n"]
            self.prior[c] = n / total
            self.p1[c] = [((r[f"s_{i}"] or 0.0) + self.alpha) / (n + 2 * self.alpha)
                          for i in range(len(self.features))]
        return self

    def log_joint(self, c) -> Column:
        total = F.lit(math.log(self.prior[c]))
        for i, f in enumerate(self.features):
            p = self.p1[c][i]
            x = col(f).cast("double")
            total = total + x * F.lit(math.log(p)) + (1 - x) * F.lit(math.log(1 - p))
        return total

    def probability(self, c) -> Column:
        return _softmax_prob({k: self.log_joint(k) for k in self.classes}, c)
