"""Scalers fitted on training rows: standard, robust and Yeo-Johnson power.

Fitting is one aggregate over all columns whose result is a few numbers
per column; transforming is a projection, so it fuses into whatever stage
follows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import col, fit_scalars
from tabloom.operators.quantiles import column_quantiles
from tabloom.operators.reshape import melt


class StandardScaler:
    """(x - mean) / population std; a constant column gets scale 1."""

    def __init__(self, cols: Sequence[str], suffix: str = ""):
        self.cols, self.suffix = list(cols), suffix
        self.mean: dict[str, float] = {}
        self.scale: dict[str, float] = {}

    def fit(self, df: DataFrame) -> "StandardScaler":
        aggs = []
        for i, c in enumerate(self.cols):
            x = col(c).cast("double")
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        r = fit_scalars(df, *aggs)
        for i, c in enumerate(self.cols):
            s = r[f"s{i}"]
            self.mean[c] = r[f"m{i}"] if r[f"m{i}"] is not None else 0.0
            self.scale[c] = s if s not in (None, 0.0) else 1.0
        return self

    def column(self, c: str) -> Column:
        return (col(c).cast("double") - F.lit(self.mean[c])) / F.lit(self.scale[c])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c + self.suffix: self.column(c) for c in self.cols})


class RobustScaler:
    """(x - median) / (q3 - q1), interpolated quartiles; scale 1 when q3 = q1."""

    def __init__(self, cols: Sequence[str], suffix: str = ""):
        self.cols, self.suffix = list(cols), suffix
        self.center: dict[str, float] = {}
        self.scale: dict[str, float] = {}

    def fit(self, df: DataFrame) -> "RobustScaler":
        for c, (q1, med, q3) in column_quantiles(df, self.cols, [0.25, 0.5, 0.75]).items():
            self.center[c] = med
            self.scale[c] = (q3 - q1) if q3 != q1 else 1.0
        return self

    def column(self, c: str) -> Column:
        return (col(c).cast("double") - F.lit(self.center[c])) / F.lit(self.scale[c])

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c + self.suffix: self.column(c) for c in self.cols})


def yeo_johnson(x: Column, lam: Column | float) -> Column:
    """The Yeo-Johnson transform of x with parameter lambda."""
    lam = lam if isinstance(lam, Column) else F.lit(float(lam))
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1, lam) - 1) / lam)
    neg = F.when(F.abs(lam - 2) < 1e-12, -F.log1p(-x)).otherwise(
        -(F.pow(1 - x, 2 - lam) - 1) / (2 - lam))
    return F.when(x.isNull(), None).when(x >= 0, pos).otherwise(neg)


def _yeo_johnson_shape(x: Column, lam: Column, centre: Column) -> Column:
    """The transform of x up to a shift, divided by exp(power * centre).

    Large powers push all transformed values against a limit, where their differences drown in
    rounding. Taking out a central value of log1p(|x|) first keeps them.
    """
    power = F.when(x >= 0, lam).otherwise(2 - lam)
    away = F.log1p(F.abs(x)) - centre
    return F.when(x >= 0, 1.0).otherwise(-1.0) * F.when(F.abs(power) < 1e-12, away).otherwise(
        F.expm1(power * away) / power)


def yeo_johnson_fit(df: DataFrame, cols: Sequence[str], lo: float = -10.0, hi: float = 10.0,
                    grid: int = 41, rounds: int = 5) -> DataFrame:
    """Maximum-likelihood lambda per column on [lo, hi].

    loglik(l) = -n/2 ln var_pop(psi_l(x)) + (l - 1) * sum(sign(x) ln(1 + |x|)).
    Each round scores a lambda grid for every column in one aggregate (the
    grid is expanded inside each task and partially aggregated), then
    narrows the grid around the best point.
    """
    spark = df.sparkSession
    long = melt(df, [], list(cols), "column", "x").filter(F.col("x").isNotNull())
    size = F.log1p(F.abs("x"))
    # Only a column of one sign has a common centre: the two branches scale differently.
    facts = {r["column"]: r for r in long.groupBy("column").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.signum("x") * size).alias("slog"), (F.max("x") < 0).alias("negative"),
        F.when((F.min("x") >= 0) | (F.max("x") < 0), F.avg(size)).otherwise(0.0).alias("centre")).collect()}

    def scored(lams: dict[str, list[float]]) -> list[tuple[str, float, float, float]]:
        """(column, lambda, log-likelihood, variance) for the lambdas of each column."""
        table = spark.createDataFrame([(c, facts[c]["centre"], v) for c, v in lams.items()],
                                      "column string, centre double, lams array<double>")
        rows = (long.join(F.broadcast(table), "column").select("column", "x", "centre", F.explode("lams").alias("lam"))
                .groupBy("column", "lam")
                .agg(F.var_pop(_yeo_johnson_shape(F.col("x"), F.col("lam"), F.col("centre"))).alias("v")).collect())
        out = []
        for c, lam, v in rows:
            if v is not None and v > 0 and np.isfinite(v):
                fact = facts[c]
                log_var = np.log(v) + 2 * (2 - lam if fact["negative"] else lam) * fact["centre"]
                out.append((c, lam, float(-fact["n"] / 2 * log_var + (lam - 1) * fact["slog"]), float(np.exp(log_var))))
        return out

    middle = dict.fromkeys(facts, (lo + hi) / 2)
    half = (hi - lo) / 2
    best: dict[str, tuple[float, float, float]] = {}
    for _ in range(rounds):
        tried = {c: np.linspace(max(lo, m - half), min(hi, m + half), grid).tolist() for c, m in middle.items()}
        for c, lam, loglik, variance in scored(tried):
            if c not in best or loglik > best[c][1]:
                best[c] = lam, loglik, variance
        middle |= {c: found[0] for c, found in best.items()}
        half *= 4 / (grid - 1)
    fitted = spark.createDataFrame([(c, *best.get(c, (None, None, None))) for c in facts],
                                   "column string, lambda double, loglik double, variance double")
    return (long.join(F.broadcast(fitted), "column").groupBy("column", "lambda", "loglik", "variance")
            .agg(F.avg(yeo_johnson(F.col("x"), F.col("lambda"))).alias("mean_after"))
            .select("column", "lambda", "loglik", "mean_after", F.sqrt("variance").alias("std_after")))


class PowerTransformer:
    """Yeo-Johnson with fitted lambdas, then standardisation."""

    def __init__(self, cols: Sequence[str], lo: float = -10.0, hi: float = 10.0):
        self.cols, self.lo, self.hi = list(cols), lo, hi
        self.lambdas: dict[str, float] = {}
        self.scaler: StandardScaler | None = None

    def fit(self, df: DataFrame) -> "PowerTransformer":
        fit = yeo_johnson_fit(df, self.cols, self.lo, self.hi).collect()
        self.lambdas = {r["column"]: r["lambda"] if r["lambda"] is not None else 1.0 for r in fit}
        psi = df.select(*[yeo_johnson(col(c).cast("double"), self.lambdas[c]).alias(c) for c in self.cols])
        self.scaler = StandardScaler(self.cols).fit(psi)
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        psi = df.withColumns({c: yeo_johnson(col(c).cast("double"), self.lambdas[c]) for c in self.cols})
        return self.scaler.transform(psi)
