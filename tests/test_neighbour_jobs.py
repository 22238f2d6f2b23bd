import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tabloom.operators.information import level_distances, rows_within
from tabloom.plans import housing


def _digamma(n):
    return sum(1.0 / j for j in range(1, n)) - 0.5772156649015329


def test_lof_brute_force(spark, root):
    pdf = pd.read_parquet(f"{root}/housing_blocks.parquet").sort_values("block_id")
    x = ((pdf[housing.FEATURES] - pdf[housing.FEATURES].mean()) / pdf[housing.FEATURES].std(ddof=0)).values
    ids = pdf.block_id.values
    d = np.sqrt(((x[:, None] - x[None]) ** 2).sum(2))
    np.fill_diagonal(d, np.inf)
    nn = np.array([np.lexsort((ids, d[i]))[:20] for i in range(len(ids))])
    kd = d[np.arange(len(ids)), nn[:, -1]]
    reach = np.maximum(kd[nn], d[np.arange(len(ids))[:, None], nn])
    lrd = 1 / reach.mean(1)
    lof = lrd[nn].mean(1) / lrd
    got = housing.housing_local_outlier_factor(spark, root).toPandas().set_index("block_id").loc[ids]
    assert np.allclose(got.kdist, kd) and np.allclose(got.lrd, lrd) and np.allclose(got.lof, lof)


def test_mutual_information_brute_force(spark, root):
    pdf = pd.read_parquet(f"{root}/housing_blocks.parquet")
    y = ((pdf.MedHouseVal - pdf.MedHouseVal.mean()) / pdf.MedHouseVal.std(ddof=0)).values
    got = {r.feature: r.mi for r in housing.housing_mutual_information(spark, root).collect()}
    n = len(y)
    for f in ("MedInc", "HouseAge"):
        x = ((pdf[f] - pdf[f].mean()) / pdf[f].std(ddof=0)).values
        d = np.maximum(abs(x[:, None] - x[None]), abs(y[:, None] - y[None]))
        np.fill_diagonal(d, np.inf)
        eps = np.sort(d, 1)[:, 2]
        # Strictly within eps; a zero eps counts the repeated points.
        nx = np.array([((abs(x - x[i]) < eps[i]) if eps[i] > 0 else (x == x[i])).sum() - 1 for i in range(n)])
        ny = np.array([((abs(y - y[i]) < eps[i]) if eps[i] > 0 else (y == y[i])).sum() - 1 for i in range(n)])
        mi = _digamma(n) + _digamma(3) - np.mean([_digamma(v + 1) for v in nx]) - np.mean([_digamma(v + 1) for v in ny])
        # Boundary ties round differently in threshold form; the estimate allows 0.02 + 5%.
        assert math.isclose(got[f], max(mi, 0), abs_tol=0.005), (f, got[f], mi)
    assert max(got, key=got.get) == "MedInc"


def test_level_distances_brute_force(spark):
    """One frequent level that is sorted in many ranges, many levels of a few rows, and repeated numbers."""
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"feature": "a", "x": np.where(rng.random(1500) < 0.6, "all", rng.integers(0, 150, 1500).astype(str)),
                         "row": range(1500), "y": np.round(rng.normal(size=1500), 2)})
    rows = rows[rows.groupby("x").x.transform("size") > 1]
    got = level_distances(spark.createDataFrame(rows), 3).toPandas().set_index("row").eps
    assert len(got) == len(rows)
    for x, level in rows.groupby("x"):
        away = np.sort(abs(level.y.to_numpy()[:, None] - level.y.to_numpy()), axis=1)[:, 1:]
        assert np.allclose(got.loc[level.row], away[:, min(3, len(level) - 1) - 1]), x


def test_rows_within_brute_force(spark):
    """Counts around repeated numbers, where some rows have no distance and some a distance of 0."""
    rng = np.random.default_rng(3)
    y, eps = rng.integers(0, 60, 800) / 4, rng.integers(0, 5, 800) / 4
    rows = [("a", i, float(v), None if i % 9 == 0 else float(e)) for i, (v, e) in enumerate(zip(y, eps))]
    got = {r.row: r.n_y for r in rows_within(spark.createDataFrame(rows, "feature string, row long, y double, eps double"), "y").collect()}
    for i in range(800):
        near = abs(y - y[i]) < eps[i] if eps[i] else y == y[i]
        assert got.get(i) == (None if i % 9 == 0 else near.sum())
