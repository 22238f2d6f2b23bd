"""Ward merges against the two nearest clusters found by looking at all pairs."""

import numpy as np
import pytest

from tabloom.operators import ward
from tabloom.plans import housing_models


def by_all_pairs(points):
    """Merges of ``points`` (key: coordinates), one at a time."""
    clusters, merges = {key: (1, np.array(mean, float)) for key, mean in points.items()}, {}
    while len(clusters) > 1:
        ids = np.array(sorted(clusters))
        size, mean = np.array([clusters[i][0] for i in ids], float), np.stack([clusters[i][1] for i in ids])
        table = ward.distances(size, mean, size, mean)
        table[np.tril_indices(len(ids))] = np.inf
        i, j = divmod(int(table.argmin()), len(ids))
        (a, x), (b, y) = clusters[ids[i]], clusters.pop(ids[j])
        clusters[ids[i]] = (a + b, (x * a + y * b) / (a + b))
        merges[int(ids[j])] = (int(ids[i]), float(table[i, j]), a + b)
    return merges


@pytest.mark.parametrize("grid", [False, True])
def test_merges(spark, monkeypatch, grid):
    """With few clusters a block, so that most merges cross blocks; the grid has many ties and copies."""
    monkeypatch.setattr(ward, "BLOCK", 60)
    rng = np.random.default_rng(5)
    values = rng.integers(0, 7, (150, 2)) if grid else rng.normal(size=(220, 4)) * [5, 2, 1, 1]
    points = {int(key): row.tolist() for key, row in zip(rng.permutation(1000), values)}
    names = [f"x{i}" for i in range(values.shape[1])]
    table = spark.createDataFrame([(key, *map(float, row)) for key, row in points.items()], ["key", *names])
    merges = ward.stored(ward.ward_merges(table, "key", names), "merges")
    got = {row.right: (row.left, row.distance, row.size) for row in merges.collect()}
    want = by_all_pairs(points)
    assert got.keys() == want.keys()
    for right, (left, distance, size) in want.items():
        assert got[right][::2] == (left, size) and got[right][1] == pytest.approx(distance, abs=1e-9)
    labels = {row.key: row.cluster for row in ward.cut(table, "key", merges, 4).collect()}
    undone = sorted(want, key=lambda right: want[right][1:], reverse=True)[:3]
    for key in points:
        top = key
        while top in want and top not in undone:
            top = want[top][0]
        assert labels[key] == top


def test_few_points(spark):
    table = spark.createDataFrame([(4, 1.0)], "key long, x double")
    assert ward.ward_merges(table, "key", ["x"]).count() == 0 and ward.ward_merges(table.limit(0), "key", ["x"]).count() == 0


def test_housing_hierarchy(spark, root):
    merges = housing_models.housing_ward_merges(spark, root).toPandas()
    blocks = spark.read.parquet(f"{root}/housing_blocks.parquet").count()
    assert len(merges) == blocks - 1 == merges["right"].nunique() and (merges["size"] == blocks).sum() == 1
    labels = housing_models.housing_ward_hierarchy(spark, root).toPandas()
    assert labels["ward_cluster"].nunique() == labels["kmeans_cluster"].nunique() == 5 and labels["block_id"].is_unique
