"""Ward clustering of any number of points, as a table of merges.

The two nearest clusters merge until one is left. Two clusters that are nearest to each
other merge sooner or later whatever happens around them, so a round merges all such pairs
at once. Each round looks for every cluster's nearest one, first in its own block of space and
then in those other blocks whose bounding boxes are near enough to hold a nearer one. What
fits into one block is merged by one task.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.session import stored

BLOCK = 1000
#: Blocks are cut along the first dimensions only; the boxes cover all of them.
CUT_DIMENSIONS = 3


def distances(size: np.ndarray, mean: np.ndarray, sizes: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Ward distances of some clusters to others: ``sqrt(2ab / (a + b))`` times that of the means."""
    square = np.zeros((len(size), len(sizes)))
    for own, other in zip(mean.T, means.T):
        square += (own[:, None] - other[None, :]) ** 2
    return np.sqrt(2.0 * size[:, None] * sizes[None, :] / (size[:, None] + sizes[None, :])) * np.sqrt(square)


def nearest(some: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """``some`` with the nearest of ``others`` (near, distance); the smallest id of equally near ones."""
    others = others.sort_values("id")
    ids, sizes, means = others["id"].to_numpy(), others["size"].to_numpy(float), np.stack(others["mean"])
    near, distance = np.empty(len(some), np.int64), np.empty(len(some))
    for first in range(0, len(some), BLOCK):
        part = some.iloc[first:first + BLOCK]
        table = distances(part["size"].to_numpy(float), np.stack(part["mean"]), sizes, means)
        table[part["id"].to_numpy()[:, None] == ids[None, :]] = np.inf
        best = table.argmin(axis=1)
        near[first:first + BLOCK], distance[first:first + BLOCK] = ids[best], table[np.arange(len(part)), best]
    return some.assign(near=near, distance=distance)


def merge_all(clusters: pd.DataFrame) -> pd.DataFrame:
    """All merges among ``clusters`` (id, size, mean), down to one."""
    clusters = clusters.sort_values("id")
    ids, size, mean, merges = clusters["id"].to_numpy(), clusters["size"].to_numpy(float), np.stack(clusters["mean"]), []
    while len(ids) > 1:
        table = distances(size, mean, size, mean)
        np.fill_diagonal(table, np.inf)
        near = table.argmin(axis=1)
        left = np.flatnonzero((near[near] == np.arange(len(ids))) & (np.arange(len(ids)) < near))
        right = near[left]
        total = size[left] + size[right]
        merges.append(pd.DataFrame({"left": ids[left], "right": ids[right], "distance": table[left, right], "size": total.astype(int)}))
        mean[left] = (mean[left] * size[left, None] + mean[right] * size[right, None]) / total[:, None]
        size[left] = total
        ids, size, mean = (np.delete(values, right, axis=0) for values in (ids, size, mean))
    return pd.concat(merges) if merges else pd.DataFrame(columns=["left", "right", "distance", "size"])


def in_blocks(clusters: DataFrame, n: int, dimensions: int) -> DataFrame:
    """Add ``block``: about equally many clusters each, cut along one dimension after the other."""
    dimensions = min(dimensions, CUT_DIMENSIONS)
    parts = math.ceil((n / BLOCK) ** (1 / dimensions))
    placed = clusters.withColumn("block", F.lit(0))
    for i in range(dimensions if parts > 1 else 0):
        shares = F.array(*[F.lit(part / parts) for part in range(1, parts)])
        cuts = placed.groupBy("block").agg(F.percentile_approx(F.col("mean")[i], shares).alias("cuts"))
        above = F.size(F.filter("cuts", lambda cut: cut < F.col("mean")[i]))
        placed = placed.join(cuts, "block").withColumn("block", F.col("block") * parts + above).drop("cuts")
    return placed


def gap(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
    """Distance between two boxes, a little less to allow for rounding."""
    apart = F.zip_with(F.zip_with(other_low, high, lambda a, b: a - b), F.zip_with(low, other_high, lambda a, b: a - b),
                       lambda a, b: F.greatest(a, b, F.lit(0.0)))
    return F.sqrt(F.aggregate(apart, F.lit(0.0), lambda total, side: total + side * side)) * (1 - 1e-9)


def nearest_everywhere(placed: DataFrame, dimensions: int) -> DataFrame:
    """Every cluster of ``placed`` (block, id, size, mean) with the nearest one in any block."""
    found = f"{placed.select('block', 'id', 'size', 'mean').schema.simpleString()[7:-1]},near:bigint,distance:double"
    home = stored(placed.groupBy("block").applyInPandas(lambda block: nearest(block, block), found), "nearest")
    corner = lambda pick: F.array(*[pick(F.col("mean")[i]) for i in range(dimensions)])
    boxes = home.groupBy("block").agg(corner(F.min).alias("low"), corner(F.max).alias("high"), F.min("size").alias("least"),
                                      F.max("distance").alias("reach"))
    other = boxes.select(F.col("block").alias("to"), F.col("low").alias("to_low"), F.col("high").alias("to_high"), F.col("least").alias("to_least"))
    factor = lambda size: F.sqrt(2.0 * size * F.col("to_least") / (size + F.col("to_least")))
    # One row for two blocks that may hold each other's nearest clusters.
    close = boxes.join(other, (F.col("block") != F.col("to")) & (gap(F.col("low"), F.col("high"), F.col("to_low"), F.col("to_high")) * factor(F.col("least")) <= F.col("reach")))
    visits = (home.join(close.select("block", "to", "to_low", "to_high", "to_least"), "block")
              .where(gap(F.col("mean"), F.col("mean"), F.col("to_low"), F.col("to_high")) * factor(F.col("size")) <= F.col("distance"))
              .select(F.col("to").alias("block"), "id", "size", "mean"))
    away = visits.groupBy("block").cogroup(placed.groupBy("block")).applyInPandas(
        lambda some, others: nearest(some, others) if len(some) else some.assign(near=0, distance=0.0), found)
    best = home.select("id", "near", "distance").union(away.select("id", "near", "distance")).groupBy("id").agg(
        F.min(F.struct("distance", "near")).alias("best"))
    return home.select("id", "size", "mean").join(best, "id").select("id", "size", "mean", "best.near", "best.distance")


def merge_nearest(clusters: DataFrame) -> DataFrame:
    """One round: ``clusters`` (id, size, mean, near, distance) after all mutual nearest ones have merged.

    A merged cluster bears the smaller id; ``right`` is the other one, null where nothing merged.
    """
    other = clusters.select(*(F.col(c).alias(f"other_{c}") for c in clusters.columns))
    mutual = clusters.join(other, (F.col("near") == F.col("other_id")) & (F.col("other_near") == F.col("id")), "left")
    total = F.col("size") + F.col("other_size")
    mean = F.zip_with("mean", "other_mean", lambda a, b: (a * F.col("size") + b * F.col("other_size")) / total)
    # Named apart: in a select, the lambda would take the new "size" for the old one.
    merged = mutual.where("other_id is null or id < other_id").withColumn("merged_mean", F.coalesce(mean, "mean"))
    return merged.select(
        "id", F.coalesce(total, "size").alias("size"), F.col("merged_mean").alias("mean"), F.col("other_id").alias("right"),
        F.when(F.col("other_id").isNotNull(), F.col("distance")).alias("distance"))


def ward_merges(points: DataFrame, key: str, features: list[str]) -> DataFrame:
    """The merges (left, right, distance, size) of all ``points``, from single points to one cluster.

    ``key`` is a unique integer and ``features`` hold no nulls. A cluster is called by its smallest
    key, and ``left`` is the smaller one, so every key but the smallest is ``right`` once. Among equally near pairs
    the one with the smallest left, then the smallest right merges first. Fewer than two points give no rows.
    """
    same = Window.partitionBy("mean")
    rows = stored(points.select(F.col(key).cast("long").alias("id"), F.array(*[F.col(c).cast("double") for c in features]).alias("mean"))
                  .select("id", "mean", F.min("id").over(same).alias("left"), F.row_number().over(same.orderBy("id")).cast("long").alias("size")), "points")
    # Equal points merge first, one by one.
    merges = rows.where("size > 1").select("left", F.col("id").alias("right"), F.lit(0.0).alias("distance"), "size")
    clusters = rows.groupBy("mean").agg(F.min("id").alias("id"), F.max("size").alias("size")).select("id", "size", "mean")
    while (n := clusters.count()) > BLOCK:
        placed = stored(in_blocks(clusters, n, len(features)), "blocks")
        merged = stored(merge_nearest(nearest_everywhere(placed, len(features))), "clusters")
        merges = merges.union(merged.where("right is not null").select(F.col("id").alias("left"), "right", "distance", "size"))
        clusters = merged.select("id", "size", "mean")
    last = clusters.groupBy().applyInPandas(merge_all, "left long, right long, distance double, size long")
    return merges.union(last)


def cut(points: DataFrame, key: str, merges: DataFrame, k: int) -> DataFrame:
    """Cut the hierarchy into ``k`` clusters: (key, cluster), a cluster being called by its smallest key."""
    undone = merges.orderBy(F.desc("distance"), F.desc("size")).limit(k - 1).select("right")
    kept = merges.join(undone, "right", "left_anti").select(F.col("right").alias("of"), "left")
    labels = stored(points.select(F.col(key).cast("long").alias("id")).join(kept, F.col("id") == F.col("of"), "left")
                    .select("id", F.coalesce("left", "id").alias("cluster")), "labels")
    while True:  # follow twice as many merges each time
        above = labels.select(F.col("id").alias("of"), F.col("cluster").alias("above"))
        labels = stored(labels.join(above, F.col("cluster") == F.col("of")).select("id", F.col("above").alias("cluster"), (F.col("above") != F.col("cluster")).alias("moved")), "labels")
        if labels.where("moved").isEmpty():
            return labels.select(F.col("id").alias(key), "cluster")
        labels = labels.drop("moved")
