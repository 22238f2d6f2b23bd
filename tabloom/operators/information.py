"""Mutual information of features with a number, estimated from nearest neighbours.

Kraskov's first estimator serves continuous features and Ross's discrete
ones.  All features are handled in one pass, as rows (feature, row, x, y).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import col
from tabloom.operators.grouping import cumulative_before, quantile_bucket
from tabloom.operators.neighbors import knn_join
from tabloom.operators.reshape import melt
from tabloom.operators.scale import StandardScaler
from tabloom.session import stored


def digamma_int(n: Column) -> Column:
    """Digamma of a positive integer: exact harmonic form for small n, the
    asymptotic series from 7 on (error below 1e-8)."""
    euler = 0.5772156649015329  # the Euler-Mascheroni constant
    x = n.cast("double")
    asym = F.log(x) - 1 / (2 * x) - 1 / (12 * x * x) + 1 / (120 * F.pow(x, 4)) - 1 / (252 * F.pow(x, 6))
    expr = F.when(n >= 7, asym)
    for m in range(1, 7):
        expr = expr.when(n == m, F.lit(sum(1.0 / i for i in range(1, m)) - euler))
    return expr


def rows_within(placed: DataFrame, axis: str) -> DataFrame:
    """(feature, row, n_<axis>): rows of the feature nearer than ``eps`` on one axis, the row itself included.

    An ``eps`` of 0 (repeated points) counts the equal rows instead. Each row's two ends are
    sorted in among the values: the upper end before equal values, the lower one after them.
    """
    value, eps = F.col(axis), F.col("eps")
    mark = lambda at, kind: F.struct(at.alias("_at"), F.lit(kind).alias("_kind"), F.lit(int(kind == 1)).alias("_w"))
    marks = placed.select("feature", "row", F.inline(F.array(mark(value + eps, 0), mark(value, 1), mark(value - eps, 2)))).where("_at is not null")
    marks = stored(quantile_bucket(stored(marks, "marks"), ["feature"], "_at"), "marks")
    ends = cumulative_before(marks, ["feature"], [F.col("_at"), F.col("_kind")], F.col("_w"), F.col("_qb"), "_before").where("_kind != 1")
    upper, lower = (F.max(F.when(F.col("_kind") == kind, F.col("_before"))) for kind in (0, 2))
    return ends.groupBy("feature", "row").agg(F.abs(upper - lower).alias(f"n_{axis}"))


def _continuous(points: DataFrame, k: int) -> DataFrame:
    """Kraskov's estimate from the distance to the k-th neighbour in the plane of x and y."""
    placed = points.withColumn("features", F.array("x", "y"))
    near = knn_join(placed, placed, k, "row", "row", p=float("inf"), exclude_self=True, by=["feature"])
    radii = stored(near.where(F.col("rank") == k).select("feature", F.col("query_id").alias("row"), F.col("distance").alias("eps")), "radii")
    placed = stored(points.join(radii, ["feature", "row"], "left"), "placed")
    both = rows_within(placed, "x").join(rows_within(placed, "y"), ["feature", "row"])
    return both.groupBy("feature").agg((digamma_int(F.count("*")) + digamma_int(F.lit(k)) - F.avg(digamma_int(F.col("n_x")))
                                        - F.avg(digamma_int(F.col("n_y")))).alias("mi"), F.count("*").alias("n"))


def level_distances(points: DataFrame, k: int) -> DataFrame:
    """(feature, row, eps): distance in y to the k-th nearest other row of the same feature and level x.

    With fewer other rows it is the distance to the farthest. In the order of y, the k nearest
    rows are among the k before and the k after. Levels are sorted in ranges of y, so that a
    frequent one spreads over tasks; the rows at the ends of the ranges are then sorted together.
    """
    level = ["feature", "x"]

    def beside(window: Window) -> list[Column]:
        return [F.array(*[step("y", i).over(window) for i in range(1, k + 1)]) for step in (F.lag, F.lead)]

    ranges = quantile_bucket(points.select(*level, "row", "y"), ["feature"], "y")
    before, after = beside(Window.partitionBy(*level, "_qb").orderBy("y", "row"))
    inside = stored(ranges.select(*level, "row", "y", before.alias("before"), after.alias("after")), "ranges")
    starts, ends = F.col("before")[k - 1].isNull(), F.col("after")[k - 1].isNull()
    before, after = beside(Window.partitionBy(*level).orderBy("y", "row"))
    outer = inside.where(starts | ends).select(*level, "row", "y", F.when(starts, before).otherwise(F.col("before")).alias("before"),
                                               F.when(ends, after).otherwise(F.col("after")).alias("after"))
    others = F.filter(F.concat("before", "after"), lambda y: y.isNotNull())
    away = F.sort_array(F.transform(others, lambda y: F.abs(y - F.col("y"))))
    return (inside.where(~(starts | ends)).unionByName(outer).select("feature", "row", away.alias("away"))
            .select("feature", "row", F.get("away", F.least(F.lit(k), F.size("away")) - 1).alias("eps")))


def _discrete(points: DataFrame, k: int) -> DataFrame:
    """Ross's estimate from the distance in y to the k-th neighbour of the same level; single levels are left out."""
    levels = points.groupBy("feature", "x").agg(F.count("*").alias("n_level")).where("n_level > 1")
    points = stored(points.join(levels, ["feature", "x"]), "levels")
    placed = stored(points.join(level_distances(points, k), ["feature", "row"]), "placed")
    each = placed.join(rows_within(placed, "y"), ["feature", "row"])
    own = digamma_int(F.least(F.lit(k), F.col("n_level") - 1)) - digamma_int(F.col("n_level")) - digamma_int(F.col("n_y"))
    return each.groupBy("feature").agg((digamma_int(F.count("*")) + F.avg(own)).alias("mi"), F.count("*").alias("n"))


def mutual_information(df: DataFrame, label: str, continuous: Sequence[str], discrete: Sequence[str] = (), k: int = 3) -> DataFrame:
    """(feature, mi): mutual information in nats, at least 0, of each feature with the number ``label``.

    Continuous features and the label are standardised.  Rows with a null
    are left out for that feature; with no more than k left, mi is null.
    """
    numbers = [label, *continuous]
    scaled = df.select(*[StandardScaler(numbers).fit(df).column(c).alias(c) for c in numbers], *[col(c).cast("string").alias(c) for c in discrete])
    rows = stored(scaled.where(col(label).isNotNull()).withColumn("_row", F.monotonically_increasing_id()), "rows")
    found = None
    for features, kind, estimate in ((continuous, "double", _continuous), (discrete, "string", _discrete)):
        if features:
            points = melt(rows.withColumn("_y", col(label)), ["_row", "_y"], list(features), "feature", "x", kind)
            points = stored(points.where("x is not null").select("feature", F.col("_row").alias("row"), "x", F.col("_y").alias("y")), "points")
            found = estimate(points, k) if found is None else found.unionByName(estimate(points, k))
    names = df.sparkSession.createDataFrame([(c,) for c in [*continuous, *discrete]], "feature string")
    return names.join(found, "feature", "left").select("feature", F.when(F.col("n") > k, F.greatest("mi", F.lit(0.0))).alias("mi"))
