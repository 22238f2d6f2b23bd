"""Exact quantiles from counts over value ranges.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer.  Here equal values are counted first, the counts are
dealt to ranges of about equal size, and the totals of the ranges tell which of
them hold a quantile.  Only these are sorted, and running counts give their
values the ranks.  So one huge group, or hundreds of columns at once, spread over
all tasks, and each sort can spill.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import col
from tabloom.operators.grouping import quantile_bucket
from tabloom.operators.reshape import melt
from tabloom.session import stored


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    out: str = "quantiles", weight: str | None = None) -> DataFrame:
    """(keys..., ``out``): an array with the quantile of ``value`` for each of ``probs``.

    Quantiles interpolate linearly between neighbouring values.  Nulls don't
    count, and a group without other values has no row.  Keys are not null.
    With ``weight``, a column of counts, each row stands for that many equal rows.
    """
    keys = list(keys)
    rows = F.lit(1) if weight is None else col(weight)
    counts = stored(df.select(*[col(k) for k in keys], col(value).cast("double").alias("_x"), rows.cast("long").alias("_n"))
                    .where("_x is not null").groupBy(*keys, "_x").agg(F.sum("_n").alias("_n")), "counts")

    def place(prob: Column) -> Column:
        return prob * F.col("_last")

    def wanted(before: str, n: str) -> Column:
        """The quantiles that need one of the ``n`` ranks from ``before`` on: each lies on one rank or between two."""
        asked = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
        return F.filter(asked, lambda q: (F.floor(place(q["p"])) < F.col(before) + F.col(n)) & (F.ceil(place(q["p"])) >= F.col(before)))

    dealt = quantile_bucket(counts, keys, "_x")
    group, ranges = Window.partitionBy(*keys), dealt.groupBy(*keys, "_qb").agg(F.sum("_n").alias("_size"))
    ranges = ranges.select(*keys, "_qb", "_size", (F.sum("_size").over(group) - 1).alias("_last"),
                           (F.sum("_size").over(group.orderBy("_qb")) - F.col("_size")).alias("_start"))
    ranges = ranges.where(F.size(wanted("_start", "_size")) > 0).drop("_size")
    inside = Window.partitionBy(*keys, "_qb").orderBy("_x")
    ranked = dealt.join(ranges, [*keys, "_qb"]).withColumn("_before", F.col("_start") + F.sum("_n").over(inside) - F.col("_n"))
    ends = ranked.select(*keys, "_x", "_last", F.explode(wanted("_before", "_n")).alias("_q"))
    low, share = F.min("_x"), place(F.col("_q.p")) - F.floor(place(F.col("_q.p")))
    each = ends.groupBy(*keys, "_q").agg((low + (F.max("_x") - low) * F.first(share)).alias("_v"))
    inner = F.array_sort(F.collect_list(F.struct("_q.i", "_v")))  # one entry for each of probs
    found = each.groupBy(*keys).agg(F.transform(inner, lambda e: e["_v"]).alias(out))
    return stored(found if keys else found.where(F.size(out) > 0), "quantiles")  # small, and often read more than once


def column_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """The quantiles of each column, all columns in one pass; nulls for a column without values."""
    found = group_quantiles(melt(df, [], list(columns), "column", "value"), ["column"], "value", probs)
    return {c: [None] * len(probs) for c in columns} | {r["column"]: r["quantiles"] for r in found.collect()}


def exact_quantile(df: DataFrame, column: str, q: float) -> float | None:
    """Quantile q with linear interpolation between order statistics."""
    return column_quantiles(df, [column], [q])[column][0]
