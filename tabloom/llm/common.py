"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.session import scratch_path


class Recent(dict):
    """Values by key, made when first asked for, of which only those in use are kept.

    Once there are more than ``size``, :meth:`trim` sets all aside. Those asked for again
    return, and the next time the others are forgotten. At most about twice ``size`` are held.
    """

    def __init__(self, size: int, make: Callable | None = None):
        super().__init__()
        self.size, self.make, self.aside = size, make, {}

    def __missing__(self, key):
        value = self[key] = self.aside[key] if key in self.aside else self.make(key)
        return value

    def trim(self) -> None:
        if len(self) > self.size:
            self.aside = dict(self)
            self.clear()


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and values such as row numbers can no longer change.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as (row, number) in a written table; numbers are unique."""
    return written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "rows")


def spread(*cols: Column | str, seed: int = 0) -> Column:
    """A non-negative long, evenly spread over 0..2**63, decided by the values alone."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 1)


def running_index(df: DataFrame, group: str, order: str, per_bucket: int = 20_000) -> DataFrame:
    """Add ``position``: the gapless index from 0 of each row in its ``group``, by ``order``.

    ``order`` holds values of :func:`spread`. Rows are numbered inside buckets of
    about ``per_bucket`` rows and shifted by the sizes of the buckets before them,
    so a group that holds most of the table is still numbered by many tasks.
    ``df`` is read three times and should be a written table.
    """
    buckets = max(1, math.ceil(df.count() / per_bucket))
    placed = df.withColumn("_bucket", F.floor(F.col(order) / F.lit(float(2**63)) * buckets))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy(group, "_bucket").agg(F.count("*").alias("_n"))
              .select(F.col(group).alias("_group"), F.col("_bucket").alias("_at"),
                      F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(group, "_bucket").orderBy(order)
    return (placed.withColumn("_rank", F.row_number().over(inside) - 1)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_at")))
            .withColumn("position", F.col("_start") + F.col("_rank"))
            .drop("_bucket", "_group", "_at", "_start", "_rank"))


def components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected ``links`` (a, b) as (node, component).

    Every node takes the smallest label among its neighbours and then its label's
    own label, until nothing changes; the component is its smallest node. Each round
    is a written table. Nodes without links are not listed.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component"))
    labels = written(labels, "labels")
    while True:
        seen = (edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("of"))
                .agg(F.min("component").alias("near")))
        lower = (labels.join(seen, labels.node == seen.of)
                 .select("node", F.col("component").alias("old"), F.least("component", "near").alias("to")))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("above"))
        labels = written(lower.join(roots, F.col("to") == F.col("root"), "left")
                         .select("node", "old", F.least("to", "above").alias("component")), "labels")
        if labels.where("old != component").isEmpty():
            return labels.select("node", "component")
        labels = labels.select("node", "component")
