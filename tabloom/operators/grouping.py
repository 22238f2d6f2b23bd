"""Skew-safe grouping helpers.

A hot key may hold a large share of all rows, so per-group rankings are
done in two steps: first inside (key, salt) buckets, which spreads a hot key
over many tasks, then over the few survivors of each bucket.  Global ranks
inside a class use salted buckets plus a small table of bucket offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import col

DEFAULT_SALT_BUCKETS = 32


def _salt(df: DataFrame, salt_cols: Sequence[str] | None, buckets: int) -> Column:
    cols = [col(c) for c in (salt_cols or df.columns)]
    return F.pmod(F.xxhash64(*cols), F.lit(buckets))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank", salt_cols: Sequence[str] | None = None,
                    buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """The first ``n`` rows of each group by ``order``, with a 1-based rank.

    ``order`` must be a total order (end it with a unique column) so the
    result does not depend on partitioning.
    """
    key_cols = [col(k) for k in keys]
    salted = df.withColumn("_salt", _salt(df, salt_cols, buckets))
    w1 = Window.partitionBy(*key_cols, F.col("_salt")).orderBy(*order)
    stage1 = salted.withColumn("_r1", F.row_number().over(w1)).filter(F.col("_r1") <= n)
    w2 = Window.partitionBy(*key_cols).orderBy(*order)
    return (stage1.withColumn(rank_col, F.row_number().over(w2)).filter(F.col(rank_col) <= n)
            .drop("_salt", "_r1"))


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str = "_rank",
                buckets: int = DEFAULT_SALT_BUCKETS, salt: Column | None = None) -> DataFrame:
    """Exact 0-based position of each row inside its group under ``order``.

    Rows are spread over ``buckets`` salted buckets per group, ranked inside
    each bucket, and shifted by the sizes of earlier buckets (a table of at
    most groups x buckets rows).  The first element of ``order`` should be
    the column the salt is derived from when ``salt`` is not given, so
    ranks follow ``order`` globally: the salt is a range bucket of it.
    """
    key_cols = [col(k) for k in keys]
    bucket = salt if salt is not None else F.lit(0)
    staged = df.withColumn("_bucket", bucket)
    w = Window.partitionBy(*key_cols, F.col("_bucket")).orderBy(*order)
    local = staged.withColumn("_local", F.row_number().over(w) - 1)
    sizes = staged.groupBy(*key_cols, F.col("_bucket")).agg(F.count(F.lit(1)).alias("_size"))
    wo = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(wo), F.lit(0))).drop("_size")
    joined = local.join(offsets, [*keys, "_bucket"], "left")
    return joined.select(*[col(c) for c in df.columns],
                         (F.col("_offset") + F.col("_local")).cast("long").alias(rank_col))


def cumulative_before(df: DataFrame, keys: Sequence[str], order: Sequence[Column], weight: Column,
                      salt: Column, out_col: str = "_before") -> DataFrame:
    """Sum of ``weight`` over the rows that come earlier in the group.

    ``salt`` must be an order-preserving bucket of the leading order column,
    so a hot group is spread over its buckets; a small table of per-bucket
    totals supplies the offsets.
    """
    key_cols = [col(k) for k in keys]
    staged = df.withColumn("_bucket", salt).withColumn("_w", weight)
    w = Window.partitionBy(*key_cols, F.col("_bucket")).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = staged.withColumn("_local", F.coalesce(F.sum("_w").over(w), F.lit(0)))
    sizes = staged.groupBy(*key_cols, F.col("_bucket")).agg(F.sum("_w").alias("_size"))
    wo = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(wo), F.lit(0))).drop("_size")
    joined = local.join(offsets, [*keys, "_bucket"], "left")
    return joined.select(*[col(c) for c in df.columns], (F.col("_offset") + F.col("_local")).alias(out_col))


def quantile_bucket(df: DataFrame, keys: Sequence[str], value: str, buckets: int = DEFAULT_SALT_BUCKETS
                    ) -> DataFrame:
    """Add ``_qb``: an order-preserving bucket of ``value`` inside its group,
    cut at approximate quantiles (a table of at most groups x buckets numbers)."""
    probs = [i / buckets for i in range(1, buckets)]
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    bounds = df.groupBy(*[col(k) for k in keys]).agg(
        F.percentile_approx(col(value), probs, 1000).alias("_bounds"))
    j = df.join(bounds, list(keys), "left")
    if keys == ["_all"]:
        j = j.drop("_all")
    qb = F.size(F.filter(F.col("_bounds"), lambda b: b < col(value)))
    return j.withColumn("_qb", qb).drop("_bounds")


def unit_bucket(u: Column, buckets: int = DEFAULT_SALT_BUCKETS) -> Column:
    """Range bucket of a value in [0, 1), order-preserving."""
    return F.least(F.floor(u * buckets), F.lit(buckets - 1)).cast("int")
