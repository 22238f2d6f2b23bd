"""Profiling aggregates: summaries, missing values, cardinality, moments,
correlation, contingency tests, histograms, densities and box statistics.

All of them are hash aggregations with Spark's partial (map-side) step.
Many columns are handled by unpivoting to a long ``(column, value)`` table,
so the aggregation key is ``(group, column)`` and work spreads over tasks
instead of building thousands of expressions in one wide aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.functions.columns import col, fit_scalars, safe_div
from tabloom.functions.distributions import chi2_pvalue
from tabloom.operators.grouping import top_n_per_group
from tabloom.operators.reshape import melt
from tabloom.session import stored

NUMERIC_TYPES = (T.DoubleType, T.FloatType, T.LongType, T.IntegerType, T.ShortType, T.DecimalType)


def columns_of_type(df: DataFrame, kind: str) -> list[str]:
    """Numeric or string column names, by the dtype rule used throughout."""
    if kind == "numeric":
        return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    if kind == "string":
        return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    raise ValueError(kind)


def describe(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    Quartiles are exact (linear interpolation between order statistics).
    """
    long = melt(df, list(by), list(cols), "column", "value")
    v = F.col("value")
    return long.groupBy(*[col(b) for b in by], "column").agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.when(F.count(v) >= 2, F.stddev_samp(v)).alias("std"),
        F.min(v).alias("min"),
        F.percentile(v, 0.25).alias("q25"),
        F.percentile(v, 0.5).alias("q50"),
        F.percentile(v, 0.75).alias("q75"),
        F.max(v).alias("max"),
    )


def missing_profile(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Null count and share per column, optionally per group."""
    aggs = []
    for c in cols:
        aggs.append(F.sum(col(c).isNull().cast("long")).alias(c))
    wide = df.groupBy(*[col(b) for b in by]).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    long = wide.unpivot([*by, "rows"], list(cols), "column", "nulls")
    return long.select(*[col(b) for b in by], "column", "rows", "nulls",
                       (F.col("nulls") / F.col("rows")).alias("null_share"),
                       (F.col("nulls") == F.col("rows")).alias("all_null"))


def value_counts(df: DataFrame, column: str, normalize: bool = True) -> DataFrame:
    """Frequency of each value (null is its own value) and its share."""
    counts = df.groupBy(col(column)).agg(F.count(F.lit(1)).alias("count"))
    if not normalize:
        return counts
    total = fit_scalars(df, F.count(F.lit(1)).alias("n"))["n"]
    return counts.select(col(column), "count", (F.col("count") / F.lit(total)).alias("share"))


def cardinality(df: DataFrame, cols: Sequence[str], id_col: str, examples: int = 5) -> DataFrame:
    """Distinct non-null count, first few levels by smallest id, singletons."""
    long = melt(df, [id_col], list(cols), "column", "value", "string")
    levels = (long.filter(F.col("value").isNotNull())
              .groupBy("column", "value")
              .agg(F.min(col(id_col)).alias("_first"), F.count(F.lit(1)).alias("_n")))
    stats = levels.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"),
                                         F.sum((F.col("_n") == 1).cast("long")).alias("singletons"))
    first = top_n_per_group(levels, ["column"], [F.col("_first"), F.col("value")], examples,
                            salt_cols=["value"])
    ex = first.groupBy("column").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "value"))), lambda s: s["value"])
        .alias("examples"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (names.join(stats, "column", "left").join(ex, "column", "left")
            .select("column", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct"),
                    F.coalesce("examples", F.array().cast("array<string>")).alias("examples"),
                    F.coalesce("singletons", F.lit(0)).cast("long").alias("singletons")))


def skewness(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Plain g1 = m3 / m2^1.5 and the bias-corrected G1 per column."""
    long = melt(df, [], list(cols), "column", "value")
    v = F.col("value")
    moments = long.groupBy("column").agg(F.count(v).alias("n"), F.avg(v).alias("_mean"))
    centred = long.join(F.broadcast(moments), "column").withColumn("_d", v - F.col("_mean"))
    sums = centred.groupBy("column", "n").agg(F.avg(F.col("_d") ** 2).alias("_m2"),
                                              F.avg(F.col("_d") ** 3).alias("_m3"))
    ok = (F.col("_m2") > 0) & (F.col("n") >= 3)
    g1 = F.when(ok, F.col("_m3") / F.pow(F.col("_m2"), 1.5))
    n = F.col("n").cast("double")
    return sums.select("column", "n", g1.alias("skew_plain"),
                       (g1 * F.sqrt(n * (n - 1)) / (n - 2)).alias("skew"))


def correlation_pairs(df: DataFrame, cols: Sequence[str], both_orders: bool = True) -> DataFrame:
    """Pearson r of each column pair over rows where both are present.

    One aggregate of co-moments; r is NULL when either variance is zero.
    """
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    for i, (a, b) in enumerate(pairs):
        x, y = col(a).cast("double"), col(b).cast("double")
        aggs += [F.regr_sxy(y, x).alias(f"sxy{i}"), F.regr_sxx(y, x).alias(f"sxx{i}"),
                 F.regr_syy(y, x).alias(f"syy{i}")]
    row = df.agg(*aggs)
    recs = []
    for i, (a, b) in enumerate(pairs):
        den = F.col(f"sxx{i}") * F.col(f"syy{i}")
        r = F.when(den > 0, F.least(F.lit(1.0), F.greatest(F.lit(-1.0),
                                                           F.col(f"sxy{i}") / F.sqrt(den))))
        recs.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
        if both_orders:
            recs.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), r.alias("r")))
    out = row.select(F.explode(F.array(*recs)).alias("p")).select("p.*")
    return out.withColumn("abs_r", F.abs("r"))


def _pair_cells(df: DataFrame, cols: Sequence[str], null_as_level: bool = False) -> DataFrame:
    """Observed counts per (pair, level_a, level_b), rows with a null left out."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    structs = []
    for i, (a, b) in enumerate(pairs):
        va, vb = col(a).cast("string"), col(b).cast("string")
        structs.append(F.when(va.isNotNull() & vb.isNotNull(), F.struct(F.lit(i).alias("pair"), va.alias("va"), vb.alias("vb"))))
    # Every row is counted once for each pair, so the pairs are named only after the count.
    counts = (df.select(F.explode(F.array(*structs)).alias("c")).where("c is not null")
              .groupBy("c.pair", "c.va", "c.vb").agg(F.count(F.lit(1)).alias("o")))
    names = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in pairs])
    return counts.withColumn("_pair", names[F.col("pair")]).select("_pair.a", "_pair.b", "va", "vb", "o")


def chi_square_pairs(df: DataFrame, cols: Sequence[str], yates: bool = True) -> DataFrame:
    """Pearson chi-square of independence for each unordered column pair.

    Empty cells count without being materialised: their share of the
    statistic follows from the margins, so a pair of high-cardinality columns
    never expands to its full r x k grid.
    """
    cells = stored(_pair_cells(df, cols), "pair-cells")  # the margins read them again, and each row is in every pair
    ra = cells.groupBy("a", "b", "va").agg(F.sum("o").alias("ri"))
    cb = cells.groupBy("a", "b", "vb").agg(F.sum("o").alias("cj"))
    per_pair_r = ra.groupBy("a", "b").agg(F.count(F.lit(1)).alias("r"), F.sum("ri").alias("n"),
                                          F.sum(1.0 / F.col("ri")).alias("inv_r"))
    per_pair_c = cb.groupBy("a", "b").agg(F.count(F.lit(1)).alias("k"),
                                          F.sum(1.0 / F.col("cj")).alias("inv_c"))
    margins = per_pair_r.join(per_pair_c, ["a", "b"])
    dof = (F.col("r") - 1) * (F.col("k") - 1)
    c = F.when(F.lit(yates) & (dof == 1), F.lit(0.5)).otherwise(F.lit(0.0))
    joined = (cells.join(ra, ["a", "b", "va"]).join(cb, ["a", "b", "vb"])
              .join(margins.select("a", "b", "n", "r", "k"), ["a", "b"]))
    e = F.col("ri") * F.col("cj") / F.col("n")
    joined = joined.withColumn("_c", c).withColumn("_e", e)
    filled = joined.groupBy("a", "b").agg(
        F.sum((F.pow(F.abs(F.col("o") - F.col("_e")) - F.col("_c"), 2)
               - F.pow(F.col("_e") - F.col("_c"), 2)) / F.col("_e")).alias("_nonempty"))
    out = margins.join(filled, ["a", "b"]).withColumn("_c", c)
    chi2 = (F.col("_nonempty") + F.col("n") - 2 * F.col("_c") * F.col("r") * F.col("k")
            + F.col("_c") ** 2 * F.col("n") * F.col("inv_r") * F.col("inv_c"))
    m = F.least(F.col("r"), F.col("k")) - 1
    out = out.select("a", "b", F.col("n").cast("long").alias("n"),
                     F.greatest(chi2, F.lit(0.0)).alias("chi2"), dof.cast("int").alias("dof"), m.alias("_m"))
    return out.select("a", "b", "n", "chi2", "dof",
                      chi2_pvalue(F.col("chi2"), F.col("dof")).alias("p_value"),
                      F.when((F.col("n") > 0) & (F.col("_m") > 0),
                             F.sqrt(F.col("chi2") / (F.col("n") * F.col("_m")))).alias("cramers_v"))


def all_pairs(cols: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]


def mutual_info_discrete(df: DataFrame, cols: Sequence[str], label: str) -> DataFrame:
    """Mutual information in nats of each column with the label; null is a level."""
    long = melt(df, [label], list(cols), "column", "level", "string")
    # Null is a level of its own: key levels so that null joins like a value.
    long = long.withColumn("level", F.coalesce(F.concat(F.lit("="), F.col("level")), F.lit("~")))
    n = F.lit(fit_scalars(df, F.count(F.lit(1)).alias("n"))["n"]).cast("double")
    joint = long.groupBy("column", "level", col(label).alias("_y")).agg(F.count(F.lit(1)).alias("nxy"))
    px = joint.groupBy("column", "level").agg(F.sum("nxy").alias("nx"))
    py = df.groupBy(col(label).alias("_y")).agg(F.count(F.lit(1)).alias("ny"))
    py = py.withColumn("_yk", F.coalesce(F.col("_y").cast("string"), F.lit("~")))
    terms = (joint.withColumn("_yk", F.coalesce(F.col("_y").cast("string"), F.lit("~")))
             .join(px, ["column", "level"], "inner").join(F.broadcast(py.drop("_y")), "_yk"))
    t = (F.col("nxy") / n) * F.log(F.col("nxy") * n / (F.col("nx") * F.col("ny")))
    mi = terms.groupBy("column").agg(F.sum(t).alias("mi"))
    levels = px.groupBy("column").agg(F.count(F.lit(1)).alias("levels"))
    return levels.join(mi, "column").select("column", "levels", F.greatest("mi", F.lit(0.0)).alias("mi"))


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Equal-width counts from each column's minimum to its maximum.

    Bin i covers [lower, upper); the last bin also holds the maximum; a
    constant column puts everything in bin 1.  Empty bins are rows.
    """
    long = melt(df, [], list(cols), "column", "value").filter(F.col("value").isNotNull())
    rng = long.groupBy("column").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    v = F.col("value")
    width = (F.col("hi") - F.col("lo")) / bins
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((v - F.col("lo")) / (F.col("hi") - F.col("lo")) * bins) + 1, F.lit(bins)))
    # Division rounds: a value on an edge belongs where the returned edges put it.
    shift = (F.when((F.col("bin") < bins) & (v >= F.col("lo") + F.col("bin") * width), 1)
             .when((F.col("bin") > 1) & (v < F.col("lo") + (F.col("bin") - 1) * width), -1).otherwise(0))
    counts = (long.join(F.broadcast(rng), "column").withColumn("bin", b.cast("int"))
              .withColumn("bin", F.when(F.col("hi") == F.col("lo"), F.col("bin")).otherwise(F.col("bin") + shift).cast("int"))
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = rng.select("column", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    grid = grid.filter((F.col("hi") != F.col("lo")) | (F.col("bin") == 1))
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width)
    upper = F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(
        F.when(F.col("bin") == bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width))
    return (grid.join(counts, ["column", "bin"], "left")
            .select("column", F.col("bin").cast("int").alias("bin"), lower.alias("lower"),
                    upper.alias("upper"), F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def kernel_density(df: DataFrame, cols: Sequence[str], points: int = 100) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth s * n^(-1/5) on a grid.

    Each value is expanded to the fixed grid inside its task and the kernel
    sums are partially aggregated, so the shuffle holds grid-sized rows.
    """
    long = melt(df, [], list(cols), "column", "value").filter(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(F.count("value").alias("n"), F.stddev_samp("value").alias("s"),
                                       F.min("value").alias("lo"), F.max("value").alias("hi"))
    stats = stats.withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), -0.2))
    expanded = (long.join(F.broadcast(stats), "column")
                .select("column", "value", "lo", "hi", "h",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j")))
    g = F.col("lo") + F.col("j") * (F.col("hi") - F.col("lo")) / (points - 1)
    k = F.exp(-F.pow((g - F.col("value")) / F.col("h"), 2) / 2) / (F.col("h") * math.sqrt(2 * math.pi))
    return (expanded.groupBy("column", "j").agg(F.first(g).alias("x"), F.avg(k).alias("density"),
                                                 F.first("h").alias("bandwidth"))
            .select("column", F.col("j").cast("int").alias("j"), "x", "density", "bandwidth"))


def box_stats(df: DataFrame, keys: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Quartiles, Tukey whiskers and outlier count per group."""
    v = col(value)
    q = df.groupBy(*[col(c) for c in keys]).agg(
        F.count(v).alias("n"), F.percentile(v, 0.25).alias("q1"), F.percentile(v, 0.5).alias("median"),
        F.percentile(v, 0.75).alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - k * F.col("iqr")
    hi = F.col("q3") + k * F.col("iqr")
    tails = df.join(q.select(*keys, lo.alias("_lo"), hi.alias("_hi")), list(keys)).groupBy(
        *[col(c) for c in keys]).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.sum(((v < F.col("_lo")) | (v > F.col("_hi"))).cast("long")).alias("outliers"))
    return q.join(tails, list(keys))


def trend_fit(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Least-squares line and quadratic of y on x per group, with R-squared.

    The quadratic is solved from per-group power sums (Cramer's rule on the
    3x3 normal equations), with x centred on its group mean for stability.
    """
    keys = [col(c) for c in by]
    xs, ys = col(x).cast("double"), col(y).cast("double")
    base = df.select(*keys, xs.alias("_x"), ys.alias("_y")).filter(
        F.col("_x").isNotNull() & F.col("_y").isNotNull())
    means = base.groupBy(*[F.col(c) for c in by]).agg(F.avg("_x").alias("_mx"))
    c = base.join(means, list(by)).withColumn("_u", F.col("_x") - F.col("_mx"))
    u, yy = F.col("_u"), F.col("_y")
    s = c.groupBy(*[F.col(k) for k in by], "_mx").agg(
        F.count(F.lit(1)).alias("n"), F.sum(u).alias("s1"), F.sum(u * u).alias("s2"),
        F.sum(u * u * u).alias("s3"), F.sum(u * u * u * u).alias("s4"), F.sum(yy).alias("t0"),
        F.sum(u * yy).alias("t1"), F.sum(u * u * yy).alias("t2"), F.sum(yy * yy).alias("tyy"),
        F.regr_slope(yy, F.col("_x")).alias("slope"), F.regr_intercept(yy, F.col("_x")).alias("intercept"),
        F.regr_r2(yy, F.col("_x")).alias("r2_linear"))
    n, s1, s2, s3, s4 = (F.col(k) for k in ("n", "s1", "s2", "s3", "s4"))
    t0, t1, t2 = F.col("t0"), F.col("t1"), F.col("t2")

    def det3(a, b, cc, d, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g) + cc * (d * h - e * g)

    det = det3(n, s1, s2, s1, s2, s3, s2, s3, s4)
    b0 = safe_div(det3(t0, s1, s2, t1, s2, s3, t2, s3, s4), det)
    b1 = safe_div(det3(n, t0, s2, s1, t1, s3, s2, t2, s4), det)
    b2 = safe_div(det3(n, s1, t0, s1, s2, t1, s2, s3, t2), det)
    s = s.select("*", b0.alias("b0"), b1.alias("b1"), b2.alias("b2"))
    mx = F.col("_mx")
    # Back from the centred variable u = x - mx to x.
    c0 = F.col("b0") - F.col("b1") * mx + F.col("b2") * mx * mx
    c1 = F.col("b1") - 2 * F.col("b2") * mx
    sst = F.col("tyy") - F.col("t0") * F.col("t0") / F.col("n")
    ssr = (F.col("tyy") - F.col("b0") * t0 - F.col("b1") * t1 - F.col("b2") * t2)
    return s.select(*[F.col(k) for k in by], F.col("n").cast("long").alias("n"), "slope", "intercept",
                    c0.alias("c0"), c1.alias("c1"), F.col("b2").alias("c2"),
                    F.when(F.col("r2_linear").isNotNull(), F.col("r2_linear")).alias("r2_linear"),
                    safe_div(sst - ssr, sst).alias("r2_quadratic"))


def duplicate_rows(df: DataFrame) -> int:
    """Number of rows that repeat an earlier, exactly equal row.

    One aggregate over the distinct-row counts: every group of k equal rows
    contributes k - 1.
    """
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("_k"))
    return int(fit_scalars(groups, F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).alias("r"))["r"])
