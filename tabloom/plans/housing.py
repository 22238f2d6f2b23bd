"""Census blocks (``housing_blocks``): derived features, z-score screens,
scalers, reshaping, polynomial terms, least squares, principal components
and feature-scoring consensus."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import clip, col, count_true, fit_scalars, safe_div, safe_log
from tabloom.operators import profile
from tabloom.operators.grouping import cumulative_before, quantile_bucket
from tabloom.operators.information import mutual_information
from tabloom.operators.linear import LinearRegression
from tabloom.operators.reshape import melt
from tabloom.operators.scale import RobustScaler, StandardScaler
from tabloom.sources import read_table

TABLE = "housing_blocks"
FEATURES = ["MedInc", "HouseAge", "AveRooms", "AveBedrms", "Population", "AveOccup", "Latitude", "Longitude"]
LABEL = "MedHouseVal"


def load(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def housing_derived_features(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    measured = ["MedInc", "HouseAge", "AveRooms", "AveBedrms", "Population", "AveOccup"]
    s = fit_scalars(df, F.max("HouseAge").alias("max_age"), *[F.avg(c).alias(c) for c in measured])
    return df.select(
        "block_id",
        safe_div(F.col("AveRooms"), F.col("AveOccup")).alias("rooms_per_person"),
        safe_div(F.col("AveBedrms"), F.col("AveRooms")).alias("bedroom_share"),
        safe_log(F.col("Population")).alias("log_population"),
        safe_log(1 + F.col("AveOccup")).alias("log1p_occupancy"),
        (F.lit(s["max_age"]) - F.col("HouseAge")).cast("double").alias("age_gap"),
        count_true([F.col(c) > F.lit(s[c]) for c in measured]).alias("above_mean"),
        clip(F.col(LABEL), 0.5, 5.0).alias("value_capped"))


DERIVED_FEATURES_SQL = """
SELECT block_id,
  CASE WHEN AveOccup <> 0 THEN AveRooms / AveOccup END AS rooms_per_person,
  CASE WHEN AveRooms <> 0 THEN AveBedrms / AveRooms END AS bedroom_share,
  CASE WHEN Population > 0 THEN ln(Population) END AS log_population,
  CASE WHEN 1 + AveOccup > 0 THEN ln(1 + AveOccup) END AS log1p_occupancy,
  CAST((SELECT max(HouseAge) FROM housing_blocks) - HouseAge AS DOUBLE) AS age_gap,
  CAST((MedInc > (SELECT avg(MedInc) FROM housing_blocks))::INT + (HouseAge > (SELECT avg(HouseAge) FROM housing_blocks))::INT
     + (AveRooms > (SELECT avg(AveRooms) FROM housing_blocks))::INT + (AveBedrms > (SELECT avg(AveBedrms) FROM housing_blocks))::INT
     + (Population > (SELECT avg(Population) FROM housing_blocks))::INT + (AveOccup > (SELECT avg(AveOccup) FROM housing_blocks))::INT
     AS INTEGER) AS above_mean,
  least(greatest(MedHouseVal, 0.5), 5.0) AS value_capped
FROM housing_blocks
"""


def zscores(df: DataFrame, cols: list[str]) -> dict[str, F.Column]:
    """Whole-table z-score expressions (population std; constant columns give null)."""
    s = fit_scalars(df, *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols])
    return {c: safe_div(col(c) - F.lit(s[f"m_{c}"]), F.lit(s[f"s_{c}"])) for c in cols}


def housing_zscore_screens(spark: SparkSession, root: str, limit: float = 3.0, share: float = 0.2) -> DataFrame:
    df = load(spark, root)
    z = zscores(df, FEATURES)
    absz = [F.abs(e) for e in z.values()]
    n_ext = count_true([a >= limit for a in absz])
    return df.select("block_id", F.greatest(*absz).alias("max_abs_z"), n_ext.alias("n_extreme"),
                     (n_ext == 0).alias("keep_strict"), (~(n_ext / len(FEATURES) > share)).alias("keep_share"))


def _z_sql(c):
    return f"abs(({c} - (SELECT avg({c}) FROM housing_blocks)) / (SELECT stddev_pop({c}) FROM housing_blocks))"


ZSCORE_SCREENS_SQL = f"""
SELECT block_id, greatest({", ".join(_z_sql(c) for c in FEATURES)}) AS max_abs_z,
  CAST({" + ".join(f"({_z_sql(c)} >= 3)::INT" for c in FEATURES)} AS INTEGER) AS n_extreme,
  ({" + ".join(f"({_z_sql(c)} >= 3)::INT" for c in FEATURES)}) = 0 AS keep_strict,
  NOT (({" + ".join(f"({_z_sql(c)} >= 3)::INT" for c in FEATURES)}) / 8.0 > 0.2) AS keep_share
FROM housing_blocks
"""


def housing_scaled_features(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    std = StandardScaler(FEATURES).fit(df)
    rob = RobustScaler(FEATURES).fit(df)
    recs = [F.struct(F.lit(c).alias("feature"), std.column(c).alias("standard"), rob.column(c).alias("robust"))
            for c in FEATURES]
    return df.select("block_id", F.explode(F.array(*recs)).alias("r")).select("block_id", "r.*")


SCALED_FEATURES_SQL = "\nUNION ALL\n".join(
    f"""SELECT block_id, '{c}' AS feature,
  ({c} - (SELECT avg({c}) FROM housing_blocks)) / (SELECT CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END FROM housing_blocks) AS standard,
  ({c} - (SELECT quantile_cont({c}, 0.5) FROM housing_blocks)) /
    (SELECT CASE WHEN quantile_cont({c}, 0.75) = quantile_cont({c}, 0.25) THEN 1 ELSE quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) END FROM housing_blocks) AS robust
FROM housing_blocks""" for c in FEATURES)


def housing_long_format(spark: SparkSession, root: str) -> DataFrame:
    return melt(load(spark, root), ["block_id"], FEATURES + [LABEL], "variable", "value")


LONG_FORMAT_SQL = "\nUNION ALL\n".join(
    f"SELECT block_id, '{c}' AS variable, CAST({c} AS DOUBLE) AS value FROM housing_blocks"
    for c in FEATURES + [LABEL])


def polynomial_terms(cols: list[str]) -> list[tuple[str, F.Column]]:
    """Degree-2 terms in the order 1, linear terms, then products i <= j."""
    terms = [("1", F.lit(1.0))] + [(c, col(c).cast("double")) for c in cols]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            name = f"{a}^2" if a == b else f"{a}*{b}"
            terms.append((name, col(a).cast("double") * col(b).cast("double")))
    return terms


def housing_polynomial_terms(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    recs = [F.struct(F.lit(i).alias("position"), F.lit(n).alias("term"), e.alias("value"))
            for i, (n, e) in enumerate(polynomial_terms(FEATURES))]
    return df.select("block_id", F.explode(F.array(*recs)).alias("r")).select(
        "block_id", "r.position", "r.term", "r.value")


def _poly_sql():
    parts = ["SELECT block_id, 0 AS position, '1' AS term, 1.0::DOUBLE AS value FROM housing_blocks"]
    pos = 1
    for c in FEATURES:
        parts.append(f"SELECT block_id, {pos} AS position, '{c}' AS term, CAST({c} AS DOUBLE) AS value FROM housing_blocks")
        pos += 1
    for i, a in enumerate(FEATURES):
        for b in FEATURES[i:]:
            name = f"{a}^2" if a == b else f"{a}*{b}"
            parts.append(f"SELECT block_id, {pos} AS position, '{name}' AS term, {a} * {b} AS value FROM housing_blocks")
            pos += 1
    return "\nUNION ALL\n".join(parts)


POLYNOMIAL_TERMS_SQL = _poly_sql()


def housing_linear_coefficients(spark: SparkSession, root: str) -> DataFrame:
    model = LinearRegression(FEATURES, LABEL).fit(load(spark, root))
    return spark.createDataFrame(model.terms(), "term string, coefficient double")


def standardised_covariance(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Covariance (divisor n - 1) of the columns after centring and dividing
    by population std, from one aggregate of co-moments."""
    aggs = [F.stddev_pop(c).alias(f"s_{c}") for c in cols] + [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs.append(F.covar_samp(col(a), col(b)).alias(f"c_{a}_{b}"))
    r = fit_scalars(df, *aggs)
    p = len(cols)
    cov = np.zeros((p, p))
    for i, a in enumerate(cols):
        for j, b in enumerate(cols[i:], start=i):
            sa, sb = r[f"s_{a}"] or 1.0, r[f"s_{b}"] or 1.0
            cov[i, j] = cov[j, i] = (r[f"c_{a}_{b}"] or 0.0) / (sa * sb)
    return cov


def principal_components(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit loadings with the largest-magnitude
    entry positive."""
    vals, vecs = np.linalg.eigh(standardised_covariance(df, cols))
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for k in range(vecs.shape[1]):
        if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
            vecs[:, k] = -vecs[:, k]
    return vals, vecs


def components_needed(ratios: np.ndarray, target: float) -> int:
    """Smallest count whose cumulative explained share reaches the target."""
    cum = np.cumsum(ratios)
    return int(np.searchsorted(cum, target - 1e-12) + 1)


def housing_pca_variance(spark: SparkSession, root: str, target: float = 0.85) -> DataFrame:
    vals, vecs = principal_components(load(spark, root), FEATURES)
    ratio = vals / vals.sum()
    cum = np.cumsum(ratio)
    m = components_needed(ratio, target)
    rows = [(k + 1, float(vals[k]), float(ratio[k]), float(cum[k]), [float(x) for x in vecs[:, k]], k + 1 <= m)
            for k in range(len(vals))]
    return spark.createDataFrame(rows, "component int, explained_variance double, ratio double, "
                                       "cumulative double, loadings array<double>, needed boolean")


def average_ranks(df: DataFrame, keys: list[str], value: str, out: str = "avg_rank") -> DataFrame:
    """1-based ranks with ties averaged, per group, over distinct values.

    Distinct values are counted first (pre-aggregation), then a salted
    running count gives each value the number of rows below it.
    """
    counts = df.groupBy(*[col(k) for k in keys], col(value)).agg(F.count(F.lit(1)).alias("_cnt"))
    counts = quantile_bucket(counts, keys, value)
    ranked = cumulative_before(counts, keys, [col(value)], F.col("_cnt"), F.col("_qb"), "_below")
    return ranked.select(*keys, value, (F.col("_below") + (F.col("_cnt") + 1) / 2.0).alias(out))


def housing_feature_consensus(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    pearson = {r["b"]: r["abs_r"] for r in profile.correlation_pairs(df, [LABEL] + FEATURES, both_orders=False)
               .filter(F.col("a") == LABEL).collect()}
    long = melt(df, ["block_id"], FEATURES + [LABEL], "column", "value")
    ranks = average_ranks(long, ["column"], "value")
    ranked = long.join(ranks, ["column", "value"]).groupBy("block_id").pivot("column", FEATURES + [LABEL]).agg(
        F.first("avg_rank"))
    spearman = {r["b"]: r["abs_r"] for r in profile.correlation_pairs(ranked, [LABEL] + FEATURES, both_orders=False)
                .filter(F.col("a") == LABEL).collect()}
    quad_in = melt(df, [LABEL], FEATURES, "feature", "x")
    quad = {r["feature"]: r["r2_quadratic"] for r in profile.trend_fit(quad_in, "x", LABEL, ["feature"]).collect()}
    rows = [(f, pearson.get(f), spearman.get(f), quad.get(f)) for f in FEATURES]
    scores = spark.createDataFrame(rows, "feature string, pearson double, spearman double, quad_r2 double")
    # The scoring table has one row per feature, so these windows span eight rows.
    n = float(len(FEATURES))
    out = scores
    for m in ("pearson", "spearman", "quad_r2"):
        w_rank = Window.orderBy(F.col(m))
        w_tie = Window.partitionBy(F.col(m))
        out = out.withColumn(f"_{m}", (F.rank().over(w_rank) + (F.count(F.lit(1)).over(w_tie) - 1) / 2.0) / n)
    out = out.withColumn("consensus", (F.col("_pearson") + F.col("_spearman") + F.col("_quad_r2")) / 3)
    w = Window.orderBy(F.col("consensus").desc(), F.col("feature"))
    return out.select("feature", "pearson", "spearman", "quad_r2", "consensus",
                      F.row_number().over(w).cast("int").alias("rank"))


def standardised_features(df: DataFrame) -> DataFrame:
    from tabloom.operators.neighbors import features_array
    scaler = StandardScaler(FEATURES).fit(df)
    return df.withColumn("features", features_array([scaler.column(c) for c in FEATURES]))


def housing_local_outlier_factor(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """LOF over the k nearest other blocks in standardised feature space."""
    from tabloom.operators.neighbors import knn_join
    feats = standardised_features(load(spark, root))
    nn = knn_join(feats, feats, k, "block_id", "block_id", "features", exclude_self=True).checkpoint()
    kdist = nn.filter(F.col("rank") == k).select(F.col("query_id").alias("neighbor_id"), F.col("distance").alias("_kd"))
    reach = nn.join(kdist, "neighbor_id").withColumn("_reach", F.greatest("_kd", "distance"))
    lrd = reach.groupBy("query_id").agg(F.avg("_reach").alias("_mr")).select(
        "query_id", F.when(F.col("_mr") > 0, 1 / F.col("_mr")).alias("lrd"))
    nb_lrd = nn.join(lrd.select(F.col("query_id").alias("neighbor_id"), F.col("lrd").alias("_nl")), "neighbor_id")
    # A neighbour with an undefined density makes the ratio undefined too.
    mean_nb = nb_lrd.groupBy("query_id").agg(
        F.when(F.count("_nl") == F.count(F.lit(1)), F.avg("_nl")).alias("_ml"))
    own_kd = kdist.select(F.col("neighbor_id").alias("query_id"), F.col("_kd").alias("kdist"))
    out = own_kd.join(lrd, "query_id").join(mean_nb, "query_id")
    return out.select(F.col("query_id").alias("block_id"), "kdist", "lrd",
                      safe_div(F.col("_ml"), F.col("lrd")).alias("lof"))


def housing_mutual_information(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """How much each feature tells about the house value, largest first."""
    mi = mutual_information(load(spark, root), LABEL, FEATURES, k=k)
    w = Window.orderBy(F.col("mi").desc(), F.col("feature"))  # one row a feature
    return mi.select("feature", "mi", F.row_number().over(w).cast("int").alias("rank"))
