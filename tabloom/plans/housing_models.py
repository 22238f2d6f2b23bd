"""Census-block models: forest importance, linear and polynomial least
squares with outlier screening, principal components with k-means
segments, an isolation forest and a Ward hierarchy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.functions.columns import clip, count_true, fit_scalars
from tabloom.functions.hashing import unit_hash
from tabloom.operators import metrics, models, ward
from tabloom.operators.grouping import top_n_per_group
from tabloom.operators.linear import LinearRegression
from tabloom.operators.quantiles import exact_quantile
from tabloom.operators.scale import StandardScaler
from tabloom.plans.housing import FEATURES, LABEL, components_needed, load, polynomial_terms, principal_components
from tabloom.session import stored

SEED = 42


def housing_forest_importance(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root).withColumn("_label", F.col(LABEL))
    rf = models.random_forest_regressor(100, 10, SEED, subset="all").fit(models.assemble(df, FEATURES))
    imp = models.importance_table(spark, rf, FEATURES)
    return imp.withColumn("selected", F.col("importance") >= F.lit(1.0 / len(FEATURES)))


def _holdout(spark, root):
    df = load(spark, root).withColumn("_test", unit_hash(SEED, "block_id") < 0.2)
    return df.filter(~F.col("_test")).drop("_test"), df.filter("_test").drop("_test")


def housing_poly_regression(spark: SparkSession, root: str, limit: float = 3.0) -> DataFrame:
    train, test = _holdout(spark, root)
    s = StandardScaler(FEATURES).fit(train)
    train = train.filter(F.greatest(*[F.abs(s.column(c)) for c in FEATURES]) < limit)
    scaler = StandardScaler(FEATURES).fit(train)
    lo, hi = (lambda r: (r["lo"], r["hi"]))(fit_scalars(train, F.min(LABEL).alias("lo"), F.max(LABEL).alias("hi")))
    std = {c: scaler.column(c).alias(c) for c in FEATURES}
    tr, te = train.select("block_id", LABEL, *std.values()), test.select("block_id", LABEL, *std.values())
    poly = [(n, e) for n, e in polynomial_terms(FEATURES)[1:]]
    tr_p = tr.select("block_id", LABEL, *[e.alias(n) for n, e in poly])
    te_p = te.select("block_id", LABEL, *[e.alias(n) for n, e in poly])
    names = [n for n, _ in poly]
    out = []
    for model, cols, a, b in (("linear", FEATURES, tr, te), ("poly2", names, tr_p, te_p)):
        fit = LinearRegression(cols, LABEL).fit(a)
        out.append(b.select("block_id", F.lit(model).alias("model"), LABEL,
                            clip(fit.predict(), lo, hi).alias("prediction")))
    return out[0].unionByName(out[1])


def housing_poly_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """R-squared, MAE and MAPE per model on the test rows."""
    return metrics.regression_metrics(housing_poly_regression(spark, root), LABEL, "prediction", ["model"])


def kneedle(x: list[float], y: list[float]) -> float:
    """Knee of a convex decreasing curve: the point farthest below the chord
    after min-max normalisation (Satopaa et al.)."""
    xs, ys = np.asarray(x, float), np.asarray(y, float)
    xn = (xs - xs.min()) / (xs.max() - xs.min())
    yn = (ys - ys.min()) / (ys.max() - ys.min()) if ys.max() > ys.min() else np.zeros_like(ys)
    diff = (1 - xn) - yn
    return float(xs[int(np.argmax(diff))])


def pca_scores(df: DataFrame, target: float = 0.85) -> tuple[DataFrame, np.ndarray, np.ndarray, int]:
    """Standardised features projected on the components reaching the target share."""
    vals, vecs = principal_components(df, FEATURES)
    ratio = vals / vals.sum()
    m = components_needed(ratio, target)
    scaler = StandardScaler(FEATURES).fit(df)
    comps = []
    for j in range(m):
        e = F.lit(0.0)
        for i, c in enumerate(FEATURES):
            e = e + F.lit(float(vecs[i, j])) * scaler.column(c)
        comps.append(e.alias(f"pc{j + 1}"))
    return df.select("block_id", *comps), vals, ratio, m


def housing_pca_kmeans_segments(spark: SparkSession, root: str, ks=range(2, 10)) -> DataFrame:
    labels, _ = pca_kmeans(spark, root, ks)
    return labels


def pca_kmeans(spark: SparkSession, root: str, ks=range(2, 10)) -> tuple[DataFrame, dict]:
    """Labels, plus the reports: variance per component, distortion per k,
    the chosen k and a per-cluster profile."""
    df = load(spark, root)
    scores, vals, ratio, m = pca_scores(df)
    pcs = [f"pc{j + 1}" for j in range(m)]
    vec = models.assemble(scores, pcs, out="features").cache()
    distortion, fitted = {}, {}
    for k in ks:
        km = KMeans(k=k, seed=SEED, maxIter=100, tol=1e-6, featuresCol="features").fit(vec)
        distortion[k] = float(km.summary.trainingCost)
        fitted[k] = km
    best = int(kneedle(list(distortion), list(distortion.values())))
    labels = fitted[best].transform(vec).select("block_id", F.col("prediction").cast("int").alias("cluster"))
    profile = df.join(labels, "block_id").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), *[F.median(c).alias(c) for c in FEATURES])
    report = {"explained_variance_ratio": ratio.tolist(), "cumulative": np.cumsum(ratio).tolist(),
              "components": m, "distortion": distortion, "k": best, "profile": profile}
    return labels, report


# Isolation forest ----------------------------------------------------------

def _c(n: float) -> float:
    """Average path length of an unsuccessful search in a binary tree of n."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1) + 0.5772156649015329) - 2.0 * (n - 1) / n


def _grow(x: np.ndarray, rng: np.random.Generator, limit: int) -> list[tuple]:
    """An isolation tree as a node list (feature, threshold, left, right, size)."""
    nodes: list[list] = []

    def build(rows: np.ndarray, depth: int) -> int:
        idx = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(rows)])
        if depth >= limit or len(rows) <= 1:
            return idx
        spans = x[rows].max(0) - x[rows].min(0)
        cand = np.nonzero(spans > 0)[0]
        if len(cand) == 0:
            return idx
        f = int(rng.choice(cand))
        lo, hi = x[rows, f].min(), x[rows, f].max()
        t = float(rng.uniform(lo, hi))
        left, right = rows[x[rows, f] < t], rows[x[rows, f] >= t]
        nodes[idx][0], nodes[idx][1] = f, t
        nodes[idx][2] = build(left, depth + 1)
        nodes[idx][3] = build(right, depth + 1)
        return idx

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def _path_lengths(x: np.ndarray, tree: list[tuple]) -> np.ndarray:
    out = np.zeros(len(x))
    for i in range(len(x)):
        node, depth = 0, 0
        while tree[node][0] >= 0:
            f, t, l, r, _ = tree[node]
            node = l if x[i, f] < t else r
            depth += 1
        out[i] = depth + _c(tree[node][4])
    return out


def housing_isolation_forest(spark: SparkSession, root: str, trees: int = 100, sample: int = 256,
                             share: float = 0.1, seed: int = SEED) -> DataFrame:
    """Trees grown in parallel on seeded 256-row samples (one group per tree),
    then every row scored against the broadcast forest in Arrow batches."""
    df = load(spark, root)
    n = df.count()
    size = min(sample, n)
    limit = int(math.ceil(math.log2(max(size, 2))))
    # Seeded sample per tree: the rows with the smallest hash for that tree.
    per_tree = df.select("block_id", *FEATURES, F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree"))
    per_tree = per_tree.withColumn("_u", unit_hash(seed, F.col("tree"), F.col("block_id")))
    picked = top_n_per_group(per_tree, ["tree"], [F.col("_u"), F.col("block_id")], size, salt_cols=["block_id"])

    node_schema = "tree int, node int, feature int, threshold double, left int, right int, size long"

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = pdf.sort_values("block_id")[FEATURES].to_numpy(dtype="float64")
        nodes = _grow(x, np.random.default_rng(seed * 1000 + t), limit)
        return pd.DataFrame([(t, i, *nd) for i, nd in enumerate(nodes)],
                            columns=["tree", "node", "feature", "threshold", "left", "right", "size"])

    forest_rows = picked.groupBy("tree").applyInPandas(grow, node_schema).collect()
    forest: dict[int, list] = {}
    for r in sorted(forest_rows, key=lambda r: (r["tree"], r["node"])):
        forest.setdefault(r["tree"], []).append((r["feature"], r["threshold"], r["left"], r["right"], r["size"]))
    bc = spark.sparkContext.broadcast([forest[t] for t in sorted(forest)])
    cn = _c(size)

    def score(batches):
        for pdf in batches:
            x = pdf[FEATURES].to_numpy(dtype="float64")
            depth = np.mean([_path_lengths(x, tr) for tr in bc.value], axis=0)
            yield pd.DataFrame({"block_id": pdf["block_id"].to_numpy(), "score": 2.0 ** (-depth / cn)})

    scored = df.select("block_id", *FEATURES).mapInPandas(score, "block_id long, score double").cache()
    cut = exact_quantile(scored, "score", 1 - share)
    return scored.select("block_id", "score", (F.col("score") >= F.lit(cut)).alias("flagged"))


# Ward hierarchy ------------------------------------------------------------

def housing_ward_merges(spark: SparkSession, root: str) -> DataFrame:
    """Every merge of the blocks, from single ones to one cluster, on the components that hold 85% of the variance."""
    scores, _, _, m = pca_scores(load(spark, root))
    return ward.ward_merges(scores, "block_id", [f"pc{j + 1}" for j in range(m)])


def housing_ward_hierarchy(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The Ward hierarchy cut into ``k`` clusters, beside the k-means labels of as many clusters."""
    scores, _, _, m = pca_scores(load(spark, root))
    pcs = [f"pc{j + 1}" for j in range(m)]
    labels = ward.cut(scores, "block_id", stored(ward.ward_merges(scores, "block_id", pcs), "merges"), k)
    numbers = labels.select("cluster").distinct().withColumn("ward_cluster", F.row_number().over(Window.orderBy("cluster")) - 1)  # k rows
    vectors = models.assemble(scores, pcs, out="features")
    by_means = KMeans(k=k, seed=SEED, maxIter=100, featuresCol="features", predictionCol="kmeans_cluster").fit(vectors)
    return (by_means.transform(vectors).join(labels, "block_id").join(numbers, "cluster")
            .select("block_id", "ward_cluster", F.col("kmeans_cluster").cast("int").alias("kmeans_cluster")))
