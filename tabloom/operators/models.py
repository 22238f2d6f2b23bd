"""Supervised models on MLlib, with the defaults the jobs ask for.

Features are assembled into one vector column; MLlib trains trees and
linear models as distributed jobs and scoring is a ``transform``.  Class
balance is handled with a weight column (n / (classes * class count)), so
no rows are copied.  Probabilities come out as plain doubles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import col, fit_scalars

VECTOR = "_features"


def assemble(df: DataFrame, features: Sequence[str], out: str = VECTOR) -> DataFrame:
    """Pack numeric columns into one vector; nulls must be imputed first."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def balanced_weights(df: DataFrame, label: str, out: str = "_weight") -> DataFrame:
    """Weight n / (classes * class count) per row, from a small count table."""
    counts = {r[0]: r[1] for r in df.groupBy(col(label)).count().collect()}
    n, k = sum(counts.values()), len(counts)
    expr = F.lit(1.0)
    for c, m in counts.items():
        expr = F.when(col(label) == F.lit(c), F.lit(n / (k * m))).otherwise(expr)
    return df.withColumn(out, expr)


def positive_probability(df: DataFrame, prob_col: str = "probability", out: str = "p1") -> DataFrame:
    return df.withColumn(out, vector_to_array(F.col(prob_col))[1])


def random_forest_classifier(num_trees: int = 100, max_depth: int = 12, seed: int = 42, weight: str | None = None,
                             subset: str = "sqrt", min_leaf: int = 1) -> RandomForestClassifier:
    rf = RandomForestClassifier(featuresCol=VECTOR, labelCol="_label", numTrees=num_trees, maxDepth=max_depth,
                                seed=seed, featureSubsetStrategy=subset, minInstancesPerNode=min_leaf,
                                impurity="gini", maxBins=64)
    if weight:
        rf.setWeightCol(weight)
    return rf


def random_forest_regressor(num_trees: int = 100, max_depth: int = 12, seed: int = 42, subset: str = "all",
                            min_leaf: int = 1) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol=VECTOR, labelCol="_label", numTrees=num_trees, maxDepth=max_depth,
                                 seed=seed, featureSubsetStrategy=subset, minInstancesPerNode=min_leaf, maxBins=64)


def gbt_classifier(rounds: int = 100, depth: int = 3, rate: float = 0.1, subsample: float = 0.8,
                   seed: int = 42) -> GBTClassifier:
    return GBTClassifier(featuresCol=VECTOR, labelCol="_label", maxIter=rounds, maxDepth=depth, stepSize=rate,
                         subsamplingRate=subsample, seed=seed, maxBins=64)


def gbt_regressor(rounds: int = 100, depth: int = 3, rate: float = 0.1, subsample: float = 1.0,
                  subset: str = "all", seed: int = 42) -> GBTRegressor:
    return GBTRegressor(featuresCol=VECTOR, labelCol="_label", maxIter=rounds, maxDepth=depth, stepSize=rate,
                        subsamplingRate=subsample, featureSubsetStrategy=subset, seed=seed, maxBins=64)


def decision_tree(max_depth: int = 5, seed: int = 42, min_leaf: int = 1) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=VECTOR, labelCol="_label", maxDepth=max_depth, seed=seed,
                                  impurity="gini", maxBins=64, minInstancesPerNode=min_leaf)


def logistic_regression(n_rows: float, c: float = 1.0, weight: str | None = None,
                        max_iter: int = 200) -> LogisticRegression:
    """L2 logistic regression with penalty C: regParam = 1 / (C * sum of weights)."""
    lr = LogisticRegression(featuresCol=VECTOR, labelCol="_label", regParam=1.0 / (c * n_rows),
                            elasticNetParam=0.0, standardization=False, maxIter=max_iter)
    if weight:
        lr.setWeightCol(weight)
    return lr


def linear_svc(reg: float = 0.01, weight: str | None = None, max_iter: int = 100) -> LinearSVC:
    svc = LinearSVC(featuresCol=VECTOR, labelCol="_label", regParam=reg, maxIter=max_iter, standardization=True)
    if weight:
        svc.setWeightCol(weight)
    return svc


def importance_table(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """Impurity importance per named feature, largest first."""
    imp = model.featureImportances.toArray()
    rows = sorted(((f, float(v)) for f, v in zip(features, imp)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame([(f, v, i + 1) for i, (f, v) in enumerate(rows)],
                                 "feature string, importance double, rank int")


def tree_rules(spark: SparkSession, model, features: Sequence[str]) -> DataFrame:
    """A fitted tree as a rule table: node, depth, split or leaf prediction."""
    rows = []

    def walk(node, node_id, depth, path):
        cls = node.getClass().getSimpleName()
        if cls == "InternalNode":
            split = node.split()
            fi = split.featureIndex()
            name = features[fi]
            if split.getClass().getSimpleName() == "ContinuousSplit":
                thr = split.threshold()
                left, right = f"{name} <= {thr:.6g}", f"{name} > {thr:.6g}"
            else:
                cats = list(split.leftCategories())
                left, right = f"{name} in {cats}", f"{name} not in {cats}"
            rows.append((node_id, depth, path or "all", name, None, float(node.impurity()), False))
            walk(node.leftChild(), 2 * node_id, depth + 1, f"{path} and {left}" if path else left)
            walk(node.rightChild(), 2 * node_id + 1, depth + 1, f"{path} and {right}" if path else right)
        else:
            rows.append((node_id, depth, path or "all", None, float(node.prediction()), float(node.impurity()), True))

    walk(model._java_obj.rootNode(), 1, 0, "")
    return spark.createDataFrame(rows, "node long, depth int, rule string, split_feature string, "
                                       "prediction double, impurity double, leaf boolean")


def stump_prediction(model, features: Sequence[str]) -> Column:
    """The prediction of a tree with at most one split, as a column over its numeric features."""
    root = model._java_obj.rootNode()
    if root.getClass().getSimpleName() != "InternalNode":
        return F.lit(float(root.prediction()))
    left, right = float(root.leftChild().prediction()), float(root.rightChild().prediction())
    return F.when(col(features[root.split().featureIndex()]) <= float(root.split().threshold()), left).otherwise(right)


def fit_prior(df: DataFrame, label: str) -> float:
    return float(fit_scalars(df, F.avg(col(label).cast("double")).alias("p"))["p"])
