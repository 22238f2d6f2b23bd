import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from tabloom.plans import housing_models as hm


def test_forest_importance(spark, root):
    rows = hm.housing_forest_importance(spark, root).collect()
    assert abs(sum(r.importance for r in rows) - 1) < 1e-6
    assert min(rows, key=lambda r: r["rank"]).feature == "MedInc"
    assert not all(r.selected for r in rows)


def test_poly_regression(spark, root):
    m = {r.model: r for r in hm.housing_poly_regression_metrics(spark, root).collect()}
    assert m["linear"].r2 >= 0.45 and m["poly2"].r2 >= 0.50


def test_isolation_forest(spark, root):
    df = hm.housing_isolation_forest(spark, root).toPandas()
    share = df.flagged.mean()
    assert 0.095 <= share <= 0.105 and ((df.score > 0) & (df.score < 1)).all()
    pdf = pd.read_parquet(f"{root}/housing_blocks.parquet").merge(df, on="block_id")
    odd = pdf[(pdf.AveOccup > 50) | (pdf.AveRooms > 30)]
    if len(odd):
        assert odd.flagged.mean() >= 0.9


def test_pca_kmeans(spark, root):
    labels, report = hm.pca_kmeans(spark, root)
    k = report["k"]
    assert 2 <= k <= 9
    sizes = labels.groupBy("cluster").count().collect()
    assert len(sizes) == k and all(r["count"] > 0 for r in sizes)
