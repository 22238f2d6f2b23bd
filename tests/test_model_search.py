import json

from pyspark.sql import functions as F

from tabloom.operators.pipeline import Pipeline
from tabloom.plans import sales_models


def test_sales_search(spark, root, tmp_path):
    runs, model = str(tmp_path / "runs"), str(tmp_path / "model")
    board = sales_models.sales_model_search_runs(spark, root, runs, model).toPandas()
    sales = spark.read.parquet(f"{root}/store_sales.parquet")
    assert len(board.drop_duplicates(["learning_rate", "subsample", "max_features"])) == 8
    assert (board.mean_rmse < sales.agg(F.stddev_pop("Item_Outlet_Sales")).first()[0]).all()
    assert (board["rank"] == board.mean_rmse.rank(method="min")).all()
    best = sales_models.best_runs(spark, runs, "mean_rmse", 1).first()
    assert best.metrics["mean_rmse"] == board.mean_rmse.min()
    assert Pipeline.load(spark, model).transform(sales).count() == sales.count()
