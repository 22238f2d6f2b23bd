import numpy as np
import pytest
from pyspark.sql import functions as F
from tabloom.plans import sales_models


def test_sales_forest(spark, root):
    df = sales_models.sales_forest_regression(spark, root).toPandas()
    train, _ = sales_models.holdout(spark, root)
    mean = train.agg(F.avg("Item_Outlet_Sales")).first()[0]
    rmse = np.sqrt(((df.prediction - df.Item_Outlet_Sales) ** 2).mean())
    base = np.sqrt(((mean - df.Item_Outlet_Sales) ** 2).mean())
    assert rmse <= 0.85 * base


def test_sales_reload(spark, root):
    rows = sales_models.sales_model_reload_score(spark, root).collect()
    assert rows and all(r.same for r in rows)
