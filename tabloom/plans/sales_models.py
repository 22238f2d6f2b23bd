"""Sales regression: a cleaning-and-encoding pipeline with a forest or
boosted trees, stored with its input schema and reloaded by another job,
and a grid search whose candidates are logged to a run table."""

from __future__ import annotations

import datetime as dt
import uuid

import numpy as np
from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import safe_div
from tabloom.functions.hashing import unit_hash
from tabloom.operators import metrics, models
from tabloom.operators.pipeline import Apply, Encode, Fill, GroupMean, Model, Pipeline, Step
from tabloom.operators.tuning import fold_scores
from tabloom.plans.sales import KEYS, LABEL, REFERENCE_YEAR, load, unify_fat_content
from tabloom.session import scratch_path

SEED = 42
CATEGORICAL = ["Item_Fat_Content", "Item_Type", "Outlet", "Outlet_Size", "Outlet_Location_Type",
               "Outlet_Type", "Item_Identifier_Type"]
NUMERIC = ["Item_Weight", "Item_Visibility", "Item_MRP", "Outlet_Age", "Item_Visibility_Ratio"]
INPUT_COLUMNS = ["Item_Identifier", "Item_Weight", "Item_Fat_Content", "Item_Visibility", "Item_Type", "Item_MRP",
                 "Outlet_Identifier", "Outlet_Establishment_Year", "Outlet_Size", "Outlet_Location_Type",
                 "Outlet_Type"]


FEATURES = NUMERIC + CATEGORICAL


def cleaned(df: DataFrame) -> DataFrame:
    """Outlet age, one spelling of the fat content, the identifier's prefix, and null for an unknown visibility."""
    return df.withColumns({
        "Outlet_Age": (F.lit(REFERENCE_YEAR) - F.col("Outlet_Establishment_Year")).cast("double"),
        "Item_Fat_Content": unify_fat_content(F.col("Item_Fat_Content")),
        "Item_Identifier_Type": F.substring("Item_Identifier", 1, 2),
        "Outlet": F.col("Outlet_Identifier"),  # a feature; the identifier itself stays as it is
        "Item_Visibility": F.nullif("Item_Visibility", F.lit(0.0)),
    })


def with_visibility_ratio(df: DataFrame) -> DataFrame:
    """Fill the visibility with the usual one of similar items and outlets, and compare it with that."""
    visibility = F.coalesce("Item_Visibility", "Usual_Visibility")
    return df.withColumns({"Item_Visibility": visibility, "Item_Visibility_Ratio": safe_div(visibility, F.col("Usual_Visibility"))})


def feature_steps() -> list[Step]:
    """Everything before the model, to be fitted on training rows."""
    return [Apply(cleaned), GroupMean(["Item_Type", "Outlet_Type"], "Item_Visibility", "Usual_Visibility", "Item_Visibility is not null"),
            Apply(with_visibility_ratio), Fill(NUMERIC), Fill(CATEGORICAL, "mode"), Encode(CATEGORICAL, LABEL, one_hot_below=0)]


def boosted_trees(learning_rate: float = 0.1, subsample: float = 1.0, max_features: str = "all") -> Estimator:
    return models.gbt_regressor(50, 3, learning_rate, subsample, max_features, SEED)


def forest() -> Estimator:
    return models.random_forest_regressor(100, 10, SEED, subset="onethird")


def fit_pipeline(model: Estimator, train: DataFrame) -> Pipeline:
    """All steps and the model, fitted on ``train``."""
    return Pipeline([*feature_steps(), Model(model, FEATURES, LABEL)]).fit(train.select(*INPUT_COLUMNS, LABEL))


def prepared_fold(train: DataFrame, held: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both parts of a fold, ready for a model; the steps are fitted on ``train``."""
    steps = Pipeline(feature_steps())
    ready = steps.prepare(train.select(*INPUT_COLUMNS, LABEL)).withColumn("_label", F.col(LABEL))
    return (models.assemble(ready, FEATURES).select(models.VECTOR, "_label"),
            models.assemble(steps.transform(held), FEATURES).select(models.VECTOR, LABEL))


def cross_validated_rmse(train: DataFrame, candidates: list[Estimator], k: int = 5) -> list[list[float]]:
    """Each candidate's RMSE on the same ``k`` seeded folds of item-outlet pairs."""
    folded = train.withColumn("_fold", F.floor(unit_hash(f"{SEED}:folds", F.concat_ws("|", *KEYS)) * k).cast("int"))
    return fold_scores(folded, "_fold", k, prepared_fold, candidates,
                       lambda scored: metrics.regression_metrics(scored, LABEL, "prediction").first()["rmse"])


def holdout(spark: SparkSession, root: str, share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    df = load(spark, root).withColumn("_test", unit_hash(SEED, F.concat_ws("|", *KEYS)) < share)
    return df.filter(~F.col("_test")).drop("_test"), df.filter("_test").drop("_test")


def sales_forest_regression(spark: SparkSession, root: str) -> DataFrame:
    train, test = holdout(spark, root)
    scored = fit_pipeline(forest(), train).transform(test)
    return scored.select(*KEYS, LABEL, "prediction")


def sales_model_reload_score(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Fit and store the sales pipeline, load it as another job would and
    score the holdout with both; ``same`` compares the two predictions."""
    train, test = holdout(spark, root)
    fitted = fit_pipeline(forest(), train)
    path = store or scratch_path(spark, "sales-pipeline")
    fitted.save(path)
    loaded = Pipeline.load(spark, path)
    a = fitted.transform(test).select(*KEYS, F.col("prediction").alias("_mem"))
    b = loaded.transform(test).select(*KEYS, "prediction")
    return b.join(a, KEYS).select(*KEYS, "prediction", (F.col("prediction") == F.col("_mem")).alias("same"))


# The eight grid points of the boosted search.
SEARCH_GRID = [{"learning_rate": lr, "subsample": ss, "max_features": mf}
               for lr in (0.1, 0.3) for ss in (0.75, 0.85) for mf in ("sqrt", "log2")]
RUN_SCHEMA = ("run_id string, started_at timestamp, params map<string,string>, metrics map<string,double>, "
              "tags map<string,string>")


def log_run(spark: SparkSession, runs_path: str, params: dict, metrics_: dict, tags: dict) -> None:
    """Append one run record (parameters, metrics, tags, start time)."""
    row = (uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
           {k: str(v) for k, v in params.items()}, {k: float(v) for k, v in metrics_.items()},
           {k: str(v) for k, v in tags.items()})
    spark.createDataFrame([row], RUN_SCHEMA).write.mode("append").parquet(runs_path)


def best_runs(spark: SparkSession, runs_path: str, metric: str, n: int = 5, ascending: bool = True) -> DataFrame:
    runs = spark.read.parquet(runs_path)
    order = F.col("metrics")[metric].asc() if ascending else F.col("metrics")[metric].desc()
    return runs.orderBy(order, "run_id").limit(n)


def sales_model_search_runs(spark: SparkSession, root: str, runs_path: str | None = None,
                            model_path: str | None = None, k: int = 5) -> DataFrame:
    """Grid search over the eight boosted settings with the same 5 seeded
    folds of item-outlet pairs, each candidate logged as a run; the best is
    refitted on all rows and stored with its input schema."""
    df = load(spark, root)
    runs_path = runs_path or scratch_path(spark, "sales-runs")
    started = dt.datetime.now(dt.timezone.utc)
    scores = cross_validated_rmse(df, [boosted_trees(**params) for params in SEARCH_GRID], k)
    rows = []
    for params, rmse in zip(SEARCH_GRID, scores):
        mean, std = float(np.mean(rmse)), float(np.std(rmse))
        log_run(spark, runs_path, params, {"mean_rmse": mean, "std_rmse": std},
                {"job": "sales_model_search", "started": started.isoformat()})
        rows.append((params["learning_rate"], params["subsample"], params["max_features"], mean, std))
    board = spark.createDataFrame(rows, "learning_rate double, subsample double, max_features string, "
                                        "mean_rmse double, std_rmse double")
    # Eight rows, one per grid point.
    board = board.withColumn("rank", F.rank().over(Window.orderBy("mean_rmse")).cast("int")).cache()
    best = board.orderBy("rank", "learning_rate", "subsample", "max_features").first()
    best_model = boosted_trees(best["learning_rate"], best["subsample"], best["max_features"])
    fit_pipeline(best_model, df).save(model_path or scratch_path(spark, "sales-best"))
    return board


def log_candidates(train: DataFrame, runs_path: str, models_path: str) -> None:
    """Compare a forest with boosted trees by cross-validation; store each with its run record."""
    spark, candidates = train.sparkSession, {"rfr": forest(), "gbr": boosted_trees()}
    for (name, model), rmse in zip(candidates.items(), cross_validated_rmse(train, list(candidates.values()))):
        fit_pipeline(model, train).save(f"{models_path}/{name}")
        params = {param.name: value for param, value in model.extractParamMap().items()}
        log_run(spark, runs_path, params, {"cv_rmse_score": float(np.mean(rmse))}, {"name": name, "model": f"{models_path}/{name}"})


def sales_champion_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Score the held-out item-outlet pairs with the stored pipeline of the best logged run."""
    train, test = holdout(spark, root)
    runs_path = scratch_path(spark, "sales-runs")
    log_candidates(train, runs_path, scratch_path(spark, "sales-models"))
    champion = best_runs(spark, runs_path, "cv_rmse_score", 1).first()
    scored = Pipeline.load(spark, champion.tags["model"]).transform(test)
    return scored.select(*KEYS, F.lit(champion.tags["name"]).alias("run_name"), LABEL, "prediction")
