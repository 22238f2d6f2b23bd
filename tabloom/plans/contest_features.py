"""The competition tables as one table of model-ready features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators.pipeline import Encode, Fill, Pipeline, Standardise, of_type
from tabloom.plans import contest


def feature_pipeline(train: DataFrame) -> tuple[Pipeline, DataFrame]:
    """The fitted steps and the training rows after them: filled and scaled numbers, encoded texts."""
    numbers, strings = (of_type(kind, contest.MAX_NULL_SHARE)(train.drop("id", "y")) for kind in ("double", "string"))
    train = train.select("id", "y", *numbers, *strings)
    pipeline = Pipeline([Fill(numbers, "zero_or_mean"), Standardise(numbers), Fill(strings, "mode"), Encode(strings, "y")])
    return pipeline, pipeline.prepare(train)


def contest_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """One row per source, id and feature, for training and test rows; everything is fitted on training rows."""
    pipeline, train = feature_pipeline(contest.load(spark, root))
    test = contest.load(spark, root, contest.TEST).select(*[c for c in pipeline.schema.names if c != "y"])
    parts = [(name, part.drop("y")) for name, part in (("train", train), ("test", pipeline.transform(test)))]
    long = [part.unpivot(["id"], [c for c in part.columns if c != "id"], "feature", "value").select(F.lit(name).alias("source"), "id", "feature", "value")
            for name, part in parts]
    return long[0].union(long[1])
