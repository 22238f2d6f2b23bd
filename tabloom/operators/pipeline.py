"""Pipelines of column steps that are fitted on training rows, stored, and loaded by other jobs.

    steps = [Apply(add_ratios), Fill(of_type("double"), "mean"), Encode(["city"], "price"), Model(forest, features)]
    Pipeline(steps).fit(train).save("/models/prices")
    Pipeline.load(spark, "/models/prices").transform(new_rows)

Each step works on the columns it is given: names, or a rule such as :func:`of_type` that
picks them from the training rows. All other columns pass through unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.functions.columns import col, fit_scalars, quoted
from tabloom.operators import models
from tabloom.session import stored

Columns = Sequence[str] | Callable[[DataFrame], list[str]]


def of_type(kind: str, most_null: float = 1.0, but: Sequence[str] = ()) -> Callable[[DataFrame], list[str]]:
    """A rule for all columns of a type, such as ``double``, of whose training rows at most a share is null."""
    def choose(df: DataFrame) -> list[str]:
        names = [name for name, own in df.dtypes if own == kind and name not in but]
        if most_null >= 1 or not names:
            return names
        shares = fit_scalars(df, *[f"1 - count({quoted(c)}) / count(1) AS {quoted(c)}" for c in names])
        return [c for c in names if (shares[c] or 0) <= most_null]
    return choose


def replaced(df: DataFrame, new: dict[str, str]) -> DataFrame:
    """``df`` with the columns in ``new`` replaced by SQL expressions, in their old places."""
    return df.selectExpr(*[f"{new[c]} AS {quoted(c)}" if c in new else quoted(c) for c in df.columns])


def number(value: float | None) -> str:
    return f"CAST('{value or 0.0!r}' AS DOUBLE)"


def text(value: str) -> str:
    """``value`` as an SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def reference(thing: type | Callable) -> str:
    return f"{thing.__module__}:{thing.__qualname__}"


def resolve(name: str) -> type | Callable:
    module, attribute = name.split(":")
    return getattr(import_module(module), attribute)


class Step:
    """One step. Its fitted state lies in its attributes: plain values, tables and models."""

    def __init__(self, columns: Columns = ()):
        self.columns = columns

    def fit(self, df: DataFrame) -> Step:
        if callable(self.columns):
            self.columns = self.columns(df)
        self.learn(df)
        return self

    def learn(self, df: DataFrame) -> None:
        """Fit the step on training rows; ``self.columns`` are names by now."""

    def transform(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def transform_training(self, df: DataFrame) -> DataFrame:
        """What the next steps are fitted on."""
        return self.transform(df)


class Apply(Step):
    """Any function of a table, such as ``def add_ratios(df): ...`` in a module.

    With ``training_only`` it changes the rows that later steps learn from, and no row that is scored.
    """

    def __init__(self, function: Callable[[DataFrame], DataFrame], training_only: bool = False):
        super().__init__()
        if "<" in function.__qualname__:
            raise ValueError("a stored step needs a function that a module defines by name")
        self.function, self.training_only = reference(function), training_only

    def transform(self, df: DataFrame) -> DataFrame:
        return df if self.training_only else resolve(self.function)(df)

    def transform_training(self, df: DataFrame) -> DataFrame:
        return resolve(self.function)(df)


class Fill(Step):
    """Replace nulls by the training ``mean``, by ``zero_or_mean`` (0 where that is the minimum) or by the ``mode``.

    The mode is the most frequent text, the smallest on ties. A column without values gets 0 or ''.
    """

    def __init__(self, columns: Columns, rule: str = "mean"):
        super().__init__(columns)
        self.rule = rule

    def learn(self, df: DataFrame) -> None:
        if self.rule == "mode":
            self.values = dict.fromkeys(self.columns, "")
            if self.columns:
                counts = df.selectExpr(*map(quoted, self.columns)).unpivot([], self.columns, "column", "level").where("level is not null")
                top = (counts.groupBy("column", "level").count().groupBy("column")
                       .agg(F.min(F.struct(-F.col("count"), "level"))["level"].alias("level")))
                self.values |= dict(map(tuple, top.collect()))  # one row a column
            return
        mean = "if(min({0}) = 0, 0, avg({0}))" if self.rule == "zero_or_mean" else "avg({0})"
        self.values = fit_scalars(df, *[f"{mean.format(quoted(c))} AS {quoted(c)}" for c in self.columns]) if self.columns else {}

    def transform(self, df: DataFrame) -> DataFrame:
        literal = text if self.rule == "mode" else number
        return replaced(df, {c: f"coalesce({quoted(c)}, {literal(value)})" for c, value in self.values.items()})


class Standardise(Step):
    """Subtract the training mean and divide by the population deviation; constant columns are only subtracted."""

    def learn(self, df: DataFrame) -> None:
        sums = [f"struct(avg({quoted(c)}), if(min({quoted(c)}) = max({quoted(c)}), 1, stddev_pop({quoted(c)}))) AS {quoted(c)}" for c in self.columns]
        self.values = {c: list(row) for c, row in fit_scalars(df, *sums).items()} if sums else {}

    def transform(self, df: DataFrame) -> DataFrame:
        return replaced(df, {c: f"({quoted(c)} - {number(mean)}) / {number(scale or 1.0)}" for c, (mean, scale) in self.values.items()})


class GroupMean(Step):
    """Add ``out``, the training mean of ``value`` in a row's group, or the overall mean for unknown groups."""

    def __init__(self, keys: Sequence[str], value: str, out: str, where: str = "true"):
        super().__init__(keys)
        self.value, self.out, self.where = value, out, where

    def learn(self, df: DataFrame) -> None:
        rows = df.where(self.where)
        self.overall = fit_scalars(rows, F.avg(self.value).alias("mean"))["mean"]
        self.means = stored(rows.groupBy(*self.columns).agg(F.avg(self.value).alias(self.out)), "group-means")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.join(self.means, list(self.columns), "left").withColumn(self.out, F.coalesce(self.out, F.lit(self.overall)))


class Encode(Step):
    """Turn text columns into numbers by how many levels they have in training.

    Below ``one_hot_below`` levels a column becomes one feature a level, ``column=level``, 1 or 0. Others keep
    their name and get ``w * m + (1 - w) * p``: the label's mean ``m`` over the level's ``n`` rows and ``p`` over all,
    with ``w = 1 / (1 + exp(-(n - 20) / 10))``. Unknown levels and nulls give zeros, or ``p``.
    """

    def __init__(self, columns: Columns, label: str, one_hot_below: int = 5):
        super().__init__(columns)
        self.label, self.one_hot_below = label, one_hot_below

    def learn(self, df: DataFrame) -> None:
        self.prior, self.levels, self.encodings = fit_scalars(df, F.avg(col(self.label)).alias("p"))["p"], {}, None
        if not self.columns:
            return
        rows = df.selectExpr(f"{quoted(self.label)} AS _label", *map(quoted, self.columns)).unpivot(["_label"], self.columns, "column", "level")
        weight = 1 / (1 + F.exp((20 - F.col("n")) / 10))
        self.encodings = stored(rows.where("level is not null").groupBy("column", "level").agg(F.count("*").alias("n"), F.avg("_label").alias("mean"))
                                .select("column", "level", (weight * F.col("mean") + (1 - weight) * self.prior).alias("encoding")), "encodings")
        few = self.encodings.groupBy("column").agg(F.count("*").alias("n")).where(F.col("n") < self.one_hot_below)
        # Fewer than ``one_hot_below`` rows a column.
        self.levels = {c: [] for c, in few.select("column").collect()}
        for column, level in self.encodings.join(few, "column").select("column", "level").orderBy("column", "level").collect():
            self.levels[column].append(level)

    @property
    def features(self) -> list[str]:
        """The names of the numbers that come out."""
        return [name for c in self.columns for name in ([f"{c}={level}" for level in self.levels[c]] if c in self.levels else [c])]

    def transform(self, df: DataFrame) -> DataFrame:
        for i, c in enumerate(c for c in self.columns if c not in self.levels):
            own = self.encodings.where(F.col("column") == c).select(F.col("level").alias(f"_level{i}"), F.col("encoding").alias(f"_code{i}"))
            df = replaced(df.join(own, col(c) == F.col(f"_level{i}"), "left"), {c: f"coalesce(_code{i}, {number(self.prior)})"}).drop(f"_level{i}", f"_code{i}")
        flags = [f"CAST({quoted(c)} <=> {text(level)} AS DOUBLE) AS {quoted(f'{c}={level}')}" for c, levels in self.levels.items() for level in levels]
        return df.selectExpr(*[quoted(c) for c in df.columns if c not in self.levels], *flags)


class Model(Step):
    """Any Spark ML estimator on ``columns``, which becomes a model when fitted. Its label column is ``_label``."""

    def __init__(self, estimator: Estimator, columns: Columns, label: str):
        super().__init__(columns)
        self.estimator, self.label = estimator, label

    def learn(self, df: DataFrame) -> None:
        rows = models.assemble(df.withColumn("_label", col(self.label).cast("double")), self.columns)
        self.estimator = self.estimator.fit(rows)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.estimator.transform(models.assemble(df, self.columns)).drop(models.VECTOR)

    def transform_training(self, df: DataFrame) -> DataFrame:
        return df


class Pipeline:
    """Steps that are fitted one after the other, each on what the one before made of the training rows."""

    def __init__(self, steps: Sequence[Step]):
        self.steps = list(steps)

    def fit(self, train: DataFrame) -> Pipeline:
        self.prepare(train)
        return self

    def prepare(self, train: DataFrame) -> DataFrame:
        """Fit all steps and return the training rows after them."""
        self.schema = train.schema
        for step in self.steps:
            train = step.fit(train).transform_training(train)
        return train

    def transform(self, df: DataFrame) -> DataFrame:
        """``df`` after all steps. Of the training columns only the label may be missing."""
        labels = {step.label for step in self.steps if hasattr(step, "label")}
        have = dict(df.dtypes)
        wrong = [f.name for f in self.schema if f.name not in labels and have.get(f.name) != f.dataType.simpleString()]
        if wrong:
            raise ValueError(f"columns missing or of another type than in training: {wrong}")
        for step in self.steps:
            df = step.transform(df)
        return df

    def save(self, path: str) -> None:
        """Store the fitted steps and the input schema in the new folder ``path``."""
        spark, steps = SparkSession.getActiveSession(), []
        for i, step in enumerate(self.steps):
            state = {}
            for name, value in vars(step).items():
                if isinstance(value, DataFrame):
                    value.write.parquet(f"{path}/{i}-{name}")
                    state[name] = {"table": f"{i}-{name}"}
                elif hasattr(value, "write"):
                    value.write().save(f"{path}/{i}-{name}")
                    state[name] = {"model": f"{i}-{name}", "class": reference(type(value))}
                else:
                    state[name] = {"value": value}
            steps.append([reference(type(step)), state])
        about = json.dumps({"schema": self.schema.jsonValue(), "steps": steps})
        spark.createDataFrame([(about,)], "about string").coalesce(1).write.parquet(f"{path}/about")  # last: a folder with it is complete

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Pipeline:
        about, steps = json.loads(spark.read.parquet(f"{path}/about").first()[0]), []
        for kind, state in about["steps"]:
            step = object.__new__(resolve(kind))
            for name, held in state.items():
                if "table" in held:
                    value = spark.read.parquet(f"{path}/{held['table']}")
                else:
                    value = resolve(held["class"]).load(f"{path}/{held['model']}") if "model" in held else held["value"]
                setattr(step, name, value)
            steps.append(step)
        pipeline = cls(steps)
        pipeline.schema = T.StructType.fromJson(about["schema"])
        return pipeline
