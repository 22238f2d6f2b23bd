"""Bagging of any Spark ML classifier."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from functools import partial, reduce
from operator import add

from pyspark.ml import Estimator, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloom.functions.columns import col
from tabloom.functions.hashing import unit_hash
from tabloom.operators import models
from tabloom.operators.tuning import side_by_side


def times_drawn(draw: Column, mean: float) -> Column:
    """How often a row is drawn with replacement: a Poisson number from an even ``draw`` in [0, 1)."""
    reached, chance, steps = 0.0, math.exp(-mean), []
    while reached < 1 - 1e-9:
        reached += chance
        steps.append(F.when(draw >= reached, 1).otherwise(0))
        chance *= mean / len(steps)
    return reduce(add, steps)


class Bagging:
    """Copies of a classifier, each trained on rows drawn with replacement and on some of the features.

    ``rows`` and ``features`` are the shares drawn for each copy. Drawn rows carry how often they were drawn as a
    weight, so no row is copied. The draws depend on the seed and the row's ``key`` alone; a rerun gives the same models.
    """

    def __init__(self, base: Estimator, columns: Sequence[str], key: str, copies: int = 10, rows: float = 0.75, features: float = 0.75, seed: int = 42):
        self.base, self.columns, self.key, self.copies = base, list(columns), key, copies
        self.rows, self.features, self.seed = rows, features, seed

    def fit(self, train: DataFrame) -> Bagging:
        """Train on ``_label`` with the row weights ``_weight``."""
        weighted = self.base.copy({self.base.getParam("weightCol"): "_weight"})

        def member(i: int) -> tuple[list[str], Transformer]:
            chosen = random.Random(f"{self.seed}:{i}").sample(self.columns, max(1, round(self.features * len(self.columns))))
            drawn = times_drawn(unit_hash(f"{self.seed}:{i}", self.key), self.rows)
            part = train.withColumn("_weight", F.col("_weight") * drawn).where("_weight > 0")
            return chosen, weighted.fit(models.assemble(part, chosen).select("_label", "_weight", models.VECTOR))

        self.members = side_by_side(train.sparkSession, [partial(member, i) for i in range(self.copies)])
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``p1``, the mean of the copies' probabilities of 1."""
        for i, (chosen, model) in enumerate(self.members):
            scored = models.positive_probability(model.transform(models.assemble(df, chosen)), out=f"_p{i}")
            df = scored.drop(models.VECTOR, "rawPrediction", "probability", "prediction")
        parts = [f"_p{i}" for i in range(len(self.members))]
        return df.withColumn("p1", reduce(add, map(col, parts)) / len(parts)).drop(*parts)
