"""Bagging: the draws, and whether it helps on the competition rows."""

import numpy as np
from pyspark.sql import functions as F

from tabloom.functions.hashing import unit_hash
from tabloom.operators.bagging import times_drawn


def test_draws(spark):
    drawn = spark.range(20_000).select(times_drawn(unit_hash("1", "id"), 0.75).alias("n")).toPandas()["n"]
    assert abs(drawn.mean() - 0.75) < 0.03 and abs(drawn.var() - 0.75) < 0.04 and abs((drawn == 0).mean() - np.exp(-0.75)) < 0.02
