import numpy as np
import pandas as pd

from tabloom.operators.quantiles import column_quantiles, exact_quantile, group_quantiles

PROBS = [0.0, 0.1, 0.5, 0.77, 1.0]


def test_column_quantiles(spark):
    """Hot values, whole numbers, nulls and a column without values."""
    rng = np.random.default_rng(1)
    table = pd.DataFrame({"x": np.concatenate([rng.normal(size=3000), np.zeros(1500)]), "n": rng.integers(0, 9, 4500) * 1.0})
    df = spark.createDataFrame(table).selectExpr("x", "if(x > 1, null, n) AS `n.n`", "cast(null AS double) AS none")
    got = column_quantiles(df, ["x", "n.n", "none"], PROBS)
    assert np.allclose(got["x"], np.quantile(table.x, PROBS), atol=1e-12)
    assert np.allclose(got["n.n"], np.quantile(table.n[table.x <= 1], PROBS), atol=1e-12)
    assert got["none"] == [None] * len(PROBS)
    assert exact_quantile(df, "x", 0.25) == np.quantile(table.x, 0.25)
    assert exact_quantile(df.where("false"), "x", 0.25) is None


def test_group_quantiles(spark):
    rng = np.random.default_rng(2)
    table = pd.DataFrame({"a": rng.choice(["hot", "cold", "rare"], 2000, p=[0.8, 0.199, 0.001]), "b": rng.integers(0, 2, 2000),
                          "x": np.round(rng.normal(size=2000), 2)})
    got = group_quantiles(spark.createDataFrame(table), ["a", "b"], "x", PROBS).collect()
    want = {key: np.quantile(g.x, PROBS) for key, g in table.groupby(["a", "b"])}
    assert {(r.a, r.b) for r in got} == set(want)
    assert all(np.allclose(r["quantiles"], want[r.a, r.b], atol=1e-12) for r in got)
    whole = group_quantiles(spark.createDataFrame(table), [], "x", PROBS).collect()
    assert len(whole) == 1 and np.allclose(whole[0]["quantiles"], np.quantile(table.x, PROBS), atol=1e-12)


def test_weighted_rows_count_as_equal_rows(spark):
    counted = spark.createDataFrame([("a", 1.0, 3), ("a", 5.0, 1), ("a", 5.0, 2), ("a", 9.0, 1), ("b", 2.0, 2)], "k string, x double, n long")
    got = {r.k: r["quantiles"] for r in group_quantiles(counted, ["k"], "x", PROBS, weight="n").collect()}
    assert np.allclose(got["a"], np.quantile([1, 1, 1, 5, 5, 5, 9], PROBS)) and got["b"] == [2.0] * len(PROBS)
