"""Pivot table, drift, repeated rows, and the reports on classifier and sales models."""

import numpy as np
import pandas as pd

from tabloom.operators.reshape import pivot_table
from tabloom.plans import contest, sales, sales_models, weather

from .conftest import assert_matches_sql


def test_stated_by_sql(spark, root, duck):
    assert_matches_sql(sales.sales_assortment_pivot(spark, root), duck, sales.ASSORTMENT_PIVOT_SQL)
    assert_matches_sql(contest.contest_profile_duplicates(spark, root), duck, contest.PROFILE_DUPLICATES_SQL)


def test_pivot_finds_its_cells(spark):
    table = spark.createDataFrame([("a", "x", 1, 2.0), ("a", "x", 1, 4.0), ("a", None, 2, 5.0), ("b", "x", 1, None)], "k string, c string, d int, v double")
    got = {row.k: row.asDict() for row in pivot_table(table, ["k"], ["c", "d"], "v").collect()}
    assert got == {"a": {"k": "a", "x_1": 3.0, "None_2": 5.0}, "b": {"k": "b", "x_1": None, "None_2": None}}


def test_repeated_rows(spark, tmp_path):
    rows = [(1, None, "a"), (1, None, "a"), (2, None, "a"), (3, -0.0, "b"), (4, 0.0, "b"), (5, 0.0, "B")]
    spark.createDataFrame(rows, "id long, x double, s string").write.parquet(f"{tmp_path}/contest_train.parquet")
    assert tuple(contest.contest_profile_duplicates(spark, str(tmp_path)).first()) == (6, 1, 3)


def test_drift(spark, root):
    train, test = (pd.read_parquet(f"{root}/contest_{name}.parquet") for name in ("train", "test"))
    got = contest.contest_train_test_drift(spark, root).toPandas().set_index("column")
    kept = [c for c in train if c.startswith("Var") and train[c].isna().mean() <= 0.3]
    assert sorted(got.index) == sorted(kept)
    for c in kept:
        a, b = train[c].dropna(), test[c].dropna()
        if a.dtype == float:
            values = np.union1d(a, b)
            drift = np.abs(np.searchsorted(np.sort(a), values, "right") / len(a) - np.searchsorted(np.sort(b), values, "right") / len(b)).max()
        else:
            drift = a.value_counts(normalize=True).sub(b.value_counts(normalize=True), fill_value=0).abs().sum() / 2
        assert abs(got["drift"][c] - drift) < 1e-9
        assert abs(got["null_change"][c] - (test[c].isna().mean() - train[c].isna().mean())) < 1e-12


def test_rain_report(spark, root):
    report = weather.rain_tomorrow_report(spark, root).toPandas().set_index("label")
    assert (report["predicted_no"] + report["predicted_yes"] == report["support"]).all() and list(report.index) == ["No", "Yes"]
    assert report["recall"].mean() >= 0.65 and report["f1"]["Yes"] >= 0.5


def test_champion(spark, root):
    scored = sales_models.sales_champion_scoring(spark, root).toPandas()
    train, test = sales_models.holdout(spark, root)
    mean = train.toPandas()["Item_Outlet_Sales"].mean()
    error = lambda guess: ((scored["Item_Outlet_Sales"] - guess) ** 2).mean() ** 0.5
    assert len(scored) == test.count() and scored["run_name"].nunique() == 1
    assert error(scored["prediction"]) <= 0.85 * error(mean)
