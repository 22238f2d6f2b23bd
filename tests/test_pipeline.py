"""Column pipelines: routing, storage, training-only steps, and the competition's feature table."""

import numpy as np
import pandas as pd
import pytest

from tabloom.operators import models
from tabloom.operators.pipeline import Apply, Encode, Fill, GroupMean, Model, Pipeline, Standardise, of_type
from tabloom.plans import contest, contest_features


def without_extremes(df):
    return df.where("x < 50 or x is null")


def with_double(df):
    return df.withColumn("double x", df["x"] * 2)


def test_store_and_load(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, None if i % 7 == 0 else float(i % 5), f"it's \\ {i % 3}", f"code {rng.integers(9)}", float(i % 5 + i % 3)) for i in range(200)]
    train = spark.createDataFrame([*rows, (999, 1000.0, None, None, 0.0)], "id long, x double, few string, many string, y double")
    encode = Encode(of_type("string"), "y")
    steps = [Apply(without_extremes, training_only=True), Fill(of_type("double", but=["y"])), Apply(with_double), Standardise(["x"]),
             GroupMean(["few"], "y", "usual"), Fill(of_type("string"), "mode"), encode,
             Model(models.decision_tree(), lambda df: [c for c in df.columns if c not in ("id", "y")], "y")]
    fitted = Pipeline(steps).fit(train)
    assert encode.features == ["few=it's \\ 0", "few=it's \\ 1", "few=it's \\ 2", "many"]
    fitted.save(f"{tmp_path}/model")
    loaded = Pipeline.load(spark, f"{tmp_path}/model")
    new = train.drop("y").union(spark.createDataFrame([(1000, None, "new", "new")], train.drop("y").schema))
    first, second = (p.transform(new).orderBy("id").toPandas() for p in (fitted, loaded))
    pd.testing.assert_frame_equal(first.drop(columns=["rawPrediction", "probability"]), second.drop(columns=["rawPrediction", "probability"]))
    assert len(first) == 202 and first["double x"].max() == 2000 and first["x"][:200].abs().max() < 3
    assert first.iloc[-1][encode.features[:3]].sum() == 0
    with pytest.raises(ValueError, match="'x'"):
        loaded.transform(new.withColumn("x", new["x"].cast("string")))
    with pytest.raises(ValueError, match="by name"):
        Apply(lambda df: df)


def expected_features(train, test):
    """The feature table by pandas: {(source, id, feature): value}."""
    out = {}
    parts = {"train": train, "test": test}
    for c in [c for c in train.columns if c.startswith("Var") and train[c].isna().mean() <= 0.3]:
        if train[c].dtype == float:
            fill = 0.0 if train[c].min() == 0 else train[c].mean()
            known = train[c].fillna(fill)
            scale = known.std(ddof=0) if known.min() < known.max() else 1.0
            new = {source: {c: (part[c].fillna(fill) - known.mean()) / scale} for source, part in parts.items()}
        else:
            counts = train[c].value_counts()
            fill = min(counts[counts == counts.max()].index)
            groups = train["y"].groupby(train[c].fillna(fill))
            if groups.ngroups < 5:
                new = {source: {f"{c}={level}": (part[c].fillna(fill) == level).astype(float) for level in groups.groups} for source, part in parts.items()}
            else:
                weight, prior = 1 / (1 + np.exp(-(groups.size() - 20) / 10)), train["y"].mean()
                code = weight * groups.mean() + (1 - weight) * prior
                new = {source: {c: part[c].fillna(fill).map(code).fillna(prior)} for source, part in parts.items()}
        for source, features in new.items():
            for feature, values in features.items():
                out |= {(source, i, feature): value for i, value in zip(parts[source]["id"], values)}
    return out


def test_contest_feature_table(spark, root):
    train, test = (pd.read_parquet(f"{root}/contest_{name}.parquet") for name in ("train", "test"))
    got = contest_features.contest_feature_table(spark, root).toPandas()
    want = expected_features(train, test)
    assert len(got) == len(want)
    found = np.array([want[key] for key in zip(got["source"], got["id"], got["feature"])])
    np.testing.assert_allclose(got["value"], found, atol=1e-9)
