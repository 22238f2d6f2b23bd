import numpy as np
import pandas as pd

from tabloom.plans import housing
from tests.conftest import assert_matches_sql


def _pdf(root):
    return pd.read_parquet(f"{root}/housing_blocks.parquet")


def test_derived(spark, root, duck):
    assert_matches_sql(housing.housing_derived_features(spark, root), duck, housing.DERIVED_FEATURES_SQL)


def test_zscore(spark, root, duck):
    assert_matches_sql(housing.housing_zscore_screens(spark, root), duck, housing.ZSCORE_SCREENS_SQL)


def test_scaled(spark, root, duck):
    assert_matches_sql(housing.housing_scaled_features(spark, root), duck, housing.SCALED_FEATURES_SQL)


def test_long(spark, root, duck):
    df = housing.housing_long_format(spark, root)
    assert_matches_sql(df, duck, housing.LONG_FORMAT_SQL)


def test_poly_terms(spark, root, duck):
    assert_matches_sql(housing.housing_polynomial_terms(spark, root), duck, housing.POLYNOMIAL_TERMS_SQL)


def test_linear_coefficients(spark, root):
    pdf = _pdf(root)
    x = np.column_stack([np.ones(len(pdf))] + [pdf[c] for c in housing.FEATURES])
    want = np.linalg.lstsq(x, pdf[housing.LABEL], rcond=None)[0]
    got = {r.term: r.coefficient for r in housing.housing_linear_coefficients(spark, root).collect()}
    assert np.allclose([got["intercept"]] + [got[c] for c in housing.FEATURES], want, rtol=1e-6, atol=1e-8)


def test_pca(spark, root):
    pdf = _pdf(root)[housing.FEATURES]
    z = (pdf - pdf.mean()) / pdf.std(ddof=0)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z.T.values, ddof=1)))[::-1]
    rows = sorted(housing.housing_pca_variance(spark, root).collect(), key=lambda r: r.component)
    assert np.allclose([r.explained_variance for r in rows], vals)
    for r in rows:
        v = np.array(r.loadings)
        assert abs(np.linalg.norm(v) - 1) < 1e-9 and v[np.argmax(np.abs(v))] > 0
    m = next(r.component for r in rows if r.cumulative >= 0.85)
    assert [r.needed for r in rows] == [r.component <= m for r in rows]


def test_consensus(spark, root):
    pdf = _pdf(root)
    rows = {r.feature: r for r in housing.housing_feature_consensus(spark, root).collect()}
    for f in housing.FEATURES:
        sp = abs(pdf[f].rank().corr(pdf[housing.LABEL].rank()))
        assert abs(rows[f].spearman - sp) < 1e-9
        assert abs(rows[f].pearson - abs(pdf[f].corr(pdf[housing.LABEL]))) < 1e-9
        c = np.polyfit(pdf[f], pdf[housing.LABEL], 2)
        res = pdf[housing.LABEL] - np.polyval(c, pdf[f])
        r2 = 1 - (res ** 2).sum() / ((pdf[housing.LABEL] - pdf[housing.LABEL].mean()) ** 2).sum()
        assert abs(rows[f].quad_r2 - r2) < 1e-6
    assert sorted(r["rank"] for r in rows.values()) == list(range(1, 9))
