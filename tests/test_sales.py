import numpy as np
import pandas as pd

from tabloom.plans import sales
from tests.conftest import assert_matches_sql


def test_clean(spark, root, duck):
    assert_matches_sql(sales.store_sales_clean_features(spark, root), duck, sales.CLEAN_FEATURES_SQL)


def test_codes(spark, root, duck):
    assert_matches_sql(sales.store_sales_code_features(spark, root), duck, sales.CODE_FEATURES_SQL)


def test_weight_impute(spark, root, duck):
    assert_matches_sql(sales.store_weight_group_impute(spark, root), duck, sales.WEIGHT_IMPUTE_SQL)


def test_group_features(spark, root, duck):
    assert_matches_sql(sales.sales_group_features(spark, root), duck, sales.GROUP_FEATURES_SQL)


def test_baseline(spark, root, duck):
    assert_matches_sql(sales.sales_baseline_regression_metrics(spark, root), duck, sales.BASELINE_METRICS_SQL)
    assert_matches_sql(sales.sales_baseline_relative_error(spark, root), duck, sales.RELATIVE_ERROR_SQL)


def test_train_stats(spark, root, duck):
    assert_matches_sql(sales.sales_train_stats_lookup(spark, root), duck, sales.TRAIN_STATS_SQL)


def test_trend_fit(spark, root):
    pdf = pd.read_parquet(f"{root}/store_sales.parquet")
    rows = {r.Outlet_Type: r for r in sales.sales_trend_fit(spark, root).collect()}
    for t, g in pdf.groupby("Outlet_Type"):
        x, y = g["Item_MRP"].values, g["Item_Outlet_Sales"].values
        b, a = np.polyfit(x, y, 1)
        c2, c1, c0 = np.polyfit(x, y, 2)
        r = rows[t]
        assert np.allclose([r.slope, r.intercept], [b, a], rtol=1e-6)
        assert np.allclose([r.c0, r.c1, r.c2], [c0, c1, c2], rtol=1e-5, atol=1e-8)
        res = y - np.polyval([c2, c1, c0], x)
        assert abs(r.r2_quadratic - (1 - (res ** 2).sum() / ((y - y.mean()) ** 2).sum())) < 1e-6


def test_mutual_information_of_categories(spark, root):
    """Against all pairs: levels seen once are left out, spellings of a level are merged."""
    got = {r.feature: r.mi for r in sales.sales_mutual_information(spark, root).collect()}
    table = pd.read_parquet(f"{root}/store_sales.parquet")
    table["Item_Fat_Content"] = table.Item_Fat_Content.replace({"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"})
    assert set(got) == set(table.columns) - {"Item_Outlet_Sales"} and all(v is None or v >= 0 for v in got.values())
    psi = lambda n: sum(1 / i for i in range(1, int(n))) - 0.5772156649015329
    for c in ("Outlet_Type", "Outlet_Establishment_Year", "Item_Fat_Content", "Outlet_Size", "Item_Identifier"):
        rows = table[[c, "Item_Outlet_Sales"]].dropna()
        rows = rows[rows.groupby(c)[c].transform("size") > 1]
        y, terms = rows.Item_Outlet_Sales.to_numpy(), []
        for level, value in zip(rows[c], y):
            own = np.sort(abs(y[(rows[c] == level).to_numpy()] - value))[1:]
            k = min(3, len(own))
            m = (abs(y - value) < own[k - 1]).sum() if own[k - 1] > 0 else (y == value).sum()
            terms.append(psi(k) - psi(len(own) + 1) - psi(m))
        assert abs(got[c] - max(0, psi(len(y)) + np.mean(terms))) < 0.005, c
