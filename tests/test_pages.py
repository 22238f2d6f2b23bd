import numpy as np
from pyspark.sql import functions as F

from tabloom.plans import pages
from tests.conftest import assert_matches_sql


def test_ingest(spark, root, duck):
    assert_matches_sql(pages.page_views_ingest(spark, root), duck, pages.INGEST_SQL)


def test_restatements(spark, root, duck):
    assert_matches_sql(pages.page_views_restatements(spark, root), duck, pages.RESTATEMENTS_SQL)


def test_rolling(spark, root, duck):
    assert_matches_sql(pages.page_views_rolling_zscore(spark, root), duck, pages.ROLLING_ZSCORE_SQL)


def test_top_pages(spark, root, duck):
    assert_matches_sql(pages.page_views_top_pages(spark, root), duck, pages.TOP_PAGES_SQL)


def test_event_days(spark, root, duck):
    assert_matches_sql(pages.page_views_event_days(spark, root), duck, pages.EVENT_DAYS_SQL)


def test_box_stats(spark, root, duck):
    assert_matches_sql(pages.page_views_monthly_box_stats(spark, root), duck, pages.BOX_STATS_SQL)


def test_approx(spark, root, duck):
    exact = duck.execute(f"WITH {pages.CURRENT_CTE} SELECT site, list(views ORDER BY views) AS v FROM cur GROUP BY site").fetchall()
    got = {r.site: r for r in pages.page_views_site_percentiles_approx(spark, root).collect()}
    for site, vals in exact:
        n = len(vals)
        r = got[site]
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = np.searchsorted(vals, v, "left"), np.searchsorted(vals, v, "right")
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
    pages_exact = {(s, str(m)[:10]): (p, v) for s, m, p, v in duck.execute(
        f"WITH {pages.CURRENT_CTE} SELECT site, date_trunc('month', ds), count(DISTINCT page_id), sum(views) FROM cur GROUP BY ALL").fetchall()}
    for r in pages.page_views_monthly_pages_approx(spark, root).collect():
        p, v = pages_exact[(r.site, str(r.month))]
        assert abs(r.pages - p) <= 0.02 * p and r.views == v


def test_regularize(spark, root, duck):
    assert_matches_sql(pages.page_series_regularize_fill(spark, root), duck, pages.REGULARIZE_SQL)


def test_detrend(spark, root, duck):
    assert_matches_sql(pages.page_series_detrend(spark, root), duck, pages.DETREND_SQL)


def test_decompose(spark, root, duck):
    df = pages.page_series_decompose(spark, root)
    assert_matches_sql(df, duck, pages.DECOMPOSE_SQL)


def test_anomaly_repair(spark, root, duck):
    assert_matches_sql(pages.page_series_anomaly_repair(spark, root), duck, pages.ANOMALY_REPAIR_SQL)


def test_naive_accuracy(spark, root, duck):
    assert_matches_sql(pages.page_forecast_naive_accuracy(spark, root), duck, pages.NAIVE_ACCURACY_SQL)


def test_forecast_design(spark, root):
    df = pages.page_forecast_design(spark, root)
    r = df.filter(F.size("events") > 0).first()
    assert r is not None and all("|" in e for e in r.events)
    fut = df.groupBy("page_id").agg(F.sum(F.col("is_future").cast("int")).alias("f")).collect()
    assert all(x.f == 365 for x in fut)
