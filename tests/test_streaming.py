import datetime as dt

from pyspark.sql import functions as F

from tabloom.plans import pages
from tabloom.sources import read_with_schema
from tabloom.sources.tables import table_path
from tabloom.streaming import page_views as pv
from tests.conftest import assert_matches_sql


def test_merge_equals_batch_and_is_idempotent(spark, root, duck, tmp_path):
    feed = read_with_schema(spark, table_path(root, "page_views"), pages.PAGE_VIEWS_SCHEMA)
    merge = pv.PageViewMerge(spark, str(tmp_path / "t"))
    days = sorted(r[0] for r in feed.select(pv.arrival_day()).distinct().collect())
    cut = days[len(days) // 2]
    merge.apply(feed, last_day=cut, days_per_job=200)          # first run stops half way
    merge.apply(feed, days_per_job=37)                          # resumed run
    want = ("WITH " + pages.CURRENT_CTE + " SELECT page_id, site, ds, views, recorded_at FROM cur")
    assert_matches_sql(merge.current(), duck, want)
    before = merge.current().count()
    n_commits = len(merge.committed_days())
    merge.apply(feed, days_per_job=37)                          # nothing left: no change
    assert merge.current().count() == before and len(merge.committed_days()) == n_commits
    assert spark.read.parquet(merge.quarantine).filter(F.col("reason").isNull()).count() == 0


def test_stream_matches_batch(spark, root, duck, tmp_path):
    df = pv.page_views_site_daily_stream(spark, root)
    assert_matches_sql(df, duck, pages.SITE_DAILY_SQL)


def test_totals_survive_replays_and_restatements(spark, tmp_path):
    # Made-up records: a restated count, one that moves to another site, and an old copy that comes late.
    feed = "page_id long, ds date, recorded_at timestamp_ntz, views long, site string"
    day, at = dt.date(2021, 1, 1), lambda hour: dt.datetime(2021, 1, 2, hour)
    batches = [[(1, day, at(3), 10, "a"), (2, day, at(3), 5, "a"), (2, day, at(4), 6, "a")],
               [(1, day, at(2), 99, "a"), (2, day, at(5), 7, "b")],
               []]
    for epoch, rows in enumerate(batches):
        for _ in range(2):  # the second call is a replay
            pv.SiteTotalsSink(spark, str(tmp_path))(spark.createDataFrame(rows, feed), epoch)
    totals = {tuple(r) for r in pv.SiteTotalsSink(spark, str(tmp_path)).totals().collect()}
    assert totals == {("a", day, 10, 1), ("b", day, 7, 1)}


def test_feed_is_staged_in_arrival_order(spark, root, tmp_path):
    feed = read_with_schema(spark, table_path(root, "page_views"), pages.PAGE_VIEWS_SCHEMA)
    pv.stage_in_arrival_order(spark, feed, str(tmp_path / "staged"))
    files = sorted((tmp_path / "staged").glob("part-*"), key=lambda f: f.stat().st_mtime)
    spans = [spark.read.parquet(str(f)).agg(F.min("recorded_at"), F.max("recorded_at")).first() for f in files]
    assert len(files) > 12
    assert all(before[1] < after[0] for before, after in zip(spans, spans[1:]))
