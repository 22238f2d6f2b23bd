"""Daily page-view feed (``page_views``) and event calendar
(``holiday_calendar``): the current daily table, restatement audit, rolling
z-scores, top pages, event-day totals, box statistics, approximate
percentiles and distinct counts, and the per-page log series (gap filling,
detrending, decomposition, anomaly repair, forecast inputs and a naive
forecast score)."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.functions.columns import safe_div
from tabloom.operators import timeseries as ts
from tabloom.operators.grouping import top_n_per_group
from tabloom.operators.profile import box_stats
from tabloom.operators.quantiles import exact_quantile
from tabloom.session import stored
from tabloom.sources import read_table, read_with_schema, save_table
from tabloom.sources.tables import table_path

TABLE = "page_views"
CALENDAR = "holiday_calendar"
KEY = ["page_id", "ds"]
PAGE_VIEWS_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("site", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("ds", T.DateType()), T.StructField("views", T.LongType()),
    T.StructField("recorded_at", T.TimestampNTZType())])


def load(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def load_calendar(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CALENDAR)


def clean_site(c: F.Column) -> F.Column:
    """Site names trimmed and lower-cased."""
    return F.lower(F.trim(c))


def is_valid(df: DataFrame) -> F.Column:
    return F.col("views").isNotNull() & (F.col("views") >= 0)


def current_daily(df: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Per (page_id, ds), the valid record with the latest recorded_at: its views and the columns in ``also``.

    Only the named columns are read and shuffled.
    """
    valid = df.filter(is_valid(df)).select(*KEY, "recorded_at", "views", *also)
    cur = ts.latest_per_key(ts.in_bounded_tasks(valid, ["page_id"]), KEY, "recorded_at", ["views", *also])
    return cur.withColumn("site", clean_site(F.col("site"))) if "site" in also else cur


def in_year(day: F.Column, year: int) -> F.Column:
    """Whether a date lies in ``year``, as a range that file statistics can decide."""
    return day.between(datetime.date(year, 1, 1), datetime.date(year, 12, 31))


def current_positive(df: DataFrame) -> DataFrame:
    """Per (page_id, ds), the latest record with views above 0. All rows of a page are in one task."""
    positive = df.filter(F.col("views") > 0).select(*KEY, "recorded_at", "views")
    return ts.latest_per_key(ts.in_bounded_tasks(positive, ["page_id"]), KEY, "recorded_at", ["views"])


CURRENT_CTE = """cur AS (
  SELECT page_id, ds, views, lower(trim(site)) AS site, path, title, recorded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY page_id, ds ORDER BY recorded_at DESC) AS rn
        FROM page_views WHERE views IS NOT NULL AND views >= 0) WHERE rn = 1)"""


def page_views_ingest(spark: SparkSession, root: str) -> DataFrame:
    cur = current_daily(read_with_schema(spark, table_path(root, TABLE), PAGE_VIEWS_SCHEMA), ["site", "path", "title"])
    return cur.select("page_id", "site", "path", "title", "ds", "views", "recorded_at")


INGEST_SQL = f"WITH {CURRENT_CTE} SELECT page_id, site, path, title, ds, views, recorded_at FROM cur"


def ingest_page_views(spark: SparkSession, feed_path: str, out_dir: str) -> dict[str, str]:
    """Batch job: read the feed with its declared schema (rejecting files that
    differ), quarantine invalid records with a reason, and write the current
    table partitioned by month of ds."""
    feed = read_with_schema(spark, feed_path, PAGE_VIEWS_SCHEMA)
    reason = F.when(F.col("views").isNull(), "null views").when(F.col("views") < 0, "negative views")
    bad = feed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    cur = current_daily(feed, ["site", "path", "title"]).select("page_id", "site", "path", "title", "ds", "views", "recorded_at")
    paths = {"table": f"{out_dir}/page_views_current", "quarantine": f"{out_dir}/page_views_quarantine"}
    save_table(cur.withColumn("month", F.date_format("ds", "yyyy-MM")), paths["table"], partition_by=["month"])
    save_table(bad, paths["quarantine"])
    return paths


def page_views_restatements(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    valid = df.filter(is_valid(df))
    agg = valid.groupBy(*KEY).agg(F.min(F.struct("recorded_at", "views")).alias("f"),
                                  F.max(F.struct("recorded_at", "views")).alias("l"))
    delay = F.floor((F.unix_micros(F.col("l.recorded_at").cast("timestamp"))
                     - F.unix_micros(F.col("f.recorded_at").cast("timestamp"))) / 86_400_000_000)
    return agg.filter(F.col("f.views") != F.col("l.views")).select(
        "page_id", "ds", F.col("f.views").alias("first_views"), F.col("l.views").alias("final_views"),
        (F.col("l.views") - F.col("f.views")).alias("change"), F.col("f.recorded_at").alias("first_recorded_at"),
        F.col("l.recorded_at").alias("final_recorded_at"), delay.cast("int").alias("delay_days"))


RESTATEMENTS_SQL = """
WITH v AS (SELECT DISTINCT page_id, ds, views, recorded_at FROM page_views WHERE views IS NOT NULL AND views >= 0),
a AS (SELECT page_id, ds, arg_min(views, recorded_at) AS first_views, arg_max(views, recorded_at) AS final_views,
             min(recorded_at) AS first_recorded_at, max(recorded_at) AS final_recorded_at FROM v GROUP BY page_id, ds)
SELECT page_id, ds, first_views, final_views, final_views - first_views AS change, first_recorded_at, final_recorded_at,
  CAST(floor((epoch_us(final_recorded_at) - epoch_us(first_recorded_at)) / 86400000000) AS INTEGER) AS delay_days
FROM a WHERE first_views <> final_views
"""


def page_views_rolling_zscore(spark: SparkSession, root: str, window: int = 7) -> DataFrame:
    cur = current_daily(load(spark, root)).select("page_id", "ds", "views")
    mean, std, cnt = ts.trailing_stats(F.col("views").cast("double"), ["page_id"], "ds", window)
    full = cnt == window
    out = cur.select("page_id", "ds", "views", F.when(full, mean).alias("roll_mean"), F.when(full, std).alias("roll_std"))
    return out.withColumn("z", F.when(F.col("roll_std") > 0,
                                      (F.col("views") - F.col("roll_mean")) / F.col("roll_std")))


ROLLING_ZSCORE_SQL = f"""
WITH {CURRENT_CTE},
r AS (SELECT page_id, ds, views,
        avg(views) OVER w AS m, stddev_pop(views) OVER w AS s, count(views) OVER w AS c
      FROM cur WINDOW w AS (PARTITION BY page_id ORDER BY ds RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING))
SELECT page_id, ds, views, CASE WHEN c = 7 THEN m END AS roll_mean, CASE WHEN c = 7 THEN s END AS roll_std,
  CASE WHEN c = 7 AND s > 0 THEN (views - m) / s END AS z
FROM r
"""


def page_views_top_pages(spark: SparkSession, root: str, year: int = 2021, k: int = 10) -> DataFrame:
    cur = current_daily(load(spark, root).filter(in_year(F.col("ds"), year)), ["site"])
    totals = cur.groupBy("site", "page_id").agg(F.sum("views").alias("total_views"), F.count(F.lit(1)).alias("days"))
    top = top_n_per_group(totals, ["site"], [F.col("total_views").desc(), F.col("page_id")], k, salt_cols=["page_id"])
    return top.select("site", F.col("rank").cast("int").alias("rank"), "page_id", "total_views", "days")


TOP_PAGES_SQL = f"""
WITH {CURRENT_CTE},
t AS (SELECT site, page_id, sum(views) AS total_views, count(*) AS days FROM cur WHERE year(ds) = 2021 GROUP BY ALL)
SELECT site, CAST(rk AS INTEGER) AS rank, page_id, CAST(total_views AS BIGINT) AS total_views, days FROM (
  SELECT *, row_number() OVER (PARTITION BY site ORDER BY total_views DESC, page_id) AS rk FROM t) WHERE rk <= 10
"""


def page_views_event_days(spark: SparkSession, root: str) -> DataFrame:
    cur = current_daily(load(spark, root))
    daily = cur.groupBy(F.col("ds").alias("day")).agg(F.sum("views").alias("views"),
                                                      F.count(F.lit(1)).alias("pages"))
    days = ts.calendar_days(load_calendar(spark, root)).dropDuplicates(["holiday", "event_date", "offset"])
    return F.broadcast(days).join(daily, "day").select(
        "holiday", "event_date", F.col("offset").cast("int").alias("offset"), "day", "views", "pages")


EVENT_DAYS_SQL = f"""
WITH {CURRENT_CTE},
d AS (SELECT ds AS day, sum(views) AS views, count(*) AS pages FROM cur GROUP BY ds),
c AS (SELECT DISTINCT holiday, ds AS event_date, CAST(o AS INTEGER) AS "offset", ds + CAST(o AS INTEGER) AS day
      FROM holiday_calendar, LATERAL (SELECT unnest(range(lower_window, upper_window + 1)) AS o))
SELECT holiday, event_date, "offset", day, CAST(views AS BIGINT) AS views, pages FROM c JOIN d USING (day)
"""


def page_views_monthly_box_stats(spark: SparkSession, root: str) -> DataFrame:
    cur = current_daily(load(spark, root), ["site"]).withColumn("month", F.month("ds"))
    b = box_stats(cur, ["site", "month"], "views")
    return b.select("site", F.col("month").cast("int").alias("month"), "n", "q1", "median", "q3", "iqr",
                    "lower_whisker", "upper_whisker", "outliers")


BOX_STATS_SQL = f"""
WITH {CURRENT_CTE},
q AS (SELECT site, month(ds) AS month, count(*) AS n, quantile_cont(views, 0.25) AS q1, quantile_cont(views, 0.5) AS median,
             quantile_cont(views, 0.75) AS q3 FROM cur GROUP BY ALL)
SELECT q.site, CAST(q.month AS INTEGER) AS month, n, q1, median, q3, q3 - q1 AS iqr,
  min(views) FILTER (WHERE views >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(views) FILTER (WHERE views <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE views < q1 - 1.5 * (q3 - q1) OR views > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN cur c ON c.site = q.site AND month(c.ds) = q.month GROUP BY q.site, q.month, n, q1, median, q3
"""


def page_views_site_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """One pass of mergeable quantile sketches; rank error at most n/1000."""
    cur = current_daily(load(spark, root), ["site"])
    return cur.groupBy("site").agg(F.count(F.lit(1)).alias("n"),
                                   F.percentile_approx("views", [0.5, 0.9, 0.99], 1000).alias("_p")).select(
        "site", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p90"), F.col("_p")[2].alias("p99"))


def page_views_monthly_pages_approx(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog++ distinct pages (relative std 0.5%) and exact view sums."""
    cur = current_daily(load(spark, root), ["site"])
    return cur.groupBy("site", F.trunc("ds", "month").alias("month")).agg(
        F.approx_count_distinct("page_id", 0.005).alias("pages"), F.sum("views").alias("views"))


def log_series(df: DataFrame) -> DataFrame:
    """Per page: gap-free daily current positive views, missing days filled by
    linear interpolation, with y = ln(filled)."""
    pos = current_positive(df).select("page_id", "ds", "views")
    reg = ts.regularize(pos, ["page_id"], "ds", "views")
    filled = ts.interpolate(reg, ["page_id"], "ds", "views", "filled")
    return filled.withColumn("y", F.log(F.col("filled")))


SERIES_CTE = """pos AS (
  SELECT page_id, ds, views FROM (
    SELECT *, row_number() OVER (PARTITION BY page_id, ds ORDER BY recorded_at DESC) AS rn FROM page_views WHERE views > 0)
  WHERE rn = 1),
span AS (SELECT page_id, min(ds) AS lo, max(ds) AS hi FROM pos GROUP BY page_id),
days AS (SELECT page_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS ds FROM span),
reg AS (SELECT d.page_id, d.ds, p.views FROM days d LEFT JOIN pos p USING (page_id, ds)),
nb AS (SELECT *,
         last_value(CASE WHEN views IS NOT NULL THEN ds END IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
         last_value(views IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
         first_value(CASE WHEN views IS NOT NULL THEN ds END IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd,
         first_value(views IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
       FROM reg),
ser AS (SELECT page_id, ds, views, views IS NULL AS inserted,
          CASE WHEN views IS NOT NULL THEN CAST(views AS DOUBLE)
               WHEN nd = pd THEN CAST(pv AS DOUBLE)
               ELSE pv + (nv - pv) * (ds - pd) / (nd - pd) END AS filled
        FROM nb)"""


def page_series_regularize_fill(spark: SparkSession, root: str) -> DataFrame:
    s = log_series(load(spark, root))
    return s.select("page_id", "ds", "views", "filled", "inserted")


REGULARIZE_SQL = f"WITH {SERIES_CTE} SELECT page_id, ds, views, filled, inserted FROM ser"


def page_series_detrend(spark: SparkSession, root: str) -> DataFrame:
    s = log_series(load(spark, root))
    first = F.min("ds").over(Window.partitionBy("page_id"))
    s = s.withColumn("t", F.datediff("ds", first).cast("double"))
    fit = ts.linear_trend(s, ["page_id"], "t", "y")
    j = s.join(fit, "page_id")
    trend = F.col("_a") + F.col("_b") * F.col("t")
    j = j.withColumn("trend", trend)
    mean_trend = F.avg("trend").over(Window.partitionBy("page_id"))
    return j.select("page_id", "ds", "y", "trend", (F.col("y") - F.col("trend") + mean_trend).alias("detrended"))


DETREND_SQL = f"""
WITH {SERIES_CTE},
y AS (SELECT page_id, ds, ln(filled) AS y, CAST(ds - min(ds) OVER (PARTITION BY page_id) AS DOUBLE) AS t FROM ser),
f AS (SELECT page_id, regr_intercept(y, t) AS a, regr_slope(y, t) AS b FROM y GROUP BY page_id),
j AS (SELECT y.*, a + b * t AS trend FROM y JOIN f USING (page_id))
SELECT page_id, ds, y, trend, y - trend + avg(trend) OVER (PARTITION BY page_id) AS detrended FROM j
"""


def page_series_decompose(spark: SparkSession, root: str) -> DataFrame:
    s = log_series(load(spark, root)).select("page_id", "ds", "y")
    d = ts.seasonal_decompose(s, ["page_id"], "ds", "y", 7)
    return d.select("page_id", "ds", "y", "trend", "seasonal", "resid",
                    ts.series_zscore(F.col("resid"), ["page_id"]).alias("resid_z"))


DECOMPOSE_SQL = f"""
WITH {SERIES_CTE},
y AS (SELECT page_id, ds, ln(filled) AS y, CAST(ds - min(ds) OVER (PARTITION BY page_id) AS INTEGER) AS t FROM ser),
m AS (SELECT *, CASE WHEN count(y) OVER w = 7 THEN avg(y) OVER w END AS trend FROM y
      WINDOW w AS (PARTITION BY page_id ORDER BY ds ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
pm AS (SELECT page_id, t % 7 AS phase, avg(y - trend) AS pm FROM m GROUP BY page_id, t % 7),
pmm AS (SELECT page_id, sum(pm) / 7 AS pmm FROM pm GROUP BY page_id),
s AS (SELECT m.page_id, m.ds, m.y, m.trend, pm.pm - pmm.pmm AS seasonal, m.y - m.trend - (pm.pm - pmm.pmm) AS resid
      FROM m JOIN pm ON m.page_id = pm.page_id AND m.t % 7 = pm.phase JOIN pmm ON m.page_id = pmm.page_id)
SELECT page_id, ds, y, trend, seasonal, resid,
  CASE WHEN stddev_pop(resid) OVER (PARTITION BY page_id) > 1e-9 * (1 + abs(avg(resid) OVER (PARTITION BY page_id)))
       THEN (resid - avg(resid) OVER (PARTITION BY page_id)) / stddev_pop(resid) OVER (PARTITION BY page_id) END AS resid_z
FROM s
"""


def event_day_flags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct days covered by some calendar window (a small fixed table)."""
    return ts.calendar_days(load_calendar(spark, root)).select(F.col("day").alias("ds")).distinct().withColumn(
        "is_event", F.lit(True))


def repair_anomalies(series: DataFrame, events: DataFrame, window: int = 7, limit: float = 3.0) -> DataFrame:
    """Flag |trailing z| above the limit off event days and re-interpolate
    the flagged days from the nearest unflagged ones."""
    mean, std, cnt = ts.trailing_stats(F.col("y"), ["page_id"], "ds", window)
    z = F.when((cnt == window) & (std > 0), (F.col("y") - mean) / std)
    s = series.withColumn("z", z).join(F.broadcast(events), "ds", "left")
    s = s.withColumn("flagged", F.coalesce(F.abs(F.col("z")) > limit, F.lit(False)) & F.col("is_event").isNull())
    s = s.withColumn("_kept", F.when(~F.col("flagged"), F.col("y")))
    s = ts.interpolate(s, ["page_id"], "ds", "_kept", "repaired")
    return s.drop("_kept", "is_event")


def page_series_anomaly_repair(spark: SparkSession, root: str) -> DataFrame:
    s = log_series(load(spark, root)).select("page_id", "ds", "y")
    r = repair_anomalies(s, event_day_flags(spark, root))
    return r.select("page_id", "ds", "y", "z", "flagged", "repaired")


ANOMALY_REPAIR_SQL = f"""
WITH {SERIES_CTE},
y AS (SELECT page_id, ds, ln(filled) AS y FROM ser),
ev AS (SELECT DISTINCT ds + CAST(o AS INTEGER) AS ds FROM holiday_calendar, LATERAL (SELECT unnest(range(lower_window, upper_window + 1)) AS o)),
z AS (SELECT y.*, CASE WHEN count(y) OVER w = 7 AND stddev_pop(y) OVER w > 0 THEN (y - avg(y) OVER w) / stddev_pop(y) OVER w END AS z
      FROM y WINDOW w AS (PARTITION BY page_id ORDER BY ds RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)),
f AS (SELECT z.*, coalesce(abs(z) > 3, false) AND ev.ds IS NULL AS flagged FROM z LEFT JOIN ev USING (ds)),
k AS (SELECT *, CASE WHEN NOT flagged THEN y END AS kept FROM f),
kb AS (SELECT *,
         last_value(CASE WHEN kept IS NOT NULL THEN ds END IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pd,
         last_value(kept IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY ds ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
         first_value(CASE WHEN kept IS NOT NULL THEN ds END IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nd,
         first_value(kept IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY ds ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv
       FROM k)
SELECT page_id, ds, y, z, flagged,
  CASE WHEN kept IS NOT NULL THEN kept WHEN pd IS NOT NULL AND nd IS NOT NULL AND nd = pd THEN pv
       WHEN pd IS NOT NULL AND nd IS NOT NULL THEN pv + (nv - pv) * (ds - pd) / (nd - pd)
       ELSE coalesce(pv, nv) END AS repaired
FROM kb
"""


def event_labels(spark: SparkSession, root: str) -> DataFrame:
    """Per covered day, the sorted 'holiday|offset' labels (a small table)."""
    days = ts.calendar_days(load_calendar(spark, root))
    lab = F.concat_ws("|", F.col("holiday"), F.col("offset").cast("string"))
    return days.groupBy(F.col("day").alias("ds")).agg(F.array_sort(F.collect_set(lab)).alias("events"))


def page_forecast_design(spark: SparkSession, root: str, horizon: int = 365) -> DataFrame:
    pos = current_positive(load(spark, root))
    span = pos.groupBy("page_id").agg(F.min("ds").alias("_lo"), F.max("ds").alias("_hi"))
    days = span.select("page_id", "_hi", F.explode(F.sequence(
        "_lo", F.date_add("_hi", horizon), F.expr("INTERVAL 1 DAY"))).alias("ds"))
    days = days.withColumn("is_future", F.col("ds") > F.col("_hi"))
    terms = ts.fourier_terms(F.col("ds"), 7.0, 3, ("ws", "wc")) + ts.fourier_terms(F.col("ds"), 365.25, 3, ("ys", "yc"))
    ev = event_labels(spark, root)
    j = days.join(F.broadcast(ev), "ds", "left")
    return j.select("page_id", "ds", "is_future", *terms,
                    F.coalesce("events", F.array().cast("array<string>")).alias("events"))


def page_forecast_naive_accuracy(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Same-weekday-last-week forecast, joined to actual values by date."""
    s = log_series(load(spark, root)).select("page_id", "ds", "y", "inserted")
    actual = s.filter(~F.col("inserted") & (F.year("ds") == year)).select("page_id", "ds", F.col("y").alias("actual"))
    prior = s.select("page_id", F.date_add("ds", 7).alias("ds"), F.col("y").alias("forecast"))
    scored = actual.join(prior, ["page_id", "ds"]).select("page_id", F.abs(F.col("actual") - F.col("forecast")).alias("err"))
    scored = stored(scored, "errors")
    per = scored.groupBy("page_id").agg(F.count(F.lit(1)).alias("n"), F.percentile("err", 0.5).alias("median_abs_error"))
    n_all = scored.count()
    med = exact_quantile(scored, "err", 0.5)
    spark_ = scored.sparkSession
    overall = spark_.createDataFrame([(None, n_all, med)], "page_id long, n long, median_abs_error double")
    out = per.unionByName(overall.filter(F.col("n") > 0))
    return out.select("page_id", "n", "median_abs_error", (1 - F.col("median_abs_error")).alias("accuracy"))


NAIVE_ACCURACY_SQL = f"""
WITH {SERIES_CTE},
y AS (SELECT page_id, ds, ln(filled) AS y, inserted FROM ser),
sc AS (SELECT a.page_id, abs(a.y - p.y) AS err FROM y a JOIN y p ON p.page_id = a.page_id AND p.ds = a.ds - 7
       WHERE NOT a.inserted AND year(a.ds) = 2021)
SELECT page_id, count(*) AS n, quantile_cont(err, 0.5) AS median_abs_error, 1 - quantile_cont(err, 0.5) AS accuracy
FROM sc GROUP BY page_id
UNION ALL
SELECT NULL, count(*), quantile_cont(err, 0.5), 1 - quantile_cont(err, 0.5) FROM sc HAVING count(*) > 0
"""


def site_daily_totals(current: DataFrame) -> DataFrame:
    """Daily total views and counted pages per site from a current table."""
    return current.groupBy("site", "ds").agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("pages"))


SITE_DAILY_SQL = f"""
WITH {CURRENT_CTE}
SELECT site, ds, CAST(sum(views) AS BIGINT) AS views, count(*) AS pages FROM cur GROUP BY site, ds
"""


MERGED_CURRENT_SQL = f"WITH {CURRENT_CTE} SELECT page_id, site, ds, views, recorded_at FROM cur"
