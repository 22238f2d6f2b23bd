"""Time-series operators over long tables ``(series keys, ds, value)``.

Every operator runs across all series at once.  Windows are partitioned by
the series key, whose groups are bounded by the calendar span rather than
by the row count, and successive windows on the same key reuse one hash
partitioning (no extra shuffle).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import col, safe_div


def day_number(ds: Column) -> Column:
    """Days since 1970-01-01."""
    return F.datediff(ds, F.to_date(F.lit("1970-01-01")))


def in_bounded_tasks(df: DataFrame, keys: Sequence[str], rows_per_task: int = 500_000) -> DataFrame:
    """The rows of each key together, in tasks of about ``rows_per_task`` rows however large the table is.

    There are at least as many tasks as the session asks of a shuffle. Counts ``df`` first.
    """
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(df.count() / rows_per_task))
    return df.repartition(tasks, *[col(k) for k in keys])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str, values: Sequence[str]) -> DataFrame:
    """For each key, the values of the row with the largest ``order``.

    A ``max`` over a struct led by ``order``. Spark sorts the rows of a task for it, so a large
    table should come from :func:`in_bounded_tasks`, which also spares the sort before the shuffle.
    """
    best = F.max(F.struct(col(order).alias("_o"), *[col(v).alias(v) for v in values])).alias("_best")
    agg = df.groupBy(*[col(k) for k in keys]).agg(best)
    return agg.select(*[col(k) for k in keys], F.col("_best._o").alias(order),
                      *[F.col(f"_best.{v}").alias(v) for v in values])


def regularize(df: DataFrame, keys: Sequence[str], ds: str, value: str, out_flag: str = "inserted") -> DataFrame:
    """Insert every missing day between each series' first and last day,
    with a null value and ``inserted`` true."""
    following = F.lead(col(ds)).over(Window.partitionBy(*[col(k) for k in keys]).orderBy(col(ds)))
    # Each known day brings along the missing days up to the next one, so no join is needed.
    days = F.sequence(col(ds), F.greatest(col(ds), F.date_sub(following, 1)), F.expr("INTERVAL 1 DAY"))
    out = df.select(*[col(k) for k in keys], col(ds).alias("_known"), col(value).alias("_value"), days.alias("_days")).select(
        *[col(k) for k in keys], "_known", "_value", F.explode("_days").alias(ds))
    out = out.select(*[col(k) for k in keys], col(ds), F.when(col(ds) == F.col("_known"), F.col("_value")).alias(value))
    return out.withColumn(out_flag, col(value).isNull())


def interpolate(df: DataFrame, keys: Sequence[str], ds: str, value: str, out: str,
                extend: bool = True) -> DataFrame:
    """Linear interpolation in time between the nearest known days.

    With ``extend``, days before the first or after the last known value take
    the nearest known value; otherwise they stay null.
    """
    t = day_number(col(ds))
    w_prev = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(ds)).rowsBetween(Window.unboundedPreceding, 0)
    # The next known value is the last one seen walking backwards: a growing
    # frame, linear per series (an unbounded-following frame is quadratic).
    w_next = Window.partitionBy(*[col(k) for k in keys]).orderBy(col(ds).desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    known = F.when(col(value).isNotNull(), F.struct(t.alias("t"), col(value).cast("double").alias("v")))
    # Last in ascending order, which later windows by day can use without another sort.
    staged = df.withColumn("_next", F.last(known, ignorenulls=True).over(w_next)).withColumn(
        "_prev", F.last(known, ignorenulls=True).over(w_prev))
    pt, pv, nt, nv = F.col("_prev.t"), F.col("_prev.v"), F.col("_next.t"), F.col("_next.v")
    lin = F.when(nt == pt, pv).otherwise(pv + (nv - pv) * (t - pt) / (nt - pt))
    filled = (F.when(col(value).isNotNull(), col(value).cast("double"))
              .when(F.col("_prev").isNotNull() & F.col("_next").isNotNull(), lin))
    if extend:
        filled = F.coalesce(filled, pv, nv)
    return staged.withColumn(out, filled).drop("_prev", "_next")


def trailing_stats(value: Column, keys: Sequence[str], ds: str, window: int) -> tuple[Column, Column, Column]:
    """Mean, population std and count of the ``window`` previous calendar days
    (the day itself excluded)."""
    w = (Window.partitionBy(*[col(k) for k in keys]).orderBy(day_number(col(ds)))
         .rangeBetween(-window, -1))
    return F.avg(value).over(w), F.stddev_pop(value).over(w), F.count(value).over(w)


def linear_trend(df: DataFrame, keys: Sequence[str], t: str, y: str) -> DataFrame:
    """Least-squares intercept and slope of y on t per series."""
    return df.groupBy(*[col(k) for k in keys]).agg(
        F.regr_intercept(col(y), col(t)).alias("_a"), F.regr_slope(col(y), col(t)).alias("_b"))


def seasonal_decompose(df: DataFrame, keys: Sequence[str], ds: str, y: str, period: int = 7) -> DataFrame:
    """Additive decomposition of a gap-free daily series.

    trend: centred moving average over ``period`` days (odd period), null at
    the ends; seasonal: zero-mean phase means of y - trend; resid: the rest.
    """
    half = period // 2
    k = [col(c) for c in keys]
    w_pos = Window.partitionBy(*k).orderBy(col(ds))
    w_ma = w_pos.rowsBetween(-half, half)
    staged = (df.withColumn("_t", F.row_number().over(w_pos) - 1)
              .withColumn("_ma", F.avg(col(y)).over(w_ma)).withColumn("_cnt", F.count(col(y)).over(w_ma)))
    staged = staged.withColumn("trend", F.when(F.col("_cnt") == period, F.col("_ma")))
    staged = staged.withColumn("_phase", F.pmod(F.col("_t"), F.lit(period)))
    w_phase = Window.partitionBy(*k, F.col("_phase"))
    # One sort by phase and day serves this window and those that follow.
    staged = staged.withColumn("_nth", F.row_number().over(w_phase.orderBy(col(ds))))
    staged = staged.withColumn("_pm", F.avg(col(y) - F.col("trend")).over(w_phase))
    staged = staged.withColumn("_pm_once", F.when(F.col("_nth") == 1, F.col("_pm")))
    staged = staged.withColumn("_pm_mean", F.sum("_pm_once").over(Window.partitionBy(*k)) / period)
    staged = staged.withColumn("seasonal", F.col("_pm") - F.col("_pm_mean"))
    staged = staged.withColumn("resid", col(y) - F.col("trend") - F.col("seasonal"))
    return staged.drop("_t", "_ma", "_cnt", "_phase", "_nth", "_pm", "_pm_once", "_pm_mean")


ZERO_SPREAD = 1e-9  # a std below this share of the mean's scale is rounding noise


def series_zscore(value: Column, keys: Sequence[str]) -> Column:
    """Whole-series z-score ignoring nulls; null when the std is zero (up to
    rounding noise, which would otherwise blow up into arbitrary z-scores)."""
    w = Window.partitionBy(*[col(k) for k in keys])
    mean, std = F.avg(value).over(w), F.stddev_pop(value).over(w)
    return safe_div(value - mean, F.when(std > ZERO_SPREAD * (1 + F.abs(mean)), std))


def fourier_terms(ds: Column, period: float, order: int, prefix: tuple[str, str]) -> list[Column]:
    e = day_number(ds).cast("double")
    out = []
    for k in range(1, order + 1):
        arg = 2 * math.pi * k * e / period
        out += [F.sin(arg).alias(f"{prefix[0]}_{k}"), F.cos(arg).alias(f"{prefix[1]}_{k}")]
    return out


def calendar_days(calendar: DataFrame) -> DataFrame:
    """One row per (holiday, event_date, offset, day) covered by a calendar
    row's window.  The calendar is a fixed small table."""
    return calendar.select(
        "holiday", F.col("ds").alias("event_date"),
        F.explode(F.sequence(F.col("lower_window"), F.col("upper_window"))).alias("offset")).withColumn(
        "day", F.date_add(F.col("event_date"), F.col("offset")))
