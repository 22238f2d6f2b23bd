"""Keeping page-view tables current as the feed arrives.

``PageViewMerge`` applies the feed one arrival day at a time.  Each day's
valid records (repeats collapsed) are written as that day's partition of a
change table with dynamic partition overwrite, its invalid records to a
quarantine partition, and only then is the day appended to a commit log.
The current table is the latest committed record per (page_id, ds), which
equals applying the days as upserts in order.  Re-running a day rewrites the
same partitions, so a stop at any point is resumed by starting after the
last committed day, without double counting.

``site_daily_stream`` reads the feed with Structured Streaming in arrival
order.  Each micro-batch stores its latest record per (page_id, ds), compares
it with those of earlier batches, and folds the changes into a versioned
(site, ds) totals table.  Both tables are keyed by the batch and a log names
the finished ones, so a restarted query neither loses nor double counts a batch.
"""

from __future__ import annotations

import datetime as dt
import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.operators import timeseries as ts
from tabloom.plans.pages import KEY, PAGE_VIEWS_SCHEMA, clean_site, is_valid


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def arrival_day(c: str = "recorded_at") -> F.Column:
    return F.to_date(F.col(c))


class PageViewMerge:
    """Arrival-day upserts of the page-view feed into a target folder."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")
        self.changes = f"{self.target}/changes"
        self.quarantine = f"{self.target}/quarantine"
        self.commits = f"{self.target}/commits"

    def committed_days(self) -> list[dt.date]:
        if not _exists(self.spark, self.commits):
            return []
        return sorted(r["arrival_day"] for r in self.spark.read.parquet(self.commits).select("arrival_day").collect())

    def apply(self, feed: DataFrame, first_day: dt.date | None = None, last_day: dt.date | None = None,
              days_per_job: int = 1) -> list[dt.date]:
        """Apply every uncommitted arrival day in the range, in order.

        Days are committed one by one; ``days_per_job`` only lets several
        consecutive days share one Spark job (each keeps its own partition
        and commit record).
        """
        done = set(self.committed_days())
        staged = feed.withColumn("arrival_day", arrival_day())
        if first_day is not None:
            staged = staged.filter(F.col("arrival_day") >= F.lit(first_day))
        if last_day is not None:
            staged = staged.filter(F.col("arrival_day") <= F.lit(last_day))
        days = sorted(r[0] for r in staged.select("arrival_day").distinct().collect())
        todo = [d for d in days if d not in done and (not done or d > max(done))]
        for i in range(0, len(todo), days_per_job):
            chunk = todo[i:i + days_per_job]
            batch = staged.filter(F.col("arrival_day").isin(chunk))
            valid = batch.filter(is_valid(batch))
            latest = ts.latest_per_key(valid, [*KEY, "arrival_day"], "recorded_at", ["views", "site", "path", "title"])
            (latest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("arrival_day").parquet(self.changes))
            reason = F.when(F.col("views").isNull(), "null views").when(F.col("views") < 0, "negative views")
            bad = batch.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            (bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("arrival_day").parquet(self.quarantine))
            stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
            log = self.spark.createDataFrame([(d, stamp) for d in chunk], "arrival_day date, committed_at timestamp")
            log.coalesce(1).write.mode("append").parquet(self.commits)
        return todo

    def current(self) -> DataFrame:
        """The current table: per (page_id, ds), the committed valid record
        with the latest recorded_at."""
        cols = "page_id long, site string, ds date, views long, recorded_at timestamp_ntz"
        if not _exists(self.spark, self.commits):
            return self.spark.createDataFrame([], cols)
        committed = self.spark.read.parquet(self.commits).select("arrival_day").distinct()
        changes = self.spark.read.parquet(self.changes).join(F.broadcast(committed), "arrival_day", "left_semi")
        cur = ts.latest_per_key(changes, KEY, "recorded_at", ["views", "site"])
        return cur.select("page_id", clean_site(F.col("site")).alias("site"), "ds", "views", "recorded_at")


def merge_job(spark: SparkSession, feed_path: str, target: str, first_day: str | None = None,
              last_day: str | None = None, days_per_job: int = 1) -> list[dt.date]:
    """Batch entry point: apply an arrival-day range of the feed at
    ``feed_path`` (read with its declared schema) to ``target``."""
    from tabloom.sources import read_with_schema
    feed = read_with_schema(spark, feed_path, PAGE_VIEWS_SCHEMA)
    parse = lambda s: dt.date.fromisoformat(s) if s else None
    return PageViewMerge(spark, target).apply(feed, parse(first_day), parse(last_day), days_per_job)


# Streaming --------------------------------------------------------------

ROWS_PER_FILE = 1_000_000


class SiteTotalsSink:
    """Counted records and versioned (site, ds) totals, with a log of the finished
    epochs for exactly-once folds."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target.rstrip("/")
        self.log = f"{self.target}/epochs"
        self._done: list[int] | None = None  # the log, read once

    def _epochs(self) -> list[int]:
        if self._done is None:
            log = self.spark.read.schema("epoch long").parquet(self.log).collect() if _exists(self.spark, self.log) else []
            self._done = sorted(r["epoch"] for r in log)
        return self._done

    def _read(self, table: str, epochs: list[int], schema: str) -> DataFrame:
        if not epochs:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.target}/{table}/epoch={e}" for e in epochs])

    def _counted(self, epochs: list[int]) -> DataFrame:
        return self._read("counted", epochs, "page_id long, ds date, recorded_at timestamp_ntz, views long, site string")

    def _totals(self, epochs: list[int]) -> DataFrame:
        return self._read("totals", epochs[-1:], "site string, ds date, views long, pages long")

    def totals(self) -> DataFrame:
        return self._totals(self._epochs())

    def _changes(self, epoch: int, done: list[int]) -> DataFrame:
        """What the records of ``epoch`` add to the totals, and what those they replace take away."""
        new = self._counted([epoch])
        first, last = new.agg(F.min("ds"), F.max("ds")).first()
        # The bounds let Parquet skip batches that arrived long after these days.
        earlier = self._counted(done).filter(F.col("ds").between(F.lit(first), F.lit(last)))
        old = ts.latest_per_key(earlier.join(new.select(*KEY), KEY, "left_semi"), KEY, "recorded_at", ["views", "site"])
        old = old.select(*KEY, F.struct("recorded_at", "views", "site").alias("old"))
        counts = new.join(old, KEY, "left").filter(F.col("old").isNull() | (F.col("recorded_at") > F.col("old.recorded_at")))
        added = F.struct("site", F.col("views").alias("d_views"), F.lit(1).alias("d_pages"))
        taken = F.struct(F.col("old.site").alias("site"), (-F.col("old.views")).alias("d_views"), F.lit(-1).alias("d_pages"))
        both = F.when(F.col("old").isNull(), F.array(added)).otherwise(F.array(added, taken))
        return counts.select("ds", F.inline(both))

    def __call__(self, valid: DataFrame, epoch: int) -> None:
        done = self._epochs()
        if epoch in done:
            return  # replayed batch: already folded in
        latest = ts.latest_per_key(valid, KEY, "recorded_at", ["views", "site"])
        latest.write.mode("overwrite").parquet(f"{self.target}/counted/epoch={epoch}")
        delta = self._changes(epoch, done).groupBy("site", "ds").agg(F.sum("d_views").alias("dv"), F.sum("d_pages").alias("dp"))
        merged = (self._totals(done).join(delta, ["site", "ds"], "full")
                  .select("site", "ds", (F.coalesce("views", F.lit(0)) + F.coalesce("dv", F.lit(0))).alias("views"),
                          (F.coalesce("pages", F.lit(0)) + F.coalesce("dp", F.lit(0))).alias("pages")))
        merged.write.mode("overwrite").parquet(f"{self.target}/totals/epoch={epoch}")
        self.spark.range(epoch, epoch + 1, numPartitions=1).toDF("epoch").write.mode("append").parquet(self.log)
        self._done = [*done, epoch]


def stage_in_arrival_order(spark: SparkSession, feed: DataFrame, staging: str, chunk: str = "month") -> int:
    """Write the feed as files in arrival order, so a file stream replays it in the
    order rows were received. Returns how many files hold about one arrival period."""
    size = feed.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.date_trunc(chunk, "recorded_at")).alias("periods")).first()
    periods = max(size["periods"], 1)
    per_period = math.ceil(size["rows"] / periods / ROWS_PER_FILE) or 1
    feed.repartitionByRange(periods * per_period, "recorded_at").write.mode("overwrite").parquet(staging)
    # A file stream takes the oldest files first, but the tasks end in any order.
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staging)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = sorted((f.getPath() for f in fs.listStatus(folder) if f.getPath().getName().startswith("part-")), key=lambda f: f.getName())
    start = int(time.time()) - len(files)
    for i, file in enumerate(files):
        fs.setTimes(file, (start + i) * 1000, -1)
    return per_period


def site_daily_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      files_per_trigger: int = 1) -> DataFrame:
    """Stream the staged feed to completion and return the site totals."""
    stream = (spark.readStream.schema(PAGE_VIEWS_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
              .option("recursiveFileLookup", "true").parquet(source))
    valid = stream.filter(is_valid(stream)).withColumn("site", clean_site(F.col("site")))
    sink = SiteTotalsSink(spark, target)
    query = (valid.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink.totals().filter(F.col("pages") > 0)


def page_views_incremental_merge(spark: SparkSession, root: str, days_per_job: int = 31) -> DataFrame:
    """Apply the whole feed by arrival day into a fresh target under the
    checkpoint folder and return the current table."""
    from tabloom.session import scratch_path
    from tabloom.sources import read_with_schema
    from tabloom.sources.tables import table_path
    feed = read_with_schema(spark, table_path(root, "page_views"), PAGE_VIEWS_SCHEMA)
    merge = PageViewMerge(spark, scratch_path(spark, "page-views-merge"))
    merge.apply(feed, days_per_job=days_per_job)
    return merge.current()


def page_views_site_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    """Replay the feed as a stream in arrival order and return the final
    daily totals per site."""
    from tabloom.session import scratch_path
    from tabloom.sources import read_with_schema
    from tabloom.sources.tables import table_path
    feed = read_with_schema(spark, table_path(root, "page_views"), PAGE_VIEWS_SCHEMA)
    staging = scratch_path(spark, "page-views-arrivals")
    files = stage_in_arrival_order(spark, feed, staging)
    return site_daily_stream(spark, staging, scratch_path(spark, "site-totals"), scratch_path(spark, "site-stream-ckpt"), files)
