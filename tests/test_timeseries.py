import datetime

from pyspark.sql import functions as F

from tabloom.operators import timeseries as ts

DAY = datetime.date(2021, 3, 1)


def test_tasks_grow_with_the_rows(spark):
    rows = spark.range(4000).select((F.col("id") % 400).alias("page_id"), "id")
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert ts.in_bounded_tasks(rows, ["page_id"]).rdd.getNumPartitions() == least
    spread = ts.in_bounded_tasks(rows, ["page_id"], rows_per_task=100)
    assert spread.rdd.getNumPartitions() == 40
    assert spread.select("page_id", F.spark_partition_id().alias("task")).distinct().count() == 400


def test_missing_days_are_inserted_without_a_join(spark):
    rows = [(page, DAY + datetime.timedelta(day), value) for page, day, value in [(1, 0, 5), (1, 3, 8), (1, 3, 9), (2, 7, 1)]]
    df = ts.regularize(spark.createDataFrame(rows, "page_id long, ds date, views long"), ["page_id"], "ds", "views")
    got = sorted((r.page_id, (r.ds - DAY).days, r.views or 0, r.inserted) for r in df.collect())
    assert got == [(1, 0, 5, False), (1, 1, 0, True), (1, 2, 0, True), (1, 3, 8, False), (1, 3, 9, False), (2, 7, 1, False)]
    assert "Join" not in df._jdf.queryExecution().optimizedPlan().toString()
