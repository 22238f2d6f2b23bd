"""Shared fixtures: a local Spark session and DuckDB comparisons.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = ["page_views", "holiday_calendar", "weather_daily", "bank_calls", "store_sales", "contest_train",
          "contest_test", "pet_listings", "salary_survey", "clinic_visits", "housing_blocks"]


def data_root(sf: str = "sf0.01") -> str:
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="tabloom-test-ckpt-")
    session = (SparkSession.builder.master("local[*]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", ckpt)
               .config("spark.driver.memory", "6g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x, digits) for x in v.tolist())
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0):
        return v.date()
    return v


def rows_of(records, digits):
    out = [tuple(_norm(v, digits) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches_sql(df, duck, sql, digits=6):
    """The Spark result equals the DuckDB result, rows in any order."""
    got_cols = df.columns
    want = duck.execute(sql).fetchdf()
    assert list(want.columns) == got_cols, (list(want.columns), got_cols)
    got = rows_of([tuple(r) for r in df.collect()], digits)
    exp = rows_of([tuple(None if (isinstance(x, float) and math.isnan(x)) or x is pd.NaT or
                         (np.ndim(x) == 0 and pd.isna(x))
                         else x for x in r) for r in want.itertuples(index=False)], digits)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert _close(g, e, digits), (g, e)


def _close(a, b, digits):
    if len(a) != len(b):
        return False
    tol = 10 ** (-digits + 1)
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if abs(x - y) > tol * max(1.0, abs(y)):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y, digits):
                return False
        elif hasattr(x, "date") and hasattr(y, "date") and type(x) is not type(y):
            if str(x)[:10] != str(y)[:10]:
                return False
        elif x != y:
            return False
    return True


@pytest.fixture(autouse=True, scope="module")
def _release_cache(spark):
    """Drop cached tables after each test module so one session stays lean."""
    yield
    spark.catalog.clearCache()
