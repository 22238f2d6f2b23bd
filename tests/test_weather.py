from pyspark.sql import functions as F

from tabloom.plans import weather
from tests.conftest import assert_matches_sql


def test_ingest(spark, root, duck):
    assert_matches_sql(weather.weather_ingest_validate(spark, root), duck, weather.INGEST_VALIDATE_SQL)


def test_missing(spark, root, duck):
    assert_matches_sql(weather.weather_missing_by_location(spark, root), duck, weather.MISSING_BY_LOCATION_SQL)


def test_describe(spark, root, duck):
    assert_matches_sql(weather.weather_describe_by_location(spark, root), duck, weather.DESCRIBE_BY_LOCATION_SQL)


def test_histograms(spark, root, duck):
    df = weather.weather_histograms(spark, root)
    assert_matches_sql(df, duck, weather.HISTOGRAMS_SQL)
    base = weather.load(spark, root)
    sums = {r["column"]: r["s"] for r in df.groupBy("column").agg(F.sum("count").alias("s")).collect()}
    for c, s in sums.items():
        assert s == base.filter(F.col(c).isNotNull()).count()


def test_density(spark, root, duck):
    assert_matches_sql(weather.weather_temperature_density(spark, root), duck, weather.DENSITY_SQL)


def test_one_hot(spark, root, duck):
    assert_matches_sql(weather.weather_one_hot(spark, root), duck, weather.ONE_HOT_SQL)


def test_date_bands(spark, root, duck):
    assert_matches_sql(weather.weather_date_bands(spark, root), duck, weather.DATE_BANDS_SQL)


def test_temporal_holdout(spark, root, duck):
    assert_matches_sql(weather.weather_temporal_holdout(spark, root), duck, weather.TEMPORAL_HOLDOUT_SQL)


def test_threshold(spark, root, duck):
    assert_matches_sql(weather.weather_threshold_analysis(spark, root), duck, weather.THRESHOLD_SQL)


def test_ingest_writes_tables(spark, root, tmp_path):
    paths = weather.ingest_weather(spark, root, str(tmp_path))
    good = spark.read.parquet(paths["table"])
    bad = spark.read.parquet(paths["quarantine"])
    assert "year" in good.columns and bad.filter(F.size("broken_rules") == 0).count() == 0
    assert good.count() == weather.weather_ingest_validate(spark, root).count()
