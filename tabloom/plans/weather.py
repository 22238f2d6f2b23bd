"""Daily station weather (``weather_daily``): typed ingest with range checks,
missing-value and summary profiles, histograms, densities, one-hot codes,
calendar bands, a temporal holdout and a score histogram."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloom.functions.columns import clip, fit_scalars
from tabloom.operators import profile
from tabloom.operators.encode import one_hot
from tabloom.sources import read_table, save_table

TABLE = "weather_daily"
MEASURES = ["MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine", "WindGustSpeed", "WindSpeed9am",
            "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am", "Pressure3pm", "Cloud9am", "Cloud3pm",
            "Temp9am", "Temp3pm"]
# The 16 compass points of the wind direction columns.
COMPASS = ["N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW"]
TEMPERATURES = ["MinTemp", "MaxTemp", "Temp9am", "Temp3pm"]


def load(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def load_unique(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows counted once."""
    return load(spark, root).dropDuplicates()


def parse_date(c: str = "Date") -> F.Column:
    return F.to_date(F.try_to_timestamp(F.col(c), F.lit("yyyy-MM-dd")))


def validation_rules() -> list[tuple[str, F.Column]]:
    """(rule name, broken condition); a null value breaks no rule."""
    rules = []
    for c in ("Humidity9am", "Humidity3pm"):
        rules.append((f"{c} outside 0..100", (F.col(c) < 0) | (F.col(c) > 100)))
    for c in ("Cloud9am", "Cloud3pm"):
        rules.append((f"{c} outside 0..9", (F.col(c) < 0) | (F.col(c) > 9)))
    for c in ("Rainfall", "Evaporation", "Sunshine", "WindGustSpeed", "WindSpeed9am", "WindSpeed3pm"):
        rules.append((f"{c} below 0", F.col(c) < 0))
    rules.append(("MinTemp above MaxTemp", F.col("MinTemp") > F.col("MaxTemp")))
    for c in ("RainToday", "RainTomorrow"):
        rules.append((f"{c} not Yes/No", ~F.col(c).isin("Yes", "No")))
    for c in ("WindGustDir", "WindDir9am", "WindDir3pm"):
        rules.append((f"{c} not a compass point", ~F.col(c).isin(*COMPASS)))
    return rules


def with_broken_rules(df: DataFrame) -> DataFrame:
    names = [F.when(cond, F.lit(name)) for name, cond in validation_rules()]
    return df.withColumn("broken_rules", F.filter(F.array(*names), lambda x: x.isNotNull()))


def weather_ingest_validate(spark: SparkSession, root: str) -> DataFrame:
    df = with_broken_rules(load_unique(spark, root).withColumn("Date", parse_date()))
    cols = load(spark, root).columns
    return df.filter(F.size("broken_rules") == 0).select(*cols)


def ingest_weather(spark: SparkSession, root: str, out_dir: str) -> dict[str, str]:
    """Write passing rows partitioned by year of Date, and failing rows with
    the names of their broken rules to a quarantine table."""
    cols = load(spark, root).columns
    df = with_broken_rules(load_unique(spark, root).withColumn("Date", parse_date()))
    good = df.filter(F.size("broken_rules") == 0).select(*cols).withColumn("year", F.year("Date"))
    bad = df.filter(F.size("broken_rules") > 0)
    paths = {"table": f"{out_dir}/weather", "quarantine": f"{out_dir}/weather_quarantine"}
    save_table(good, paths["table"], partition_by=["year"])
    save_table(bad, paths["quarantine"])
    return paths


def _ingest_sql() -> str:
    compass = ", ".join(f"'{p}'" for p in COMPASS)
    fails = [
        "Humidity9am < 0 OR Humidity9am > 100", "Humidity3pm < 0 OR Humidity3pm > 100",
        "Cloud9am < 0 OR Cloud9am > 9", "Cloud3pm < 0 OR Cloud3pm > 9",
        "Rainfall < 0", "Evaporation < 0", "Sunshine < 0", "WindGustSpeed < 0", "WindSpeed9am < 0",
        "WindSpeed3pm < 0", "MinTemp > MaxTemp", "RainToday NOT IN ('Yes', 'No')", "RainTomorrow NOT IN ('Yes', 'No')",
        f"WindGustDir NOT IN ({compass})", f"WindDir9am NOT IN ({compass})", f"WindDir3pm NOT IN ({compass})"]
    cond = " OR ".join(f"coalesce({f}, false)" for f in fails)
    return f"""
SELECT CAST(strptime("Date", '%Y-%m-%d') AS DATE) AS "Date", * EXCLUDE ("Date")
FROM (SELECT DISTINCT * FROM weather_daily) WHERE NOT ({cond})
"""


INGEST_VALIDATE_SQL = _ingest_sql()


def weather_missing_by_location(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    cols = [c for c in df.columns if c not in ("Date", "Location")]
    return profile.missing_profile(df, cols, ["Location"])


def _missing_sql() -> str:
    cols = ["MinTemp", "MaxTemp", "Rainfall", "Evaporation", "Sunshine", "WindGustDir", "WindGustSpeed",
            "WindDir9am", "WindDir3pm", "WindSpeed9am", "WindSpeed3pm", "Humidity9am", "Humidity3pm", "Pressure9am",
            "Pressure3pm", "Cloud9am", "Cloud3pm", "Temp9am", "Temp3pm", "RainToday", "RainTomorrow"]
    return "\nUNION ALL\n".join(
        f"""SELECT Location, '{c}' AS "column", count(*) AS "rows", count(*) - count({c}) AS nulls,
  (count(*) - count({c})) / count(*) AS null_share, count({c}) = 0 AS all_null FROM weather_daily GROUP BY Location"""
        for c in cols)


MISSING_BY_LOCATION_SQL = _missing_sql()


def weather_describe_by_location(spark: SparkSession, root: str) -> DataFrame:
    return profile.describe(load(spark, root), MEASURES, ["Location"])


DESCRIBE_BY_LOCATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT Location, '{c}' AS "column", count({c}) AS count, avg({c}) AS mean,
  CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS std, min({c}) AS "min",
  quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, quantile_cont({c}, 0.75) AS q75, max({c}) AS "max"
FROM weather_daily GROUP BY Location""" for c in MEASURES)


def weather_histograms(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return profile.histogram(load(spark, root), MEASURES, bins)


HISTOGRAMS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(b AS INTEGER) AS bin,
  CASE WHEN hi = lo THEN lo ELSE lo + (b - 1) * ((hi - lo) / 10) END AS lower,
  CASE WHEN hi = lo THEN hi WHEN b = 10 THEN hi ELSE lo + b * ((hi - lo) / 10) END AS upper,
  (SELECT count(*) FROM weather_daily WHERE {c} IS NOT NULL AND
     (hi = lo OR ({c} >= lo + (b - 1) * ((hi - lo) / 10) AND (b = 10 OR {c} < lo + b * ((hi - lo) / 10))))) AS count
FROM (SELECT min({c}) AS lo, max({c}) AS hi FROM weather_daily), range(1, 11) r(b)
WHERE lo IS NOT NULL AND (hi <> lo OR b = 1)""" for c in MEASURES)


def weather_temperature_density(spark: SparkSession, root: str, points: int = 100) -> DataFrame:
    return profile.kernel_density(load(spark, root), TEMPERATURES, points)


DENSITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", CAST(j AS INTEGER) AS j, lo + j * (hi - lo) / 99 AS x,
  (SELECT avg(exp(-pow((lo + j * (hi - lo) / 99 - {c}) / h, 2) / 2) / (h * sqrt(2 * pi()))) FROM weather_daily WHERE {c} IS NOT NULL) AS density,
  h AS bandwidth
FROM (SELECT min({c}) AS lo, max({c}) AS hi, stddev_samp({c}) * pow(count({c}), -0.2) AS h FROM weather_daily), range(0, 100) r(j)"""
    for c in TEMPERATURES)


def weather_one_hot(spark: SparkSession, root: str) -> DataFrame:
    df = load_unique(spark, root)
    coded = one_hot(df, "WindGustDir", sorted(COMPASS))
    rain = F.when(F.col("RainToday") == "Yes", 1).when(F.col("RainToday") == "No", 0).cast("int")
    return coded.select("Location", "Date", *[f"WindGustDir_{p}" for p in sorted(COMPASS)],
                        rain.alias("RainToday_Yes"))


ONE_HOT_SQL = f"""
SELECT Location, "Date", {", ".join(f"CAST(CASE WHEN WindGustDir IS NULL THEN NULL WHEN WindGustDir = '{p}' THEN 1 ELSE 0 END AS INTEGER) AS WindGustDir_{p}" for p in sorted(COMPASS))},
  CAST(CASE WHEN RainToday = 'Yes' THEN 1 WHEN RainToday = 'No' THEN 0 END AS INTEGER) AS RainToday_Yes
FROM (SELECT DISTINCT * FROM weather_daily)
"""

# Right-closed rainfall classes: (lower, upper, name).
RAIN_CLASSES = [(-0.001, 1.0, "dry"), (1.0, 5.0, "light"), (5.0, 20.0, "moderate"), (20.0, 1000.0, "heavy")]


def right_closed_cut(c: F.Column, classes) -> F.Column:
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for lo, hi, name in classes:
        expr = expr.when((c > lo) & (c <= hi), F.lit(name))
    return expr


def qcut_right_closed(c: F.Column, edges: list[float]) -> F.Column:
    """Equal-frequency bin 1..m of right-closed intervals; the first bin holds
    the minimum; repeated edges merge bins."""
    uniq = sorted(set(edges))
    count = F.lit(0)
    for e in uniq[:-1]:
        count = count + F.when(c > F.lit(e), 1).otherwise(0)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(F.greatest(count, F.lit(1))).cast("int")


def weather_date_bands(spark: SparkSession, root: str) -> DataFrame:
    df = load_unique(spark, root).withColumn("_d", parse_date())
    q = fit_scalars(df, F.percentile("Humidity3pm", [0.0, 0.25, 0.5, 0.75, 1.0]).alias("q"))["q"]
    band = F.concat((F.floor(F.col("MaxTemp") / 10).cast("bigint") * 10).cast("string"), F.lit("s"))
    humid = qcut_right_closed(F.col("Humidity3pm"), q) if q else F.lit(None).cast("int")
    return df.select("Location", F.col("_d").alias("Date"), F.year("_d").alias("year"), F.month("_d").alias("month"),
                     F.when(F.col("MaxTemp").isNotNull(), band).alias("temp_band"),
                     right_closed_cut(F.col("Rainfall"), RAIN_CLASSES).alias("rain_class"),
                     humid.alias("humidity_q"))


DATE_BANDS_SQL = """
WITH u AS (SELECT DISTINCT * FROM weather_daily),
q AS (SELECT quantile_cont(Humidity3pm, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM u),
e AS (SELECT list_sort(list_distinct(e)) AS e FROM q)
SELECT Location, CAST(strptime("Date", '%Y-%m-%d') AS DATE) AS "Date",
  CAST(year(strptime("Date", '%Y-%m-%d')) AS INTEGER) AS year, CAST(month(strptime("Date", '%Y-%m-%d')) AS INTEGER) AS month,
  CASE WHEN MaxTemp IS NOT NULL THEN CAST(CAST(floor(MaxTemp / 10) AS BIGINT) * 10 AS VARCHAR) || 's' END AS temp_band,
  CASE WHEN Rainfall > -0.001 AND Rainfall <= 1 THEN 'dry' WHEN Rainfall > 1 AND Rainfall <= 5 THEN 'light'
       WHEN Rainfall > 5 AND Rainfall <= 20 THEN 'moderate' WHEN Rainfall > 20 AND Rainfall <= 1000 THEN 'heavy' END AS rain_class,
  CASE WHEN Humidity3pm IS NOT NULL THEN CAST(greatest(1, len(list_filter(e[1:len(e) - 1], lambda x: Humidity3pm > x))) AS INTEGER) END AS humidity_q
FROM u, e
"""


def weather_temporal_holdout(spark: SparkSession, root: str) -> DataFrame:
    df = load_unique(spark, root).withColumn("Date", parse_date())
    last_year = fit_scalars(df, F.max(F.year("Date")).alias("y"))["y"]
    w = Window.partitionBy("Location").orderBy(F.col("Date").desc())
    return df.select("Location", "Date",
                     F.when(F.year("Date") == last_year, "test").otherwise("train").alias("split"),
                     F.row_number().over(w).cast("int").alias("station_rank"))


TEMPORAL_HOLDOUT_SQL = """
WITH u AS (SELECT DISTINCT Location, CAST(strptime("Date", '%Y-%m-%d') AS DATE) AS d FROM weather_daily)
SELECT Location, d AS "Date", CASE WHEN year(d) = (SELECT max(year(d)) FROM u) THEN 'test' ELSE 'train' END AS split,
  CAST(row_number() OVER (PARTITION BY Location ORDER BY d DESC) AS INTEGER) AS station_rank
FROM u
"""


def weather_threshold_analysis(spark: SparkSession, root: str, cut: float = 0.5, bins: int = 10) -> DataFrame:
    df = load_unique(spark, root).filter(F.col("RainTomorrow").isNotNull() & F.col("Humidity3pm").isNotNull())
    s = clip(F.col("Humidity3pm") / 100.0, 0.0, 1.0)
    b = F.least(F.floor(s * bins) + 1, F.lit(bins)).cast("int")
    pos = F.col("RainTomorrow") == "Yes"
    counts = df.select(b.alias("bin"), pos.alias("_pos"), (s > cut).alias("_hi")).groupBy("bin").agg(
        F.sum((F.col("_pos") & F.col("_hi")).cast("long")).alias("found"),
        F.sum((F.col("_pos") & ~F.col("_hi")).cast("long")).alias("missed"),
        F.sum((~F.col("_pos")).cast("long")).alias("negatives"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    z = F.lit(0).cast("long")
    return grid.join(counts, "bin", "left").select(
        "bin", ((F.col("bin") - 1) / bins).alias("lower"), (F.col("bin") / bins).alias("upper"),
        F.coalesce("found", z).alias("found"), F.coalesce("missed", z).alias("missed"),
        F.coalesce("negatives", z).alias("negatives"))


THRESHOLD_SQL = """
WITH u AS (SELECT DISTINCT * FROM weather_daily),
s AS (SELECT least(greatest(Humidity3pm / 100.0, 0.0), 1.0) AS s, RainTomorrow = 'Yes' AS pos FROM u
      WHERE RainTomorrow IS NOT NULL AND Humidity3pm IS NOT NULL),
b AS (SELECT CAST(least(floor(s * 10) + 1, 10) AS INTEGER) AS bin, pos, s > 0.5 AS hi FROM s)
SELECT CAST(g.bin AS INTEGER) AS bin, (g.bin - 1) / 10 AS lower, g.bin / 10 AS upper,
  count(*) FILTER (WHERE pos AND hi) AS found, count(*) FILTER (WHERE pos AND NOT hi) AS missed,
  count(*) FILTER (WHERE NOT pos) AS negatives
FROM range(1, 11) g(bin) LEFT JOIN b ON b.bin = g.bin GROUP BY g.bin
"""


def _rain_model(spark: SparkSession, root: str):
    """Class-balanced logistic model of RainTomorrow trained before 2021."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    from tabloom.operators import models
    from tabloom.operators.scale import StandardScaler
    df = load_unique(spark, root)
    n = fit_scalars(df, F.count(F.lit(1)).alias("n"))["n"]
    nulls = fit_scalars(df, *[F.count(F.col(c)).alias(c) for c in df.columns])
    keep = [c for c in df.columns if 1 - nulls[c] / n < 0.35]
    df = df.select(*keep).filter(F.col("RainTomorrow").isNotNull()).withColumn("_d", parse_date())
    df = df.withColumn("year", F.year("_d").cast("double")).withColumn("month", F.month("_d").cast("double"))
    train = df.filter(F.col("_d") < F.lit("2021-01-01").cast("date"))
    test = df.filter(F.year("_d") == 2021)
    numeric = [c for c in keep if c in MEASURES] + ["year", "month"]
    strings = [c for c in keep if c not in MEASURES and c not in ("Date", "RainTomorrow")]
    means = fit_scalars(train, *[F.avg(c).alias(c) for c in numeric])
    modes = {}
    for c in strings:
        top = train.filter(F.col(c).isNotNull()).groupBy(c).count().orderBy(F.desc("count"), F.col(c)).first()
        modes[c] = top[0] if top else ""

    def prep(d):
        d = d.fillna({c: means[c] for c in numeric if means[c] is not None}).fillna(modes)
        return d.withColumn("_label", (F.col("RainTomorrow") == "Yes").cast("double"))

    tr, te = prep(train), prep(test)
    scaler = StandardScaler(numeric).fit(tr)
    tr, te = scaler.transform(tr), scaler.transform(te)
    idx = [StringIndexer(inputCol=c, outputCol=f"_i_{c}", handleInvalid="keep") for c in strings]
    ohe = OneHotEncoder(inputCols=[f"_i_{c}" for c in strings], outputCols=[f"_o_{c}" for c in strings],
                        dropLast=False, handleInvalid="keep")
    from pyspark.ml.feature import VectorAssembler
    asm = VectorAssembler(inputCols=numeric + [f"_o_{c}" for c in strings], outputCol=models.VECTOR)
    tr = models.balanced_weights(tr, "_label")
    lr = models.logistic_regression(float(tr.count()), 1.0, weight="_weight")
    fitted = Pipeline(stages=[*idx, ohe, asm, lr]).fit(tr)
    return fitted, te


def rain_tomorrow_classifier(spark: SparkSession, root: str) -> DataFrame:
    from tabloom.operators import models
    fitted, te = _rain_model(spark, root)
    scored = models.positive_probability(fitted.transform(te))
    return scored.select("Location", F.col("_d").alias("Date"), "RainTomorrow",
                         F.when(F.col("p1") > 0.5, "Yes").otherwise("No").alias("prediction"),
                         F.col("p1").alias("probability"))


def rain_tomorrow_report(spark: SparkSession, root: str) -> DataFrame:
    """Confusion matrix and report of the rain classifier, one row per actual class."""
    classes = ["No", "Yes"]
    counts = fit_scalars(rain_tomorrow_classifier(spark, root), *(
        F.count(F.when((F.col("RainTomorrow") == actual) & (F.col("prediction") == called), 1)).alias(actual + called)
        for actual in classes for called in classes))
    rows = []
    for label in classes:
        right, support = counts[label + label], counts[label + "No"] + counts[label + "Yes"]
        called = counts["No" + label] + counts["Yes" + label]
        precision, recall, f1 = (part / whole if whole else 0.0 for part, whole in ((right, called), (right, support), (2 * right, called + support)))
        rows.append((label, support, counts[label + "No"], counts[label + "Yes"], precision, recall, f1))
    return spark.createDataFrame(rows, "label string, support long, predicted_no long, predicted_yes long, precision double, recall double, f1 double")

