"""Item sales per outlet (``store_sales``): cleaning, code features, group
imputation and group features, a group-mean stand-in forecast with its
metrics, per-type trend fits and train-only lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions.columns import clip, safe_div
from tabloom.operators import metrics, profile
from tabloom.operators.encode import ordinal_by_ranking
from tabloom.operators.information import mutual_information
from tabloom.operators.quantiles import exact_quantile
from tabloom.operators.reshape import pivot_table
from tabloom.sources import read_table

TABLE = "store_sales"
LABEL = "Item_Outlet_Sales"
KEYS = ["Item_Identifier", "Outlet_Identifier"]
REFERENCE_YEAR = 2013  # outlet age is measured from this year
# Fat-content spellings merged to the two canonical labels.
FAT_CONTENT = {"LF": "Low Fat", "low fat": "Low Fat", "reg": "Regular"}
# Outlet sizes in ranked order; other values code as null.
OUTLET_SIZES = ["Small", "Medium", "High"]


def load(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def unify_fat_content(c: F.Column) -> F.Column:
    expr = F.when(c.isNull(), c)
    for k, v in FAT_CONTENT.items():
        expr = expr.when(c == k, F.lit(v))
    return expr.otherwise(c)


def clean_features(df: DataFrame, stats: DataFrame | None = None) -> DataFrame:
    """Outlet age, unified fat content, visibility 0 repaired by the mean
    non-zero visibility of its (Item_Type, Outlet_Type), the visibility
    ratio to that mean and the identifier prefix.

    ``stats`` is the fitted group table; by default it is fitted on ``df``.
    """
    if stats is None:
        stats = visibility_stats(df)
    j = df.join(stats, ["Item_Type", "Outlet_Type"], "left")
    vis = F.when(F.col("Item_Visibility") == 0, F.col("Item_Visibility_Avg")).otherwise(F.col("Item_Visibility"))
    out = j.withColumns({
        "Outlet_Establishment_Year": F.lit(REFERENCE_YEAR) - F.col("Outlet_Establishment_Year"),
        "Item_Fat_Content": unify_fat_content(F.col("Item_Fat_Content")),
        "Item_Visibility": vis,
    })
    out = out.withColumn("Item_Visibility_Ratio", safe_div(F.col("Item_Visibility"), F.col("Item_Visibility_Avg")))
    out = out.withColumn("Item_Identifier_Type", F.substring("Item_Identifier", 1, 2))
    return out.select(*df.columns, "Item_Visibility_Avg", "Item_Visibility_Ratio", "Item_Identifier_Type")


def visibility_stats(df: DataFrame) -> DataFrame:
    """Mean non-zero visibility per (Item_Type, Outlet_Type)."""
    return df.groupBy("Item_Type", "Outlet_Type").agg(
        F.avg(F.when(F.col("Item_Visibility") != 0, F.col("Item_Visibility"))).alias("Item_Visibility_Avg"))


def store_sales_clean_features(spark: SparkSession, root: str) -> DataFrame:
    return clean_features(load(spark, root))


CLEAN_FEATURES_SQL = """
WITH g AS (SELECT Item_Type, Outlet_Type, avg(CASE WHEN Item_Visibility <> 0 THEN Item_Visibility END) AS a
           FROM store_sales GROUP BY ALL),
j AS (SELECT s.*, g.a FROM store_sales s LEFT JOIN g USING (Item_Type, Outlet_Type))
SELECT Item_Identifier, Item_Weight,
  CASE Item_Fat_Content WHEN 'LF' THEN 'Low Fat' WHEN 'low fat' THEN 'Low Fat' WHEN 'reg' THEN 'Regular' ELSE Item_Fat_Content END AS Item_Fat_Content,
  CASE WHEN Item_Visibility = 0 THEN a ELSE Item_Visibility END AS Item_Visibility,
  Item_Type, Item_MRP, Outlet_Identifier, 2013 - Outlet_Establishment_Year AS Outlet_Establishment_Year,
  Outlet_Size, Outlet_Location_Type, Outlet_Type, Item_Outlet_Sales, a AS Item_Visibility_Avg,
  CASE WHEN a <> 0 THEN (CASE WHEN Item_Visibility = 0 THEN a ELSE Item_Visibility END) / a END AS Item_Visibility_Ratio,
  substr(Item_Identifier, 1, 2) AS Item_Identifier_Type
FROM j
"""


def store_sales_code_features(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    prefix = F.substring("Item_Identifier", 1, 2)
    digits = F.regexp_extract("Item_Identifier", r"(\d+)$", 1)
    return df.select(
        *KEYS, prefix.alias("item_prefix"),
        F.when(digits != "", digits.cast("long")).alias("item_number"),
        F.when(prefix == "FD", 1).otherwise(0).cast("int").alias("is_food"),
        F.concat(F.col("Outlet_Type"), F.lit("_"), F.col("Outlet_Size")).alias("outlet_cross"),
        F.when(F.col("Outlet_Size").isin(*OUTLET_SIZES),
               ordinal_by_ranking(F.col("Outlet_Size"), OUTLET_SIZES) + 1).cast("int").alias("outlet_size_code"),
        F.col("Outlet_Establishment_Year").cast("string").alias("year_text"))


CODE_FEATURES_SQL = r"""
SELECT Item_Identifier, Outlet_Identifier, substr(Item_Identifier, 1, 2) AS item_prefix,
  CASE WHEN regexp_extract(Item_Identifier, '(\d+)$', 1) <> '' THEN CAST(regexp_extract(Item_Identifier, '(\d+)$', 1) AS BIGINT) END AS item_number,
  CAST(CASE WHEN substr(Item_Identifier, 1, 2) = 'FD' THEN 1 ELSE 0 END AS INTEGER) AS is_food,
  Outlet_Type || '_' || Outlet_Size AS outlet_cross,
  CAST(CASE Outlet_Size WHEN 'Small' THEN 1 WHEN 'Medium' THEN 2 WHEN 'High' THEN 3 END AS INTEGER) AS outlet_size_code,
  CAST(Outlet_Establishment_Year AS VARCHAR) AS year_text
FROM store_sales
"""


def store_weight_group_impute(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    item = df.groupBy("Item_Identifier").agg(F.avg("Item_Weight").alias("_item"))
    kind = df.groupBy("Item_Type").agg(F.avg("Item_Weight").alias("_type"))
    j = df.join(item, "Item_Identifier", "left").join(kind, "Item_Type", "left")
    w = F.coalesce("Item_Weight", "_item", "_type")
    src = (F.when(F.col("Item_Weight").isNotNull(), "given").when(F.col("_item").isNotNull(), "item")
           .when(F.col("_type").isNotNull(), "type"))
    return j.select(*KEYS, w.alias("Item_Weight"), src.alias("source"))


WEIGHT_IMPUTE_SQL = """
SELECT Item_Identifier, Outlet_Identifier,
  coalesce(Item_Weight, avg(Item_Weight) OVER (PARTITION BY Item_Identifier), avg(Item_Weight) OVER (PARTITION BY Item_Type)) AS Item_Weight,
  CASE WHEN Item_Weight IS NOT NULL THEN 'given' WHEN avg(Item_Weight) OVER (PARTITION BY Item_Identifier) IS NOT NULL THEN 'item'
       WHEN avg(Item_Weight) OVER (PARTITION BY Item_Type) IS NOT NULL THEN 'type' END AS source
FROM store_sales
"""


def sales_group_features(spark: SparkSession, root: str) -> DataFrame:
    """Group statistics aggregated once per group and joined back, so a large
    outlet is summed by many tasks instead of windowed in one."""
    df = load(spark, root)
    outlet = df.groupBy("Outlet_Identifier").agg(F.avg(LABEL).alias("outlet_mean_sales"),
                                                 F.count(F.lit(1)).alias("outlet_items"),
                                                 F.sum(LABEL).alias("_outlet_sum"))
    kind = df.groupBy("Item_Type").agg(F.avg(LABEL).alias("_type_mean"), F.avg("Item_Visibility").alias("_type_vis"))
    j = df.join(outlet, "Outlet_Identifier").join(kind, "Item_Type")
    return j.select(*KEYS, "outlet_mean_sales", "outlet_items",
                    (F.col(LABEL) - F.col("_type_mean")).alias("sales_centered"),
                    safe_div(F.col(LABEL), F.col("_outlet_sum")).alias("outlet_share"),
                    safe_div(F.col("Item_Visibility"), F.col("_type_vis")).alias("visibility_ratio"))


GROUP_FEATURES_SQL = """
SELECT Item_Identifier, Outlet_Identifier,
  avg(Item_Outlet_Sales) OVER (PARTITION BY Outlet_Identifier) AS outlet_mean_sales,
  count(*) OVER (PARTITION BY Outlet_Identifier) AS outlet_items,
  Item_Outlet_Sales - avg(Item_Outlet_Sales) OVER (PARTITION BY Item_Type) AS sales_centered,
  CASE WHEN sum(Item_Outlet_Sales) OVER (PARTITION BY Outlet_Identifier) <> 0 THEN Item_Outlet_Sales / sum(Item_Outlet_Sales) OVER (PARTITION BY Outlet_Identifier) END AS outlet_share,
  CASE WHEN avg(Item_Visibility) OVER (PARTITION BY Item_Type) <> 0 THEN Item_Visibility / avg(Item_Visibility) OVER (PARTITION BY Item_Type) END AS visibility_ratio
FROM store_sales
"""


def with_group_mean_forecast(df: DataFrame) -> DataFrame:
    """Stand-in forecast: mean sales of the row's (Item_Type, Outlet_Type)."""
    g = df.groupBy("Item_Type", "Outlet_Type").agg(F.avg(LABEL).alias("prediction"))
    return df.join(g, ["Item_Type", "Outlet_Type"])


def sales_baseline_regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    df = with_group_mean_forecast(load(spark, root))
    per = metrics.regression_metrics(df, LABEL, "prediction", ["Outlet_Type"]).withColumnRenamed("Outlet_Type", "group")
    overall = metrics.regression_metrics(df, LABEL, "prediction").withColumn("group", F.lit("all"))
    cols = ["group", "n", "r2", "mae", "mse", "rmse", "mape"]
    return per.select(*cols).unionByName(overall.select(*cols))


BASELINE_METRICS_SQL = """
WITH p AS (SELECT *, avg(Item_Outlet_Sales) OVER (PARTITION BY Item_Type, Outlet_Type) AS p FROM store_sales),
g AS (SELECT Outlet_Type AS "group", Item_Outlet_Sales AS y, p FROM p UNION ALL SELECT 'all', Item_Outlet_Sales, p FROM p)
SELECT "group", count(*) AS n,
  CASE WHEN sum(pow(y - m, 2)) > 0 THEN 1 - sum(pow(y - p, 2)) / sum(pow(y - m, 2)) END AS r2,
  avg(abs(y - p)) AS mae, avg(pow(y - p, 2)) AS mse, sqrt(avg(pow(y - p, 2))) AS rmse,
  avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape
FROM (SELECT *, avg(y) OVER (PARTITION BY "group") AS m FROM g) GROUP BY "group"
"""


def sales_baseline_relative_error(spark: SparkSession, root: str) -> DataFrame:
    df = with_group_mean_forecast(load(spark, root))
    rel = clip(safe_div(F.col("prediction"), F.col(LABEL)) - 1, -1.0, 1.0)
    direction = F.when(rel > 0, "over").when(rel < 0, "under").when(rel == 0, "exact")
    return df.select(*KEYS, "prediction", rel.alias("rel_error"), direction.alias("direction"))


RELATIVE_ERROR_SQL = """
WITH p AS (SELECT *, avg(Item_Outlet_Sales) OVER (PARTITION BY Item_Type, Outlet_Type) AS prediction FROM store_sales),
r AS (SELECT *, CASE WHEN Item_Outlet_Sales <> 0 THEN least(greatest(prediction / Item_Outlet_Sales - 1, -1.0), 1.0) END AS rel_error FROM p)
SELECT Item_Identifier, Outlet_Identifier, prediction, rel_error,
  CASE WHEN rel_error > 0 THEN 'over' WHEN rel_error < 0 THEN 'under' WHEN rel_error = 0 THEN 'exact' END AS direction
FROM r
"""


def sales_trend_fit(spark: SparkSession, root: str) -> DataFrame:
    return profile.trend_fit(load(spark, root), "Item_MRP", LABEL, ["Outlet_Type"])


def sales_train_stats_lookup(spark: SparkSession, root: str, cutoff_year: int = 2000) -> DataFrame:
    df = load(spark, root)
    train = df.filter(F.col("Outlet_Establishment_Year") < cutoff_year)
    test = df.filter(~(F.col("Outlet_Establishment_Year") < cutoff_year))
    stats = train.groupBy("Item_Type", "Outlet_Type").agg(
        F.avg(LABEL).alias("group_mean_sales"), F.avg("Item_MRP").alias("group_mean_mrp"),
        F.count(F.lit(1)).alias("group_rows"))
    return test.join(stats, ["Item_Type", "Outlet_Type"], "left").select(
        *KEYS, "Item_Type", "Outlet_Type", "group_mean_sales", "group_mean_mrp", "group_rows")


TRAIN_STATS_SQL = """
WITH s AS (SELECT Item_Type, Outlet_Type, avg(Item_Outlet_Sales) AS group_mean_sales, avg(Item_MRP) AS group_mean_mrp,
                  count(*) AS group_rows FROM store_sales WHERE Outlet_Establishment_Year < 2000 GROUP BY ALL)
SELECT t.Item_Identifier, t.Outlet_Identifier, t.Item_Type, t.Outlet_Type, s.group_mean_sales, s.group_mean_mrp, s.group_rows
FROM store_sales t LEFT JOIN s USING (Item_Type, Outlet_Type) WHERE NOT (t.Outlet_Establishment_Year < 2000)
"""


OUTLETS = {"grocery": "Grocery Store", "type1": "Supermarket Type1", "type2": "Supermarket Type2", "type3": "Supermarket Type3"}


def sales_assortment_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mean sales by item type and outlet decade, for the cheaper and the dearer half of items in each kind of outlet."""
    df = load(spark, root)
    cheap = F.col("Item_MRP") <= F.lit(exact_quantile(df, "Item_MRP", 0.5))
    decade = F.floor(F.col("Outlet_Establishment_Year") / 10) * 10
    df = df.withColumns({"half": F.when(cheap, "low").otherwise("high"), "outlet_decade": F.concat(decade.cast("string"), F.lit("s"))})
    cells = {f"{half}_{name}": (half, outlet) for half in ("low", "high") for name, outlet in OUTLETS.items()}
    return pivot_table(df, ["Item_Type", "outlet_decade"], ["half", "Outlet_Type"], LABEL, cells=cells)


ASSORTMENT_PIVOT_SQL = """
WITH s AS (SELECT *, Item_MRP <= (SELECT median(Item_MRP) FROM store_sales) AS low FROM store_sales)
SELECT Item_Type, CAST(Outlet_Establishment_Year // 10 * 10 AS VARCHAR) || 's' AS outlet_decade,
  avg(Item_Outlet_Sales) FILTER (low AND Outlet_Type = 'Grocery Store') AS low_grocery,
  avg(Item_Outlet_Sales) FILTER (low AND Outlet_Type = 'Supermarket Type1') AS low_type1,
  avg(Item_Outlet_Sales) FILTER (low AND Outlet_Type = 'Supermarket Type2') AS low_type2,
  avg(Item_Outlet_Sales) FILTER (low AND Outlet_Type = 'Supermarket Type3') AS low_type3,
  avg(Item_Outlet_Sales) FILTER (NOT low AND Outlet_Type = 'Grocery Store') AS high_grocery,
  avg(Item_Outlet_Sales) FILTER (NOT low AND Outlet_Type = 'Supermarket Type1') AS high_type1,
  avg(Item_Outlet_Sales) FILTER (NOT low AND Outlet_Type = 'Supermarket Type2') AS high_type2,
  avg(Item_Outlet_Sales) FILTER (NOT low AND Outlet_Type = 'Supermarket Type3') AS high_type3
FROM s GROUP BY ALL
"""


def sales_mutual_information(spark: SparkSession, root: str) -> DataFrame:
    """How much every item and outlet column tells about the sales; the year of opening is a category."""
    df = load(spark, root).withColumns({"Item_Visibility": F.nullif(F.col("Item_Visibility"), F.lit(0.0)),
                                        "Item_Fat_Content": unify_fat_content(F.col("Item_Fat_Content"))})
    numbers = [c for c, kind in df.dtypes if kind == "double" and c != LABEL]
    return mutual_information(df, LABEL, numbers, [c for c in df.columns if c not in (*numbers, LABEL)])
