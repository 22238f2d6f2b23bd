"""Competition tables (``contest_train``, ``contest_test``): column screens,
fill values, encoders, association measures, folds, samples and the
univariate feature tests that feed the classifier."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloom.functions.columns import col, fit_scalars, quoted, safe_div
from tabloom.functions.distributions import f_pvalue
from tabloom.functions.hashing import unit_hash, unit_hash_sql
from tabloom.operators import profile
from tabloom.operators.bayes import BernoulliNB
from tabloom.operators.encode import crossfit_target_encoding, frequency_table
from tabloom.operators.grouping import cumulative_before, quantile_bucket, rank_within, top_n_per_group, unit_bucket
from tabloom.operators.quantiles import group_quantiles
from tabloom.operators.reshape import melt
from tabloom.operators.sampling import sample_rows, stratified_folds
from tabloom.session import stored
from tabloom.sources import read_table

TRAIN, TEST = "contest_train", "contest_test"
MAX_NULL_SHARE = 0.3  # a feature is kept when its training null share is at most this
SEED = 42
NUMERIC = [f"Var{i}" for i in range(1, 191)]
STRING = [f"Var{i}" for i in range(191, 231)]
FEATURES = NUMERIC + STRING


def load(spark: SparkSession, root: str, name: str = TRAIN) -> DataFrame:
    return read_table(spark, root, name)


def null_shares(df: DataFrame, cols: list[str]) -> dict[str, float]:
    r = fit_scalars(df, "count(1) AS _n", *[f"count({quoted(c)}) AS {quoted(c)}" for c in cols])
    n = r["_n"] or 1
    return {c: (r["_n"] - r[c]) / n for c in cols}


def kept_columns(train: DataFrame, cols: list[str] = FEATURES) -> list[str]:
    """Features whose training null share is at most the limit, in table order."""
    shares = null_shares(train, cols)
    return [c for c in cols if shares[c] <= MAX_NULL_SHARE]


def _text(c: str, dtype: T.DataType) -> str:
    """SQL for a value as text; doubles in shortest decimal form ('7.0')."""
    x = quoted(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return (f"CASE WHEN {x} = floor({x}) AND abs({x}) < 1e16 THEN format_string('%.1f', {x}) "
                f"ELSE CAST({x} AS STRING) END")
    return f"CAST({x} AS STRING)"


def _long_text(df: DataFrame, cols: list[str], ids: list[str] = ()) -> DataFrame:
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    wide = df.selectExpr(*[quoted(i) for i in ids], *[f"{_text(c, dtypes[c])} AS {quoted(c)}" for c in cols])
    return wide.unpivot(list(ids), cols, "column", "value")


def _distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    levels = _long_text(df, cols).filter(F.col("value").isNotNull()).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return levels.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))


def contest_column_screen(spark: SparkSession, root: str) -> DataFrame:
    train, test = load(spark, root, TRAIN), load(spark, root, TEST)
    tr, te = null_shares(train, FEATURES), null_shares(test, FEATURES)
    dtypes = {f.name: f.dataType for f in train.schema.fields}
    rows = [(c, "numeric" if isinstance(dtypes[c], T.DoubleType) else "categorical", tr[c], te[c],
             tr[c] <= MAX_NULL_SHARE) for c in FEATURES]
    base = spark.createDataFrame(rows, "column string, kind string, train_null_share double, "
                                       "test_null_share double, keep boolean")
    distinct = _distinct_counts(train, FEATURES)
    return base.join(distinct, "column", "left").select(
        "column", "kind", "train_null_share", "test_null_share",
        F.coalesce("distinct", F.lit(0)).cast("long").alias("train_distinct"), "keep")


def _column_screen_sql() -> str:
    parts = []
    for c in FEATURES:
        kind = "numeric" if c in NUMERIC else "categorical"
        parts.append(f"""SELECT '{c}' AS "column", '{kind}' AS kind, 1 - count({c}) / count(*) AS train_null_share,
  (SELECT 1 - count({c}) / count(*) FROM contest_test) AS test_null_share,
  count(DISTINCT {c}) AS train_distinct, 1 - count({c}) / count(*) <= 0.3 AS keep FROM contest_train""")
    return "\nUNION ALL\n".join(parts)


COLUMN_SCREEN_SQL = _column_screen_sql()


def contest_impute_values(spark: SparkSession, root: str) -> DataFrame:
    train = load(spark, root)
    kept = kept_columns(train)
    num = [c for c in kept if c in NUMERIC]
    cat = [c for c in kept if c in STRING]
    parts = []
    if num:
        long = melt(train, [], num, "column", "value").filter(F.col("value").isNotNull())
        means = long.groupBy("column").agg(F.count(F.lit(1)).alias("non_null"), F.avg("value").alias("fill_mean"))
        parts.append(means.join(group_quantiles(long, ["column"], "value", [0.5]), "column").select(
            "column", "non_null", "fill_mean", F.col("quantiles")[0].alias("fill_median"),
            F.lit(None).cast("string").alias("fill_mode")))
    if cat:
        long = melt(train, [], cat, "column", "value", "string").filter(F.col("value").isNotNull())
        counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        top = top_n_per_group(counts, ["column"], [F.col("n").desc(), F.col("value")], 1, salt_cols=["value"])
        totals = counts.groupBy("column").agg(F.sum("n").alias("non_null"))
        parts.append(totals.join(top, "column").select(
            "column", F.col("non_null").cast("long").alias("non_null"), F.lit(None).cast("double").alias("fill_mean"),
            F.lit(None).cast("double").alias("fill_median"), F.col("value").alias("fill_mode")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _impute_values_sql() -> str:
    keep = "(SELECT count({c}) / count(*) >= 0.7 FROM contest_train)"
    parts = []
    for c in NUMERIC:
        parts.append(f"""SELECT '{c}' AS "column", count({c}) AS non_null, avg({c}) AS fill_mean,
  quantile_cont({c}, 0.5) AS fill_median, CAST(NULL AS VARCHAR) AS fill_mode FROM contest_train
  HAVING {keep.format(c=c)}""")
    for c in STRING:
        parts.append(f"""SELECT '{c}' AS "column", (SELECT count({c}) FROM contest_train) AS non_null,
  CAST(NULL AS DOUBLE) AS fill_mean, CAST(NULL AS DOUBLE) AS fill_median, v AS fill_mode
FROM (SELECT {c} AS v, count(*) AS n FROM contest_train WHERE {c} IS NOT NULL GROUP BY {c}
      ORDER BY n DESC, v LIMIT 1) WHERE {keep.format(c=c)}""")
    return "\nUNION ALL\n".join(parts)


IMPUTE_VALUES_SQL = _impute_values_sql()


def contest_rule_impute_plan(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    train = load(spark, root)
    num = [c for c in kept_columns(train, NUMERIC)]
    long = melt(train, [], num, "column", "value").filter(F.col("value").isNotNull())
    q = group_quantiles(long, ["column"], "value", [0.25, 0.5, 0.75]).select(
        "column", *[F.col("quantiles")[i].alias(name) for i, name in enumerate(["q1", "_median", "q3"])])
    stats = long.groupBy("column").agg(F.min("value").alias("min"), F.avg("value").alias("_mean")).join(q, "column")
    iqr = F.col("q3") - F.col("q1")
    fences = stats.select("column", (F.col("q1") - k * iqr).alias("_lo"), (F.col("q3") + k * iqr).alias("_hi"))
    outl = long.join(F.broadcast(fences), "column").groupBy("column").agg(
        F.sum(((F.col("value") < F.col("_lo")) | (F.col("value") > F.col("_hi"))).cast("long")).alias("outliers"))
    j = stats.join(outl, "column")
    strategy = (F.when(F.col("min") == 0, "zero").when(F.col("outliers") > 0, "median").otherwise("mean"))
    fill = (F.when(F.col("min") == 0, F.lit(0.0)).when(F.col("outliers") > 0, F.col("_median"))
            .otherwise(F.col("_mean")))
    return j.select("column", "min", "q1", "q3", F.col("outliers").cast("long").alias("outliers"),
                    strategy.alias("strategy"), fill.alias("fill_value"))


def _rule_impute_sql() -> str:
    parts = []
    for c in NUMERIC:
        parts.append(f"""SELECT '{c}' AS "column", mn AS "min", q1, q3,
  (SELECT count(*) FROM contest_train WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers,
  CASE WHEN mn = 0 THEN 'zero' WHEN (SELECT count(*) FROM contest_train WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) > 0 THEN 'median' ELSE 'mean' END AS strategy,
  CASE WHEN mn = 0 THEN 0.0 WHEN (SELECT count(*) FROM contest_train WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) > 0 THEN med ELSE mu END AS fill_value
FROM (SELECT min({c}) AS mn, quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3,
             quantile_cont({c}, 0.5) AS med, avg({c}) AS mu, count({c}) AS nn, count(*) AS n FROM contest_train)
WHERE nn > 0 AND nn / n >= 0.7""")
    return "\nUNION ALL\n".join(parts)


RULE_IMPUTE_SQL = _rule_impute_sql()


def contest_frequency_encoding(spark: SparkSession, root: str) -> DataFrame:
    train = load(spark, root)
    return frequency_table(train, kept_columns(train, STRING))


FREQUENCY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", {c} AS level, count(*) AS count,
  count(*) / (SELECT count({c}) FROM contest_train) AS frequency
FROM contest_train WHERE {c} IS NOT NULL AND (SELECT count({c}) / count(*) >= 0.7 FROM contest_train) GROUP BY {c}"""
    for c in STRING)


def contest_cardinality(spark: SparkSession, root: str) -> DataFrame:
    return profile.cardinality(load(spark, root), STRING, "id")


CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(v) AS "distinct",
  coalesce(list(v ORDER BY first_id, v) FILTER (WHERE rk <= 5), []::VARCHAR[]) AS examples,
  coalesce(sum(CASE WHEN n = 1 THEN 1 ELSE 0 END), 0)::BIGINT AS singletons
FROM (SELECT 1) dummy LEFT JOIN (
  SELECT v, first_id, n, row_number() OVER (ORDER BY first_id, v) AS rk
  FROM (SELECT {c} AS v, min(id) AS first_id, count(*) AS n FROM contest_train WHERE {c} IS NOT NULL GROUP BY {c})
) ON true""" for c in STRING)


def contest_encoder_routing(spark: SparkSession, root: str, cutoff: int = 5) -> DataFrame:
    train = load(spark, root)
    kept = kept_columns(train, STRING)
    names = spark.createDataFrame([(c,) for c in kept], "column string")
    d = names.join(_distinct_counts(train, kept), "column", "left").withColumn(
        "levels", F.coalesce("distinct", F.lit(0)).cast("long"))
    one_hot = F.col("levels") < cutoff
    return d.select("column", "levels", F.when(one_hot, "one_hot").otherwise("target").alias("encoder"),
                    F.when(one_hot, F.col("levels")).otherwise(F.lit(1)).cast("long").alias("output_columns"))


ENCODER_ROUTING_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(DISTINCT {c}) AS levels,
  CASE WHEN count(DISTINCT {c}) < 5 THEN 'one_hot' ELSE 'target' END AS encoder,
  CASE WHEN count(DISTINCT {c}) < 5 THEN count(DISTINCT {c}) ELSE 1 END::BIGINT AS output_columns
FROM contest_train HAVING count({c}) / count(*) >= 0.7""" for c in STRING)


def contest_unseen_levels(spark: SparkSession, root: str) -> DataFrame:
    train, test = load(spark, root, TRAIN), load(spark, root, TEST)
    tr = melt(train, [], STRING, "column", "value", "string").filter(F.col("value").isNotNull()).distinct()
    te = melt(test, [], STRING, "column", "value", "string").filter(F.col("value").isNotNull())
    te_levels = te.groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows"))
    unseen = te_levels.join(tr, ["column", "value"], "left_anti")
    n_test = fit_scalars(test, F.count(F.lit(1)).alias("n"))["n"]
    names = spark.createDataFrame([(c,) for c in STRING], "column string")
    a = te_levels.groupBy("column").agg(F.count(F.lit(1)).alias("test_levels"))
    b = unseen.groupBy("column").agg(F.count(F.lit(1)).alias("unseen_levels"), F.sum("rows").alias("unseen_rows"))
    out = names.join(a, "column", "left").join(b, "column", "left")
    z = F.lit(0)
    return out.select("column", F.coalesce("test_levels", z).cast("long").alias("test_levels"),
                      F.coalesce("unseen_levels", z).cast("long").alias("unseen_levels"),
                      F.coalesce("unseen_rows", z).cast("long").alias("unseen_rows"),
                      (F.coalesce("unseen_rows", z) / F.lit(n_test)).alias("unseen_share"))


UNSEEN_LEVELS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count(DISTINCT t.{c}) AS test_levels,
  count(DISTINCT t.{c}) FILTER (WHERE t.{c} NOT IN (SELECT {c} FROM contest_train WHERE {c} IS NOT NULL)) AS unseen_levels,
  count(t.{c}) FILTER (WHERE t.{c} NOT IN (SELECT {c} FROM contest_train WHERE {c} IS NOT NULL)) AS unseen_rows,
  count(t.{c}) FILTER (WHERE t.{c} NOT IN (SELECT {c} FROM contest_train WHERE {c} IS NOT NULL)) / count(*) AS unseen_share
FROM contest_test t""" for c in STRING)


def contest_class_weights(spark: SparkSession, root: str) -> DataFrame:
    train = load(spark, root)
    n = fit_scalars(train, F.count(F.lit(1)).alias("n"))["n"]
    counts = train.groupBy(F.col("y").cast("int").alias("y")).agg(F.count(F.lit(1)).alias("count"))
    k = counts.count()
    return counts.select("y", "count", (F.lit(float(n)) / (F.lit(k) * F.col("count"))).alias("weight"))


CLASS_WEIGHTS_SQL = """
SELECT CAST(y AS INTEGER) AS y, count(*) AS count,
       (SELECT count(*) FROM contest_train) / ((SELECT count(DISTINCT y) FROM contest_train) * count(*)) AS weight
FROM contest_train GROUP BY y
"""


def contest_cramers_v(spark: SparkSession, root: str, threshold: float = 0.9) -> DataFrame:
    train = load(spark, root)
    kept = kept_columns(train, STRING)
    distinct = {r["column"]: r["distinct"] for r in _distinct_counts(train, kept).collect()}
    cols = [c for c in kept if distinct.get(c, 0) >= 2]
    if len(cols) < 2:
        return spark.createDataFrame([], "a string, b string, n long, cramers_v double, drop string")
    chi = profile.chi_square_pairs(train, cols)
    return chi.select("a", "b", "n", "cramers_v",
                      F.when(F.col("cramers_v") >= threshold, F.col("b")).alias("drop"))


def contest_discrete_mutual_information(spark: SparkSession, root: str) -> DataFrame:
    train = load(spark, root)
    return profile.mutual_info_discrete(train, kept_columns(train, STRING), "y")


DISCRETE_MI_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", (SELECT count(DISTINCT coalesce('=' || {c}, '~')) FROM contest_train) AS levels,
  greatest(sum(nxy / n * ln(nxy * n / (nx * ny))), 0.0) AS mi
FROM (SELECT coalesce('=' || {c}, '~') AS lv, y, count(*) AS nxy FROM contest_train GROUP BY ALL) j
JOIN (SELECT coalesce('=' || {c}, '~') AS lv, count(*) AS nx FROM contest_train GROUP BY ALL) USING (lv)
JOIN (SELECT y, count(*) AS ny FROM contest_train GROUP BY y) USING (y),
     (SELECT count(*)::DOUBLE AS n FROM contest_train)
HAVING (SELECT count({c}) / count(*) >= 0.7 FROM contest_train)""" for c in STRING)


def contest_anova_select(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """One-way ANOVA F of each kept numeric column against the binary label."""
    train = load(spark, root)
    cols = kept_columns(train, NUMERIC)
    long = melt(train, ["y"], cols, "column", "value").filter(F.col("value").isNotNull())
    per = long.groupBy("column", "y").agg(F.count(F.lit(1)).alias("nc"), F.avg("value").alias("mc"),
                                          F.var_pop("value").alias("vc"))
    tot = per.groupBy("column").agg(
        F.sum("nc").alias("n"), (F.sum(F.col("nc") * F.col("mc")) / F.sum("nc")).alias("mu"),
        F.count(F.lit(1)).alias("classes"), F.sum(F.col("nc") * F.col("vc")).alias("ssw"))
    ssb = per.join(tot.select("column", "mu"), "column").groupBy("column").agg(
        F.sum(F.col("nc") * (F.col("mc") - F.col("mu")) ** 2).alias("ssb"))
    j = tot.join(ssb, "column")
    fstat = F.when((F.col("ssw") > 0) & (F.col("classes") == 2),
                   F.col("ssb") / (F.col("ssw") / (F.col("n") - 2)))
    j = j.select("column", F.col("n").cast("long").alias("n"), fstat.alias("F"))
    j = j.withColumn("p_value", f_pvalue(F.col("F"), F.lit(1.0), F.col("n") - 2))
    names = spark.createDataFrame([(c, i) for i, c in enumerate(cols)], "column string, _pos int")
    # The ranking runs over one row per column, a table bounded by the schema.
    from pyspark.sql import Window
    w = Window.orderBy(F.col("F").desc_nulls_last(), F.col("_pos"))
    out = names.join(j, "column", "left").withColumn("rank", F.row_number().over(w).cast("int"))
    return out.select("column", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "F", "p_value", "rank",
                      (F.col("rank") <= k).alias("selected"))


def contest_crossfit_target_encoding(spark: SparkSession, root: str) -> DataFrame:
    train = load(spark, root)
    cols = ["Var192", "Var206", "Var218", "Var226"]
    return crossfit_target_encoding(train, cols, "y", "id", F.pmod(F.col("id"), F.lit(5)).cast("int"))


def _crossfit_sql() -> str:
    parts = []
    for c in ["Var192", "Var206", "Var218", "Var226"]:
        parts.append(f"""SELECT id, '{c}' AS "column", CAST(id % 5 AS INTEGER) AS fold, coalesce('=' || {c}, '~') AS lv, y FROM contest_train""")
    rows = "\nUNION ALL\n".join(parts)
    return f"""
WITH r AS ({rows}),
o AS (
  SELECT a.id, a."column", a.fold,
         (SELECT avg(b.y) FROM contest_train b WHERE b.id % 5 <> a.fold) AS p,
         (SELECT var_pop(b.y) FROM contest_train b WHERE b.id % 5 <> a.fold) AS s2,
         (SELECT count(*) FROM r b WHERE b."column" = a."column" AND b.lv = a.lv AND b.fold <> a.fold) AS n,
         (SELECT avg(b.y) FROM r b WHERE b."column" = a."column" AND b.lv = a.lv AND b.fold <> a.fold) AS m,
         (SELECT var_pop(b.y) FROM r b WHERE b."column" = a."column" AND b.lv = a.lv AND b.fold <> a.fold) AS v
  FROM r a)
SELECT id, "column", fold,
       CASE WHEN n = 0 OR s2 <= 0 THEN p WHEN v <= 1e-15 THEN m ELSE (n * m + (v / s2) * p) / (n + v / s2) END AS encoding
FROM o
"""


CROSSFIT_SQL = _crossfit_sql()


def contest_seeded_sample(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = SEED) -> DataFrame:
    """Exactly round(fraction * rows) rows, first in the order of the id's seeded hash."""
    return sample_rows(load(spark, root), "id", fraction, seed).select("id", F.col("y").cast("int").alias("y"))


SEEDED_SAMPLE_SQL = f"""
SELECT id, CAST(y AS INTEGER) AS y FROM contest_train
QUALIFY row_number() OVER (ORDER BY {unit_hash_sql(SEED, 'id')}, id) <= (SELECT round(0.1 * count(*)) FROM contest_train)
"""


def contest_stratified_folds(spark: SparkSession, root: str, k: int = 5, seed: int = SEED) -> DataFrame:
    train = load(spark, root).select("id", F.col("y").cast("int").alias("y"))
    return stratified_folds(train, "id", "y", k, seed).select("id", "y", "fold")


STRATIFIED_FOLDS_SQL = f"""
SELECT id, CAST(y AS INTEGER) AS y,
       CAST((row_number() OVER (PARTITION BY y ORDER BY {unit_hash_sql(SEED, 'id')}, id) - 1) % 5 AS INTEGER) AS fold
FROM contest_train
"""


def random_undersample(df: DataFrame, id_col: str, label: str, seed: int = SEED) -> DataFrame:
    """Every class cut to the smallest class count by seeded-hash order."""
    counts = {r[0]: r[1] for r in df.groupBy(col(label)).count().collect()}
    m = min(counts.values())
    staged = df.withColumn("_u", unit_hash(seed, id_col))
    ranked = rank_within(staged, [label], [F.col("_u"), col(id_col)], "_rank", salt=unit_bucket(F.col("_u")))
    return ranked.filter(F.col("_rank") < m).drop("_u", "_rank")


def contest_random_undersample(spark: SparkSession, root: str, seed: int = SEED) -> DataFrame:
    train = load(spark, root).select("id", F.col("y").cast("int").alias("y"))
    return random_undersample(train, "id", "y", seed)


RANDOM_UNDERSAMPLE_SQL = f"""
SELECT id, y FROM (
  SELECT id, CAST(y AS INTEGER) AS y,
         row_number() OVER (PARTITION BY y ORDER BY {unit_hash_sql(SEED, 'id')}, id) AS rk
  FROM contest_train)
WHERE rk <= (SELECT min(c) FROM (SELECT count(*) AS c FROM contest_train GROUP BY y))
"""


def _level_summary(counts: DataFrame, text: str) -> DataFrame:
    """Distinct and non-null counts per column, and its most frequent value as ``text``, the smallest on ties."""
    summary = counts.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"), F.sum("n").alias("non_null"),
                                           F.max("n").alias("top_count"))
    ties = counts.join(F.broadcast(summary.select("column", "top_count")), "column").filter(F.col("n") == F.col("top_count"))
    return summary.join(ties.groupBy("column").agg(F.min(F.expr(text)).alias("top")), "column")


def contest_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-column profile of contest_train as a table."""
    train = load(spark, root)
    cols = train.columns
    dtypes = {f.name: f.dataType for f in train.schema.fields}
    numeric = [c for c in cols if isinstance(dtypes[c], (T.DoubleType, T.LongType, T.IntegerType))]
    n_rows = fit_scalars(train, F.count(F.lit(1)).alias("n"))["n"]
    # Doubles are counted as numbers, and only the most frequent become text.
    doubles = [c for c in cols if isinstance(dtypes[c], T.DoubleType)]
    long = melt(train, [], numeric, "column", "v").filter(F.col("v").isNotNull())
    values = {_text("value", T.DoubleType()): melt(train, [], doubles, "column", "value"),
              "value": _long_text(train, [c for c in cols if c not in doubles])}
    counts = {text: stored(df.filter(F.col("value").isNotNull()).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n")), "levels")
              for text, df in values.items()}
    per_col = reduce(DataFrame.unionByName, [_level_summary(df, text) for text, df in counts.items()])
    numbers = reduce(DataFrame.unionByName, [df.filter(F.col("column").isin(numeric)).withColumn("value", F.col("value").cast("double"))
                                             for df in counts.values()])
    q = group_quantiles(numbers, ["column"], "value", [0.25, 0.5, 0.75], weight="n").select(
        "column", *[F.col("quantiles")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75"])])
    num = long.groupBy("column").agg(
        F.avg("v").alias("mean"), F.when(F.count("v") >= 2, F.stddev_samp("v")).alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max")).join(q, "column")
    names = spark.createDataFrame([(c,) for c in cols], "column string")
    j = names.join(per_col, "column", "left").join(num, "column", "left")
    non_null = F.coalesce("non_null", F.lit(0)).cast("long")
    distinct = F.coalesce("distinct", F.lit(0)).cast("long")
    null_share = 1 - non_null / F.lit(float(n_rows))
    alert = (F.when(distinct == 1, "constant").when(distinct == 0, "empty")
             .when(null_share > MAX_NULL_SHARE, "sparse"))
    return j.select("column", F.lit(n_rows).cast("long").alias("n_rows"), non_null.alias("non_null"),
                    null_share.alias("null_share"), distinct.alias("distinct"), "mean", "std", "min", "p25",
                    "p50", "p75", "max", "top", F.col("top_count").cast("long").alias("top_count"),
                    alert.alias("alert"))


def contest_profile_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """How many rows of contest_train repeat another one, with and without the row id."""
    train = load(spark, root)
    rows = train.groupBy(*map(col, train.columns)).agg(F.count("*").alias("_rows"))
    entries = rows.groupBy(*(col(c) for c in train.columns if c != "id")).agg(F.sum("_rows").alias("_rows"), F.count("*").alias("_ids"))
    total, zero = F.coalesce(F.sum("_rows"), F.lit(0)), F.lit(0)
    return entries.agg(total.alias("n_rows"), (total - F.coalesce(F.sum("_ids"), zero)).alias("repeated_rows"),
                       (total - F.count("*")).alias("repeated_without_id"))


PROFILE_DUPLICATES_SQL = """
SELECT (SELECT count(*) FROM contest_train) AS n_rows,
  (SELECT count(*) FROM contest_train) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contest_train)) AS repeated_rows,
  (SELECT count(*) FROM contest_train) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (id) FROM contest_train)) AS repeated_without_id
"""


def contest_train_test_drift(spark: SparkSession, root: str) -> DataFrame:
    """How differently each kept column is distributed in the test rows.

    For numbers, the greatest difference between the two cumulative shares; for texts, half the sum of the
    differences between the levels' shares. Only counts per distinct value are compared, in ranges of values.
    """
    train, test = load(spark, root), load(spark, root, TEST)
    kept = kept_columns(train)
    nulls = [null_shares(df, kept) for df in (train, test)]
    kinds = {c: "categorical" if c in STRING else "numeric" for c in kept}
    names = spark.createDataFrame([(c, kinds[c], nulls[1][c] - nulls[0][c]) for c in kept], "column string, kind string, null_change double")

    def shares(kind: str, value: str) -> DataFrame:
        """(column, value, train, test): the value's share of the non-null ones on each side."""
        cols = [c for c in kept if kinds[c] == kind]
        both = [df.selectExpr(f"'{side}' AS side", *map(quoted, cols)) for side, df in (("train", train), ("test", test))]
        counts = (both[0].union(both[1]).unpivot(["side"], cols, "column", "value").where("value is not null").groupBy("column", "value")
                  .agg(*(F.count(F.when(F.col("side") == side, 1)).alias(side) for side in ("train", "test"))))
        totals = counts.groupBy("column").agg(*(F.sum(side).alias(f"all_{side}") for side in ("train", "test")))
        return (counts.join(totals, "column").select("column", F.col("value").cast(value).alias("value"),
                                                     *(safe_div(F.col(side), F.col(f"all_{side}")).alias(side) for side in ("train", "test"))))

    drifts = []
    if "categorical" in kinds.values():
        drifts.append(shares("categorical", "string").groupBy("column").agg((F.sum(F.abs(F.col("train") - F.col("test"))) / 2).alias("drift")))
    if "numeric" in kinds.values():
        placed = quantile_bucket(shares("numeric", "double").withColumn("change", F.col("train") - F.col("test")), ["column"], "value")
        before = cumulative_before(placed, ["column"], [F.col("value")], F.col("change"), F.col("_qb"))
        drifts.append(before.groupBy("column").agg(F.max(F.abs(F.col("_before") + F.col("change"))).alias("drift")))
    return names.join(reduce(DataFrame.union, drifts), "column", "left").select("column", "kind", "null_change", F.least("drift", F.lit(1.0)).alias("drift"))


def contest_bernoulli_nb_scores(spark: SparkSession, root: str) -> DataFrame:
    df = load(spark, root)
    train = df.filter(F.pmod("id", F.lit(5)) != 0)
    test = df.filter(F.pmod("id", F.lit(5)) == 0)
    cols = kept_columns(train, NUMERIC)
    flags = {c: F.when(col(c).isNotNull() & (col(c) > 0), 1.0).otherwise(0.0) for c in cols}
    model = BernoulliNB(cols, "y").fit(train.withColumns(flags))
    scored = test.withColumns(flags)
    p1 = model.probability(1)
    return scored.select("id", F.col("y").cast("int").alias("y"), p1.alias("p1"),
                         (p1 > 0.5).cast("int").alias("prediction"))
