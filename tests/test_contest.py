from pyspark.sql import functions as F

from tabloom.plans import contest
from tests.conftest import assert_matches_sql


def test_column_screen(spark, root, duck):
    assert_matches_sql(contest.contest_column_screen(spark, root), duck, contest.COLUMN_SCREEN_SQL)


def test_impute_values(spark, root, duck):
    assert_matches_sql(contest.contest_impute_values(spark, root), duck, contest.IMPUTE_VALUES_SQL)


def test_rule_impute_plan(spark, root, duck):
    assert_matches_sql(contest.contest_rule_impute_plan(spark, root), duck, contest.RULE_IMPUTE_SQL)


def test_frequency(spark, root, duck):
    df = contest.contest_frequency_encoding(spark, root)
    assert_matches_sql(df, duck, contest.FREQUENCY_SQL)
    for r in df.groupBy("column").agg(F.sum("frequency").alias("s")).collect():
        assert abs(r["s"] - 1) < 1e-9


def test_cardinality(spark, root, duck):
    assert_matches_sql(contest.contest_cardinality(spark, root), duck, contest.CARDINALITY_SQL)


def test_encoder_routing(spark, root, duck):
    assert_matches_sql(contest.contest_encoder_routing(spark, root), duck, contest.ENCODER_ROUTING_SQL)


def test_unseen_levels(spark, root, duck):
    assert_matches_sql(contest.contest_unseen_levels(spark, root), duck, contest.UNSEEN_LEVELS_SQL)


def test_class_weights(spark, root, duck):
    assert_matches_sql(contest.contest_class_weights(spark, root), duck, contest.CLASS_WEIGHTS_SQL)


def test_discrete_mi(spark, root, duck):
    assert_matches_sql(contest.contest_discrete_mutual_information(spark, root), duck, contest.DISCRETE_MI_SQL)


def test_crossfit(spark, root, duck):
    assert_matches_sql(contest.contest_crossfit_target_encoding(spark, root), duck, contest.CROSSFIT_SQL)


def test_seeded_sample(spark, root, duck):
    df = contest.contest_seeded_sample(spark, root)
    assert_matches_sql(df, duck, contest.SEEDED_SAMPLE_SQL)
    again = contest.contest_seeded_sample(spark, root, seed=7)
    assert {r.id for r in df.collect()} != {r.id for r in again.collect()}


def test_stratified_folds(spark, root, duck):
    df = contest.contest_stratified_folds(spark, root)
    assert_matches_sql(df, duck, contest.STRATIFIED_FOLDS_SQL)
    sizes = df.groupBy("y", "fold").count().collect()
    for y in {r.y for r in sizes}:
        c = [r["count"] for r in sizes if r.y == y]
        assert max(c) - min(c) <= 1


def test_undersample(spark, root, duck):
    df = contest.contest_random_undersample(spark, root)
    assert_matches_sql(df, duck, contest.RANDOM_UNDERSAMPLE_SQL)
    again = contest.contest_random_undersample(spark.createDataFrame([], "a int").sparkSession, root)
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in df.collect())


def test_cramers_v(spark, root):
    rows = contest.contest_cramers_v(spark, root).collect()
    for r in rows:
        assert r.cramers_v is None or 0 <= r.cramers_v <= 1 + 1e-9


def test_anova(spark, root):
    rows = contest.contest_anova_select(spark, root).collect()
    assert sum(r.selected for r in rows) == min(10, len(rows))
    ranked = sorted((r for r in rows if r.F is not None), key=lambda r: r["rank"])
    assert all(a.F >= b.F for a, b in zip(ranked, ranked[1:]))
    assert all(r.p_value is None or 0 <= r.p_value <= 1 for r in rows)


def test_profile_report(spark, root):
    rows = {r.column: r for r in contest.contest_profile_report(spark, root).collect()}
    assert rows["id"].distinct == rows["id"].n_rows
    assert rows["y"].alert is None and rows["y"].top in ("0", "1")


def test_bernoulli(spark, root):
    rows = contest.contest_bernoulli_nb_scores(spark, root).collect()
    assert rows and all(0 <= r.p1 <= 1 and r.prediction == int(r.p1 > 0.5) for r in rows)
