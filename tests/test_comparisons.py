"""Calibration, thresholds, explanations and model comparisons."""

import math

import pytest
from pyspark.sql import functions as F

from cardiolens import schema
from cardiolens.jobs import model_jobs, profiling_jobs
from cardiolens.jobs.intake_jobs import parsed_intake
from cardiolens.operators import metrics

SCORES = "variant string, label double, score double"


def rows(spark, *groups):
    """(variant, label, score) rows from (score, negatives, positives) triples per variant."""
    out = [(v, y, s) for v, triples in groups for s, neg, pos in triples for y, n in ((0.0, neg), (1.0, pos)) for _ in range(n)]
    return spark.createDataFrame(out, SCORES)


def test_calibration_keeps_equal_scores_together(spark):
    df = rows(spark, ("a", [(0.1, 5, 0), (0.5, 3, 9), (0.9, 1, 2)]), ("b", [(0.3, 0, 1)]))
    df = df.unionAll(spark.createDataFrame([("a", 1.0, math.nan)], SCORES))
    got = {(r.variant, r.decile): (r.row_count, r.min_score, r.max_score, r.observed_share) for r in metrics.calibration(df, ["variant"]).collect()}
    assert got == {("a", 1): (5, 0.1, 0.1, 0.0), ("a", 3): (12, 0.5, 0.5, 0.75), ("a", 9): (3, 0.9, 0.9, 2 / 3), ("b", 1): (1, 0.3, 0.3, 1.0)}


def test_threshold_ties_go_to_the_highest_score(spark):
    train = rows(spark, ("a", [(0.2, 2, 0), (0.4, 1, 1), (0.6, 0, 1)]), ("one label", [(0.5, 4, 0)]))
    best = metrics.best_thresholds(train, ["variant"])
    assert [tuple(r) for r in best.collect()] == [("a", 0.4)]
    tied = metrics.best_thresholds(rows(spark, ("a", [(0.2, 1, 0), (0.4, 1, 1), (0.6, 0, 1), (0.1, 0, 0)])), ["variant"])
    assert tied.first().threshold == 0.6
    test = rows(spark, ("a", [(0.3, 3, 1), (0.4, 1, 2)]))
    assert tuple(metrics.alert_quality(test, best, "variant").first()) == ("a", 0.4, 7, 3, 2 / 3, 0.25, 2 / 3)
    assert tuple(metrics.alert_quality(test.limit(0), best, "variant").first()) == ("a", 0.4, 0, 0, None, None, None)


def test_binned_auc_with_crowded_scores(spark):
    df = spark.range(60_000).select(
        F.lit("a").alias("variant"), (F.col("id") % 15 == 0).cast("double").alias("label"),
        F.when(F.col("id") % 10 < 9, 0.5 + (F.col("id") * 7919 % 20) / 1e6 + (F.col("id") % 15 == 0).cast("double") / 1e5)
        .otherwise(F.rand(3)).alias("score"))
    df.cache()
    exact, binned = metrics.roc_auc(df, ["variant"]).first().auc, metrics.binned_roc_auc(df, ["variant"]).first().auc
    df.unpersist()
    assert exact > 0.6 and abs(exact - binned) <= 0.005


def test_contributions_add_up_to_the_prediction(spark, odd):
    explained = model_jobs.explain_risk_predictions(spark, odd)
    per_record = explained.groupBy("response_id").agg(F.count("*").alias("n"), F.sum("contribution").alias("total"))
    scored = model_jobs.predict_heart_attack(spark, odd).select("response_id", F.expr("ln(probability / (1 - probability))").alias("odds"))
    joined = per_record.join(scored, "response_id").where("odds BETWEEN -20 AND 20")
    spread = joined.agg(F.min("n"), F.max("n"), F.stddev(F.col("odds") - F.col("total"))).first()
    assert (spread[0], spread[1]) == (33, 33) and spread[2] < 1e-2
    assert explained.groupBy("feature").agg(F.abs(F.sum("contribution")).alias("s")).agg(F.max("s")).first()[0] < 1e-3


@pytest.mark.parametrize("job, size", [(model_jobs.compare_tree_models, 6), (model_jobs.compare_missing_answer_handling, 4)])
def test_comparison_rows(spark, sf001, job, size):
    found = job(spark, sf001).collect()
    assert len(found) == size
    assert all(0 <= r.accuracy <= 1 and r.auc > 0.7 for r in found)


def test_intake_answers_are_compared_with_the_survey(spark, odd):
    fields = schema.ANSWER_FIELDS
    survey = spark.read.parquet(f"{odd}/survey_responses.parquet").dropDuplicates(["response_id"]).select(*fields).toPandas()
    intake = parsed_intake(spark, odd).select(*fields).toPandas()
    rows = {r.column_name: r for r in profiling_jobs.compare_intake_with_survey(spark, odd).collect()}
    assert set(rows) == set(fields) and len(rows) == 40
    for c in fields:
        sides = [df[c].mask(df[c] == "NA") for df in (survey, intake)]
        missing = [float(x.isna().mean()) for x in sides]
        assert [rows[c].survey_missing_share, rows[c].intake_missing_share] == pytest.approx(missing)
        a, b = (x.dropna().value_counts(normalize=True).sort_index() for x in sides)
        gap = a.sub(b, fill_value=0.0).sort_index()
        want = gap.cumsum().abs().max() if c in schema.NUMERIC_FIELDS else gap.abs().sum() / 2
        assert rows[c].distance == pytest.approx(float(want), abs=1e-9)


def test_held_out_scores(spark, sf001):
    found = model_jobs.score_out_of_fold(spark, sf001)
    assert found.columns == ["variant", "response_id", "fold", "label", "probability"]
    wide = found.groupBy("response_id", "fold", "label").pivot("variant").agg(F.first("probability")).toPandas()
    assert len(wide) * 5 == found.count() and not wide.isna().any().any()
    assert (wide["raw"] - wide["scaled"]).abs().max() < 2e-3
    positive, negative = (wide.loc[wide.label == y, "raw"].mean() for y in (1.0, 0.0))
    assert positive > 2 * negative and wide.fold.nunique() == 3
