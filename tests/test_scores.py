import pytest
from pyspark.sql import functions as F

from cardiolens.jobs import score_jobs as jobs
from cardiolens.jobs import score_sql as sql
from cardiolens.operators import metrics
from tests.helpers import assert_same_rows, duck

CASES = [
    (jobs.extract_scored_rows, sql.EXTRACT_SCORED_ROWS_SQL),
    (jobs.accuracy_by_variant, sql.ACCURACY_BY_VARIANT_SQL),
    (jobs.confusion_matrix, sql.CONFUSION_MATRIX_SQL),
    (jobs.roc_auc, sql.ROC_AUC_SQL),
    (jobs.roc_curve, sql.ROC_CURVE_SQL),
    (jobs.roc_curve_thinned, sql.ROC_CURVE_THINNED_SQL),
    (jobs.evaluate_scored_variants, sql.EVALUATE_SCORED_VARIANTS_SQL),
    (jobs.auc_by_state, sql.AUC_BY_STATE_SQL),
    (jobs.model_drift_by_month, sql.MODEL_DRIFT_BY_MONTH_SQL),
    (jobs.compare_variant_aucs, sql.COMPARE_VARIANT_AUCS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), query)


def _hand(spark):
    # labels 0,0,1,1,0,1 with scores .1,.4,.4,.8,.8,.9
    rows = [("m", 0.0, 0.1), ("m", 0.0, 0.4), ("m", 1.0, 0.4), ("m", 1.0, 0.8), ("m", 0.0, 0.8), ("m", 1.0, 0.9)]
    return spark.createDataFrame(rows, "g string, label double, score double")


def test_hand_computed_auc_and_curve(spark):
    df = _hand(spark)
    auc = metrics.roc_auc(df, ["g"]).first().auc
    assert auc == pytest.approx(7 / 9)
    pts = sorted((r.point_no, r.fpr, r.tpr) for r in metrics.roc_points(df, ["g"]).collect())
    assert [(round(f, 6), round(t, 6)) for _, f, t in pts] == [
        (0, 0), (0, round(1 / 3, 6)), (round(1 / 3, 6), round(2 / 3, 6)), (round(2 / 3, 6), 1), (1, 1)]


def test_all_tied_scores_give_half(spark):
    df = _hand(spark).withColumn("score", F.lit(0.3))
    assert metrics.roc_auc(df, ["g"]).first().auc == pytest.approx(0.5)


def test_one_class_gives_null_auc(spark):
    df = _hand(spark).where("label = 1.0")
    assert metrics.roc_auc(df, ["g"]).first().auc is None


def test_binned_auc_close_to_exact(spark, sf001):
    exact = {(r.variant, r.split): r.auc for r in jobs.roc_auc(spark, sf001).collect()}
    binned = {(r.variant, r.split): r.auc for r in jobs.binned_roc_auc(spark, sf001).collect()}
    assert exact.keys() == binned.keys()
    for k, v in exact.items():
        assert abs(binned[k] - v) <= 0.005


def test_running_sums_match_window(spark):
    from cardiolens.functions.ranking import running_sums
    crowded = [0.5 + 1e-9 * (k % 97) for k in range(400)] + [0.0, 1.0]
    rows = [(g, x, 1) for g in ("a", None) for x in crowded]
    df = spark.createDataFrame(rows, "g string, x double, v int").groupBy("g", "x").agg(F.sum("v").alias("v"))
    for descending in (False, True):
        got = {(r.g, r.x): (r.cum_v, r.total_v) for r in running_sums(df, ["g"], "x", ["v"], descending=descending).collect()}
        pdf = df.toPandas().sort_values("x", ascending=not descending)
        for g in ("a", None):
            own = pdf[pdf.g.isna() if g is None else pdf.g == g]
            assert all(got[g, x] == (c, 402) for x, c in zip(own.x, own.v.cumsum()))


