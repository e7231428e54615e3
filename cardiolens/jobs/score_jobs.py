"""Jobs that evaluate stored model scores per model variant and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens import schema
from cardiolens.jobs.common import risk_scores, survey
from cardiolens.operators import metrics

GROUPS = ["variant", "split"]


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.scored_rows(risk_scores(spark, folder))


def extract_scored_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Label, prediction and class-1 probability of every row the model could score."""
    return risk_scores(spark, folder).where(F.col("prediction").isNotNull()).select(
        schema.KEY, "variant", "split", "label", "prediction", F.col("score").alias("probability"))


def accuracy_by_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct predictions per variant and split."""
    return metrics.accuracy(_scored(spark, folder), GROUPS)


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per true and predicted class for each variant and split, empty cells included."""
    return metrics.confusion_counts(_scored(spark, folder), GROUPS)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Exact ROC AUC per variant and split, tied scores counting half."""
    return metrics.roc_auc(_scored(spark, folder), GROUPS)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Every ROC point per variant and split, one per distinct score."""
    return metrics.roc_points(_scored(spark, folder), GROUPS).drop("neg", "pos")


def roc_curve_thinned(spark: SparkSession, folder: str) -> DataFrame:
    """ROC points per variant and split without the redundant collinear ones."""
    return metrics.thin_roc_points(metrics.roc_points(_scored(spark, folder), GROUPS), GROUPS)


def binned_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """ROC AUC per variant and split from at most 1,000 score bins."""
    return metrics.binned_roc_auc(_scored(spark, folder), GROUPS, bins=1000)


def evaluate_scored_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, accuracy, exact AUC and confusion counts per variant and split."""
    scored = _scored(spark, folder)
    acc = metrics.accuracy(scored, GROUPS).select(*GROUPS, "n", "accuracy")
    auc = metrics.roc_auc(scored, GROUPS).select(*GROUPS, "auc")
    cm = metrics.confusion_wide(scored, GROUPS)
    return acc.join(auc, GROUPS).join(cm, GROUPS).select(
        *GROUPS, "n", "accuracy", "auc", "tn", "fp", "fn", "tp")


def auc_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Test-set ROC AUC of each variant within each jurisdiction."""
    test = _scored(spark, folder).where(F.col("split") == "test")
    states = survey(spark, folder).select(schema.KEY, "state").dropDuplicates([schema.KEY])
    located = test.join(states, schema.KEY)
    return metrics.roc_auc(located, ["variant", "state"])


def calibration_by_score_decile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean predicted probability against the observed heart-attack share per score decile."""
    return metrics.calibration(_scored(spark, folder), GROUPS)


def choose_alert_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Each variant's best threshold on its training rows, and what it catches among its test rows."""
    scored = _scored(spark, folder).where(~F.isnan("score"))
    thresholds = metrics.best_thresholds(scored.where(F.col("split") == "train"), ["variant"])
    return metrics.alert_quality(scored.where(F.col("split") == "test"), thresholds, "variant")


def model_drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and mean score against the observed heart-attack share per variant, split and interview month."""
    month = F.trunc("interview_date", "month").alias("interview_month")
    months = survey(spark, folder).select(schema.KEY, month).dropDuplicates([schema.KEY])
    rows = _scored(spark, folder).where(~F.isnan("score")).join(months, schema.KEY)
    groups = [*GROUPS, "interview_month"]
    shares = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("row_count"), F.avg("score").alias("mean_score"),
                                       F.avg((F.col("label") == 1.0).cast("double")).alias("observed_share"))
    return shares.join(metrics.roc_auc(rows, groups), groups).select(*groups, "row_count", "auc", "mean_score", "observed_share")


def compare_variant_aucs(spark: SparkSession, folder: str) -> DataFrame:
    """For each pair of variants, whether one ranks risk better than the other or only by chance."""
    rows = _scored(spark, folder).where(~F.isnan("score")).select("split", "variant", schema.KEY, "label", "score").distinct()
    return metrics.compare_aucs(rows, ["split"], "variant", schema.KEY)
