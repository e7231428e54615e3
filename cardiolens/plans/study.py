"""The heart-risk study end to end, and the comparisons built on it.

``run_study`` follows the study's own order: clean, oversample the minority class, fit the
category codes on the balanced rows, split 80/20 copy by copy, and tune each of the five
variants by 3-fold cross-validation over an 18-point grid.

``tune_variants`` is the corrected workflow: split first, oversample training rows only, fit
codes on training rows, and keep copies of a record in one fold.

Prepared tables are written to the cluster's checkpoint folder before the many fits that read them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens import schema
from cardiolens.operators import sampling
from cardiolens.operators.cleaning import CleanResult
from cardiolens.operators.features import CodeBook, components_of, fit_codes, outcome_code, variance_frame, weighted_sums
from cardiolens.operators.metrics import auc_of_counts, confusion_counts, points_of_counts, score_counts
from cardiolens.operators.model_store import kept_variant, save_variant
from cardiolens.operators.models import VARIANTS, Recipe, Settings, VariantModel, evaluate, fit_variant, study_grid
from cardiolens.operators.tuning import FoldedRows, Moments, TuningResult, count_rows, cross_validate, fold_moments
from cardiolens.sources.files import report_frame, report_lines, write_csv, write_reports
from cardiolens.sources.kept import finished, new_run, place
from cardiolens.sources.tables import materialise

SEED = 42
LABEL_COL = "label"


def label_and_codes(df: DataFrame, book: CodeBook) -> DataFrame:
    """Rows with their category codes and the 0/1 outcome (Yes is 1)."""
    return book.apply(df).withColumn(LABEL_COL, outcome_code(schema.LABEL, schema.POSITIVE_LABEL))


def recipe(name: str) -> Recipe:
    return Recipe.of(name, schema.NUMERIC_FEATURES, schema.CODE_COLUMNS)


def model_columns() -> list[str]:
    return [LABEL_COL, *schema.NUMERIC_FEATURES, *schema.CODE_COLUMNS]


@dataclass
class VariantOutcome:
    name: str
    tuning: TuningResult
    train: dict
    test: dict


@dataclass
class StudyOutcome:
    summary: DataFrame
    variants: list[VariantOutcome] = field(default_factory=list)
    reports: DataFrame | None = None
    roc: DataFrame | None = None
    confusion: DataFrame | None = None
    variance: DataFrame | None = None


def score_all(models: dict[str, VariantModel], data: DataFrame, keep: list[str]) -> DataFrame:
    """Every row scored by every variant in one pass: the ``keep`` columns, label, variant, probability of the
    positive outcome and the 0/1 prediction."""
    columns = sorted({c for model in models.values() for c in (*model.recipe.codes, *model.recipe.numeric)})
    weights, constants = zip(*[model.odds(columns) for model in models.values()])
    odds = weighted_sums(data, [*keep, LABEL_COL], columns, np.column_stack(weights), np.array(constants), "odds")
    chances = F.array(*[F.struct(F.lit(name).alias("variant"), (1 / (1 + F.exp(-F.get("odds", F.lit(i))))).alias("probability"))
                        for i, name in enumerate(models)])
    scored = odds.select(*keep, F.col(LABEL_COL).alias("label"), F.inline(chances))
    return scored.withColumn("prediction", (F.col("probability") > 0.5).cast("double"))


def tune_all(counted: DataFrame, variants: tuple[str, ...]) -> tuple[dict[str, TuningResult], dict[int, Moments]]:
    """Tune the variants on the training rows of ``counted`` one after another, so that the seconds of each are its
    own; the fits of a variant run side by side, and all variants share the packed rows.  Also returns the moments
    of the model columns (numeric, then codes) for each fold, and for the test rows as fold -1."""
    columns, training = [*schema.NUMERIC_FEATURES, *schema.CODE_COLUMNS], F.col("split") == "train"
    moments = fold_moments(counted.withColumn("fold", F.when(training, F.col("fold")).otherwise(-1)), columns, "fold", "weight")
    rows = FoldedRows(counted.where(training).drop("split"), columns, {k: m for k, m in moments.items() if k >= 0}, LABEL_COL, "fold")
    try:
        return {name: cross_validate(rows, recipe(name), study_grid()) for name in variants}, moments
    finally:
        rows.release()


def count_scores(models: dict[str, VariantModel], counted: DataFrame) -> DataFrame:
    """Rows of each class per variant, split and different score, written once for all metrics."""
    scored = score_all(models, counted, ["split", "weight"])
    return materialise(score_counts(scored, ["variant", "split"], score="probability", weight="weight"), "score-counts")


def evaluate_all(scores: DataFrame) -> dict:
    """Rows, accuracy and exact AUC per (variant, split) of counted scores."""
    right = F.sum(F.when(F.col("score") > 0.5, F.col("pos")).otherwise(F.col("neg")))
    rows = F.sum(F.col("pos") + F.col("neg"))
    acc = scores.groupBy("variant", "split").agg(rows.alias("n"), (right / rows).alias("accuracy"))
    auc = auc_of_counts(scores, ["variant", "split"])
    out = {}
    for r in acc.join(auc, ["variant", "split"], "left").collect():
        out[(r["variant"], r["split"])] = {"rows": r["n"], "accuracy": r["accuracy"], "auc": r["auc"]}
    return out


def _reports(spark: SparkSession, outcomes: list[VariantOutcome]) -> DataFrame:
    reports = {}
    for o in outcomes:
        model = o.tuning.model
        coefs = [(name, c) for _, name, c in model.coefficient_rows()[1:]]
        reports[o.name] = report_lines(float(model.model.intercept), coefs, o.train["accuracy"],
                                       o.test["accuracy"], o.train["auc"], o.test["auc"], round(o.tuning.seconds, 3))
    return report_frame(spark, reports)


def run_study(spark: SparkSession, clean: DataFrame, output_dir: str | None = None,
              variants: tuple[str, ...] = VARIANTS) -> StudyOutcome:
    """The study's own workflow on cleaned rows; returns one row per variant and split.  Rows without
    a response_id are told apart by all their answers.

    With ``output_dir`` it also writes a text report per variant, the explained-variance
    table of the unscaled feature vector as a headed CSV, the tuned models, the test rows' ROC points
    and confusion counts, and last the summary.
    """
    key = [schema.KEY] if schema.KEY in clean.columns else clean.columns
    balanced = sampling.oversample(clean, schema.LABEL, SEED, key, copy_col="copy_no")
    balanced = sampling.assign_split(balanced, 0.2, SEED, [*key, "copy_no"])
    balanced = sampling.assign_folds(balanced, 3, SEED, [*key, "copy_no"])
    book = fit_codes(balanced, schema.CATEGORICAL_FEATURES)
    data = count_rows(label_and_codes(balanced, book).select(*model_columns(), "split", "fold"))
    outcomes = []
    rows = []
    tunings, moments = tune_all(data, variants)
    scores = count_scores({n: t.model for n, t in tunings.items()}, data)
    metrics = evaluate_all(scores)
    empty = {"rows": 0, "accuracy": None, "auc": None}
    for name in variants:
        tr, te = metrics.get((name, "train"), empty), metrics.get((name, "test"), empty)
        outcomes.append(VariantOutcome(name, tunings[name], tr, te))
        rows.append((name, "train", tr["rows"], tr["accuracy"], tr["auc"], tunings[name].seconds))
        rows.append((name, "test", te["rows"], te["accuracy"], te["auc"], tunings[name].seconds))
    summary = spark.createDataFrame(
        rows, "variant string, split string, rows bigint, accuracy double, auc double, fit_seconds double")
    outcome = StudyOutcome(summary, outcomes)
    if output_dir:
        tested = scores.where(F.col("split") == "test").drop("split")
        outcome.roc = points_of_counts(tested, ["variant"])
        by_label = F.array(*[F.struct(F.lit(y).alias("label"), F.col(n).alias("n")) for y, n in ((0.0, "neg"), (1.0, "pos"))])
        predicted = tested.select("variant", (F.col("score") > 0.5).cast("double").alias("prediction"), F.inline(by_label))
        outcome.confusion = confusion_counts(predicted, ["variant"], weight="n")
        outcome.reports = _reports(spark, outcomes)
        comps = components_of(reduce(add, moments.values()).covariance(), [*schema.NUMERIC_FEATURES, *schema.CODE_COLUMNS])
        outcome.variance = variance_frame(spark, comps)
        write_reports(outcome.reports, os.path.join(output_dir, "reports"))
        write_csv(outcome.variance, os.path.join(output_dir, "pca_explained_variance"),
                  ["Principal Component", "Explained Variance Ratio"])
        for name in variants:
            save_variant(spark, tunings[name].model, book, os.path.join(output_dir, "models", name))
        outcome.reports.write.mode("errorifexists").parquet(os.path.join(output_dir, "report_lines"))
        outcome.roc.write.mode("errorifexists").parquet(os.path.join(output_dir, "roc_points"))
        outcome.confusion.write.mode("errorifexists").parquet(os.path.join(output_dir, "confusion"))
        summary.write.mode("errorifexists").parquet(os.path.join(output_dir, "summary"))
    return outcome


def prepare_split_first(clean: DataFrame) -> tuple[DataFrame, CodeBook]:
    """Split cleaned rows 80/20, oversample training rows only, fit codes on training rows and
    add folds shared by copies of a record.  Returns the coded rows and the code book."""
    rows = sampling.split_then_oversample(clean, schema.LABEL, 0.2, SEED, [schema.KEY], copy_col="copy_no")
    book = fit_codes(rows.where(F.col("split") == "train"), schema.CATEGORICAL_FEATURES)
    rows = sampling.assign_folds(rows, 3, SEED, [schema.KEY])
    return label_and_codes(rows, book).select(*model_columns(), "split", "fold"), book


def tune_variants(spark: SparkSession, clean: DataFrame, output_dir: str | None = None,
                  variants: tuple[str, ...] = VARIANTS) -> tuple[DataFrame, DataFrame]:
    """Tune each variant over the 18-point grid on split-then-oversampled training rows.

    Returns (one row per variant with the chosen settings and metrics, every grid point's mean
    cross-validated accuracy per variant); with ``output_dir`` also writes a report per variant.
    """
    data = count_rows(prepare_split_first(clean)[0])
    rows, grid_rows, outcomes = [], [], []
    tunings, _ = tune_all(data, variants)
    metrics = evaluate_all(count_scores({n: t.model for n, t in tunings.items()}, data))
    empty = {"rows": 0, "accuracy": None, "auc": None}
    for name in variants:
        tuning = tunings[name]
        best = tuning.grid[tuning.best_index]
        tr, te = metrics.get((name, "train"), empty), metrics.get((name, "test"), empty)
        rows.append((name, best.reg_param, best.elastic_net_param, best.max_iter,
                     tuning.mean_accuracy[tuning.best_index], te["accuracy"], te["auc"], tuning.seconds))
        for i, g in enumerate(tuning.grid):
            grid_rows.append((name, g.reg_param, g.elastic_net_param, g.max_iter, tuning.mean_accuracy[i],
                              i == tuning.best_index))
        outcomes.append(VariantOutcome(name, tuning, tr, te))
    summary = spark.createDataFrame(rows, "variant string, reg_param double, elastic_net_param double, "
                                          "max_iter int, cv_accuracy double, test_accuracy double, "
                                          "test_auc double, fit_seconds double")
    grid = spark.createDataFrame(grid_rows, "variant string, reg_param double, elastic_net_param double, "
                                            "max_iter int, mean_accuracy double, best boolean")
    if output_dir:
        write_reports(_reports(spark, outcomes), os.path.join(output_dir, "reports"))
        grid.write.mode("errorifexists").parquet(os.path.join(output_dir, "grid"))
    return summary, grid


def compare_balancing_orders(spark: SparkSession, clean: DataFrame) -> DataFrame:
    """Test metrics of the raw unpenalised model when oversampling happens before the split
    (copies split one by one, as the study does) and after it (test keeps true shares)."""
    before = sampling.oversample(clean, schema.LABEL, SEED, [schema.KEY], copy_col="copy_no")
    before = sampling.assign_split(before, 0.2, SEED, [schema.KEY, "copy_no"])
    after = sampling.split_then_oversample(clean, schema.LABEL, 0.2, SEED, [schema.KEY], copy_col="copy_no")
    rows = []
    for order, rows_df in (("before_split", before), ("after_split", after)):
        book = fit_codes(rows_df.where(F.col("split") == "train"), schema.CATEGORICAL_FEATURES)
        data = materialise(label_and_codes(rows_df, book).select(*model_columns(), "split"))
        model = fit_variant(data.where(F.col("split") == "train"), recipe("raw"), Settings())
        test = data.where(F.col("split") == "test")
        te = evaluate(model, test)
        share = test.agg(F.avg(F.col(LABEL_COL)).alias("s")).first()["s"]
        rows.append((order, te["rows"], share, te["accuracy"], te["auc"]))
    return spark.createDataFrame(rows, "balance_order string, test_rows bigint, test_positive_share double, "
                                       "test_accuracy double, test_auc double")


def raw_model_on_clean(result: CleanResult, settings: Settings = Settings(max_iter=1000, tol=1e-10)
                       ) -> tuple[VariantModel, CodeBook, DataFrame]:
    """The raw variant fitted on all cleaned rows, with its code book and the coded rows.  It is fitted once
    for a cleaned table and loaded from then on."""
    spark = result.cleaned.sparkSession

    def fit() -> tuple[VariantModel, CodeBook]:
        book = fit_codes(result.cleaned, schema.CATEGORICAL_FEATURES)
        return fit_variant(label_and_codes(result.cleaned, book), recipe("raw"), settings), book

    model, book = kept_variant(spark, place(spark, "raw-model", result.path, settings), fit)
    return model, book, label_and_codes(result.cleaned, book)


def finished_study(spark: SparkSession, result: CleanResult) -> str:
    """The folder with everything that ``run_study`` writes for a cleaned table; the study runs once for it."""
    where = place(spark, "study", result.path)
    path = finished(spark, where, "summary")
    if path is None:
        run_study(spark, result.cleaned, output_dir=new_run(where))
        path = finished(spark, where, "summary")
    return path
