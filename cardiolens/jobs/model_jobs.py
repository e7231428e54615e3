"""Jobs that build model inputs, fit and tune the logistic variants, and score new records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens import schema
from cardiolens.jobs.common import cleaning, recode_rules, survey
from cardiolens.jobs.intake_jobs import parsed_intake
from cardiolens.operators import features, sampling
from cardiolens.operators.cleaning import RecodeRules, clean_survey, recode_values
from cardiolens.operators.metrics import accuracy, roc_auc
from cardiolens.operators.models import Settings, coefficient_frame, fit_variant, study_grid
from cardiolens.operators.tuning import cross_validate, folded_rows
from cardiolens.plans import comparisons, study
from cardiolens.sources.tables import materialise, shared_work_dir
from cardiolens.sources.files import read_headed_survey, write_csv

TIGHT = Settings(max_iter=1000, tol=1e-10)
SCALED_VECTOR = list(schema.SCALED_COLUMNS) + list(schema.CODE_COLUMNS)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning(spark, folder).cleaned


def _coded_clean(spark: SparkSession, folder: str) -> tuple[DataFrame, features.CodeBook]:
    clean = _clean(spark, folder)
    book = features.fit_codes(clean, schema.CATEGORICAL_FEATURES)
    return study.label_and_codes(clean, book), book


def _scaled_vector_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned rows with the scaled vector's columns: scaled numeric fields, then codes."""
    coded, _ = _coded_clean(spark, folder)
    scaler = features.fit_minmax(coded, schema.NUMERIC_FEATURES)
    return coded.select(schema.KEY, study.LABEL_COL, *scaler.expressions(), *schema.CODE_COLUMNS)


def category_code_table(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency-ordered codes of the 28 categorical answers over cleaned records."""
    return features.code_table(_clean(spark, folder), schema.CATEGORICAL_FEATURES)


def index_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned record's 28 category codes."""
    coded, _ = _coded_clean(spark, folder)
    return coded.select(schema.KEY, *[F.col(c).cast("double") for c in schema.CODE_COLUMNS])


def index_label(spark: SparkSession, folder: str) -> DataFrame:
    """The outcome coded by frequency (most frequent 0), records without an outcome dropped."""
    coded = features.index_by_frequency(survey(spark, folder), schema.LABEL, "label")
    return coded.select(schema.KEY, schema.LABEL, F.col("label").cast("double"))


def assemble_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Raw-model feature vector per cleaned record: 28 codes then 5 numeric fields."""
    coded, _ = _coded_clean(spark, folder)
    return features.feature_array(coded.select(schema.KEY, *schema.CODE_COLUMNS, *schema.NUMERIC_FEATURES),
                                  list(schema.CODE_COLUMNS) + list(schema.NUMERIC_FEATURES)).select(
        schema.KEY, "features")


def minmax_scale_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """The five numeric features of cleaned records scaled to 0..1."""
    clean = _clean(spark, folder)
    scaler = features.fit_minmax(clean, schema.NUMERIC_FEATURES)
    return clean.select(schema.KEY, *scaler.expressions())


def pca_variance_export(spark: SparkSession, folder: str) -> DataFrame:
    """Variance share of every principal component of the unscaled vector (numeric then codes)."""
    coded, _ = _coded_clean(spark, folder)
    comps = features.fit_components(coded, list(schema.NUMERIC_FEATURES) + list(schema.CODE_COLUMNS))
    table = features.variance_frame(spark, comps)
    write_csv(table, shared_work_dir(spark, "pca-variance"), ["Principal Component", "Explained Variance Ratio"])
    return table


def pca_variance_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Variance share and cumulative share of each component of the scaled vector."""
    comps = features.fit_components(_scaled_vector_rows(spark, folder), SCALED_VECTOR)
    return features.variance_frame(spark, comps, cumulative=True)


def pca_components(spark: SparkSession, folder: str) -> DataFrame:
    """Loadings of the top 15 components of the scaled vector, named by feature."""
    comps = features.fit_components(_scaled_vector_rows(spark, folder), SCALED_VECTOR)
    return features.components_frame(spark, comps, 15)


def pca_project(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned record's scaled vector projected on the top 5 components, uncentred."""
    rows = _scaled_vector_rows(spark, folder)
    comps = features.fit_components(rows, SCALED_VECTOR)
    return rows.select(schema.KEY, F.array(*comps.projection(5)).alias("pcs"))


def fit_raw_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised raw-variant coefficients over all cleaned records."""
    return coefficient_frame(spark, study.raw_model_on_clean(cleaning(spark, folder), TIGHT)[0])


def fit_scaled_variant(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised scaled-variant coefficients, named in the order of its own vector."""
    coded, _ = _coded_clean(spark, folder)
    return coefficient_frame(spark, fit_variant(coded, study.recipe("scaled"), TIGHT))


def fit_pca_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Unpenalised coefficients on the top 5, 10 and 15 components of the scaled vector."""
    coded, _ = _coded_clean(spark, folder)
    scaler = features.fit_minmax(coded, schema.NUMERIC_FEATURES)
    comps = features.fit_components(coded.select(*scaler.expressions(), *schema.CODE_COLUMNS), SCALED_VECTOR)
    rows = []
    for k in (5, 10, 15):
        model = fit_variant(coded, study.recipe(f"pca_{k}"), TIGHT, components=comps)
        rows += [(k, term, c) for _, term, c in model.coefficient_rows()]
    return spark.createDataFrame(rows, "k int, term string, coefficient double")


def predict_heart_attack(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records scored by the raw model: probability and 0/1 prediction at 0.5."""
    model, _, data = study.raw_model_on_clean(cleaning(spark, folder))
    return model.transform(data, [schema.KEY, study.LABEL_COL])


def cross_validate_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 3-fold accuracy of each of the 18 grid points for the raw variant; best refitted."""
    clean = _clean(spark, folder)
    book = features.fit_codes(clean, schema.CATEGORICAL_FEATURES)
    rows = sampling.split_then_oversample(clean, schema.LABEL, 0.2, study.SEED, [schema.KEY])
    train = study.label_and_codes(rows.where(F.col("split") == "train"), book)
    train = folded_rows(sampling.assign_folds(train, 3, study.SEED, [schema.KEY]),
                        [*schema.NUMERIC_FEATURES, *schema.CODE_COLUMNS], study.LABEL_COL)
    result = cross_validate(train, study.recipe("raw"), study_grid())
    train.release()
    out = [(g.reg_param, g.elastic_net_param, g.max_iter, result.mean_accuracy[i], i == result.best_index)
           for i, g in enumerate(result.grid)]
    return spark.createDataFrame(out, "reg_param double, elastic_net_param double, max_iter int, "
                                      "mean_accuracy double, best boolean")


def train_test_accuracy_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Raw unpenalised model fitted on a random 80% of cleaned records: accuracy and AUC per split."""
    clean = _clean(spark, folder)
    split = sampling.assign_split(clean, 0.2, study.SEED, [schema.KEY])
    book = features.fit_codes(split.where(F.col("split") == "train"), schema.CATEGORICAL_FEATURES)
    data = materialise(study.label_and_codes(split, book))
    model = fit_variant(data.where(F.col("split") == "train"), study.recipe("raw"), Settings())
    scored = model.transform(data, ["split", study.LABEL_COL]).withColumnRenamed(study.LABEL_COL, "label")
    acc = accuracy(scored, ["split"]).select("split", F.col("n").alias("rows"), "accuracy")
    auc = roc_auc(scored, ["split"], score="probability").select("split", "auc")
    return acc.join(auc, "split")


def compare_balancing_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics when oversampling precedes the split versus follows it."""
    return study.compare_balancing_orders(spark, _clean(spark, folder))


def heart_risk_study(spark: SparkSession, folder: str) -> DataFrame:
    """The whole study: train and test accuracy, AUC and tuning seconds per variant.

    Reports, models, the explained-variance CSV, ROC points and confusion counts land beside the returned
    table under the cluster's checkpoint folder, and the stage counts beside the cleaned table.  The study
    of the same files runs once; a stopped one keeps its finished fits.
    """
    return spark.read.parquet(f"{study.finished_study(spark, cleaning(spark, folder))}/summary")


def study_from_headed_csv(spark: SparkSession, csv_path: str, rules: RecodeRules) -> DataFrame:
    """The whole study on headed CSV files whose records carry no id; files as in ``heart_risk_study``."""
    return spark.read.parquet(f"{study.finished_study(spark, clean_survey(read_headed_survey(spark, csv_path), rules))}/summary")


def tune_logistic_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each variant tuned over the 18-point grid with split-then-oversample and training-only codes."""
    out = shared_work_dir(spark, "tuned-variants")
    summary, _ = study.tune_variants(spark, _clean(spark, folder), output_dir=out)
    return summary


def write_model_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Each variant's text report as (variant, line_no, text), from the finished study of the same records."""
    return spark.read.parquet(f"{study.finished_study(spark, cleaning(spark, folder))}/report_lines")


def explain_risk_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """How much each answer raises or lowers each record's predicted log-odds against the average record."""
    model, _, data = study.raw_model_on_clean(cleaning(spark, folder))
    return comparisons.contributions(model, data, schema.KEY)


def coefficient_stability_by_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Each coefficient's spread over the fits that leave out one cross-validation fold."""
    rows = sampling.split_then_oversample(_clean(spark, folder), schema.LABEL, 0.2, study.SEED, [schema.KEY])
    train = sampling.assign_folds(rows.where(F.col("split") == "train"), 3, study.SEED, [schema.KEY])
    return comparisons.coefficient_stability(spark, train, TIGHT)


def score_out_of_fold(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned record scored by models of each variant that were fitted without its fold."""
    coded, _ = _coded_clean(spark, folder)
    rows = sampling.assign_folds(coded, 3, study.SEED, [schema.KEY]).select(schema.KEY, "fold", *study.model_columns())
    found = comparisons.out_of_fold_scores(materialise(rows, "coded"), [schema.KEY, "fold", study.LABEL_COL], TIGHT)
    return found.withColumnRenamed(study.LABEL_COL, "label")


def compare_tree_models(spark: SparkSession, folder: str) -> DataFrame:
    """Logistic regression, random forest and boosted trees on the same split; coefficients and feature
    importances land in a run folder."""
    data, _ = study.prepare_split_first(_clean(spark, folder))
    return comparisons.tree_models(spark, materialise(data, "coded"), shared_work_dir(spark, "tree-models"))


def compare_missing_answer_handling(spark: SparkSession, folder: str) -> DataFrame:
    """The raw model trained on complete records only, and on all records with missing answers filled in."""
    return comparisons.missing_answers(spark, survey(spark, folder), recode_rules(spark, folder))


def compare_oversampling_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics of the raw model trained without balancing, on repeated and on synthetic minority records."""
    return comparisons.oversampling_methods(spark, _clean(spark, folder), TIGHT)


def _intake_recoded(spark: SparkSession, folder: str) -> DataFrame:
    return recode_values(parsed_intake(spark, folder), recode_rules(spark, folder))


def encode_new_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Category codes of fresh intake records with the codes fitted on cleaned records."""
    book = features.fit_codes(_clean(spark, folder), schema.CATEGORICAL_FEATURES)
    coded = book.apply(_intake_recoded(spark, folder))
    return coded.select("file_name", "line_no", *[F.col(c).cast("double") for c in schema.CODE_COLUMNS])


def scale_new_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric fields of fresh intake records scaled by cleaned records' minima and maxima."""
    scaler = features.fit_minmax(_clean(spark, folder), schema.NUMERIC_FEATURES)
    return parsed_intake(spark, folder).select("file_name", "line_no", *scaler.expressions())


def score_intake_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh intake records with complete numeric fields scored by the raw model."""
    model, book, _ = study.raw_model_on_clean(cleaning(spark, folder))
    coded = book.apply(_intake_recoded(spark, folder))
    complete = F.lit(True)
    for c in schema.NUMERIC_FEATURES:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(c)
    return model.transform(coded.where(complete), ["file_name", "line_no"])

