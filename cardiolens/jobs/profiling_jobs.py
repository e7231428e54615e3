"""Jobs that profile the survey: missing values, numeric distributions, class balance and
outcome rates by answer, age, sex and jurisdiction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens import schema
from cardiolens.functions.copies import one_per_key
from cardiolens.jobs.common import cleaning, survey
from cardiolens.jobs.intake_jobs import parsed_intake
from cardiolens.operators import cleaning as clean_ops
from cardiolens.operators import profiling as ops
from cardiolens.plans.eda import eda_report
from cardiolens.sources.tables import read_table


def null_share_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per survey column: SQL nulls, NaN and their share of all rows."""
    return ops.null_share(survey(spark, folder))


def numeric_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sd, minimum and maximum of each numeric field, nulls and NaN ignored."""
    return ops.numeric_summary(survey(spark, folder), schema.NUMERIC_FIELDS)


def numeric_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact rank quartiles of each numeric field."""
    return ops.quartiles(survey(spark, folder), schema.NUMERIC_FIELDS, 0.0)


def approx_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """One-pass sketch quartiles of each numeric field within a 5% rank error."""
    return ops.quartiles(survey(spark, folder), schema.NUMERIC_FIELDS, 0.05)


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records per outcome class and their share."""
    return ops.class_counts(cleaning(spark, folder).cleaned, schema.LABEL)


def imbalance_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Majority and minority outcome of the cleaned records, ratio, quotient and remainder."""
    return ops.imbalance(cleaning(spark, folder).cleaned, schema.LABEL)


def minority_class_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records tagged with role 'minority' or 'majority' by their outcome class."""
    return ops.with_class_role(cleaning(spark, folder).cleaned, schema.LABEL)


def numeric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of numeric fields over complete records."""
    return ops.pairwise_correlations(clean_ops.drop_incomplete(survey(spark, folder)), schema.NUMERIC_FIELDS)


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Automatic-width histograms of the numeric features before the outlier filter."""
    return ops.histograms(cleaning(spark, folder).deduplicated, schema.NUMERIC_FEATURES)


def kernel_density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of each numeric feature on 200 points, before the outlier filter."""
    return ops.kernel_densities(cleaning(spark, folder).deduplicated, schema.NUMERIC_FEATURES)


def boxplot_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot quartiles, whiskers and flier counts of the numeric features before the outlier filter."""
    return ops.boxplot_stats(cleaning(spark, folder).deduplicated, schema.NUMERIC_FEATURES)


def boxplot_fliers(spark: SparkSession, folder: str) -> DataFrame:
    """The individual points beyond the box-plot whiskers, per record and feature."""
    return ops.boxplot_fliers(cleaning(spark, folder).deduplicated, schema.NUMERIC_FEATURES, schema.KEY)


def outlier_share_by_column(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature on its own, the records outside its 1.5-IQR fences."""
    return ops.outlier_shares(cleaning(spark, folder).deduplicated, schema.NUMERIC_FEATURES)


def yes_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-attack share for each answer of each categorical question, cleaned records."""
    return ops.outcome_rate_by_value(cleaning(spark, folder).cleaned, schema.CATEGORICAL_FEATURES,
                                     schema.LABEL, schema.POSITIVE_LABEL)


def prevalence_by_age_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Heart-attack share by age band and sex, cleaned records."""
    return ops.outcome_rate_by_groups(cleaning(spark, folder).cleaned, ["age_category", "sex"],
                                      schema.LABEL, schema.POSITIVE_LABEL)


def numeric_label_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of each numeric feature with the outcome and its mean per outcome."""
    return ops.label_correlations(cleaning(spark, folder).cleaned, schema.NUMERIC_FEATURES,
                                  schema.LABEL, schema.POSITIVE_LABEL)


def prevalence_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Respondents, heart-attack share and coverage of planned interviews per jurisdiction."""
    records = survey(spark, folder).select(schema.KEY, "state", schema.LABEL).dropDuplicates([schema.KEY])
    label = F.col(schema.LABEL)
    per_state = records.groupBy("state").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count(label).alias("labelled"),
        F.count_if(label == F.lit(schema.POSITIVE_LABEL)).alias("yes_count"),
    )
    places = read_table(spark, folder, "jurisdictions")
    joined = places.join(per_state, "state", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "region", "state",
        F.coalesce("respondents", zero).alias("respondents"),
        F.coalesce("labelled", zero).alias("labelled"),
        F.coalesce("yes_count", zero).alias("yes_count"),
        F.try_divide(F.col("yes_count"), F.col("labelled").cast("double")).alias("yes_share"),
        "target_interviews",
        (F.coalesce("respondents", zero) / F.col("target_interviews")).alias("coverage"),
    )


def survey_eda_report(spark: SparkSession, folder: str) -> DataFrame:
    """The exploratory profile: class balance before and after oversampling, correlations,
    histograms with densities and box plots, as one long table."""
    return eda_report(cleaning(spark, folder))


def adjusted_odds_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each answer goes with a past heart attack once age and sex are accounted for."""
    strata = ["age_category", "sex"]
    columns = [c for c in schema.CATEGORICAL_FEATURES if c not in strata]
    return ops.adjusted_odds(cleaning(spark, folder).cleaned, columns, strata, schema.LABEL, schema.POSITIVE_LABEL)


def compare_intake_with_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Which answers of new intake records differ from the survey that the models were trained on."""
    records = one_per_key(survey(spark, folder), [schema.KEY])
    found = ops.compare_distributions(records, parsed_intake(spark, folder), schema.ANSWER_FIELDS)
    return found.withColumnsRenamed({"old_missing_share": "survey_missing_share", "new_missing_share": "intake_missing_share"})
