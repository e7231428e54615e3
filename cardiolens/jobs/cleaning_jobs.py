"""Jobs that clean survey records and report what each cleaning step does."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiolens import schema
from cardiolens.jobs.common import cleaning, recode_rules, survey
from cardiolens.operators import cleaning as ops


def clean_survey(spark: SparkSession, folder: str) -> DataFrame:
    """Survey records cleaned as the study does: 37 columns, one row per surviving record."""
    return cleaning(spark, folder).cleaned


def drop_incomplete_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Records with every answer present (no null, no NaN), repeated rows kept."""
    return ops.drop_incomplete(survey(spark, folder))


def recode_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with long answers rewritten to short labels by the recode rules."""
    return ops.recode_values(survey(spark, folder), recode_rules(spark, folder))


def drop_unused_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Every record without the six answers the study does not model."""
    return ops.drop_columns(survey(spark, folder), schema.UNUSED_FIELDS)


def drop_duplicate_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per set of identical delivered records."""
    return ops.drop_duplicates(survey(spark, folder))


def iqr_outlier_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records inside the sequential 1.5-IQR fences, exact quartiles."""
    return ops.remove_outliers(ops.drop_incomplete(survey(spark, folder)), schema.NUMERIC_FEATURES, 0.0)


def iqr_outlier_filter_sketch(spark: SparkSession, folder: str) -> DataFrame:
    """Complete records inside the sequential 1.5-IQR fences from 5%-rank-error quartiles."""
    return ops.remove_outliers(ops.drop_incomplete(survey(spark, folder)), schema.NUMERIC_FEATURES, 0.05)


def clean_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row and column counts after each cleaning stage."""
    return cleaning(spark, folder).stage_counts()


def numeric_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric feature columns of the survey table found by type, in schema order."""
    table = survey(spark, folder)
    positions = {f.name: i + 1 for i, f in enumerate(table.schema.fields)}
    names = ops.numeric_feature_columns(table, exclude=[schema.KEY, schema.LABEL])
    rows = [(positions[n], n, table.schema[n].dataType.simpleString()) for n in names]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")

