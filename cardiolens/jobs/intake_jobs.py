"""Jobs over raw intake CSV lines: parsing, appending to delivered records, and encoding and
scaling fresh records with what was fitted on the cleaned survey."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens import schema
from cardiolens.jobs.common import survey
from cardiolens.sources.intake_csv import land_intake, parse_intake
from cardiolens.sources.tables import read_table, shared_work_dir


def intake_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "response_lines")


def parsed_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Typed survey records parsed from the good intake lines (not written anywhere)."""
    good, _ = parse_intake(intake_lines(spark, folder))
    return good


def ingest_intake_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the intake lines, land the typed records and the quarantined lines in a run folder
    under the cluster's checkpoint folder, and return the landed records."""
    paths = land_intake(intake_lines(spark, folder), shared_work_dir(spark, "intake"))
    return spark.read.parquet(paths["records"])


def intake_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Intake lines that do not parse, with the reason."""
    _, bad = parse_intake(intake_lines(spark, folder))
    return bad


def union_response_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered records followed by parsed intake records, every row kept, tagged by source."""
    delivered = survey(spark, folder).withColumn("source", F.lit("delivered"))
    intake = parsed_intake(spark, folder).drop("file_name", "line_no").withColumn("source", F.lit("intake"))
    return delivered.unionByName(intake, allowMissingColumns=True).select(*schema.SURVEY_COLUMNS, "source")
