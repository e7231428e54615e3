"""Shared inputs of the jobs: the tables and the study's cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiolens.operators.cleaning import CleanResult, clean_survey, recode_rules_from_table
from cardiolens.sources.kept import input_state, place
from cardiolens.sources.tables import read_table


def survey(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered interview records, re-deliveries included."""
    return read_table(spark, folder, "survey_responses")


def recode_rules(spark: SparkSession, folder: str) -> dict[str, dict[str, str]]:
    """The answer rewrites as ``{column: {raw: clean}}`` (a small lookup table)."""
    return recode_rules_from_table(read_table(spark, folder, "recode_rules"))


def risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stored scores of the five model variants per response and split."""
    return read_table(spark, folder, "risk_scores")


def cleaning(spark: SparkSession, folder: str) -> CleanResult:
    """The study's cleaning of survey_responses with exact quartiles.  It runs once for the same files and
    rules; jobs that come later read what it has written."""
    records = survey(spark, folder)
    where = place(spark, "cleaned", input_state(records), input_state(read_table(spark, folder, "recode_rules")))
    return clean_survey(records, recode_rules(spark, folder), where=where)
