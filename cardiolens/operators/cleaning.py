"""Cleaning: missing answers, answer rewrites, unused fields, copies and numeric outliers.

The study cleans in a fixed order: drop incomplete rows, recode answers, drop the unused
fields, drop duplicate rows, then filter outliers column by column.  Every step is a plain
DataFrame transformation; only quartiles (two numbers per column) reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens import schema
from cardiolens.functions.copies import count_copies
from cardiolens.functions.ranking import exact_quantiles
from cardiolens.functions.stats import sketch_quantiles
from cardiolens.sources.kept import finished, new_run
from cardiolens.sources.tables import shared_work_dir

# Rules by column, or a table of them (column_name, raw_value, clean_value).
RecodeRules = Mapping[str, Mapping[str, str]] | DataFrame

# Rules that become one CASE expression per column; a larger table is joined instead.
INLINE_RULES = 1_000

# Column of the written deduplicated rows: how many equal rows each stands for.
COPIES = "__copies"


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep rows with no null in any column and no NaN in any floating column.

    Columns that are dropped later still count, as in the study.
    """
    return df.dropna(how="any", subset=list(subset) if subset else None)


def recode_rules_from_table(rules: DataFrame) -> RecodeRules:
    """The rules of a table (rule_id, column_name, raw_value, clean_value), the lowest rule_id winning
    for a repeated raw value: ``{column: {raw: clean}}``, or a table if there are many."""
    if rules.count() > INLINE_RULES:
        return rules.groupBy("column_name", "raw_value").agg(F.min_by("clean_value", "rule_id").alias("clean_value"))
    out: dict[str, dict[str, str]] = {}
    for row in rules.orderBy("rule_id").collect():
        out.setdefault(row["column_name"], {}).setdefault(row["raw_value"], row["clean_value"])
    return out


def recode_values(df: DataFrame, rules: RecodeRules) -> DataFrame:
    """Replace values that equal a rule's raw text exactly (case, spaces, Unicode) by its
    clean text; everything else, nulls included, passes through.  One projection, or one join per
    column for a table of rules."""
    if isinstance(rules, DataFrame):
        columns = df.columns
        for (column,) in rules.select("column_name").distinct().collect():
            if column in columns:
                own = rules.where(F.col("column_name") == column).select(F.col("raw_value").alias("__raw"), F.struct("clean_value").alias("__rule"))
                df = df.join(own, F.col(column) == F.col("__raw"), "left").withColumn(
                    column, F.when(F.col("__rule").isNotNull(), F.col("__rule.clean_value")).otherwise(F.col(column))).drop("__raw", "__rule")
        return df.select(*columns)
    updates = {}
    for column, mapping in rules.items():
        if column not in df.columns or not mapping:
            continue
        c = F.col(column)
        expr = None
        for raw, clean in mapping.items():
            cond = c == F.lit(raw)
            expr = F.when(cond, F.lit(clean)) if expr is None else expr.when(cond, F.lit(clean))
        updates[column] = expr.otherwise(c)
    return df.withColumns(updates) if updates else df


def drop_columns(df: DataFrame, names: Sequence[str] = schema.UNUSED_FIELDS) -> DataFrame:
    """Remove the named columns; the rest keep their order."""
    return df.drop(*names)


def drop_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Keep one of each set of identical rows (NaN equals NaN, null equals null)."""
    return df.dropDuplicates(list(subset)) if subset else count_copies(df, COPIES).drop(COPIES)


@dataclass(frozen=True)
class Fence:
    column: str
    q1: float | None
    q3: float | None

    @property
    def lower(self) -> float | None:
        return None if self.q1 is None else self.q1 - 1.5 * (self.q3 - self.q1)

    @property
    def upper(self) -> float | None:
        return None if self.q3 is None else self.q3 + 1.5 * (self.q3 - self.q1)


def _quartiles(df: DataFrame, column: str, relative_error: float) -> tuple[float | None, float | None]:
    if relative_error == 0:
        row = exact_quantiles(df, [column], [0.25, 0.75]).first()
        return (row["quantiles"][0], row["quantiles"][1]) if row else (None, None)
    row = df.agg(sketch_quantiles(column, [0.25, 0.75], relative_error).alias("q")).first()
    return (None, None) if row["q"] is None else (row["q"][0], row["q"][1])


def outlier_fences(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0, k: float = 1.5
) -> list[Fence]:
    """Fences of the sequential interquartile filter, one column at a time.

    The quartiles of each column come from the rows that passed the fences of the columns
    before it, so the filter needs one aggregation pass per column; the input is persisted
    for those passes.  ``relative_error`` 0 gives exact rank quartiles, otherwise a sketch.
    """
    if k != 1.5:
        raise ValueError("only the 1.5 IQR rule is supported")
    fences: list[Fence] = []
    base = df.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        current = base
        for column in columns:
            q1, q3 = _quartiles(current, column, relative_error)
            fence = Fence(column, q1, q3)
            fences.append(fence)
            if q1 is None:
                break
            current = current.filter(F.col(column).between(fence.lower, fence.upper))
    finally:
        base.unpersist()
    return fences


def apply_fences(df: DataFrame, fences: Sequence[Fence]) -> DataFrame:
    """Keep rows inside every fence, bounds inclusive; a null value fails.  Without
    quartiles (empty input) nothing survives."""
    cond = F.lit(True)
    for f in fences:
        if f.q1 is None:
            return df.filter(F.lit(False))
        cond = cond & F.col(f.column).between(F.lit(f.lower), F.lit(f.upper))
    return df.filter(cond)


def remove_outliers(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0
) -> DataFrame:
    """Sequential 1.5-IQR outlier filter over ``columns`` in order."""
    return apply_fences(df, outlier_fences(df, columns, relative_error))


@dataclass
class CleanResult:
    """The study's cleaning: its first stage as a filter, the later ones from the folder that a finished run
    has written."""

    path: str
    complete: DataFrame
    deduplicated: DataFrame
    cleaned: DataFrame

    def stage_counts(self) -> DataFrame:
        """Row and column counts after each stage, as they were counted when the stages were written."""
        return self.cleaned.sparkSession.read.parquet(f"{self.path}/stages")


def clean_survey(
    df: DataFrame,
    rules: RecodeRules,
    drop: Sequence[str] = schema.UNUSED_FIELDS,
    outlier_columns: Sequence[str] | None = None,
    relative_error: float = 0.0,
    where: str | None = None,
) -> CleanResult:
    """The study's cleaning: drop incomplete rows, recode, drop fields, deduplicate, and
    filter numeric outliers column by column (numeric columns in schema order when not given,
    without the key and the label).

    The deduplicated and the cleaned rows are written once, to ``where`` if given.  If a run has finished
    there, its result is returned: name a place that stands for the input and all arguments.
    """
    spark = df.sparkSession
    where = where or shared_work_dir(spark, "cleaning")
    path = finished(spark, where, "stages")
    if path is None:
        _write_stages(df, drop_columns(recode_values(drop_incomplete(df), rules), drop), outlier_columns, relative_error, new_run(where))
        path = finished(spark, where, "stages")
    deduplicated = spark.read.parquet(f"{path}/deduplicated").drop(COPIES)
    return CleanResult(path, drop_incomplete(df), deduplicated, spark.read.parquet(f"{path}/cleaned"))


def _write_stages(df: DataFrame, complete: DataFrame, outlier_columns: Sequence[str] | None, relative_error: float,
                  path: str) -> None:
    """Write the later stages of the cleaning and count every stage.

    Parquet files know their row counts, and the deduplication notes how many complete rows it merged into
    each, so no stage is computed again to be counted.
    """
    spark = df.sparkSession
    count_copies(complete, COPIES).write.parquet(f"{path}/deduplicated")
    merged = spark.read.parquet(f"{path}/deduplicated")
    deduplicated = merged.drop(COPIES)
    if outlier_columns is None:
        outlier_columns = numeric_feature_columns(deduplicated, exclude=[schema.KEY, schema.LABEL])
    remove_outliers(deduplicated, outlier_columns, relative_error).write.parquet(f"{path}/cleaned")
    width = len(deduplicated.columns)
    rows = [(1, "read", df.count(), len(df.columns)), (2, "drop_nulls", merged.agg(F.sum(COPIES)).first()[0] or 0, len(df.columns)),
            (3, "recode_drop_dedupe", merged.count(), width), (4, "outliers", spark.read.parquet(f"{path}/cleaned").count(), width)]
    spark.createDataFrame(rows, "stage_no int, stage string, row_count bigint, column_count int").coalesce(1).write.parquet(f"{path}/stages")


def numeric_feature_columns(df: DataFrame, exclude: Sequence[str] = (schema.KEY, schema.LABEL)) -> list[str]:
    """Names of the numeric columns (any integer, floating or decimal type) in schema order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]
