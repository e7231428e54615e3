"""The study's exploratory profile as one long table, the numbers behind its plots.

Sections: class balance before and after oversampling, the correlation matrix of complete
records, histograms with kernel densities and box-plot statistics of the numeric features
before the outlier filter.  Every section is a distributed aggregate; the sections are
stacked into one table with a fixed schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens import schema
from cardiolens.operators import profiling, sampling
from cardiolens.operators.cleaning import CleanResult

REPORT_COLUMNS = ["section", "column_name", "other_column", "label", "position", "lo", "hi", "value", "row_count"]


def _shape(df: DataFrame, **cols) -> DataFrame:
    types = {"section": "string", "column_name": "string", "other_column": "string", "label": "string",
             "position": "int", "lo": "double", "hi": "double", "value": "double", "row_count": "long"}
    return df.select(*[(cols[c] if c in cols else F.lit(None)).cast(types[c]).alias(c) for c in REPORT_COLUMNS])


def eda_report(cleaned: CleanResult, seed: int = 42) -> DataFrame:
    """The profile of a cleaned survey in long form (see the module docstring)."""
    label = schema.LABEL
    before = profiling.class_counts(cleaned.cleaned, label)
    balanced = sampling.oversample(cleaned.cleaned, label, seed, [schema.KEY])
    after = profiling.class_counts(balanced, label)
    corr = profiling.pairwise_correlations(cleaned.complete, schema.NUMERIC_FIELDS)
    hist = profiling.histograms(cleaned.deduplicated, schema.NUMERIC_FEATURES)
    dens = profiling.kernel_densities(cleaned.deduplicated, schema.NUMERIC_FEATURES)
    box = profiling.boxplot_stats(cleaned.deduplicated, schema.NUMERIC_FEATURES)
    box_long = box.select("column_name", "n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("p"), F.lit(name).alias("stat"), F.col(name).cast("double").alias("v"))
        for i, name in enumerate(["q1", "median", "q3", "whisker_low", "whisker_high", "flier_count"])])).alias("s"))
    parts = [
        _shape(before, section=F.lit("class_balance_before"), label=F.col("label"), value=F.col("share"),
               row_count=F.col("row_count")),
        _shape(after, section=F.lit("class_balance_after"), label=F.col("label"), value=F.col("share"),
               row_count=F.col("row_count")),
        _shape(corr, section=F.lit("correlation"), column_name=F.col("column_a"), other_column=F.col("column_b"),
               value=F.col("correlation")),
        _shape(hist, section=F.lit("histogram"), column_name=F.col("column_name"), position=F.col("bin"),
               lo=F.col("lo"), hi=F.col("hi"), row_count=F.col("row_count")),
        _shape(dens, section=F.lit("density"), column_name=F.col("column_name"), position=F.col("point_no"),
               lo=F.col("x"), value=F.col("density")),
        _shape(box_long, section=F.lit("boxplot"), column_name=F.col("column_name"), label=F.col("s.stat"),
               position=F.col("s.p"), value=F.col("s.v"), row_count=F.col("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
