"""Model inputs: category codes, outcome codes, min-max scaling, feature vectors and PCA.

Fitting returns small objects (code lists, minima and maxima, components) computed by one
aggregation pass; applying them is a projection with built-in expressions, or MLlib's
``StringIndexerModel`` for codes, so scoring stays inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens.functions.ranking import running_sums
from cardiolens.sources.tables import materialise

# Distinct category values that a code book holds in memory; columns beyond are coded by a join.
BOOK_VALUES = 1_000_000


def code_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency-ordered codes per column: (column_name, value, code, row_count).

    Distinct non-null values, compared exactly, get codes 0, 1, ... by falling row count, ties
    by ascending binary string order.  Each column also gets a row with a null value and code
    equal to its number of values, the code of null and unseen values.  Ranks come from ordered ranges
    of all columns' values, so a column with very many values spreads over tasks.
    """
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    ranked = running_sums(counts.withColumn("one", F.lit(1).cast("long")), ["column_name"], "row_count", ["one"],
                          descending=True, tiebreak=["value"])
    coded = ranked.withColumn("code", (F.col("cum_one") - 1).cast("int"))
    spare = coded.groupBy("column_name").agg(F.max("total_one").cast("int").alias("code")).select(
        "column_name", F.lit(None).cast("string").alias("value"), "code", F.lit(0).cast("long").alias("row_count"))
    present = spare.select("column_name")
    empty_cols = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string").join(
        present, "column_name", "left_anti").select(
        "column_name", F.lit(None).cast("string").alias("value"), F.lit(0).alias("code"),
        F.lit(0).cast("long").alias("row_count"))
    return coded.select("column_name", "value", "code", F.col("row_count").cast("long")).unionByName(spare).unionByName(
        empty_cols)


@dataclass
class CodeBook:
    """Fitted category codes: for each column, its values in code order.

    A column with too many values for that has an empty list here and a table (value, code) in
    ``tables``, with the code of null and unseen values beside it.
    """

    columns: list[str]
    labels: list[list[str]]
    tables: dict[str, tuple[DataFrame, int]] = field(default_factory=dict)

    def indexers(self, suffix: str = "_index") -> list[StringIndexerModel]:
        """One MLlib model per column that maps each value to its code and null or unseen
        values to the spare code (one past the last).  Single-column models keep each column's
        own label count; a multi-column model would pad shorter label lists."""
        return [StringIndexerModel.from_labels(labels, inputCol=c, outputCol=f"{c}{suffix}", handleInvalid="keep")
                for c, labels in zip(self.columns, self.labels) if c not in self.tables]

    def apply(self, df: DataFrame, suffix: str = "_index") -> DataFrame:
        out = df
        for model in self.indexers(suffix):
            out = model.transform(out)
        for c, (table, spare) in self.tables.items():
            codes = table.select(F.col("value").alias("__value"), F.col("code").cast("double").alias("__code"))
            out = (out.join(codes, F.col(c) == F.col("__value"), "left")
                   .withColumn(f"{c}{suffix}", F.coalesce("__code", F.lit(float(spare)))).drop("__value", "__code"))
        return out


def fit_codes(df: DataFrame, columns: Sequence[str]) -> CodeBook:
    """Fit frequency-ordered codes.  Distinct values reach the driver up to ``BOOK_VALUES``; if there are
    more, the columns with the most values stay tables."""
    table = code_table(df, columns).where(F.col("value").isNotNull())
    rows, tables = table.limit(BOOK_VALUES + 1).collect(), {}
    if len(rows) > BOOK_VALUES:
        table = materialise(table, "codes")
        sizes = {r["column_name"]: r["count"] for r in table.groupBy("column_name").count().collect()}
        for c, n in sizes.items():
            if n > BOOK_VALUES // len(columns):
                tables[c] = (table.where(F.col("column_name") == c), n)
        rows = table.where(~F.col("column_name").isin(list(tables))).collect()
    by_col: dict[str, list[tuple[int, str]]] = {c: [] for c in columns}
    for r in rows:
        by_col[r["column_name"]].append((r["code"], r["value"]))
    return CodeBook(list(columns), [[v for _, v in sorted(by_col[c])] for c in columns], tables)


def outcome_code(label: str, positive: str) -> Column:
    """1.0 for the positive outcome, else 0.0."""
    return F.when(F.col(label) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))


def index_by_frequency(df: DataFrame, column: str, output: str) -> DataFrame:
    """Code a column by falling frequency (ties by binary string order) and drop rows whose
    value is null."""
    coded = fit_codes(df, [column]).apply(df.where(F.col(column).isNotNull()))
    return coded.withColumnRenamed(f"{column}_index", output)


@dataclass
class MinMax:
    """Fitted minima and maxima per column."""

    columns: list[str]
    minima: list[float | None]
    maxima: list[float | None]

    def expressions(self, prefix: str = "scaled_") -> list[Column]:
        """(x - min) / (max - min) per column, 0.5 for a constant column, not clipped; null stays
        null and NaN stays NaN."""
        out = []
        for c, a, b in zip(self.columns, self.minima, self.maxima):
            x = F.col(c)
            if a is None or b is None:
                value = F.lit(None).cast("double")
            elif a == b:
                value = F.when(x.isNull(), F.lit(None).cast("double")).when(F.isnan(x), x).otherwise(F.lit(0.5))
            else:
                value = (x - F.lit(a)) / F.lit(b - a)
            out.append(value.alias(f"{prefix}{c}"))
        return out

    def span(self, column: str) -> float:
        i = self.columns.index(column)
        return self.maxima[i] - self.minima[i]


def fit_minmax(df: DataFrame, columns: Sequence[str]) -> MinMax:
    """Minimum and maximum of each column in one aggregation pass."""
    row = df.agg(*[F.min(c).alias(f"min__{c}") for c in columns], *[F.max(c).alias(f"max__{c}") for c in columns]).first()
    return MinMax(list(columns), [row[f"min__{c}"] for c in columns], [row[f"max__{c}"] for c in columns])


def assemble(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """ML vector of the columns in order; a null input raises an error."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error").transform(df)


def feature_array(df: DataFrame, columns: Sequence[str], output: str = "features") -> DataFrame:
    """The assembled vector as an array of doubles."""
    assembled = assemble(df, columns, "__vec")
    return assembled.withColumn(output, vector_to_array("__vec")).drop("__vec")


@dataclass
class Components:
    """Principal components of a feature vector: loadings (k x d) and variance shares."""

    features: list[str]
    loadings: np.ndarray
    variance_ratio: np.ndarray

    def projection(self, k: int) -> list[Column]:
        """Dot products of the uncentred feature columns with the top k components."""
        if k > len(self.features):
            raise ValueError(f"k = {k} exceeds the {len(self.features)} features")
        out = []
        for i in range(k):
            terms = [F.col(f) * F.lit(float(w)) for f, w in zip(self.features, self.loadings[i])]
            total = terms[0]
            for t in terms[1:]:
                total = total + t
            out.append(total.alias(f"PC{i + 1}"))
        return out


def covariance_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Sample covariance matrix of the columns: MLlib's Pearson correlation (one Gramian pass on
    the executors) scaled by the standard deviations (one aggregate).  Only the d x d matrix
    reaches the driver; a constant column has zero covariance with everything."""
    vectors = assemble(df.select(*columns), columns, "__x")
    corr = Correlation.corr(vectors, "__x", "pearson").first()[0].toArray()
    sd_row = df.agg(*[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(columns)]).first()
    sd = np.array([0.0 if sd_row[f"s{i}"] is None else sd_row[f"s{i}"] for i in range(len(columns))])
    corr = np.where(np.isfinite(corr), corr, 0.0)
    np.fill_diagonal(corr, 1.0)
    return corr * np.outer(sd, sd)


def fit_components(df: DataFrame, features: Sequence[str]) -> Components:
    """All principal components of the columns' covariance, which comes from one distributed pass."""
    return components_of(covariance_matrix(df, features), features)


def components_of(cov: np.ndarray, features: Sequence[str]) -> Components:
    """All principal components of a covariance matrix, largest variance first.

    Its eigen-decomposition (d x d, d the number of features) runs on the driver.  Each component's
    sign is fixed so that its largest-magnitude loading is positive.
    """
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values = np.clip(values[order], 0.0, None)
    pc = vectors[:, order].T.copy()
    for i in range(len(features)):
        j = int(np.argmax(np.abs(pc[i])))
        if pc[i, j] < 0:
            pc[i] = -pc[i]
    total = values.sum()
    ratio = values / total if total > 0 else np.zeros_like(values)
    return Components(list(features), pc, ratio)


def components_frame(spark, comps: Components, k: int) -> DataFrame:
    """(principal_component, feature, loading) for the top k components."""
    rows = [(f"PC{i + 1}", f, float(comps.loadings[i, j])) for i in range(k) for j, f in enumerate(comps.features)]
    return spark.createDataFrame(rows, "principal_component string, feature string, loading double")


def variance_frame(spark, comps: Components, cumulative: bool = False) -> DataFrame:
    """(principal_component, explained_variance_ratio[, cumulative_ratio]) for every component."""
    ratios = [float(max(v, 0.0)) for v in comps.variance_ratio]
    if cumulative:
        running = np.cumsum(ratios)
        rows = [(f"PC{i + 1}", r, float(running[i])) for i, r in enumerate(ratios)]
        return spark.createDataFrame(rows, "principal_component string, explained_variance_ratio double, "
                                           "cumulative_ratio double")
    rows = [(f"PC{i + 1}", r) for i, r in enumerate(ratios)]
    return spark.createDataFrame(rows, "principal_component string, explained_variance_ratio double")


def weighted_sums(df: DataFrame, keep: Sequence[str], columns: Sequence[str], weights: np.ndarray, offset: np.ndarray,
                  output: str) -> DataFrame:
    """The ``keep`` columns and, as the array ``output``, several weighted sums of the number columns: ``weights``
    has a row per column, and ``offset`` is added.  Each batch of rows takes one matrix product; as expressions,
    hundreds of terms make a method that Java does not compile."""
    count = weights.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["__x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), len(columns))
            ends = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * count)
            sums = pa.ListArray.from_arrays(ends, pa.array((x @ weights + offset).ravel()))
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in keep], sums], names=[*keep, output])

    rows = df.select(*keep, F.array(*[F.col(c).cast("double") for c in columns]).alias("__x"))
    return rows.mapInArrow(add_up, T.StructType([*rows.schema.fields[:-1], T.StructField(output, T.ArrayType(T.DoubleType()))]))


def to_vector(columns: Sequence[Column | str]) -> Column:
    """An ML vector from scalar columns, for model input."""
    return array_to_vector(F.array(*[F.col(c) if isinstance(c, str) else c for c in columns]))
