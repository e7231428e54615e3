"""Logistic-regression variants, their fitting and scoring.

A variant is a recipe for the feature vector:

* ``raw``: category codes, then the unscaled numeric fields;
* ``scaled``: min-max scaled numeric fields, then the category codes;
* ``pca_k``: the scaled vector projected on its top k principal components (uncentred).

Scalers and components are fitted on the rows a model is trained on.  The model is MLlib's binomial ``LogisticRegression``; its gradient
sums run on the executors, and only coefficients come back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.operators.features import Components, MinMax, fit_components, fit_minmax, to_vector, weighted_sums
from cardiolens.operators.joint_fits import fit_jointly
from cardiolens.operators.metrics import accuracy, roc_auc


# Rows of a partition that a fit reads in every iteration.
PART_ROWS = 200_000


@dataclass(frozen=True)
class Settings:
    """Logistic-regression settings; the defaults are an unpenalised fit."""

    reg_param: float = 0.0
    elastic_net_param: float = 0.0
    max_iter: int = 100
    tol: float = 1e-6


def study_grid() -> list[Settings]:
    """The 18-point tuning grid: reg_param x elastic_net_param x max_iter, in that nesting."""
    return [Settings(r, e, m) for r in (0.1, 0.01) for e in (0.0, 0.5, 1.0) for m in (10, 50, 100)]


@dataclass(frozen=True)
class Recipe:
    """How a variant builds its feature vector from numeric fields and category codes."""

    name: str
    numeric: tuple[str, ...]
    codes: tuple[str, ...]
    scale: bool = False
    k: int | None = None

    @staticmethod
    def of(name: str, numeric: Sequence[str], codes: Sequence[str]) -> Recipe:
        if name == "raw":
            return Recipe(name, tuple(numeric), tuple(codes))
        if name == "scaled":
            return Recipe(name, tuple(numeric), tuple(codes), scale=True)
        if name.startswith("pca_"):
            return Recipe(name, tuple(numeric), tuple(codes), scale=True, k=int(name[4:]))
        raise ValueError(f"unknown variant {name}")

    def scaled_names(self) -> list[str]:
        return [f"scaled_{c}" for c in self.numeric]


VARIANTS = ("raw", "scaled", "pca_5", "pca_10", "pca_15")


@dataclass
class VariantModel:
    """A fitted variant: its scaler, components and logistic model."""

    recipe: Recipe
    scaler: MinMax | None
    components: Components | None
    model: LogisticRegressionModel
    settings: Settings
    feature_names: list[str] = field(default_factory=list)

    def features(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        return variant_features(df, self.recipe, self.scaler, self.components, keep)

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep`` columns plus probability of class 1 and the 0/1 prediction (1 above 0.5)."""
        scored = self.model.transform(self.features(df, keep))
        return scored.select(*keep, vector_to_array("probability")[1].alias("probability"),
                             F.col("prediction").cast("double").alias("prediction"))

    def chance(self) -> Column:
        """The probability of class 1 from the numeric fields and category codes themselves.  Every feature is a
        weighted sum of these, so the log-odds are one too, and no feature vector is built."""
        columns = [*self.recipe.codes, *self.recipe.numeric]
        weights, constant = self.odds(columns)
        odds = F.lit(constant)
        for c, b in zip(columns, weights):
            odds = odds + F.col(c) * F.lit(float(b))
        return 1 / (1 + F.exp(-odds))

    def odds(self, columns: Sequence[str]) -> tuple[np.ndarray, float]:
        """The log-odds of class 1 as a sum: the weight of each column, and what is added."""
        weights, offset = feature_map(self.recipe, self.scaler, self.components, columns)
        slopes = self.model.coefficients.toArray()
        return weights @ slopes, float(self.model.intercept + offset @ slopes)

    def coefficient_rows(self) -> list[tuple[int, str, float]]:
        """(position, term, coefficient): intercept at 0, then each feature by vector position."""
        rows = [(0, "intercept", float(self.model.intercept))]
        coefs = self.model.coefficients.toArray()
        rows += [(i + 1, name, float(c)) for i, (name, c) in enumerate(zip(self.feature_names, coefs))]
        return rows


def variant_features(df: DataFrame, recipe: Recipe, scaler: MinMax | None, comps: Components | None,
              keep: Sequence[str]) -> DataFrame:
    keep = [c for c in keep]
    if recipe.k is not None:
        columns = [*recipe.numeric, *recipe.codes]
        projected = weighted_sums(df, keep, columns, *feature_map(recipe, scaler, comps, columns), "features")
        return projected.withColumn("features", array_to_vector("features"))
    if recipe.scale:
        scaled = df.select(*keep, *scaler.expressions(), *[c for c in recipe.codes if c not in keep])
        return scaled.select(*keep, to_vector(recipe.scaled_names() + list(recipe.codes)).alias("features"))
    return df.select(*keep, to_vector(list(recipe.codes) + list(recipe.numeric)).alias("features"))


def feature_map(recipe: Recipe, scaler: MinMax | None, comps: Components | None, columns: Sequence[str]
                ) -> tuple[np.ndarray, np.ndarray]:
    """The variant's features as sums: weights (column x feature) of the columns, and what is added to each."""
    names = [*recipe.numeric, *recipe.codes] if recipe.scale else [*recipe.codes, *recipe.numeric]
    weights, offset = np.zeros((len(columns), len(names))), np.zeros(len(names))
    for i, name in enumerate(names):
        low, span = 0.0, 1.0
        if recipe.scale and name in recipe.numeric:
            low, span = scaler.minima[scaler.columns.index(name)], scaler.span(name)
        if span:
            weights[columns.index(name), i], offset[i] = 1 / span, -low / span
        else:  # a constant column is scaled to the middle
            offset[i] = 0.5
    if recipe.k is None:
        return weights, offset
    if recipe.k > len(names):
        raise ValueError(f"k = {recipe.k} exceeds the {len(names)} features")
    return weights @ comps.loadings[:recipe.k].T, offset @ comps.loadings[:recipe.k].T


def feature_names(recipe: Recipe) -> list[str]:
    if recipe.k is not None:
        return [f"PC{i + 1}" for i in range(recipe.k)]
    if recipe.scale:
        return recipe.scaled_names() + list(recipe.codes)
    return list(recipe.codes) + list(recipe.numeric)


def fit_inputs(train: DataFrame, recipe: Recipe, components: Components | None = None
               ) -> tuple[MinMax | None, Components | None]:
    """The variant's scaler and principal components fitted on ``train`` (None where unused)."""
    scaler = fit_minmax(train, recipe.numeric) if recipe.scale else None
    comps = components
    if recipe.k is not None and comps is None:
        scaled = train.select(*scaler.expressions(), *recipe.codes)
        comps = fit_components(scaled, recipe.scaled_names() + list(recipe.codes))
    return scaler, comps


def fit_vectors(vectors: DataFrame | RDD, settings: Settings | Sequence[Settings], label: str = "label", weight: str | None = None
                ) -> LogisticRegressionModel | np.ndarray:
    """Fit the logistic model on rows with ``features`` and ``label``, each counted ``weight`` times.  Several
    settings are fitted in shared passes over the rows; that gives each one's intercept and coefficients."""
    if not isinstance(settings, Settings):
        return fit_jointly(vectors, settings, label, weight)
    options = {"weightCol": weight} if weight else {}
    return LogisticRegression(featuresCol="features", labelCol=label, family="binomial", regParam=settings.reg_param,
                              elasticNetParam=settings.elastic_net_param, maxIter=settings.max_iter, tol=settings.tol,
                              **options).fit(vectors)


def in_small_parts(rows: DataFrame) -> DataFrame:
    """The rows in partitions that a task can hold as vectors.  Codes take little room in a file, so a part of a
    file that is read at once may have millions of rows."""
    parts = math.ceil(rows.count() / PART_ROWS)
    return rows.repartition(parts, *rows.columns) if parts > rows.rdd.getNumPartitions() else rows


def fit_variant(train: DataFrame, recipe: Recipe, settings: Settings = Settings(), label: str = "label",
                components: Components | None = None) -> VariantModel:
    """Fit the variant's scaler and components on ``train`` (unless ``components`` are given), then
    the logistic model on its feature vectors."""
    scaler, comps = fit_inputs(train, recipe, components)
    train = in_small_parts(train.select(label, *recipe.numeric, *recipe.codes))
    # The optimiser reads its input once per iteration plus for its statistics: keep the
    # feature vectors in memory (spilling to disk) for the duration of the fit.
    vectors = variant_features(train, recipe, scaler, comps, [label]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_vectors(vectors, settings, label)
    finally:
        vectors.unpersist()
    return VariantModel(recipe, scaler, comps, model, settings, feature_names(recipe))


def weighted_vectors(train: DataFrame, recipe: Recipe, scaler: MinMax | None, comps: Components | None,
                     keep: Sequence[str]) -> DataFrame:
    """The different feature vectors of ``train`` with the ``keep`` columns, and how many rows have each
    (``weight``).  Repeated minority rows are most of a balanced table, so fits read far fewer rows."""
    distinct = train.groupBy(*keep, *recipe.numeric, *recipe.codes).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    return variant_features(distinct, recipe, scaler, comps, [*keep, "weight"])


def evaluate(model: VariantModel, df: DataFrame, label: str = "label") -> dict:
    """Rows, accuracy and exact AUC of the model on ``df``, as small numbers."""
    scored = model.transform(df, [label]).withColumnRenamed(label, "label")
    acc = accuracy(scored.withColumn("__g", F.lit(0)), ["__g"]).first()
    auc = roc_auc(scored.withColumn("__g", F.lit(0)), ["__g"], score="probability").first()
    if acc is None:
        return {"rows": 0, "accuracy": None, "auc": None}
    return {"rows": acc["n"], "accuracy": acc["accuracy"], "auc": None if auc is None else auc["auc"]}


def coefficient_frame(spark: SparkSession, model: VariantModel) -> DataFrame:
    return spark.createDataFrame(model.coefficient_rows(), "position int, term string, coefficient double")
