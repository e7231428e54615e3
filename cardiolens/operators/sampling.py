"""Repeatable sampling: Poisson sampling with replacement, random splits, cross-validation
folds, oversampling of the minority class, and random permutations.

Every random choice is a hash of (seed, purpose, row key), see ``functions.random``: results
do not depend on partitioning, survive task retries unchanged, and copies of one record can
be kept together (split, fold) or drawn independently (sampling), as the caller chooses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.functions.random import number_copies, poisson_count, uniform
from cardiolens.operators.profiling import imbalance

SPLIT_SALT = "split"
FOLD_SALT = "fold"
SAMPLE_SALT = "sample"
SHUFFLE_SALT = "shuffle"

# Equal parts of [0, 1) that a permutation is made of; a task orders some of them.
STRETCHES = 4096


def _keyed(df: DataFrame, key_cols: Sequence[str] | None, occurrence: str) -> tuple[DataFrame, list[Column]]:
    """The frame and hash inputs that tell every row apart.

    With ``key_cols`` the caller states that they identify a row; otherwise identical rows are
    numbered 1..m in ``occurrence`` and every column is hashed together with that number.
    """
    if key_cols:
        return df, [F.col(c) for c in key_cols]
    numbered = number_copies(df, occurrence)
    return numbered, [F.col(c) for c in df.columns] + [F.col(occurrence)]


def _repeat(df: DataFrame, count: Column, copy_col: str) -> DataFrame:
    """Each row ``count`` times with ``copy_col`` = 1..count; rows with count 0 disappear."""
    return (df.withColumn("__c", count).where(F.col("__c") > 0)
            .withColumn(copy_col, F.explode(F.sequence(F.lit(1), F.col("__c").cast("int"))))
            .drop("__c"))


def poisson_sample(df: DataFrame, fraction: float, seed: int, key_cols: Sequence[str] | None = None,
                   copy_col: str = "copy_no") -> DataFrame:
    """Sample with replacement: each row appears Poisson(``fraction``) times, numbered 1..c in
    ``copy_col``."""
    keyed, hash_inputs = _keyed(df, key_cols, "__occ")
    u = uniform(seed, SAMPLE_SALT, *hash_inputs)
    out = _repeat(keyed, poisson_count(u, fraction), copy_col)
    return out.drop("__occ") if "__occ" in out.columns else out


def assign_split(df: DataFrame, test_fraction: float, seed: int, key_cols: Sequence[str],
                 split_col: str = "split") -> DataFrame:
    """Add ``split_col``: 'test' with probability ``test_fraction``, else 'train'.  Rows with
    equal keys land together."""
    u = uniform(seed, SPLIT_SALT, *key_cols)
    return df.withColumn(split_col, F.when(u < F.lit(test_fraction), F.lit("test")).otherwise(F.lit("train")))


def assign_folds(df: DataFrame, folds: int, seed: int, key_cols: Sequence[str], fold_col: str = "fold") -> DataFrame:
    """Add ``fold_col`` in 0..folds-1, equally likely and shared by rows with equal keys."""
    u = uniform(seed, FOLD_SALT, *key_cols)
    return df.withColumn(fold_col, F.least(F.floor(u * folds), F.lit(folds - 1)).cast("int"))


def class_plan(df: DataFrame, label: str) -> dict | None:
    """Majority and minority class with quotient and remainder, or None with fewer than two
    classes.  A one-row summary reaches the driver."""
    row = imbalance(df, label).first()
    return None if row is None else row.asDict()


def oversample(df: DataFrame, label: str, seed: int, key_cols: Sequence[str] | None = None,
               copy_col: str | None = None) -> DataFrame:
    """Balance two classes by repeating minority rows.

    Majority rows stay once; each minority row appears q = maj div min times plus a
    Poisson((maj mod min) / min) number of extra copies, so the extras average the remainder.
    Tied classes or a single class pass through unchanged.  All copies are made in one
    ``explode``; ``copy_col`` (if given) keeps each copy's number 1..c.
    """
    plan = class_plan(df, label)
    keyed, hash_inputs = _keyed(df, key_cols, "__occ")
    if plan is None or plan["quotient"] == 1 and plan["remainder"] == 0:
        out = keyed.withColumn(copy_col or "__copy", F.lit(1))
    else:
        extra = poisson_count(uniform(seed, SAMPLE_SALT, *hash_inputs), plan["remainder"] / plan["minority_count"])
        count = F.when(F.col(label) == F.lit(plan["minority_label"]), F.lit(plan["quotient"]) + extra).otherwise(F.lit(1))
        out = _repeat(keyed, count, copy_col or "__copy")
    drop = [c for c in ("__occ", "__copy") if c in out.columns]
    return out.drop(*drop)


def split_then_oversample(df: DataFrame, label: str, test_fraction: float, seed: int, key_cols: Sequence[str],
                          split_col: str = "split", copy_col: str | None = None) -> DataFrame:
    """Split first, then oversample the training rows only, so test rows keep the true class
    shares and no record is in both splits."""
    split = assign_split(df, test_fraction, seed, key_cols, split_col)
    train = oversample(split.where(F.col(split_col) == "train"), label, seed, key_cols, copy_col)
    test = split.where(F.col(split_col) == "test")
    if copy_col:
        test = test.withColumn(copy_col, F.lit(1))
    return train.unionByName(test)


def random_positions(df: DataFrame, seed: int, key_cols: Sequence[str] | None = None,
                     position_col: str = "position") -> DataFrame:
    """Add ``position``: a random permutation of 1..n, the order of each row's own random number."""
    keyed, hash_inputs = _keyed(df, key_cols, "__occ")
    u = uniform(seed, SHUFFLE_SALT, *hash_inputs)
    work = keyed.withColumn("__u", u).withColumn("__stretch", F.floor(u * STRETCHES))
    # The stretches before a row's own are counted first, so each row travels once.
    sizes = work.groupBy("__stretch").agg(F.count(F.lit(1)).alias("__size"))
    earlier = Window.orderBy("__stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("__stretch", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("__stretch", "__before").orderBy("__u"))
    placed = work.join(F.broadcast(before), "__stretch")
    return placed.select(*df.columns, (F.col("__before") + within).cast("long").alias(position_col))
