"""Copies of rows, found without moving the rows that have none.

Grouping a wide table by its columns sends every row over the network and holds it in memory, although few
rows have copies. Here only a 64-bit hash of each row travels. Rows whose hash occurs once cannot have a copy
and stay where they are; the others are compared in full.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.sources.tables import materialise

# Repeated hashes that every executor holds in memory; with more, all rows are grouped.
REPEATED_HASHES = 4_000_000


def _apart(df: DataFrame, columns: Sequence[str]) -> tuple[DataFrame | None, DataFrame]:
    """The rows that share the values of ``columns`` with no other row (None if they are not told apart), and
    the rest."""
    hashed = df.withColumn("__hash", F.xxhash64(*columns))
    counts = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n"))
    repeated = materialise(counts.where("__n > 1").select("__hash"), "repeated")
    if repeated.count() > REPEATED_HASHES:
        return None, df
    alone, rest = (hashed.join(F.broadcast(repeated), "__hash", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return alone, rest


def count_copies(df: DataFrame, count_col: str) -> DataFrame:
    """One of each set of identical rows (NaN equals NaN, null equals null), and in ``count_col`` how many
    rows the set has."""
    alone, rest = _apart(df, df.columns)
    counted = rest.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
    return counted if alone is None else alone.withColumn(count_col, F.lit(1).cast("long")).unionAll(counted)


def one_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row of each set that agrees in the key columns."""
    alone, rest = _apart(df, key_cols)
    kept = rest.dropDuplicates(list(key_cols))
    return kept if alone is None else alone.unionAll(kept)
