"""Repeatable randomness from row content.

A row's random number is a hash of a seed, a salt naming its use (split, fold, sample,
shuffle) and the row's key, so the same input gives the same draws on any partitioning,
after any task retry, and in a restarted job.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolens.functions.copies import count_copies

_TWO_53 = 9007199254740992


def uniform(seed: int, salt: str, *cols: Column | str) -> Column:
    """A number in [0, 1) that is a fixed function of ``seed``, ``salt`` and the given columns."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.pmod(h, F.lit(_TWO_53)).cast("double") / F.lit(float(_TWO_53))


def poisson_count(u: Column, mean: float) -> Column:
    """The Poisson(``mean``) count whose cumulative probability first exceeds ``u``.

    Inverse-CDF sampling with the probability table built once on the driver, so the
    draw is a chain of comparisons inside generated code.
    """
    if mean < 0 or not math.isfinite(mean):
        raise ValueError(f"Poisson mean must be finite and non-negative, got {mean}")
    if mean > 500:  # a sum of independent smaller counts, each with a number hashed from ``u``
        parts = math.ceil(mean / 500)
        draws = [poisson_count(uniform(i, "poisson", u), mean / parts) for i in range(parts)]
        return functools.reduce(lambda a, b: a + b, draws)
    if mean == 0:
        return F.lit(0)
    p = math.exp(-mean)
    cdf = p
    k = 0
    expr = F.when(u < F.lit(cdf), F.lit(0))
    while cdf < 1.0 - 1e-16:
        k += 1
        p *= mean / k
        if p < 1e-17 and k > mean:
            break
        cdf += p
        expr = expr.when(u < F.lit(cdf), F.lit(k))
    return expr.otherwise(F.lit(k + 1))


def number_copies(df: DataFrame, copy_col: str = "copy_no") -> DataFrame:
    """Give each of a set of identical rows its own number 1..m.

    Identical rows cannot be told apart by their content, so draws keyed on content alone
    would be shared by copies.  Identical rows are counted and re-expanded with their occurrence
    number.
    """
    cols = df.columns
    counted = count_copies(df, "__m")
    return counted.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("__m"))).alias(copy_col))
