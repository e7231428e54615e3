"""Column expressions for statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sketch_quantiles(column: str, probabilities: list[float], relative_error: float) -> Column:
    """Approximate quantiles from a mergeable sketch with the given rank error (one pass)."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return F.percentile_approx(F.col(column), [float(p) for p in probabilities], accuracy)


def finite(column: str) -> Column:
    """The column with NaN turned into null, so aggregates skip both."""
    c = F.col(column)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
