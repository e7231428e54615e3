"""Running totals along an order, and the quantiles and ranks they give, computed in parallel.

A window over a whole group runs in one task, which does not scale when a group is large.
Here all rows are dealt out in order, in ranges of about equal size that Spark finds by
sampling, so a crowded stretch of values spreads over as many tasks as it needs.  Running
sums run within each range, and each range adds the totals of the ranges before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.sources.tables import materialise


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_cols: Sequence[str],
    descending: bool = False,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``cum_<v>``, the sum of ``v`` over the rows of the same group up to and including this
    one in ``order_col`` order (ties broken by ``tiebreak`` or arbitrarily), and ``total_<v>``, its
    sum over the whole group.  Rows are written once, in order."""
    keys = list(group_cols)
    order = [F.desc(order_col) if descending else F.asc(order_col), *map(F.asc, tiebreak)]
    ranges = materialise(df.repartitionByRange(*map(F.asc, keys), *order).withColumn("__range", F.spark_partition_id()),
                         "ordered")
    sums = ranges.groupBy(*keys, "__range").agg(*[F.sum(v).alias(f"__s_{v}") for v in value_cols])
    group = Window.partitionBy(*keys)
    before = group.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(
        *[F.col(k).alias(f"__k_{k}") for k in keys], F.col("__range").alias("__r"),
        *[F.coalesce(F.sum(f"__s_{v}").over(before), F.lit(0)).alias(f"__before_{v}") for v in value_cols],
        *[F.sum(f"__s_{v}").over(group).alias(f"total_{v}") for v in value_cols])
    same = F.col("__range") == F.col("__r")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__k_{k}"))
    within = Window.partitionBy(*keys, "__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranges.join(offsets, same)
    return summed.select(*df.columns, *[(F.col(f"__before_{v}") + F.sum(v).over(within)).alias(f"cum_{v}") for v in value_cols],
                         *[f"total_{v}" for v in value_cols])


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How many rows have each value of each numeric column: (column_name, value, n), nulls and NaN left out."""
    doubles = df.select(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")).alias(c) for c in columns])
    values = doubles.unpivot([], list(columns), "column_name", "value").where(F.col("value").isNotNull())
    return values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], interpolated: bool = False
                    ) -> DataFrame:
    """Exact quantiles of each column with a value: (column_name, n, quantiles).

    A p-quantile is the value at rank ceil(p n), or ``interpolated`` linearly at position (n - 1) p from 0.
    The counts of different values are put in order in ranges, so no task holds all of them.
    """
    ranked = running_sums(value_counts(df, columns), ["column_name"], "value", ["n"])
    total, upto = F.col("total_n"), F.col("cum_n")

    def at(position: Column) -> Column:
        """The value of the row at a position from 0."""
        return F.min(F.when(upto > position, F.col("value")))

    picked = []
    for p in probabilities:
        place = (total - 1) * F.lit(float(p))
        low, high = F.floor(place), F.ceil(place)
        if interpolated:
            part = F.max(place - low)
            picked.append(F.when(at(low) == at(high), at(low)).otherwise((1 - part) * at(low) + part * at(high)))
        else:
            picked.append(at(F.greatest(F.ceil(total * F.lit(float(p))), F.lit(1)) - 1))
    return ranked.groupBy("column_name").agg(F.max("total_n").alias("n"), F.array(*picked).alias("quantiles"))
