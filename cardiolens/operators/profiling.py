"""Profiling: missing values, numeric summaries, quartiles, class balance, correlations,
histograms, kernel densities, box plots and outcome rates.

Each profile is one or two aggregation passes whatever the number of columns: wide
aggregates for per-column statistics, ``unpivot`` plus ``groupBy`` for per-value counts.
Per-column parameters (a handful of rows) are joined back with a broadcast, since their size
is bounded by the number of columns, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiolens.functions.ranking import exact_quantiles, running_sums, value_counts
from cardiolens.functions.stats import finite, sketch_quantiles
from cardiolens.sources.tables import materialise


def _long(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """(ids..., column_name, value) with one row per input row and column."""
    return df.unpivot(list(ids), list(columns), "column_name", "value")


def _stack_struct(df: DataFrame, columns: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row wide aggregate with columns ``<field>__<column>`` into one row per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"), *[F.col(f"{f}__{c}").cast(t).alias(f) for f, t in fields.items()])
        for c in columns
    ]
    return df.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def null_share(df: DataFrame) -> DataFrame:
    """Per column: rows, SQL nulls, NaN values (floating columns only) and their share."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"null_count__{f.name}"))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(F.col(f.name))).alias(f"nan_count__{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"nan_count__{f.name}"))
    wide = df.agg(*aggs)
    for f in df.schema.fields:
        wide = wide.withColumn(f"rows__{f.name}", F.col("__rows"))
    long = _stack_struct(wide, df.columns, {"rows": "long", "null_count": "long", "nan_count": "long"})
    return long.withColumn(
        "missing_share", F.try_divide(F.col("null_count") + F.col("nan_count"), F.col("rows").cast("double"))
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, ignored (null or NaN), mean, sample standard deviation, minimum and maximum."""
    aggs = []
    for c in columns:
        x = finite(c)
        aggs += [
            F.count(x).alias(f"n__{c}"),
            F.count_if(x.isNull()).alias(f"null_or_nan__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"sd__{c}"),
            F.min(x).alias(f"min_value__{c}"),
            F.max(x).alias(f"max_value__{c}"),
        ]
    fields = {"n": "long", "null_or_nan": "long", "mean": "double", "sd": "double",
              "min_value": "double", "max_value": "double"}
    return _stack_struct(df.agg(*aggs), columns, fields)


def quartiles(df: DataFrame, columns: Sequence[str], relative_error: float = 0.0) -> DataFrame:
    """First and third quartiles per column (nulls and NaN ignored), taken from the data.

    With ``relative_error`` 0 they are exact rank quartiles (value at rank ceil(p·n)),
    otherwise one-pass sketch quartiles within that rank error.
    """
    if relative_error == 0:
        found = exact_quantiles(df, columns, [0.25, 0.75]).select(
            "column_name", "n", F.col("quantiles")[0].alias("q1"), F.col("quantiles")[1].alias("q3"))
        return _with_all_columns(found, columns)
    clean = df.select(*[finite(c).alias(c) for c in columns])
    aggs = []
    for c in columns:
        q = sketch_quantiles(c, [0.25, 0.75], relative_error)
        aggs += [F.count(c).alias(f"n__{c}"), q[0].alias(f"q1__{c}"), q[1].alias(f"q3__{c}")]
    return _stack_struct(clean.agg(*aggs), columns, {"n": "long", "q1": "double", "q3": "double"})


def _with_all_columns(found: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: those without a value get n 0 and nulls."""
    names = found.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return names.join(found, "column_name", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("long")))


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """(label, row_count, share) per label value present, nulls included as a value."""
    counts = df.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.withColumn("share", F.col("row_count") / total)


def imbalance(df: DataFrame, label: str) -> DataFrame:
    """Majority and minority classes with their ratio, quotient and remainder.

    Majority: most rows, ties to the label that sorts first; minority: fewest rows, ties to
    the label that sorts last.  Null labels are not a class.  No row with fewer than two classes.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    ranked = counts.select(
        "label", "n",
        F.row_number().over(everything.orderBy(F.desc("n"), F.asc("label"))).alias("major_rank"),
        F.row_number().over(everything.orderBy(F.asc("n"), F.desc("label"))).alias("minor_rank"),
        F.count(F.lit(1)).over(everything).alias("classes"),
    )
    one = ranked.where(F.col("classes") >= 2).agg(
        F.max(F.when(F.col("major_rank") == 1, F.col("label"))).alias("majority_label"),
        F.max(F.when(F.col("minor_rank") == 1, F.col("label"))).alias("minority_label"),
        F.max(F.when(F.col("major_rank") == 1, F.col("n"))).alias("majority_count"),
        F.max(F.when(F.col("minor_rank") == 1, F.col("n"))).alias("minority_count"),
    ).where(F.col("majority_label").isNotNull())
    return one.select(
        "majority_label", "minority_label",
        F.col("majority_count").cast("long").alias("majority_count"),
        F.col("minority_count").cast("long").alias("minority_count"),
        (F.col("majority_count") / F.col("minority_count")).alias("ratio"),
        F.expr("CAST(majority_count AS BIGINT) div CAST(minority_count AS BIGINT)").alias("quotient"),
        F.pmod(F.col("majority_count").cast("long"), F.col("minority_count").cast("long")).alias("remainder"),
    )


def minority_label(df: DataFrame, label: str) -> DataFrame:
    """One row: the label with the fewest rows (ties: the one that sorts last)."""
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(
        F.count(F.lit(1)).alias("n"))
    return counts.agg(F.max_by("label", F.struct(-F.col("n"), F.col("label"))).alias("minority_label"))


def with_class_role(df: DataFrame, label: str) -> DataFrame:
    """Add ``role``: 'minority' for rows of the rarest class, else 'majority'."""
    row = minority_label(df, label).first()
    rare = None if row is None else row["minority_label"]
    if rare is None:
        return df.withColumn("role", F.lit("majority"))
    return df.withColumn("role", F.when(F.col(label) == F.lit(rare), F.lit("minority")).otherwise(F.lit("majority")))


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair, diagonal included; null when a column has no
    variance or there are fewer than two rows."""
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in columns:
        aggs.append(F.stddev_samp(c).alias(f"sd__{c}"))
    for i, a in enumerate(columns):
        for b in columns[i + 1:]:
            aggs.append(F.covar_samp(a, b).alias(f"cov__{a}__{b}"))
    wide = df.agg(*aggs)
    pairs = []
    for a in columns:
        for b in columns:
            defined = (F.col(f"sd__{a}") > 0) & (F.col(f"sd__{b}") > 0) & (F.col("__n") >= 2)
            if a == b:
                value = F.lit(1.0)
            else:
                x, y = (a, b) if columns.index(a) < columns.index(b) else (b, a)
                value = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"cov__{x}__{y}") / (
                    F.col(f"sd__{a}") * F.col(f"sd__{b}"))))
            pairs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                  F.when(defined, value).cast("double").alias("correlation")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def label_correlations(df: DataFrame, columns: Sequence[str], label: str, positive: str) -> DataFrame:
    """Per numeric column: Pearson correlation with the 0/1 outcome and the mean per outcome."""
    y = F.when(F.col(label) == F.lit(positive), F.lit(1.0)).otherwise(F.lit(0.0))
    work = df.select(*columns, y.alias("__y"))
    aggs = [F.stddev_samp("__y").alias("__sdy")]
    for c in columns:
        aggs += [
            F.stddev_samp(c).alias(f"sd__{c}"),
            F.covar_samp(c, "__y").alias(f"cov__{c}"),
            F.avg(F.when(F.col("__y") == 1.0, F.col(c))).alias(f"mean_yes__{c}"),
            F.avg(F.when(F.col("__y") == 0.0, F.col(c))).alias(f"mean_no__{c}"),
        ]
    wide = work.agg(*aggs)
    rows = []
    for c in columns:
        defined = (F.col(f"sd__{c}") > 0) & (F.col("__sdy") > 0)
        corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col(f"cov__{c}") / (F.col(f"sd__{c}") * F.col("__sdy"))))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.when(defined, corr).cast("double").alias("correlation"),
                             F.col(f"mean_yes__{c}").alias("mean_yes"), F.col(f"mean_no__{c}").alias("mean_no")))
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _column_stats(df: DataFrame, columns: Sequence[str], with_quartiles: bool) -> DataFrame:
    """One row per column with n, min, max, sample sd and (optionally) interpolated quartiles."""
    aggs = []
    for c in columns:
        aggs += [F.count(c).alias(f"n__{c}"), F.min(c).alias(f"a__{c}"), F.max(c).alias(f"b__{c}"),
                 F.stddev_samp(c).alias(f"sd__{c}")]
    stats = _stack_struct(df.agg(*aggs), columns, {"n": "long", "a": "double", "b": "double", "sd": "double"})
    if not with_quartiles:
        return stats
    found = exact_quantiles(df, columns, [0.25, 0.5, 0.75], interpolated=True)
    names = [F.col("quantiles")[i].alias(name) for i, name in enumerate(["q1", "median", "q3"])]
    return stats.join(found.select("column_name", *names), "column_name", "left")


def histograms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Equal-width histograms with an automatic bin count, empty bins included.

    Width w = min(Sturges, max(Freedman-Diaconis, sqrt-rule / 2)); k = ceil((b - a) / w) bins
    of width (b - a) / k from the minimum a; a value falls in [lo, hi), the last bin also
    taking the maximum b; a constant column gets one bin [a - 0.5, a + 0.5].
    """
    values = _long(df.select(*columns), columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    stats = _column_stats(df.select(*[finite(c).alias(c) for c in columns]), columns, True).where(F.col("n") > 0)
    span = F.col("b") - F.col("a")
    n = F.col("n").cast("double")
    sturges = span / (F.log2(n) + 1.0)
    root = span / F.sqrt(n)
    fd = 2.0 * (F.col("q3") - F.col("q1")) * F.pow(n, -1.0 / 3.0)
    width = F.least(sturges, F.greatest(fd, root / 2.0))
    bins = F.when(span == 0, F.lit(1)).otherwise(F.greatest(F.lit(1), F.ceil(span / width))).cast("int")
    params = stats.select(
        "column_name",
        F.when(span == 0, F.col("a") - 0.5).otherwise(F.col("a")).alias("lo0"),
        F.when(span == 0, F.col("a") + 0.5).otherwise(F.col("b")).alias("hi0"),
        bins.alias("k"),
    )
    step = (F.col("hi0") - F.col("lo0")) / F.col("k")

    def edge(i: Column) -> Column:
        return F.when(i >= F.col("k"), F.col("hi0")).otherwise(F.col("lo0") + i * step)

    guess = F.least(F.greatest(F.floor((F.col("value") - F.col("lo0")) / step), F.lit(0)), F.col("k") - 1)
    with_bin = values.join(F.broadcast(params), "column_name").withColumn("__g", guess.cast("int"))
    g = F.col("__g")
    adjusted = (F.when((g > 0) & (F.col("value") < edge(g)), g - 1)
                .when((g < F.col("k") - 1) & (F.col("value") >= edge(g + 1)), g + 1)
                .otherwise(g))
    counts = with_bin.groupBy("column_name", (adjusted + 1).alias("bin")).agg(F.count(F.lit(1)).alias("row_count"))
    all_bins = params.select("column_name", "lo0", "hi0", "k",
                             F.explode(F.sequence(F.lit(1), F.col("k"))).alias("bin"))
    i = F.col("bin") - 1
    return (all_bins.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int"), edge(i).alias("lo"), edge(i + 1).alias("hi"),
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def kernel_densities(df: DataFrame, columns: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from each column's minimum to maximum,
    bandwidth sd·n^(-1/5); null densities when sd is 0 or n < 2.

    Equal values are counted once.  Each task adds up its values' curves, and only the sums, ``points``
    numbers per task and column, are passed on.
    """
    stats = _column_stats(df.select(*[finite(c).alias(c) for c in columns]), columns, False)
    h = F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)
    params = stats.select("column_name", "n", "a", "b", h.alias("h"))
    grid = F.col("a") + F.col("point_no") * (F.col("b") - F.col("a")) / float(points - 1)
    inv_root_2pi = 1.0 / math.sqrt(2.0 * math.pi)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        curves: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch["column_name"].dictionary_encode()
            a, b, h, value, n = (batch[c].to_numpy() for c in ("a", "b", "h", "value", "n"))
            for k, name in enumerate(names.dictionary.to_pylist()):
                own = np.flatnonzero(names.indices.to_numpy() == k)
                x = np.linspace(a[own[0]], b[own[0]], points)
                for rows in np.array_split(own, len(own) // 4096 + 1):
                    z = (x - value[rows, None]) / h[own[0]]
                    curves[name] = curves.get(name, 0.0) + n[rows] @ np.exp(-0.5 * z * z)
        for name, curve in curves.items():
            yield pa.RecordBatch.from_pydict({"column_name": [name] * points, "point_no": np.arange(points), "k": curve})

    weighted = value_counts(df, columns).join(F.broadcast(params.drop("n").where("h > 0")), "column_name")
    contrib = (weighted.mapInArrow(add_up, "column_name string, point_no long, k double")
               .groupBy("column_name", "point_no").agg(F.sum("k").alias("k")))
    all_points = params.select("column_name", "n", "a", "b", "h",
                               F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point_no"))
    density = F.when((F.col("h") > 0) & (F.col("n") >= 2),
                     F.col("k") * inv_root_2pi / (F.col("n") * F.col("h")))
    return (all_points.join(contrib, ["column_name", "point_no"], "left")
            .select("column_name", F.col("point_no").cast("int"), grid.alias("x"), density.cast("double").alias("density")))


def boxplot_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Interpolated quartiles and median, whiskers at the furthest values within 1.5 IQR,
    and the count of points beyond the whiskers."""
    stats = _column_stats(df.select(*[finite(c).alias(c) for c in columns]), columns, True)
    fences = stats.select("column_name", "n", "q1", "median", "q3",
                          (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"))
    values = _long(df.select(*columns), columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    v = F.col("value")
    per = (values.join(F.broadcast(fences.select("column_name", "lo", "hi")), "column_name")
           .groupBy("column_name")
           .agg(F.min(F.when(v >= F.col("lo"), v)).alias("whisker_low"),
                F.max(F.when(v <= F.col("hi"), v)).alias("whisker_high"),
                F.count_if((v < F.col("lo")) | (v > F.col("hi"))).alias("flier_count")))
    return fences.join(per, "column_name", "left").select(
        "column_name", "n", "q1", "median", "q3", "whisker_low", "whisker_high",
        F.coalesce("flier_count", F.lit(0)).cast("long").alias("flier_count"))


def boxplot_fliers(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """(key, column_name, value, side) for every value beyond its column's whiskers."""
    stats = _column_stats(df.select(*[finite(c).alias(c) for c in columns]), columns, True).where(F.col("n") > 0)
    fences = stats.select("column_name",
                          (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lo"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("hi"))
    values = _long(df.select(key, *columns), columns, [key]).where(F.col("value").isNotNull() & ~F.isnan("value"))
    v = F.col("value")
    return (values.join(F.broadcast(fences), "column_name")
            .where((v < F.col("lo")) | (v > F.col("hi")))
            .select(key, "column_name", "value",
                    F.when(v < F.col("lo"), F.lit("low")).otherwise(F.lit("high")).alias("side")))


def outlier_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column on its own: rank quartiles, 1.5-IQR fences, and counts below and above."""
    q = quartiles(df, columns, 0.0)
    fences = q.select("column_name", "n", "q1", "q3",
                      (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper"))
    values = _long(df.select(*columns), columns).where(F.col("value").isNotNull() & ~F.isnan("value"))
    v = F.col("value")
    counts = (values.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name")
              .groupBy("column_name")
              .agg(F.count_if(v < F.col("lower")).alias("below"), F.count_if(v > F.col("upper")).alias("above")))
    return fences.join(counts, "column_name", "left").select(
        "column_name", "n", "q1", "q3", "lower", "upper",
        F.coalesce("below", F.lit(0)).cast("long").alias("below"),
        F.coalesce("above", F.lit(0)).cast("long").alias("above"),
        F.try_divide((F.coalesce("below", F.lit(0)) + F.coalesce("above", F.lit(0))).cast("double"), F.col("n")).alias("share"))


def outcome_rate_by_value(df: DataFrame, columns: Sequence[str], label: str, positive: str) -> DataFrame:
    """Per column and distinct value: rows, positive outcomes and their rate."""
    is_yes = (F.col(label) == F.lit(positive)).cast("int")
    long = _long(df.select(*columns, F.coalesce(is_yes, F.lit(0)).alias("__y")), columns, ["__y"])
    return (long.groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("__y").cast("long").alias("yes_count"))
            .withColumn("yes_rate", F.col("yes_count") / F.col("rows")))


def outcome_rate_by_groups(df: DataFrame, groups: Sequence[str], label: str, positive: str) -> DataFrame:
    """Per combination of ``groups``: rows, positive outcomes and their rate."""
    is_yes = F.coalesce((F.col(label) == F.lit(positive)).cast("int"), F.lit(0))
    return (df.groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(is_yes).cast("long").alias("yes_count"))
            .withColumn("yes_rate", F.col("yes_count") / F.col("rows")))


def adjusted_odds(df: DataFrame, columns: Sequence[str], strata: Sequence[str], label: str, positive: str) -> DataFrame:
    """Odds ratio of the positive outcome for each value of each column against all other rows: crude, and
    combined over the strata by Mantel and Haenszel's weights, with a 95% interval.

    Ratios with denominator 0 are null.  Counts per stratum and value are all that later steps read.
    """
    case = (F.col(label) == F.lit(positive)).cast("long")
    long = _long(df.select(*strata, *columns, F.coalesce(case, F.lit(0)).alias("__y")), columns, [*strata, "__y"])
    cells = long.groupBy("column_name", *strata, "value").agg(F.sum("__y").alias("a"), F.sum(1 - F.col("__y")).alias("b"))
    stratum = Window.partitionBy("column_name", *strata)
    cells = cells.withColumns({"c": F.sum("a").over(stratum) - F.col("a"), "d": F.sum("b").over(stratum) - F.col("b")})
    total = Window.partitionBy("column_name")
    a, b, c, d = (F.col(x).cast("double") for x in "abcd")
    n = a + b + c + d
    r, s, p, q = a * d / n, b * c / n, (a + d) / n, (b + c) / n
    sums = {"r": r, "s": s, "pr": p * r, "mixed": p * s + q * r, "qs": q * s}
    values = cells.groupBy("column_name", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"), *[F.sum(x).alias(k) for k, x in sums.items()])
    values = values.withColumns({"c": F.sum("a").over(total) - F.col("a"), "d": F.sum("b").over(total) - F.col("b")})
    r, s = F.col("r"), F.col("s")
    ratio = F.try_divide(r, s)
    spread = 1.96 * F.sqrt(F.try_divide("pr", 2 * r * r) + F.try_divide("mixed", 2 * r * s) + F.try_divide("qs", 2 * s * s))
    return values.where("value IS NOT NULL").select(
        "column_name", "value", (F.col("a") + F.col("b")).alias("exposed"), F.col("a").alias("exposed_cases"),
        F.try_divide(a * d, b * c).alias("crude_ratio"), ratio.alias("adjusted_ratio"),
        (ratio * F.exp(-spread)).alias("low"), (ratio * F.exp(spread)).alias("high"))


def compare_distributions(old: DataFrame, new: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How far each column's values in ``new`` differ from those in ``old``: (column_name, old_missing_share,
    new_missing_share, distance).

    Null, NaN and the text ``NA`` are missing.  The distance is 0 for equal and 1 for disjoint distributions of
    the other values: half the sum of differences between shares for text, and the largest difference between
    cumulative shares for numbers.
    """
    numeric = [f.name for f in old.schema.fields if f.name in columns and isinstance(f.dataType, T.NumericType)]
    texts = [c for c in columns if c not in numeric]

    def counts(names: list[str], value: Callable[[str], Column]) -> DataFrame:
        sides = [_long(df.select(*[value(c).alias(c) for c in names]), names).withColumn("side", F.lit(i)) for i, df in enumerate((old, new))]
        return sides[0].unionAll(sides[1]).groupBy("column_name", "value").agg(*[F.count_if(F.col("side") == i).alias(x) for i, x in enumerate("on")])

    text = materialise(counts(texts, lambda c: F.nullif(F.col(c), F.lit("NA"))), "answers")
    number = materialise(counts(numeric, lambda c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))), "answers")
    known = F.col("value").isNotNull()
    totals = text.select("column_name", "o", "n", known.alias("known")).unionAll(number.select("column_name", "o", "n", known)).groupBy("column_name").agg(
        *[F.sum(x).alias(f"all_{x}") for x in "on"], *[F.coalesce(F.sum(F.when(F.col("known"), F.col(x))), F.lit(0)).alias(f"known_{x}") for x in "on"])
    gap = F.abs(F.try_divide("o", "known_o") - F.try_divide("n", "known_n"))
    apart = text.where(known).join(totals, "column_name").groupBy("column_name").agg((F.sum(gap) / 2).alias("distance"))
    gap = F.abs(F.try_divide("cum_o", "total_o") - F.try_divide("cum_n", "total_n"))
    apart = apart.unionAll(running_sums(number.where(known), ["column_name"], "value", ["o", "n"]).groupBy("column_name").agg(F.max(gap)))
    names = old.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    missing = [F.try_divide(F.col(f"all_{x}") - F.col(f"known_{x}"), F.col(f"all_{x}")).alias(name)
               for x, name in (("o", "old_missing_share"), ("n", "new_missing_share"))]
    return names.join(totals, "column_name", "left").join(apart, "column_name", "left").select("column_name", *missing, "distance")
