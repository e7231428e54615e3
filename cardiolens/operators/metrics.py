"""Evaluation of scored rows: accuracy, confusion counts, exact ROC AUC and ROC curves.

Scores are first counted per (group, distinct score), which collapses ties map-side.  Running
totals along the score order come from ``running_sums``, which cuts each group into score
ranges so no group has to fit one task.  Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolens.functions.ranking import running_sums
from cardiolens.sources.tables import materialise


def scored_rows(df: DataFrame, prediction: str = "prediction", score: str = "score") -> DataFrame:
    """Rows the model could score: prediction and score both present."""
    return df.where(F.col(prediction).isNotNull() & F.col(score).isNotNull())


def accuracy(df: DataFrame, groups: Sequence[str], label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: rows, correct predictions and their share."""
    return (df.groupBy(*groups)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == F.col(prediction)).alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


def confusion_counts(df: DataFrame, groups: Sequence[str], label: str = "label",
                     prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Per group: one row per cell of the 2 x 2 grid of label and prediction in {0, 1}, with
    empty cells counted as 0.  Each row counts ``weight`` times."""
    counts = df.groupBy(*groups, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("row_count"))
    cells = F.array(*[F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"))
                      for a in (0.0, 1.0) for b in (0.0, 1.0)])
    grid = df.select(*groups).distinct().select(*groups, F.explode(cells).alias("c")).select(*groups, "c.*")
    return (grid.join(counts, [*groups, "label", "prediction"], "left")
            .select(*groups, "label", "prediction", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def confusion_wide(df: DataFrame, groups: Sequence[str], label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """Per group: tn, fp, fn, tp with 1 as the positive class."""
    y, p = F.col(label), F.col(prediction)
    return df.groupBy(*groups).agg(
        F.count_if((y == 0.0) & (p == 0.0)).alias("tn"), F.count_if((y == 0.0) & (p == 1.0)).alias("fp"),
        F.count_if((y == 1.0) & (p == 0.0)).alias("fn"), F.count_if((y == 1.0) & (p == 1.0)).alias("tp"))


def score_counts(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score", weight: str | None = None
                 ) -> DataFrame:
    """(groups, score, pos, neg): label-1 and other rows per distinct score, each counted ``weight`` times."""
    positive, n = F.col(label) == 1.0, F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    none = F.lit(0).cast("long")
    return df.groupBy(*groups, F.col(score).alias("score")).agg(
        F.sum(F.when(positive, n).otherwise(none)).alias("pos"), F.sum(F.when(~positive, n).otherwise(none)).alias("neg"))


def roc_auc(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Per group: positives P, negatives N and the exact AUC, the share of (positive, negative)
    pairs ranked correctly with ties counting half; null when a class is absent."""
    return auc_of_counts(score_counts(df, groups, label, score), groups)


def auc_of_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``roc_auc`` of rows that ``score_counts`` has counted."""
    ordered = running_sums(counts, groups, "score", ["neg"])
    below = F.col("cum_neg") - F.col("neg")
    per = ordered.groupBy(*groups).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (below.cast("double") + F.col("neg") / 2.0)).alias("__wins"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("__wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
    return per.select(*groups, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def roc_points(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """ROC curve per group with both classes present: point 0 at (0, 0) without threshold, then one
    point per distinct score in descending order with fpr and tpr of rows scoring at least that
    much.  Also returns neg and pos, the rows of each class that a point adds."""
    return points_of_counts(score_counts(df, groups, label, score), groups)


def points_of_counts(counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """``roc_points`` of rows that ``score_counts`` has counted."""
    ordered = running_sums(counts.withColumn("one", F.lit(1)), groups, "score", ["pos", "neg", "one"], descending=True).where(
        (F.col("total_pos") > 0) & (F.col("total_neg") > 0))
    point = F.struct(F.col("cum_one").cast("int").alias("point_no"), F.col("score").alias("threshold"),
                     (F.col("cum_neg") / F.col("total_neg")).alias("fpr"), (F.col("cum_pos") / F.col("total_pos")).alias("tpr"),
                     "neg", "pos")
    none = F.lit(0).cast("long")
    origin = F.struct(F.lit(0).alias("point_no"), F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
                      F.lit(0.0).alias("tpr"), none.alias("neg"), none.alias("pos"))
    points = F.when(F.col("cum_one") == 1, F.array(origin, point)).otherwise(F.array(point))
    return ordered.select(*groups, F.inline(points))


def thin_roc_points(points: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Drop collinear ROC points: keep the first and last point of each group and every point
    whose next one adds other counts than itself; renumber from 0."""
    g = list(groups)
    points = materialise(points, "roc-points")
    following = points.select(*g, (F.col("point_no") - 1).alias("point_no"), F.col("neg").alias("next_neg"), F.col("pos").alias("next_pos"))
    bend = (F.col("next_neg") != F.col("neg")) | (F.col("next_pos") != F.col("pos"))
    kept = (points.join(following, [*g, "point_no"], "left")
            .where((F.col("point_no") == 0) | F.col("next_neg").isNull() | bend)
            .select(*g, "point_no", "threshold", "fpr", "tpr", F.lit(1).alias("one")))
    return running_sums(kept, g, "point_no", ["one"]).select(
        *g, (F.col("cum_one") - 1).cast("int").alias("point_no"), "threshold", "fpr", "tpr")


def binned_roc_auc(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score",
                   bins: int = 1000) -> DataFrame:
    """Approximate AUC from at most ``bins`` score ranges per group.

    Scores are cut at approximate quantiles, so ranges hold about equally many rows, and each cut
    score is a range of its own, so a score that many rows share is counted exactly.  One ROC point
    per range; the area is summed by trapezoids.
    """
    g, steps = list(groups), bins // 2
    cuts = df.groupBy(*g).agg(F.array_distinct(F.percentile_approx(
        F.col(score), [i / steps for i in range(1, steps)], F.lit(20 * steps))).alias("cuts"))
    keyed = cuts.select(*[F.col(c).alias(f"__k_{c}") for c in g], "cuts")
    same = F.lit(True)
    for c in g:
        same = same & F.col(c).eqNullSafe(F.col(f"__k_{c}"))
    counts = score_counts(df, g, label, score).join(keyed, same)
    below = F.size(F.filter("cuts", lambda c: c < F.col("score")))
    ranges = counts.groupBy(*g, (2 * below + F.array_contains("cuts", F.col("score")).cast("int")).alias("bin")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    higher = Window.partitionBy(*g).orderBy(F.desc("bin"))
    area = F.col("neg") * (F.col("tp") - F.col("pos") / 2.0)
    result = ranges.withColumn("tp", F.sum("pos").over(higher)).groupBy(*g).agg(
        F.sum(area).alias("area"), F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    return result.select(*g, F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("area") / (F.col("p").cast("double") * F.col("n"))).alias("auc"))


def calibration(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score", bands: int = 10) -> DataFrame:
    """Mean score against the observed share of label 1 in each of ``bands`` equal parts of a group's
    rows by score.  Equal scores share a part, so parts can be uneven, and an empty one has no row."""
    counts = score_counts(df.where(~F.isnan(score)), groups, label, score).withColumn("rows", F.col("pos") + F.col("neg"))
    ordered = running_sums(counts, groups, "score", ["rows"])
    lower = F.col("cum_rows") - F.col("rows")
    return (ordered.withColumn("decile", (F.floor(lower * bands / F.col("total_rows")) + 1).cast("int"))
            .groupBy(*groups, "decile").agg(
                F.sum("rows").alias("row_count"), F.min("score").alias("min_score"), F.max("score").alias("max_score"),
                (F.sum(F.col("score") * F.col("rows")) / F.sum("rows")).alias("mean_score"),
                (F.sum("pos") / F.sum("rows")).alias("observed_share")))


def best_thresholds(df: DataFrame, groups: Sequence[str], label: str = "label", score: str = "score") -> DataFrame:
    """Per group with both labels, the score at which flagging all rows from it up separates the labels
    best: the largest share of label-1 rows less the share of others; ties go to the highest score."""
    ordered = running_sums(score_counts(df, groups, label, score), groups, "score", ["pos", "neg"], descending=True)
    exact = "decimal(38,0)"  # whole numbers, so that ties are exact
    lead = F.col("cum_pos").cast("decimal(19,0)") * F.col("total_neg").cast("decimal(19,0)") - (
        F.col("cum_neg").cast("decimal(19,0)") * F.col("total_pos").cast("decimal(19,0)"))
    return (ordered.where((F.col("total_pos") > 0) & (F.col("total_neg") > 0)).groupBy(*groups)
            .agg(F.max(F.struct(lead.cast(exact).alias("lead"), F.col("score").alias("threshold"))).alias("best"))
            .select(*groups, "best.threshold"))


def alert_quality(df: DataFrame, thresholds: DataFrame, group: str, label: str = "label", score: str = "score") -> DataFrame:
    """What flagging rows from each group's threshold up catches: rows, flagged, recall, false-alarm rate
    and precision; a share of no rows is null."""
    at, yes = F.col(score) >= F.col("threshold"), F.col(label) == 1.0
    counts = df.join(thresholds, group).groupBy(group).agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(at).alias("flagged"), F.count_if(at & yes).alias("hits"),
        F.count_if(yes).alias("positives"))
    n = {c: F.coalesce(c, F.lit(0)) for c in ("test_rows", "flagged", "hits", "positives")}
    return thresholds.join(counts, group, "left").select(
        group, "threshold", n["test_rows"].alias("test_rows"), n["flagged"].alias("flagged"),
        F.try_divide(n["hits"].cast("double"), n["positives"]).alias("recall"),
        F.try_divide((n["flagged"] - n["hits"]).cast("double"), n["test_rows"] - n["positives"]).alias("false_alarm_rate"),
        F.try_divide(n["hits"].cast("double"), n["flagged"]).alias("precision"))


def compare_aucs(df: DataFrame, groups: Sequence[str], variant: str, key: str, label: str = "label", score: str = "score"
                 ) -> DataFrame:
    """Whether two variants differ in AUC by more than chance, for every pair that scored the same keys.

    The standard error of the difference is DeLong's: it follows from how each positive ranks among the
    negatives, and each negative among the positives, by both variants.  Takes one row per key and variant.
    Keys of equal label and scores are counted together, and ranks come from running sums over the
    different scores, so no two rows are compared with each other.
    """
    side = F.struct(F.col(variant).alias("variant"), F.col(score).alias("score"))
    pairs = df.groupBy(*groups, key, F.col(label).alias("label")).agg(F.array_sort(F.collect_list(side)).alias("by"))
    pairs = pairs.select(*groups, "label", F.explode("by").alias("a"), "by").select("*", F.explode("by").alias("b"))
    names = [F.col("a.variant").alias("variant_a"), F.col("b.variant").alias("variant_b")]
    cells = materialise(pairs.where("a.variant < b.variant").groupBy(
        *groups, *names, "label", F.col("a.score").alias("score_a"), F.col("b.score").alias("score_b")).agg(
        F.count(F.lit(1)).alias("n")), "score-pairs")

    pair = [*groups, "variant_a", "variant_b"]
    positive = F.col("label") == 1.0
    either = cells.select(*pair, "n", "label", F.explode(F.array(
        F.struct(F.lit("a").alias("side"), F.col("score_a").alias("score")),
        F.struct(F.lit("b").alias("side"), F.col("score_b").alias("score")))).alias("s")).select(*pair, "n", "label", "s.*")
    counts = either.groupBy(*pair, "side", "score").agg(F.sum(F.when(positive, F.col("n")).otherwise(0)).alias("pos"),
                                                        F.sum(F.when(positive, 0).otherwise(F.col("n"))).alias("neg"))
    ranked = materialise(running_sums(counts, [*pair, "side"], "score", ["pos", "neg"]).select(
        *pair, "side", "score", F.try_divide(F.col("cum_neg") - F.col("neg") / 2, F.col("total_neg")).alias("u"),
        F.try_divide(F.col("total_pos") - F.col("cum_pos") + F.col("pos") / 2, F.col("total_pos")).alias("v")), "score-ranks")
    for x in ("a", "b"):
        own = ranked.where(F.col("side") == x).select(*pair, F.col("score").alias(f"score_{x}"), F.col("u").alias(f"u_{x}"), F.col("v").alias(f"v_{x}"))
        cells = cells.join(own, [*pair, f"score_{x}"])

    def total(value: Column, which: Column) -> Column:
        return F.sum(F.when(which, F.col("n") * value))

    def variance(value: Column, which: Column, count: Column) -> Column:
        """Sample variance over the keys of one class; null for fewer than two."""
        spread = total(value * value, which) - F.try_divide(total(value, which) * total(value, which), count)
        return F.when(count > 1, F.greatest(spread, F.lit(0.0)) / F.greatest(count - 1, F.lit(1)))

    p, q = (F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0)) for c in (positive, ~positive))
    du, dv = F.col("u_a") - F.col("u_b"), F.col("v_a") - F.col("v_b")
    error = F.sqrt(F.try_divide(variance(du, positive, p), p) + F.try_divide(variance(dv, ~positive, q), q))
    found = cells.groupBy(*pair).agg(
        p.cast("long").alias("positives"), q.cast("long").alias("negatives"), F.try_divide(total(F.col("u_a"), positive), p).alias("auc_a"),
        F.try_divide(total(F.col("u_b"), positive), p).alias("auc_b"), F.try_divide(total(du, positive), p).alias("difference"),
        error.alias("standard_error"))
    return found.withColumn("z", F.try_divide("difference", "standard_error"))
