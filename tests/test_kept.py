"""Results that are kept: cleaned tables, models, studies and the scores of finished fits."""

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiolens import schema
from cardiolens.functions.ranking import exact_quantiles
from cardiolens.jobs import common
from cardiolens.plans import study
from cardiolens.sources.kept import add_note, finished, kept_table, place, read_notes


def test_unfinished_runs_are_not_read(spark, tmp_path):
    where = place(spark, "test", str(tmp_path))
    with pytest.raises(Exception):
        kept_table(spark, where, lambda: spark.range(3).select(F.raise_error(F.lit("stopped for the test"))))
    assert finished(spark, where) is None
    built = []

    def build():
        built.append(1)
        return spark.range(3)

    assert kept_table(spark, where, build).count() == kept_table(spark, where, build).count() == 3 and len(built) == 1
    assert read_notes(spark, where + "-notes") == []
    add_note(spark, where + "-notes", "é one")
    add_note(spark, where + "-notes", "two")
    assert sorted(read_notes(spark, where + "-notes")) == ["two", "é one"]


def test_cleaning_runs_once_for_the_same_files(spark, odd, tmp_path):
    for name in ("survey_responses", "recode_rules"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    first, second = common.cleaning(spark, str(tmp_path)), common.cleaning(spark, str(tmp_path))
    assert first.path == second.path
    complete = spark.read.parquet(f"{odd}/survey_responses.parquet").dropna()
    complete.where("had_heart_attack = 'Yes'").limit(1).withColumn("response_id", F.lit(-1).cast("long")).write.mode("append").parquet(
        f"{tmp_path}/survey_responses.parquet")
    third = common.cleaning(spark, str(tmp_path))
    assert third.path != first.path
    before, after = ({r.stage: r.row_count for r in x.stage_counts().collect()} for x in (first, third))
    assert after["read"] == before["read"] + 1 and after["drop_nulls"] == before["drop_nulls"] + 1


def test_quantiles_match_a_sorted_list(spark):
    rng = np.random.default_rng(3)
    rows = [(float(a), int(b), None) for a, b in zip(rng.normal(size=501).round(2), rng.integers(0, 3, 501))] + [(math.nan, None, None)]
    df = spark.createDataFrame(rows, "a double, b int, c double").repartition(7)
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    for interpolated in (False, True):
        got = {r.column_name: r for r in exact_quantiles(df, ["a", "b", "c"], probabilities, interpolated).collect()}
        assert set(got) == {"a", "b"}
        for i, c in enumerate("ab"):
            values = np.array([r[i] for r in rows[:-1]], float)
            want = np.quantile(values, probabilities, method="linear" if interpolated else "inverted_cdf")
            assert got[c].n == 501 and got[c].quantiles == pytest.approx(want.tolist(), abs=1e-12)


@pytest.fixture(scope="module")
def made_rows(spark):
    """Made-up training rows of three folds; two numeric fields, of which one is constant, and a code."""
    rng = np.random.default_rng(7)
    x, code = rng.normal(size=400).round(1) + 5, rng.integers(0, 3, 400)
    y = (x + code + rng.normal(size=400) > 6).astype(float)
    return [(float(a), 2.0, float(c), float(b), int(f)) for a, c, b, f in zip(x, code, y, rng.integers(0, 3, 400))]


COLUMNS = "x double, same double, kind double, label double, fold int"


def test_study_scores_each_different_row_once(spark, sf0001, monkeypatch):
    scored, score_all = [], study.score_all
    monkeypatch.setattr(study, "score_all", lambda models, data, keep: scored.append(data) or score_all(models, data, keep))
    clean = common.cleaning(spark, sf0001).cleaned
    study.run_study(spark, clean, place(spark, "study-test", len(scored), str(id(scored))), variants=("raw", "pca_5"))
    assert len(scored) == 1 and scored[0].drop("weight").distinct().count() == scored[0].count()
