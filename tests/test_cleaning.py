import pytest
from pyspark.sql import Row

from cardiolens.jobs import cleaning_jobs as jobs
from cardiolens.jobs import cleaning_sql as sql
from cardiolens.operators import cleaning as ops
from tests.helpers import assert_same_rows, duck

CASES = [
    (jobs.drop_incomplete_responses, sql.DROP_INCOMPLETE_RESPONSES_SQL),
    (jobs.recode_answers, sql.RECODE_ANSWERS_SQL),
    (jobs.drop_unused_questions, sql.DROP_UNUSED_QUESTIONS_SQL),
    (jobs.drop_duplicate_responses, sql.DROP_DUPLICATE_RESPONSES_SQL),
    (jobs.iqr_outlier_filter, sql.IQR_OUTLIER_FILTER_SQL),
    (jobs.clean_survey, sql.CLEAN_SURVEY_SQL),
    (jobs.clean_stage_counts, sql.CLEAN_STAGE_COUNTS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), query)


def test_sequential_fences_follow_column_order(spark):
    # x = 1..7, 100 and y = 1..6, 12, 0: filtering x first keeps 7 rows, with y = 12 on the fence
    xs = [1, 2, 3, 4, 5, 6, 7, 100]
    ys = [1, 2, 3, 4, 5, 6, 12, 0]
    df = spark.createDataFrame([Row(x=float(a), y=float(b)) for a, b in zip(xs, ys)])
    assert ops.remove_outliers(df, ["x", "y"]).count() == 7


def test_empty_input_gives_empty_output(spark):
    df = spark.createDataFrame([], "x double, y double")
    assert ops.remove_outliers(df, ["x", "y"]).count() == 0


def test_equal_quartiles_keep_only_that_value(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,), (1.0,), (5.0,)], "x double")
    assert [r.x for r in ops.remove_outliers(df, ["x"]).collect()] == [1.0] * 4


def test_sketch_filter_equals_exact_with_zero_error(spark, sf001):
    a = jobs.iqr_outlier_filter(spark, sf001)
    b = ops.remove_outliers(ops.drop_incomplete(spark.read.parquet(f"{sf001}/survey_responses.parquet")),
                            ["physical_health_days", "mental_health_days", "sleep_hours", "height_in_meters", "bmi"],
                            0.0)
    assert a.count() == b.count()


def test_sketch_filter_is_sub_multiset(spark, sf001):
    kept = jobs.iqr_outlier_filter_sketch(spark, sf001)
    complete = jobs.drop_incomplete_responses(spark, sf001)
    assert kept.exceptAll(complete).count() == 0


def test_recode_is_exact_and_leaves_nulls(spark):
    df = spark.createDataFrame(
        [("Use them every day",), ("use them every day",), ("Use them every day ",), (None,)], "e string")
    out = [r.e for r in ops.recode_values(df, {"e": {"Use them every day": "Everyday"}}).collect()]
    assert out == ["Everyday", "use them every day", "Use them every day ", None]


def test_numeric_feature_columns(spark, sf001):
    rows = jobs.numeric_feature_columns(spark, sf001).collect()
    assert [r.column_name for r in rows] == ["physical_health_days", "mental_health_days", "sleep_hours",
                                             "height_in_meters", "weight_in_kilograms", "bmi"]
    assert {r.data_type for r in rows} == {"double"}


def test_materialise_cuts_lineage(spark, sf001):
    from cardiolens.sources.tables import materialise
    df = spark.read.parquet(f"{sf001}/survey_responses.parquet").select("response_id", "state")
    out = materialise(df.where("state IS NOT NULL"))
    assert not any(f.startswith(f"file://{sf001}") for f in out.inputFiles()) and out.count() == df.where("state IS NOT NULL").count()


def test_many_rules_and_codes_are_joined(spark, monkeypatch):
    from cardiolens.operators import features
    rules = spark.createDataFrame([(1, "e", "x", "y"), (2, "e", "x", "z"), (3, "e", "q", None), (4, "other", "x", "w")],
                                  "rule_id int, column_name string, raw_value string, clean_value string")
    df = spark.createDataFrame([("x", 1), ("X", 2), ("q", 3), (None, 4), ("x", 5)], "e string, n int")
    monkeypatch.setattr(ops, "INLINE_RULES", 2)
    out = ops.recode_values(df, ops.recode_rules_from_table(rules))
    assert out.columns == ["e", "n"] and sorted(map(tuple, out.collect()), key=lambda r: r[1]) == [("y", 1), ("X", 2), (None, 3), (None, 4), ("y", 5)]
    small = {r.n: r.e_index for r in features.fit_codes(df, ["e"]).apply(df).collect()}
    monkeypatch.setattr(features, "BOOK_VALUES", 2)
    book = features.fit_codes(df, ["e"])
    assert "e" in book.tables and {r.n: r.e_index for r in book.apply(df).collect()} == small
