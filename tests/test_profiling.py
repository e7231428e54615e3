import pytest

from cardiolens.jobs import profiling_jobs as jobs
from cardiolens.jobs import profiling_sql as sql
from cardiolens.operators import profiling as ops
from tests.helpers import assert_same_rows, duck

CASES = [
    (jobs.null_share_by_column, sql.NULL_SHARE_BY_COLUMN_SQL),
    (jobs.numeric_summary, sql.NUMERIC_SUMMARY_SQL),
    (jobs.numeric_quartiles, sql.NUMERIC_QUARTILES_SQL),
    (jobs.class_distribution, sql.CLASS_DISTRIBUTION_SQL),
    (jobs.imbalance_ratio, sql.IMBALANCE_RATIO_SQL),
    (jobs.minority_class_rows, sql.MINORITY_CLASS_ROWS_SQL),
    (jobs.numeric_correlations, sql.NUMERIC_CORRELATIONS_SQL),
    (jobs.numeric_histograms, sql.NUMERIC_HISTOGRAMS_SQL),
    (jobs.kernel_density_curves, sql.KERNEL_DENSITY_CURVES_SQL),
    (jobs.boxplot_summary, sql.BOXPLOT_SUMMARY_SQL),
    (jobs.boxplot_fliers, sql.BOXPLOT_FLIERS_SQL),
    (jobs.outlier_share_by_column, sql.OUTLIER_SHARE_BY_COLUMN_SQL),
    (jobs.yes_rate_by_category, sql.YES_RATE_BY_CATEGORY_SQL),
    (jobs.prevalence_by_age_sex, sql.PREVALENCE_BY_AGE_SEX_SQL),
    (jobs.numeric_label_correlation, sql.NUMERIC_LABEL_CORRELATION_SQL),
    (jobs.prevalence_by_state, sql.PREVALENCE_BY_STATE_SQL),
    (jobs.adjusted_odds_ratios, sql.ADJUSTED_ODDS_RATIOS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), query)


def test_approx_quartiles_within_rank_error(spark, sf001):
    exact = {r.column_name: r for r in jobs.numeric_quartiles(spark, sf001).collect()}
    approx = {r.column_name: r for r in jobs.approx_quartiles(spark, sf001).collect()}
    table = spark.read.parquet(f"{sf001}/survey_responses.parquet")
    for name, row in approx.items():
        assert row.n == exact[name].n
        values = sorted(v[0] for v in table.select(name).collect() if v[0] is not None and v[0] == v[0])
        n = len(values)
        for p, q in ((0.25, row.q1), (0.75, row.q3)):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(r - p * n) for r in ranks) <= 0.05 * n


def test_constant_column_gives_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    rows = {(r.column_a, r.column_b): r.correlation for r in ops.pairwise_correlations(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("a", "a")] is None and rows[("b", "b")] == 1.0


def test_histogram_counts_sum_to_n_and_constant_column(spark):
    df = spark.createDataFrame([(2.0, float(i)) for i in range(50)], "c double, v double")
    rows = ops.histograms(df, ["c", "v"]).collect()
    const = [r for r in rows if r.column_name == "c"]
    assert len(const) == 1 and (const[0].lo, const[0].hi, const[0].row_count) == (1.5, 2.5, 50)
    assert sum(r.row_count for r in rows if r.column_name == "v") == 50


def test_eda_report_sections(spark, sf001):
    rows = jobs.survey_eda_report(spark, sf001)
    by = {r.section: r["count"] for r in rows.groupBy("section").count().collect()}
    assert by["correlation"] == 36 and by["density"] == 1000 and by["boxplot"] == 30
    after = {r.label: r.row_count for r in rows.where("section = 'class_balance_after'").collect()}
    before = {r.label: r.row_count for r in rows.where("section = 'class_balance_before'").collect()}
    assert after["No"] == before["No"] and after["Yes"] >= before["Yes"]


def test_columns_without_values_keep_their_rows(spark):
    from cardiolens.operators import profiling
    empty = spark.createDataFrame([(None, 1.0), (None, 2.0)], "a double, b double")
    assert profiling.kernel_densities(empty, ["a", "b"]).groupBy("column_name").count().where("count = 200").count() == 2
    for found in (profiling.boxplot_stats(empty, ["a", "b"]), profiling.outlier_shares(empty, ["a", "b"])):
        assert {r.column_name: r.n for r in found.collect()} == {"a": 0, "b": 2}
