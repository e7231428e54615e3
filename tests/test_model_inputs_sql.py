import pytest

from cardiolens.jobs import model_jobs as jobs
from cardiolens.jobs import model_sql as sql
from tests.helpers import assert_same_rows, duck

CASES = [
    (jobs.category_code_table, sql.CATEGORY_CODE_TABLE_SQL),
    (jobs.index_categories, sql.INDEX_CATEGORIES_SQL),
    (jobs.index_label, sql.INDEX_LABEL_SQL),
    (jobs.minmax_scale_numeric, sql.MINMAX_SCALE_NUMERIC_SQL),
    (jobs.assemble_feature_vectors, sql.ASSEMBLE_FEATURE_VECTORS_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, job, query):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), duck(folder), query)
