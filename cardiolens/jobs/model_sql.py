"""Reference SQL (DuckDB dialect) for the deterministic model-input jobs."""

from cardiolens import schema
from cardiolens.jobs.cleaning_sql import CLEAN_SURVEY_CTES

_CATS = schema.CATEGORICAL_FEATURES
_NUM = schema.NUMERIC_FEATURES

_LONG = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM s5 WHERE {c} IS NOT NULL" for c in _CATS
)

_CODES = (
    f"{CLEAN_SURVEY_CTES}, cnt AS (SELECT column_name, value, count(*) AS row_count FROM ({_LONG}) GROUP BY 1, 2), "
    "codes AS (SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, "
    "value COLLATE \"C\" ASC) - 1)::INTEGER AS code, row_count FROM cnt), "
    "spare AS (SELECT column_name, NULL::VARCHAR AS value, count(*)::INTEGER AS code, 0::BIGINT AS row_count "
    "FROM codes GROUP BY 1)"
)

CATEGORY_CODE_TABLE_SQL = f"WITH {_CODES} SELECT * FROM codes UNION ALL SELECT * FROM spare"

INDEX_CATEGORIES_SQL = f"WITH {_CODES} SELECT s5.response_id, " + ", ".join(
    f"coalesce((SELECT code FROM codes WHERE column_name = '{c}' AND value = s5.{c}), "
    f"(SELECT code FROM spare WHERE column_name = '{c}'))::DOUBLE AS {c}_index"
    for c in _CATS
) + " FROM s5"

INDEX_LABEL_SQL = (
    "WITH c AS (SELECT had_heart_attack AS v, count(*) AS n FROM survey_responses WHERE had_heart_attack IS NOT NULL "
    "GROUP BY 1), k AS (SELECT v, (row_number() OVER (ORDER BY n DESC, v COLLATE \"C\" ASC) - 1)::DOUBLE AS code FROM c) "
    "SELECT s.response_id, s.had_heart_attack, k.code AS label FROM survey_responses s JOIN k ON k.v = s.had_heart_attack"
)

MINMAX_SCALE_NUMERIC_SQL = (
    f"WITH {CLEAN_SURVEY_CTES}, m AS (SELECT "
    + ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _NUM)
    + " FROM s5) SELECT response_id, "
    + ", ".join(f"CASE WHEN hi_{c} = lo_{c} THEN 0.5 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS scaled_{c}"
                for c in _NUM)
    + " FROM s5, m"
)

ASSEMBLE_FEATURE_VECTORS_SQL = (
    f"WITH {_CODES}, i AS (SELECT s5.response_id, "
    + ", ".join(
        f"coalesce((SELECT code FROM codes WHERE column_name = '{c}' AND value = s5.{c}), "
        f"(SELECT code FROM spare WHERE column_name = '{c}'))::DOUBLE AS {c}_index"
        for c in _CATS)
    + " FROM s5) SELECT i.response_id, ["
    + ", ".join([f"i.{c}_index" for c in _CATS] + [f"s5.{c}" for c in _NUM])
    + "] AS features FROM i JOIN s5 USING (response_id)"
)
