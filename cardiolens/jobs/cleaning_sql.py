"""Reference SQL (DuckDB dialect) for the cleaning jobs, over views named after the tables.

Each constant states in plain SQL what its job returns; tests run both and compare.
"""

from cardiolens import schema

_TEXT = [c for c in schema.ANSWER_FIELDS if c not in schema.NUMERIC_FIELDS]

_COMPLETE = " AND ".join(
    [f"{c} IS NOT NULL" for c in schema.SURVEY_COLUMNS] + [f"NOT isnan({c})" for c in schema.NUMERIC_FIELDS]
)


def _recoded(source: str) -> str:
    """SELECT over ``source`` with every text column rewritten by the recode_rules table."""
    cols, joins = [], []
    for i, c in enumerate(schema.SURVEY_COLUMNS):
        if c in _TEXT:
            cols.append(f"coalesce(r{i}.clean_value, s.{c}) AS {c}")
            joins.append(
                f"LEFT JOIN (SELECT raw_value, min_by(clean_value, rule_id) AS clean_value FROM recode_rules "
                f"WHERE column_name = '{c}' GROUP BY raw_value) r{i} ON r{i}.raw_value = s.{c}"
            )
        else:
            cols.append(f"s.{c}")
    return f"SELECT {', '.join(cols)} FROM {source} s {' '.join(joins)}"


def _quartile_fence(table: str, column: str) -> str:
    return (
        f"(SELECT max(CASE WHEN rn = ceil(0.25 * n) THEN x END) AS q1, "
        f"max(CASE WHEN rn = ceil(0.75 * n) THEN x END) AS q3 FROM "
        f"(SELECT {column} AS x, row_number() OVER (ORDER BY {column}) AS rn, count(*) OVER () AS n FROM {table}))"
    )


def _sequential_filter(source: str, columns: list[str]) -> str:
    """CTE chain s0 .. sN applying the sequential exact-quartile fences to ``source``."""
    parts = [f"s0 AS (SELECT * FROM {source})"]
    for i, c in enumerate(columns, start=1):
        parts.append(f"f{i} AS {_quartile_fence(f's{i - 1}', c)}")
        parts.append(
            f"s{i} AS (SELECT s{i - 1}.* FROM s{i - 1}, f{i} WHERE {c} BETWEEN "
            f"f{i}.q1 - 1.5 * (f{i}.q3 - f{i}.q1) AND f{i}.q3 + 1.5 * (f{i}.q3 - f{i}.q1))"
        )
    return ", ".join(parts)


_KEPT = [c for c in schema.SURVEY_COLUMNS if c not in schema.UNUSED_FIELDS]

DROP_INCOMPLETE_RESPONSES_SQL = f"SELECT * FROM survey_responses WHERE {_COMPLETE}"

RECODE_ANSWERS_SQL = _recoded("survey_responses")

DROP_UNUSED_QUESTIONS_SQL = f"SELECT {', '.join(_KEPT)} FROM survey_responses"

DROP_DUPLICATE_RESPONSES_SQL = "SELECT DISTINCT * FROM survey_responses"

_DEDUPED = (
    f"(SELECT DISTINCT {', '.join(_KEPT)} FROM ({_recoded(f'(SELECT * FROM survey_responses WHERE {_COMPLETE})')}))"
)

IQR_OUTLIER_FILTER_SQL = (
    f"WITH {_sequential_filter(f'({DROP_INCOMPLETE_RESPONSES_SQL})', schema.NUMERIC_FEATURES)} "
    f"SELECT * FROM s{len(schema.NUMERIC_FEATURES)}"
)

CLEAN_SURVEY_SQL = (
    f"WITH {_sequential_filter(_DEDUPED, schema.NUMERIC_FEATURES)} "
    f"SELECT * FROM s{len(schema.NUMERIC_FEATURES)}"
)

CLEAN_STAGE_COUNTS_SQL = (
    f"WITH {_sequential_filter(_DEDUPED, schema.NUMERIC_FEATURES)} "
    "SELECT 1::INTEGER AS stage_no, 'read' AS stage, (SELECT count(*) FROM survey_responses) AS row_count, 43::INTEGER AS column_count "
    f"UNION ALL SELECT 2, 'drop_nulls', (SELECT count(*) FROM survey_responses WHERE {_COMPLETE}), 43 "
    "UNION ALL SELECT 3, 'recode_drop_dedupe', (SELECT count(*) FROM s0), 37 "
    f"UNION ALL SELECT 4, 'outliers', (SELECT count(*) FROM s{len(schema.NUMERIC_FEATURES)}), 37"
)

# Reusable pieces for other reference queries: "WITH {CLEAN_SURVEY_CTES}, ..." gives s0 (the
# deduplicated rows before the outlier filter) and s5 (the cleaned rows).
CLEAN_SURVEY_CTES = _sequential_filter(_DEDUPED, schema.NUMERIC_FEATURES)
COMPLETE_CONDITION = _COMPLETE
