"""Reference SQL (DuckDB dialect) for the profiling jobs."""

from cardiolens import schema
from cardiolens.jobs.cleaning_sql import CLEAN_SURVEY_CTES, COMPLETE_CONDITION

_FEATURES = schema.NUMERIC_FEATURES
_FIELDS = schema.NUMERIC_FIELDS


def _unpivot(source: str, columns: list[str], ids: str = "") -> str:
    lead = f"{ids}, " if ids else ""
    return " UNION ALL ".join(
        f"SELECT {lead}'{c}' AS column_name, {c} AS value FROM {source} WHERE {c} IS NOT NULL AND NOT isnan({c})"
        for c in columns
    )


NULL_SHARE_BY_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE isnan({c})) AS nan_count, " if c in _FIELDS else "0::BIGINT AS nan_count, ")
    + "(count(*) FILTER (WHERE " + c + " IS NULL) + "
    + (f"count(*) FILTER (WHERE isnan({c}))" if c in _FIELDS else "0")
    + ") / count(*)::DOUBLE AS missing_share FROM survey_responses"
    for c in schema.SURVEY_COLUMNS
)

NUMERIC_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(x) AS n, count(*) - count(x) AS null_or_nan, avg(x) AS mean, "
    f"stddev_samp(x) AS sd, min(x) AS min_value, max(x) AS max_value FROM "
    f"(SELECT CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS x FROM survey_responses)"
    for c in _FIELDS
)

NUMERIC_QUARTILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS n, max(x) FILTER (WHERE rn = ceil(0.25 * m)) AS q1, "
    f"max(x) FILTER (WHERE rn = ceil(0.75 * m)) AS q3 FROM (SELECT {c} AS x, row_number() OVER (ORDER BY {c}) AS rn, "
    f"count(*) OVER () AS m FROM survey_responses WHERE {c} IS NOT NULL AND NOT isnan({c}))"
    for c in _FIELDS
)

CLASS_DISTRIBUTION_SQL = (
    f"WITH {CLEAN_SURVEY_CTES} SELECT had_heart_attack AS label, count(*) AS row_count, "
    "count(*) / sum(count(*)) OVER () AS share FROM s5 GROUP BY 1"
)

IMBALANCE_RATIO_SQL = (
    f"WITH {CLEAN_SURVEY_CTES}, c AS (SELECT had_heart_attack AS label, count(*) AS n FROM s5 "
    "WHERE had_heart_attack IS NOT NULL GROUP BY 1), "
    "mj AS (SELECT * FROM c ORDER BY n DESC, label ASC LIMIT 1), "
    "mn AS (SELECT * FROM c ORDER BY n ASC, label DESC LIMIT 1) "
    "SELECT mj.label AS majority_label, mn.label AS minority_label, mj.n AS majority_count, "
    "mn.n AS minority_count, mj.n / mn.n AS ratio, mj.n // mn.n AS quotient, mj.n % mn.n AS remainder "
    "FROM mj, mn WHERE (SELECT count(*) FROM c) >= 2"
)

MINORITY_CLASS_ROWS_SQL = (
    f"WITH {CLEAN_SURVEY_CTES}, c AS (SELECT had_heart_attack AS label, count(*) AS n FROM s5 "
    "WHERE had_heart_attack IS NOT NULL GROUP BY 1), "
    "mn AS (SELECT label FROM c ORDER BY n ASC, label DESC LIMIT 1) "
    "SELECT s5.*, CASE WHEN s5.had_heart_attack = (SELECT label FROM mn) THEN 'minority' ELSE 'majority' END AS role "
    "FROM s5"
)

NUMERIC_CORRELATIONS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN count(*) >= 2 AND stddev_samp({a}) > 0 "
    f"AND stddev_samp({b}) > 0 THEN " + ("1.0" if a == b else f"greatest(-1.0, least(1.0, covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b}))))")
    + f" END AS correlation FROM survey_responses WHERE {COMPLETE_CONDITION}"
    for a in _FIELDS for b in _FIELDS
)

_BEFORE_FILTER_VALUES = f"vals AS ({_unpivot('s0', _FEATURES)})"

NUMERIC_HISTOGRAMS_SQL = (
    f"WITH {CLEAN_SURVEY_CTES}, {_BEFORE_FILTER_VALUES}, "
    "st AS (SELECT column_name, count(*) AS n, min(value) AS a, max(value) AS b, "
    "quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM vals GROUP BY 1), "
    "p AS (SELECT column_name, CASE WHEN b = a THEN a - 0.5 ELSE a END AS lo0, "
    "CASE WHEN b = a THEN a + 0.5 ELSE b END AS hi0, "
    "CASE WHEN b = a THEN 1 ELSE greatest(1, ceil((b - a) / least((b - a) / (log2(n) + 1.0), "
    "greatest(2.0 * (q3 - q1) * pow(n, -1.0 / 3.0), (b - a) / sqrt(n) / 2.0))))::INTEGER END AS k FROM st), "
    "bins AS (SELECT column_name, lo0, hi0, k, i, lo0 + i * ((hi0 - lo0) / k) AS lo, "
    "CASE WHEN i + 1 >= k THEN hi0 ELSE lo0 + (i + 1) * ((hi0 - lo0) / k) END AS hi "
    "FROM p, LATERAL (SELECT unnest(range(p.k)) AS i)) "
    "SELECT bins.column_name, (i + 1)::INTEGER AS bin, lo, hi, count(vals.value) AS row_count FROM bins "
    "LEFT JOIN vals ON vals.column_name = bins.column_name AND vals.value >= lo "
    "AND (vals.value < hi OR (i = k - 1 AND vals.value <= hi)) GROUP BY ALL"
)

KERNEL_DENSITY_CURVES_SQL = (
    f"WITH {CLEAN_SURVEY_CTES}, {_BEFORE_FILTER_VALUES}, "
    "st AS (SELECT column_name, count(*) AS n, min(value) AS a, max(value) AS b, "
    "stddev_samp(value) * pow(count(*), -0.2) AS h FROM vals GROUP BY 1), "
    "pts AS (SELECT column_name, n, a, b, h, i, a + i * (b - a) / 199.0 AS x FROM st, "
    "LATERAL (SELECT unnest(range(200)) AS i)) "
    "SELECT pts.column_name, i::INTEGER AS point_no, x, CASE WHEN h > 0 AND n >= 2 THEN "
    "sum(exp(-0.5 * ((x - value) / h) * ((x - value) / h))) / (n * h * sqrt(2 * pi())) END AS density "
    "FROM pts JOIN vals ON vals.column_name = pts.column_name GROUP BY pts.column_name, i, x, n, h"
)

_BOX = (
    "st AS (SELECT column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1, "
    "quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM vals GROUP BY 1), "
    "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM st)"
)

BOXPLOT_SUMMARY_SQL = (
    f"WITH {CLEAN_SURVEY_CTES}, {_BEFORE_FILTER_VALUES}, {_BOX} "
    "SELECT f.column_name, f.n, q1, median, q3, min(value) FILTER (WHERE value >= lo) AS whisker_low, "
    "max(value) FILTER (WHERE value <= hi) AS whisker_high, "
    "count(*) FILTER (WHERE value < lo OR value > hi) AS flier_count "
    "FROM f JOIN vals ON vals.column_name = f.column_name GROUP BY f.column_name, f.n, q1, median, q3"
)

BOXPLOT_FLIERS_SQL = (
    f"WITH {CLEAN_SURVEY_CTES}, vals AS ({_unpivot('s0', _FEATURES, 'response_id')}), {_BOX} "
    "SELECT response_id, f.column_name, value, CASE WHEN value < lo THEN 'low' ELSE 'high' END AS side "
    "FROM f JOIN vals ON vals.column_name = f.column_name WHERE value < lo OR value > hi"
)

OUTLIER_SHARE_BY_COLUMN_SQL = (
    f"WITH {CLEAN_SURVEY_CTES}, {_BEFORE_FILTER_VALUES}, "
    "r AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY value) AS rn, "
    "count(*) OVER (PARTITION BY column_name) AS n FROM vals), "
    "q AS (SELECT column_name, max(n) AS n, max(value) FILTER (WHERE rn = ceil(0.25 * n)) AS q1, "
    "max(value) FILTER (WHERE rn = ceil(0.75 * n)) AS q3 FROM r GROUP BY 1), "
    "f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q) "
    "SELECT f.column_name, f.n, q1, q3, lower, upper, count(*) FILTER (WHERE value < lower) AS below, "
    "count(*) FILTER (WHERE value > upper) AS above, "
    "(count(*) FILTER (WHERE value < lower) + count(*) FILTER (WHERE value > upper)) / f.n AS share "
    "FROM f JOIN vals ON vals.column_name = f.column_name GROUP BY f.column_name, f.n, q1, q3, lower, upper"
)

YES_RATE_BY_CATEGORY_SQL = f"WITH {CLEAN_SURVEY_CTES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows, "
    f"count(*) FILTER (WHERE had_heart_attack = 'Yes') AS yes_count, "
    f"count(*) FILTER (WHERE had_heart_attack = 'Yes') / count(*) AS yes_rate FROM s5 GROUP BY {c}"
    for c in schema.CATEGORICAL_FEATURES
)

PREVALENCE_BY_AGE_SEX_SQL = (
    f"WITH {CLEAN_SURVEY_CTES} SELECT age_category, sex, count(*) AS rows, "
    "count(*) FILTER (WHERE had_heart_attack = 'Yes') AS yes_count, "
    "count(*) FILTER (WHERE had_heart_attack = 'Yes') / count(*) AS yes_rate FROM s5 GROUP BY 1, 2"
)

NUMERIC_LABEL_CORRELATION_SQL = f"WITH {CLEAN_SURVEY_CTES}, y AS (SELECT *, CASE WHEN had_heart_attack = 'Yes' THEN 1.0 ELSE 0.0 END AS yy FROM s5) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN stddev_samp({c}) > 0 AND stddev_samp(yy) > 0 THEN "
    f"greatest(-1.0, least(1.0, covar_samp({c}, yy) / (stddev_samp({c}) * stddev_samp(yy)))) END AS correlation, "
    f"avg({c}) FILTER (WHERE yy = 1.0) AS mean_yes, avg({c}) FILTER (WHERE yy = 0.0) AS mean_no FROM y"
    for c in _FEATURES
)

PREVALENCE_BY_STATE_SQL = (
    "WITH r AS (SELECT DISTINCT response_id, state, had_heart_attack FROM survey_responses), "
    "s AS (SELECT state, count(*) AS respondents, count(had_heart_attack) AS labelled, "
    "count(*) FILTER (WHERE had_heart_attack = 'Yes') AS yes_count FROM r GROUP BY 1) "
    "SELECT j.region, j.state, coalesce(respondents, 0) AS respondents, coalesce(labelled, 0) AS labelled, "
    "coalesce(yes_count, 0) AS yes_count, CASE WHEN labelled > 0 THEN yes_count / labelled END AS yes_share, "
    "j.target_interviews, coalesce(respondents, 0) / j.target_interviews AS coverage "
    "FROM jurisdictions j LEFT JOIN s ON s.state = j.state"
)

_ANSWERS = [c for c in schema.CATEGORICAL_FEATURES if c not in ("age_category", "sex")]

ADJUSTED_ODDS_RATIOS_SQL = f"""
WITH {CLEAN_SURVEY_CTES},
l AS (SELECT column_name, value, age_category, sex, had_heart_attack = 'Yes' AS y FROM (
      UNPIVOT s5 ON {", ".join(_ANSWERS)} INTO NAME column_name VALUE value)),
v AS (SELECT DISTINCT column_name, value FROM l),
k AS (SELECT v.column_name, v.value, age_category, sex, count(*) AS n,
      count(*) FILTER (WHERE l.value = v.value AND y) AS a, count(*) FILTER (WHERE l.value = v.value AND NOT y) AS b,
      count(*) FILTER (WHERE l.value <> v.value AND y) AS c, count(*) FILTER (WHERE l.value <> v.value AND NOT y) AS d
      FROM v JOIN l USING (column_name) GROUP BY ALL),
t AS (SELECT column_name, value, sum(a) AS a, sum(b) AS b, sum(c) AS c, sum(d) AS d, sum(a * d / n) AS r, sum(b * c / n) AS s,
      sum((a + d) / n * (a * d / n)) AS pr, sum((a + d) / n * (b * c / n) + (b + c) / n * (a * d / n)) AS m,
      sum((b + c) / n * (b * c / n)) AS qs FROM k GROUP BY ALL),
z AS (SELECT *, CASE WHEN s > 0 THEN r / s END AS ratio,
      CASE WHEN r > 0 AND s > 0 THEN 1.96 * sqrt(pr / (2 * r * r) + m / (2 * r * s) + qs / (2 * s * s)) END AS e FROM t)
SELECT column_name, value, a + b AS exposed, a AS exposed_cases, CASE WHEN b * c > 0 THEN a * d / (b * c) END AS crude_ratio,
       ratio AS adjusted_ratio, ratio * exp(-e) AS low, ratio * exp(e) AS high FROM z"""
