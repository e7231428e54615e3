"""Reference SQL (DuckDB dialect) for the jobs over stored model scores."""

_SCORED = "(SELECT * FROM risk_scores WHERE prediction IS NOT NULL AND score IS NOT NULL)"


def _auc_ctes(groups: str, source: str, name: str) -> str:
    """CTEs ending in ``name``: per group, positives, negatives and the exact AUC as a pair count
    (positives times negatives with lower scores, plus half the ties)."""
    return (
        f"c_{name} AS (SELECT {groups}, score, count(*) FILTER (WHERE label = 1.0) AS pos, "
        f"count(*) FILTER (WHERE label <> 1.0) AS neg FROM {source} GROUP BY ALL), "
        f"r_{name} AS (SELECT *, sum(neg) OVER (PARTITION BY {groups} ORDER BY score "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS below FROM c_{name}), "
        f"{name} AS (SELECT {groups}, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives, "
        f"CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (coalesce(below, 0) + neg / 2.0)) "
        f"/ (sum(pos) * sum(neg)) END AS auc FROM r_{name} GROUP BY {groups})"
    )


EXTRACT_SCORED_ROWS_SQL = (
    "SELECT response_id, variant, split, label, prediction, score AS probability FROM risk_scores WHERE prediction IS NOT NULL"
)

ACCURACY_BY_VARIANT_SQL = (
    f"SELECT variant, split, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS correct, "
    f"count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy FROM {_SCORED} GROUP BY 1, 2"
)

CONFUSION_MATRIX_SQL = (
    f"WITH g AS (SELECT DISTINCT variant, split FROM {_SCORED}), cells AS (SELECT * FROM g, "
    "(VALUES (0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)) v(label, prediction)) "
    f"SELECT cells.variant, cells.split, cells.label, cells.prediction, count(s.response_id) AS row_count FROM cells "
    f"LEFT JOIN {_SCORED} s ON s.variant = cells.variant AND s.split = cells.split AND s.label = cells.label "
    "AND s.prediction = cells.prediction GROUP BY ALL"
)

ROC_AUC_SQL = f"WITH {_auc_ctes('variant, split', _SCORED, 'a')} SELECT * FROM a"

ROC_CURVE_SQL = (
    f"WITH c AS (SELECT variant, split, score, count(*) FILTER (WHERE label = 1.0) AS pos, "
    f"count(*) FILTER (WHERE label <> 1.0) AS neg FROM {_SCORED} GROUP BY ALL), "
    "t AS (SELECT variant, split, sum(pos) AS p, sum(neg) AS n FROM c GROUP BY ALL HAVING sum(pos) > 0 AND sum(neg) > 0), "
    "pts AS (SELECT c.variant, c.split, row_number() OVER w AS point_no, score AS threshold, "
    "sum(neg) OVER w / t.n AS fpr, sum(pos) OVER w / t.p AS tpr FROM c JOIN t USING (variant, split) "
    "WINDOW w AS (PARTITION BY c.variant, c.split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) "
    "SELECT variant, split, point_no::INTEGER, threshold, fpr, tpr FROM pts "
    "UNION ALL SELECT variant, split, 0, NULL, 0.0, 0.0 FROM t"
)

ROC_CURVE_THINNED_SQL = (
    f"WITH c AS (SELECT variant, split, score, count(*) FILTER (WHERE label = 1.0) AS pos, "
    f"count(*) FILTER (WHERE label <> 1.0) AS neg FROM {_SCORED} GROUP BY ALL), "
    "t AS (SELECT variant, split, sum(pos) AS p, sum(neg) AS n FROM c GROUP BY ALL HAVING sum(pos) > 0 AND sum(neg) > 0), "
    "pts AS (SELECT c.variant, c.split, row_number() OVER w AS point_no, score AS threshold, "
    "sum(neg) OVER w AS fp, sum(pos) OVER w AS tp, t.n, t.p FROM c JOIN t USING (variant, split) "
    "WINDOW w AS (PARTITION BY c.variant, c.split ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) "
    "UNION ALL SELECT variant, split, 0, NULL, 0, 0, n, p FROM t), "
    "nb AS (SELECT *, lag(fp) OVER o AS fp0, lead(fp) OVER o AS fp2, lag(tp) OVER o AS tp0, lead(tp) OVER o AS tp2 "
    "FROM pts WINDOW o AS (PARTITION BY variant, split ORDER BY point_no)) "
    "SELECT variant, split, (row_number() OVER (PARTITION BY variant, split ORDER BY point_no) - 1)::INTEGER AS point_no, "
    "threshold, fp / n AS fpr, tp / p AS tpr FROM nb WHERE fp0 IS NULL OR fp2 IS NULL "
    "OR fp2 - 2 * fp + fp0 <> 0 OR tp2 - 2 * tp + tp0 <> 0"
)

EVALUATE_SCORED_VARIANTS_SQL = (
    f"WITH {_auc_ctes('variant, split', _SCORED, 'a')} "
    "SELECT m.variant, m.split, m.n, m.accuracy, a.auc, m.tn, m.fp, m.fn, m.tp FROM a JOIN "
    "(SELECT variant, split, count(*) AS n, count(*) FILTER (WHERE prediction = label) / count(*) AS accuracy, "
    "count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn, "
    "count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS fp, "
    "count(*) FILTER (WHERE label = 1.0 AND prediction = 0.0) AS fn, "
    "count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp "
    f"FROM {_SCORED} GROUP BY 1, 2) m USING (variant, split)"
)

_TEST_WITH_STATE = (
    f"(SELECT s.*, st.state FROM {_SCORED} s JOIN (SELECT DISTINCT response_id, state FROM survey_responses) st "
    "USING (response_id) WHERE s.split = 'test')"
)

AUC_BY_STATE_SQL = f"WITH {_auc_ctes('variant, state', _TEST_WITH_STATE, 'a')} SELECT * FROM a"

_WITH_MONTH = (
    f"(SELECT s.*, m.interview_month FROM {_SCORED} s JOIN (SELECT DISTINCT response_id, "
    "date_trunc('month', interview_date)::DATE AS interview_month FROM survey_responses) m USING (response_id) WHERE NOT isnan(s.score))"
)

MODEL_DRIFT_BY_MONTH_SQL = (
    f"WITH {_auc_ctes('variant, split, interview_month', _WITH_MONTH, 'a')} "
    "SELECT variant, split, interview_month, m.row_count, a.auc, m.mean_score, m.observed_share FROM a JOIN ("
    "SELECT variant, split, interview_month, count(*) AS row_count, avg(score) AS mean_score, "
    f"avg((label = 1.0)::INT) AS observed_share FROM {_WITH_MONTH} GROUP BY 1, 2, 3) m USING (variant, split, interview_month)"
)

# Every positive is compared with every negative of a pair of variants.
COMPARE_VARIANT_AUCS_SQL = f"""
WITH r AS (SELECT DISTINCT split, variant, response_id, label, score FROM {_SCORED} WHERE NOT isnan(score)),
p AS (SELECT a.split, a.variant AS va, b.variant AS vb, a.response_id, a.label, a.score AS sa, b.score AS sb
      FROM r a JOIN r b ON a.split = b.split AND a.response_id = b.response_id AND a.variant < b.variant),
g AS (SELECT split, va, vb, count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label <> 1) AS negatives FROM p GROUP BY ALL),
w AS (SELECT x.split, x.va, x.vb, x.response_id AS i, y.response_id AS j,
      CASE WHEN x.sa > y.sa THEN 1.0 WHEN x.sa = y.sa THEN 0.5 ELSE 0.0 END AS a,
      CASE WHEN x.sb > y.sb THEN 1.0 WHEN x.sb = y.sb THEN 0.5 ELSE 0.0 END AS b
      FROM p x JOIN p y ON x.split = y.split AND x.va = y.va AND x.vb = y.vb AND x.label = 1 AND y.label <> 1),
u AS (SELECT split, va, vb, i, avg(a) AS a, avg(b) AS b FROM w GROUP BY ALL),
v AS (SELECT split, va, vb, j, avg(a) AS a, avg(b) AS b FROM w GROUP BY ALL),
us AS (SELECT split, va, vb, avg(a) AS auc_a, avg(b) AS auc_b, var_samp(a - b) AS su FROM u GROUP BY ALL),
vs AS (SELECT split, va, vb, var_samp(a - b) AS sv FROM v GROUP BY ALL),
f AS (SELECT g.*, auc_a, auc_b, auc_a - auc_b AS difference, sqrt(su / positives + sv / negatives) AS standard_error
      FROM g LEFT JOIN us USING (split, va, vb) LEFT JOIN vs USING (split, va, vb))
SELECT *, CASE WHEN standard_error > 0 THEN difference / standard_error END AS z FROM f"""
