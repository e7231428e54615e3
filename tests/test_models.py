"""Fits, codes, scaling and components checked against NumPy and hand-computed cases."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiolens import schema
from cardiolens.jobs import model_jobs as jobs
from cardiolens.operators import features, models
from cardiolens.operators.models import Recipe, Settings, fit_variant
from cardiolens.plans import study


def _newton(x, y, iters=50):
    """Unpenalised logistic regression with intercept by Newton's method (least-squares steps)."""
    X = np.hstack([np.ones((x.shape[0], 1)), x])
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        grad = X.T @ (y - p)
        hess = (X * (p * (1 - p))[:, None]).T @ X
        step = np.linalg.lstsq(hess, grad, rcond=None)[0]
        b = b + step
        if np.max(np.abs(step)) < 1e-12:
            break
    return b


@pytest.fixture(scope="module")
def coded(spark, sf001):
    data, _ = jobs._coded_clean(spark, sf001)
    return data.select(study.LABEL_COL, *schema.CODE_COLUMNS, *schema.NUMERIC_FEATURES).toPandas()


def _close(a, b):
    return abs(a - b) <= max(1e-4, 1e-3 * abs(b))


def test_raw_fit_matches_newton(spark, sf001, coded):
    got = {r.term: r.coefficient for r in jobs.fit_raw_variant(spark, sf001).collect()}
    x = coded[list(schema.CODE_COLUMNS) + list(schema.NUMERIC_FEATURES)].to_numpy(float)
    want = _newton(x, coded[study.LABEL_COL].to_numpy(float))
    names = ["intercept"] + list(schema.CODE_COLUMNS) + list(schema.NUMERIC_FEATURES)
    bad = [(n, got[n], w) for n, w in zip(names, want) if not _close(got[n], w)]
    assert not bad, bad[:5]


def test_scaled_fit_law(spark, sf001):
    raw = {r.term: r.coefficient for r in jobs.fit_raw_variant(spark, sf001).collect()}
    scaled = {r.term: r.coefficient for r in jobs.fit_scaled_variant(spark, sf001).collect()}
    clean = jobs._clean(spark, sf001)
    scaler = features.fit_minmax(clean, schema.NUMERIC_FEATURES)
    for c in schema.NUMERIC_FEATURES:
        assert _close(scaled[f"scaled_{c}"], raw[c] * scaler.span(c))
    for c in schema.CODE_COLUMNS:
        assert _close(scaled[c], raw[c])


def test_components_match_eigh(spark, sf001):
    rows = jobs._scaled_vector_rows(spark, sf001).select(*jobs.SCALED_VECTOR).toPandas().to_numpy(float)
    cov = np.cov(rows, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    ratios = {r.principal_component: r.explained_variance_ratio for r in jobs.pca_variance_scaled(spark, sf001).collect()}
    for i in range(33):
        assert abs(ratios[f"PC{i + 1}"] - vals[i] / vals.sum()) < 1e-9
    loads = {(r.principal_component, r.feature): r.loading for r in jobs.pca_components(spark, sf001).collect()}
    assert len(loads) == 495
    for i in range(15):
        distinct = all(abs(vals[i] - vals[j]) > 1e-9 for j in range(33) if j != i)
        if not distinct:
            continue
        v = vecs[:, i]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        got = np.array([loads[(f"PC{i + 1}", f)] for f in jobs.SCALED_VECTOR])
        assert np.max(np.abs(got - v)) < 1e-6


def test_projection_extends_and_is_uncentred(spark, sf001):
    rows = jobs._scaled_vector_rows(spark, sf001)
    comps = features.fit_components(rows, jobs.SCALED_VECTOR)
    out = rows.select(*jobs.SCALED_VECTOR, F.array(*comps.projection(5)).alias("p5"),
                      F.array(*comps.projection(10)).alias("p10")).limit(50).collect()
    for r in out:
        x = np.array([r[c] for c in jobs.SCALED_VECTOR])
        assert np.allclose(r.p5, comps.loadings[:5] @ x)
        assert list(r.p10[:5]) == list(r.p5)


def test_saturated_model(spark):
    rows = [(0.0, 1.0)] + [(0.0, 0.0)] * 3 + [(1.0, 1.0)] * 3 + [(1.0, 0.0)]
    df = spark.createDataFrame(rows, "x double, label double")
    m = fit_variant(df, Recipe("raw", ("x",), ()), Settings(max_iter=1000, tol=1e-12))
    terms = {t: c for _, t, c in m.coefficient_rows()}
    assert terms["intercept"] == pytest.approx(math.log(1 / 3), abs=1e-5)
    assert terms["x"] == pytest.approx(math.log(9), abs=1e-5)


def test_minmax_hand_case(spark):
    fit = spark.createDataFrame([(1.0, 0.0), (1.0, 10.0)], "a double, b double")
    scaler = features.fit_minmax(fit, ["a", "b"])
    r = spark.createDataFrame([(7.0, 20.0)], "a double, b double").select(*scaler.expressions()).first()
    assert (r.scaled_a, r.scaled_b) == (0.5, 2.0)


def test_codes_hand_case(spark):
    fit = spark.createDataFrame([("b",), ("a",), ("c",), ("c",), (None,)], "v string")
    book = features.fit_codes(fit, ["v"])
    assert book.labels == [["c", "a", "b"]]
    apply = spark.createDataFrame([("zz",), (None,), ("a",)], "v string")
    assert [r.v_index for r in book.apply(apply).collect()] == [3.0, 3.0, 1.0]
    table = {(r.value, r.code, r.row_count) for r in features.code_table(fit, ["v"]).collect()}
    assert table == {("c", 0, 2), ("a", 1, 1), ("b", 2, 1), (None, 3, 0)}


@pytest.mark.parametrize("yes,code", [(4, 1.0), (5, 1.0), (6, 0.0)])
def test_label_codes_by_frequency(spark, yes, code):
    df = spark.createDataFrame([("No",)] * 5 + [("Yes",)] * yes + [(None,)], "y string")
    out = features.index_by_frequency(df, "y", "label")
    assert out.count() == 5 + yes
    assert {r.label for r in out.where("y = 'Yes'").collect()} == {code}


def test_feature_vectors(spark, sf001):
    out = jobs.assemble_feature_vectors(spark, sf001)
    codes = jobs.index_categories(spark, sf001)
    clean = jobs._clean(spark, sf001)
    joined = out.join(codes, "response_id").join(clean, "response_id").limit(200).collect()
    for r in joined:
        assert len(r.features) == 33
        assert list(r.features) == [r[c] for c in schema.CODE_COLUMNS] + [r[c] for c in schema.NUMERIC_FEATURES]


def test_encoded_intake_codes_in_range(spark, sf001):
    out = jobs.encode_new_responses(spark, sf001)
    sizes = {r.column_name: r.code for r in jobs.category_code_table(spark, sf001).where("value IS NULL").collect()}
    agg = out.agg(*[F.max(f"{c}_index").alias(c) for c in schema.CATEGORICAL_FEATURES]).first()
    for c in schema.CATEGORICAL_FEATURES:
        assert agg[c] <= sizes[c]


def test_predictions_follow_threshold(spark, sf001):
    out = jobs.predict_heart_attack(spark, sf001)
    bad = out.where("(probability > 0.5 AND prediction <> 1.0) OR (probability <= 0.5 AND prediction <> 0.0)")
    assert bad.count() == 0


def test_large_parts_are_dealt_out_before_a_fit(spark, monkeypatch):
    monkeypatch.setattr(models, "PART_ROWS", 100)
    rows = spark.range(0, 1000, 1, 2)
    dealt = models.in_small_parts(rows)
    assert dealt.rdd.getNumPartitions() == 10 and dealt.exceptAll(rows).count() == 0 and dealt.count() == 1000
    assert models.in_small_parts(spark.range(0, 100, 1, 2)).rdd.getNumPartitions() == 2
