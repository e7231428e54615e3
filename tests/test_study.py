"""Laws of the study-level jobs on the sf0.01 tables."""

import pytest
from pyspark.sql import functions as F

from cardiolens import schema
from cardiolens.jobs import model_jobs
from cardiolens.jobs.common import cleaning
from cardiolens.operators import sampling
from cardiolens.operators.models import study_grid
from cardiolens.plans import study


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return cleaning(spark, sf001).cleaned


def test_heart_risk_study_laws(spark, sf001, clean):
    out = study.run_study(spark, clean)
    rows = out.summary.collect()
    assert len(rows) == 10
    balanced = sampling.oversample(clean, schema.LABEL, 42, [schema.KEY]).count()
    per_variant = {}
    for r in rows:
        assert 0 <= r.accuracy <= 1 and 0 <= r.auc <= 1
        per_variant.setdefault(r.variant, 0)
        per_variant[r.variant] += r.rows
    assert set(per_variant.values()) == {balanced}
    by = {(r.variant, r.split): r for r in rows}
    for split in ("train", "test"):
        assert by[("raw", split)].accuracy == pytest.approx(by[("scaled", split)].accuracy, abs=1e-3)
    assert by[("raw", "test")].auc > by[("pca_5", "test")].auc


def test_train_test_accuracy_auc(spark, sf001, clean):
    rows = {r.split: r for r in model_jobs.train_test_accuracy_auc(spark, sf001).collect()}
    assert set(rows) == {"train", "test"}
    assert rows["train"].rows + rows["test"].rows == clean.count()
    assert rows["test"].auc > 0.7


def test_compare_balancing_orders(spark, sf001, clean):
    rows = {r.balance_order: r for r in model_jobs.compare_balancing_orders(spark, sf001).collect()}
    assert abs(rows["before_split"].test_positive_share - 0.5) < 0.05
    yes_share = clean.where(F.col(schema.LABEL) == "Yes").count() / clean.count()
    assert abs(rows["after_split"].test_positive_share - yes_share) <= 0.02


def test_cross_validate_grid(spark, sf001):
    rows = model_jobs.cross_validate_grid(spark, sf001).collect()
    assert len(rows) == 18 and sum(r.best for r in rows) == 1
    grid = {(g.reg_param, g.elastic_net_param, g.max_iter) for g in study_grid()}
    assert {(r.reg_param, r.elastic_net_param, r.max_iter) for r in rows} == grid
    best = [r for r in rows if r.best][0]
    assert best.mean_accuracy == max(r.mean_accuracy for r in rows)
    by_reg = {}
    for r in rows:
        by_reg.setdefault(r.reg_param, set()).add(round(r.mean_accuracy, 12))
    assert by_reg[0.1] != by_reg[0.01]


def test_tune_logistic_variants(spark, sf001, clean):
    summary, grid = study.tune_variants(spark, clean)
    rows = {r.variant: r for r in summary.collect()}
    assert set(rows) == {"raw", "scaled", "pca_5", "pca_10", "pca_15"}
    points = {(g.reg_param, g.elastic_net_param, g.max_iter) for g in study_grid()}
    for r in rows.values():
        assert (r.reg_param, r.elastic_net_param, r.max_iter) in points
        assert 0 <= r.cv_accuracy <= 1 and 0 <= r.test_accuracy <= 1 and 0 <= r.test_auc <= 1
    assert rows["raw"].test_auc > 0.7
    assert grid.count() == 90 and grid.where("best").count() == 5
