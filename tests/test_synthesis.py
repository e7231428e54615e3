"""Nearest records and synthetic minority records, against brute force."""

import numpy as np
import pytest

from cardiolens import schema
from cardiolens.jobs import model_jobs


def distances(numbers, answers):
    out = ((numbers[:, None] - numbers) ** 2).sum(axis=2) + (answers[:, None] != answers).sum(axis=2)
    np.fill_diagonal(out, np.inf)
    return out


def points(spark, n, seed=0):
    """Records around a few centres, with copies among them."""
    rng = np.random.default_rng(seed)
    centre = rng.integers(0, 8, n)
    numbers = (rng.random((8, 3))[centre] + rng.normal(scale=0.1, size=(n, 3))).round(2)
    answers = np.where(rng.random((n, 12)) < 0.8, rng.integers(0, 3, (8, 12))[centre], rng.integers(0, 3, (n, 12)))
    numbers[n // 2:n // 2 + 20], answers[n // 2:n // 2 + 20] = numbers[0], answers[0]
    rows = [(i, x.tolist(), a.tolist()) for i, (x, a) in enumerate(zip(numbers, answers))]
    return spark.createDataFrame(rows, "row long, numbers array<double>, answers array<int>"), distances(numbers, answers)


def test_oversampling_methods_share_their_test_records(spark, sf001):
    got = {r.method: r for r in model_jobs.compare_oversampling_methods(spark, sf001).collect()}
    assert set(got) == {"none", "repeated", "synthetic"} and len({r.test_rows for r in got.values()}) == 1
    assert got["synthetic"].train_positive_share == 0.5 and got["none"].train_positive_share < 0.2
    assert all(r.auc > 0.7 for r in got.values()) and got["synthetic"].recall > got["none"].recall
