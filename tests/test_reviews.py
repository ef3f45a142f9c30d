"""Signals judged and fitted by verdicts. All reviews here are made up for the tests."""

from __future__ import annotations

import datetime as dt

import fixture
import numpy as np
import pytest
from test_stored_results import scores

from ringwatch import schemas
from ringwatch.plans import reviews

DAY = dt.datetime(2026, 4, 1)


def verdicts(spark, rows):
    return spark.createDataFrame([(i, tx, DAY + dt.timedelta(days=d) if d is not None else None, v) for i, (tx, d, v) in enumerate(rows)], schemas.PAYMENT_REVIEWS)


def test_latest_verdict_counts(spark):
    found = reviews.payment_labels(
        verdicts(spark, [(1, 2, "legitimate"), (1, 1, "fraud"), (2, 1, "legitimate"), (2, 1, "Fraud "), (3, 1, "fraud"), (3, 2, "unclear"), (4, 1, "FRAUD"), (4, None, None), (4, 5, None), (5, None, "fraud")])
    )
    assert sorted(map(tuple, found.collect())) == [(1, 0), (2, 1), (4, 1)]


def test_precision_and_recall(spark):
    graph = fixture.payments(spark, [(1, "a", "b", 1, "PAYMENT", 1.0, 1.0), (2, "a", "c", 1, "PAYMENT", 1.0, 1.0), (3, "d", "e", 1, "PAYMENT", 1.0, 1.0)])
    labelled = reviews.labelled_accounts(graph, verdicts(spark, [(1, 1, "fraud"), (2, 1, "legitimate"), (99, 1, "fraud")]))
    assert sorted(map(tuple, labelled.collect())) == [("a", 1), ("b", 1), ("c", 0)]
    scored = scores(spark, {"a": ["drain"], "b": [], "c": ["drain", "cycles"], "d": ["drain"], "e": []})
    weights = spark.createDataFrame([(f.removesuffix("_flag"), f, 10, 1) for f in reviews.FLAG_COLUMNS], schemas.SIGNAL_WEIGHTS)
    got = {r.rule: tuple(r)[1:] for r in reviews.signal_precision(scored, labelled, weights).collect()}
    assert len(got) == 10
    assert got["drain"] == (3, 2, 1, 0.5, 0.5) and got["cycles"] == (1, 1, 0, 0.0, 0.0) and got["fan_in"] == (0, 0, 0, None, 0.0)
    assert got["score_above_0"] == (3, 2, 1, 0.5, 0.5) and got["score_above_10"] == (1, 1, 0, 0.0, 0.0)
    nobody = labelled.limit(0)
    assert {tuple(r)[4:] for r in reviews.signal_precision(scored, nobody, weights).collect()} == {(None, None)}
    fitted = {r.signal: r for r in reviews.fit_signal_weights(scored, labelled, weights).collect()}
    assert fitted["cycles"].fitted_weight < 0 == fitted["cycles"].points and fitted["fan_in"].fitted_weight == 0
    assert {r.points for r in reviews.fit_signal_weights(scored, labelled.where("fraud = 1"), weights).collect()} == {0.0}


def plain_descent(x, y, penalty):
    """The same minimum by many small gradient steps, one row per account."""
    w, b = np.zeros(x.shape[1]), 0.0
    for _ in range(60_000):
        wrong = 1 / (1 + np.exp(-(x @ w + b))) - y
        w, b = w - 0.5 * (x.T @ wrong / len(y) + 2 * penalty * w), b - 0.5 * wrong.mean()
    return w


@pytest.mark.parametrize("seed", [1, 2])
def test_fit_matches_plain_descent(seed):
    rng = np.random.default_rng(seed)
    x = (rng.random((400, 5)) < [0.5, 0.2, 0.1, 0.0, 1.0]).astype(float)
    y = (rng.random(400) < 1 / (1 + np.exp(2 - x @ [2.0, -1.0, 30.0, 0.0, 0.0]))).astype(float)
    patterns, at = np.unique(x, axis=0, return_inverse=True)
    fraud, every = np.bincount(at.ravel(), y), np.bincount(at.ravel())
    fitted = reviews.fitted_weights(patterns, every - fraud, fraud)
    assert fitted == pytest.approx(plain_descent(x, y, 0.001), rel=5e-3, abs=1e-4)
    assert fitted[3] == fitted[4] == 0
