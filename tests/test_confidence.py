"""Metric intervals against the exact metrics and a bootstrap over single reviews."""

from __future__ import annotations

import numpy as np
import pytest

from opinio.operators.confidence import METRICS, metric_intervals, metrics_of
from opinio.operators.evaluation import model_metrics

CONFUSION = "run_id string, model string, label double, prediction double, reviews long"
ROWS = [("a", "x", 0.0, 0.0, 300), ("a", "x", 0.0, 1.0, 40), ("a", "x", 1.0, 1.0, 90), ("a", "x", 1.0, 0.0, 25), ("a", "x", 2.0, 0.0, 30),
        ("a", "sure", 0.0, 0.0, 7), ("a", "sure", 1.0, 1.0, 3)]


def test_values_and_intervals(spark):
    confusion = spark.createDataFrame(ROWS, CONFUSION)
    got = {(r.model, r.metric): r for r in metric_intervals(confusion).collect()}
    again = {(r.model, r.metric): r for r in metric_intervals(confusion.repartition(3)).collect()}
    assert got == again and len(got) == 2 * len(METRICS)
    for row in model_metrics(confusion, digits=None).collect():
        assert all(got[row.model, m].value == pytest.approx(row[m], abs=1e-12) for m in METRICS)
    assert all(got["sure", m].lower == got["sure", m].value == got["sure", m].upper for m in METRICS)

    # Resampling the reviews one by one.
    own = [r for r in ROWS if r[1] == "x"]
    pairs = np.repeat(np.arange(len(own)), [r[4] for r in own])
    drawn = np.random.default_rng(1).choice(pairs, (4000, len(pairs)))
    counts = np.stack([(drawn == i).sum(1) for i in range(len(own))], 1)
    label, prediction = (np.array([r[i] for r in own]) for i in (2, 3))
    for metric, values in metrics_of(label, prediction, counts).items():
        low, high = np.quantile(values, [0.025, 0.975])
        assert abs(got["x", metric].lower - low) < 0.1 * (high - low) + 1 / len(pairs)
        assert abs(got["x", metric].upper - high) < 0.1 * (high - low) + 1 / len(pairs)


def test_no_scores(spark):
    assert metric_intervals(spark.createDataFrame([], CONFUSION)).count() == 0
