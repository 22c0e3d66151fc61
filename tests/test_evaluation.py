"""Metrics from the confusion table against MLlib's evaluators, and winner ties."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from opinio.operators import evaluation as ev

# Ten made-up predictions in which class 2 is never predicted.
CELLS = [(0, 0, 4), (0, 1, 1), (1, 0, 1), (1, 1, 2), (2, 0, 1), (2, 1, 1)]


def _predictions(spark, model="m"):
    rows = [(model, f"r{i}-{j}-{k}", float(i), float(j))
            for i, j, n in CELLS for k in range(n)]
    return spark.createDataFrame(rows, "model string, review_id string, label double, prediction double")


def test_metrics_match_mllib(spark):
    preds = _predictions(spark)
    got = ev.model_metrics(ev.confusion_table(preds, ("model",)), ("model",), digits=None).first()
    mc = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction")
    assert got.accuracy == pytest.approx(mc.setMetricName("accuracy").evaluate(preds))
    assert got.f1 == pytest.approx(mc.setMetricName("f1").evaluate(preds))
    assert got.recall == pytest.approx(mc.setMetricName("weightedRecall").evaluate(preds))
    assert got.precision == pytest.approx(mc.setMetricName("weightedPrecision").evaluate(preds))
    rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse")
    assert got.rmse == pytest.approx(rmse.evaluate(preds))
    assert (got.accuracy, round(got.f1, 6), round(got.precision, 6), round(got.rmse, 6)) == (
        0.6, 0.535065, 0.483333, 0.83666)


def test_per_class_metrics_zero_denominator(spark):
    preds = _predictions(spark)
    per = {r.label: r for r in ev.per_class_metrics(ev.confusion_table(preds, ("model",)),
                                                    ("model",)).collect()}
    assert per[2.0].predicted == 0 and per[2.0].precision == 0.0 and per[2.0].recall == 0.0
    assert per[0.0].sentiment == "positive" and per[0.0].support == 5 and per[0.0].correct == 4


def test_rounded_accuracy_tie_goes_to_earlier_model(spark):
    metrics = spark.createDataFrame(
        [("run", "Decision Tree", 0.8844), ("run", "Logistic Regression", 0.8841),
         ("run", "Random Forest", 0.5)], "run_id string, model string, acc double"
    ).select("run_id", "model", F.round("acc", 3).alias("accuracy"))
    ranked = {r.model: (r.rank, r.best) for r in ev.rank_models(metrics).collect()}
    assert ranked["Logistic Regression"] == (1, True)
    assert ranked["Decision Tree"] == (2, False)


def test_score_copies_count_once(spark, sf001):
    from opinio.plans import scores
    from opinio.sources.tables import model_scores

    distinct = model_scores(spark, sf001).select("run_id", "model", "review_id").distinct().count()
    total = scores.confusion_matrix(spark, sf001).agg(F.sum("reviews")).first()[0]
    assert total == distinct
    m = scores.model_metrics(spark, sf001)
    assert m.where(F.col("recall") != F.col("accuracy")).count() == 0
    best = scores.best_model(spark, sf001).groupBy("run_id").agg(F.count_if("best").alias("n"))
    assert {r.n for r in best.collect()} == {1}
