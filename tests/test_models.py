"""Training on a separable corpus, saving the winner and scoring raw text."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from opinio.operators import models as mdl
from opinio.operators.prepare import prepare
from opinio.plans import training
from opinio.plans.training import train_models

# A made-up corpus whose class is given by its words.
PHRASES = {0: ("great tasty friendly", 5.0), 1: ("okay average plain", 3.0),
           2: ("awful rude cold", 1.0)}


@pytest.fixture(scope="module")
def trained(spark, tmp_path_factory):
    rows = [(str(i), "u", PHRASES[i % 3][1], f"{PHRASES[i % 3][0]} visit{i % 7}") for i in range(300)]
    raw = spark.createDataFrame(rows, "review_id string, user_id string, stars double, text string")
    root = str(tmp_path_factory.mktemp("run"))
    return train_models(prepare(raw), root), raw


def test_all_models_learn(trained):
    result, _ = trained
    metrics = {r.model: r for r in result.metrics.collect()}
    assert set(metrics) == set(mdl.MODEL_NAMES)
    for m in metrics.values():
        assert m.accuracy >= 0.9
        assert m.recall == m.accuracy
    assert sum(m.best for m in metrics.values()) == 1


def test_saved_model_scores_raw_text(spark, trained):
    result, raw = trained
    model = PipelineModel.load(result.model_path)
    # Made-up unseen texts, one of them null.
    new = spark.createDataFrame([("x", "great tasty friendly"), ("y", "awful rude cold"),
                                 ("z", None)], "review_id string, text string")
    scored = {r.review_id: r for r in mdl.score_text(model, new, ("review_id",)).collect()}
    assert scored["x"].predicted_sentiment == "positive"
    assert scored["y"].predicted_sentiment == "negative"
    for r in scored.values():
        assert sum(r.probabilities) == pytest.approx(1.0, abs=1e-9)
    again = {r.review_id: r for r in mdl.score_text(PipelineModel.load(result.model_path), new,
                                                    ("review_id",)).collect()}
    assert {k: v.probabilities for k, v in again.items()} == {k: v.probabilities for k, v in scored.items()}


def test_feature_snapshot_is_whole_and_keeps_label_names(spark, trained):
    result, raw = trained
    stored = spark.read.parquet(result.features_path)
    assert stored.count() == raw.count()
    assert {r.split for r in stored.select("split").distinct().collect()} == {"train", "test"}
    names = stored.schema["label"].metadata["ml_attr"]["vals"]
    assert sorted(names) == ["negative", "neutral", "positive"]


def test_quality_floor_on_review_data(spark, sf001):
    from opinio.plans import training

    preds = training.logistic_regression(spark, sf001)
    n = preds.count()
    acc = preds.where(F.col("label") == F.col("prediction")).count() / n
    majority = preds.groupBy("label").count().agg(F.max("count")).first()[0] / n
    assert acc >= majority
    bad = preds.where(F.abs(F.col("p0") + F.col("p1") + F.col("p2") - 1) > 1e-9).count()
    assert bad == 0


def test_training_options(spark, tmp_path_factory):
    from opinio.operators.prepare import with_sentiment

    # Made-up corpus again, with two ratings the strict rule leaves out.
    rows = [(str(i), "u", PHRASES[i % 3][1], f"{PHRASES[i % 3][0]} visit{i % 7}")
            for i in range(300)] + [("x1", "u", 3.5, "odd"), ("x2", "u", None, "odd")]
    raw = spark.createDataFrame(rows, "review_id string, user_id string, stars double, text string")
    strict = with_sentiment(raw, strict=True).withColumn("clean_text", F.lower("text"))
    root = str(tmp_path_factory.mktemp("options"))
    result = train_models(strict, root, text_col="clean_text",
                          labels=["negative", "neutral", "positive"], sample_fraction=0.8)
    stored = spark.read.parquet(result.features_path)
    assert stored.where(F.col("review_id").isin("x1", "x2")).count() == 0
    assert 200 < stored.count() < 280
    assert stored.schema["label"].metadata["ml_attr"]["vals"] == ["negative", "neutral", "positive"]
    assert result.metrics.where("best").count() == 1


def test_a_failed_run_leaves_the_old_model_in_use(spark, trained, monkeypatch):
    _, raw = trained
    root = tempfile.mkdtemp(prefix="opinio-runs-")
    first = training.train_models(prepare(raw), root, names=("Decision Tree",))

    def fail(*_):
        raise OSError("no space left")

    monkeypatch.setattr(training.mdl, "scoring_pipeline", fail)
    with pytest.raises(OSError):
        training.train_models(prepare(raw), root, names=("Decision Tree",))
    assert training.model_in_use(spark, root) == ("Decision Tree", first.model_path)
    assert PipelineModel.load(first.model_path).stages
