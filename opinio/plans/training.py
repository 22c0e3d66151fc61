"""Training, saving and scoring sentiment models."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions import sentiment, split_side
from opinio.functions.sentiment import class_name
from opinio.operators import evaluation as ev
from opinio.operators import features as feat
from opinio.operators import models as mdl
from opinio.operators.versions import edited_texts, latest_versions
from opinio.plans.feed import prepared_feed
from opinio.plans.reviews import processed_dump
from opinio.plans.scores import best_model
from opinio.session import output_path
from opinio.sources import versioned
from opinio.sources.tables import REVIEW_RECORDS, model_scores, review_feed, review_records, spread, table_path

TRAIN_COLUMNS = ("model", "accuracy", "f1", "recall", "precision", "rmse", "best")


@dataclass
class TrainResult:
    """What a training run stored: metrics table, winner and paths."""

    metrics: DataFrame
    best_model: str
    best_accuracy: float
    model_path: str
    features_path: str
    predictions_path: str
    model: PipelineModel | None = None


def split_rows(processed: DataFrame, seed: int = 42, text_col: str = "text") -> DataFrame:
    """Labelled rows with the side of the split their review id falls on; a null id trains."""
    return processed.where(F.col("sentiment").isNotNull()).select(
        "review_id", F.col(text_col).alias("text"), "sentiment",
        F.when(F.col("review_id").isNull(), F.lit("train"))
        .otherwise(split_side("review_id", seed)).alias("split"),
    )


def train_models(processed: DataFrame, run_root: str, seed: int = 42,
                 names: tuple[str, ...] = mdl.MODEL_NAMES, text_col: str = "text",
                 labels: list[str] | None = None,
                 sample_fraction: float | None = None) -> TrainResult:
    """Split by key, fit features on training rows, train, evaluate and save the winner.

    Stores below ``run_root``: the whole unsplit feature table
    (``features``), test predictions of every model (``predictions``), the
    metrics (``metrics``) and the winning scoring pipeline (``models``, a folder
    per run; ``model_info`` names the one in use).
    The label dictionary and document frequencies see training rows only.

    ``text_col`` picks the text the features come from (the raw ``text`` or
    ``clean_text``); ``labels`` fixes the class order instead of ordering by
    training frequency; ``sample_fraction`` keeps that share of review ids,
    chosen by a hash of the id and ``seed`` so the sample does not depend on
    partitioning.  Rows without a sentiment (the strict rating rule) are
    left out.
    """
    spark = processed.sparkSession
    if sample_fraction is not None:
        from opinio.functions import uniform_fraction

        processed = processed.where(uniform_fraction("review_id", seed) < sample_fraction)
    rows = split_rows(processed, seed, text_col)
    feature_model, featurized, release = feat.fit_and_featurize(
        rows, fit_filter=F.col("split") == "train", labels=labels)
    labels = list(feature_model.stages[0].labels)

    features_path = f"{run_root}/features"
    try:
        featurized.select("review_id", "split", "label", "features").write.mode(
            "overwrite").parquet(features_path)
    finally:
        release()
    stored = spark.read.parquet(features_path)
    test = stored.where(F.col("split") == "test")
    fitted = fit_concurrently(stored.where(F.col("split") == "train"), names, seed)

    predictions_path = f"{run_root}/predictions"
    scored = None
    for name, model in fitted.items():
        part = mdl.class_probabilities(model.transform(test), keep=("review_id",)).withColumn(
            "model", F.lit(name))
        scored = part if scored is None else scored.unionByName(part)
    scored.write.mode("overwrite").parquet(predictions_path)
    preds = spark.read.parquet(predictions_path)

    metrics = ev.rank_models(
        ev.model_metrics(ev.confusion_table(preds, group=("model",)), group=("model",)),
        group=(),
    )
    metrics_path = f"{run_root}/metrics"
    metrics.select(*TRAIN_COLUMNS).write.mode("overwrite").parquet(metrics_path)
    stored_metrics = spark.read.parquet(metrics_path)
    winner = stored_metrics.where(F.col("best")).select("model", "accuracy").first()

    model_path = f"{run_root}/models/{uuid.uuid4().hex}"
    scoring = mdl.scoring_pipeline(feature_model, fitted[winner["model"]], labels)
    scoring.write().save(model_path)
    # Written last: until then the model of an earlier run stays the one in use.
    saved = f"{run_root}/model_info"
    versioned.write_version(spark.createDataFrame([(winner["model"], float(winner["accuracy"]), model_path)],
                                                  "model string, accuracy double, path string"),
                            saved, (versioned.latest_version(spark, saved) or 0) + 1)
    return TrainResult(stored_metrics, winner["model"], winner["accuracy"], model_path,
                       features_path, predictions_path, scoring)


def fit_concurrently(train: DataFrame, names: tuple[str, ...], seed: int = 42,
                     class_weights: dict[float, float] | None = None) -> dict:
    """Fit the named classifiers on ``train`` at the same time, rows weighted by their label if weights are given."""
    return dict(zip(names, mdl.fit_all(train, [mdl.classifier(name, seed) for name in names], class_weights)))


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of a dataset's location, size and modification time."""
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(sc._jsc.hadoopConfiguration())
    qualified = fs.makeQualified(p)
    summary = fs.getContentSummary(qualified)
    status = fs.getFileStatus(qualified)
    key = f"{qualified.toString()}|{summary.getLength()}|{summary.getFileCount()}|" \
          f"{status.getModificationTime()}"
    return hashlib.sha1(key.encode()).hexdigest()[:16]


def run_root_for(spark: SparkSession, data_dir: str) -> str:
    return output_path(spark, "runs", input_fingerprint(spark, table_path(data_dir, REVIEW_RECORDS)))


def train_sentiment_models(spark: SparkSession, data_dir: str, run_root: str | None = None
                           ) -> DataFrame:
    """Train the three models on the processed dump; return the stored metrics."""
    run_root = run_root or run_root_for(spark, data_dir)
    result = train_models(processed_dump(spark, data_dir), run_root)
    return result.metrics.select(*TRAIN_COLUMNS)


def model_in_use(spark: SparkSession, run_root: str) -> tuple[str, str] | None:
    """Name and path of the model that the last complete run below ``run_root`` saved."""
    info = versioned.read_latest(spark, f"{run_root}/model_info")
    return None if info is None else tuple(info.select("model", "path").first())


def saved_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The winning model trained on this data folder, training it once if needed."""
    run_root = run_root_for(spark, data_dir)
    if model_in_use(spark, run_root) is None:
        train_models(processed_dump(spark, data_dir), run_root)
    return PipelineModel.load(model_in_use(spark, run_root)[1])


def split_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features fitted on the training side, stored once per input version.

    The table (review_id, split, label, features) lives under the run root,
    keyed by a fingerprint of the review records; a complete copy (its
    ``_SUCCESS`` marker written) is reused, so several models train on one
    featurization.
    """
    path = f"{run_root_for(spark, data_dir)}/split_features"
    if not versioned.path_exists(spark, f"{path}/_SUCCESS"):
        rows = review_records(spark, data_dir).select(
            "review_id", "text", sentiment("stars").alias("sentiment"),
            split_side("review_id").alias("split"))
        _, featurized, release = feat.fit_and_featurize(rows,
                                                        fit_filter=F.col("split") == "train")
        try:
            featurized.select("review_id", "split", "label", "features").write.mode(
                "overwrite").parquet(path)
        finally:
            release()
    return spark.read.parquet(path)


def _single_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fit one classifier on training features; predictions for the test rows."""
    features = split_features(spark, data_dir)
    model = fit_concurrently(features.where(F.col("split") == "train"), (name,))[name]
    test = features.where(F.col("split") == "test")
    return mdl.class_probabilities(model.transform(test), keep=("review_id",))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, mdl.LOGISTIC_REGRESSION)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, mdl.DECISION_TREE)


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, mdl.RANDOM_FOREST)


def class_weighted_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of each model trained plainly and with inverse class-frequency weights.

    A training row of a class with ``n`` of all ``N`` rows weighs
    ``N / (classes * n)``; test rows are never weighted.
    """
    features = split_features(spark, data_dir)
    train = features.where(F.col("split") == "train")
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    weights = {label: sum(counts.values()) / (len(counts) * n) for label, n in counts.items()}
    fitted = {False: fit_concurrently(train, mdl.MODEL_NAMES),
              True: fit_concurrently(train, mdl.MODEL_NAMES, class_weights=weights)}
    test = features.where(F.col("split") == "test")
    parts = [model.transform(test).select(F.lit(name).alias("model"), F.lit(weighted).alias("weighted"),
                                          "label", "prediction")
             for weighted, models in fitted.items() for name, model in models.items()]
    group = ("model", "weighted")
    confusion = ev.confusion_table(reduce(DataFrame.unionByName, parts), group).checkpoint()
    per_class = ev.per_class_metrics(confusion, group).where("support > 0")
    macro = per_class.groupBy(*group).agg(F.round(F.avg("recall"), 3).alias("macro_recall"))
    return ev.model_metrics(confusion, group).join(macro, list(group))


def score_changed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edited reviews rescored by the saved model, next to the class stored for them before.

    The stored class is the latest one that the best model of its run gave.
    """
    records = review_records(spark, data_dir)
    changed = records.join(edited_texts(records), "review_id", "left_semi")
    current = latest_versions(changed, with_versions=False).select("review_id", "text")
    winners = best_model(spark, data_dir).where("best").select("run_id", "model")
    stored = (model_scores(spark, data_dir).join(winners, ["run_id", "model"], "left_semi")
              .groupBy("review_id").agg(F.max_by("prediction", "scored_at").alias("_stored")))
    rescored = mdl.score_text(saved_model(spark, data_dir), current, keep=("review_id",))
    return rescored.join(stored, "review_id", "left").select(
        "review_id", class_name("_stored").alias("stored_sentiment"), "predicted_sentiment",
        F.array_max("probabilities").alias("probability"),
        (class_name("_stored") != F.col("predicted_sentiment")).alias("sentiment_changed"))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-side processed reviews scored from raw text by the saved winner."""
    model = saved_model(spark, data_dir)
    test = processed_dump(spark, data_dir).where(split_side("review_id") == "test")
    scored = mdl.score_text(model, test, keep=("review_id", "sentiment"))
    return scored.select("review_id", "sentiment", "predicted_sentiment",
                         F.array_max("probabilities").alias("probability"))


def probability_columns(labels: list[str], names: tuple[str, ...] = ("positive", "negative",
                                                                     "neutral")):
    """``probability_<name>`` columns picked from the model's probability array."""
    cols = []
    for name in names:
        value = F.get(F.col("probabilities"), labels.index(name)) if name in labels else F.lit(0.0)
        cols.append(value.cast("double").alias(f"probability_{name}"))
    return cols


def unlabelled_feed_reviews(feed: DataFrame) -> DataFrame:
    """Accepted feed lines whose rating is absent or null."""
    parsed = prepared_feed(feed)
    return parsed.where((F.col("status") == "accepted") & F.col("stars").isNull()).select(
        "feed_seq", "review_id", "text")


def score_unlabelled_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_model(spark, data_dir)
    labels = mdl.model_labels(model)
    rows = unlabelled_feed_reviews(review_feed(spark, data_dir))
    scored = mdl.score_text(model, rows, keep=("feed_seq", "review_id"))
    return scored.select("feed_seq", "review_id", "predicted_sentiment", *probability_columns(labels))


def save_and_load_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the winner, reload it, and score the test reviews with both.

    One row per test row: the reloaded model's class and probability, and
    ``identical``, whether the in-memory model gave the same class and
    probabilities for the same raw text.
    """
    run_root = run_root_for(spark, data_dir)
    result = train_models(processed_dump(spark, data_dir), run_root)
    reloaded = PipelineModel.load(result.model_path)
    test = processed_dump(spark, data_dir).where(split_side("review_id") == "test").select(
        "review_id", "text", "sentiment").withColumn("_row", F.monotonically_increasing_id())
    test = spread(test).checkpoint(eager=True)
    before = mdl.score_text(result.model, test, keep=("_row",)).select(
        "_row", F.col("predicted_sentiment").alias("_p0"), F.col("probabilities").alias("_q0"))
    after = mdl.score_text(reloaded, test, keep=("_row", "review_id", "sentiment"))
    both = after.join(before, "_row")
    return both.select(
        F.lit(result.best_model).alias("model"), "review_id", "sentiment", "predicted_sentiment",
        F.array_max("probabilities").alias("probability"),
        ((F.col("predicted_sentiment") == F.col("_p0"))
         & (F.col("probabilities") == F.col("_q0"))).alias("identical"),
    )


__all__ = ["TrainResult", "fit_concurrently", "saved_model", "train_models"]
