"""Model evaluation from predictions.

All five metrics follow from one confusion table per run and model,
``groupBy(run, model, label, prediction).count()``: a partial + final
aggregate whose output is at most nine rows per model.  Everything after
that works on those small tables, so evaluation costs one pass over the
predictions however many metrics are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.functions.sentiment import CLASS_NAMES, class_name

# Model names in their tie-breaking order.
MODEL_ORDER = ("Logistic Regression", "Decision Tree", "Random Forest")
METRICS = ("accuracy", "f1", "precision", "recall", "rmse")


def distinct_scores(scores: DataFrame, keys: tuple[str, ...] = ("run_id", "model", "review_id")
                    ) -> DataFrame:
    """Drop re-appended copies: rows equal on the keys are copies of one score.

    The de-duplication combines map-side, so copies collapse before the
    shuffle however many there are.
    """
    return scores.dropDuplicates(list(keys))


def confusion_table(predictions: DataFrame, group: tuple[str, ...] = ("run_id", "model"),
                    ) -> DataFrame:
    """Reviews per group, true class and predicted class."""
    return predictions.groupBy(*group, "label", "prediction").agg(
        F.count(F.lit(1)).alias("reviews")
    )


def class_counts(confusion: DataFrame, group: tuple[str, ...] = ("run_id", "model")
                 ) -> DataFrame:
    """Per group and class: support n_c, predicted p_c and correct tp_c."""
    true_side = confusion.groupBy(*group, F.col("label").alias("c")).agg(
        F.sum("reviews").alias("n_c"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("reviews")).otherwise(0)).alias("tp_c"),
    )
    pred_side = confusion.groupBy(*group, F.col("prediction").alias("c")).agg(
        F.sum("reviews").alias("p_c")
    )
    return true_side.join(pred_side, [*group, "c"], "full").select(
        *group,
        F.col("c").alias("label"),
        F.coalesce("n_c", F.lit(0)).cast("long").alias("support"),
        F.coalesce("p_c", F.lit(0)).cast("long").alias("predicted"),
        F.coalesce("tp_c", F.lit(0)).cast("long").alias("correct"),
    )


def _ratio(num, den):
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def per_class_metrics(confusion: DataFrame, group: tuple[str, ...] = ("run_id", "model")
                      ) -> DataFrame:
    """Precision, recall and F1 per class; a zero denominator gives 0."""
    cc = class_counts(confusion, group)
    n, p, tp = F.col("support"), F.col("predicted"), F.col("correct")
    return cc.select(
        *group,
        "label",
        class_name("label").alias("sentiment"),
        "support",
        "predicted",
        "correct",
        _ratio(tp, p).alias("precision"),
        _ratio(tp, n).alias("recall"),
        _ratio(2 * tp, n + p).alias("f1"),
    )


def model_metrics(confusion: DataFrame, group: tuple[str, ...] = ("run_id", "model"),
                  digits: int | None = 3) -> DataFrame:
    """Accuracy, weighted F1, recall and precision, and RMSE over class indices.

    Rounded half away from zero to ``digits`` places (None keeps them raw).
    """
    cc = class_counts(confusion, group)
    n, p, tp = F.col("support"), F.col("predicted"), F.col("correct")
    weighted = cc.groupBy(*group).agg(
        F.sum(n).alias("_n"),
        F.sum(tp).alias("_tp"),
        F.sum(n * _ratio(2 * tp, n + p)).alias("_f1"),
        F.sum(n * _ratio(tp, p)).alias("_precision"),
    )
    sq = confusion.groupBy(*group).agg(
        F.sum(F.col("reviews") * F.pow(F.col("label") - F.col("prediction"), 2)).alias("_sq")
    )
    m = weighted.join(sq, list(group))
    total = F.col("_n").cast("double")
    raw = {
        "accuracy": F.col("_tp") / total,
        "f1": F.col("_f1") / total,
        # Weighting each class's recall by its support leaves the correct rows over all rows.
        "recall": F.col("_tp") / total,
        "precision": F.col("_precision") / total,
        "rmse": F.sqrt(F.col("_sq") / total),
    }
    cols = [
        (F.round(raw[k], digits) if digits is not None else raw[k]).alias(k)
        for k in ("accuracy", "f1", "recall", "precision", "rmse")
    ]
    return m.select(*group, *cols)


def model_rank(model: str = "model"):
    """Position of a model name in the fixed tie-breaking order."""
    expr = F.when(F.col(model) == MODEL_ORDER[0], F.lit(0))
    for i, name in enumerate(MODEL_ORDER[1:], start=1):
        expr = expr.when(F.col(model) == name, F.lit(i))
    return expr.otherwise(F.lit(len(MODEL_ORDER)))


def rank_models(metrics: DataFrame, group: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Add ``rank`` (1 = winner) and ``best`` by rounded accuracy, ties by model order.

    The window runs over the metrics table, a few rows per run.
    """
    w = Window.partitionBy(*group).orderBy(F.col("accuracy").desc(), model_rank(), F.col("model"))
    ranked = metrics.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.withColumn("best", F.col("rank") == 1)


def metric_report(metrics: DataFrame, group: tuple[str, ...] = ("run_id", "model")) -> DataFrame:
    """Long table of (group, metric, value, label) with the value to three decimals."""
    long = metrics.unpivot(list(group), list(METRICS), "metric", "value")
    return long.withColumn("label", F.format_string("%.3f", F.col("value")))


def accuracy_by_confidence(scores: DataFrame) -> DataFrame:
    """Accuracy per 0.1-wide bucket of the top class probability."""
    conf = F.array_max("probability")
    bucket = F.least(F.floor(conf * 10), F.lit(9)) / 10.0
    return (
        scores.select("run_id", "model", conf.alias("_conf"), bucket.alias("bucket"),
                      (F.col("prediction") == F.col("label")).alias("_hit"))
        .groupBy("run_id", "model", "bucket")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg("_conf").alias("mean_confidence"),
            F.avg(F.col("_hit").cast("double")).alias("accuracy"),
        )
    )


def probability_calibration(scores: DataFrame) -> DataFrame:
    """Per class and 0.1-wide probability bucket: mean probability against observed rate."""
    entries = scores.select(
        "run_id", "model", "label",
        F.posexplode("probability").alias("_c", "_p"),
    )
    bucket = F.least(F.floor(F.col("_p") * 10), F.lit(9)) / 10.0
    return (
        entries.select(
            "run_id", "model",
            F.col("_c").cast("double").alias("class_label"),
            bucket.alias("bucket"),
            "_p",
            (F.col("label") == F.col("_c")).cast("double").alias("_hit"),
        )
        .groupBy("run_id", "model", "class_label", "bucket")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.avg("_p").alias("mean_probability"),
            F.avg("_hit").alias("observed_rate"),
        )
        .withColumnRenamed("class_label", "label")
    )


def model_agreement(scores: DataFrame) -> DataFrame:
    """Per run and unordered model pair: shared reviews, agreement and joint errors.

    A self-join on (run_id, review_id); each review has one score per model,
    so it pairs at most a handful of rows per key.
    """
    a = scores.select("run_id", "review_id", F.col("model").alias("model_a"),
                      F.col("prediction").alias("pa"), "label")
    b = scores.select("run_id", "review_id", F.col("model").alias("model_b"),
                      F.col("prediction").alias("pb"))
    pairs = a.join(b, ["run_id", "review_id"]).where(F.col("model_a") < F.col("model_b"))
    return pairs.groupBy("run_id", "model_a", "model_b").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("pa") == F.col("pb")).alias("agree"),
        F.count_if((F.col("pa") != F.col("label")) & (F.col("pb") != F.col("label"))).alias("both_wrong"),
    ).withColumn("agreement", F.col("agree") / F.col("reviews")).select(
        "run_id", "model_a", "model_b", "reviews", "agree", "agreement", "both_wrong"
    )


def metric_change_between_runs(metrics: DataFrame, run_times: DataFrame) -> DataFrame:
    """Change of each model's rounded metrics against its previous run.

    ``run_times`` holds ``run_id`` and ``run_time`` (the run's latest
    score time).  The window is per model over its runs: a few rows.
    """
    m = metrics.join(run_times, "run_id")
    w = Window.partitionBy("model").orderBy("run_time", "run_id")
    prev = m.select(
        "model", "run_id",
        F.lag("run_id").over(w).alias("previous_run_id"),
        (F.col("accuracy") - F.lag("accuracy").over(w)).alias("_da"),
        (F.col("f1") - F.lag("f1").over(w)).alias("_df"),
        (F.col("rmse") - F.lag("rmse").over(w)).alias("_dr"),
    ).where(F.col("previous_run_id").isNotNull())
    return prev.select(
        "model", "run_id", "previous_run_id",
        F.round("_da", 3).alias("accuracy_change"),
        F.round("_df", 3).alias("f1_change"),
        F.round("_dr", 3).alias("rmse_change"),
        (F.round("_da", 3) < -0.01).alias("regressed"),
    )


__all__ = [
    "CLASS_NAMES",
    "MODEL_ORDER",
    "accuracy_by_confidence",
    "class_counts",
    "confusion_table",
    "distinct_scores",
    "metric_change_between_runs",
    "metric_report",
    "model_agreement",
    "model_metrics",
    "per_class_metrics",
    "probability_calibration",
    "rank_models",
]
