"""Queries over stored model scores (predictions of earlier scoring runs)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.sentiment import class_name
from opinio.operators import evaluation as ev
from opinio.operators.confidence import metric_intervals
from opinio.operators.versions import latest_versions
from opinio.sources.tables import model_scores, review_records


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored scores with re-appended copies removed."""
    return ev.distinct_scores(model_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_table(scores(spark, data_dir))


def model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_metrics(confusion_matrix(spark, data_dir))


def metric_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every metric of each run and model with its 95% confidence interval."""
    return metric_intervals(confusion_matrix(spark, data_dir))


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    ranked = ev.rank_models(model_metrics(spark, data_dir))
    return ranked.select("run_id", "model", "accuracy", "rank", "best")


def metric_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metric_report(model_metrics(spark, data_dir))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.per_class_metrics(confusion_matrix(spark, data_dir))


def accuracy_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.accuracy_by_confidence(scores(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.probability_calibration(scores(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.model_agreement(scores(spark, data_dir))


def run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's latest score time, which orders runs."""
    return model_scores(spark, data_dir).groupBy("run_id").agg(F.max("scored_at").alias("run_time"))


def latest_run_id(spark: SparkSession, data_dir: str):
    """The run with the latest score time, as a scalar subquery Column."""
    return (
        run_times(spark, data_dir)
        .orderBy(F.col("run_time").desc(), F.col("run_id").desc())
        .limit(1)
        .select("run_id")
        .scalar()
    )


def metric_change_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.metric_change_between_runs(model_metrics(spark, data_dir), run_times(spark, data_dir))


def misclassified_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrong predictions with the review's current text (null when unknown)."""
    wrong = scores(spark, data_dir).where(F.col("prediction") != F.col("label"))
    # Only the reviews in question are searched for their current version.
    records = review_records(spark, data_dir).join(wrong.select("review_id"), "review_id", "left_semi")
    texts = latest_versions(records, with_versions=False).select("review_id", "text")
    return wrong.join(texts, "review_id", "left").select(
        "run_id", "model", "review_id",
        class_name("label").alias("true_sentiment"),
        class_name("prediction").alias("predicted_sentiment"),
        F.get(F.col("probability"), F.col("prediction").cast("int")).alias("confidence"),
        "text",
    )


# Reference SQL (DuckDB dialect) for the evaluation queries.

DISTINCT_SCORES_SQL = """
SELECT run_id, model, review_id, any_value(label) AS label, any_value(prediction) AS prediction,
       any_value(probability) AS probability, any_value(scored_at) AS scored_at
FROM model_scores GROUP BY run_id, model, review_id
"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, model, label, prediction, count(*) AS reviews
FROM ({DISTINCT_SCORES_SQL}) GROUP BY ALL
"""

PER_CLASS_COUNTS_SQL = f"""
WITH s AS ({DISTINCT_SCORES_SQL}),
classes AS (SELECT run_id, model, label AS c FROM s UNION SELECT run_id, model, prediction FROM s)
SELECT k.run_id, k.model, k.c AS label,
       (SELECT count(*) FROM s WHERE s.run_id = k.run_id AND s.model = k.model AND s.label = k.c)
         AS support,
       (SELECT count(*) FROM s WHERE s.run_id = k.run_id AND s.model = k.model
          AND s.prediction = k.c) AS predicted,
       (SELECT count(*) FROM s WHERE s.run_id = k.run_id AND s.model = k.model AND s.label = k.c
          AND s.prediction = k.c) AS correct
FROM classes k
"""

MODEL_METRICS_SQL = f"""
WITH k AS ({PER_CLASS_COUNTS_SQL}),
s AS ({DISTINCT_SCORES_SQL}),
sq AS (SELECT run_id, model, sum((label - prediction) ^ 2) AS sq, count(*) AS n
       FROM s GROUP BY ALL),
w AS (
  SELECT run_id, model, sum(support) AS n, sum(correct) AS tp,
         sum(support * coalesce(2.0 * correct / nullif(support + predicted, 0), 0)) AS f1,
         sum(support * coalesce(correct / nullif(support, 0), 0)) AS recall,
         sum(support * coalesce(correct / nullif(predicted, 0), 0)) AS precision
  FROM k GROUP BY ALL)
SELECT w.run_id, w.model,
       round(tp / w.n, 3) AS accuracy, round(f1 / w.n, 3) AS f1,
       round(recall / w.n, 3) AS recall, round(precision / w.n, 3) AS precision,
       round(sqrt(sq.sq / sq.n), 3) AS rmse
FROM w JOIN sq USING (run_id, model)
"""

BEST_MODEL_SQL = f"""
SELECT run_id, model, accuracy,
       row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC,
         CASE model WHEN 'Logistic Regression' THEN 0 WHEN 'Decision Tree' THEN 1
                    WHEN 'Random Forest' THEN 2 ELSE 3 END, model)::INT AS rank,
       rank = 1 AS best
FROM ({MODEL_METRICS_SQL})
"""

METRIC_REPORT_SQL = f"""
SELECT run_id, model, metric, value, printf('%.3f', value) AS label
FROM (UNPIVOT ({MODEL_METRICS_SQL}) ON accuracy, f1, precision, recall, rmse
      INTO NAME metric VALUE value)
"""

PER_CLASS_METRICS_SQL = f"""
SELECT run_id, model, label,
       CASE label WHEN 0 THEN 'positive' WHEN 1 THEN 'negative' WHEN 2 THEN 'neutral' END
         AS sentiment,
       support, predicted, correct,
       coalesce(correct / nullif(predicted, 0), 0) AS precision,
       coalesce(correct / nullif(support, 0), 0) AS recall,
       coalesce(2.0 * correct / nullif(support + predicted, 0), 0) AS f1
FROM ({PER_CLASS_COUNTS_SQL})
"""

ACCURACY_BY_CONFIDENCE_SQL = f"""
SELECT run_id, model, least(floor(conf * 10), 9) / 10 AS bucket, count(*) AS reviews,
       avg(conf) AS mean_confidence, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END)
         AS accuracy
FROM (SELECT *, list_max(probability) AS conf FROM ({DISTINCT_SCORES_SQL}))
GROUP BY ALL
"""

PROBABILITY_CALIBRATION_SQL = f"""
SELECT run_id, model, c AS label, least(floor(p * 10), 9) / 10 AS bucket, count(*) AS entries,
       avg(p) AS mean_probability, avg(CASE WHEN label = c THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM (SELECT run_id, model, label, (generate_subscripts(probability, 1) - 1)::DOUBLE AS c,
             unnest(probability) AS p
      FROM ({DISTINCT_SCORES_SQL}))
GROUP BY ALL
"""

MODEL_AGREEMENT_SQL = f"""
WITH s AS ({DISTINCT_SCORES_SQL})
SELECT a.run_id, a.model AS model_a, b.model AS model_b, count(*) AS reviews,
       count(*) FILTER (WHERE a.prediction = b.prediction) AS agree,
       count(*) FILTER (WHERE a.prediction = b.prediction) / count(*) AS agreement,
       count(*) FILTER (WHERE a.prediction <> a.label AND b.prediction <> a.label) AS both_wrong
FROM s a JOIN s b ON a.run_id = b.run_id AND a.review_id = b.review_id
  AND a.model COLLATE "binary" < b.model COLLATE "binary"
GROUP BY ALL
"""

METRIC_CHANGE_SQL = f"""
WITH m AS ({MODEL_METRICS_SQL}),
r AS (SELECT run_id, max(scored_at) AS run_time FROM model_scores GROUP BY 1),
o AS (
  SELECT m.*, lag(run_id) OVER w AS previous_run_id, lag(accuracy) OVER w AS pa,
         lag(f1) OVER w AS pf, lag(rmse) OVER w AS pr
  FROM m JOIN r USING (run_id) WINDOW w AS (PARTITION BY model ORDER BY run_time, run_id))
SELECT model, run_id, previous_run_id, round(accuracy - pa, 3) AS accuracy_change,
       round(f1 - pf, 3) AS f1_change, round(rmse - pr, 3) AS rmse_change,
       round(accuracy - pa, 3) < -0.01 AS regressed
FROM o WHERE previous_run_id IS NOT NULL
"""
