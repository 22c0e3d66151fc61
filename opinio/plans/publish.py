"""Publishing reviews, model metrics and run summaries to document collections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions.time import format_utc
from opinio.operators import evaluation as ev
from opinio.plans import scores as sc
from opinio.plans.reviews import review_sample
from opinio.session import output_path
from opinio.sources.documents import Collection, stage

DEFAULT_PROJECT = "Review sentiment analytics"
DEFAULT_LINEAGE = "reviews -> Spark -> features -> models -> evaluation -> collections"
METRIC_DOC_COLUMNS = ("model", "accuracy", "f1", "precision", "recall", "rmse", "best")
SUMMARY_COLUMNS = ("project", "stored_at", "best_model", "lineage")


def collection(spark: SparkSession, name: str) -> Collection:
    """The default JSON Lines collection ``name`` below the work root."""
    return Collection(output_path(spark, "collections", name))


def publish(docs: DataFrame, target: Collection) -> DataFrame:
    """Replace ``target`` with ``docs`` and return the collection read back."""
    target.replace(docs)
    return target.read(docs.sparkSession, docs.schema)


def winner_label(model: Column | str = "model", accuracy: Column | str = "accuracy") -> Column:
    """``<model> (<accuracy x 100, one decimal>%)``, e.g. ``Decision Tree (73.0%)``."""
    m = F.col(model) if isinstance(model, str) else model
    a = F.col(accuracy) if isinstance(accuracy, str) else accuracy
    return F.format_string("%s (%.1f%%)", m, a * 100.0)


def summary_row(winners: DataFrame, project: str, lineage: str,
                run_time: str | None = None) -> DataFrame:
    """One summary document from the one-row table of the winner."""
    stored_at = F.lit(run_time) if run_time else format_utc(F.current_timestamp())
    return winners.select(
        F.lit(project).alias("project"), stored_at.alias("stored_at"),
        winner_label().alias("best_model"), F.lit(lineage).alias("lineage"),
    )


def publish_reviews(spark: SparkSession, data_dir: str, n: int = 1000,
                    target: Collection | None = None,
                    columns: tuple[str, ...] | None = None) -> DataFrame:
    """Replace the review collection with the first ``n`` processed reviews.

    ``columns`` narrows the documents (all six processed columns by default).
    """
    docs = review_sample(spark, data_dir, n)
    if columns:
        docs = docs.select(*columns)
    return publish(docs, target or collection(spark, "reviews"))


def run_metrics(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Rounded metrics and the best flag of one scoring run (default: the latest)."""
    run = F.lit(run_id) if run_id else sc.latest_run_id(spark, data_dir)
    metrics = sc.model_metrics(spark, data_dir).where(F.col("run_id") == run)
    return ev.rank_models(metrics)


def publish_metrics(spark: SparkSession, data_dir: str, run_id: str | None = None,
                    target: Collection | None = None) -> DataFrame:
    docs = run_metrics(spark, data_dir, run_id).select(*METRIC_DOC_COLUMNS)
    return publish(docs, target or collection(spark, "metrics"))


def publish_summary(spark: SparkSession, data_dir: str, project: str = DEFAULT_PROJECT,
                    lineage: str = DEFAULT_LINEAGE, run_time: str | None = None,
                    run_id: str | None = None, target: Collection | None = None) -> DataFrame:
    winners = run_metrics(spark, data_dir, run_id).where(F.col("best"))
    return publish(summary_row(winners, project, lineage, run_time),
                   target or collection(spark, "summary"))


def publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish reviews, metrics and summary; documents per collection after the run.

    All three document sets are computed and staged before any collection
    is replaced, so a failing input leaves every collection as it was.
    """
    winners = run_metrics(spark, data_dir).where(F.col("best"))
    staged = {
        "reviews": stage(review_sample(spark, data_dir, 1000)),
        "metrics": stage(run_metrics(spark, data_dir).select(*METRIC_DOC_COLUMNS)),
        "summary": stage(summary_row(winners, DEFAULT_PROJECT, DEFAULT_LINEAGE)),
    }
    outputs = {}
    for name, docs in staged.items():
        target = collection(spark, name)
        target.write_staged(docs)
        outputs[name] = target.read(spark, docs.schema)
    counts = None
    for name, docs in outputs.items():
        part = docs.agg(F.count(F.lit(1)).alias("documents")).select(
            F.lit(name).alias("collection"), "documents")
        counts = part if counts is None else counts.unionByName(part)
    return counts
