"""One call from landed JSON lines to a saved model and published collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.operators import profile
from opinio.plans.feed import prepare_feed
from opinio.plans.publish import (
    DEFAULT_LINEAGE,
    DEFAULT_PROJECT,
    METRIC_DOC_COLUMNS,
    collection,
    publish,
    summary_row,
)
from opinio.plans.training import train_models
from opinio.session import output_path
from opinio.sources.tables import review_feed


def run_pipeline(feed: DataFrame, root: str, project: str = DEFAULT_PROJECT,
                 lineage: str = DEFAULT_LINEAGE, run_time: str | None = None,
                 sample_size: int = 1000, seed: int = 42) -> DataFrame:
    """Prepare, featurize, train, save and publish; return the published summary.

    Every stage reads what the previous one stored, so a failed stage can
    be rerun from stored tables rather than from the raw feed.
    """
    spark = feed.sparkSession
    prepared = prepare_feed(feed, f"{root}/processed", f"{root}/rejects",
                            keep=("feed_seq", "landed_at"))
    processed = prepared.processed
    result = train_models(processed, f"{root}/run", seed=seed)

    sample = profile.ordered_head(processed, sample_size, order=("review_id", "feed_seq"))
    publish(sample.drop("feed_seq", "landed_at"), collection(spark, "reviews"))
    publish(result.metrics.select(*METRIC_DOC_COLUMNS), collection(spark, "metrics"))
    winners = result.metrics.where(F.col("best"))
    return publish(summary_row(winners, project, lineage, run_time), collection(spark, "summary"))


def sentiment_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_pipeline(review_feed(spark, data_dir), output_path(spark, "end_to_end"))
