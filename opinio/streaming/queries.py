"""Streaming jobs run over a data folder's landing feed, as named queries.

The feed table of the folder, one file or many, is read as a file stream.
Outputs and the checkpoint sit below the work root under a digest of the
table's location, so calling a query again resumes the same stream and adds
what has landed since.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from opinio.plans.training import saved_model
from opinio.session import output_path
from opinio.sources.tables import REVIEW_FEED, table_path
from opinio.streaming import feed_stream as fs
from opinio.streaming import reviewers


def _source(data_dir: str) -> fs.StreamSource:
    # As a pattern, the path may name one file or a folder of part files.
    path = table_path(data_dir, REVIEW_FEED)
    return fs.StreamSource(f"{path[:-1]}[{path[-1]}]", recursive=False)


def _roots(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    digest = hashlib.sha1(table_path(data_dir, REVIEW_FEED).encode()).hexdigest()[:16]
    root = output_path(spark, "streams", name, digest)
    return f"{root}/out", f"{root}/checkpoint"


def stream_prepare_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _roots(spark, data_dir, "prepare")
    return fs.stream_prepare(spark, _source(data_dir), out, ckpt).select(
        "feed_seq", "landed_at", "review_id", "user_id", "stars", "text", "sentiment", "clean_text")


def stream_score_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _roots(spark, data_dir, "score")
    return fs.stream_score(spark, _source(data_dir), saved_model(spark, data_dir), out, ckpt)


def stream_sentiment_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _roots(spark, data_dir, "hourly")
    return fs.stream_sentiment_counts_hourly(spark, _source(data_dir), out, ckpt)


def stream_dedup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _roots(spark, data_dir, "dedup")
    return fs.stream_dedup(spark, _source(data_dir), out, ckpt)


def stream_business_sentiment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _roots(spark, data_dir, "business")
    return fs.stream_business_sentiment(spark, _source(data_dir), out, ckpt)


def stream_late_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _roots(spark, data_dir, "late")
    return fs.stream_late_arrival_counts(spark, _source(data_dir), out, ckpt)


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _roots(spark, data_dir, "reject_rate")
    return fs.stream_reject_rate(spark, _source(data_dir), out, ckpt)


def stream_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _roots(spark, data_dir, "drift")
    return fs.stream_prediction_drift(spark, _source(data_dir), saved_model(spark, data_dir),
                                      out, ckpt)


def stream_reviewer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _roots(spark, data_dir, "bursts")
    return reviewers.stream_reviewer_bursts(spark, _source(data_dir), out, ckpt)


def reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ckpt = _roots(spark, data_dir, "sessions")
    return reviewers.stream_reviewer_sessions(spark, _source(data_dir), out, ckpt)
