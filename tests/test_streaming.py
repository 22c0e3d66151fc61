"""Streaming jobs: restarts from the checkpoint neither lose nor repeat lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from opinio.functions.time import utc_truncate
from opinio.functions import sentiment
from opinio.plans.feed import prepare_feed
from opinio.sources import feed as fp
from opinio.sources.tables import review_feed
from opinio.streaming import feed_stream as fs


def _land(spark, sf_dir, folder, parts, upto):
    """Write the feed, cut by feed_seq into ``parts`` files, landing the first ``upto``."""
    feed = review_feed(spark, sf_dir)
    n = feed.count()
    step = n // parts + 1
    for i in range(upto):
        target = os.path.join(folder, f"part-{i:03d}")
        if not os.path.exists(target):
            feed.where((F.col("feed_seq") >= i * step) & (F.col("feed_seq") < (i + 1) * step)) \
                .coalesce(1).write.parquet(target)
    return feed


def _rows(df, order="feed_seq"):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture
def landing(scratch_dir):
    folder = os.path.join(scratch_dir, "landing")
    os.makedirs(folder)
    return folder


def _source(folder):
    return fs.StreamSource(folder, glob="*.parquet", max_files_per_trigger=1)


def test_prepare_stream_restart_exactly_once(spark, sf001, scratch_dir, landing):
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(spark, sf001, landing, 4, 2)
    fs.stream_prepare(spark, fs.StreamSource(landing, max_files_per_trigger=1), out, ckpt)
    fs.stream_prepare(spark, fs.StreamSource(landing, max_files_per_trigger=1), out, ckpt)
    feed = _land(spark, sf001, landing, 4, 4)
    got = fs.stream_prepare(spark, fs.StreamSource(landing, max_files_per_trigger=1), out, ckpt)
    batch = prepare_feed(feed, f"{scratch_dir}/bp", f"{scratch_dir}/br",
                         keep=("feed_seq", "landed_at")).processed
    cols = ["feed_seq", "landed_at", "review_id", "user_id", "stars", "text", "sentiment",
            "clean_text"]
    assert _rows(got.select(*cols)) == _rows(batch.select(*cols))
    rejects = spark.read.parquet(f"{out}/rejects").select("feed_seq")
    assert rejects.count() == rejects.distinct().count() == fp.rejected_lines(
        feed, fp.PREPARE_LINE_FIELDS, skip_blank=True).count()


def test_hourly_counts_any_batching(spark, sf001, scratch_dir, landing):
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(spark, sf001, landing, 3, 1)
    fs.stream_sentiment_counts_hourly(spark, fs.StreamSource(landing, max_files_per_trigger=1),
                                      out, ckpt)
    feed = _land(spark, sf001, landing, 3, 3)
    got = fs.stream_sentiment_counts_hourly(
        spark, fs.StreamSource(landing, max_files_per_trigger=1), out, ckpt)
    acc = fp.accepted_reviews(feed).where(F.col("posted_at").isNotNull())
    want = acc.groupBy(utc_truncate("hour", "posted_at").alias("hour"),
                       sentiment("stars").alias("sentiment")).agg(F.count(F.lit(1)).alias("reviews"))
    assert _rows(got.select("hour", "sentiment", "reviews")) == _rows(want)


def test_dedup_passes_first_line_once(spark, sf001, scratch_dir, landing):
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(spark, sf001, landing, 3, 2)
    fs.stream_dedup(spark, fs.StreamSource(landing, max_files_per_trigger=1), out, ckpt)
    feed = _land(spark, sf001, landing, 3, 3)
    got = fs.stream_dedup(spark, fs.StreamSource(landing, max_files_per_trigger=1), out, ckpt)
    acc = fp.accepted_reviews(feed).where(F.col("review_id").isNotNull())
    first = acc.groupBy("review_id").agg(F.min("feed_seq").alias("feed_seq"))
    assert got.count() == got.select("review_id").distinct().count()
    assert _rows(got.select("review_id", "feed_seq")) == _rows(first.select("review_id", "feed_seq"))


def test_business_upsert_matches_batch(spark, sf001, scratch_dir, landing):
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    _land(spark, sf001, landing, 3, 1)
    fs.stream_business_sentiment(spark, fs.StreamSource(landing, max_files_per_trigger=1),
                                 out, ckpt)
    feed = _land(spark, sf001, landing, 3, 3)
    got = fs.stream_business_sentiment(spark, fs.StreamSource(landing, max_files_per_trigger=1),
                                       out, ckpt)
    acc = fp.accepted_reviews(feed).where(F.col("review_id").isNotNull())
    latest = acc.groupBy("review_id").agg(
        F.max_by(sentiment("stars"), "feed_seq").alias("sentiment"),
        F.max_by("business_id", F.when(F.col("business_id").isNotNull(), F.col("feed_seq")))
        .alias("business_id"))
    want = latest.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count_if(F.col("sentiment") == c).alias(c) for c in ("positive", "neutral", "negative")])
    cols = ["business_id", "reviews", "positive", "neutral", "negative"]
    assert _rows(got.select(*cols)) == _rows(want.select(*cols))


def test_late_and_reject_rate_streams(spark, sf001, scratch_dir, landing):
    feed = _land(spark, sf001, landing, 2, 2)
    late = fs.stream_late_arrival_counts(spark, fs.StreamSource(landing, max_files_per_trigger=1),
                                         f"{scratch_dir}/late", f"{scratch_dir}/c1")
    acc = fp.accepted_reviews(feed).where(F.col("posted_at").isNotNull())
    assert late.agg(F.sum("lines")).first()[0] == acc.count()
    rate = fs.stream_reject_rate(spark, fs.StreamSource(landing, max_files_per_trigger=1),
                                 f"{scratch_dir}/rate", f"{scratch_dir}/c2")
    nonempty = fp.parse_lines(feed).where(F.col("status") != "empty")
    assert rate.agg(F.sum("lines")).first()[0] == nonempty.count()
    assert rate.agg(F.sum("rejected")).first()[0] == nonempty.where(
        F.col("status") == "rejected").count()


def test_stream_scores_equal_batch_scores(spark, sf001, scratch_dir, landing):
    from opinio.operators import models as mdl
    from opinio.plans.training import saved_model

    model = saved_model(spark, sf001)
    _land(spark, sf001, landing, 2, 1)
    fs.stream_score(spark, fs.StreamSource(landing, max_files_per_trigger=1), model,
                    f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    feed = _land(spark, sf001, landing, 2, 2)
    got = fs.stream_score(spark, fs.StreamSource(landing, max_files_per_trigger=1), model,
                          f"{scratch_dir}/out", f"{scratch_dir}/ckpt")
    lines = fp.parse_lines(feed, fp.PREPARE_LINE_FIELDS, skip_blank=True).where(
        F.col("status") == "accepted")
    batch = mdl.score_text(model, lines, ("feed_seq", "review_id", "landed_at")).select(
        "feed_seq", "review_id", "landed_at", "predicted_sentiment",
        F.array_max("probabilities").alias("probability"))
    assert _rows(got) == _rows(batch)

    drift = fs.stream_prediction_drift(spark, fs.StreamSource(landing), model,
                                       f"{scratch_dir}/drift", f"{scratch_dir}/c3")
    acc = fp.accepted_reviews(feed)
    days = acc.select(F.to_date("landed_at").alias("d")).distinct().count()
    assert drift.count() == 3 * days
    totals = drift.groupBy("day").agg(F.sum("predicted_share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 for r in totals)


def test_late_arrival_and_reject_rate_per_period(spark, sf001, scratch_dir, landing):
    feed = _land(spark, sf001, landing, 3, 3)
    late = fs.stream_late_arrival_counts(spark, fs.StreamSource(landing, max_files_per_trigger=1),
                                         f"{scratch_dir}/late", f"{scratch_dir}/c1")
    want = {}
    for r in fp.accepted_reviews(feed).where(F.col("posted_at").isNotNull()).collect():
        gap = int((r.landed_at - r.posted_at).total_seconds())
        n, d1, d30, mx = want.get(r.landed_at.date(), (0, 0, 0, None))
        want[r.landed_at.date()] = (n + 1, d1 + (gap > 86400), d30 + (gap > 30 * 86400),
                                    gap if mx is None else max(mx, gap))
    got = {r.day: (r.lines, r.late_1d, r.late_30d, r.max_lateness_seconds) for r in late.collect()}
    assert got == want

    rate = fs.stream_reject_rate(spark, fs.StreamSource(landing, max_files_per_trigger=1),
                                 f"{scratch_dir}/rate", f"{scratch_dir}/c2")
    hours = {}
    for r in fp.parse_lines(feed).where(F.col("status") != "empty").collect():
        h = r.landed_at.replace(minute=0, second=0, microsecond=0)
        n, k = hours.get(h, (0, 0))
        hours[h] = (n + 1, k + (r.status == "rejected"))
    got_rate = {r.hour: (r.lines, r.rejected, r.reject_share) for r in rate.collect()}
    assert got_rate == {h: (n, k, k / n) for h, (n, k) in hours.items()}


def test_streams_over_an_empty_landing_folder(spark, scratch_dir, landing):
    source = fs.StreamSource(landing)
    prepared = fs.stream_prepare(spark, source, f"{scratch_dir}/p", f"{scratch_dir}/c1")
    assert prepared.count() == 0 and "clean_text" in prepared.columns
    businesses = fs.stream_business_sentiment(spark, source, f"{scratch_dir}/b", f"{scratch_dir}/c2")
    assert businesses.count() == 0 and "last_landed_at" in businesses.columns
