"""Rare inputs, stored outputs, part files and plans: malformed lines, odd line ends, time gaps."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F

from opinio.functions import is_blank, tokenize
from opinio.functions.time import parse_utc
from opinio.operators import evaluation as ev
from opinio.plans import business, feed, reviews, scores, text
from opinio.sources import feed as fp
from opinio.sources.tables import review_feed
from opinio.streaming import queries as streams


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_second_values_and_early_brackets_are_malformed(spark):
    lines = ['{"review_id":"x"}],[{"review_id":"y"}', '{"review_id":"x"}] garbage {}', '{"review_id":"x"},{}',
             '{"review_id":"x"},', '{"stars":1e400}', '{"review_id":"x"}', ' {"stars":4.5} \r']
    data = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [(r.status, r.reason) for r in fp.parse_lines(data).orderBy("i").collect()]
    assert got == [("rejected", "malformed")] * 4 + [("rejected", "wrong_type")] + [("accepted", None)] * 2


def test_line_separators_at_the_end_belong_to_the_text(spark):
    data = spark.createDataFrame([(f"word {end}",) for end in "\u0085\u2028\u2029"] + [("\u2028",), (" ",)], "t string")
    want = Tokenizer(inputCol="t", outputCol="w").transform(data)
    assert all(r.w == r.mine for r in want.select("w", tokenize("t").alias("mine")).collect())
    assert [r[0] for r in data.select(is_blank("t")).collect()] == [False] * 4 + [True]


def test_utc_time_inside_a_daylight_saving_gap(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.range(1).select(F.unix_timestamp(parse_utc(F.lit("2026-03-08 02:30:00"), fp.TIME_FORMAT))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc).timestamp()


def test_recall_equals_accuracy(spark):
    wrong = [(1.0, 0.0, 1), (2.0, 0.0, 10), (3.0, 0.0, 19), (3.0, 3.0, 3), (0.0, 0.0, 29), (0.0, 1.0, 40)]
    table = spark.createDataFrame([("r", "m", *w) for w in wrong], "run_id string, model string, label double, "
                                  "prediction double, reviews long")
    row = ev.model_metrics(table).first()
    assert row.accuracy == row.recall == 0.314


@pytest.mark.parametrize("query", [business.sentiment_by_business, business.reviewer_profile,
                                   business.hot_business_sentiment_share, reviews.monthly_sentiment_trend])
def test_counting_reads_no_text_and_deals_no_rows(spark, sf001, query):
    found = plan(query(spark, sf001))
    assert "text:string" not in found and "RoundRobin" not in found


def test_misclassified_reviews_have_their_current_text(spark, sf0001):
    got = scores.misclassified_reviews(spark, sf0001).collect()
    texts = {r.review_id: r.text for r in reviews.current_reviews(spark, sf0001).collect()}
    wrong = scores.scores(spark, sf0001).where("prediction <> label").count()
    assert len(got) == wrong > 0
    assert all(r.text == texts.get(r.review_id) and r.true_sentiment != r.predicted_sentiment for r in got)


def test_outputs_are_stored(spark, sf0001, scratch_dir):
    rejects = feed.review_rejects(spark, sf0001, f"{scratch_dir}/rejects")
    feed.json_review_ingest(spark, sf0001, f"{scratch_dir}/ingested")
    quarantined = spark.read.parquet(f"{scratch_dir}/ingested/status=rejected").select(*feed.REJECT_COLUMNS)
    assert sorted(map(tuple, quarantined.collect())) == sorted(map(tuple, rejects.collect())) != []
    processed = feed.prepare_reviews(spark, sf0001, f"{scratch_dir}/prepared")
    stored = lambda name: spark.read.parquet(f"{scratch_dir}/prepared/reports/{name}")
    assert stored("row_count").first().reviews == processed.count()
    assert stored("sentiment").agg(F.sum("reviews")).first()[0] == processed.count()
    from pyspark.ml import PipelineModel

    text.fitted_features(spark, sf0001, f"{scratch_dir}/model")
    assert PipelineModel.load(f"{scratch_dir}/model").stages


def test_named_streams_read_part_files_and_go_on(spark, sf0001, scratch_dir):
    lines = review_feed(spark, sf0001).orderBy("feed_seq").collect()
    schema = review_feed(spark, sf0001).schema
    path = f"{scratch_dir}/review_feed.parquet"
    half = len(lines) // 2
    for part in (lines[:half], lines[half:]):
        spark.createDataFrame(part, schema).repartition(3).write.mode("append").parquet(path)
        landed = fp.accepted_reviews(review_feed(spark, scratch_dir))
        ids = landed.where("review_id is not null").select("review_id").distinct().count()
        assert streams.stream_dedup_feed(spark, scratch_dir).count() == ids
        prepared = fp.parse_lines(review_feed(spark, scratch_dir), fp.PREPARE_LINE_FIELDS, skip_blank=True)
        assert streams.stream_prepare_feed(spark, scratch_dir).count() == prepared.where("status = 'accepted'").count()
        rate = streams.stream_reject_rate(spark, scratch_dir).agg(F.sum("lines")).first()[0]
        assert rate == fp.parse_lines(review_feed(spark, scratch_dir)).where("status <> 'empty'").count()
    one_batch = f"{scratch_dir}/whole"
    spark.createDataFrame(lines, schema).coalesce(1).write.parquet(f"{one_batch}/review_feed.parquet")
    rows = lambda folder: sorted(map(tuple, streams.stream_business_sentiment_upsert(spark, folder).collect()))
    assert rows(scratch_dir) == rows(one_batch)
