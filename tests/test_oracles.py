"""Queries against their DuckDB reference SQL over the sf0.01 tables."""

from __future__ import annotations

import os

import pytest

from opinio.plans import business, feed, reviews, scores, text, timeline
from tests.compare import assert_same, duck
from tests.conftest import data_root

CASES = [
    (reviews.review_projection, reviews.REVIEW_PROJECTION_SQL),
    (reviews.sentiment_label, reviews.SENTIMENT_LABEL_SQL),
    (reviews.sentiment_label_strict, reviews.SENTIMENT_LABEL_STRICT_SQL),
    (reviews.clean_text_query, reviews.CLEAN_TEXT_SQL),
    (reviews.review_count, reviews.REVIEW_COUNT_SQL),
    (reviews.sentiment_distribution, reviews.SENTIMENT_DISTRIBUTION_SQL),
    (reviews.stars_distribution, reviews.STARS_DISTRIBUTION_SQL),
    (reviews.review_dedup_latest, reviews.REVIEW_DEDUP_LATEST_SQL),
    (reviews.duplicate_review_report, reviews.DUPLICATE_REVIEW_REPORT_SQL),
    (reviews.review_preview, reviews.REVIEW_PREVIEW_SQL),
    (reviews.train_test_split, reviews.TRAIN_TEST_SPLIT_SQL),
    (reviews.sentiment_flips, reviews.SENTIMENT_FLIPS_SQL),
    (reviews.monthly_sentiment_trend, reviews.MONTHLY_SENTIMENT_TREND_SQL),
    (reviews.exact_duplicate_texts, reviews.EXACT_DUPLICATE_TEXTS_SQL),
    (reviews.data_quality_profile, reviews.DATA_QUALITY_PROFILE_SQL),
    (reviews.text_length_by_sentiment, reviews.TEXT_LENGTH_BY_SENTIMENT_SQL),
    (reviews.review_sample, reviews.REVIEW_SAMPLE_SQL),
    (reviews.approx_posting_hour_profile, reviews.POSTING_HOUR_PROFILE_SQL),
    (scores.metric_change_between_runs, scores.METRIC_CHANGE_SQL),
    (text.label_index, text.LABEL_INDEX_SQL),
    (feed.json_review_ingest, feed.JSON_REVIEW_INGEST_SQL),
    (scores.confusion_matrix, scores.CONFUSION_MATRIX_SQL),
    (scores.model_metrics, scores.MODEL_METRICS_SQL),
    (scores.best_model, scores.BEST_MODEL_SQL),
    (scores.metric_report, scores.METRIC_REPORT_SQL),
    (scores.per_class_metrics, scores.PER_CLASS_METRICS_SQL),
    (scores.accuracy_by_confidence, scores.ACCURACY_BY_CONFIDENCE_SQL),
    (scores.probability_calibration, scores.PROBABILITY_CALIBRATION_SQL),
    (scores.model_agreement, scores.MODEL_AGREEMENT_SQL),
    (business.sentiment_by_business, business.SENTIMENT_BY_BUSINESS_SQL),
    (business.business_rating_check, business.BUSINESS_RATING_CHECK_SQL),
    (business.reviewer_profile, business.REVIEWER_PROFILE_SQL),
    (business.most_useful_reviews_per_business, business.MOST_USEFUL_REVIEWS_SQL),
    (business.rolling_business_rating, business.ROLLING_BUSINESS_RATING_SQL),
    (business.rating_drop_alerts, business.RATING_DROPS_SQL),
    (business.reviewer_burst_report, business.REVIEWER_BURSTS_SQL),
    (business.hot_business_sentiment_share, business.HOT_BUSINESS_SHARE_SQL),
    (business.sentiment_by_city_category, business.SENTIMENT_BY_CITY_CATEGORY_SQL),
    (business.top_businesses_by_positive_share, business.TOP_BUSINESSES_SQL),
    (business.nearby_businesses, business.NEARBY_BUSINESSES_SQL),
    (timeline.rating_when_posted, timeline.RATING_WHEN_POSTED_SQL),
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_dir():
    """The small copy of the tables with nulls, repeated rows and repeated keys."""
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd folder next to the scale folders")
    return path


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, con, query, sql):
    assert_same(query(spark, sf001), con, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, query, sql):
    assert_same(query(spark, odd_dir), odd_con, sql)


def test_landing_report_counts(spark, sf001, con):
    got = feed.feed_landing_report(spark, sf001).select("day", "lines", "empty", "repeated")
    assert_same(got, con, feed.FEED_REPEATED_SQL)
