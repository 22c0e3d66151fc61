"""Named queries by name, for the command line and other callers.

Each value is a function ``(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from opinio.plans import (business, end_to_end, erasure, experiments, feed, publish, reviewers, reviews, scores, text, timeline,
                          training, words)
from opinio.streaming import queries as streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "review_projection": reviews.review_projection,
    "sentiment_label": reviews.sentiment_label,
    "sentiment_label_strict": reviews.sentiment_label_strict,
    "clean_text": reviews.clean_text_query,
    "review_count": reviews.review_count,
    "sentiment_distribution": reviews.sentiment_distribution,
    "stars_distribution": reviews.stars_distribution,
    "review_dedup_latest": reviews.review_dedup_latest,
    "duplicate_review_report": reviews.duplicate_review_report,
    "sentiment_flips": reviews.sentiment_flips,
    "data_quality_profile": reviews.data_quality_profile,
    "review_preview": reviews.review_preview,
    "review_sample": reviews.review_sample,
    "text_length_by_sentiment": reviews.text_length_by_sentiment,
    "tokens": reviews.tokens,
    "train_test_split": reviews.train_test_split,
    "monthly_sentiment_trend": reviews.monthly_sentiment_trend,
    "stratified_sample_by_sentiment": reviews.stratified_sample_by_sentiment,
    "approx_posting_hour_profile": reviews.approx_posting_hour_profile,
    "approx_text_length_quantiles": reviews.approx_text_length_quantiles,
    "approx_distinct_reviewers_per_business": reviews.approx_distinct_reviewers_per_business,
    "exact_duplicate_texts": reviews.exact_duplicate_texts,
    "filtered_tokens": text.filtered_tokens,
    "label_index": text.label_index,
    "hashed_tf": text.hashed_tf,
    "idf_weights": text.idf_weights,
    "tfidf": text.tfidf,
    "term_document_frequency": text.term_document_frequency,
    "top_terms_by_sentiment": text.top_terms_by_sentiment,
    "heavy_hitter_terms": text.heavy_hitter_terms,
    "approx_vocabulary_size": text.approx_vocabulary_size,
    "near_duplicate_reviews": text.near_duplicate_reviews,
    "featurize_reviews": text.featurize_reviews,
    "feature_roundtrip": text.feature_roundtrip,
    "fitted_features": text.fitted_features,
    "confusion_matrix": scores.confusion_matrix,
    "model_metrics": scores.model_metrics,
    "best_model": scores.best_model,
    "metric_report": scores.metric_report,
    "per_class_metrics": scores.per_class_metrics,
    "accuracy_by_confidence": scores.accuracy_by_confidence,
    "probability_calibration": scores.probability_calibration,
    "model_agreement": scores.model_agreement,
    "metric_change_between_runs": scores.metric_change_between_runs,
    "misclassified_reviews": scores.misclassified_reviews,
    "sentiment_by_business": business.sentiment_by_business,
    "business_rating_check": business.business_rating_check,
    "sentiment_by_city_category": business.sentiment_by_city_category,
    "top_businesses_by_positive_share": business.top_businesses_by_positive_share,
    "hot_business_sentiment_share": business.hot_business_sentiment_share,
    "reviewer_profile": business.reviewer_profile,
    "most_useful_reviews_per_business": business.most_useful_reviews_per_business,
    "rolling_business_rating": business.rolling_business_rating,
    "json_review_ingest": feed.json_review_ingest,
    "review_rejects": feed.review_rejects,
    "rejects_by_reason": feed.rejects_by_reason,
    "feed_landing_report": feed.feed_landing_report,
    "late_feed_reviews": feed.late_feed_reviews,
    "prepare_reviews": feed.prepare_reviews,
    "prepare_review_dump": feed.prepare_review_dump,
    "processed_roundtrip": feed.processed_roundtrip,
    "upsert_processed_reviews": feed.upsert_processed_reviews,
    "logistic_regression": training.logistic_regression,
    "decision_tree": training.decision_tree,
    "random_forest": training.random_forest,
    "train_sentiment_models": training.train_sentiment_models,
    "save_and_load_best_model": training.save_and_load_best_model,
    "score_with_saved_model": training.score_with_saved_model,
    "score_unlabelled_reviews": training.score_unlabelled_reviews,
    "publish_reviews": publish.publish_reviews,
    "publish_metrics": publish.publish_metrics,
    "publish_summary": publish.publish_summary,
    "publish_results": publish.publish_results,
    "sentiment_end_to_end": end_to_end.sentiment_end_to_end,
    "rating_drop_alerts": business.rating_drop_alerts,
    "reviewer_burst_report": business.reviewer_burst_report,
    "review_history": feed.review_history,
    "copied_review_groups": text.copied_review_groups,
    "class_weighted_training": training.class_weighted_training,
    "score_changed_reviews": training.score_changed_reviews,
    "complaint_topics": text.complaint_topics,
    "stream_prepare_feed": streams.stream_prepare_feed,
    "stream_score_feed": streams.stream_score_feed,
    "stream_sentiment_counts_hourly": streams.stream_sentiment_counts_hourly,
    "stream_dedup_feed": streams.stream_dedup_feed,
    "stream_business_sentiment_upsert": streams.stream_business_sentiment_upsert,
    "stream_late_arrival_counts": streams.stream_late_arrival_counts,
    "stream_reject_rate": streams.stream_reject_rate,
    "stream_prediction_drift": streams.stream_prediction_drift,
    "scored_review_version": timeline.scored_review_version,
    "rating_when_posted": timeline.rating_when_posted,
    "stream_reviewer_bursts": streams.stream_reviewer_bursts,
    "reviewer_sessions": streams.reviewer_sessions,
    "nearby_businesses": business.nearby_businesses,
    "review_search": words.review_search,
    "metric_confidence": scores.metric_confidence,
    "sentiment_phrases": words.sentiment_phrases,
    "reviewer_trust": reviewers.reviewer_trust,
    "distinct_reviewers_any_period": reviewers.distinct_reviewers_any_period,
    "recommend_businesses": reviewers.recommend_businesses,
    "erase_reviewer": erasure.erase_reviewer,
    "suspect_ratings": experiments.suspect_ratings,
    "compare_text_preparation": experiments.compare_text_preparation,
}
