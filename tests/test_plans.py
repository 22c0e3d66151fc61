"""Physical plans: pruned scans, no Python evaluation, bounded top-k."""

from __future__ import annotations

from opinio.plans import business, reviews, scores, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sentiment_distribution_reads_only_stars(spark, sf001):
    plan = _plan(reviews.sentiment_distribution(spark, sf001))
    assert "ReadSchema: struct<stars:double>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_core_queries_stay_in_the_jvm(spark, sf001):
    for df in (reviews.clean_text_query(spark, sf001), text.hashed_tf(spark, sf001),
               scores.model_metrics(spark, sf001), business.sentiment_by_business(spark, sf001),
               reviews.review_dedup_latest(spark, sf001)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_k_per_group_is_limited_before_the_shuffle(spark, sf001):
    plan = _plan(business.most_useful_reviews_per_business(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_business_join_after_aggregation(spark, sf001):
    df = business.sentiment_by_business(spark, sf001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join")
    agg_at = plan.find("Aggregate", join_at)
    assert join_at >= 0 and agg_at > join_at


def test_utc_reports_ignore_session_time_zone(spark, sf001):
    from opinio.plans import feed

    def run():
        trend = sorted(tuple(r) for r in reviews.monthly_sentiment_trend(spark, sf001).collect())
        days = sorted(tuple(r) for r in feed.feed_landing_report(spark, sf001).collect())
        return trend, days

    utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert utc == other
