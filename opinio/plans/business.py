"""Queries joining current reviews with the business listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.operators import business as biz
from opinio.operators.nearby import nearest_neighbours
from opinio.plans.reviews import CURRENT_ROWS_SQL, current_reviews
from opinio.sources.tables import businesses


def sentiment_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return biz.sentiment_by_business(current_reviews(spark, data_dir, with_text=False), businesses(spark, data_dir))


def business_rating_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return biz.business_rating_check(current_reviews(spark, data_dir, with_text=False), businesses(spark, data_dir))


def sentiment_by_city_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return biz.sentiment_by_city_category(current_reviews(spark, data_dir, with_text=False),
                                          businesses(spark, data_dir))


def top_businesses_by_positive_share(spark: SparkSession, data_dir: str, min_reviews: int = 20,
                                     k: int = 10) -> DataFrame:
    return biz.top_businesses_by_positive_share(sentiment_by_business(spark, data_dir),
                                                min_reviews, k)


def hot_business_sentiment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return biz.hot_businesses(current_reviews(spark, data_dir, with_text=False))


def reviewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return biz.reviewer_profile(current_reviews(spark, data_dir, with_text=False))


def most_useful_reviews_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    return biz.most_useful_reviews(current_reviews(spark, data_dir, with_text=False))


def rolling_business_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    return biz.rolling_business_rating(current_reviews(spark, data_dir, with_text=False))


def rating_drop_alerts(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    return biz.rating_drops(current_reviews(spark, data_dir, with_text=False), threshold)


def reviewer_burst_report(spark: SparkSession, data_dir: str, day_min: int = 3, business_min: int = 3) -> DataFrame:
    return biz.reviewer_bursts(current_reviews(spark, data_dir, with_text=False), day_min, business_min)


def nearby_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every business, with the difference of their published ratings."""
    near = nearest_neighbours(businesses(spark, data_dir), "business_id", "stars")
    return near.select("business_id", "rank", F.col("near_key").alias("nearby_business_id"), "distance_km",
                       (F.col("own") - F.col("near")).alias("rating_gap"))


# Reference SQL (DuckDB dialect) for the business queries.

_CURRENT = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
"""
_SENTIMENT = (
    "CASE WHEN stars >= 4 THEN 'positive' WHEN stars = 3 THEN 'neutral' ELSE 'negative' END"
)
_RATED = "CASE WHEN stars IN (1, 2, 3, 4, 5) THEN stars END"

SENTIMENT_BY_BUSINESS_SQL = f"""
{_CURRENT}
SELECT c.business_id, b.name, b.city, count(*) AS reviews,
       count(*) FILTER (WHERE {_SENTIMENT} = 'positive') AS positive,
       count(*) FILTER (WHERE {_SENTIMENT} = 'neutral') AS neutral,
       count(*) FILTER (WHERE {_SENTIMENT} = 'negative') AS negative,
       avg({_RATED}) AS avg_stars,
       count(*) FILTER (WHERE {_SENTIMENT} = 'positive') / count(*) AS positive_share
FROM cur c LEFT JOIN (SELECT business_id, name, city FROM businesses) b USING (business_id)
WHERE c.business_id IS NOT NULL
GROUP BY c.business_id, b.name, b.city
"""

BUSINESS_RATING_CHECK_SQL = f"""
{_CURRENT},
agg AS (SELECT business_id, count(*) AS n, avg({_RATED}) AS m FROM cur GROUP BY 1)
SELECT b.business_id, b.stars AS published_stars, floor(m * 2 + 0.5) / 2 AS computed_stars,
       b.stars - floor(m * 2 + 0.5) / 2 AS stars_gap, b.review_count AS published_count,
       coalesce(n, 0) AS review_count, b.review_count - coalesce(n, 0) AS count_gap
FROM businesses b LEFT JOIN agg USING (business_id)
"""

REVIEWER_PROFILE_SQL = f"""
{_CURRENT}
SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses,
       avg({_RATED}) AS avg_stars,
       avg(CASE WHEN {_SENTIMENT} = 'positive' THEN 1.0 ELSE 0.0 END) AS positive_share,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at,
       sum(useful)::BIGINT AS useful_votes
FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
"""

MOST_USEFUL_REVIEWS_SQL = f"""
{_CURRENT}
SELECT business_id, rank::INT AS rank, review_id, useful, stars, {_SENTIMENT} AS sentiment
FROM (SELECT *, row_number() OVER (PARTITION BY business_id
        ORDER BY useful DESC, posted_at DESC, review_id COLLATE "binary") AS rank
      FROM cur WHERE business_id IS NOT NULL)
WHERE rank <= 3
"""

ROLLING_BUSINESS_RATING_SQL = f"""
{_CURRENT},
daily AS (
  SELECT business_id, (posted_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS day_reviews,
         sum(stars) AS s
  FROM cur WHERE business_id IS NOT NULL AND stars IN (1, 2, 3, 4, 5) GROUP BY 1, 2)
SELECT business_id, day, day_reviews,
       (sum(day_reviews) OVER w)::BIGINT AS window_reviews, sum(s) OVER w / sum(day_reviews) OVER w
         AS window_avg_stars
FROM daily
WINDOW w AS (PARTITION BY business_id ORDER BY day
             RANGE BETWEEN INTERVAL 89 DAYS PRECEDING AND CURRENT ROW)
"""

RATING_DROPS_SQL = f"""
{_CURRENT},
rated AS (SELECT business_id, (posted_at AT TIME ZONE 'UTC')::DATE AS day, stars
          FROM cur WHERE business_id IS NOT NULL AND stars IN (1, 2, 3, 4, 5)),
judged AS (
  SELECT d.business_id, d.day,
         count(*) FILTER (WHERE r.day > d.day - 30) AS recent_reviews,
         sum(r.stars) FILTER (WHERE r.day > d.day - 30) AS recent,
         count(*) FILTER (WHERE r.day <= d.day - 30) AS previous_reviews,
         sum(r.stars) FILTER (WHERE r.day <= d.day - 30) AS previous
  FROM (SELECT DISTINCT business_id, day FROM rated) d JOIN rated r
    ON r.business_id = d.business_id AND r.day BETWEEN d.day - 59 AND d.day
  GROUP BY ALL)
SELECT business_id, day, recent_reviews, recent / recent_reviews AS recent_avg_stars,
       previous_reviews, previous / previous_reviews AS previous_avg_stars,
       previous / previous_reviews - recent / recent_reviews AS rating_drop
FROM judged
WHERE previous_reviews > 0
  AND 2 * (previous * recent_reviews - recent * previous_reviews) > recent_reviews * previous_reviews
"""

REVIEWER_BURSTS_SQL = f"""
{_CURRENT}
SELECT user_id, 'day' AS kind, (posted_at AT TIME ZONE 'UTC')::DATE AS day, NULL::VARCHAR AS business_id,
       count(*) AS reviews, min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM cur WHERE user_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY 1, 3 HAVING count(*) >= 3
UNION ALL
SELECT user_id, 'business', NULL, business_id, count(*), min(posted_at), max(posted_at)
FROM cur WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id, business_id HAVING count(*) >= 3
"""

HOT_BUSINESS_SHARE_SQL = f"""
{_CURRENT},
b AS (SELECT business_id, count(*) AS reviews,
             count(*) FILTER (WHERE {_SENTIMENT} = 'positive') / count(*) AS positive_share
      FROM cur WHERE business_id IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS total FROM cur WHERE business_id IS NOT NULL)
SELECT business_id, reviews, reviews / total AS share, positive_share
FROM b, t WHERE reviews / total >= 0.01
"""

SENTIMENT_BY_CITY_CATEGORY_SQL = f"""
{_CURRENT},
places AS (
  SELECT DISTINCT business_id, lower(trim(city)) AS city, trim(cat) AS category
  FROM (SELECT business_id, city, unnest(string_split(categories, ',')) AS cat FROM businesses
        WHERE city IS NOT NULL AND categories IS NOT NULL)
  WHERE trim(cat) <> '')
SELECT p.city, p.category, {_SENTIMENT} AS sentiment, count(*) AS reviews
FROM cur c JOIN places p USING (business_id)
GROUP BY ALL
"""

TOP_BUSINESSES_SQL = f"""
SELECT row_number() OVER (ORDER BY positive_share DESC, reviews DESC,
                          business_id COLLATE "binary")::INT AS rank,
       business_id, name, reviews, positive_share
FROM ({SENTIMENT_BY_BUSINESS_SQL}) WHERE reviews >= 20
ORDER BY rank LIMIT 10
"""

NEARBY_BUSINESSES_SQL = """
WITH b AS (SELECT business_id, stars, radians(latitude) AS lat, radians(longitude) AS lon FROM businesses
           WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.business_id, o.business_id AS nearby_business_id, a.stars - o.stars AS rating_gap,
         round(2 * 6371 * asin(sqrt(least(1, pow(sin((o.lat - a.lat) / 2), 2)
               + cos(a.lat) * cos(o.lat) * pow(sin((o.lon - a.lon) / 2), 2)))), 3) AS distance_km
  FROM b a JOIN b o ON a.business_id <> o.business_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY distance_km, nearby_business_id)::INT AS rank
           FROM pairs)
SELECT business_id, rank, nearby_business_id, distance_km, rating_gap FROM ranked WHERE rank <= 5
"""
