"""Queries over the typed review dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions import clean_text, sentiment, sentiment_strict, split_side, tokenize
from opinio.operators import prepare as prep
from opinio.operators import profile, versions
from opinio.sources.tables import review_records


def processed_dump(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every dump row as a processed review (``keep`` adds source columns in front)."""
    return prep.prepare(review_records(spark, data_dir), keep=keep)


def current_reviews(spark: SparkSession, data_dir: str, with_versions: bool = False,
                    with_text: bool = True) -> DataFrame:
    """One current row per review id (and its number of distinct versions if asked).

    Without ``with_text`` the review texts are neither read nor shuffled.
    """
    records = review_records(spark, data_dir)
    return versions.latest_versions(records if with_text else records.drop("text"), with_versions=with_versions)


def review_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.project_reviews(review_records(spark, data_dir))


def sentiment_label(spark: SparkSession, data_dir: str) -> DataFrame:
    r = review_records(spark, data_dir)
    return r.select("review_id", "stars", sentiment("stars").alias("sentiment"))


def sentiment_label_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    r = review_records(spark, data_dir)
    return r.select("review_id", "stars", sentiment_strict("stars").alias("sentiment"))


def clean_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    r = review_records(spark, data_dir)
    return r.select("review_id", "text", clean_text("text").alias("clean_text"))


def review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.review_count(review_records(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.sentiment_distribution(
        review_records(spark, data_dir).select(sentiment("stars").alias("sentiment"))
    )


def stars_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return prep.stars_distribution(review_records(spark, data_dir).select("stars"))


def review_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_reviews(spark, data_dir, with_versions=True)


def duplicate_review_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.duplicate_report(review_records(spark, data_dir))


def sentiment_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.sentiment_flips(review_records(spark, data_dir))


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.data_quality_profile(review_records(spark, data_dir))


def review_preview(spark: SparkSession, data_dir: str, n: int = 10, width: int = 60) -> DataFrame:
    return profile.preview(processed_dump(spark, data_dir, keep=("ingested_at",)), n, width)


def review_sample(spark: SparkSession, data_dir: str, n: int | None = 1000) -> DataFrame:
    """The first ``n`` processed rows by review id then ingestion time."""
    head = profile.ordered_head(processed_dump(spark, data_dir, keep=("ingested_at",)), n)
    return head.select(*prep.PROCESSED_COLUMNS)


def text_length_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.text_length_by_sentiment(review_records(spark, data_dir))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    r = review_records(spark, data_dir)
    return r.select("review_id", tokenize("text").alias("tokens"))


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42,
                     train_share: float = 0.8) -> DataFrame:
    ids = review_records(spark, data_dir).select("review_id").distinct()
    return ids.select("review_id", split_side("review_id", seed, train_share).alias("split"))


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from opinio.operators.business import monthly_sentiment_trend as trend

    return trend(current_reviews(spark, data_dir, with_text=False))


def stratified_sample_by_sentiment(spark: SparkSession, data_dir: str, seed: int = 42,
                                   fractions: dict[str, float] | None = None) -> DataFrame:
    from opinio.operators.approx import stratified_sample

    fractions = fractions or {"positive": 0.05, "negative": 0.2, "neutral": 0.5}
    cur = current_reviews(spark, data_dir).select(
        "review_id", sentiment("stars").alias("sentiment"), "stars", "text"
    )
    return stratified_sample(cur, fractions, seed)


def approx_posting_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    from opinio.operators.approx import posting_hour_profile

    return posting_hour_profile(review_records(spark, data_dir))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    from opinio.operators.approx import approx_length_quantiles

    return approx_length_quantiles(review_records(spark, data_dir))


def approx_distinct_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    from opinio.operators.approx import approx_distinct_per_key

    return approx_distinct_per_key(review_records(spark, data_dir), "business_id", "user_id",
                                   name="reviewers")


def exact_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts used by at least two review ids, with their ids and businesses.

    Texts are grouped by their SHA-256 digest and length, so the counting
    moves short keys only; whole texts are fetched afterwards, for repeated
    digests alone.  Blank texts are skipped.  Distinct counts are planned as a
    (key, id) aggregate before the per-key one, so a text copied very often is
    still spread over many tasks first.
    """
    from opinio.functions import is_blank

    r = review_records(spark, data_dir).where(F.col("text").isNotNull() & ~is_blank("text"))
    digest = [F.sha2("text", 256).alias("_h"), F.length("text").alias("_n")]
    repeated = (
        r.select(*digest, "review_id", "business_id")
        .groupBy("_h", "_n")
        .agg(
            F.count_distinct("review_id").alias("review_ids"),
            F.count_distinct("business_id").alias("businesses"),
            F.min("review_id").alias("first_review_id"),
        )
        .where(F.col("review_ids") >= 2)
    )
    texts = (r.select(*digest, "text").join(repeated.select("_h", "_n"), ["_h", "_n"], "left_semi")
             .groupBy("_h", "_n").agg(F.any_value("text").alias("text")))
    return repeated.join(texts, ["_h", "_n"]).select("text", "review_ids", "businesses", "first_review_id")


# Reference SQL (DuckDB dialect) stating what some of these queries return;
# the tests compare each query with it over the same Parquet tables.

SENTIMENT_CASE_SQL = (
    "CASE WHEN stars >= 4 THEN 'positive' WHEN stars = 3 THEN 'neutral' ELSE 'negative' END"
)

REVIEW_PROJECTION_SQL = "SELECT review_id, user_id, stars, text FROM review_records"

SENTIMENT_LABEL_SQL = f"SELECT review_id, stars, {SENTIMENT_CASE_SQL} AS sentiment FROM review_records"

SENTIMENT_LABEL_STRICT_SQL = """
SELECT review_id, stars,
       CASE WHEN isnan(stars) THEN NULL
            WHEN stars >= 4 THEN 'positive'
            WHEN stars = 3 THEN 'neutral'
            WHEN stars <= 2 THEN 'negative' END AS sentiment
FROM review_records
"""

CLEAN_TEXT_SQL = r"""
SELECT review_id, text,
       lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')) AS clean_text
FROM review_records
"""

REVIEW_COUNT_SQL = """
SELECT count(*) AS reviews, count(DISTINCT review_id) AS distinct_reviews FROM review_records
"""

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT {SENTIMENT_CASE_SQL} AS sentiment, count(*) AS reviews FROM review_records GROUP BY 1
"""

STARS_DISTRIBUTION_SQL = """
SELECT stars, count(*) AS reviews FROM review_records GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

# The current row of each review id: latest ingested_at, ties broken by the
# remaining columns in descending order with nulls lowest.
CURRENT_ROWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC,
           user_id DESC NULLS LAST, business_id DESC NULLS LAST, stars DESC NULLS LAST,
           useful DESC NULLS LAST, funny DESC NULLS LAST, cool DESC NULLS LAST,
           text DESC NULLS LAST, posted_at DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY review_id) AS versions
  FROM (SELECT DISTINCT * FROM review_records))
WHERE rn = 1
"""

REVIEW_DEDUP_LATEST_SQL = f"""
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, posted_at,
       ingested_at, versions
FROM ({CURRENT_ROWS_SQL})
"""

DUPLICATE_REVIEW_REPORT_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM review_records GROUP BY ALL)
SELECT review_id, sum(n)::BIGINT AS rows, count(*) AS versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT stars) > 1 AS stars_changed
FROM v GROUP BY review_id HAVING sum(n) > 1
"""

REVIEW_PREVIEW_SQL = r"""
SELECT review_id, stars,
       CASE WHEN stars >= 4 THEN 'positive' WHEN stars = 3 THEN 'neutral' ELSE 'negative' END
         AS sentiment,
       CASE WHEN length(c) > 60 THEN substr(c, 1, 57) || '...' ELSE c END AS clean_text
FROM (SELECT *, lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')) AS c
      FROM review_records)
ORDER BY review_id COLLATE "binary", ingested_at LIMIT 10
"""

TRAIN_TEST_SPLIT_SQL = """
SELECT review_id,
       CASE WHEN ('0x' || substr(md5('42:' || review_id), 1, 8))::UBIGINT % 10000 < 8000
            THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT review_id FROM review_records)
"""

SENTIMENT_FLIPS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM review_records),
per_id AS (
  SELECT review_id, count(*) AS n, count(DISTINCT ingested_at) AS times,
         arg_min_null(stars, ingested_at) AS from_stars,
         arg_max_null(stars, ingested_at) AS to_stars,
         min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
  FROM d GROUP BY review_id)
SELECT * FROM (
  SELECT review_id,
         {SENTIMENT_CASE_SQL.replace('stars', 'from_stars')} AS from_sentiment,
         {SENTIMENT_CASE_SQL.replace('stars', 'to_stars')} AS to_sentiment,
         from_stars, to_stars, first_ingested_at, last_ingested_at
  FROM per_id WHERE n > 1 AND n = times)
WHERE from_sentiment <> to_sentiment
"""

MONTHLY_SENTIMENT_TREND_SQL = f"""
WITH cur AS ({REVIEW_DEDUP_LATEST_SQL}),
c AS (SELECT date_trunc('month', posted_at AT TIME ZONE 'UTC')::DATE AS month,
             {SENTIMENT_CASE_SQL} AS sentiment, count(*) AS reviews
      FROM cur GROUP BY 1, 2)
SELECT month, sentiment, reviews, reviews / sum(reviews) OVER (PARTITION BY month) AS share FROM c
"""

EXACT_DUPLICATE_TEXTS_SQL = r"""
SELECT text, count(DISTINCT review_id) AS review_ids, count(DISTINCT business_id) AS businesses,
       min(review_id COLLATE "binary") AS first_review_id
FROM review_records
WHERE text IS NOT NULL AND NOT regexp_full_match(text, '[ \t\n\x0B\f\r]*')
GROUP BY text HAVING count(DISTINCT review_id) >= 2
"""

DATA_QUALITY_PROFILE_SQL = r"""
WITH t AS (SELECT count(*) AS n FROM review_records),
cols AS (
  SELECT 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS nulls,
         0 AS invalid, count(DISTINCT review_id) AS "distinct" FROM review_records
  UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL), 0,
         count(DISTINCT user_id) FROM review_records
  UNION ALL SELECT 'business_id', count(*) FILTER (WHERE business_id IS NULL), 0,
         count(DISTINCT business_id) FROM review_records
  UNION ALL SELECT 'stars', count(*) FILTER (WHERE stars IS NULL),
         count(*) FILTER (WHERE isnan(stars) OR stars NOT IN (1, 2, 3, 4, 5)),
         count(DISTINCT stars) FROM review_records
  UNION ALL SELECT 'useful', count(*) FILTER (WHERE useful IS NULL),
         count(*) FILTER (WHERE useful < 0), count(DISTINCT useful) FROM review_records
  UNION ALL SELECT 'funny', count(*) FILTER (WHERE funny IS NULL),
         count(*) FILTER (WHERE funny < 0), count(DISTINCT funny) FROM review_records
  UNION ALL SELECT 'cool', count(*) FILTER (WHERE cool IS NULL),
         count(*) FILTER (WHERE cool < 0), count(DISTINCT cool) FROM review_records
  UNION ALL SELECT 'text', count(*) FILTER (WHERE text IS NULL),
         count(*) FILTER (WHERE regexp_full_match(text, '[ \t\n\x0B\f\r]*')),
         count(DISTINCT text) FROM review_records
  UNION ALL SELECT 'posted_at', count(*) FILTER (WHERE posted_at IS NULL), 0,
         count(DISTINCT posted_at) FROM review_records
  UNION ALL SELECT 'ingested_at', count(*) FILTER (WHERE ingested_at IS NULL), 0,
         count(DISTINCT ingested_at) FROM review_records)
SELECT column_name, n AS rows, nulls, invalid, "distinct" FROM cols, t
"""

TEXT_LENGTH_BY_SENTIMENT_SQL = rf"""
SELECT {SENTIMENT_CASE_SQL} AS sentiment, count(*) AS reviews,
       count(*) FILTER (WHERE text IS NULL) AS null_texts,
       min(length(text)) AS min_chars, max(length(text)) AS max_chars,
       avg(length(text)) AS avg_chars,
       avg(CASE WHEN text IS NULL THEN NULL
                WHEN regexp_full_match(text, '[ \t\n\x0B\f\r]+') THEN 0
                ELSE len(regexp_split_to_array(regexp_replace(text, '[ \t\n\x0B\f\r]+$', ''),
                                               '[ \t\n\x0B\f\r]')) END) AS avg_tokens
FROM review_records GROUP BY 1
"""

REVIEW_SAMPLE_SQL = rf"""
SELECT review_id, user_id, stars, text, {SENTIMENT_CASE_SQL} AS sentiment,
       lower(regexp_replace(text, '[^a-zA-Z \t\n\x0B\f\r]', '', 'g')) AS clean_text
FROM review_records
ORDER BY review_id COLLATE "binary", ingested_at LIMIT 1000
"""

POSTING_HOUR_PROFILE_SQL = f"""
SELECT hour(posted_at AT TIME ZONE 'UTC')::INT AS hour_of_day, {SENTIMENT_CASE_SQL} AS sentiment,
       count(*) / (SELECT count(*) FROM review_records) AS share
FROM review_records GROUP BY 1, 2
"""
