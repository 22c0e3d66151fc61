"""Business and reviewer analytics over current reviews.

Business activity is heavily skewed (one business may hold a large share
of all reviews), so every operator aggregates reviews per business first
-- partial aggregates absorb the hot key map-side -- and only then joins
the one-row-per-business result to the listing table.  No join is keyed on
raw review rows of a hot business.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opinio.functions import sentiment, valid_rating
from opinio.functions.time import utc_date, utc_month_start


def _sentiment_counts(df: DataFrame):
    s = sentiment("stars")
    return [
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(s == "positive").alias("positive"),
        F.count_if(s == "neutral").alias("neutral"),
        F.count_if(s == "negative").alias("negative"),
    ]


def _rated_mean():
    return F.avg(F.when(valid_rating("stars"), F.col("stars")))


def business_summary(current: DataFrame) -> DataFrame:
    """Per business: reviews per sentiment, mean valid rating and positive share."""
    return (
        current.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(*_sentiment_counts(current), _rated_mean().alias("avg_stars"))
        .withColumn("positive_share", F.col("positive") / F.col("reviews"))
    )


def sentiment_by_business(current: DataFrame, listings: DataFrame) -> DataFrame:
    """Business summary with name and city; unlisted businesses keep null details."""
    summary = business_summary(current)
    details = listings.select("business_id", "name", "city")
    return summary.join(details, "business_id", "left").select(
        "business_id", "name", "city", "reviews", "positive", "neutral", "negative",
        "avg_stars", "positive_share",
    )


def business_rating_check(current: DataFrame, listings: DataFrame) -> DataFrame:
    """Published rating and count against those recomputed from current reviews.

    The recomputed rating is the mean valid rating rounded to the nearest
    half star, halves up.
    """
    agg = current.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_count"), _rated_mean().alias("_mean")
    )
    computed = F.floor(F.col("_mean") * 2 + 0.5) / 2.0
    return listings.select("business_id", F.col("stars").alias("published_stars"),
                           F.col("review_count").alias("published_count")).join(
        agg, "business_id", "left"
    ).select(
        "business_id",
        "published_stars",
        computed.alias("computed_stars"),
        (F.col("published_stars") - computed).alias("stars_gap"),
        "published_count",
        F.coalesce("review_count", F.lit(0)).alias("review_count"),
        (F.col("published_count") - F.coalesce("review_count", F.lit(0))).alias("count_gap"),
    )


def sentiment_by_city_category(current: DataFrame, listings: DataFrame) -> DataFrame:
    """Current reviews per normalised city, category and sentiment.

    Reviews are counted per (business, sentiment) before the join, so the
    join sees one row per business and class.
    """
    per_business = (
        current.where(F.col("business_id").isNotNull())
        .groupBy("business_id", sentiment("stars").alias("sentiment"))
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    items = F.array_distinct(
        F.filter(F.transform(F.split("categories", ","), lambda x: F.trim(x)), lambda x: x != "")
    )
    places = listings.where(F.col("city").isNotNull() & F.col("categories").isNotNull()).select(
        "business_id",
        F.lower(F.trim("city")).alias("city"),
        F.explode(items).alias("category"),
    )
    return (
        per_business.join(places, "business_id")
        .groupBy("city", "category", "sentiment")
        .agg(F.sum("reviews").cast("long").alias("reviews"))
    )


def top_businesses_by_positive_share(summary: DataFrame, min_reviews: int = 20,
                                     k: int = 10) -> DataFrame:
    """The top ``k`` businesses by positive share among those with enough reviews.

    A global top-k: ``orderBy(...).limit(k)`` keeps ``k`` rows per task
    before the final merge.
    """
    top = (
        summary.where(F.col("reviews") >= min_reviews)
        .orderBy(F.col("positive_share").desc(), F.col("reviews").desc(), F.col("business_id"))
        .limit(k)
    )
    w = Window.orderBy(F.col("positive_share").desc(), F.col("reviews").desc(), F.col("business_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "business_id", "name",
                      "reviews", "positive_share")


def hot_businesses(current: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``min_share`` of all current reviews."""
    summary = business_summary(current)
    total = summary.select(F.sum("reviews")).scalar()
    return summary.select(
        "business_id", "reviews", (F.col("reviews") / total).alias("share"), "positive_share"
    ).where(F.col("share") >= min_share)


def reviewer_profile(current: DataFrame) -> DataFrame:
    """Per user: reviews, businesses, mean valid rating, positive share, activity span, votes."""
    return (
        current.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count_distinct("business_id").alias("businesses"),
            _rated_mean().alias("avg_stars"),
            F.avg((sentiment("stars") == "positive").cast("double")).alias("positive_share"),
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
            F.sum("useful").cast("long").alias("useful_votes"),
        )
    )


def most_useful_reviews(current: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most useful reviews of every business.

    ``row_number() <= k`` lets Spark insert a per-task group limit before
    the shuffle, so a hot business sends at most ``k`` rows per task.
    """
    w = Window.partitionBy("business_id").orderBy(
        F.col("useful").desc(), F.col("posted_at").desc(), F.col("review_id")
    )
    ranked = current.where(F.col("business_id").isNotNull()).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= k).select(
        "business_id", F.col("rank").cast("int").alias("rank"), "review_id", "useful", "stars",
        sentiment("stars").alias("sentiment"),
    )


def rolling_business_rating(current: DataFrame, days: int = 90) -> DataFrame:
    """Trailing ``days``-day rating per business, on days with reviews.

    Reviews are first aggregated per business and day, so the window sees
    at most one row per calendar day whatever the business's volume.
    """
    daily = (
        current.where(F.col("business_id").isNotNull() & valid_rating("stars"))
        .groupBy("business_id", utc_date("posted_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("day_reviews"), F.sum("stars").alias("_sum"))
    )
    w = (
        Window.partitionBy("business_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "business_id", "day", "day_reviews",
        F.sum("day_reviews").over(w).alias("window_reviews"),
        (F.sum("_sum").over(w) / F.sum("day_reviews").over(w)).alias("window_avg_stars"),
    )


def rating_drops(current: DataFrame, threshold: float = 0.5, days: int = 30) -> DataFrame:
    """Days on which a business's mean rating lies more than ``threshold`` below that of the period before.

    The recent period is the day and the ``days - 1`` before it, the previous
    one the ``days`` before those; both need a whole-star rating.  Sums are
    compared instead of means, so a fall of exactly the threshold never counts.
    """
    daily = (
        current.where(F.col("business_id").isNotNull() & valid_rating("stars"))
        .groupBy("business_id", utc_date("posted_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("stars").alias("_sum"))
    )
    by_day = Window.partitionBy("business_id").orderBy(F.unix_date("day"))
    recent, previous = by_day.rangeBetween(-(days - 1), 0), by_day.rangeBetween(-(2 * days - 1), -days)
    periods = daily.select(
        "business_id", "day",
        F.sum("_n").over(recent).alias("recent_reviews"), F.sum("_sum").over(recent).alias("_recent"),
        F.sum("_n").over(previous).alias("previous_reviews"), F.sum("_sum").over(previous).alias("_previous"),
    )
    n, m = F.col("recent_reviews"), F.col("previous_reviews")
    fell = periods.where(F.col("_previous") * n - F.col("_recent") * m > threshold * n * m)
    return fell.select(
        "business_id", "day", "recent_reviews", (F.col("_recent") / n).alias("recent_avg_stars"),
        "previous_reviews", (F.col("_previous") / m).alias("previous_avg_stars"),
        (F.col("_previous") / m - F.col("_recent") / n).alias("rating_drop"),
    )


def reviewer_bursts(current: DataFrame, day_min: int = 3, business_min: int = 3) -> DataFrame:
    """Users with at least ``day_min`` reviews on one UTC day or ``business_min`` of one business.

    Both kinds come from one pass over the reviews; a very active user is
    counted down map-side to one row per task, day and business.
    """
    posts = current.where(F.col("user_id").isNotNull()).select(
        "user_id", "business_id", utc_date("posted_at").alias("day"), "posted_at")
    counted = posts.groupingSets([["user_id", "day"], ["user_id", "business_id"]],
                                 "user_id", "day", "business_id").agg(
        F.when(F.grouping("business_id") == 1, "day").otherwise("business").alias("kind"),
        F.count(F.lit(1)).alias("reviews"),
        F.min("posted_at").alias("first_posted_at"),
        F.max("posted_at").alias("last_posted_at"),
    )
    day_burst = (F.col("kind") == "day") & F.col("day").isNotNull() & (F.col("reviews") >= day_min)
    business_burst = F.col("business_id").isNotNull() & (F.col("reviews") >= business_min)
    return counted.where(day_burst | business_burst).select(
        "user_id", "kind", "day", "business_id", "reviews", "first_posted_at", "last_posted_at")


def monthly_sentiment_trend(current: DataFrame) -> DataFrame:
    """Reviews and share per UTC month and sentiment."""
    counts = current.groupBy(
        utc_month_start("posted_at").alias("month"), sentiment("stars").alias("sentiment")
    ).agg(F.count(F.lit(1)).alias("reviews"))
    w = Window.partitionBy("month")
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(w))
