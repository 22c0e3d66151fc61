"""Businesses that reviewers of similar taste liked."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import BisectingKMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_WIDTH = 256


def taste_groups(likes: DataFrame, businesses: DataFrame, groups: int = 20, seed: int = 42) -> DataFrame:
    """``taste`` of each user, at most ``groups``: bisecting k-means over cities and categories of businesses they liked."""
    traits = F.concat(F.split(F.lower(F.coalesce("categories", F.lit(""))), r"\s*,\s*"),
                      F.array(F.concat(F.lit("in "), F.lower(F.trim(F.coalesce("city", F.lit("")))))))
    liked = likes.join(businesses.select("business_id", F.explode(traits).alias("trait")), "business_id", "left")
    profiles = liked.groupBy("user_id").agg(F.collect_set("trait").alias("traits")).checkpoint()
    if profiles.isEmpty():
        return profiles.select("user_id", F.lit(0).alias("taste"))
    stages = [HashingTF(inputCol="traits", outputCol="counts", numFeatures=PROFILE_WIDTH),
              Normalizer(inputCol="counts", outputCol="profile"),
              BisectingKMeans(featuresCol="profile", predictionCol="taste", k=groups, seed=seed)]
    return Pipeline(stages=stages).fit(profiles).transform(profiles).select("user_id", "taste")


def recommend(reviews: DataFrame, businesses: DataFrame, per_user: int = 10, prior: float = 10.0) -> DataFrame:
    """For each user with a like, the ``per_user`` best open businesses that they have not reviewed.

    ``reviews`` holds user_id, business_id and ``liked``.  A business scores
    the share of a taste group's users who like it, drawn towards its share
    among all users as if by ``prior`` more of them.  Whoever reviewed n
    businesses is offered the first n + ``per_user`` of their group's list, so
    enough are left and the rows stay in proportion to the reviews.
    """
    seen = reviews.where("user_id IS NOT NULL").groupBy("user_id", "business_id").agg(F.max("liked").alias("liked")).checkpoint()
    likes = seen.where("liked").select("user_id", "business_id")
    taste = taste_groups(likes, businesses).checkpoint()
    sizes = {r["taste"]: r["count"] for r in taste.groupBy("taste").count().collect()}  # one row per group
    everyone = sum(sizes.values())
    if not everyone:
        return likes.select("user_id", F.lit(1).alias("rank"), "business_id", F.lit(0.0).alias("score"))
    users = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("taste"))
    open_now = businesses.where("is_open = 1").select("business_id").distinct()
    popular = likes.join(open_now, "business_id", "left_semi")
    overall = popular.groupBy("business_id").agg((F.count("*") / everyone).alias("share"))
    inside = popular.join(taste, "user_id").groupBy("taste", "business_id").agg(F.count("*").alias("likes"))
    reviewed = seen.groupBy("user_id").agg(F.count("*").alias("reviewed"))
    longest = reviewed.agg(F.max("reviewed")).first()[0] or 0

    score = (F.coalesce("likes", F.lit(0)) + prior * F.col("share")) / (F.col("users") + prior)
    order = Window.partitionBy("taste").orderBy(F.desc("score"), "business_id")
    lists = (overall.withColumn("taste", F.explode(F.array(*map(F.lit, sizes)))).withColumn("users", users).join(inside, ["taste", "business_id"], "left")
             .select("taste", "business_id", score.alias("score"))
             .withColumn("place", F.row_number().over(order)).where(F.col("place") <= longest + per_user))
    offered = taste.join(reviewed, "user_id").select(
        "user_id", "taste", F.explode(F.sequence(F.lit(1), (F.col("reviewed") + per_user).cast("int"))).alias("place"))
    unseen = offered.join(lists, ["taste", "place"]).join(seen, ["user_id", "business_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy("place")
    return unseen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_user).select(
        "user_id", "rank", "business_id", "score")
