"""Trust in reviewers, from their agreement with other reviewers who are trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions import valid_rating
from opinio.session import work_root

SETTLED = 1e-7
MAX_ROUNDS = 200


def reviewer_trust(reviews: DataFrame, settled: float = SETTLED, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """One row per reviewer with a comparable rating: user_id, businesses, trust.

    A user's rating of a business is the mean of their stars for it; businesses
    rated by one user are left out.  Trust starts at 1.  In each round a rating is
    set against the mean of the business's other users, weighted by their trust,
    and a user's trust becomes 1 / (1 + their mean gap).  Rounds go on until no
    trust changes by more than the share ``settled``.

    Each round sums the ratings of a business before they are joined back, and the
    others' mean is the sum without the user's own part, so a business with very
    many reviewers costs one row in the join.
    """
    work_root(reviews.sparkSession)
    rated = (reviews.where(F.col("user_id").isNotNull() & valid_rating("stars"))
             .groupBy("user_id", "business_id").agg(F.avg("stars").alias("rating")))
    shared = rated.groupBy("business_id").agg(F.count(F.lit(1)).alias("_users")).where("_users > 1").select("business_id")
    ratings = rated.join(shared, "business_id").checkpoint()

    trust = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("businesses"), F.lit(1.0).alias("trust")).checkpoint()
    for _ in range(max_rounds):
        weighted = ratings.join(trust, "user_id")
        sums = weighted.groupBy("business_id").agg(F.sum(F.col("trust") * F.col("rating")).alias("_sum"),
                                                   F.sum("trust").alias("_weight"))
        others = (F.col("_sum") - F.col("trust") * F.col("rating")) / (F.col("_weight") - F.col("trust"))
        trust = (weighted.join(sums, "business_id").groupBy("user_id")
                 .agg(F.first("businesses").alias("businesses"), F.first("trust").alias("_before"),
                      (1 / (1 + F.avg(F.abs(F.col("rating") - others)))).alias("trust")).checkpoint())
        change = trust.agg(F.max(F.abs(F.col("trust") / F.col("_before") - 1))).first()[0]
        trust = trust.drop("_before")
        if change is None or change <= settled:
            break
    return trust
