"""A stored index from words to reviews, ranked search in it, and phrases typical of a class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions import CLASS_NAMES, WHITESPACE_CLASS, clean_text, sentiment

SATURATION, LENGTH_SHARE = 1.2, 0.75


def clean_words(text: Column | str) -> Column:
    """Words of the cleaned text; none for null."""
    cleaned = F.coalesce(clean_text(text), F.lit(""))
    return F.array_remove(F.split(cleaned, WHITESPACE_CLASS + "+"), "")


def write_index(reviews: DataFrame, path: str) -> None:
    """Store the entries (word, review_id, occurrences, length) of ``reviews`` below ``path``, and their totals.

    Every file holds the entries of some reviews in order of word, then review.  So
    the entries stay where the reviews are, and a search for a few words skips all
    row groups without them.
    """
    # Rows dealt by review id need no other shuffle to count the words of each review.
    counted = reviews.select("review_id", "text").repartition("review_id").select("review_id", clean_words("text").alias("words"))
    entries = (counted.select("review_id", F.size("words").alias("length"), F.explode("words").alias("word"))
               .groupBy("word", "review_id", "length").agg(F.count(F.lit(1)).alias("occurrences")))
    entries.sortWithinPartitions("word", "review_id").write.mode("overwrite").parquet(f"{path}/entries")
    # Written last: with the totals the index is complete.
    counted.agg(F.count(F.lit(1)).alias("reviews"), F.avg(F.size("words")).alias("mean_length")).write.mode(
        "overwrite").parquet(f"{path}/totals")


def search_index(spark: SparkSession, path: str, searches: Sequence[str], top: int = 10) -> DataFrame:
    """The ``top`` reviews for each search by BM25: search, rank, review_id, score.

    A search is cleaned like the reviews, and each of its words counts once.  A
    review needs at least one of them.  Equal scores are ordered by review id.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string").select(
        "search", F.explode(F.array_distinct(clean_words("search"))).alias("word"))
    words = sorted({row.word for row in asked.select("word").collect()})
    entries = spark.read.parquet(f"{path}/entries").where(F.col("word").isin(words))
    held = entries.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    totals = spark.read.parquet(f"{path}/totals")

    n, rarity = F.col("holders"), F.col("reviews")
    weight = F.log(1 + (rarity - n + 0.5) / (n + 0.5))
    weights = asked.join(held, "word").crossJoin(totals).select("search", "word", "mean_length", weight.alias("weight"))
    f = F.col("occurrences")
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.col("mean_length"))
    scored = (entries.join(F.broadcast(weights), "word")
              .groupBy("search", "review_id")
              .agg(F.round(F.sum(F.col("weight") * (SATURATION + 1) * f / (f + damping)), 6).alias("score")))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "review_id")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "search", "rank", "review_id", "score")


def typical_phrases(reviews: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` two-word phrases most typical of each sentiment class, by log-likelihood ratio.

    A phrase counts once per review.  Counts of all classes are combined per
    phrase before anything is shuffled, so a phrase that most reviews use is as
    cheap as a rare one.
    """
    words = F.transform(F.array(clean_words("text")), lambda w: F.zip_with(
        w, F.slice(w, 2, F.greatest(F.size(w), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b)))[0]
    classed = reviews.select(sentiment("stars").alias("sentiment"), F.array_distinct(F.array_compact(words)).alias("phrases"))
    within = lambda c: F.count_if(F.col("sentiment") == c)
    sizes = classed.agg(*[within(c).alias(f"all_{c}") for c in CLASS_NAMES])
    counts = (classed.select("sentiment", F.explode("phrases").alias("phrase"))
              .groupBy("phrase").agg(*[within(c).alias(c) for c in CLASS_NAMES]))
    sides = F.explode(F.array(*[F.struct(F.lit(c).alias("sentiment"), F.col(c).alias("reviews"), F.col(f"all_{c}").alias("size"))
                                for c in CLASS_NAMES]))
    total, used = sum(F.col(f"all_{c}") for c in CLASS_NAMES), sum(F.col(c) for c in CLASS_NAMES)
    rows = counts.crossJoin(F.broadcast(sizes)).select("phrase", total.alias("n"), used.alias("used"), sides.alias("side")).select(
        "phrase", "n", "used", "side.*")

    inside, size, used, n = (F.col(c).cast("double") for c in ("reviews", "size", "used", "n"))
    term = lambda seen, row, column: F.when(seen > 0, seen * F.log(seen * n / (row * column))).otherwise(0.0)
    score = 2 * (term(inside, size, used) + term(size - inside, size, n - used)
                 + term(used - inside, n - size, used) + term(n - size - used + inside, n - size, n - used))
    best = Window.partitionBy("sentiment").orderBy(F.desc("score"), "phrase")
    return (rows.where(inside * n > used * size).withColumn("score", F.round(score, 6))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("sentiment", "rank", "phrase", "reviews", (F.col("used") - F.col("reviews")).alias("other_reviews"), "score"))
