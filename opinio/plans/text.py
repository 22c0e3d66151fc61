"""Queries and jobs over review text: tokens, hashed features and IDF."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions import clean_text, sentiment, split_side
from opinio.operators import approx
from opinio.operators import features as feat
from opinio.plans.reviews import processed_dump
from opinio.session import output_path
from opinio.sources.tables import review_records


def _with_text_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    r = review_records(spark, data_dir).select(
        "review_id", "text", sentiment("stars").alias("sentiment")
    )
    return feat.apply_text_stages(r)


def filtered_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_text_stages(spark, data_dir).select(
        "review_id", F.col("filtered_words").alias("filtered_tokens")
    )


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes numbered from 0 by descending row count, ties by name.

    The window orders the per-class counts: one row per class.
    """
    counts = review_records(spark, data_dir).groupBy(
        sentiment("stars").alias("sentiment")
    ).agg(F.count(F.lit(1)).alias("reviews"))
    w = Window.orderBy(F.col("reviews").desc(), F.col("sentiment"))
    return counts.select(
        "sentiment", (F.row_number().over(w) - 1).cast("double").alias("label"), "reviews"
    )


def hashed_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    hashed = _with_text_stages(spark, data_dir)
    return feat.vector_entries(hashed, "rawFeatures", "count", keep=("review_id",))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.document_frequencies(_with_text_stages(spark, data_dir).select("rawFeatures"))


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket counts times the IDF weight fitted on all rows; no normalisation."""
    rows = review_records(spark, data_dir).select("review_id", "text")
    model = feat.fit_features(rows, with_label=False)
    return feat.vector_entries(model.transform(rows), "features", "weight", keep=("review_id",))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.term_statistics(_with_text_stages(spark, data_dir))


def top_terms_by_sentiment(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty filtered tokens per sentiment.

    Counts combine map-side per (sentiment, token); ``row_number() <= k``
    lets Spark keep only ``k`` rows per class and task before the final
    window, so a class with a huge vocabulary never lands in one task whole.
    """
    toks = _with_text_stages(spark, data_dir).select(
        "sentiment", F.explode_outer("filtered_words").alias("token")
    ).where(F.col("token") != "")
    counts = toks.groupBy("sentiment", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    # Totals come from the per-token counts, so both branches share one
    # exchange and the text is tokenized once.
    totals = counts.groupBy("sentiment").agg(F.sum("occurrences").alias("_total"))
    w = Window.partitionBy("sentiment").orderBy(F.col("occurrences").desc(), F.col("token"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(totals, "sentiment").select(
        "sentiment", F.col("rank").cast("int").alias("rank"), "token", "occurrences",
        (F.col("occurrences") / F.col("_total")).alias("share"),
    )


def heavy_hitter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.heavy_hitters(_with_text_stages(spark, data_dir))


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_vocabulary(_with_text_stages(spark, data_dir))


# ---------------------------------------------------------------- feature jobs


def featurize(processed: DataFrame, features_path: str, model_path: str | None = None
              ) -> DataFrame:
    """Fit label dictionary and IDF on all rows and store the features.

    Writes ``review_id, label, features`` as Parquet (the label column keeps
    its class names as ML metadata) and, when ``model_path`` is given, the
    fitted PipelineModel.  Returns the stored table read back.
    """
    model, featurized, release = feat.fit_and_featurize(processed.select("review_id", "text",
                                                                         "sentiment"))
    try:
        featurized.select("review_id", "label", "features").write.mode("overwrite").parquet(
            features_path)
    finally:
        release()
    if model_path:
        model.write().overwrite().save(model_path)
    return processed.sparkSession.read.parquet(features_path)


def featurize_reviews(spark: SparkSession, data_dir: str, features_path: str | None = None,
                      model_path: str | None = None) -> DataFrame:
    """Featurize the whole processed dump and return the stored entries exploded."""
    features_path = features_path or output_path(spark, "features", "reviews")
    model_path = model_path or output_path(spark, "features", "model")
    stored = featurize(processed_dump(spark, data_dir), features_path, model_path)
    return feat.vector_entries(stored, "features", "weight", keep=("review_id", "label"))


def feature_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store the feature table, copy it whole to a snapshot, and read the snapshot back."""
    root = root or output_path(spark, "feature_roundtrip")
    stored = featurize(processed_dump(spark, data_dir), f"{root}/features")
    stored.write.mode("overwrite").parquet(f"{root}/snapshot")
    snap = spark.read.parquet(f"{root}/snapshot")
    return feat.vector_entries(snap, "features", "weight", keep=("review_id", "label"))


def fitted_features_table(records: DataFrame, seed: int = 42) -> tuple[PipelineModel, DataFrame]:
    """Fit text statistics and labels on the training side; featurize every row."""
    rows = records.select("review_id", "text", sentiment("stars").alias("sentiment"),
                          split_side("review_id", seed).alias("split"))
    model = feat.fit_features(rows.where(F.col("split") == "train"))
    return model, model.transform(rows)


def fitted_features(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Features of every row, fitted on the training side; the fitted labels and weights are saved."""
    model, out = fitted_features_table(review_records(spark, data_dir))
    model.write().overwrite().save(model_path or output_path(spark, "fitted_features", "model"))
    return feat.vector_entries(out, "features", "weight", keep=("review_id", "split", "label"))


def near_duplicate_reviews(spark: SparkSession, data_dir: str, threshold: float = 0.8
                           ) -> DataFrame:
    """Pairs of current reviews whose distinct filtered tokens nearly coincide."""
    from opinio.operators.near_duplicates import near_duplicate_pairs
    from opinio.plans.reviews import current_reviews

    docs = feat.apply_text_stages(current_reviews(spark, data_dir).select("review_id", "text"))
    return near_duplicate_pairs(docs, threshold)


def copied_review_groups(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Current reviews that copy one another, directly or through further copies, by group."""
    from opinio.operators.near_duplicates import copied_groups
    from opinio.plans.reviews import current_reviews

    docs = feat.apply_text_stages(current_reviews(spark, data_dir).select("review_id", "text"))
    return copied_groups(docs, threshold)


def complaint_topics(spark: SparkSession, data_dir: str, topics: int = 8, terms: int = 10,
                     vocabulary: int = 5000) -> DataFrame:
    """Topics of the current negative reviews, most frequent first.

    Topics come from latent Dirichlet allocation over the ``vocabulary`` most
    frequent terms.  A review counts for its strongest topic; one without any
    of these terms counts for none, but is part of the total behind ``share``.
    """
    from opinio.plans.reviews import current_reviews

    letters = current_reviews(spark, data_dir).where(sentiment("stars") == "negative").select(
        clean_text("text").alias("text"))
    words = feat.apply_text_stages(letters).select(F.filter("filtered_words", lambda w: F.length(w) > 1).alias("words"))
    path = output_path(spark, "complaint_words", uuid.uuid4().hex)
    words.write.parquet(path)
    words = spark.read.parquet(path)
    total = words.count()
    used = words.where(F.size("words") > 0)
    schema = "topic int, terms array<string>, reviews long, share double"
    if used.isEmpty():
        return spark.createDataFrame([], schema)
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary).fit(used)
    counted = counter.transform(used).select("features").persist()
    # A small offset lets the first batches move the topics; reviews are short, so few topics each.
    model = LDA(k=topics, maxIter=40, seed=42, optimizer="online", learningOffset=10.0, subsamplingRate=0.25,
                docConcentration=[0.1], topicConcentration=0.01).fit(counted)
    weights = vector_to_array("topicDistribution")
    strongest = (F.array_position(weights, F.array_max(weights)) - 1).cast("int")
    sizes = {r["t"]: r["n"] for r in model.transform(counted).groupBy(strongest.alias("t")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    counted.unpersist()
    typical = {r["topic"]: [counter.vocabulary[i] for i in r["termIndices"]]
               for r in model.describeTopics(terms).collect()}
    ranked = sorted(typical, key=lambda t: (-sizes.get(t, 0), t))
    return spark.createDataFrame([(i + 1, typical[t], sizes.get(t, 0), sizes.get(t, 0) / total)
                                  for i, t in enumerate(ranked)], schema)


# Reference SQL (DuckDB dialect).

LABEL_INDEX_SQL = """
SELECT sentiment, (row_number() OVER (ORDER BY reviews DESC, sentiment) - 1)::DOUBLE AS label,
       reviews
FROM (SELECT CASE WHEN stars >= 4 THEN 'positive' WHEN stars = 3 THEN 'neutral'
                  ELSE 'negative' END AS sentiment, count(*) AS reviews
      FROM review_records GROUP BY 1)
"""
