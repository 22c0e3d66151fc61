"""Training experiments: which text to learn from, and which ratings the text contradicts."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions import sentiment
from opinio.functions.sentiment import CLASS_NAMES, valid_rating
from opinio.operators import evaluation as ev
from opinio.operators import features as feat
from opinio.operators import models as mdl
from opinio.plans.reviews import current_reviews, processed_dump
from opinio.plans.training import fit_concurrently, split_rows
from opinio.session import output_path

TEXT_INPUTS = ("raw", "clean", "negations")


def compare_text_inputs(processed: DataFrame) -> DataFrame:
    """Metrics of each model trained on raw text, cleaned text, and raw text with its negations kept."""
    parts = []
    for name in TEXT_INPUTS:
        rows = split_rows(processed, text_col="clean_text" if name == "clean" else "text")
        _, featurized, release = feat.fit_and_featurize(
            rows, fit_filter=F.col("split") == "train", stop_words=feat.words_but_negations() if name == "negations" else None)
        path = output_path(processed.sparkSession, "text_inputs", uuid.uuid4().hex)
        try:
            featurized.select("split", "label", "features").write.parquet(path)
        finally:
            release()
        featurized = processed.sparkSession.read.parquet(path)
        fitted = fit_concurrently(featurized.where("split = 'train'"), mdl.MODEL_NAMES)
        test = featurized.where("split = 'test'")
        parts += [model.transform(test).select(F.lit(model_name).alias("model"), F.lit(name).alias("text_input"), "label", "prediction")
                  for model_name, model in fitted.items()]
    group = ("model", "text_input")
    metrics = ev.model_metrics(ev.confusion_table(reduce(DataFrame.unionByName, parts), group).checkpoint(), group)
    place = F.array_position(F.array(*map(F.lit, TEXT_INPUTS)), F.col("text_input"))
    first = Window.partitionBy().orderBy(F.desc("accuracy"), place, ev.model_rank())  # nine rows
    return metrics.withColumn("best", F.row_number().over(first) == 1)


def compare_text_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_text_inputs(processed_dump(spark, data_dir))


def contradicted_ratings(reviews: DataFrame, threshold: float = 0.9, folds: int = 5) -> DataFrame:
    """Each review's sentiment as predicted by a model that has seen neither it nor its text.

    Equal texts share a fold, and every fold is scored by a logistic
    regression fitted on the others, document frequencies included.  With no
    other text to learn from, all classes are equally likely.
    """
    rows = reviews.where(valid_rating("stars")).select(
        "review_id", "stars", "text", sentiment("stars").alias("sentiment"),
        F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(folds)).alias("fold"))
    labels = feat.class_order(rows)
    stages = [feat.label_indexer(labels), *feat.text_stages()]
    hashed = PipelineModel(stages).transform(rows).select(
        "review_id", "stars", "sentiment", "fold", "label", "rawFeatures").checkpoint()
    present = [r["fold"] for r in hashed.select("fold").distinct().collect()]

    def score(fold: int) -> DataFrame:
        own, others = hashed.where(F.col("fold") == fold), hashed.where(F.col("fold") != fold)
        if len(present) == 1:
            return own.withColumns({"prediction": F.lit(0.0), "top": F.lit(1 / len(CLASS_NAMES))})
        idf = IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=0).fit(others)
        model = mdl.classifier(mdl.LOGISTIC_REGRESSION).fit(idf.transform(others))
        return model.transform(idf.transform(own)).withColumn("top", F.array_max(vector_to_array("probability")))

    with ThreadPoolExecutor(folds) as pool:
        scored = [s.select("review_id", "stars", "sentiment", "prediction", "top") for s in pool.map(score, present)]
    if not scored:
        scored = [hashed.select("review_id", "stars", "sentiment", F.lit(0.0).alias("prediction"), F.lit(0.0).alias("top"))]
    predicted = F.element_at(F.array(*map(F.lit, labels)), F.col("prediction").cast("int") + 1)
    return reduce(DataFrame.union, scored).select(
        "review_id", "stars", "sentiment", predicted.alias("predicted_sentiment"), F.col("top").alias("probability"),
        ((predicted != F.col("sentiment")) & (F.col("top") >= threshold)).alias("suspect"))


def suspect_ratings(spark: SparkSession, data_dir: str, threshold: float = 0.9) -> DataFrame:
    """Current reviews whose text contradicts their stars."""
    return contradicted_ratings(current_reviews(spark, data_dir), threshold)
