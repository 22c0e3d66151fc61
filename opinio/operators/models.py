"""Sentiment classifiers and scoring pipelines (MLlib models)."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.operators.trees import fit_trees

LOGISTIC_REGRESSION = "Logistic Regression"
DECISION_TREE = "Decision Tree"
RANDOM_FOREST = "Random Forest"
MODEL_NAMES = (LOGISTIC_REGRESSION, DECISION_TREE, RANDOM_FOREST)


def classifier(name: str, seed: int = 42):
    """The estimator behind a model name, with the pipeline's fixed parameters."""
    common = dict(featuresCol="features", labelCol="label")
    if name == LOGISTIC_REGRESSION:
        # Multinomial, 20 iterations, no regularisation, intercept and
        # standardised features, tolerance 1e-6.
        return LogisticRegression(maxIter=20, regParam=0.0, elasticNetParam=0.0,
                                  fitIntercept=True, standardization=True, tol=1e-6,
                                  family="multinomial", **common)
    if name == DECISION_TREE:
        return DecisionTreeClassifier(maxDepth=5, impurity="gini", maxBins=32,
                                      minInstancesPerNode=1, seed=seed, **common)
    if name == RANDOM_FOREST:
        return RandomForestClassifier(numTrees=20, maxDepth=5, impurity="gini", maxBins=32,
                                      bootstrap=True, featureSubsetStrategy="sqrt", seed=seed,
                                      **common)
    raise ValueError(f"unknown model {name!r}")


def fit_all(train: DataFrame, learners: list, class_weights: dict[float, float] | None = None) -> list:
    """Fit all learners at the same time; trees and forests share their passes over the rows.

    ``class_weights`` gives what a training row of each label counts.
    """
    linear = [x for x in learners if isinstance(x, LogisticRegression)]
    trees = [x for x in learners if not isinstance(x, LogisticRegression)]
    weighted = train
    if class_weights:
        weight = F.coalesce(*[F.when(F.col("label") == label, w) for label, w in class_weights.items()])
        weighted = train.withColumn("weight", weight)
        linear = [x.setWeightCol("weight") for x in linear]
    with ThreadPoolExecutor(len(linear) + 1) as pool:
        grown = pool.submit(fit_trees, train, trees, class_weights)
        fitted = dict(zip(linear, pool.map(lambda x: x.fit(weighted), linear)))
        fitted |= zip(trees, grown.result())
    return [fitted[x] for x in learners]


def class_probabilities(predictions: DataFrame, keep: tuple[str, ...],
                        n_classes: int = 3) -> DataFrame:
    """Flatten MLlib's probability vector into ``p0 .. p{n-1}``."""
    probs = vector_to_array("probability")
    return predictions.select(*keep, "label", "prediction",
                              *[probs[i].alias(f"p{i}") for i in range(n_classes)])


def scoring_pipeline(feature_model: PipelineModel, fitted_classifier: Transformer,
                     labels: list[str]) -> PipelineModel:
    """Text stages + IDF + classifier + class names, as one loadable model.

    The label dictionary of ``feature_model`` is not needed to score raw
    text, so it is replaced by ``IndexToString`` holding the same names.
    """
    text_and_idf = [s for s in feature_model.stages if not isinstance(s, StringIndexerModel)]
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=labels)
    return PipelineModel([*text_and_idf, fitted_classifier, to_name])


def model_labels(model: PipelineModel) -> list[str]:
    """Class names of a scoring pipeline, in index order."""
    last = model.stages[-1]
    return list(last.getLabels())


def score_text(model: PipelineModel, rows: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Predicted class name and class probabilities (as an array) for raw text rows."""
    scored = model.transform(rows)
    return scored.select(*keep, "predicted_sentiment",
                         vector_to_array("probability").alias("probabilities"))
