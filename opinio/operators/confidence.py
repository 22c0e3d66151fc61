"""Confidence intervals of model metrics.

A metric depends only on how many reviews fall into each pair of true and
predicted class.  Drawing N reviews with replacement therefore equals drawing N
times from those few pairs, so intervals come from the confusion table alone and
cost the same for a thousand reviews and for a billion.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from opinio.session import ship_package

METRICS = ("accuracy", "f1", "recall", "precision", "rmse")
SAMPLES = 20_000
LEVEL = 0.95


def metrics_of(label: np.ndarray, prediction: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Metrics for each row of ``counts``, whose columns are pairs of true and predicted class."""
    n = counts.sum(1)
    right = counts[:, label == prediction].sum(1)
    f1, precision = np.zeros(len(counts)), np.zeros(len(counts))
    for c in np.unique(label):
        support, predicted = counts[:, label == c].sum(1), counts[:, prediction == c].sum(1)
        hits = counts[:, (label == c) & (prediction == c)].sum(1)
        f1 += support * (2 * hits / np.maximum(support + predicted, 1))
        precision += support * (hits / np.maximum(predicted, 1))
    return {"accuracy": right / n, "f1": f1 / n, "recall": right / n, "precision": precision / n,
            "rmse": np.sqrt(counts @ (label - prediction) ** 2 / n)}


def metric_intervals(confusion: DataFrame) -> DataFrame:
    """Each metric of each run and model with its interval, from ``confusion`` (run_id, model, label, prediction, reviews).

    Samples are seeded by run and model, so the same table gives the same rows.
    """
    ship_package(confusion.sparkSession)

    def intervals(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values(["label", "prediction"])
        run_id, model = table["run_id"].iloc[0], table["model"].iloc[0]
        pairs = table["label"].to_numpy(), table["prediction"].to_numpy()
        counts = table["reviews"].to_numpy(np.int64)
        rng = np.random.default_rng(zlib.crc32(f"{run_id}\n{model}".encode()))
        drawn = metrics_of(*pairs, rng.multinomial(counts.sum(), counts / counts.sum(), SAMPLES))
        values = metrics_of(*pairs, counts[None, :])
        tail = (1 - LEVEL) / 2
        return pd.DataFrame([(run_id, model, m, values[m][0], *np.quantile(drawn[m], [tail, 1 - tail])) for m in METRICS],
                            columns=["run_id", "model", "metric", "value", "lower", "upper"])

    return confusion.groupBy("run_id", "model").applyInPandas(
        intervals, "run_id string, model string, metric string, value double, lower double, upper double")
