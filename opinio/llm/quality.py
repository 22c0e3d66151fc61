"""Text quality from a byte-level convolutional network in NumPy.

A text is read as its UTF-8 bytes in overlapping chunks of 16, one every four
bytes, from the first byte to the last.  Each chunk is embedded and passed
through learned filters; every filter keeps its largest response over the
whole text, and the maxima are combined into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.llm.common import packed, prepare_workers, unpacked

STEP, STEPS = 4, 4  # a chunk is STEPS steps of STEP bytes
PIECE = 1 << 18  # bytes embedded at a time


@dataclass
class ByteConvolution:
    """Weights: byte embedding, filters, and the combination of their maxima."""

    embedding: np.ndarray  # (256, depth)
    filters: np.ndarray  # (STEPS, STEP * depth, n_filters)
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def blocks(self, data: bytes) -> np.ndarray:
        """Embedded steps of a text, zero-padded so that the last chunk starts in the text."""
        n = max(1, -(-len(data) // STEP))
        padded = np.zeros((n + STEPS - 1) * STEP, np.uint8)
        padded[:len(data)] = np.frombuffer(data, np.uint8)
        return padded.reshape(-1, STEP)

    def responses(self, blocks: np.ndarray) -> np.ndarray:
        """Filter responses of every chunk: one row per step that starts a chunk."""
        embedded = self.embedding[blocks].reshape(len(blocks), -1)
        wide = embedded @ self.filters.transpose(1, 0, 2).reshape(embedded.shape[1], -1)
        f, n = self.filters.shape[2], len(blocks) - STEPS + 1
        return sum(wide[k:k + n, k * f:(k + 1) * f] for k in range(STEPS))

    def maxima(self, data: bytes) -> np.ndarray:
        blocks = self.blocks(data)
        steps = PIECE // STEP
        return np.max([self.responses(blocks[i:i + steps + STEPS - 1]).max(0)
                       for i in range(0, len(blocks) - STEPS + 1, steps)], axis=0)

    def probability(self, data: bytes) -> float:
        z = float(np.maximum(self.maxima(data) + self.bias, 0) @ self.weights + self.offset)
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(texts: list[bytes], labels: np.ndarray, n_filters: int = 12, depth: int = 4,
        epochs: int = 6, rate: float = 0.01, seed: int = 11) -> ByteConvolution:
    """Fit by Adam on the logistic loss; gradients reach the chunks that gave the maxima."""
    rng = np.random.default_rng(seed)
    model = ByteConvolution(rng.normal(0, 0.5, (256, depth)).astype(np.float32),
                            rng.normal(0, 0.25, (STEPS, STEP * depth, n_filters)).astype(np.float32),
                            np.zeros(n_filters, np.float32), rng.normal(0, 0.3, n_filters).astype(np.float32), 0.0)
    params = [model.embedding, model.filters, model.bias, model.weights, np.zeros(1, np.float32)]
    means, squares = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    step, batch = 0, 16
    for _ in range(epochs if len(texts) else 0):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            grads = [np.zeros_like(p) for p in params]
            chosen = order[start:start + batch]
            for i in chosen:
                blocks = model.blocks(texts[i])
                out = model.responses(blocks)
                at = out.argmax(0)
                hidden = np.maximum(out[at, np.arange(n_filters)] + model.bias, 0)
                z = np.clip(hidden @ model.weights + params[4][0], -30, 30)
                error = (1 / (1 + np.exp(-z)) - labels[i]) / len(chosen)
                grads[4][0] += error
                grads[3] += error * hidden
                back = error * model.weights * (hidden > 0)
                grads[2] += back
                chunks = blocks[at[:, None] + np.arange(STEPS)]  # (filter, STEPS, STEP)
                inputs = model.embedding[chunks].reshape(n_filters, STEPS, -1)
                grads[1] += np.einsum("f,fsd->sdf", back, inputs)
                np.add.at(grads[0], chunks, (back * model.filters).transpose(2, 0, 1).reshape(*chunks.shape, depth))
            step += 1
            for p, g, m, s in zip(params, grads, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
            model.offset = float(params[4][0])
    return model


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", max_documents: int = 2000, max_bytes: int = 20_000) -> ByteConvolution:
    """Fit on labelled documents.

    At most about ``max_documents`` labelled documents, chosen by a hash of
    their id and of at most ``max_bytes`` bytes each, bound what reaches the
    driver.  Rows without a label or text are not used.  Without any training
    row the model is neutral and untrained.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_label"))
    share = min(1.0, max_documents / max(1, known.count()))
    chosen = (known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(share * 1_000_000))
              .groupBy("_id").agg(F.max("_label").alias("_label")).limit(2 * max_documents))
    rows = (documents.where(F.octet_length(text_col) <= max_bytes)
            .join(F.broadcast(chosen), F.col(id_col) == F.col("_id"))
            .select(F.col(text_col).cast("binary").alias("text"), "_label", "_id")
            .limit(2 * max_documents).collect())
    rows.sort(key=lambda r: (r["_id"], bytes(r["text"])))
    return fit([bytes(r["text"]) for r in rows], np.array([r["_label"] for r in rows], np.float32))


def score(documents: DataFrame, model: ByteConvolution, text_col: str = "text",
          threshold: float = 0.3) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``, 1 from ``threshold`` on.

    The whole text is read, whatever its length; a null text counts as empty,
    and an empty text has a score like any other.
    """
    prepare_workers(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def probability(text: pa.Array) -> pa.Array:
        network = shared.value
        return pa.array([network.probability(t.as_py() or b"") for t in text], pa.float64())

    scored = packed(documents, score=probability(documents[text_col].cast("binary")))
    return unpacked(scored, score=F.col("score"),
                    predicted=(F.col("score") >= threshold).cast("int"))

