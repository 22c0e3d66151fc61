"""Text features: tokens, stop words, hashed term frequency and IDF.

The stages are stock MLlib transformers, so the same objects run inside a
saved model and inside the analytic queries.  Vectors are exploded to
``(bucket, value)`` rows with ``unwrap_udt`` and ``explode`` -- no dense
5,000-wide arrays and no Python on the rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    SQLTransformer,
    StopWordsRemover,
    StringIndexerModel,
    Tokenizer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opinio.functions.sentiment import CLASS_NAMES
from opinio.sources.tables import spread

NUM_FEATURES = 5000


def words_but_negations() -> list[str]:
    """The default stop words without those that turn a sentence's meaning round."""
    return [w for w in StopWordsRemover.loadDefaultStopWords("english")
            if w not in ("no", "nor", "not", "cannot") and not w.endswith("n't")]


def text_stages(text_col: str = "text", num_features: int = NUM_FEATURES,
                stop_words: list[str] | None = None) -> list[Transformer]:
    """Null-safe text -> words -> filtered_words -> rawFeatures.

    Null text is read as empty text.  Unless given, the stop list is MLlib's default
    English list (181 words, negations included), compared ignoring case.
    """
    default = StopWordsRemover.loadDefaultStopWords("english")
    return [
        SQLTransformer(
            statement=f"SELECT *, coalesce(`{text_col}`, '') AS text_input FROM __THIS__"
        ),
        Tokenizer(inputCol="text_input", outputCol="words"),
        StopWordsRemover(inputCol="words", outputCol="filtered_words", caseSensitive=False,
                         stopWords=default if stop_words is None else stop_words),
        HashingTF(inputCol="filtered_words", outputCol="rawFeatures", numFeatures=num_features),
    ]


def apply_text_stages(df: DataFrame, text_col: str = "text",
                      num_features: int = NUM_FEATURES) -> DataFrame:
    """Add ``words``, ``filtered_words`` and ``rawFeatures``; no fitting needed."""
    return PipelineModel(text_stages(text_col, num_features)).transform(df).drop("text_input")


def class_order(sentiments: DataFrame, col: str = "sentiment",
                universe: tuple[str, ...] = CLASS_NAMES) -> list[str]:
    """Classes by descending count, ties by name; unseen classes of ``universe`` last.

    Only the per-class counts (one row per class) reach the driver.
    """
    counts = sentiments.groupBy(col).count().where(F.col(col).isNotNull()).collect()
    seen = sorted(((-r["count"], r[col]) for r in counts))
    labels = [name for _, name in seen]
    labels += sorted(c for c in universe if c not in labels)
    return labels


def label_indexer(labels: list[str], input_col: str = "sentiment",
                  output_col: str = "label") -> StringIndexerModel:
    """A label dictionary with a fixed order; its metadata names the classes."""
    return StringIndexerModel.from_labels(
        labels, inputCol=input_col, outputCol=output_col, handleInvalid="error"
    )


def fit_features(train: DataFrame, text_col: str = "text",
                 num_features: int = NUM_FEATURES, labels: list[str] | None = None,
                 with_label: bool = True) -> PipelineModel:
    """Fit the label dictionary and document frequencies on ``train``.

    Returns one PipelineModel: label index (optional), text stages and the
    IDF weights.  Transforming adds ``label`` and ``features``.
    """
    stages: list = []
    if with_label:
        stages.append(label_indexer(labels if labels is not None else class_order(train)))
    stages += text_stages(text_col, num_features)
    stages.append(IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=0))
    return Pipeline(stages=stages).fit(train)


def fit_and_featurize(rows: DataFrame, fit_filter=None, text_col: str = "text",
                      num_features: int = NUM_FEATURES, with_label: bool = True,
                      labels: list[str] | None = None, stop_words: list[str] | None = None):
    """Fit label dictionary and IDF on the rows passing ``fit_filter``; featurize all rows.

    The text stages run once, on rows spread over all tasks: the hashed term frequencies are persisted,
    without the texts and tokens they come from, then the label counts, the
    IDF fit and the weighting all read them.
    Returns ``(model, featurized, release)``; call ``release()`` once the
    featurized rows have been written.
    """
    from pyspark import StorageLevel
    from pyspark.ml.feature import IDF

    stages = text_stages(text_col, num_features, stop_words)
    hashed = PipelineModel(stages).transform(spread(rows)).drop(text_col, "text_input", "words", "filtered_words").persist(
        StorageLevel.MEMORY_AND_DISK)
    fit_rows = hashed if fit_filter is None else hashed.where(fit_filter)
    front: list = []
    if with_label:
        indexer = label_indexer(labels if labels is not None else class_order(fit_rows))
        front.append(indexer)
    idf_model = IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=0).fit(fit_rows)
    model = PipelineModel([*front, *stages, idf_model])
    out = idf_model.transform(front[0].transform(hashed) if front else hashed)
    return model, out, hashed.unpersist


def vector_entries(df: DataFrame, vec_col: str, value_name: str,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per stored entry of a sparse vector: ``bucket`` and the value.

    ``explode_outer`` plus a filter on its output keeps Spark from inferring
    a non-empty-array filter that it would push below the feature stages,
    evaluating them twice.
    """
    v = F.unwrap_udt(F.col(vec_col))
    entries = F.arrays_zip(v["indices"].alias("b"), v["values"].alias("w"))
    return (
        df.select(*keep, F.explode_outer(entries).alias("_e"))
        .where(F.col("_e").isNotNull())
        .select(*keep, F.col("_e.b").alias("bucket"), F.col("_e.w").alias(value_name))
    )


def document_frequencies(hashed: DataFrame, vec_col: str = "rawFeatures",
                         num_features: int = NUM_FEATURES) -> DataFrame:
    """Per bucket 0..num_features-1: documents with a nonzero count, and the IDF weight.

    ``weight = ln((N + 1) / (df + 1))``; N is the number of documents.  The
    per-bucket counts are a partial then final aggregate, so the shuffle
    carries at most one row per bucket per task.
    """
    entries = vector_entries(hashed, vec_col, "count").where(F.col("count") != 0)
    df_counts = entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("document_frequency"))
    n_docs = hashed.select(F.count(F.lit(1))).scalar()
    buckets = hashed.sparkSession.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    joined = buckets.join(df_counts, "bucket", "left").select(
        "bucket", F.coalesce("document_frequency", F.lit(0)).cast("long").alias("document_frequency")
    )
    return joined.withColumn(
        "weight", F.log((n_docs + 1.0) / (F.col("document_frequency") + 1.0))
    )


def term_statistics(tokens: DataFrame, tokens_col: str = "filtered_words") -> DataFrame:
    """Per distinct token: documents containing it and total occurrences.

    Each row is one document.  Every row emits one (token, 1, 0) entry per
    token and one (token, 0, 1) entry per distinct token, through a single
    outer generator (no inferred filter re-runs the text stages), so the
    text is tokenized once; one aggregation that combines
    map-side then sums both, and a very common token costs one row per task
    in the shuffle.
    """
    t = F.col(tokens_col)
    entries = F.concat(
        F.transform(t, lambda x: F.struct(x.alias("token"), F.lit(1).alias("_occ"),
                                          F.lit(0).alias("_doc"))),
        F.transform(F.array_distinct(t), lambda x: F.struct(x.alias("token"), F.lit(0).alias("_occ"),
                                                            F.lit(1).alias("_doc"))),
    )
    return tokens.select(F.inline_outer(entries)).where(F.col("token").isNotNull()).groupBy(
        "token").agg(
        F.sum("_doc").cast("long").alias("documents"),
        F.sum("_occ").cast("long").alias("occurrences"),
    )


def feature_preview(features: DataFrame, n: int = 5, vec_col: str = "features",
                    width: int = 60) -> DataFrame:
    """The first ``n`` feature rows by review id, with the vector written as text.

    Each row shows its label, the number of stored entries and the vector,
    cut to ``width`` characters like the processed-review preview.
    """
    from opinio.functions import shorten

    v = F.unwrap_udt(F.col(vec_col))
    head = features.orderBy("review_id").limit(n)
    text = F.concat(
        F.lit("("), v["size"].cast("string"), F.lit(",["),
        F.array_join(v["indices"].cast("array<string>"), ","), F.lit("],["),
        F.array_join(v["values"].cast("array<string>"), ","), F.lit("])"),
    )
    return head.select("review_id", "label", F.size(v["indices"]).alias("entries"),
                       shorten(text, width).alias(vec_col))
