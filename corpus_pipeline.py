"""Prepare a text corpus for training: score, de-duplicate, redact, mix, encode.

Each stage takes ``(spark, docs, data_dir)`` and works on everything its
predecessor kept.  Its result is written to shared storage before the next
stage reads it, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm import bpe, mixing, personal_data, quality, simhash
from opinio.llm.common import stored
from opinio.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labelled ones, rejects."""
    model = quality.train(docs, read_table(spark, data_dir, "labels"))
    return quality.score(docs, model).where("predicted = 1").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id."""
    return simhash.keep_one(docs).select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the new text."""
    found = personal_data.find_personal_data(docs)
    text = personal_data.redact(F.col("text"), F.col("personal_data"))
    return found.withColumn("text", text).withColumn(
        "n_chars", F.when(F.size("personal_data") > 0, F.length("text").cast(docs.schema["n_chars"].dataType))
        .otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its share of the words."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs).select("doc_id", "source", "lang", "token_ids",
                                             F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
