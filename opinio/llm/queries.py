"""Named corpus queries ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.llm import (bpe, decontamination, language_model, mixing, multiset, personal_data, quality, resharding, search,
                        simhash, url_filter, vectors)
from opinio.llm.common import held_out
from opinio.session import output_path
from opinio.sources.tables import read_table

URL_RULES = [url_filter.Rule("block", "net"), url_filter.Rule("allow", "example.net", "/en/"),
             url_filter.Rule("block", "example.com", "/de/"), url_filter.Rule("allow", "org", "/fr/")]


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one fifth of the ids is held out of training."""
    documents = _texts(spark, data_dir)
    unseen = held_out(F.col("doc_id"), 5, 0)
    model = quality.train(documents, read_table(spark, data_dir, "labels").where(~unseen))
    return quality.score(documents, model).select("doc_id", unseen.alias("held_out"), "score", "predicted")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_texts(spark, data_dir)).select("doc_id", "fingerprint", "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and places by the rules, and all spans."""
    found = personal_data.find_personal_data(_texts(spark, data_dir))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("personal_data", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("personal_data")).alias("spans"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with weighted sources takes from every document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    mixed = mixing.mix_sources(documents)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def edited_text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edit of it, whose last quarter comes from the next document."""
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = _texts(spark, data_dir).withColumn("text", F.coalesce("text", F.lit("")))
    rows = multiset.with_next(texts, "doc_id", "text", ranges, print=multiset.fingerprint(F.col("text")))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    rows = rows.withColumn("n_chars", n.cast("long")).withColumn("edited", F.concat(
        F.substring("text", F.lit(1), n - quarter), F.substring("next.text", F.lit(1), quarter)))
    rows = rows.withColumn("edited_print", multiset.fingerprint(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        multiset.as_text(F.col("print")).alias("fingerprint"),
        multiset.as_text(F.col("edited_print")).alias("edited_fingerprint"),
        multiset.likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        multiset.likeness(F.col("print"), F.col("next.print")).alias("near_next"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every document; one seventh of the ids is held out of training."""
    unseen = held_out(F.col("doc_id"), 7, 2)
    scored = language_model.score_documents(_texts(spark, data_dir), ~unseen)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents moved from six hash shards to eight shards of near equal bytes, moving the fewest bytes.

    The affected shards are written whole, and the result is read back from their files.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_table(spark, data_dir, "documents").withColumns(
        {"size": (F.octet_length(text) + 1).cast("long"), "text_crc32": F.crc32(text)})
    order = F.struct("doc_id", "text_crc32", "size")
    placed = resharding.reshard(documents, F.pmod(F.xxhash64(order), F.lit(6)), F.col("size"), order, 6, 8)
    moved = resharding.rewrite(placed, output_path(spark, "corpus", f"shards-{uuid.uuid4().hex}"))
    return moved.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "old_shard")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = bpe.encode_documents(_texts(spark, data_dir))
    return coded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by rules, and by trees where no rule fits."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding among those of its label."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "n_links", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = decontamination.find_leaks(_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("leaked_items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"),
                        F.size("leaked_items").cast("long").alias("n_items"),
                        F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
                        (F.size("hit_words") > 0).alias("contaminated"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    return search.search(_texts(spark, data_dir), read_table(spark, data_dir, "benchmark"))
