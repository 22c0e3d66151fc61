"""Streaming jobs over landed feed lines.

Each job takes a landing folder (``source``), an output root and a
checkpoint folder, runs until the available input is processed
(``availableNow``) or forever (``continuous=True``), and returns the
current output table.  Restarting with the same checkpoint resumes after
the last committed micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opinio.functions import sentiment
from opinio.functions.time import utc_date, utc_truncate
from opinio.operators import models as mdl
from opinio.operators import prepare as prep
from opinio.sources import feed as fp
from opinio.streaming import sinks

FEED_SCHEMA = "feed_seq bigint, source_file string, line_no bigint, landed_at timestamp, line string"
PREPARED_SCHEMA = ("feed_seq bigint, landed_at timestamp, review_id string, user_id string, "
                   "stars double, text string, sentiment string, clean_text string")
SCORED_SCHEMA = ("feed_seq bigint, review_id string, landed_at timestamp, "
                 "predicted_sentiment string, probability double")


@dataclass(frozen=True)
class StreamSource:
    """A folder of landed feed files, searched recursively (such as one subfolder
    per landing day); ``glob`` narrows it to matching file names."""

    path: str
    glob: str | None = None
    max_files_per_trigger: int | None = None
    recursive: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(FEED_SCHEMA)
        if self.recursive:
            reader = reader.option("recursiveFileLookup", "true")
        if self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.path)


def _run(writer, checkpoint: str, continuous: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(processingTime="10 seconds") if continuous else writer.trigger(
        availableNow=True)
    query = writer.start()
    if not continuous:
        query.awaitTermination()
    return query


# ------------------------------------------------------------- prepare / score


def _prepared(lines: DataFrame) -> DataFrame:
    return fp.parse_lines(lines, fp.PREPARE_LINE_FIELDS, skip_blank=True)


def stream_prepare(spark: SparkSession, source: StreamSource, out_root: str, checkpoint: str,
                   continuous: bool = False) -> DataFrame | None:
    """Landed lines -> processed rows and rejects, each written once per line."""
    processed_root, rejects_root = f"{out_root}/processed", f"{out_root}/rejects"

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = _prepared(batch)
        accepted = parsed.where(F.col("status") == "accepted")
        sinks.append_batch(prep.prepare(accepted, keep=("feed_seq", "landed_at")),
                           processed_root, batch_id)
        sinks.append_batch(parsed.where(F.col("status") == "rejected").select(
            "feed_seq", "source_file", "line_no", "landed_at", "line", "reason"),
            rejects_root, batch_id)

    _run(source.read(spark).writeStream.foreachBatch(write), checkpoint, continuous)
    return sinks.read_appended(spark, processed_root, PREPARED_SCHEMA)


def stream_score(spark: SparkSession, source: StreamSource, model: PipelineModel, out_root: str,
                 checkpoint: str, continuous: bool = False) -> DataFrame | None:
    """Score accepted lines with a saved model as they land; rejects go to their own sink."""
    scored_root, rejects_root = f"{out_root}/scored", f"{out_root}/rejects"

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = _prepared(batch)
        accepted = parsed.where(F.col("status") == "accepted").select(
            "feed_seq", "review_id", "landed_at", "text")
        scored = mdl.score_text(model, accepted, keep=("feed_seq", "review_id", "landed_at"))
        sinks.append_batch(scored.select(
            "feed_seq", "review_id", "landed_at", "predicted_sentiment",
            F.array_max("probabilities").alias("probability")), scored_root, batch_id)
        sinks.append_batch(parsed.where(F.col("status") == "rejected").select(
            "feed_seq", "source_file", "line_no", "landed_at", "line", "reason"),
            rejects_root, batch_id)

    _run(source.read(spark).writeStream.foreachBatch(write), checkpoint, continuous)
    return sinks.read_appended(spark, scored_root, SCORED_SCHEMA)


# ------------------------------------------------------------------ aggregates


def _accepted(lines: DataFrame) -> DataFrame:
    parsed = fp.parse_lines(lines)
    return parsed.where(F.col("status") == "accepted").withColumnRenamed("date", "posted_at")


def _upsert_aggregate(spark: SparkSession, aggregated: DataFrame, keys: list[str], root: str,
                      checkpoint: str, continuous: bool) -> DataFrame | None:
    merge = sinks.versioned_merge(root, lambda prev, batch: sinks.replace_keys(prev, batch, keys))
    _run(aggregated.writeStream.outputMode("update").foreachBatch(merge), checkpoint, continuous)
    return sinks.read_versioned(spark, root, aggregated.schema)


def stream_sentiment_counts_hourly(spark: SparkSession, source: StreamSource, out_root: str,
                                   checkpoint: str, continuous: bool = False) -> DataFrame | None:
    """Running counts per UTC posting hour and sentiment; late lines still count.

    No watermark drops late rows: the state is one counter per hour and
    class, which stays small, and lives in the checkpoint.
    """
    rows = _accepted(source.read(spark)).where(F.col("posted_at").isNotNull())
    counts = rows.groupBy(utc_truncate("hour", "posted_at").alias("hour"),
                          sentiment("stars").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("reviews"))
    return _upsert_aggregate(spark, counts, ["hour", "sentiment"], out_root, checkpoint,
                             continuous)


def stream_late_arrival_counts(spark: SparkSession, source: StreamSource, out_root: str,
                               checkpoint: str, continuous: bool = False) -> DataFrame | None:
    rows = _accepted(source.read(spark)).where(F.col("posted_at").isNotNull())
    late = F.unix_timestamp("landed_at") - F.unix_timestamp("posted_at")
    counts = rows.select(utc_date("landed_at").alias("day"), late.alias("_late")).groupBy(
        "day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("_late") > 86400).alias("late_1d"),
        F.count_if(F.col("_late") > 30 * 86400).alias("late_30d"),
        F.max("_late").alias("max_lateness_seconds"),
    )
    return _upsert_aggregate(spark, counts, ["day"], out_root, checkpoint, continuous)


def stream_reject_rate(spark: SparkSession, source: StreamSource, out_root: str, checkpoint: str,
                       continuous: bool = False) -> DataFrame | None:
    """Rejected share of non-empty lines per landing hour; rejects are written as they arrive."""
    rates_root, rejects_root = f"{out_root}/rates", f"{out_root}/rejects"

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = fp.parse_lines(batch).where(F.col("status") != "empty")
        sinks.append_batch(parsed.where(F.col("status") == "rejected").select(
            "feed_seq", "source_file", "line_no", "landed_at", "line", "reason", "field"),
            rejects_root, batch_id)
        delta = parsed.groupBy(utc_truncate("hour", "landed_at").alias("hour")).agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("status") == "rejected").alias("rejected"))
        merge = sinks.versioned_merge(
            rates_root, lambda prev, d: sinks.add_counts(prev, d, ["hour"], ["lines", "rejected"]))
        merge(delta, batch_id)

    _run(source.read(spark).writeStream.foreachBatch(write), checkpoint, continuous)
    rates = sinks.read_versioned(spark, rates_root, "hour timestamp, lines bigint, rejected bigint")
    return rates.select("hour", "lines", "rejected",
                        (F.col("rejected") / F.col("lines")).alias("reject_share"))


def stream_prediction_drift(spark: SparkSession, source: StreamSource, model: PipelineModel,
                            out_root: str, checkpoint: str, continuous: bool = False
                            ) -> DataFrame | None:
    """Per landing day: predicted and rated class shares of accepted lines."""
    rows = _accepted(source.read(spark)).select("landed_at", "text", "stars")
    scored = model.transform(rows).select(
        utc_date("landed_at").alias("day"), "predicted_sentiment",
        F.when(F.col("stars").isNotNull(), sentiment("stars")).alias("_rated"))
    classes = ("positive", "neutral", "negative")
    counts = scored.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_rated").alias("rated"),
        *[F.count_if(F.col("predicted_sentiment") == c).alias(f"scored_{c}") for c in classes],
        *[F.count_if(F.col("_rated") == c).alias(f"rated_{c}") for c in classes],
    )
    table = _upsert_aggregate(spark, counts, ["day"], out_root, checkpoint, continuous)
    per_class = F.explode(F.array(*[
        F.struct(F.lit(c).alias("sentiment"), F.col(f"scored_{c}").alias("scored"),
                 F.col(f"rated_{c}").alias("_rated_n")) for c in classes]))
    return table.select("day", "lines", "rated", per_class.alias("_c")).select(
        "day", "_c.sentiment", "_c.scored",
        (F.col("_c.scored") / F.col("lines")).alias("predicted_share"),
        F.when(F.col("rated") > 0, F.col("_c._rated_n") / F.col("rated")).alias("rated_share"),
    )


# --------------------------------------------------------- per-review state

DEDUP_COLUMNS = ("review_id", "feed_seq", "user_id", "business_id", "stars", "text", "posted_at",
                 "landed_at")
DEDUP_SCHEMA = ("review_id string, feed_seq bigint, user_id string, business_id string, "
                "stars double, text string, posted_at timestamp, landed_at timestamp")


def stream_dedup(spark: SparkSession, source: StreamSource, out_root: str, checkpoint: str,
                 continuous: bool = False) -> DataFrame | None:
    """Pass the first accepted line of each review id once; later copies are dropped.

    Each batch is reduced to its first line per id, map-side first, so copies
    of a line re-delivered very often never meet.  Ids that earlier batches
    passed are dropped by an anti-join that reads only the id column of the
    output; a replayed batch compares with the batches before it and
    overwrites its own folder.
    """
    root = f"{out_root}/passed"

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = _accepted(batch).where(F.col("review_id").isNotNull()).select(*DEDUP_COLUMNS)
        others = [c for c in DEDUP_COLUMNS if c not in ("review_id", "feed_seq")]
        first = lines.groupBy("review_id").agg(F.min(F.struct("feed_seq", *others)).alias("_first"))
        passed = sinks.read_appended(batch.sparkSession, root, DEDUP_SCHEMA, below=batch_id)
        fresh = first.join(passed.select("review_id"), "review_id", "left_anti")
        sinks.append_batch(fresh.select("review_id", "_first.*"), root, batch_id)

    _run(source.read(spark).writeStream.foreachBatch(write), checkpoint, continuous)
    return sinks.read_appended(spark, root, DEDUP_SCHEMA)


REVIEW_STATE_SCHEMA = ("review_id string, feed_seq bigint, sentiment string, landed_at timestamp, "
                       "business_seq bigint, business_id string")


def _review_states(lines: DataFrame) -> DataFrame:
    """Per review id: class and landing time of its latest line, business of the latest line with one."""
    latest = F.max(F.struct("feed_seq", "sentiment", "landed_at"))
    placed = F.max(F.when(F.col("business_id").isNotNull(), F.struct("business_seq", "business_id")))
    return lines.groupBy("review_id").agg(latest.alias("_l"), placed.alias("_b")).select(
        "review_id", "_l.*", "_b.*")


def stream_business_sentiment(spark: SparkSession, source: StreamSource, out_root: str,
                              checkpoint: str, continuous: bool = False) -> DataFrame | None:
    """Per-business review counts by class, updated as new and edited reviews land.

    Each batch upserts the state of the reviews it touched: it appends one row
    per review to its own folder, and the later row wins on reading.  The
    counts and ``last_landed_at``, the latest landing time among the current
    lines of a business's reviews, follow from the merged states alone, so
    they don't depend on how lines fell into batches.
    """
    root = f"{out_root}/review_states"

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = _accepted(batch).where(F.col("review_id").isNotNull()).select(
            "review_id", "feed_seq", sentiment("stars").alias("sentiment"), "landed_at",
            F.col("feed_seq").alias("business_seq"), "business_id")
        sinks.append_batch(_review_states(lines), root, batch_id)

    _run(source.read(spark).writeStream.foreachBatch(write), checkpoint, continuous)
    current = _review_states(sinks.read_appended(spark, root, REVIEW_STATE_SCHEMA))
    return current.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        *[F.count_if(F.col("sentiment") == c).alias(c) for c in ("positive", "neutral", "negative")],
        F.max("landed_at").alias("last_landed_at"))
