"""Queries and jobs over the landing feed of raw JSON review lines."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinio.functions import thousands
from opinio.functions.time import utc_date
from opinio.operators import prepare as prep
from opinio.operators.versions import version_history
from opinio.session import output_path
from opinio.sources import feed as fp
from opinio.sources import versioned
from opinio.sources.tables import review_feed, review_records, spread

INGEST_COLUMNS = ("feed_seq", "review_id", "user_id", "business_id", "stars", "useful", "funny",
                  "cool", "text", "posted_at", "landed_at")
REJECT_COLUMNS = ("feed_seq", "source_file", "line_no", "line")


def json_review_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Accepted lines typed by the full declared review schema.

    Each line is parsed once and stored by its status below ``root``, so the
    rejected ones are quarantined in ``status=rejected`` next to the accepted.
    """
    root = root or output_path(spark, "ingested")
    parsed = fp.parse_lines(review_feed(spark, data_dir)).withColumnRenamed("date", "posted_at")
    raw = [F.when(F.col("status") == "rejected", F.col(c)).alias(c) for c in ("source_file", "line_no", "line")]
    landed = parsed.where(F.col("status") != "empty").select(*INGEST_COLUMNS, *raw, "reason", "field", "status")
    landed.write.mode("overwrite").partitionBy("status").parquet(root)
    return spark.read.schema(landed.schema).parquet(root).where(F.col("status") == "accepted").select(*INGEST_COLUMNS)


def review_rejects(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Non-empty lines the declared schema rejects, exactly as landed, read back from the rejects table."""
    path = path or output_path(spark, "processed", "rejects")
    fp.rejected_lines(review_feed(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(*REJECT_COLUMNS)


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    rej = fp.rejected_lines(review_feed(spark, data_dir))
    return rej.groupBy(utc_date("landed_at").alias("day"), "reason", "field").agg(
        F.count(F.lit(1)).alias("lines"), F.min("feed_seq").alias("example_feed_seq")
    )


def feed_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: lines accepted, rejected, empty, re-delivered and unlabelled.

    A re-delivered line is a non-empty line whose exact text landed before
    with a smaller ``feed_seq``.  Lines are counted per (SHA-256 of the
    text, day) in one map-side-combined aggregation; a window over those
    small rows finds the day of each text's first landing, so no line text
    is shuffled and a line delivered very often collapses before the shuffle.
    """
    feed = review_feed(spark, data_dir)
    parsed = fp.parse_lines(feed.select("feed_seq", "landed_at", "line"))
    status = F.col("status")
    per_text_day = parsed.groupBy(
        F.sha2("line", 256).alias("_h"), utc_date("landed_at").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(status == "accepted").alias("accepted"),
        F.count_if(status == "rejected").alias("rejected"),
        F.count_if(status == "empty").alias("empty"),
        F.count_if((status == "accepted") & F.col("stars").isNull()).alias("unlabelled"),
        F.count_if(F.col("line") != "").alias("_nonempty"),
        F.min("feed_seq").alias("_first"),
    )
    first_anywhere = F.min("_first").over(Window.partitionBy("_h"))
    holds_first = (F.col("_first") == first_anywhere).cast("long")
    repeated = F.greatest(F.col("_nonempty") - holds_first, F.lit(0))
    return per_text_day.withColumn("repeated", repeated).groupBy("day").agg(
        *[F.sum(c).cast("long").alias(c) for c in
          ("lines", "accepted", "rejected", "empty", "repeated", "unlabelled")]
    )


def late_feed_reviews(spark: SparkSession, data_dir: str, min_seconds: int = 86400) -> DataFrame:
    rows = fp.accepted_reviews(review_feed(spark, data_dir)).where(F.col("posted_at").isNotNull())
    late = F.unix_timestamp("landed_at") - F.unix_timestamp("posted_at")
    return rows.select("feed_seq", "review_id", "posted_at", "landed_at",
                       late.alias("lateness_seconds")).where(F.col("lateness_seconds") > min_seconds)


# ----------------------------------------------------------------- preparation


@dataclass
class PrepareResult:
    """Outputs of a preparation run; all read back from storage."""

    processed: DataFrame
    rejects: DataFrame

    def row_count(self) -> DataFrame:
        """Accepted rows, as a number and written with thousands separators."""
        counted = self.processed.agg(F.count(F.lit(1)).alias("reviews"))
        return counted.withColumn("reviews_label", thousands("reviews"))

    def sentiment_distribution(self) -> DataFrame:
        return prep.sentiment_distribution(self.processed)

    def stars_distribution(self) -> DataFrame:
        return prep.stars_distribution(self.processed)


def write_reports(processed: DataFrame, root: str) -> None:
    """Write the row count and the sentiment and star distributions as tables below ``root``."""
    result = PrepareResult(processed, processed)
    for name, report in (("row_count", result.row_count()), ("sentiment", result.sentiment_distribution()),
                         ("stars", result.stars_distribution())):
        report.write.mode("overwrite").parquet(f"{root}/{name}")


def prepared_feed(feed: DataFrame) -> DataFrame:
    """Parse lines with the preparation schema: four declared fields, blank lines skipped."""
    return fp.parse_lines(feed, fp.PREPARE_LINE_FIELDS, skip_blank=True)


def prepare_feed(feed: DataFrame, processed_path: str, rejects_path: str,
                 keep: tuple[str, ...] = ("feed_seq",)) -> PrepareResult:
    """Land feed lines as processed reviews and quarantine rejected lines.

    Each line is parsed once, spread over all tasks; the parsed rows are persisted while the two
    outputs are written, then released.
    """
    spark = feed.sparkSession
    parsed = prepared_feed(spread(feed)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        accepted = parsed.where(F.col("status") == "accepted")
        prep.prepare(accepted, keep=keep).write.mode("overwrite").parquet(processed_path)
        parsed.where(F.col("status") == "rejected").select(
            "feed_seq", "source_file", "line_no", "landed_at", "line", "reason"
        ).write.mode("overwrite").parquet(rejects_path)
    finally:
        parsed.unpersist()
    return PrepareResult(spark.read.parquet(processed_path), spark.read.parquet(rejects_path))


def prepare_reviews(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or output_path(spark, "prepare_reviews")
    result = prepare_feed(review_feed(spark, data_dir), f"{root}/processed", f"{root}/rejects")
    write_reports(result.processed, f"{root}/reports")
    return result.processed


def prepare_review_dump(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Overwrite the processed table from the whole dump and return it read back.

    The reports on it go to ``<path>_reports``.
    """
    path = path or output_path(spark, "processed", "reviews")
    prep.prepare(review_records(spark, data_dir)).write.mode("overwrite").parquet(path)
    processed = spark.read.parquet(path)
    write_reports(processed, f"{path}_reports")
    return processed


def processed_roundtrip(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    path = path or output_path(spark, "processed_roundtrip")
    return prepare_review_dump(spark, data_dir, path)


# ---------------------------------------------------------------------- upsert

UPSERT_COLUMNS = (*prep.PROCESSED_COLUMNS, "updated_at")


def _record_candidates(records: DataFrame) -> DataFrame:
    return prep.prepare(records, keep=("ingested_at",)).select(
        *prep.PROCESSED_COLUMNS,
        F.col("ingested_at").alias("updated_at"),
        F.lit(0).alias("source_rank"),
        F.lit(None).cast("long").alias("source_seq"),
    )


def _feed_candidates(feed: DataFrame) -> DataFrame:
    parsed = prepared_feed(feed).where(
        (F.col("status") == "accepted") & F.col("review_id").isNotNull()
    )
    return prep.prepare(parsed, keep=("feed_seq", "landed_at")).select(
        *prep.PROCESSED_COLUMNS,
        F.col("landed_at").alias("updated_at"),
        F.lit(1).alias("source_rank"),
        F.col("feed_seq").alias("source_seq"),
    )


def merge_latest(candidates: DataFrame) -> DataFrame:
    """One row per review id: latest ``updated_at``, then feed over dump, then later line."""
    others = [c for c in candidates.columns if c not in ("review_id", "updated_at", "source_rank",
                                                         "source_seq")]
    best = candidates.groupBy("review_id").agg(
        F.max(F.struct("updated_at", "source_rank", "source_seq", *others)).alias("_w")
    )
    return best.select("review_id", *[F.col(f"_w.{c}").alias(c) for c in
                                      ("updated_at", "source_rank", "source_seq", *others)])


# Buckets of the processed table, fixed when the table is created; size them
# so that one bucket holds roughly a gigabyte (a table of N GB: about N).
ID_BUCKETS = 16


def id_bucket(buckets: int = ID_BUCKETS):
    """Hash bucket of the review id; the processed table is partitioned by it."""
    return F.pmod(F.xxhash64("review_id"), F.lit(buckets)).cast("int")


def upsert_feed(spark: SparkSession, feed: DataFrame, table_path: str,
                records: DataFrame | None = None, buckets: int = ID_BUCKETS) -> DataFrame:
    """Merge accepted feed reviews into the processed table in place.

    The table is Parquet partitioned by ``id_bucket``.  A merge reads only
    the buckets that feed candidates fall in (partition pruning), keeps the
    latest candidate per review id, stages the result in the checkpoint
    folder and overwrites just those buckets (dynamic partition overwrite).
    A new table starts from the dump ``records``.  The merge is idempotent:
    running it again with the same feed leaves the rows unchanged, and a
    run that fails part-way is completed by running it again.
    """
    from opinio.session import work_root

    work_root(spark)
    fresh = _feed_candidates(feed).withColumn("id_bucket", id_bucket(buckets))
    if versioned.path_exists(spark, table_path):
        touched = [r[0] for r in fresh.select("id_bucket").distinct().collect()]
        current = spark.read.parquet(table_path).where(F.col("id_bucket").isin(touched))
        candidates = current.unionByName(fresh)
    else:
        if records is None:
            raise ValueError("a new table needs the review records to start from")
        candidates = _record_candidates(records).withColumn(
            "id_bucket", id_bucket(buckets)).unionByName(fresh)
    merged = merge_latest(candidates).checkpoint(eager=True)
    # Small buckets share a task and large ones are split over several.
    merged.hint("rebalance", "id_bucket").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("id_bucket").parquet(table_path)
    return spark.read.parquet(table_path)


def upsert_processed_reviews(spark: SparkSession, data_dir: str,
                             table_path: str | None = None) -> DataFrame:
    """Merge the landing feed into the processed table in place; the first call builds the table from the dump."""
    location = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    table_path = table_path or output_path(spark, "upsert", location, "processed")
    if not versioned.path_exists(spark, f"{table_path}/_SUCCESS"):
        current = merge_latest(_record_candidates(review_records(spark, data_dir)))
        current.withColumn("id_bucket", id_bucket()).hint("rebalance", "id_bucket").write.mode(
            "overwrite").partitionBy("id_bucket").parquet(table_path)
    return upsert_feed(spark, review_feed(spark, data_dir), table_path).select(*UPSERT_COLUMNS)


def review_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write all versions of every review, from dump and landing feed, as a table and return it."""
    path = path or output_path(spark, "history", "reviews")
    candidates = _record_candidates(review_records(spark, data_dir)).unionByName(
        _feed_candidates(review_feed(spark, data_dir)))
    version_history(candidates).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL (DuckDB dialect): the landing report's re-delivery count.

FEED_REPEATED_SQL = """
SELECT (landed_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS lines,
       count(*) FILTER (WHERE line = '') AS empty,
       count(*) FILTER (WHERE line <> '' AND feed_seq > first_seq) AS repeated
FROM review_feed JOIN (SELECT line, min(feed_seq) AS first_seq FROM review_feed GROUP BY 1)
  USING (line)
GROUP BY 1
"""

# Reference SQL (DuckDB dialect): accepted lines under the full declared schema.
_STR_OK = "(t_{f} IS NULL OR t_{f} IN ('NULL', 'VARCHAR'))"
_INT_OK = ("(t_{f} IS NULL OR t_{f} IN ('NULL', 'BIGINT') OR (t_{f} = 'UBIGINT' AND "
           "json_extract_string(line, '$.{f}')::HUGEINT <= 9223372036854775807))")
_TIME = "try_strptime(json_extract_string(line, '$.date'), '%Y-%m-%d %H:%M:%S')"

JSON_REVIEW_INGEST_SQL = f"""
WITH objects AS (
  SELECT feed_seq, landed_at, line FROM review_feed
  WHERE line <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'),
typed AS (
  SELECT *, {", ".join(f"json_type(line, '$.{f}') AS t_{f}" for f in (
      "review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text",
      "date"))}
  FROM objects)
SELECT feed_seq,
       json_extract_string(line, '$.review_id') AS review_id,
       json_extract_string(line, '$.user_id') AS user_id,
       json_extract_string(line, '$.business_id') AS business_id,
       json_extract(line, '$.stars')::DOUBLE AS stars,
       json_extract(line, '$.useful')::BIGINT AS useful,
       json_extract(line, '$.funny')::BIGINT AS funny,
       json_extract(line, '$.cool')::BIGINT AS cool,
       json_extract_string(line, '$.text') AS text,
       timezone('UTC', {_TIME}) AS posted_at,
       landed_at
FROM typed
WHERE {" AND ".join(_STR_OK.format(f=f) for f in ("review_id", "user_id", "business_id", "text"))}
  AND (t_stars IS NULL OR t_stars IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
  AND {" AND ".join(_INT_OK.format(f=f) for f in ("useful", "funny", "cool"))}
  AND (t_date IS NULL OR t_date = 'NULL' OR (t_date = 'VARCHAR' AND {_TIME} IS NOT NULL))
"""
