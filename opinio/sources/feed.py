"""Parsing landed JSON review lines against a declared schema.

A line is accepted when it is exactly one JSON object (blanks and CR around
it allowed) whose declared fields are absent, null or of their declared
type.  Nothing is inferred: every line is parsed once into a VARIANT and the
type of each declared field is read from it, so a string where a number
belongs ("NaN", "12") or a fraction where a count belongs is caught exactly.
All of it runs as JVM expressions inside the scan's stage.

Lines are classed as ``empty`` (no characters), ``blank`` (only white
space), ``accepted`` or ``rejected``; rejected lines carry a reason
(``malformed`` or ``wrong_type``) and the first offending field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.functions.time import parse_utc

# Variant type names of JSON numbers; integers parse to the first four.
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMERIC_PREFIXES = ("DECIMAL", "DOUBLE", "FLOAT")

REPEATED_FIELDS_CONF = "spark.sql.variant.allowDuplicateKeys"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "string", "double", "bigint" or "time"


# The full declared review schema of landed lines, in declaration order.
REVIEW_LINE_FIELDS = (
    Field("review_id", "string"),
    Field("user_id", "string"),
    Field("business_id", "string"),
    Field("stars", "double"),
    Field("useful", "bigint"),
    Field("funny", "bigint"),
    Field("cool", "bigint"),
    Field("text", "string"),
    Field("date", "time"),
)

# The narrower schema the preparation step declares.
PREPARE_LINE_FIELDS = (
    Field("review_id", "string"),
    Field("user_id", "string"),
    Field("stars", "double"),
    Field("text", "string"),
)


def _field_type(obj: Column, name: str) -> Column:
    """Variant type name of a field: null when absent, VOID when JSON null."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def _type_ok(t: Column, value: Column, kind: str) -> Column:
    """Whether a present field has its declared type (``t`` is its variant type)."""
    if kind == "string":
        return t == "STRING"
    if kind == "double":
        ok = t.isin(*_INTEGRAL)
        for prefix in _NUMERIC_PREFIXES:
            ok = ok | t.startswith(prefix)
        # A number beyond the range of a double has no value.
        return ok & value.isNotNull() & (F.abs(value) < float("inf"))
    if kind == "bigint":
        return t.isin(*_INTEGRAL)
    if kind == "time":
        return (t == "STRING") & value.isNotNull()
    raise ValueError(kind)


def _field_value(obj: Column, field: Field) -> Column:
    path = f"$.{field.name}"
    if field.kind == "time":
        return parse_utc(F.try_variant_get(obj, path, "string"), TIME_FORMAT)
    return F.try_variant_get(obj, path, field.kind)


def parse_lines(
    lines: DataFrame,
    fields: tuple[Field, ...] = REVIEW_LINE_FIELDS,
    line_col: str = "line",
    skip_blank: bool = False,
) -> DataFrame:
    """Add ``status``, ``reason``, ``field`` and the typed declared fields.

    ``status`` is ``empty`` for a line with no characters (and, with
    ``skip_blank``, for one of only white space), else ``accepted`` or
    ``rejected``.  Typed fields are null unless the line is accepted.  The
    line is parsed once; each field's type and value are read once into
    struct columns that the checks below share.  Where a line repeats a field,
    the last value counts; the session is set to parse such lines.
    """
    lines.sparkSession.conf.set(REPEATED_FIELDS_CONF, "true")
    line = F.col(line_col)
    trimmed = F.regexp_replace(line, "^[ \\t\\r\\n]+|[ \\t\\r\\n]+$", "")
    # The parser ignores what follows the first value.  With the line in an
    # array that ends in the line's own hash, any second value, trailing comma
    # or early bracket leaves the hash out of second place.
    seal = F.xxhash64(line)
    wrapped = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), seal.cast("string"), F.lit("]")))
    obj = F.try_variant_get(wrapped, "$[0]", "variant")
    one_object = (
        wrapped.isNotNull()
        & F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == seal, F.lit(False))
        & F.coalesce(F.schema_of_variant(obj).startswith("OBJECT"), F.lit(False))
        & trimmed.startswith("{")
        & trimmed.endswith("}")
    )
    empty = (line == "") | (F.lit(skip_blank) & (trimmed == ""))

    df = lines.withColumn("_obj", obj).withColumn("_one", one_object)
    o = F.col("_obj")
    df = df.withColumn("_t", F.struct(*[_field_type(o, f.name).alias(f.name) for f in fields]))
    df = df.withColumn("_v", F.struct(*[_field_value(o, f).alias(f.name) for f in fields]))

    first_bad: Column = F.lit(None).cast("string")
    for f in reversed(fields):
        t = F.col("_t")[f.name]
        bad = t.isNotNull() & (t != "VOID") & ~_type_ok(t, F.col("_v")[f.name], f.kind)
        first_bad = F.when(bad, F.lit(f.name)).otherwise(first_bad)
    df = df.withColumn("field", F.when(F.col("_one"), first_bad))
    status = (
        F.when(empty, F.lit("empty"))
        .when(~F.col("_one"), F.lit("rejected"))
        .when(F.col("field").isNotNull(), F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    df = df.withColumn("status", status).withColumn(
        "reason",
        F.when(F.col("status") != "rejected", F.lit(None).cast("string"))
        .when(~F.col("_one"), F.lit("malformed"))
        .otherwise(F.lit("wrong_type")),
    )
    df = df.withColumn("field", F.when(F.col("reason") == "wrong_type", F.col("field")))
    accepted = F.col("status") == "accepted"
    for f in fields:
        df = df.withColumn(f.name, F.when(accepted, F.col("_v")[f.name]))
    df = df.drop("_obj", "_one", "_t", "_v")
    # Emit the rows through a generator: filters on ``status`` stay above it
    # instead of being pushed down with the whole parse inlined into them.
    return df.select(F.inline_outer(F.array(F.struct(*df.columns))))


def accepted_reviews(feed: DataFrame, fields: tuple[Field, ...] = REVIEW_LINE_FIELDS,
                     skip_blank: bool = False) -> DataFrame:
    """Typed rows of the accepted lines, with ``date`` renamed ``posted_at``."""
    parsed = parse_lines(feed, fields, skip_blank=skip_blank)
    out = parsed.where(F.col("status") == "accepted")
    if any(f.name == "date" for f in fields):
        out = out.withColumnRenamed("date", "posted_at")
    return out.drop("status", "reason", "field")


def rejected_lines(feed: DataFrame, fields: tuple[Field, ...] = REVIEW_LINE_FIELDS,
                   skip_blank: bool = False) -> DataFrame:
    """The raw rejected lines with their reason and first offending field."""
    parsed = parse_lines(feed.select("feed_seq", "source_file", "line_no", "landed_at", "line"),
                         fields, skip_blank=skip_blank)
    return parsed.where(F.col("status") == "rejected").select(
        "feed_seq", "source_file", "line_no", "landed_at", "line", "reason", "field"
    )


def read_json_lines(spark, path: str) -> DataFrame:
    """Raw JSON Lines files (any Hadoop URI or glob) as feed rows.

    Returns ``feed_seq, source_file, line_no, landed_at, line``: the file
    comes from the scan's metadata and ``landed_at`` is the file's
    modification time.  ``feed_seq`` is unique within the read but not
    stable across reads; ``line_no`` is null because splits of one file are
    read independently.  Nothing is inferred: each line stays text until
    ``parse_lines`` applies the declared schema.
    """
    text = spark.read.text(path).select("value", "_metadata.file_path",
                                        "_metadata.file_modification_time")
    return text.select(
        F.monotonically_increasing_id().alias("feed_seq"),
        F.col("file_path").alias("source_file"),
        F.lit(None).cast("long").alias("line_no"),
        F.col("file_modification_time").alias("landed_at"),
        F.regexp_replace("value", "\r$", "").alias("line"),
    )
