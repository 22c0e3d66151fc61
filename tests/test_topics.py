"""Complaint topics prepare each text once."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from opinio.plans import text


def test_every_complaint_is_prepared_once(spark, tmp_path, monkeypatch):
    # Made-up reviews, three quarters of them complaints.
    day = datetime(2024, 1, 1, tzinfo=timezone.utc)
    rows = [(str(i), "u", "b", 5.0 if i % 4 == 0 else 1.0, 0, 0, 0, ("cold soup", "rude waiter")[i % 2], day, day) for i in range(40)]
    spark.createDataFrame(rows, "review_id string, user_id string, business_id string, stars double, useful long, funny long, "
                                "cool long, text string, posted_at timestamp, ingested_at timestamp"
                          ).write.parquet(str(tmp_path / "review_records.parquet"))
    prepared = spark.sparkContext.accumulator(0)

    def counted(value):
        prepared.add(1)
        return value

    monkeypatch.setattr(text, "clean_text", lambda c: F.udf(counted, "string")(F.col(c)))
    topics = text.complaint_topics(spark, str(tmp_path), topics=2).collect()
    assert sum(r.reviews for r in topics) == 30
    assert prepared.value == 30
