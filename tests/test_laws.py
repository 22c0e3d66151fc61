"""Laws of the queries that no reference SQL states, checked by brute force."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from opinio.functions import sentiment
from opinio.operators import features as feat
from opinio.plans import feed, text, training
from opinio.sources import feed as fp
from opinio.sources.tables import review_feed, review_records


def _entries(df):
    return sorted((r.review_id, r.bucket, round(r.weight, 12), r.label) for r in df.collect())


def test_fitted_features_ignore_test_rows(spark, sf0001):
    records = review_records(spark, sf0001)
    _, full = text.fitted_features_table(records)
    _, train_only = text.fitted_features_table(
        records.join(full.where(F.col("split") == "train").select("review_id").distinct(),
                     "review_id"))
    pick = lambda df: feat.vector_entries(df.where(F.col("split") == "train"), "features",
                                          "weight", keep=("review_id", "label"))
    assert _entries(pick(full)) == _entries(pick(train_only))


def test_saved_model_accuracy_equals_winner(spark, sf001):
    scored = training.score_with_saved_model(spark, sf001)
    n = scored.count()
    acc = scored.where(F.col("sentiment") == F.col("predicted_sentiment")).count() / n
    run = training.run_root_for(spark, sf001)
    metrics = spark.read.parquet(f"{run}/metrics").where("best").first()
    preds = spark.read.parquet(f"{run}/predictions").where(F.col("model") == metrics.model)
    raw = preds.where(F.col("label") == F.col("prediction")).count() / preds.count()
    assert abs(acc - raw) < 1e-12 and round(raw, 3) == metrics.accuracy
    again = training.score_with_saved_model(spark, sf001)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, scored.collect()))


def test_unlabelled_scores_are_stable(spark, sf001):
    a = training.score_unlabelled_reviews(spark, sf001)
    rows = a.collect()
    assert rows and all(abs(r.probability_positive + r.probability_negative
                            + r.probability_neutral - 1) < 1e-9 for r in rows)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, a.collect()))


def test_late_reviews_brute_force(spark, sf001):
    got = {r.feed_seq: r.lateness_seconds for r in feed.late_feed_reviews(spark, sf001).collect()}
    want = {}
    for r in fp.accepted_reviews(review_feed(spark, sf001)).collect():
        if r.posted_at is not None:
            late = int((r.landed_at - r.posted_at).total_seconds())
            if late > 86400:
                want[r.feed_seq] = late
    assert got == want


def test_top_terms_brute_force(spark, sf0001):
    rows = feat.apply_text_stages(review_records(spark, sf0001).select(
        "text", sentiment("stars").alias("s"))).select("s", "filtered_words").collect()
    counts = {}
    for r in rows:
        counts.setdefault(r.s, Counter()).update(t for t in r.filtered_words if t != "")
    got = {(r.sentiment, r.rank): (r.token, r.occurrences, r.share)
           for r in text.top_terms_by_sentiment(spark, sf0001).collect()}
    for s, c in counts.items():
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:20]
        total = sum(c.values())
        for i, (tok, n) in enumerate(ranked, start=1):
            assert got[(s, i)][:2] == (tok, n)
            assert abs(got[(s, i)][2] - n / total) < 1e-12


def test_rejects_by_reason_brute_force(spark, sf001):
    got = {(r.day, r.reason, r.field): (r.lines, r.example_feed_seq)
           for r in feed.rejects_by_reason(spark, sf001).collect()}
    want = {}
    for r in fp.rejected_lines(review_feed(spark, sf001)).collect():
        key = (r.landed_at.date(), r.reason, r.field)
        n, first = want.get(key, (0, r.feed_seq))
        want[key] = (n + 1, min(first, r.feed_seq))
    assert got == want


def test_end_to_end_on_built_feed(spark, scratch_dir):
    import datetime as dt

    from opinio.plans.end_to_end import run_pipeline

    # Made-up landed lines: a separable corpus plus one broken line.
    phrases = [("great tasty friendly", 5), ("okay average plain", 3), ("awful rude cold", 1)]
    t = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(240):
        words, stars = phrases[i % 3]
        line = f'{{"review_id":"r{i}","user_id":"u{i % 9}","stars":{stars},"text":"{words} visit{i % 7}"}}'
        rows.append((i, "incoming/f.json", i + 1, t, line))
    rows.append((999, "incoming/f.json", 999, t, '{"review_id":"cut"'))
    lines = spark.createDataFrame(
        rows, "feed_seq bigint, source_file string, line_no bigint, landed_at timestamp, line string")
    summary = run_pipeline(lines, f"{scratch_dir}/run", run_time="2026-03-02 08:00:00").collect()
    assert len(summary) == 1
    assert summary[0].stored_at == "2026-03-02 08:00:00"
    assert re.fullmatch(r"(Logistic Regression|Decision Tree|Random Forest) \(\d+\.\d%\)",
                        summary[0].best_model)
    rejects = spark.read.parquet(f"{scratch_dir}/run/rejects")
    assert [r.feed_seq for r in rejects.collect()] == [999]


def test_reloaded_model_scores_identically(spark, sf0001):
    out = training.save_and_load_best_model(spark, sf0001)
    assert out.count() > 0
    assert out.where(~F.col("identical")).count() == 0
