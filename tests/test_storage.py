"""Round trips, publishing, versioned upserts and the key-hash split."""

from __future__ import annotations

from pyspark.sql import functions as F

from opinio.functions import split_side
from opinio.plans import feed, publish, reviews, text
from opinio.sources.documents import Collection


def _multiset(df):
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r)
                   for r in df.collect()), key=repr)


def test_processed_roundtrip_twice(spark, sf0001, scratch_dir):
    path = f"{scratch_dir}/processed"
    first = _multiset(feed.processed_roundtrip(spark, sf0001, path))
    second = _multiset(feed.processed_roundtrip(spark, sf0001, path))
    expected = _multiset(reviews.processed_dump(spark, sf0001))
    assert first == second == expected


def test_feature_roundtrip_matches_featurize(spark, sf0001, scratch_dir):
    back = text.feature_roundtrip(spark, sf0001, f"{scratch_dir}/fr")
    direct = text.featurize_reviews(spark, sf0001, f"{scratch_dir}/f", f"{scratch_dir}/m")
    assert _multiset(back) == _multiset(direct)


def test_publish_replaces_and_keeps_old_on_failure(spark, sf0001, scratch_dir):
    target = Collection(f"{scratch_dir}/reviews")
    assert publish.publish_reviews(spark, sf0001, n=50, target=target).count() == 50
    second = publish.publish_reviews(spark, sf0001, n=50, target=target)
    assert second.count() == 50
    assert _multiset(second) == _multiset(reviews.review_sample(spark, sf0001, 50))
    failing = reviews.review_sample(spark, sf0001, 50).withColumn(
        "stars", F.col("stars") + F.assert_true(F.lit(False)).cast("double"))
    try:
        publish.publish(failing, target)
    except Exception:
        pass
    else:
        raise AssertionError("the failing input did not fail")
    assert target.read(spark, second.schema).count() == 50


def test_summary_label(spark, sf0001, scratch_dir):
    row = publish.publish_summary(spark, sf0001, run_time="2026-04-01 09:00:00",
                                  target=Collection(f"{scratch_dir}/summary")).collect()
    assert len(row) == 1 and row[0].stored_at == "2026-04-01 09:00:00"
    assert row[0].best_model.endswith("%)") and " (" in row[0].best_model


def test_split_is_disjoint_complete_and_partition_free(spark, sf001):
    ids = reviews.train_test_split(spark, sf001)
    a = {r.review_id: r.split for r in ids.collect()}
    b = {r.review_id: r.split for r in ids.repartition(7).select(
        "review_id", split_side("review_id").alias("split")).collect()}
    assert a == b
    share = sum(v == "train" for v in a.values()) / len(a)
    assert 0.75 < share < 0.85


def test_upsert_rerun_changes_nothing(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/table"
    from opinio.sources.tables import review_feed, review_records

    once = _multiset(feed.upsert_feed(spark, review_feed(spark, sf0001), root,
                                      records=review_records(spark, sf0001)))
    twice_df = feed.upsert_feed(spark, review_feed(spark, sf0001), root)
    assert once == _multiset(twice_df)
    assert twice_df.count() == twice_df.select("review_id").distinct().count()


def test_the_table_is_built_from_the_dump_only_once(spark, sf0001, scratch_dir):
    root = f"{scratch_dir}/built"
    first = _multiset(feed.upsert_processed_reviews(spark, sf0001, root))
    # A review that neither dump nor feed holds stays only if the table isn't built anew.
    extra = spark.read.parquet(root).limit(1).withColumn("review_id", F.lit("added later"))
    extra.write.mode("append").partitionBy("id_bucket").parquet(root)
    again = feed.upsert_processed_reviews(spark, sf0001, root)
    assert again.where("review_id = 'added later'").count() == 1
    assert _multiset(again.where("review_id <> 'added later'")) == first


def test_upsert_rewrites_only_touched_buckets(spark, sf0001, scratch_dir):
    import os

    from opinio.sources.tables import review_feed, review_records

    root = f"{scratch_dir}/table"
    feed.upsert_feed(spark, review_feed(spark, sf0001).limit(0), root,
                     records=review_records(spark, sf0001))
    before = {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root)
              if d.startswith("id_bucket=")}
    one_line = review_feed(spark, sf0001).where(F.col("feed_seq") == 0)
    feed.upsert_feed(spark, one_line, root)
    after = {d: sorted(os.listdir(os.path.join(root, d))) for d in os.listdir(root)
             if d.startswith("id_bucket=")}
    changed = [d for d in before if before[d] != after.get(d)]
    assert len(changed) <= 1


def test_upsert_follows_latest_candidate(spark, sf001):
    """Brute-force merge in Python against the distributed merge."""
    from opinio.sources import feed as fp
    from opinio.sources.tables import review_feed, review_records

    got = {r.review_id: r for r in feed.upsert_processed_reviews(spark, sf001).collect()}
    best = {}
    for r in review_records(spark, sf001).select(
            "review_id", "user_id", "stars", "text", "ingested_at").collect():
        key = (r.ingested_at, 0, -1)
        if r.review_id not in best or key > best[r.review_id][0]:
            best[r.review_id] = (key, r.user_id, r.text)
    lines = fp.parse_lines(review_feed(spark, sf001), fp.PREPARE_LINE_FIELDS, skip_blank=True)
    for r in lines.where((F.col("status") == "accepted") & F.col("review_id").isNotNull()).select(
            "review_id", "user_id", "text", "landed_at", "feed_seq").collect():
        key = (r.landed_at, 1, r.feed_seq)
        if r.review_id not in best or key > best[r.review_id][0]:
            best[r.review_id] = (key, r.user_id, r.text)
    assert set(got) == set(best)
    for rid, (key, user, txt) in best.items():
        assert got[rid].updated_at == key[0]
        assert got[rid].user_id == user and got[rid].text == txt


def test_catalog_lists_every_query():
    from opinio.plans.catalog import QUERIES

    assert len(QUERIES) >= 80 and all(callable(f) for f in QUERIES.values())


def test_command_line_prepare_and_query(spark, sf0001, scratch_dir):
    from opinio.__main__ import main

    # A made-up landing file with one good and one cut-off line.
    path = f"{scratch_dir}/landing.json"
    with open(path, "w", encoding="utf-8") as out:
        out.write('{"review_id":"x1","stars":4,"text":"Nice"}\n{"review_id":"x2",\n')
    assert main(["prepare", "--feed", path, "--processed", f"{scratch_dir}/p",
                 "--rejects", f"{scratch_dir}/r"]) == 0
    assert [r.review_id for r in spark.read.parquet(f"{scratch_dir}/p").collect()] == ["x1"]
    assert main(["query", "review_count", "--data", sf0001, "--out", f"{scratch_dir}/q"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/q").count() == 1
