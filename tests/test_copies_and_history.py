"""Copied reviews, review history, rescored edits and class weights against plain computations."""

from __future__ import annotations

from collections import defaultdict

from opinio.operators import features as feat
from opinio.operators.near_duplicates import token_sets
from opinio.operators.versions import version_history
from opinio.plans import feed, text, training
from opinio.plans.reviews import current_reviews
from opinio.sources.tables import review_records


def similar_pairs(spark, folder) -> set[tuple[str, str]]:
    docs = feat.apply_text_stages(current_reviews(spark, folder).select("review_id", "text"))
    sets = sorted((r.review_id, frozenset(r.tokens)) for r in token_sets(docs).collect())
    pairs = set()
    for i, (a, x) in enumerate(sets):
        for b, y in sets[i + 1:]:
            if min(len(x), len(y)) >= 0.8 * max(len(x), len(y)) and len(x & y) >= 0.8 * len(x | y):
                pairs.add((a, b))
    return pairs


def test_copies_on_review_data_match_all_pairs(spark, sf001):
    want = similar_pairs(spark, sf001)
    got = {(r.review_id_a, r.review_id_b) for r in text.near_duplicate_reviews(spark, sf001).collect()}
    assert got <= want and len(got) >= 0.95 * len(want) > 0

    group = {r.review_id: r for r in text.copied_review_groups(spark, sf001).collect()}
    together = [p for p in want if p[0] in group and p[1] in group and group[p[0]].group_id == group[p[1]].group_id]
    assert len(together) >= 0.95 * len(want)
    members = defaultdict(set)
    for r in group.values():
        members[r.group_id].add(r.review_id)
    near = defaultdict(set)
    for a, b in want:
        near[a].add(b)
        near[b].add(a)
    for first, ids in members.items():
        assert first == min(ids) and all(group[i].group_reviews == len(ids) > 1 for i in ids)
        reached, ahead = {first}, [first]
        while ahead:
            found = (near[ahead.pop()] & ids) - reached
            reached |= found
            ahead += found
        assert reached == ids


def test_history_starts_a_version_per_change(spark):
    # Made-up rows: time, source, line, rating, text.
    nan = float("nan")
    rows = [("a", 1, 0, None, 4.0, "x"), ("a", 1, 0, None, 4.0, "x"), ("a", 2, 1, 7, 4.0, "x"), ("a", 3, 1, 8, 2.0, "x"),
            ("a", 4, 1, 9, 4.0, "x"), ("b", 1, 0, None, nan, None), ("b", 2, 1, 3, nan, None), ("b", 3, 1, 4, None, None),
            ("c", 5, 1, 2, 3.0, "y "), ("c", 5, 1, 1, 3.0, "y")]
    data = spark.createDataFrame(rows, "review_id string, t long, source_rank int, source_seq long, stars double, text string")
    out = version_history(data.selectExpr("*", "timestamp_seconds(t) AS updated_at")).selectExpr(
        "review_id", "version", "text", "sentiment", "unix_seconds(valid_from) f", "unix_seconds(valid_to) t")
    assert sorted(map(tuple, out.collect())) == [
        ("a", 1, "x", "positive", 1, 3), ("a", 2, "x", "negative", 3, 4), ("a", 3, "x", "positive", 4, None),
        ("b", 1, None, "positive", 1, 3), ("b", 2, None, "negative", 3, None),
        ("c", 1, "y", "neutral", 5, 5), ("c", 2, "y ", "neutral", 5, None)]


def test_last_version_is_the_current_review(spark, sf0001, scratch_dir):
    history = feed.review_history(spark, sf0001, f"{scratch_dir}/history").collect()
    last = {r.review_id: (str(r.stars), r.text) for r in history if r.valid_to is None}
    current = feed.upsert_processed_reviews(spark, sf0001, f"{scratch_dir}/processed").collect()
    assert last == {r.review_id: (str(r.stars), r.text) for r in current}
    assert len(last) == sum(r.valid_to is None for r in history)


def test_rescored_reviews_are_those_with_edited_texts(spark, sf0001):
    texts = defaultdict(set)
    for r in review_records(spark, sf0001).select("review_id", "text").collect():
        texts[r.review_id].add(r.text)
    got = training.score_changed_reviews(spark, sf0001).collect()
    assert sorted(r.review_id for r in got) == sorted(i for i, t in texts.items() if len(t) > 1)
    assert len(got) > 0
    for r in got:
        changed = None if r.stored_sentiment is None else r.stored_sentiment != r.predicted_sentiment
        assert r.sentiment_changed is changed and 1 / 3 <= r.probability <= 1


def test_class_weights_keep_rare_classes(spark, sf001):
    got = {(r.model, r.weighted): r for r in training.class_weighted_training(spark, sf001).collect()}
    assert len(got) == 6 and all(r.accuracy == r.recall for r in got.values())
    for (model, weighted), r in got.items():
        if weighted and model != "Logistic Regression":
            assert r.macro_recall >= got[model, False].macro_recall - 0.02
