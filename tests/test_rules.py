"""Hand-made edge cases for the rating rule, text cleaning, tokens and hashing."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from opinio.functions import clean_text, sentiment, sentiment_strict, tokenize
from opinio.operators import features as feat

RATINGS = [
    (4.0, "positive", "positive"), (4.5, "positive", "positive"), (5.0, "positive", "positive"),
    (6.0, "positive", "positive"), (3.0, "neutral", "neutral"), (0.0, "negative", "negative"),
    (1.0, "negative", "negative"), (2.0, "negative", "negative"), (2.5, "negative", None),
    (3.5, "negative", None), (None, "negative", None), (float("nan"), "positive", None),
]


def test_sentiment_rules(spark):
    df = spark.createDataFrame([(r[0],) for r in RATINGS], "stars double")
    got = df.select("stars", sentiment("stars").alias("s"), sentiment_strict("stars").alias("t"))
    for row, (stars, default, strict) in zip(got.collect(), RATINGS):
        same = (row.stars is None and stars is None) or (
            row.stars is not None and (row.stars == stars or (math.isnan(row.stars) and math.isnan(stars))))
        assert same
        assert row.s == default, stars
        assert row.t == strict, stars


# Short texts made up for the test, each probing one cleaning or token rule.
TEXTS = [
    ("Don't GO!", "dont go", ["don't", "go!"], ["go!"]),
    ("table for 12 people", "table for  people", ["table", "for", "12", "people"],
     ["table", "12", "people"]),
    ("The food, the END.", "the food the end", ["the", "food,", "the", "end."], ["food,", "end."]),
    ("not good", "not good", ["not", "good"], ["good"]),
    ("soup/salad", "soupsalad", ["soup/salad"], ["soup/salad"]),
    ("Crème brûlée", "crme brle", ["crème", "brûlée"], ["crème", "brûlée"]),
    ("10/10", "", ["10/10"], ["10/10"]),
    ("a\n\nb\tc", "a\n\nb\tc", ["a", "", "b", "c"], ["", "b", "c"]),
    ("a\u000bb", "a\u000bb", ["a", "b"], ["b"]),
    (" lead", " lead", ["", "lead"], ["", "lead"]),
    ("trail  ", "trail  ", ["trail"], ["trail"]),
    ("", "", [""], [""]),
    ("   ", "   ", [], []),
    ("zero​width é", "zerowidth e", ["zero​width", "é"],
     ["zero​width", "é"]),
]


def test_text_cleaning_and_tokens(spark):
    df = spark.createDataFrame([(i, t[0]) for i, t in enumerate(TEXTS)], "i int, text string")
    staged = feat.apply_text_stages(df).select(
        "i", clean_text("text").alias("clean"), tokenize("text").alias("expr_tokens"),
        "words", "filtered_words").orderBy("i").collect()
    for row, (_, clean, words, filtered) in zip(staged, TEXTS):
        assert row.clean == clean
        assert row.words == words
        assert row.expr_tokens == words
        assert row.filtered_words == filtered


def test_null_text(spark):
    df = spark.createDataFrame([(None,)], "text string")
    row = feat.apply_text_stages(df).select(clean_text("text").alias("c"), "words",
                                            tokenize("text").alias("t")).first()
    assert row.c is None
    assert row.words == [""] and row.t == [""]


def test_cleaning_is_idempotent(spark, sf0001):
    from opinio.sources.tables import review_records

    r = review_records(spark, sf0001).select(clean_text("text").alias("c"))
    assert r.where(clean_text("c") != F.col("c")).count() == 0
    assert r.where(F.col("c").rlike("[^a-z \\t\\n\\x0B\\f\\r]")).count() == 0


@pytest.mark.parametrize("token,bucket", [("good", 1168), ("food", 3653), ("slow", 3203),
                                          ("bad", 2956), ("great", 750), ("é", 2903), ("", 3372)])
def test_hash_buckets(spark, token, bucket):
    df = spark.createDataFrame([([token],)], "filtered_words array<string>")
    from pyspark.ml.feature import HashingTF

    hashed = HashingTF(inputCol="filtered_words", outputCol="rawFeatures", numFeatures=5000)
    got = feat.vector_entries(hashed.transform(df), "rawFeatures", "count").first()
    assert got.bucket == bucket


def test_tfidf_weights(spark):
    docs = [("1", "good good food"), ("2", "bad food"), ("3", "slow bad food")]
    df = spark.createDataFrame(docs, "review_id string, text string")
    model = feat.fit_features(df, with_label=False)
    entries = feat.vector_entries(model.transform(df), "features", "weight", keep=("review_id",))
    got = {(r.review_id, r.bucket): r.weight for r in entries.collect()}
    assert got[("1", 1168)] == pytest.approx(2 * math.log(2))
    assert got[("1", 3653)] == 0.0
    assert got[("2", 2956)] == pytest.approx(math.log(4 / 3))
    assert got[("3", 3203)] == pytest.approx(math.log(2))
    idf = {r.bucket: r for r in feat.document_frequencies(
        feat.apply_text_stages(df)).collect()}
    assert len(idf) == 5000
    assert idf[3653].document_frequency == 3 and idf[3653].weight == 0.0
    assert idf[0].document_frequency == 0 and idf[0].weight == pytest.approx(math.log(4))


def test_term_statistics(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), (["a"],), ([""],)], "filtered_words array<string>")
    got = {r.token: (r.documents, r.occurrences) for r in feat.term_statistics(df).collect()}
    assert got == {"a": (2, 3), "b": (1, 1), "": (1, 1)}


def test_label_order_ties(spark):
    df = spark.createDataFrame([("positive",)] * 3 + [("neutral",), ("negative",)], "sentiment string")
    assert feat.class_order(df) == ["positive", "negative", "neutral"]
    only_pos = spark.createDataFrame([("positive",)], "sentiment string")
    assert feat.class_order(only_pos) == ["positive", "negative", "neutral"]


def test_thousands(spark):
    from opinio.functions import thousands

    row = spark.createDataFrame([(6990280,)], "n bigint").select(thousands("n").alias("s")).first()
    assert row.s == "6,990,280"


def test_feature_preview(spark):
    docs = spark.createDataFrame([("2", "good food"), ("1", "bad food"), ("3", "slow")],
                                 "review_id string, text string")
    model = feat.fit_features(docs, with_label=False)
    rows = feat.feature_preview(model.transform(docs).withColumn("label", F.lit(0.0)), n=2).collect()
    assert [r.review_id for r in rows] == ["1", "2"]
    assert rows[0].entries == 2 and rows[0].features.startswith("(5000,[")
