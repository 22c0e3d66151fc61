"""Contradicted ratings and text inputs, on reviews made up for the test."""

from __future__ import annotations

from opinio.operators.features import words_but_negations
from opinio.operators.prepare import prepare
from opinio.plans.experiments import compare_text_inputs, contradicted_ratings

REVIEWS = "review_id string, stars double, text string"


def test_wrong_ratings_stand_out(spark):
    tone = {5.0: "lovely friendly tasty", 1.0: "awful rude cold", 3.0: "average usual plain"}
    rows = [(f"{stars}-{i}", stars, f"{words} visit{i}") for stars, words in tone.items() for i in range(60)]
    wrong = [("wrong", 5.0, "awful rude cold visit"), ("wrong twice", 5.0, "awful rude cold visit")]
    odd = [("null", 5.0, None), ("empty", 1.0, ""), ("half", 2.5, "awful"), ("none", None, "awful")]
    got = {r.review_id: r for r in contradicted_ratings(spark.createDataFrame(rows + wrong + odd, REVIEWS)).collect()}
    assert got.keys() == {r[0] for r in rows + wrong + odd[:2]}
    assert {i for i, r in got.items() if r.suspect and i not in ("null", "empty")} == {"wrong", "wrong twice"}
    assert got["wrong"].predicted_sentiment == "negative" and got["wrong"].sentiment == "positive"


def test_one_text_or_none(spark):
    alone = contradicted_ratings(spark.createDataFrame([("a", 5.0, "x"), ("b", 1.0, "x")], REVIEWS)).collect()
    assert len(alone) == 2 and not any(r.suspect for r in alone)
    assert contradicted_ratings(spark.createDataFrame([], REVIEWS)).count() == 0


def test_negations_tell_classes_apart(spark):
    # Only "not" tells good from bad here, and it is a stop word.
    rows = [(f"r{i}", 5.0 if i % 2 else 1.0, "It was good" if i % 2 else "It was not good", f"b{i}") for i in range(300)]
    processed = prepare(spark.createDataFrame(rows, REVIEWS + ", user_id string"))
    got = {(r.text_input, r.model): r for r in compare_text_inputs(processed).collect()}
    assert len(got) == 9 and all(r.recall == r.accuracy for r in got.values())
    assert got["negations", "Logistic Regression"].accuracy == 1 > got["raw", "Logistic Regression"].accuracy
    assert [k for k, r in got.items() if r.best] == [("negations", "Logistic Regression")]
    kept = set(words_but_negations())
    assert "the" in kept and not kept & {"no", "nor", "not", "cannot", "don't", "won't"}
