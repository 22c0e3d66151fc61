"""Landed JSON lines: acceptance, rejection reasons and the preparation job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from opinio.plans.feed import prepare_feed
from opinio.sources import feed as fp

# Lines made up for the test: well-formed, cut off, wrongly typed and blank.
DIRTY = [
    '{"review_id":"a","user_id":"u1","stars":5.0,"text":"fine","extra":1}',
    '{"review_id":"b","user_id":"u1","stars":2,"text":"cold"}',
    '{"review_id":"c","user_id":"u2"}',
    '{"review_id":"d","stars":',
    '',
    '{"review_id":"e","user_id":"u3","stars":"five","text":"odd"}',
    '  \r',
]


def _feed(spark, lines):
    t = dt.datetime(2026, 3, 1, 12, 0, 0)
    rows = [(i, "incoming/2026-03-01/f.json", i + 1, t, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "feed_seq bigint, source_file string, line_no bigint, landed_at timestamp, line string")


def test_prepare_schema_acceptance(spark, scratch_dir):
    result = prepare_feed(_feed(spark, DIRTY), f"{scratch_dir}/p", f"{scratch_dir}/r")
    got = {r.review_id: r for r in result.processed.collect()}
    assert set(got) == {"a", "b", "c"}
    assert got["b"].stars == 2.0 and got["b"].sentiment == "negative"
    assert got["c"].stars is None and got["c"].text is None and got["c"].sentiment == "negative"
    assert got["a"].clean_text == "fine"
    rejects = sorted(r.feed_seq for r in result.rejects.collect())
    assert rejects == [3, 5]
    line = result.rejects.where(F.col("feed_seq") == 5).first().line
    assert line == DIRTY[5]


# Made-up lines exercising each declared type.
TYPED = [
    '{"review_id":"r1","stars":4,"useful":2,"date":"2026-02-28 22:49:46"}',  # accepted
    '{"review_id":"r2","stars":"NaN"}',                                        # string stars
    '{"review_id":"r3","useful":"12"}',                                        # string count
    '{"review_id":"r4","useful":2.0}',                                         # fractional count
    '{"review_id":"r5","date":"2026-02-30 10:00:00"}',                         # invalid time
    '{"review_id":5}',                                                         # number id
    '{"review_id":"r7"},',                                                     # trailing comma
    '{"review_id":"r8"} {"x":1}',                                              # two values
    '  {"review_id":"r9","text":"caf\\u00e9"}\r',                              # blanks, escape
    '{"review_id":"r10","text":"café"}',                                       # raw UTF-8
    '',                                                                        # empty
    '   ',                                                                     # blank
    '[1]',                                                                     # not an object
]


def test_full_schema_classification(spark):
    parsed = fp.parse_lines(_feed(spark, TYPED)).orderBy("feed_seq").collect()
    status = [(r.status, r.reason, r.field) for r in parsed]
    assert status == [
        ("accepted", None, None),
        ("rejected", "wrong_type", "stars"),
        ("rejected", "wrong_type", "useful"),
        ("rejected", "wrong_type", "useful"),
        ("rejected", "wrong_type", "date"),
        ("rejected", "wrong_type", "review_id"),
        ("rejected", "malformed", None),
        ("rejected", "malformed", None),
        ("accepted", None, None),
        ("accepted", None, None),
        ("empty", None, None),
        ("rejected", "malformed", None),
        ("rejected", "malformed", None),
    ]
    assert parsed[0].date == dt.datetime(2026, 2, 28, 22, 49, 46)
    assert parsed[0].stars == 4.0 and parsed[0].useful == 2
    assert parsed[8].text == parsed[9].text == "café"


def test_blank_lines_skipped_by_preparation(spark):
    parsed = fp.parse_lines(_feed(spark, ["   ", ""]), fp.PREPARE_LINE_FIELDS, skip_blank=True)
    assert [r.status for r in parsed.collect()] == ["empty", "empty"]


def test_feed_classes_cover_every_line(spark, sf001):
    from opinio.sources.tables import review_feed

    feed = review_feed(spark, sf001)
    parsed = fp.parse_lines(feed)
    counts = {r.status: r["count"] for r in parsed.groupBy("status").count().collect()}
    assert sum(counts.values()) == feed.count()
    acc = fp.accepted_reviews(feed).select("feed_seq")
    rej = fp.rejected_lines(feed).select("feed_seq")
    assert acc.intersect(rej).count() == 0


def test_raw_json_lines_files(spark, scratch_dir):
    path = f"{scratch_dir}/review.json"
    with open(path, "w", encoding="utf-8") as out:
        out.write("\n".join(DIRTY[:6]) + "\n")
    result = prepare_feed(fp.read_json_lines(spark, path), f"{scratch_dir}/p", f"{scratch_dir}/r")
    assert sorted(r.review_id for r in result.processed.collect()) == ["a", "b", "c"]
    assert sorted(r.line for r in result.rejects.collect()) == sorted([DIRTY[3], DIRTY[5]])


def _python_class(line):
    """Independent classification with Python's json module."""
    import json

    fields = [("review_id", "s"), ("user_id", "s"), ("business_id", "s"), ("stars", "d"),
              ("useful", "i"), ("funny", "i"), ("cool", "i"), ("text", "s"), ("date", "t")]
    if line == "":
        return ("empty", None, None)
    dup = []

    def hook(pairs):
        if len({k for k, _ in pairs}) != len(pairs):
            dup.append(1)
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        obj = json.loads(line.strip(" \t\r\n"), object_pairs_hook=hook, parse_constant=no_constants)
    except ValueError:
        return ("rejected", "malformed", None)
    if not isinstance(obj, dict) or dup:
        return ("rejected", "malformed", None)
    for name, kind in fields:
        v = obj.get(name)
        if v is None:
            continue
        if kind == "s":
            ok = isinstance(v, str)
        elif kind == "d":
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        elif kind == "i":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63
        else:
            try:
                ok = isinstance(v, str) and len(v) == 19 and bool(
                    dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S"))
            except ValueError:
                ok = False
        if not ok:
            return ("rejected", "wrong_type", name)
    return ("accepted", None, None)


def test_classification_matches_python_json(spark, sf001):
    from opinio.sources.tables import review_feed

    rows = fp.parse_lines(review_feed(spark, sf001)).select("line", "status", "reason",
                                                             "field").collect()
    assert [(r.status, r.reason, r.field) for r in rows] == [_python_class(r.line) for r in rows]


def test_repeated_fields_are_accepted(spark):
    lines = ['{"review_id":"r1","extra":1,"extra":[2]}', '{"review_id":"r2","stars":1,"stars":4}']
    got = {r.review_id: r.stars for r in fp.accepted_reviews(_feed(spark, lines)).collect()}
    assert got == {"r1": None, "r2": 4.0}
