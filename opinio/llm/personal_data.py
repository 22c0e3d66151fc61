"""Personal data in text, found by rules and by a classifier trained without labels.

Four kinds have exact rules: e-mail and IP addresses, card and phone numbers.
Number runs and spelled-out addresses that just miss those rules are doubtful
candidates.  Several labelers vote on every candidate: a format check, an
arithmetic check, a gazetteer of known prefixes and endings, and the words
before it.  Expectation-maximisation estimates how far each labeler can be
trusted, and a logistic span classifier learns from the resulting soft labels.
Doubtful candidates that it accepts are added; what the rules found stays.

Everything that touches text is a Spark SQL expression.  Only the number of
candidates per combination of votes, at most a few hundred rows, is collected.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.common import packed, unpacked

KINDS = ("email", "ip", "card", "phone")
LABELERS = ("format", "check", "gazetteer", "context")
ABSTAIN = -1

# Possessive quantifiers and the look-behind keep a run of a million digits or letters linear;
# \G allows a match right behind the last one.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
DIGITS = r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
SPELLED_EMAIL = r"(?i)[a-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[a-z0-9-]{1,64}+(?: ?(?:\.|[\[(]dot[\])]) ?[a-z0-9-]{1,64}+){1,8}+"
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

#: First digits that card networks use: 4; 51-55 and 2221-2720; 34 and 37; 300-305, 36, 38 and 39; 3528-3589;
#: 6011, 644-649 and 65; 62; 50 and 56-69.
CARD_PREFIX = r"^(?:4|5|6|222[1-9]|22[3-9]|2[3-6]|27[01]|2720|3[46-9]|30[0-5]|352[89]|35[3-8])"
#: Country calling codes of one, two and three digits.
CALLING_CODES = (r"^(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]"
                 r"|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])[0-9])")
#: Endings of mail domains: countries have two letters.
MAIL_ENDINGS = r"(?i)[. )\]](?:[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|pro|mobi|coop|museum|aero|jobs|app|dev|xyz|online|shop|site)$"
#: Words before personal data, and words before other numbers, in English, French, German and Spanish.
PERSONAL_CUES = r"(?i)\b(?:e-?mail|mail|contact|phone|tel|call|mobile|fax|card|visa|account|telefon|karte|carte|correo|tarjeta|llame)\b"
OTHER_CUES = r"(?i)\b(?:order|invoice|version|isbn|issn|page|token|id|figure|bestellung|commande|pedido|factura)\b"


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern: start and end in code points, the matched text, and up to 40 characters before it.

    The pieces between the matches have the lengths that place each match.
    """
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string,before:string>>").alias("found"))

    def place(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["value"])
        found = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"),
                         F.right(pair["gap"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found"))

    return F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, place, lambda state: state["found"])


def _vote(yes: Column, no: Column | None = None) -> Column:
    """1 where ``yes`` holds, 0 where ``no`` does (by default, where ``yes`` doesn't), else an abstention."""
    return F.when(yes, 1).when(~yes if no is None else no, 0).otherwise(ABSTAIN)


def _candidates(text: Column, pattern: str, guard: Column, describe) -> Column:
    """Spans with their kind, whether the rules accept them, and the votes."""
    def span(m: Column) -> Column:
        kind, base, votes = describe(m["value"])
        votes["context"] = _vote(F.regexp_like(m["before"], F.lit(PERSONAL_CUES)), F.regexp_like(m["before"], F.lit(OTHER_CUES)))
        return F.struct(m["start"].alias("start"), kind.cast("int").alias("rank"), m["end"].alias("end"), base.alias("base"),
                        *[votes[name].cast("int").alias(name) for name in LABELERS])

    empty = F.array().cast("array<struct<start:int,rank:int,end:int,base:boolean," + ",".join(f"{n}:int" for n in LABELERS) + ">>")
    return F.when(guard, F.transform(matches(text, pattern), span)).otherwise(empty)


def candidates(text: Column) -> Column:
    """Every span that the rules accept or that comes close, in order of position and kind."""
    def email(value: Column):
        return F.lit(0), F.lit(True), {"format": F.lit(1), "check": _vote(~F.contains(value, F.lit(".."))),
                                       "gazetteer": _vote(F.regexp_like(value, F.lit(MAIL_ENDINGS)), F.lit(False))}

    def spelled(value: Column):
        return F.lit(0), F.lit(False), {"format": F.lit(1), "check": F.lit(ABSTAIN),
                                        "gazetteer": _vote(F.regexp_like(value, F.lit(MAIL_ENDINGS)), F.lit(False))}

    def ip(value: Column):
        valid = F.regexp_like(value, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        return F.lit(1), valid, {"format": F.lit(1), "check": _vote(valid), "gazetteer": F.lit(ABSTAIN)}

    def digits(value: Column):
        plain = F.translate(value, " -", "")
        n = F.length(plain)
        checked = F.call_function("luhn_check", plain)
        phone_like = (n == 10) & F.regexp_like(value, F.lit("^[0-9]{3}[ -][0-9]{3}[ -][0-9]{4}$"))
        shape = F.regexp_like(value, F.lit(r"^(?:[0-9]{4}[ -]?){3}[0-9]{1,7}$")) | phone_like
        known = F.when(n < 13, F.regexp_like(plain, F.lit("^[2-9]"))).otherwise(F.regexp_like(plain, F.lit(CARD_PREFIX)))
        return (F.when(n < 13, 3).otherwise(2), n.between(14, 19) & checked,
                {"format": _vote(shape), "check": F.when(n < 13, ABSTAIN).otherwise(_vote(checked)), "gazetteer": _vote(known)})

    def phone(value: Column):
        plain = F.regexp_replace(value, "[^0-9]", "")
        return F.lit(3), F.length(plain).between(10, 15), {
            "format": F.lit(1), "check": _vote(F.length(plain).between(10, 15)),
            "gazetteer": _vote(F.regexp_like(plain, F.lit(CALLING_CODES)))}

    # A number that fails its checksum is no card, whatever the other labelers say.
    near = lambda spans: F.filter(spans, lambda s: s["base"] | (
        (s["end"] - s["start"]).between(10, 200) & (s["format"] == 1) & (s["check"] != 0)))
    return F.array_sort(F.concat(
        _candidates(text, EMAIL, F.contains(text, F.lit("@")), email),
        near(_candidates(text, SPELLED_EMAIL, F.regexp_like(text, F.lit(r"(?i)[\[(]at[\])]")), spelled)),
        F.filter(_candidates(text, IP, F.regexp_like(text, F.lit(r"[0-9]\.[0-9]++\.[0-9]")), ip), lambda s: s["base"]),
        near(_candidates(text, DIGITS, F.regexp_like(text, F.lit(r"[0-9](?:[\x20-]?[0-9]){9}")), digits)),
        F.filter(_candidates(text, PHONE, F.contains(text, F.lit("+")), phone), lambda s: s["base"])))


@dataclass(frozen=True)
class SpanModel:
    """Labeler reliabilities and the weights of the span classifier."""

    prior: float
    reliability: dict[str, tuple[list[float], list[float]]]  # P(vote | other), P(vote | personal); votes -1, 0, 1
    offset: float
    weights: dict[tuple[str, int], float]

    def probability(self, span: Column) -> Column:
        z = F.lit(self.offset)
        for (feature, value), weight in sorted(self.weights.items()):
            z = z + F.when(span[feature] == value, weight).otherwise(0.0)
        return 1 / (1 + F.exp(-z))


def fit(patterns: list[tuple[dict[str, int], int]], rounds: int = 50, steps: int = 400) -> SpanModel:
    """Estimate labelers by expectation-maximisation, then fit the classifier to the soft labels.

    ``patterns`` has each combination of kind (``rank``) and votes with its
    number of candidates.  Starting reliabilities say that labelers are right
    more often than not, which decides what the two hidden classes mean.
    """
    prior = 0.5
    table = {name: ([0.3, 0.5, 0.2], [0.3, 0.2, 0.5]) for name in LABELERS}
    soft = [0.5] * len(patterns)
    total = sum(n for _, n in patterns)
    for _ in range(rounds if total else 0):
        for i, (votes, _) in enumerate(patterns):
            logit = math.log(prior / (1 - prior)) + sum(
                math.log(table[name][1][votes[name] + 1] / table[name][0][votes[name] + 1]) for name in LABELERS)
            soft[i] = 1 / (1 + math.exp(-max(-30, min(30, logit))))
        prior = (sum(s * n for s, (_, n) in zip(soft, patterns)) + 1) / (total + 2)
        for name in LABELERS:
            sides = ([1.5, 2.5, 1.0], [1.5, 1.0, 2.5])  # as if a few votes had been seen before
            for s, (votes, n) in zip(soft, patterns):
                sides[0][votes[name] + 1] += (1 - s) * n
                sides[1][votes[name] + 1] += s * n
            table[name] = tuple([x / sum(side) for x in side] for side in sides)
    features = ("rank", *LABELERS)
    offset, weights = 0.0, {(f, votes[f]): 0.0 for votes, _ in patterns for f in features}
    for _ in range(steps if total else 0):
        slope, slopes = 0.0, dict.fromkeys(weights, 0.0)
        for s, (votes, n) in zip(soft, patterns):
            z = offset + sum(weights[f, votes[f]] for f in features)
            error = (1 / (1 + math.exp(-max(-30, min(30, z)))) - s) * n / total
            slope += error
            for f in features:
                slopes[f, votes[f]] += error
        offset -= slope
        weights = {k: w - slopes[k] - 1e-4 * w for k, w in weights.items()}
    return SpanModel(prior, table, offset, weights)


def find_personal_data(documents: DataFrame, text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """Add ``personal_data``: spans of kind, start, end (code points, end exclusive) and ``base``.

    ``base`` marks what the rules found; the other spans are doubtful
    candidates that the classifier gives at least ``threshold``.  Spans of
    different kinds may overlap.  A null or empty text has none.  Repeated rows
    are kept, each with the same spans.
    """
    found = packed(documents, spans=candidates(F.coalesce(documents[text_col], F.lit(""))))
    counted = (found.select(F.explode("spans").alias("s")).groupBy(*[F.col(f"s.{c}") for c in ("rank", *LABELERS)])
               .agg(F.count(F.lit(1)).alias("n")).collect())
    patterns = sorted((({c: r[c] for c in ("rank", *LABELERS)}, r["n"]) for r in counted),
                      key=lambda p: tuple(p[0].values()))
    model = fit(patterns)
    kept = F.filter("spans", lambda s: s["base"] | (model.probability(s) >= threshold))
    names = F.array(*map(F.lit, KINDS))
    return unpacked(found, personal_data=F.transform(kept, lambda s: F.struct(
        names[s["rank"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["base"].alias("base"))))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans leave one mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))

    def cut(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        fresh = F.concat(state["out"], F.array(kept, F.concat(F.lit("<"), s["kind"], F.lit(">"))))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= state["at"], fresh).otherwise(state["out"]).alias("out"))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, lambda state: F.concat(
        F.array_join(state["out"], ""), F.substring(text, state["at"] + 1, F.length(text))))).otherwise(text)
