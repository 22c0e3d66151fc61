"""Allow or block URLs: host and path rules first, gradient-boosted trees for the rest.

The trees learn from the URLs that the rules decide.  Their features are
lexical only: length, depth, digit ratio, character entropy, parameter count,
hyphens, and how often the host's suffix was blocked among the labelled URLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinio.llm.common import packed, unpacked

FEATURES = ["length", "depth", "digits", "entropy", "parameters", "labels", "hyphens", "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both empty for a null url or one without ``://``."""
    at = F.instr(url, F.lit("://"))
    rest = F.when(at > 0, url.substr(at + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of rule and verdict; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.text), r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    url = F.coalesce(url, F.lit(""))
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.filter(F.array_distinct(F.split(url, "")), lambda c: c != ""), F.lit(0.0),
                          lambda total, c: total - share(c) * F.log2(share(c)))
    return {"length": F.length(url).cast("double"), "depth": F.regexp_count(path, F.lit("/[^/]")).cast("double"),
            "digits": F.regexp_count(url, F.lit("[0-9]")) / size, "entropy": entropy,
            "parameters": F.regexp_count(url, F.lit("[?&][^=&#]+=")).cast("double"),
            "labels": F.regexp_count(host, F.lit("[^.]+")).cast("double"),
            "hyphens": F.regexp_count(host, F.lit("-")).cast("double")}


def judge_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", max_training: int = 20_000,
               trees: int = 8, depth: int = 3) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to each page.

    A rule's verdict wins; other URLs are blocked if the trees, fitted on about
    ``max_training`` rule-labelled URLs at most, find that likelier.  Where
    the labelled URLs hold one verdict only, there is nothing to learn and the
    rest gets that verdict; without any labelled URL the rest is allowed.
    """
    host, path = host_and_path(pages[url_col])
    rows = packed(pages, _url=pages[url_col], host=host, path=path)
    rows = rows.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    rows = rows.withColumn("_suffix", F.regexp_extract("host", r"[^.]*$", 0))
    rows = rows.withColumns(lexical_features(F.col("_url"), F.col("host"), F.col("path")))

    labelled = rows.where("_rule is not null").withColumn("label", (F.col("_rule.verdict") == "block").cast("double"))
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted({r.host.rpartition(".")[2] for r in rules})  # only suffixes that rules name can be labelled
    overall = counts.get(1.0, 0) / max(1, sum(counts.values()))
    blocked = {r["_suffix"]: r["share"] for r in labelled.where(F.col("_suffix").isin(names)).groupBy("_suffix")
               .agg(F.avg("label").alias("share")).collect()}
    suffix_share = F.lit(overall)
    for suffix, share in sorted(blocked.items()):
        suffix_share = F.when(F.col("_suffix") == suffix, share).otherwise(suffix_share)
    rows = rows.withColumn("suffix_blocked", suffix_share)

    if len(counts) < 2:
        scored = rows.withColumn("block_score", F.lit(overall))
    else:
        assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
        share = min(1.0, max_training / sum(counts.values()))
        sample = labelled.withColumn("suffix_blocked", suffix_share).where(
            F.pmod(F.xxhash64("_url"), F.lit(1_000_000)) < int(share * 1_000_000))
        training = assembler.transform(sample).select("features", "label").coalesce(4).checkpoint()
        model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=5, cacheNodeIds=False).fit(training)
        judged = model.transform(assembler.transform(rows))
        scored = judged.withColumn("block_score", vector_to_array("probability")[1])
    verdict = F.coalesce("_rule.verdict", F.when(F.col("block_score") > 0.5, "block").otherwise("allow"))
    return unpacked(scored, host=F.col("host"), path=F.col("path"), rule=F.col("_rule.rule"),
                    verdict=verdict, block_score=F.col("block_score"))
