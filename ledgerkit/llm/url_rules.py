"""Judges page addresses by given rules and by rules mined from labelled pages.

Given rules name a host and a path: they fit the host, its subdomains and all
paths that start with theirs, and the longest that fits decides.  Every other
address is split into tokens: parts of its host name and of its path.
FP-growth finds the token combinations that are frequent among labelled
pages; those that lead to a bad label with enough confidence become blocking
rules, unless a smaller combination already does.  Addresses meet these rules
through an inverted index: each rule is filed under its rarest token.

Defined cases: an empty table gives an empty result; an address that is null or has no ``://`` has an empty host and
path and is allowed; pages that share an address share its verdict; without
labelled pages no rule is mined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BAD = "label=bad"


@dataclass(frozen=True)
class HostRule:
    verdict: str
    #: Host and path, such as ``example.org/es/``.
    prefix: str

    def fits(self, host: Column, path: Column) -> Column:
        name, _, rest = self.prefix.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")


#: House rules for the crawl: which sites and language sections to take.
HOST_RULES = (HostRule("allow", "org/"), HostRule("block", "example.org/es/"), HostRule("block", "example.org/en/1"),
              HostRule("allow", "com/fr/"), HostRule("block", "com/de/"))


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct host and path parts, each marked with where it stood."""
    def parts(text: Column, separator: str, mark: str) -> Column:
        return F.transform(F.filter(F.split(text, separator), lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))

    return F.array_distinct(F.concat(parts(host, r"\.", "host:"), parts(path, "/", "path:")))


def mine_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8, min_pages: int = 10) -> DataFrame:
    """``rule`` (a token list) and ``confidence`` from pages with ``url`` and ``bad``.

    A combination needs both the share ``min_support`` of labelled pages and ``min_pages`` of them.
    """
    tokens = tokens_of(host_of(F.col("url")), path_of(F.col("url")))
    baskets = labelled.select(F.when(F.col("bad"), F.array_append(tokens, F.lit(BAD))).otherwise(tokens).alias("items"))
    baskets = baskets.where(F.size("items") > 0)
    count = baskets.count()
    if count < min_pages:
        return labelled.sparkSession.createDataFrame([], "rule array<string>, confidence double")
    model = FPGrowth(itemsCol="items", minSupport=max(min_support, min_pages / count), minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(F.col("consequent") == F.array(F.lit(BAD))).select(F.array_sort("antecedent").alias("rule"), "confidence")
    # A rule says nothing new if part of it is a rule already; parts are found through the rule's first token.
    smaller = rules.select(F.col("rule").alias("part"), F.col("rule")[0].alias("token"))
    longer = rules.select("rule", F.explode("rule").alias("token")).join(smaller, "token").where(
        (F.size("part") < F.size("rule")) & (F.size(F.array_except("part", "rule")) == 0)).select("rule").distinct()
    return rules.join(longer, "rule", "left_anti")


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """``token`` and ``rule``: each rule under the token that the fewest pages have."""
    counts = pages.select(F.explode("tokens").alias("token")).groupBy("token").count()
    return (rules.select("rule", F.explode("rule").alias("token")).join(counts, "token")
            .groupBy("rule").agg(F.min_by("token", F.struct("count", "token")).alias("token")))


def judge(pages: DataFrame, labelled: DataFrame, host_rules: tuple[HostRule, ...] = HOST_RULES,
          min_support: float = 0.002, min_confidence: float = 0.8) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the given rule that decided, or null) and ``verdict``."""
    given, verdict = F, F
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    for r in sorted(host_rules, key=lambda r: -len(r.prefix)):
        given, verdict = given.when(r.fits(host, path), r.prefix), verdict.when(r.fits(host, path), r.verdict)
    pages = pages.select("page_id", host.alias("host"), path.alias("path"), given.alias("rule"), verdict.alias("verdict"))

    open_ = pages.where("rule is null").select("host", "path", tokens_of(F.col("host"), F.col("path")).alias("tokens")).distinct()
    index = index_rules(mine_rules(labelled, min_support, min_confidence), open_)
    blocked = (open_.withColumn("token", F.explode("tokens")).join(index, "token")
               .where(F.size(F.array_except("rule", "tokens")) == 0).select("host", "path", F.lit("block").alias("mined")).distinct())
    return pages.join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "mined", F.lit("allow")).alias("verdict"))
