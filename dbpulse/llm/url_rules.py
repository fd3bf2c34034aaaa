"""Verdicts on web addresses from pattern rules, found through their rarest literal word."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A pattern over host and path, the words that every address it fits must contain, and its verdict."""

    name: str
    pattern: str
    words: tuple[str, ...]
    verdict: str


def host_rule(name: str, verdict: str) -> Rule:
    """Rule ``host/path-prefix``: fits the host and its subdomains where the path starts with the prefix."""
    host, slash, rest = name.partition("/")
    words = re.findall(r"[a-z0-9]+", host.lower()) + re.findall(r"(?<![a-z0-9])[a-z0-9]+(?![a-z0-9]|$)", rest.lower())
    return Rule(name, rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + rest)}", tuple(dict.fromkeys(words)), verdict)


def word_rule(name: str, verdict: str) -> Rule:
    """Rule for a run of whole words anywhere in host or path, such as ``free-bets``; A-Z count as a-z."""
    words = re.findall(r"[a-z0-9]+", name.lower())
    return Rule(name, rf"(?i)(^|[^a-z0-9]){re.escape(name)}([^a-z0-9]|$)", tuple(dict.fromkeys(words)), verdict)


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; empty if there is none."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _words(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.translate(address, _UPPER, _LOWER), F.lit("([a-z0-9]+)"), F.lit(1)))


def _rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    if wordless := [r.name for r in rules if not r.words]:
        raise ValueError(f"rules without a whole literal word can't be indexed: {wordless}")
    return spark.createDataFrame([(r.name, r.pattern, list(r.words), r.verdict) for r in rules],
                                 "rule string, pattern string, words array<string>, verdict string")


def judged(pages: DataFrame, rules: Sequence[Rule], otherwise: str = "allow") -> DataFrame:
    """page_id, host, path, rule and verdict of every row of ``pages``.

    Each rule is filed under the one of its words that the fewest distinct
    addresses contain.  The words of an address fetch the rules filed under
    them, and only their patterns are run.  The rules fit into the caller's
    memory, so they go to every executor and no words are shuffled.  Of the
    rules that fit, the one with the longest name decides, then the first by
    name; if none fits, the rule is null and the verdict is ``otherwise``.
    A null address, or one without ``://``, has an empty host and path.
    """
    spark = pages.sparkSession
    page = pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    addresses = page.select("host", "path").distinct().withColumn("address", F.concat("host", "path"))
    words = addresses.select("host", "path", "address", F.explode(_words(F.col("address"))).alias("word"))
    table = _rule_table(spark, rules)
    filed = table.select("rule", "pattern", "verdict", F.explode("words").alias("word"))
    counts = words.join(F.broadcast(filed.select("word").distinct()), "word", "left_semi").groupBy("word").agg(
        F.count("*").alias("n"))
    index = (filed.join(counts, "word", "left").groupBy("rule", "pattern", "verdict")
             .agg(F.min_by("word", F.struct(F.coalesce("n", F.lit(0)), "word")).alias("word")))
    best = (words.join(F.broadcast(index), "word").where(F.expr("address rlike pattern"))
            .groupBy("host", "path")
            .agg(F.min_by(F.struct("rule", "verdict"), F.struct(-F.length("rule"), "rule")).alias("best")))
    return page.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
