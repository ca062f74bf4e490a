"""Allowing and blocking web pages by rules and by trust that spreads over links."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root
from ..sources.tables import table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LINK = r"""(?is)<a\s[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = [Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
         Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path of a URL; both empty if it is null or has no ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), UPPER, UPPER.lower()), part(2)


def longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict; null if none does."""
    found = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                    F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
             for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def host_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the share of the source's links, ``share``."""
    links = pages.select(host_and_path(F.col(url_col).cast("string"))[0].alias("source"),
                         F.explode(F.regexp_extract_all(F.col(html_col).cast("string"), F.lit(LINK), F.lit(1))).alias("link"))
    link = F.when(F.col("link").startswith("//"), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    links = links.filter(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://")).select("source", host_and_path(link)[0].alias("target"))
    links = links.filter("source <> target and source <> '' and target <> ''").groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))
    total = links.groupBy(F.col("source").alias("source_")).agg(F.sum("n").alias("total"))
    return links.join(total, F.col("source") == F.col("source_")).select("source", "target", (F.col("n") / F.col("total")).alias("share"))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = 0.85, rounds: int | None = None, tolerance: float = 1e-3) -> DataFrame:
    """Personalised PageRank: ``score`` of each ``host`` that ``seeds`` (``host``, ``seed``) reach over ``links``.

    Each round a host passes ``damping`` of its score along its links and seeds get the
    rest anew. Ends when a round changes no host's score by more than ``tolerance`` of it, and so
    reaches no new host either, or after ``rounds`` if given. Each round is a join and a
    grouped sum, checkpointed.
    """
    ranks = start = seeds.select("host", ((1 - damping) * F.col("seed")).alias("score"), F.lit(0.0).alias("before")).checkpoint()
    for _ in count() if rounds is None else range(rounds):
        passed = ranks.join(links, F.col("host") == F.col("source")).select(
            F.col("target").alias("host"), (damping * F.col("score") * F.col("share")).alias("score"), F.lit(0.0).alias("before"))
        known = ranks.select("host", F.lit(0.0).alias("score"), F.col("score").alias("before"))
        ranks = (start.unionByName(passed).unionByName(known).groupBy("host")
                 .agg(F.sum("score").alias("score"), F.sum("before").alias("before")).checkpoint())
        if ranks.filter(F.abs(F.col("score") - F.col("before")) > tolerance * F.col("score")).isEmpty():
            break
    return ranks.select("host", "score")


def judge_pages(pages: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 1.0, id_col: str = "page_id",
                url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Verdict on each page: one row for each row of ``pages``.

    The longest rule that fits decides. Other pages are judged by host: pages that a rule
    allows give their host trust, which spreads along links; pages that a rule blocks
    give distrust, which spreads against them, to hosts that link there. A host is blocked
    if its distrust exceeds ``threshold`` times its trust, so one without either is allowed.

    Returns ``id_col``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``. Pages
    without a usable URL have an empty host, which takes no part in the graph.
    """
    checkpoint_root(pages.sparkSession)
    host, path = host_and_path(F.col(url_col).cast("string"))
    judged = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    judged = judged.withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)).select("id", "host", "path", "found.*").checkpoint()
    links = host_links(pages, url_col, html_col).checkpoint()
    arriving = links.groupBy(F.col("target").alias("to")).agg(F.sum("share").alias("all"))
    reversed_links = links.join(arriving, F.col("target") == F.col("to")).select(
        F.col("target").alias("source"), F.col("source").alias("target"), (F.col("share") / F.col("all")).alias("share"))

    def spread(verdict: str, along: DataFrame) -> DataFrame:
        seeds = judged.filter((F.col("verdict") == verdict) & (F.col("host") != "")).groupBy("host").agg(F.count(F.lit(1)).alias("seed"))
        return propagate(seeds, along)

    scores = (spread("allow", links).select("host", F.col("score").alias("trust"), F.lit(0.0).alias("distrust"))
              .unionByName(spread("block", reversed_links).select("host", F.lit(0.0).alias("trust"), F.col("score").alias("distrust")))
              .groupBy(F.col("host").alias("host_")).agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust")))
    known = judged.join(scores, F.col("host") == F.col("host_"), "left").fillna(0.0, ["trust", "distrust"])
    by_host = F.when(F.col("distrust") > threshold * F.col("trust"), "block").otherwise("allow")
    return known.select(F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", by_host).alias("verdict"), "trust", "distrust")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdict on every web page by the standing rules and the trust of its host."""
    return judge_pages(table(spark, sf_dir, "pages"), RULES)
