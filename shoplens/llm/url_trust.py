"""URL filter: fixed rules first, then how hosts stand in the link graph.

Trust starts from hosts whose pages the rules allow and follows links forward. Distrust starts
from hosts whose pages the rules block and follows links backward, since who links to bad hosts
is suspect. Both are personalised PageRanks over host edges, set against the most that could have
arrived, so that many links alone don't add up to a verdict. A host with much distrust, and more of
it than trust, is blocked.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import stored
from shoplens.sources.tables import read_table


class Rule(NamedTuple):
    """Applies to a host and its subdomains where the URL's path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = [
    Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"), Rule("net", "/fr/", "block"),
]
FOLLOWED = 0.85
STEPS, SETTLED = 30, 0.001
#: Distrust from which a host is blocked; 1 is that of a host whose every page is blocked by rules.
MOST_DISTRUST = 0.5
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\b(?:href|src)\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _CAPITALS, _CAPITALS.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _with_parents(hosts: DataFrame) -> DataFrame:
    """``host`` and each name it lies under: itself, and what follows each of its dots."""
    labels = F.split("host", r"\.")
    below = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    return hosts.select("host", F.posexplode(below).alias("up", "parent"))


def matching_rule(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """For each host, the rules that can apply to it, as an array ``rules``."""
    found = _with_parents(hosts).join(rules.withColumnRenamed("host", "parent"), "parent")
    rule = F.struct(F.length(F.concat("parent", "path")).alias("length"), F.concat("parent", "path").alias("rule"), "path", "verdict")
    return hosts.join(found.groupBy("host").agg(F.collect_set(rule).alias("rules")), "host", "left")


def host_links(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``source``, ``target``, ``links``: links that name another host, with or without a scheme, and between a host and the known one above it."""
    found = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("url"))
    full = F.when(F.col("url").startswith("//"), F.concat(F.lit(":"), "url")).otherwise(F.col("url"))
    written = found.select("source", url_host(full).alias("target")).where("source <> target AND source <> '' AND target <> ''")
    known = hosts.where("host <> ''")
    above = _with_parents(known).where("up > 0").join(known.select(F.col("host").alias("parent")), "parent")
    above = above.groupBy("host").agg(F.min_by("parent", "up").alias("parent"))
    both = above.select(F.col("host").alias("source"), F.col("parent").alias("target")).unionByName(
        above.select(F.col("parent").alias("source"), F.col("host").alias("target"))
    )
    return written.unionByName(both).groupBy("source", "target").agg(F.count("*").alias("links"))


def propagate(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """``kind``, ``host``, ``score`` from ``seeds(kind, host, seed, known)`` over ``edges(kind, source, target, links)``.

    A host hands on ``FOLLOWED`` of its score, split by number of links, but never back to the host
    it came from: two hosts that link to each other would otherwise raise their scores without any
    new reason. ``known`` is the most that a seed could be: 1, or 0 for hosts that no rule speaks
    of. It is handed on likewise, and a score is divided by it where more than 1 has arrived. So a
    score means the same share of bad or good pages with and without links; it is never below the
    host's own seed.
    """
    out = edges.groupBy("kind", "source").agg(F.sum("links").alias("all"))
    share = (F.col("links") / F.col("all") * FOLLOWED).alias("share")
    none = [F.lit(0.0).alias(name) for name in ("score", "most")]
    handed = stored(edges.join(out, ["kind", "source"]).select("kind", "source", "target", share, *none), "host-edges")
    seeds = stored(seeds, "host-seeds")
    if handed.isEmpty():
        return seeds.select("kind", "host", F.col("seed").alias("score"))

    def arrived() -> DataFrame:
        parts = seeds.select("kind", "host", F.col("seed").alias("score"), F.col("known").alias("most"), "seed")
        parts = parts.unionByName(handed.select("kind", F.col("target").alias("host"), "score", "most", F.lit(0.0).alias("seed")))
        return parts.groupBy("kind", "host").agg(*(F.sum(name).alias(f"all_{name}") for name in ("score", "most", "seed")))

    for _ in range(STEPS):
        back = handed.select(
            "kind", F.col("target").alias("source"), F.col("source").alias("target"), F.col("score").alias("back_score"), F.col("most").alias("back_most")
        )
        new = handed.join(arrived().withColumnRenamed("host", "source"), ["kind", "source"]).join(back, ["kind", "source", "target"], "left")
        score, most = ((F.col(f"all_{name}") - F.coalesce(f"back_{name}", F.lit(0.0))) * F.col("share") for name in ("score", "most"))
        moved = F.greatest(F.abs(score - F.col("score")), F.abs(most - F.col("most")))
        new = stored(new.select("kind", "source", "target", "share", score.alias("score"), most.alias("most"), moved.alias("moved")), "host-scores")
        handed, furthest = new.drop("moved"), new.agg(F.max("moved")).first()[0]
        if furthest is None or furthest < SETTLED:
            break
    score = F.greatest("all_seed", F.col("all_score") / F.greatest(F.lit(1.0), F.col("all_most")))
    return arrived().select("kind", "host", score.alias("score"))


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id") -> DataFrame:
    """One row per input row: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, and the host's ``trust`` and ``distrust``.

    The longest rule that applies decides; without one the host's standing does. A URL that is
    null or has no ``://`` has no host and is allowed. ``pages`` needs ``url`` and ``html``; null
    HTML has no links. Repeated rows count as pages of their own; other columns are ignored.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col(id_column).alias("page_id"), url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "html")
    hosts = pages.select("host").distinct()
    known = stored(matching_rule(hosts, spark.createDataFrame(rules, "host string, path string, verdict string").distinct()), "host-rules")
    best = F.array_max(F.filter("rules", lambda r: F.col("path").startswith(r["path"])))
    ruled = pages.select("page_id", "host", "path").join(known, "host").select("page_id", "host", "path", best.alias("best"))
    of = lambda verdict: F.avg(F.coalesce(F.col("best.verdict") == verdict, F.lit(False)).cast("double"))
    shares = ruled.where("host <> ''").groupBy("host").agg(
        of("allow").alias("trust"), of("block").alias("distrust"), F.max(F.col("best").isNotNull()).cast("double").alias("known")
    )
    seeds = shares.unpivot(["host", "known"], ["trust", "distrust"], "kind", "seed").select("kind", "host", "seed", "known")
    links = stored(host_links(pages, known.select("host")), "host-links")
    forward = links.select(F.lit("trust").alias("kind"), "source", "target", "links")
    backward = links.select(F.lit("distrust").alias("kind"), F.col("target").alias("source"), F.col("source").alias("target"), "links")
    scores = propagate(seeds, forward.unionByName(backward))
    standing = scores.groupBy("host").agg(*(F.sum(F.when(F.col("kind") == k, F.col("score"))).alias(k) for k in ("trust", "distrust")))
    bad = (F.col("distrust") >= MOST_DISTRUST) & (F.col("distrust") > F.coalesce("trust", F.lit(0.0)))
    own = F.when(F.coalesce(bad, F.lit(False)), "block").otherwise("allow")
    return ruled.join(standing, "host", "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", own).alias("verdict"), "trust", "distrust"
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used."""
    return judge_urls(read_table(spark, folder, "pages"), RULES)
