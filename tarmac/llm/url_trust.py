"""URL filter: allow and block rules first, then trust and distrust spread over links between hosts.

The scores of a host are personalised PageRank from that host, summed over the pages where its
random walk stops: distrust is the share of blocked pages when the walk follows links, so a host
that links to bad ones gains distrust, and trust is the share of allowed pages when it goes back
along links.  As shares they do not depend on the number of pages or hosts.  The pages that no
rule covers are blocked where distrust outweighs trust in what links bring from other hosts: a
rule for one section of a host says nothing about the rest of it.  Everything is a DataFrame
expression.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

DAMPING = 0.85
ROUNDS = 12
#: Rounds between checkpoints.
SAVE_EVERY = 4
#: A host is blocked if distrust - trust, as shares of what reaches it over links, is above this.
MARGIN = 0.25
LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


@dataclass(frozen=True)
class Rule:
    """A host with all its subdomains, and the beginning of a path."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def rule(verdict: str, pattern: str) -> Rule:
    """``rule("block", "example.com/en/")``."""
    host, slash, path = pattern.partition("/")
    return Rule(verdict, host, slash + path)


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct (rule, verdict) of the longest rule that fits, else null; of equals, the longer host."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(str(r)), len(r.host))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (source, target, n), from the anchors in ``html``, with or without a scheme."""
    url = F.when(F.col("url").startswith("//"), F.concat(F.lit(":"), "url")).otherwise(F.col("url"))
    return (pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("url"))
            .select("source", url_host(url).alias("target"))
            .where("source != '' and target != '' and source != target")
            .groupBy("source", "target").agg(F.count("*").cast("double").alias("n")))


def spread(links: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """trust, distrust and linked_distrust of every host in ``seeds`` or ``links``.

    ``seeds`` has host, trust and distrust, each the share of the host's pages that rules allow or
    block.  Trust passes along the links and distrust against them, and a host takes the mean over
    its links; a walk goes on with probability ``DAMPING``.  ``reach`` is what a host would have if
    all seeds were one.  ``linked_distrust`` is distrust less trust in the part that came over
    links, null if none did.
    """
    ways = links.select(F.lit("trust").alias("kind"), "source", "target", "n").union(
        links.select(F.lit("distrust"), F.col("target"), F.col("source"), "n"))
    into = ways.groupBy("kind", "target").agg(F.sum("n").alias("total"))
    ways = (ways.join(into, ["kind", "target"])
            .select("kind", F.col("source").alias("host"), "target", (F.col("n") / F.col("total")).alias("share"))
            .checkpoint())
    nowhere = links.select(F.col("target").alias("host"), F.lit(0.0).alias("trust"), F.lit(0.0).alias("distrust"))
    start = (seeds.select("host", "trust", "distrust").union(nowhere)
             .groupBy("host").agg(F.max("trust").alias("trust"), F.max("distrust").alias("distrust"))
             .select("host", F.explode(F.create_map(F.lit("trust"), "trust", F.lit("distrust"), "distrust"))
                     .alias("kind", "mass"), F.lit(1.0).alias("reach")).checkpoint())
    own = start.select("host", "kind", *((F.col(c) * (1 - DAMPING)).alias(c) for c in ("mass", "reach")),
                       F.lit(0.0).alias("linked_mass"), F.lit(0.0).alias("linked_reach"))
    rank = start
    for i in range(rounds):
        moved = (rank.join(ways, ["kind", "host"])
                 .select(F.col("target").alias("host"), "kind",
                         *((F.col(c) * F.col("share") * DAMPING).alias(c) for c in ("mass", "reach"))))
        rank = (moved.select("*", F.col("mass").alias("linked_mass"), F.col("reach").alias("linked_reach")).union(own)
                .groupBy("host", "kind").agg(*(F.sum(c).alias(c) for c in own.columns[2:])))
        if i % SAVE_EVERY == SAVE_EVERY - 1:
            rank = rank.checkpoint()
    share, linked = F.col("mass") / F.col("reach"), F.try_divide("linked_mass", "linked_reach")
    return (rank.groupBy("host")
            .agg(*(F.max(F.when(F.col("kind") == k, share)).alias(k) for k in ("trust", "distrust")),
                 F.sum(F.when(F.col("kind") == "trust", -linked).otherwise(linked)).alias("linked_distrust")))


def judge(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """page_id, host, path, rule, verdict, trust and distrust for every row of ``pages``.

    The longest rule that fits decides.  Where none fits, the distrust and trust that links bring
    to the host do; a host that no link reaches is allowed, and so is a url without a host.
    """
    split = (pages.select("page_id", "url", "html")
             .withColumn("host", url_host(F.col("url"))).withColumn("path", url_path(F.col("url")))
             .withColumn("by_rule", longest_rule(F.col("host"), F.col("path"), rules)))
    seeds = (split.where("host != ''").groupBy("host")
             .agg(*(F.avg(F.coalesce(F.col("by_rule.verdict") == v, F.lit(False)).cast("double")).alias(k)
                    for v, k in (("allow", "trust"), ("block", "distrust")))))
    by_host = spread(host_links(split), seeds)
    bad = F.coalesce("linked_distrust", F.lit(0.0)) > MARGIN
    return (split.drop("html", "url").join(by_host, "host", "left")
            .select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"),
                    F.coalesce("by_rule.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
                    "trust", "distrust"))
