"""URL filters: rules for hosts and paths, and a host's standing in the link graph.

A rule decides the pages it fits.  For other pages the host decides: trust
spreads from hosts with allowed pages along links, as a personalised PageRank.
Distrust spreads from hosts with blocked pages against the direction of links:
a host takes on the distrust of those it links to, weighed by its own links, so
it doesn't matter how many others link there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, functions as F

from sellerlens.llm.lines import ascii_lower

#: Rule text -> verdict.  A rule is a host and the start of a path.
Rules = dict[str, str]
LINK = r"""(?i)\bhref\s*=\s*["']?\s*((?:https?:)?//[^\s"'>]+)"""


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``; empty without a host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Rules) -> Column:
    """The longest rule for the host or a parent domain with which the path begins, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, start = rule.split("/", 1)
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def spread(edges: DataFrame, seeds: DataFrame, restart: float, tolerance: float) -> DataFrame:
    """``host, rank`` of a PageRank that starts again at ``seeds(host, seed)`` with chance ``restart``.

    ``edges(host, target, share)`` say what share of a host's rank the target
    gets.  Ranks are not scaled to a sum of 1: a host with seed 1 and no links
    has rank ``restart``, however many hosts there are.  Rounds go on until no
    rank changes by ``tolerance``; each takes a share ``restart`` off the last
    one's changes, so an error is raised if that many rounds were not enough.
    """
    start = seeds.select("host", (F.col("seed") * restart).alias("rank"))
    ranks = start
    if edges.isEmpty():
        return ranks
    for _ in range(math.ceil(math.log(tolerance) / math.log1p(-restart)) + 10):
        passed = ranks.join(edges, "host").select(F.col("target").alias("host"), (F.col("rank") * F.col("share") * (1 - restart)).alias("rank"))
        new = start.union(passed).groupBy("host").agg(F.sum("rank").alias("rank")).checkpoint()
        change = new.join(ranks.withColumnRenamed("rank", "old"), "host", "left").agg(F.max(F.abs(F.col("rank") - F.coalesce("old", F.lit(0.0))))).first()[0]
        ranks = new
        if (change or 0.0) < tolerance:
            return ranks
    raise RuntimeError("ranks don't settle; do a host's shares add up to more than 1?")


def shares(links: DataFrame) -> DataFrame:
    """``host, target, share``: each host's links as shares of all its links."""
    totals = links.groupBy("host").agg(F.sum("n").alias("all"))
    return links.join(totals, "host").select("host", "target", (F.col("n") / F.col("all")).alias("share"))


def judge_urls(pages: DataFrame, rules: Rules, restart: float = 0.15, threshold: float = 0.5, tolerance: float = 1e-5) -> DataFrame:
    """``page_id, host, path, rule, verdict, trust, distrust`` for every row of ``pages(page_id, url, html)``.

    A host seeds trust with the share of its pages that a rule allows, and
    distrust with the share that a rule blocks.  A page without a rule is
    blocked if its host has more distrust than trust and at least
    ``threshold`` times what a wholly blocked host gives itself, else allowed.
    A null url, or one without ``://``, has an empty host, which neither
    spreads nor takes anything.  Links within a host don't count.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for name, says in rules.items():
        verdict = F.when(F.col("rule") == name, says).otherwise(verdict)
    judged = judged.withColumn("ruled", verdict)
    seeds = judged.where("host <> ''").groupBy("host").agg(*(F.avg(F.when(F.col("ruled") == x, 1.0).otherwise(0.0)).alias(x) for x in ("allow", "block"))).checkpoint()
    links = (
        pages.where("html is not null")
        .select(host.alias("host"), F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1))).alias("link"))
        .select("host", host_of(F.regexp_replace("link", "^//", "http://")).alias("target"))
        .where("host <> '' and target <> '' and host <> target")
        .groupBy("host", "target")
        .agg(F.count("*").alias("n"))
        .checkpoint()
    )
    forward = shares(links)
    back = forward.select(F.col("target").alias("host"), F.col("host").alias("target"), "share")
    trust = spread(forward, seeds.select("host", F.col("allow").alias("seed")), restart, tolerance)
    distrust = spread(back, seeds.select("host", F.col("block").alias("seed")), restart, tolerance)
    standing = trust.withColumnRenamed("rank", "trust").join(distrust.withColumnRenamed("rank", "distrust"), "host", "full").fillna(0.0)
    blocked = (F.col("distrust") > F.col("trust")) & (F.col("distrust") >= threshold * restart)
    return judged.join(standing, "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", F.when(blocked, "block").otherwise("allow")).alias("verdict"), *(F.coalesce(c, F.lit(0.0)).alias(c) for c in ("trust", "distrust"))
    )
