"""Judging web pages by rules on their addresses and by the company that their hosts keep.

A rule allows or blocks a host, its subdomains and the pages below a path.
Pages without a rule are judged by their host. Hosts whose pages are allowed
are seeds of trust, which follows links: a good host seldom links to a bad one.
Hosts whose pages are blocked are seeds of distrust, which follows links
backwards, since those that link to bad hosts are often bad themselves. Both
are personalised PageRanks over the links between hosts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loganomaly.llm.frames import spare_names
from loganomaly.operators.joins import attach_small
from loganomaly.session import materialize

_ADDRESS = r"://([^/?#]*)([^?#]*)"
#: Targets of links that name a host, as written in HTML.
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""


def _part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _ADDRESS, group), F.lit(""))


def host_of(url: Column) -> Column:
    """The host of an address with A-Z in lower case; empty for a null address or one without ``://``."""
    return F.translate(_part(url, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The path of an address, from its first slash on, without query and fragment."""
    return _part(url, 2)


def host_links(pages: DataFrame) -> DataFrame:
    """Which hosts link to which others, each pair once: source, target. ``pages`` has url and html."""
    target = F.concat(F.lit(":"), F.regexp_replace("link", r"^[^/]*", ""))
    return (
        pages.select(host_of(F.col("url")).alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("link"))
        .select("source", host_of(target).alias("target")).where("source <> '' and target <> '' and source <> target").distinct()
    )


def spread(links: DataFrame, seeds: DataFrame, damping: float = 0.85, exact_to: float = 0.001) -> DataFrame:
    """Trust and distrust of every host that they reach: host, trust, distrust.

    ``seeds`` has the same columns and each host once. A host passes on
    ``damping`` of its trust, in equal parts to the hosts that it links to, and
    of its distrust to the hosts that link to it. Each round moves on only what
    the last one brought, until no host gets ``exact_to`` more.
    """
    links = materialize(links, "host-links")
    out = links.groupBy(F.col("source").alias("of_source")).agg(F.count(F.lit(1)).alias("links_out"))
    into = links.groupBy(F.col("target").alias("of_target")).agg(F.count(F.lit(1)).alias("links_in"))
    none = F.lit(0.0)
    ways = materialize(
        links.join(out, F.col("source") == F.col("of_source")).select(
            F.col("source").alias("via"), F.col("target").alias("to"), (damping / F.col("links_out")).alias("trusts"), none.alias("distrusts"))
        .unionByName(links.join(into, F.col("target") == F.col("of_target")).select(
            F.col("target").alias("via"), F.col("source").alias("to"), none.alias("trusts"), (damping / F.col("links_in")).alias("distrusts"))),
        "host-ways")
    moved = [materialize(seeds.select("host", "trust", "distrust"), "host-scores")]
    while True:
        step = ways.join(moved[-1], F.col("via") == F.col("host")).groupBy(F.col("to").alias("host")).agg(
            F.sum(F.col("trust") * F.col("trusts")).alias("trust"), F.sum(F.col("distrust") * F.col("distrusts")).alias("distrust"))
        moved.append(materialize(step.where("trust > 0 or distrust > 0"), "host-scores"))
        if (moved[-1].agg(F.max(F.greatest("trust", "distrust"))).first()[0] or 0) < exact_to:
            return reduce(DataFrame.unionByName, moved).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """The rules that fit each host by its own name or a parent domain: host, rules."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    rule = F.struct(
        (F.length("rule_host") + F.length("path")).alias("size"), F.length("rule_host").alias("host_size"), "verdict", "path",
        F.concat("rule_host", "path").alias("rule"))
    return (
        hosts.select("host", F.explode(domains).alias("domain"))
        .join(rules.withColumnRenamed("host", "rule_host"), F.col("domain") == F.col("rule_host"))
        .groupBy("host").agg(F.collect_set(rule).alias("rules"))
    )


def judge_pages(pages: DataFrame, rules: DataFrame, most_distrust: float = 0.5) -> DataFrame:
    """All rows of ``pages`` (url, html) with host, path, rule, verdict, trust and distrust; such input columns are replaced.

    ``rules`` has host, path and verdict (``allow`` or ``block``). A rule fits
    its host and all subdomains where the page's path starts with the rule's;
    the longest rule wins, and ``block`` between equal ones. A page that no
    rule fits is blocked when its host has more than ``most_distrust`` of
    distrust beyond its trust. A host starts with the shares of its pages that
    rules allow and block, so without links it takes blocked pages in that
    measure to block the others. A page without a host is allowed.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "trust", "distrust")
    host_rules, best = spare_names(pages, "host_rules", "best_rule")
    placed = pages.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    fits = F.array_max(F.filter(host_rules, lambda r: F.startswith(F.col("path"), r["path"])))
    # Pages are counted by host and path first, so a host with very many pages is looked up few times.
    paths = placed.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"))
    by_host = materialize(_rules_by_host(paths.select("host").distinct(), rules).withColumnRenamed("rules", host_rules), "host-rules")
    verdict = fits["verdict"]
    seeds = attach_small(paths, by_host, ["host"], "left").groupBy("host").agg(
        (F.sum(F.when(verdict == "allow", F.col("n")).otherwise(0)) / F.sum("n")).alias("trust"),
        (F.sum(F.when(verdict == "block", F.col("n")).otherwise(0)) / F.sum("n")).alias("distrust"),
    ).where("host <> '' and (trust > 0 or distrust > 0)")
    known = spread(host_links(pages), seeds).join(by_host, "host", "full")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    judged = attach_small(placed, known, ["host"], "left").withColumn(best, fits)
    return judged.select(
        *pages.columns, "host", "path", F.col(best)["rule"].alias("rule"),
        F.coalesce(F.col(best)["verdict"], F.when(distrust - trust > most_distrust, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
