"""Allow and block pages by url rules, and unlisted hosts by their links.

A rule is a host and a path prefix, such as ``example.net/en/``.  It fits its
host and all subdomains; the longest fitting rule decides.

Pages without a rule get the verdict of their host.  Its distrust is the chance
that a walk along links from the host ends at a blocked page, since linking to
bad hosts is what gives a bad host away; its trust is the chance that a walk
against the links ends at an allowed page.  Both are personalised PageRanks that
start at the host.  They do not depend on how many hosts there are or how many of
them the rules cover.  A host is blocked when its distrust passes
``min_distrust`` and exceeds its trust.  So a host is blocked that links only to bad
hosts, or only to hosts that do, but not one with a single bad link among four.

Everything is built from DataFrame functions.  A null url or one without
``://`` has an empty host and path, fits no rule and is allowed; null page
sources have no links; repeated rows each keep their own row.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, functions as F

from loadcast.llm.common import stored

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s>]+)"""


def lower_ascii(column: Column) -> Column:
    return F.translate(column, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    return F.coalesce(lower_ascii(F.regexp_extract(url, URL, 1)), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def parents(host: Column) -> Column:
    """The host itself and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))


def rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """All rules that fit a host, longest first, as ``rules`` beside ``host``."""
    parts = rules.select(F.regexp_extract("rule", r"^([^/]*)(.*)$", 1).alias("domain"),
                         F.struct(F.length("rule").alias("size"), "rule", "verdict",
                                  F.regexp_extract("rule", r"^([^/]*)(.*)$", 2).alias("path")).alias("fits"))
    return (hosts.select("host", F.explode(parents(F.col("host"))).alias("domain")).join(parts, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_set("fits"), asc=False).alias("rules")))


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct links between hosts: hyperlinks, and as ``family`` each host with the domain above it both ways."""
    links = pages.select(F.col("host").alias("src"),
                         F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))).alias("dst"))
    links = links.select("src", lower_ascii(F.col("dst")).alias("dst"), F.lit(False).alias("family"))
    family = pages.select("host").distinct().select(F.explode(F.filter(
        F.transform(parents(F.col("host")), lambda h: F.struct(
            h.alias("src"), F.regexp_extract(h, r"^[^.]*\.(.*\..*)$", 1).alias("dst"))),
        lambda e: e["dst"] != "")).alias("e")).select("e.*", F.lit(True).alias("family"))
    both = links.unionByName(family).unionByName(family.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "family"))
    return both.where("src != dst and src != '' and dst != ''").groupBy("src", "dst").agg(F.min("family").alias("family"))


def walked(edges: DataFrame, marks: DataFrame, onward: float = 0.55, tolerance: float = 1e-4) -> DataFrame:
    """Chance per ``(kind, host)`` that a walk from the host ends at a marked page, as ``met``.

    ``edges`` has ``kind, host, next, family``, ``marks`` has ``kind, host,
    share`` with the marked share of a host's pages.  A walk takes one edge.  Unless
    it has come to a marked page, it takes another one with the chance ``onward``.  It
    takes family edges only where a host has no others.  What a step can still change in any host's
    chance shrinks by ``onward``, which fixes the number of steps for ``tolerance``.
    """
    linked = edges.where("not family").select("kind", "host").distinct()
    flows = stored(edges.where("not family").unionByName(
        edges.where("family").join(linked, ["kind", "host"], "left_anti")).select("kind", "host", "next"), "host-flows")
    ends = marks.select("kind", F.col("host").alias("next"), F.col("share").alias("chance"))
    for step in range(math.ceil(math.log(tolerance) / math.log(onward))):
        if step:
            share = F.coalesce("share", F.lit(0.0))
            mixed = share + (1 - share) * onward * F.col("met")
            ends = marks.join(met, ["kind", "host"], "full").select(
                "kind", F.col("host").alias("next"), F.coalesce(mixed, "share").alias("chance"))
        met = stored(flows.join(ends, ["kind", "next"], "left").groupBy("kind", "host").agg(
            F.avg(F.coalesce("chance", F.lit(0.0))).alias("met")), "host-chances")
    return met


def judge_pages(pages: DataFrame, rules: DataFrame, min_distrust: float = 0.5) -> DataFrame:
    """Verdict of every page.

    ``rules`` has the columns ``rule`` and ``verdict`` (allow or block).
    Returns the columns of ``pages`` without its source as struct ``page``,
    with ``host``, ``path``, ``rule`` (null if none fits), ``verdict``,
    ``trust`` and ``distrust`` (of the host, at least the share of its own pages
    that the rules allow or block).
    """
    named = pages.select(F.struct("*").alias("page"), "html", host_of(F.col("url")).alias("host"),
                         path_of(F.col("url")).alias("path"))
    edges = stored(host_edges(named.select("host", "html")), "host-edges")
    rows = named.select(F.col("page").dropFields("html").alias("page"), "host", "path")
    fitting = rules_by_host(rows.select("host").distinct(), rules)
    first = F.get(F.filter("rules", lambda r: F.startswith("path", r["path"])), F.lit(0))
    ruled = stored(rows.join(fitting, "host", "left").select("page", "host", "path", first.alias("fit")), "ruled-pages")

    shares = ruled.where("host != ''").groupBy("host").agg(*[
        F.avg(F.when(F.col("fit.verdict") == verdict, 1.0).otherwise(0.0)).alias(kind)
        for kind, verdict in (("trust", "allow"), ("distrust", "block"))])
    marks = stored(shares.unpivot("host", ["trust", "distrust"], "kind", "share").where("share > 0"), "host-marks")
    met = walked(edges.select(F.lit("distrust").alias("kind"), F.col("src").alias("host"), F.col("dst").alias("next"), "family")
                 .unionByName(edges.select(F.lit("trust").alias("kind"), F.col("dst").alias("host"),
                                           F.col("src").alias("next"), "family")), marks)
    hosts = met.unionByName(marks.withColumnRenamed("share", "met")).groupBy("host").agg(
        *[F.coalesce(F.max(F.when(F.col("kind") == k, F.col("met"))), F.lit(0.0)).alias(k) for k in ("trust", "distrust")])
    bad = (F.col("distrust") > min_distrust) & (F.col("distrust") > F.col("trust"))
    by_links = F.when(bad, "block").otherwise("allow")
    return ruled.join(hosts, "host", "left").select(
        "page", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_links).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"))
