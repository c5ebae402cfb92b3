"""Judges page addresses by rules and, where none fits, by the reputation of their host.

Reputation comes from pages with a known outcome.  A suffix's share of good pages
is drawn towards that of all pages, a registered domain's towards its suffix's and
a host's towards its domain's, each as a beta-binomial posterior whose prior is the
level above.  How strongly a level draws is estimated from how much its members
differ.  A page passes unless even the upper bound of its host's share is below
``least``.  Hosts without outcomes have the reputation of their domain or suffix.

A null address, or one without ``://``, has an empty host and path and takes part
like any other host.  Repeated rows each give a row.  Everything is aggregated by
host first, so a host with most of the pages is one row afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weakest and strongest prior, in pages.
PRIOR_PAGES = (2.0, 1000.0)
#: Standard deviations from the posterior mean to its upper bound.
BOUND_WIDTH = 1.645


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, capitals, capitals.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ? or #."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule (verdict, host/path) for the host or a domain above it whose path the address starts with."""
    fits = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, slash, start = rule.partition("/")
        at_home = (host == domain) | host.endswith(f".{domain}")
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(at_home & path.startswith(slash + start), found).otherwise(fits)
    return fits


def reputations(outcomes: DataFrame) -> DataFrame:
    """host, share (posterior mean), low and high (its bounds) from outcomes (host, good).

    ``good`` is 1 or 0; rows where it is null do not count but their host is listed.
    """
    counts = outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
    labels = F.split("host", r"\.")
    counts = counts.withColumn("suffix", F.element_at(labels, -1)).withColumn(
        "domain", F.when(F.size(labels) > 1, F.concat_ws(".", F.slice(labels, -2, 2))).otherwise(F.col("host"))
    )
    domains = counts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    whole = suffixes.agg(
        (F.coalesce(F.sum("good"), F.lit(0)) + 1).alias("a"), (F.coalesce(F.sum("n"), F.lit(0)) + 2).alias("b")
    ).select((F.col("a") / F.col("b")).alias("share"))

    suffixes = shrunk(suffixes.withColumn("prior", whole.scalar()))
    domains = shrunk(domains.join(suffixes.select("suffix", F.col("share").alias("prior")), "suffix"))
    hosts = shrunk(counts.join(domains.select("domain", F.col("share").alias("prior")), "domain"))
    spread = BOUND_WIDTH * F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("n") + F.col("strength") + 1))
    return hosts.select(
        "host", "share", F.greatest(F.lit(0.0), F.col("share") - spread).alias("low"),
        F.least(F.lit(1.0), F.col("share") + spread).alias("high"),
    )


def shrunk(level: DataFrame) -> DataFrame:
    """Adds share and strength to rows with n, good and the share above them (prior).

    The strength, in pages, is fitted by moments: the spread of the members'
    shares beyond what chance gives is p (1 - p) / (strength + 1).
    """
    p = F.col("prior")
    chance = p * (1 - p)
    excess = F.when(F.col("n") > 1, (F.col("good") - F.col("n") * p) ** 2 - F.col("n") * chance)
    pairs = F.when(F.col("n") > 1, chance * F.col("n") * (F.col("n") - 1))
    alike = level.agg((F.sum(excess) / F.sum(pairs)).alias("share_alike"))
    least, most = PRIOR_PAGES
    strength = F.greatest(F.lit(least), F.least(F.lit(most), 1 / F.col("alike") - 1))
    strength = F.when(F.col("alike") > 0, strength).otherwise(F.lit(most))
    return (
        level.withColumn("alike", alike.scalar())
        .withColumn("strength", strength)
        .withColumn("share", (F.col("good") + F.col("strength") * p) / (F.col("n") + F.col("strength")))
    )


def judge_pages(pages: DataFrame, outcomes: DataFrame, rules: Sequence[tuple[str, str]], least: float) -> DataFrame:
    """page_id, host, path, rule and verdict of every page, with its host's share and bounds.

    ``pages`` has page_id and url, ``outcomes`` has url and good (1, 0 or null).
    """
    known = reputations(
        outcomes.select(host_of(F.col("url")).alias("host"), "good").unionByName(
            pages.select(host_of(F.col("url")).alias("host")).distinct().withColumn("good", F.lit(None).cast("int"))
        )
    )
    placed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    own = F.when(F.col("high") < least, "block").otherwise("allow")
    fits = fitting_rule(F.col("host"), F.col("path"), rules)
    return placed.join(known, "host").select(
        "page_id", "host", "path", fits["rule"].alias("rule"), F.coalesce(fits["verdict"], own).alias("verdict"),
        "share", "low", "high",
    )
