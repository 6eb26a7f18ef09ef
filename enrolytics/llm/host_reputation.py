"""URL filtering by explicit rules and by the reputation of hosts.

A host's reputation is the share of good pages among its labelled ones, shrunk
towards its registered domain, which is shrunk towards its suffix, which is
shrunk towards the whole web. Each level's shrinkage is a beta-binomial prior
whose strength is estimated from how far the groups of that level differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import write_once

URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Registries below a country's suffix that sell names of their own.
SECOND_LEVEL = ("ac", "co", "com", "edu", "gov", "net", "org")

# A host is blocked when even the upper bound of its share of good pages,
# this many standard deviations above the posterior mean, is under the floor.
BOUND_DEVIATIONS = 2.0
GOOD_FLOOR = 0.5

Rule = tuple[str, str]  # (verdict, host and path)


def url_host(url: Column) -> Column:
    """The host in lower case; empty for NULL and for text without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, URL, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, URL, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of verdict and rule, or NULL.

    A rule fits its host and all subdomains where the path starts with its own.
    """
    found = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found.append(F.when(fits, F.struct(F.lit(verdict).alias("verdict"),
                                           F.lit(rule).alias("rule"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<verdict string, rule string>")


def _suffix_and_domain(host: Column) -> tuple[Column, Column]:
    labels = F.split(F.regexp_replace(host, r":\d*$", ""), r"\.")
    n = F.size(labels)
    two = (n > 2) & (F.length(F.element_at(labels, -1)) == 2) & F.get(labels, n - 2).isin(
        *SECOND_LEVEL)
    size = F.when(two, 2).otherwise(1)
    last = lambda k: F.array_join(F.slice(labels, F.greatest(n - k + 1, F.lit(1)), k), ".")
    return last(size), last(size + 1)


def _prior_strength(n: Column, good: Column, mean: Column) -> Column:
    """Pages that the prior counts for, by the method of moments: the groups'
    squared deviations beyond binomial noise give their correlation."""
    noise = n * mean * (1 - mean)
    correlation = F.sum((good - n * mean) ** 2 - noise) / F.nullif(F.sum((n - 1) * noise), F.lit(0))
    bounded = F.greatest(F.lit(0.001), F.least(F.lit(0.999), F.coalesce(correlation, F.lit(0.001))))
    return 1 / bounded - 1


def _shrink(groups: DataFrame, mean: str) -> DataFrame:
    """``groups`` (n, good and their parent's ``mean``) with ``share``, the
    posterior mean, and ``weight``, the pages that it rests on."""
    # One number a level: as a constant it keeps the next level's plan small.
    s = groups.agg(_prior_strength(F.col("n"), F.col("good"), F.col(mean)).alias("s")).first()["s"]
    return groups.withColumn("weight", F.col("n") + s).withColumn(
        "share", (F.col("good") + s * F.col(mean)) / F.col("weight"))


def host_reputation(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per host, the posterior ``share`` of good pages and its upper bound.

    ``pages`` has page_id and host; ``outcomes`` has page_id and good (0 or 1,
    NULL for unknown) for the labelled ones. A host without labelled pages has
    its domain's share with a wide bound. Without any outcome all shares are
    one half.
    """
    suffix, domain = _suffix_and_domain(F.col("host"))
    labelled = outcomes.where("good is not null").select("page_id", "good")
    # Every level and its prior is derived from this table, so pages are read once.
    hosts = write_once(pages.join(labelled, "page_id", "left").groupBy("host")
             .agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"))
             .withColumns({"suffix": suffix, "domain": domain}), "hosts")
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"),
                                                    F.sum("good").alias("good"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    overall = suffixes.agg(((F.sum("good") + 1) / (F.sum("n") + 2)).alias("m")).first()["m"]
    by_suffix = _shrink(suffixes.withColumn("overall", F.lit(0.5 if overall is None else overall)), "overall")
    by_domain = _shrink(domains.join(
        by_suffix.select("suffix", F.col("share").alias("parent")), "suffix"), "parent")
    by_host = _shrink(hosts.join(
        by_domain.select("suffix", "domain", F.col("share").alias("parent")),
        ["suffix", "domain"]), "parent")
    deviation = F.sqrt(F.col("share") * (1 - F.col("share")) / (F.col("weight") + 1))
    return by_host.select("host", F.col("n").alias("labelled_pages"), "share",
                          F.least(F.lit(1.0), F.col("share") + BOUND_DEVIATIONS * deviation)
                          .alias("upper_share"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``page_id``, host, path, rule and verdict of every page.

    The longest fitting rule decides; without one, the host's reputation. One
    row per input row; a NULL URL has an empty host and path, and those pages
    form a host of their own. Other columns are not read.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"))
    judged = parts.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    blocked = F.col("upper_share") < GOOD_FLOOR
    return judged.join(host_reputation(parts, outcomes), "host", "left").select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        "share", "upper_share")
