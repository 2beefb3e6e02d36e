"""Allow and block lists for URLs, by host and path.

A rule names a host and a path.  It covers the host and all its subdomains.  A rule
path that ends in a slash covers everything below it; any other covers that path
alone.  So the rules that can cover a URL are few and can be written out: each
suffix of its host with each slash-ended prefix of its path and the path itself.
These expressions are joined with the rules on the first digits of their digests,
and a hit counts if the full digests agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT_DIGITS = 8
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next slash, ``?`` or ``#``, in lower case (A-Z only); else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def host_suffixes(host: Column, most_labels: int) -> Column:
    """The host and its parent domains, of at most ``most_labels`` labels."""
    labels = F.split(host, r"\.", -1)
    longest = F.least(F.size(labels), F.lit(most_labels))
    return F.transform(F.sequence(F.lit(1), longest), lambda n: F.array_join(F.slice(labels, -n, n), "."))


def path_prefixes(path: Column, most_slashes: int) -> Column:
    """The path and its prefixes that end in one of the first ``most_slashes`` slashes."""
    parts = F.split(path, "/", -1)
    deepest = F.least(F.size(parts) - 1, F.lit(most_slashes))
    below = F.transform(F.sequence(F.lit(0), deepest), lambda n: F.when(
        n > 0, F.concat(F.array_join(F.slice(parts, F.lit(1), n), "/"), F.lit("/"))).otherwise(path))
    return F.array_distinct(below)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", into: str = "judged",
               default: str = "allow") -> DataFrame:
    """Add the struct ``into``: host, path, rule and verdict of each URL.

    ``rules`` has the columns host, path and verdict.  The longest rule that covers
    a URL decides; of equally long ones that with the longer host, then ``block``
    before ``allow``.  Without a rule, ``rule`` is null and the verdict ``default``.
    Null URLs and those without ``://`` have an empty host and path.  Repeated rows
    and all other columns stay; an existing column named ``into`` is replaced.

    Each distinct address is expanded once, however many rows share it.  Expressions
    with more labels or slashes than any rule has equal none and are left out.
    """
    rules = rules.where("host is not null and path is not null").distinct()
    labels, slashes = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\.", -1))), F.lit(1)),
        F.coalesce(F.max(F.size(F.split("path", "/", -1)) - 1), F.lit(0))).first()
    rules = rules.select(
        F.sha2(F.concat("host", "path"), 256).alias("rule_digest"),
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                 "verdict", F.concat("host", "path").alias("rule")).alias("hit"),
    ).withColumn("short", F.substring("rule_digest", 1, SHORT_DIGITS))

    rows = pages.select(F.struct("*").alias("row"), F.struct(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path")).alias("at"))
    addresses = rows.select("at").distinct()
    expressions = (addresses
                   .select("at", F.explode(host_suffixes(F.col("at.host"), labels)).alias("suffix"))
                   .select("at", "suffix", F.explode(path_prefixes(F.col("at.path"), slashes)).alias("prefix"))
                   .select("at", F.sha2(F.concat("suffix", "prefix"), 256).alias("digest"))
                   .withColumn("short", F.substring("digest", 1, SHORT_DIGITS)))
    best = (expressions.join(rules, "short").where("digest = rule_digest")
            .groupBy(F.col("at").alias("judged_at")).agg(F.max("hit").alias("hit")))
    judged = F.struct("at.host", "at.path", "hit.rule", F.coalesce("hit.verdict", F.lit(default)).alias("verdict"))
    joined = rows.join(best, F.col("at") == F.col("judged_at"), "left")
    return joined.select(*(F.col("row")[c].alias(c) for c in pages.columns if c != into), judged.alias(into))
