"""URL filters: host and path rules found by hashed lookup expressions.

A rule names a host and the beginning of a path, and allows or blocks the URLs
of that host and all its subdomains whose path starts so. Every URL expands into
host-suffix and path-prefix expressions, which meet the rules in an equi-join on
short hash prefixes; full digests confirm the match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _labels(host: Column) -> Column:
    """The number of parts between the dots of a host."""
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def filter_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every row of ``urls`` by ``rules`` (host, path, verdict).

    Returns all columns of ``urls`` plus ``host``, ``path``, ``rule`` (host and
    path of the winning rule, else null) and ``verdict`` (the rule's, else
    ``default``); these replace columns of the same names. Of rules that fit, the
    one with the longest expression wins, then the longer host, then the greater
    verdict (block before allow). A null URL, or one without ``://``, has an empty
    host and path and fits no rule, as rules with an empty or null host are
    ignored. Repeated rows are judged one by one; repeated rules change nothing.
    """
    rules = (rules.select(F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
             .where("rule_host <> ''")
             .withColumn("digest", F.sha2(F.concat("rule_host", F.lit("\n"), "rule_path"), 256))
             .withColumn("short", F.substring("digest", 1, _PREFIX_DIGITS)))
    # URLs are cut only where rules end: at as many host labels and at as many characters of the path as some rule has.
    sizes = rules.agg(F.struct(F.collect_set(_labels(F.col("rule_host"))).alias("labels"), F.collect_set(F.length("rule_path")).alias("lengths"))).scalar()

    # The row number is taken from the scan, so a repeated task gives the same one.
    rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in urls.columns]).alias("row"), url_host(F.col(url)).alias("host"),
                       url_path(F.col(url)).alias("path"), F.monotonically_increasing_id().alias("row_id"))
    suffixes = F.transform(F.filter("sizes.labels", lambda n: n <= _labels(F.col("host"))), lambda n: F.call_function("substring_index", "host", F.lit("."), -n))
    prefixes = F.transform(F.filter("sizes.lengths", lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    expanded = (rows.withColumn("sizes", sizes)
                .withColumn("suffix", F.explode_outer(suffixes))
                .withColumn("prefix", F.explode_outer(prefixes))
                .withColumn("own_digest", F.sha2(F.concat("suffix", F.lit("\n"), "prefix"), 256))
                .withColumn("own_short", F.coalesce(F.substring("own_digest", 1, _PREFIX_DIGITS), F.col("row_id").cast("string"))))
    found = expanded.join(rules, (F.col("own_short") == F.col("short")) & (F.col("own_digest") == F.col("digest")), "left")
    winner = F.max(F.when(F.col("digest").isNotNull(), F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"))))
    # All expressions of a row are made in one task, which joins them into one row before the shuffle.
    judged = found.groupBy("row_id").agg(F.first("row").alias("row"), F.first("host").alias("host"), F.first("path").alias("path"), winner.alias("winner"))
    own = [F.col("row").getField(c).alias(c) for c in urls.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return judged.select(*own, "host", "path", F.col("winner.rule").alias("rule"), F.coalesce("winner.verdict", F.lit(default)).alias("verdict"))
