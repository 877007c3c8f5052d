"""Allow and block lists for URLs, matched by hashed host-suffix and path-prefix expressions.

A URL is expanded into every combination of a suffix of its host and a prefix of its path
that ends in a slash, as browsers do for lists of unsafe sites. The expressions meet the
rules in an equi-join on a short hash prefix; the full digest confirms the match, and the
longest rule wins. Expansion goes no deeper than the deepest rule, so a URL yields a
bounded number of expressions whatever its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_DIGITS = 8

#: Verdict, host and path of the default rules.
DEFAULT_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = DEFAULT_RULES) -> DataFrame:
    """Rules as a DataFrame of verdict, host and path."""
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def _suffixes(host: Column, most: Column) -> Column:
    """The last 1, 2, ... ``most`` labels of a host."""
    labels = F.split(host, r"\.")
    count = F.least(F.size(labels), most)
    return F.transform(F.sequence(F.lit(1), count), lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _prefixes(path: Column, most: Column) -> Column:
    """Prefixes of a path that end at its first, second, ... slash, ``most`` at most."""
    parts = F.split(path, "/")
    count = F.least(F.size(parts) - 1, most)
    some = F.transform(F.sequence(F.lit(1), count), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    return F.when(count > 0, some).otherwise(F.array().cast("array<string>"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The rule that decides each page's URL, and its verdict.

    ``pages`` has page_id and url; ``rules`` has verdict, host and path; other columns are
    ignored. A rule fits its host and all subdomains if the URL's path starts with the
    rule's. Rule paths end in a slash; one is added where it is missing. The rule with the
    longest host and path wins, then the longer host, then ``block`` before ``allow``.

    Output, one row per input row, repeated rows too: page_id, host, path, rule (host and
    path; null if none fits) and verdict (``default`` without a rule). A null URL, or one
    without ``://``, has an empty host and path and fits no rule.
    """
    path = F.coalesce("path", F.lit("/"))
    listed = rules.where("host is not null").select(
        "verdict",
        F.translate("host", UPPER, LOWER).alias("rule_host"),
        F.when(path.endswith("/"), path).otherwise(F.concat(path, F.lit("/"))).alias("rule_path"),
    )
    listed = listed.withColumn("rule", F.concat("rule_host", "rule_path")).withColumn("digest", F.sha2("rule", 256))
    depth = listed.agg(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\."))), F.lit(1)).alias("labels"),
        F.coalesce(F.max(F.size(F.split("rule_path", "/")) - 1), F.lit(0)).alias("slashes"),
    ).first()
    listed = listed.select(F.substring("digest", 1, PREFIX_DIGITS).alias("prefix"), "digest", "rule", "rule_host", "verdict")

    host, path = _host_and_path(F.col("url"))
    rows = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"), path.alias("path"))
    combined = F.flatten(
        F.transform(
            _suffixes(F.col("host"), F.lit(depth["labels"])),
            lambda h: F.transform(_prefixes(F.col("path"), F.lit(depth["slashes"])), lambda p: F.sha2(F.concat(h, p), 256)),
        )
    )
    probes = rows.select("*", F.explode_outer(combined).alias("probe"))
    matched = probes.join(
        listed, (F.substring("probe", 1, PREFIX_DIGITS) == F.col("prefix")) & (F.col("probe") == F.col("digest")), "left"
    )
    strength = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict") == "block", "rule", "verdict")
    best = matched.groupBy("row", "page_id", "host", "path").agg(
        F.max(F.when(F.col("rule").isNotNull(), strength)).alias("best")
    )
    return best.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
