"""Judge URLs by block and allow rules on hosts and paths.

A rule such as ``example.net/en/`` fits its host and all subdomains where the
path starts with the rule's.  Each URL is expanded into its host suffixes and
path prefixes; their short hash prefixes are joined with those of the rules, and
full digests confirm the matches.  The longest fitting rule decides.  All of it
runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]

PREFIX_DIGITS = 8


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expressions(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """Every host suffix of up to ``labels`` labels joined to every path prefix
    that ends in one of the first ``slashes`` slashes."""
    parts = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    pieces = F.split(path, "/")
    count = F.least(F.size(pieces) - 1, F.lit(slashes))
    prefixes = F.when(
        count > 0,
        F.transform(
            F.sequence(F.lit(1), F.greatest(count, F.lit(1))),
            lambda n: F.concat(F.array_join(F.slice(pieces, 1, n), "/"), F.lit("/")),
        ),
    ).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(
    pages: DataFrame, rules: list[tuple[str, str]] = RULES, key: str = "page_id", default: str = "allow"
) -> DataFrame:
    """One row for each row of ``pages`` (``key``, url): host, path, rule, verdict.

    ``rules`` are (verdict, host and path) pairs; the path begins and ends with a
    slash.  Of equally long fitting rules, the one with the longer host wins, then
    a blocking one.  A URL that no rule fits, a null one or one without ``://``
    gets ``default`` and a null rule.  Repeated rows are judged each; other
    columns are ignored.
    """
    for verdict, rule in rules:
        if "/" not in rule or not rule.endswith("/") or verdict not in ("allow", "block"):
            raise ValueError(f"not a rule: {verdict} {rule}")
    spark = pages.sparkSession
    labels = max((rule.split("/")[0].count(".") + 1 for _, rule in rules), default=1)
    slashes = max((rule.count("/") for _, rule in rules), default=1)
    listed = spark.createDataFrame(rules, "rule_verdict string, rule string").select(
        "rule_verdict",
        "rule",
        F.sha2("rule", 256).alias("rule_digest"),
        F.substring(F.sha2("rule", 256), 1, PREFIX_DIGITS).alias("short"),
    )
    urls = pages.select(F.col(key), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # the row's own number keeps repeated rows apart
    numbered = urls.withColumn("row", F.monotonically_increasing_id())
    fits = (
        numbered.select("*", F.explode_outer(expressions(F.col("host"), F.col("path"), labels, slashes)).alias("e"))
        .withColumn("digest", F.sha2("e", 256))
        .withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
        .join(listed, "short", "left")
    )
    confirmed = F.when(
        F.col("digest") == F.col("rule_digest"),
        F.struct(
            F.length("rule").alias("length"),
            F.length(F.substring_index("rule", "/", 1)).alias("host_length"),
            F.col("rule_verdict"),
            F.col("rule"),
        ),
    )
    return (
        fits.groupBy("row", key, "host", "path")
        .agg(F.max(confirmed).alias("best"))
        .select(
            key,
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"),
        )
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL by the library's rules."""
    return judge_urls(read_table(spark, folder, "pages"))
