"""Allowing and blocking URLs by host and path rules.

Each URL is expanded into the expressions that could name a rule: every suffix of
its host joined with every leading folder of its path.  Expressions meet the rules
in an equi-join on the first bytes of their digest; the full digest then confirms a
match, and of several matching rules the longest decides.  Everything runs on
built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Host and path of each rule with its verdict.
DEFAULT_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
PREFIX_HEX_DIGITS = 8


def rules_frame(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = DEFAULT_RULES) -> DataFrame:
    """Rules as rows.  Paths begin and end with a slash."""
    for host, path, verdict in rules:
        if not (path.startswith("/") and path.endswith("/") and verdict in ("allow", "block") and host):
            raise ValueError(f"not a rule: {(host, path, verdict)}")
    rows = [F.struct(*map(F.lit, rule)) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows)).alias("host", "path", "verdict"))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark, hash or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, labels: int, folders: int) -> Column:
    """Host suffixes of up to ``labels`` labels, each with path prefixes of up to ``folders`` slashes."""
    hosts = F.array(*[F.substring_index(host, ".", -n) for n in range(1, labels + 1)])
    paths = F.array(*[F.concat(F.substring_index(path, "/", n), F.lit("/")) for n in range(1, folders + 1)])
    slashes = F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))
    paths = F.slice(paths, F.lit(1), F.least(slashes, F.lit(folders)))
    return F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p)))))


def judge_urls(df: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``rule`` and ``verdict``.

    A rule fits its host and all subdomains when the URL's path begins with the
    rule's path.  The longest fitting rule wins; of equally long ones that with the
    longer host, then ``block`` before ``allow``.  URLs that no rule fits, and
    nulls, get a null rule and the verdict ``otherwise``.  Repeated rows stay.
    Columns named as the added ones are replaced.
    """
    deepest = rules.agg(F.max(F.size(F.split("host", r"\."))), F.max(F.size(F.split("path", "/")) - 1)).first()
    labels, folders = deepest[0] or 1, deepest[1] or 1
    added = ("host", "path", "rule", "verdict")
    judged = df.select(*[df[f"`{c}`"] for c in df.columns if c.lower() not in added or c == url],
                       url_host(df[f"`{url}`"]).alias("__host"), url_path(df[f"`{url}`"]).alias("__path"))

    digest = lambda c: F.sha2(c, 256)
    short = lambda c: F.substring(c, 1, PREFIX_HEX_DIGITS)
    keyed_rules = (rules.withColumn("__rule", F.concat("host", "path"))
                   .withColumn("__rule_digest", digest(F.col("__rule")))
                   .select("__rule", "__rule_digest", short(F.col("__rule_digest")).alias("__short"),
                           F.struct(F.length("__rule"), F.length("host"), F.col("verdict"), F.col("__rule")).alias("__rank")))
    best = (judged.select("__host", "__path").distinct()
            .withColumn("__expression", F.explode(_expressions(F.col("__host"), F.col("__path"), labels, folders)))
            .withColumn("__digest", digest(F.col("__expression")))
            .withColumn("__short", short(F.col("__digest")))
            .join(keyed_rules, "__short")
            .where(F.col("__digest") == F.col("__rule_digest"))
            .groupBy("__host", "__path").agg(F.max("__rank").alias("__best")))
    kept = [c for c in judged.columns if not c.startswith("__") and c.lower() not in added]
    return (judged.join(best, ["__host", "__path"], "left")
            .select(*[F.col(f"`{c}`") for c in kept], F.col("__host").alias("host"), F.col("__path").alias("path"),
                    F.col("__best.__rule").alias("rule"),
                    F.coalesce("__best.verdict", F.lit(otherwise)).alias("verdict")))


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under the default rules."""
    return judge_urls(pages.select("page_id", "url"), rules_frame(pages.sparkSession)).drop("url")
