"""URL rules over hosts and paths, matched by hashed expressions.

A rule names a host and a path, and fits that host and its subdomains wherever
the URL's path starts with the rule's.  A URL is expanded into the expressions
that a fitting rule could have: suffixes of its host at a dot, with prefixes of
its path that end in a slash, each up to the number of parts of the longest rule.  Short hash prefixes of these are
joined with those of the rules, and the full digest and path then confirm a
match.  All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Hexadecimal digits of a digest that rules and URLs are joined on.
PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """``verdict`` and ``rule`` rows from pairs like ``("block", "example.com/de/")``."""
    rows = [F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule")) for v, r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _expression_digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, folder), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Every page's host, path, longest fitting rule and verdict.

    ``pages`` has ``page_id`` and ``url``; ``rules`` has ``verdict`` and
    ``rule`` (host and path, written together).  Other columns are ignored.
    Returns ``page_id, host, path, rule, verdict``, one row per input row.
    Without a fitting rule, ``rule`` is null and ``verdict`` is ``default``.
    The longest rule wins; of equal rules with different verdicts, ``block``
    wins.  A null URL or one without ``://`` has an empty host and path, which
    no rule fits.  Null rules are ignored.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    known = (
        rules.where("rule is not null and verdict is not null")
        .select(
            "verdict",
            "rule",
            F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER).alias("rule_host"),
            F.expr("substring(rule, instr(concat(rule, '/'), '/'))").alias("rule_path"),
        )
        .where("rule_host <> ''")
        .withColumn("digest", _expression_digest(F.col("rule_host"), F.regexp_extract("rule_path", r"(?s)^(.*/)?", 0)))
        .withColumn("start", F.substring("digest", 1, PREFIX_DIGITS))
    )
    # no rule fits an expression with more parts than the longest rule has
    parts = [F.max(F.size(F.split(c, mark, -1))) for c, mark in (("rule_host", "[.]"), ("rule_path", "/"))]
    host_parts, path_parts = (n or 1 for n in known.agg(*parts).first())
    suffixes = F.expr(
        f"transform(sequence(1, size(split(substring_index(host, '.', -{host_parts}), '[.]', -1))), i -> substring_index(host, '.', -i))"
    )
    folders = F.expr(
        f"transform(sequence(1, size(split(substring_index(path, '/', {path_parts}), '/', -1))),"
        " n -> if(n = 1, '', concat(substring_index(path, '/', n - 1), '/')))"
    )
    asked = (
        split.where("host <> ''")
        .select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(suffixes))
        .withColumn("folder", F.explode(folders))
        .withColumn("full", _expression_digest(F.col("suffix"), F.col("folder")))
        .withColumn("start", F.substring("full", 1, PREFIX_DIGITS))
        .drop("suffix", "folder")
    )
    fitting = asked.join(known, "start").where("full = digest and startswith(path, rule_path)")
    rank = F.struct(F.length("rule").alias("length"), (F.col("verdict") == BLOCK).alias("blocks"), "rule", "verdict")
    best = fitting.groupBy("host", "path").agg(F.max(rank).alias("best")).hint("rebalance")
    return split.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )
