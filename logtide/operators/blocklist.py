"""Blocklist filtering of visit lines ``yyyyMMdd,name``.

A visit is keyed by the second comma-separated piece of its line (trailing
empty pieces dropped); a line without one is set aside as a reject instead of
failing the job.  Blocked keys match exactly: case and spaces matter.  The
filter is a left anti join, which also runs on a stream against a static
list; Spark broadcasts the list while its measured size is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.logfields import split_keep_leading


def key_by_field(visits: DataFrame, line_col: str = "line", index: int = 1) -> DataFrame:
    """Add ``key`` (null when the line has no such piece) and ``day``."""
    pieces = split_keep_leading(F.col(line_col), ",")
    return visits.withColumn("key", F.get(pieces, index)).withColumn(
        "day", F.get(F.split(F.col(line_col), ",", -1), 0)
    )


def blocked_keys(blocklist: DataFrame, list_name: str = "visitors") -> DataFrame:
    """Distinct non-null entries of one list, as column ``key``."""
    return (
        blocklist.filter((F.col("list_name") == list_name) & F.col("entry").isNotNull())
        .select(F.col("entry").alias("key"))
        .distinct()
    )


def blocklist_rejects(keyed: DataFrame) -> DataFrame:
    """Visits without a key."""
    return keyed.filter(F.col("key").isNull())


def filter_blocklist(keyed: DataFrame, blocked: DataFrame) -> DataFrame:
    """Keyed visits whose key is not blocked, lines unchanged."""
    return keyed.filter(F.col("key").isNotNull()).join(blocked, "key", "left_anti")


def blocked_visits(keyed: DataFrame, blocked: DataFrame) -> DataFrame:
    """Keyed visits whose key is blocked."""
    return keyed.filter(F.col("key").isNotNull()).join(blocked, "key", "left_semi")


def blocked_visit_counts(keyed: DataFrame, blocked: DataFrame) -> DataFrame:
    """Removed visits per (day, key)."""
    return (
        blocked_visits(keyed, blocked)
        .groupBy("day", "key")
        .agg(F.count(F.lit(1)).alias("blocked_visits"))
    )


def visitor_daily_counts(keyed: DataFrame, blocked: DataFrame) -> DataFrame:
    """Kept visits per (day, key)."""
    return (
        filter_blocklist(keyed, blocked)
        .groupBy("day", "key")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
