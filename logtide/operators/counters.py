"""Replay-safe click counters built from per-batch increments.

Streaming writers store, for every micro-batch, the increments of that batch
keyed by ``(counter_table, writer_id, batch_id, row_key)``.  A replayed batch
writes the same increments again with a later ``written_ts``; only the latest
copy counts, so a replay changes no total.  Totals are plain sums on read;
compaction rolls them into a table of totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.logfields import referrer_host
from logtide.functions.rowkeys import (
    row_key,
    row_key_course_id,
    row_key_day,
    row_key_host,
)

COURSE_TABLE = "course_clickcount"
REFERRER_TABLE = "course_search_clickcount"
INCREMENT_KEY = ["counter_table", "writer_id", "batch_id", "row_key"]


def counted_increments(increments: DataFrame) -> DataFrame:
    """The latest written copy of each (table, writer, batch, key) increment.

    ``max_by`` is a partial aggregate, so a replayed batch is collapsed inside
    each task before the shuffle.
    """
    return increments.groupBy(*INCREMENT_KEY).agg(
        F.max_by("amount", "written_ts").alias("amount"),
        F.max("written_ts").alias("written_ts"),
    )


def counter_totals(increments: DataFrame) -> DataFrame:
    """Total per (counter_table, row_key); a key never incremented has no row."""
    return (
        counted_increments(increments)
        .groupBy("counter_table", "row_key")
        .agg(F.sum("amount").alias("click_count"))
    )


def scan_counters(
    increments: DataFrame, counter_table: str, prefix: str
) -> DataFrame:
    """Totals of one counter table whose row key starts with ``prefix``.

    The prefix is raw, case-sensitive text: ``202403`` returns every matching
    key's own row, and ``20240311_13`` also matches course 131.  The filter is
    on grouping columns, so it reaches the Parquet scan.
    """
    return scan_totals(counter_totals(increments), counter_table, prefix)


def scan_totals(totals: DataFrame, counter_table: str, prefix: str) -> DataFrame:
    """Rows of ``totals`` of one counter table whose row key starts with ``prefix``."""
    wanted = (F.col("counter_table") == counter_table) & F.col("row_key").startswith(prefix)
    return totals.filter(wanted).select("row_key", "click_count")


def totals_since_compaction(compacted: DataFrame, counted: DataFrame, newer: DataFrame) -> DataFrame:
    """Current totals from compacted ones and the increments written since.

    ``counted`` holds the increments that went into ``compacted``
    (:func:`counted_increments`).  A batch in ``newer`` that was compacted before
    replaces its old amounts, so a replay after compaction changes no total.
    """
    latest = counted_increments(newer)
    replaced = counted.join(latest, INCREMENT_KEY, "left_semi")
    key = ["counter_table", "row_key"]
    none = F.lit(0).cast("long")
    parts = [
        compacted.select(*key, F.col("click_count").alias("compacted_count"), "click_count"),
        latest.select(*key, none.alias("compacted_count"), F.col("amount").alias("click_count")),
        replaced.select(*key, none.alias("compacted_count"), (-F.col("amount")).alias("click_count")),
    ]
    return parts[0].union(parts[1]).union(parts[2]).groupBy(*key).agg(
        F.sum("compacted_count").alias("compacted_count"), F.sum("click_count").alias("click_count")
    )


def requested(increments: DataFrame, lookups: DataFrame) -> DataFrame:
    """Increments of the keys that ``lookups`` asks for, so that no others are summed."""
    return increments.join(lookups.select("counter_table", "row_key").distinct(), ["counter_table", "row_key"], "left_semi")


def lookup_counters(lookups: DataFrame, totals: DataFrame) -> DataFrame:
    """Total for each requested (counter_table, row_key), 0 when absent.

    Keys match exactly: no trimming or case folding; a null key reads 0.
    """
    return lookups.join(
        totals.select("counter_table", "row_key", "click_count"),
        ["counter_table", "row_key"],
        "left",
    ).select(
        "lookup_id",
        "counter_table",
        "row_key",
        F.coalesce(F.col("click_count"), F.lit(0).cast("bigint")).alias("click_count"),
    )


def counter_rows(clicks: DataFrame) -> DataFrame:
    """Both counter tables' rows from clicks in one aggregate (one shuffle).

    ``clicks`` has day, course_id and referrer.  Grouping sets count per
    (day, course) and per (day, host, course) in a single pass; clicks
    without a host only count in the course table.  Row keys are
    ``day_courseId`` and ``day_host_courseId``.
    """
    with_host = clicks.select("day", "course_id", referrer_host(F.col("referrer")).alias("host"))
    counts = with_host.groupingSets(
        [["day", "course_id"], ["day", "host", "course_id"]], "day", "host", "course_id"
    ).agg(
        F.count(F.lit(1)).alias("click_count"),
        F.grouping_id("day", "host", "course_id").alias("gid"),
    )
    is_course = F.col("gid") != 0
    rows = counts.filter(is_course | F.col("host").isNotNull())
    return rows.select(
        F.when(is_course, F.lit(COURSE_TABLE)).otherwise(F.lit(REFERRER_TABLE)).alias("counter_table"),
        F.when(is_course, row_key("day", "course_id"))
        .otherwise(row_key("day", "host", "course_id"))
        .alias("row_key"),
        "day",
        F.when(~is_course, F.col("host")).alias("host"),
        "course_id",
        "click_count",
    )


def split_row_key(keys: DataFrame) -> DataFrame:
    """Day, host and course id of each distinct (counter_table, row_key)."""
    distinct = keys.select("counter_table", "row_key").distinct()
    host = F.when(
        F.col("counter_table") == REFERRER_TABLE, row_key_host(F.col("row_key"))
    )
    return distinct.select(
        "counter_table",
        "row_key",
        row_key_day("row_key").alias("day"),
        host.alias("host"),
        row_key_course_id("row_key").alias("course_id"),
    )


def compact_counter_increments(increments: DataFrame) -> DataFrame:
    """One row of totals per (counter_table, row_key).

    ``batches`` counts the distinct (writer, batch) that contributed and
    ``last_written_ts`` is the latest counted write.
    """
    return (
        counted_increments(increments)
        .groupBy("counter_table", "row_key")
        .agg(
            F.sum("amount").alias("click_count"),
            F.count(F.lit(1)).alias("batches"),
            F.max("written_ts").alias("last_written_ts"),
        )
    )


def replayed_counter_batches(increments: DataFrame) -> DataFrame:
    """Batches (writer_id, batch_id) in which some key was written more than once."""
    per_key = increments.groupBy(*INCREMENT_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("written_ts").alias("first_ts"),
        F.max("written_ts").alias("last_ts"),
    )
    return (
        per_key.groupBy("writer_id", "batch_id")
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("counted_rows"),
            F.min("first_ts").alias("first_written_ts"),
            F.max("last_ts").alias("last_written_ts"),
        )
        .filter(F.col("rows") > F.col("counted_rows"))
    )


def monthly_course_clicks(totals: DataFrame, month: str) -> DataFrame:
    """Per course: clicks over one month and the number of days with clicks.

    ``totals`` are course counter totals; keys must start with ``month``.
    """
    rows = totals.filter(
        (F.col("counter_table") == COURSE_TABLE) & F.col("row_key").startswith(month)
    ).select(
        row_key_course_id("row_key").alias("course_id"),
        row_key_day("row_key").alias("day"),
        "click_count",
    )
    return (
        rows.filter(F.col("course_id").isNotNull())
        .groupBy("course_id")
        .agg(
            F.sum("click_count").alias("click_count"),
            F.count_distinct("day").alias("days"),
        )
    )


def reconcile_counters(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Keys whose stored and recomputed totals differ (absent side reads 0)."""
    s = stored.select(
        "counter_table", "row_key", F.col("click_count").alias("stored_count")
    )
    r = recomputed.select(
        "counter_table", "row_key", F.col("click_count").alias("recomputed_count")
    )
    zero = F.lit(0).cast("bigint")
    joined = s.join(r, ["counter_table", "row_key"], "full_outer").select(
        "counter_table",
        "row_key",
        F.coalesce("stored_count", zero).alias("stored_count"),
        F.coalesce("recomputed_count", zero).alias("recomputed_count"),
    )
    return joined.withColumn(
        "difference", F.col("stored_count") - F.col("recomputed_count")
    ).filter(F.col("difference") != 0)


def counter_drift_by_day(disagreements: DataFrame) -> DataFrame:
    """Per (counter_table, day) of the key: keys that disagree and the drift.

    ``disagreements`` is the output of :func:`reconcile_counters`.
    """
    return disagreements.groupBy("counter_table", row_key_day("row_key").alias("day")).agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("difference").alias("net_difference"),
        F.sum(F.abs("difference")).alias("abs_difference"),
    )
