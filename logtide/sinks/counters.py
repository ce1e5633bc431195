"""Durable counter tables.

Two layouts are used, both append-only (see :mod:`logtide.sinks.versioned`):

* **increments**, written by streaming jobs: each micro-batch appends its
  increments under ``attempt=<a>/writer_id=<w>/batch_id=<n>/counter_table=<t>/``.
  A replayed batch appends a newer attempt, and readers keep
  only each batch's latest attempt, so a replay changes no total; totals are
  sums on read;
* **totals**, written by backfills: partitioned by attempt, ``day`` and
  ``counter_table``.  Readers keep each day's latest attempt, so a run replaces
  exactly the days present in its input and running it twice gives the same
  table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sinks.versioned import append_attempt, read_latest

def write_increments(counts: DataFrame, root: str, writer_id: str, batch_id: int) -> None:
    """Append one batch's increments of every counter table as a new attempt.

    ``counts`` has counter_table, row_key, day, host, course_id and
    click_count.  Writing the same batch again adds a newer attempt that
    supersedes the earlier one on read, so a replay adds nothing.
    """
    now = dt.datetime.now(dt.timezone.utc)
    rows = counts.select(
        "row_key",
        "day",
        F.col("host").cast("string"),
        "course_id",
        F.col("click_count").cast("bigint").alias("amount"),
        F.lit(now).cast("timestamp").alias("written_ts"),
        "counter_table",
    )
    append_attempt(rows, root, {"writer_id": writer_id, "batch_id": batch_id}, ["counter_table"])


def read_increments(spark: SparkSession, root: str) -> DataFrame:
    """The increments of every batch's latest attempt, with table, writer and batch."""
    return read_latest(spark, root)


def increment_totals(spark: SparkSession, root: str) -> DataFrame:
    """Counter totals of an increments store, one row per (table, row_key)."""
    return (
        read_increments(spark, root)
        .groupBy("counter_table", "row_key", "day", "host", "course_id")
        .agg(F.sum("amount").alias("click_count"))
        .select("counter_table", "row_key", "day", "course_id", "host", "click_count")
    )


def write_counter_table(counters: DataFrame, root: str) -> str:
    """Append totals partitioned by table and day as a new attempt.

    On read each day shows its latest attempt in both tables, so the days
    present in ``counters`` replace their stored versions, also where one table
    has no rows left, and other days stay.
    """
    rows = counters.select("row_key", "host", "course_id", "click_count", "counter_table", "day")
    # small days share a file, and large ones are split over tasks
    return append_attempt(rows.hint("rebalance", "counter_table", "day"), root, ["day"], ["counter_table"])


def read_counter_table(spark: SparkSession, root: str) -> DataFrame:
    """Stored totals in the counter result layout (latest attempt per day)."""
    return read_latest(spark, root).select("counter_table", "row_key", "day", "course_id", "host", "click_count")
