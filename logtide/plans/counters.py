"""Queries over stored click counters, cells and the dashboard reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators import access_log as al
from logtide.operators import cells as cl
from logtide.operators import counters as co
from logtide.operators import reports as rp
from logtide.plans import access
from logtide.session import fresh_dir
from logtide.sinks.cells import apply_puts, read_cells
from logtide.sinks.compacted import CompactedCounters
from logtide.sinks.counters import read_counter_table, write_counter_table, write_increments
from logtide.sinks.versioned import append_attempt
from logtide.sources.tables import read_table

# The dashboard's day and month.
REPORT_DAY = "20240311"
REPORT_MONTH = "202403"


def _increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "counter_increments")


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "course_catalog")


def increment_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter totals from per-batch increments; replays count once."""
    return co.counter_totals(_increments(spark, tables_dir))


def scan_counters(
    spark: SparkSession,
    tables_dir: str,
    counter_table: str = co.COURSE_TABLE,
    prefix: str = REPORT_DAY,
) -> DataFrame:
    """Totals of one counter table whose row key starts with a prefix."""
    return co.scan_counters(_increments(spark, tables_dir), counter_table, prefix)


def lookup_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total for each requested key, 0 when there is none."""
    lookups = read_table(spark, tables_dir, "counter_lookups")
    increments = co.requested(_increments(spark, tables_dir), lookups)
    return co.lookup_counters(lookups, co.counter_totals(increments))


def split_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day, host and course id of each stored row key."""
    return co.split_row_key(_increments(spark, tables_dir))


def with_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily click counts keyed as counter rows."""
    return _counter_rows(spark, tables_dir)


def _counter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both counter tables from one pass over the access log."""
    clicks = access.click_table(spark, tables_dir, ["day", "course_id", "referrer"])
    return co.counter_rows(clicks)


def compact_counter_increments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll increments into a new compacted table of totals and read it back."""
    compacted = co.compact_counter_increments(_increments(spark, tables_dir))
    path = fresh_dir(spark, "compacted-counters")
    compacted.write.partitionBy("counter_table").parquet(path)
    return spark.read.schema(compacted.schema).parquet(path).select(
        "counter_table", "row_key", "click_count", "batches", "last_written_ts"
    )


def _compacted(spark: SparkSession, tables_dir: str) -> CompactedCounters:
    """Counters whose increments of the first half of the time are compacted."""
    increments = _increments(spark, tables_dir)
    written = F.unix_micros("written_ts")
    first, last = increments.agg(F.min(written), F.max(written)).first()
    store = CompactedCounters(spark, fresh_dir(spark, "compacted-totals"))
    store.compact(increments, ((first or 0) + (last or 0)) // 2_000_000 * 1_000_000)
    return store


def compacted_counter_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals from a compacted table plus the increments written since."""
    return _compacted(spark, tables_dir).totals(_increments(spark, tables_dir))


def compacted_counter_scan(
    spark: SparkSession, tables_dir: str, counter_table: str = co.COURSE_TABLE, prefix: str = REPORT_DAY
) -> DataFrame:
    """Like :func:`scan_counters`, from compacted totals and newer increments."""
    return co.scan_totals(compacted_counter_totals(spark, tables_dir), counter_table, prefix)


def compacted_counter_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like :func:`lookup_counters`, from compacted totals and newer increments."""
    lookups = read_table(spark, tables_dir, "counter_lookups")
    return co.lookup_counters(lookups, _compacted(spark, tables_dir).totals(_increments(spark, tables_dir), lookups))


def compacted_course_report(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """Like :func:`course_click_report`, from compacted totals and newer increments."""
    totals = compacted_counter_totals(spark, tables_dir)
    own = totals.where((F.col("counter_table") == co.COURSE_TABLE) & F.col("row_key").startswith(day + "_"))
    return rp.course_click_report(own, _catalog(spark, tables_dir), day)


def reprocess_rejects(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Mends rejected log records, adds their clicks to the counters and keeps the rest.

    ``store`` is the folder of the click counters (``counters``), whose readers see
    the clicks at once, and of the quarantine (``quarantine``); by default a new one.
    The clicks are one batch of their own writer, so a second run replaces them and
    adds nothing.
    """
    store = store or fresh_dir(spark, "repaired-rejects")
    repaired = al.reprocess_rejects(al.access_log_rejects(read_table(spark, tables_dir, "access_log")))
    path = fresh_dir(spark, "repaired-records")
    repaired.write.parquet(path)
    repaired = spark.read.schema(repaired.schema).parquet(path)
    write_increments(co.counter_rows(repaired.where("outcome = 'click'")), f"{store}/counters", "reject-repair", 0)
    append_attempt(repaired.where("outcome = 'rejected'").select(*al.POSITION, "value", "reject_reason"), f"{store}/quarantine", {"run": "reject-repair"})
    return repaired.select(*al.POSITION, "outcome", "day", "course_id", "reject_reason")


def import_counter_cells(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Moves the click counts of the old cell table into the click counters.

    ``store`` is as in :func:`reprocess_rejects`; cells without a valid count go to
    its ``bad_cells``.  A second run replaces what the first one added.
    """
    store = store or fresh_dir(spark, "cell-import")
    found = cl.counts_in_cells(cl.upsert_cells(read_table(spark, tables_dir, "cell_puts")))
    path = fresh_dir(spark, "counts-in-cells")
    found.write.parquet(path)
    found = spark.read.schema(found.schema).parquet(path)
    write_increments(found.where("outcome = 'imported'"), f"{store}/counters", "cell-import", 0)
    append_attempt(found.where("outcome <> 'imported'").select("row_key", "value", "outcome"), f"{store}/bad_cells", {"run": "cell-import"})
    return found


def refresh_daily_reports(spark: SparkSession, tables_dir: str, reports_root: str | None = None) -> DataFrame:
    """Reissues the course reports of days whose totals changed since the last compaction.

    Reports are stored by day under ``reports_root`` (by default a new folder), where
    those of outdated days are replaced and all others stay.  Returns the reissued ones.
    """
    root = reports_root or fresh_dir(spark, "daily-reports")
    reports = rp.outdated_reports(compacted_counter_totals(spark, tables_dir), _catalog(spark, tables_dir))
    path = fresh_dir(spark, "outdated-reports")
    reports.write.parquet(path)
    reports = spark.read.schema(reports.schema).parquet(path)
    append_attempt(reports, root, ["day"])
    return reports


def replayed_counter_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counter batches written more than once."""
    return co.replayed_counter_batches(_increments(spark, tables_dir))


def monthly_course_clicks(
    spark: SparkSession, tables_dir: str, month: str = REPORT_MONTH
) -> DataFrame:
    """Clicks per course over one month of stored course counters."""
    incs = _increments(spark, tables_dir).filter(
        (F.col("counter_table") == co.COURSE_TABLE) & F.col("row_key").startswith(month)
    )
    return co.monthly_course_clicks(co.counter_totals(incs), month)


def _recomputed_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both counter tables recomputed from the raw access log."""
    return _counter_rows(spark, tables_dir)


def clickstream_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute both counter tables from the access log in one batch run.

    The log is parsed and deduplicated once into a narrow, cached projection
    that feeds both outputs: the counter tables, appended partitioned by day
    so that the days present in the input replace their stored versions,
    and the quarantine of rejected lines.  Returns the stored counters read
    back.
    """
    base = fresh_dir(spark, "backfill")
    counters_path = os.path.join(base, "counters")
    rejects_path = os.path.join(base, "rejects")
    records = read_table(spark, tables_dir, "access_log")
    used = al.narrow_parse(records).where("is_click or reject_reason is not null")
    parsed = al.dedupe_positions(used).persist()
    try:
        write_counter_table(co.counter_rows(parsed.filter("is_click")), counters_path)
        parsed.filter("reject_reason IS NOT NULL").select(
            *al.POSITION, "value", "reject_reason"
        ).write.partitionBy("reject_reason").parquet(rejects_path)
    finally:
        parsed.unpersist()
    return read_counter_table(spark, counters_path)


def reconcile_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose stored totals differ from totals recomputed from the log."""
    return co.reconcile_counters(
        increment_counters(spark, tables_dir), _recomputed_counters(spark, tables_dir)
    )


def upsert_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply cell puts (latest version wins) to a stored cell table and read it back."""
    path = fresh_dir(spark, "cells")
    apply_puts(read_table(spark, tables_dir, "cell_puts"), path)
    return read_cells(spark, path)


def course_click_report(
    spark: SparkSession, tables_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """One day's course totals with names, as the dashboard reports them."""
    incs = _increments(spark, tables_dir).filter(
        (F.col("counter_table") == co.COURSE_TABLE) & F.col("row_key").startswith(day + "_")
    )
    return rp.course_click_report(co.counter_totals(incs), _catalog(spark, tables_dir), day)


def referrer_click_report(
    spark: SparkSession, tables_dir: str, day: str = REPORT_DAY
) -> DataFrame:
    """One day's referrer totals split into host and course, with names."""
    incs = _increments(spark, tables_dir).filter(
        (F.col("counter_table") == co.REFERRER_TABLE) & F.col("row_key").startswith(day + "_")
    )
    return rp.referrer_click_report(co.counter_totals(incs), _catalog(spark, tables_dir), day)


def daily_report_json(spark: SparkSession, tables_dir: str, day: str = REPORT_DAY) -> DataFrame:
    """The day's course report as JSON records, also written one per line."""
    docs = rp.report_json(course_click_report(spark, tables_dir, day))
    rp.write_json_lines(docs, fresh_dir(spark, f"report-{day}"))
    return docs


def counter_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per counter table and day: disagreeing keys and how far stored totals drift."""
    return co.counter_drift_by_day(reconcile_counters(spark, tables_dir))
