"""Append-only sinks: later attempts supersede earlier ones, nothing is deleted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logtide.sinks import counters as sc

ROWS = "counter_table string, row_key string, day string, host string, course_id int, click_count long"


def test_backfill_replaces_only_present_days(spark, scratch_dir):
    root = os.path.join(scratch_dir, "totals")
    first = spark.createDataFrame(
        [("course_clickcount", "20240301_1", "20240301", None, 1, 5),
         ("course_clickcount", "20240302_1", "20240302", None, 1, 7)], ROWS)
    sc.write_counter_table(first, root)
    second = spark.createDataFrame(
        [("course_clickcount", "20240302_1", "20240302", None, 1, 9),
         ("course_clickcount", "20240302_2", "20240302", None, 2, 1)], ROWS)
    sc.write_counter_table(second, root)
    sc.write_counter_table(second, root)
    got = {r.row_key: r.click_count for r in sc.read_counter_table(spark, root).collect()}
    assert got == {"20240301_1": 5, "20240302_1": 9, "20240302_2": 1}


def test_replayed_batch_supersedes_whole_attempt(spark, scratch_dir):
    root = os.path.join(scratch_dir, "increments")
    a = spark.createDataFrame(
        [("course_clickcount", "20240301_1", "20240301", None, 1, 3),
         ("course_clickcount", "20240301_2", "20240301", None, 2, 4)], ROWS)
    sc.write_increments(a, root, "w", 0)
    b = spark.createDataFrame([("course_clickcount", "20240301_1", "20240301", None, 1, 3)], ROWS)
    sc.write_increments(b, root, "w", 0)
    sc.write_increments(b, root, "w", 1)
    got = {r.row_key: r.click_count for r in sc.increment_totals(spark, root).collect()}
    assert got == {"20240301_1": 6}
    files = [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".parquet")]
    assert len(files) >= 3


def test_a_rerun_day_without_referrers_loses_its_referrer_counters(spark, scratch_dir):
    schema = "row_key string, host string, course_id int, click_count long, counter_table string, day string"
    course = ("20240301_7", None, 7, 2, "course_clickcount", "20240301")
    referrer = ("20240301_a.com_7", "a.com", 7, 1, "course_search_clickcount", "20240301")
    other = ("20240302_a.com_7", "a.com", 7, 5, "course_search_clickcount", "20240302")
    sc.write_counter_table(spark.createDataFrame([course, referrer, other], schema), scratch_dir)
    sc.write_counter_table(spark.createDataFrame([course], schema), scratch_dir)
    kept = {r.row_key for r in sc.read_counter_table(spark, scratch_dir).collect()}
    assert kept == {"20240301_7", "20240302_a.com_7"}


def test_a_half_written_attempt_stays_invisible(spark, scratch_dir):
    root = os.path.join(scratch_dir, "torn")
    whole = spark.createDataFrame(
        [("course_clickcount", "20240301_1", "20240301", None, 1, 5),
         ("course_clickcount", "20240301_2", "20240301", None, 2, 7)], ROWS)
    sc.write_counter_table(whole, root)
    # what a run leaves that stopped after its first file
    torn = whole.limit(1).withColumn("click_count", F.lit(99).cast("long")).withColumn("attempt", F.lit("z-torn"))
    torn.write.mode("append").partitionBy("attempt", "day", "counter_table").parquet(root)
    got = {r.row_key: r.click_count for r in sc.read_counter_table(spark, root).collect()}
    assert got == {"20240301_1": 5, "20240301_2": 7}
