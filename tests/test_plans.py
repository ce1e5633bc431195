"""Physical plans: pushdown, shuffles, group limits and no Python evaluation."""

from __future__ import annotations

import os

import pytest

from logtide.operators import access_log as al
from logtide.plans import access, counters, text, visits
from logtide.sinks.counters import read_counter_table
from logtide.sources.tables import read_table
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

BATCH_QUERIES = [
    access.daily_course_clicks, access.daily_referrer_clicks, access.parse_access_logs,
    access.access_log_rejects, access.top_client_ips, access.search_keyword_clicks,
    counters.increment_counters, counters.lookup_counters, counters.upsert_cells,
    text.word_counts, text.sliding_word_counts, text.dropped_word_total, text.fold_by_key,
    visits.filter_blocklist, visits.blocked_visit_counts,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_evaluation(spark, query):
    plan = plan_text(query(spark, data_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_flagship_shuffles_twice_at_most(spark):
    plan = plan_text(access.daily_course_clicks(spark, data_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") <= 2
    assert "SortAggregate" not in plan


def test_counter_scan_pushes_prefix_into_parquet(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = plan_text(counters.scan_counters(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "StringStartsWith(row_key,20240311)" in plan
    assert "EqualTo(counter_table,course_clickcount)" in plan


def test_top_k_uses_group_limits(spark):
    for query in (access.top_courses_per_day, access.top_client_ips, text.preview_rows):
        plan = plan_text(query(spark, data_dir("sf0.001")))
        assert "WindowGroupLimit" in plan, query.__name__


def test_parse_reads_only_needed_columns(spark):
    plan = plan_text(access.daily_course_clicks(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<topic:string,kafka_partition:int,record_offset:bigint,value:string>" in plan


def test_day_partitions_are_pruned(spark, scratch_dir):
    from pyspark.sql import functions as F

    from logtide.sinks.counters import write_counter_table
    from logtide.plans.counters import _recomputed_counters

    root = os.path.join(scratch_dir, "counters")
    write_counter_table(_recomputed_counters(spark, data_dir("sf0.001")), root)
    one_day = read_counter_table(spark, root).filter(F.col("day") == "20240311")
    plan = plan_text(one_day)
    assert "PartitionFilters: [isnotnull(day" in plan and "20240311" in plan
    assert one_day.count() > 0


def test_rejects_are_stored_beside_the_clicks(spark):
    records = read_table(spark, data_dir("odd"), "access_log")
    both = al.sorted_log(records).persist()
    rejects = both.where("outcome = 'rejected'").select(*al.POSITION, "value", "reject_reason")
    clicks = both.where("outcome = 'click'").select(*al.POSITION, *al.CLICK_COLUMNS)
    for found, want in ((rejects, al.access_log_rejects(records)), (clicks, al.parse_access_logs(records))):
        assert found.count() == want.count() > 0 and found.exceptAll(want).count() == 0
    both.unpersist()
