"""Counters read from compacted totals and newer increments equal those from all increments."""

from __future__ import annotations

import datetime as dt

import pytest

from logtide.operators import counters as co
from logtide.plans import counters, counters_sql
from logtide.sinks.compacted import CompactedCounters
from tests.compare import diff
from tests.conftest import data_dir

START = 1_700_000_000_000_000


def increments(spark, rows):
    """``(second, batch, key, amount)`` as increments of one writer."""
    at = lambda second: dt.datetime.fromtimestamp(START / 1e6 + second, dt.timezone.utc)
    data = [("clicks", "w", batch, key, amount, at(second)) for second, batch, key, amount in rows]
    return spark.createDataFrame(data, "counter_table string, writer_id string, batch_id long, row_key string, amount long, written_ts timestamp")


def counts(rows):
    return {r.row_key: r.click_count for r in rows.collect()}


def test_compaction_never_changes_totals(spark, scratch_dir):
    # batch 1 is replayed with another amount, once before and once after it is compacted
    rows = increments(spark, [(0, 1, "a", 5), (1, 2, "a", 2), (2, 1, "a", 4), (3, 3, "b", 1), (6, 1, "a", 7), (7, 4, "c", 9), (7, 4, "c", 9)])
    store = CompactedCounters(spark, scratch_dir)
    wanted = counts(co.counter_totals(rows))
    assert wanted == {"a": 9, "b": 1, "c": 9} == counts(store.totals(rows))
    compacted = []
    for second in (0, 1, 4, 4, 2, 7, 100):
        store.compact(rows, START + second * 1_000_000)
        found = store.totals(rows)
        assert counts(found) == wanted
        compacted.append({r.row_key: r.compacted_count for r in found.collect() if r.compacted_count})
    assert compacted == [{}, {"a": 5}, *[{"a": 6, "b": 1}] * 3, {"a": 9, "b": 1}, wanted]
    assert counts(store.totals(rows, increments(spark, [(0, 0, "b", 0), (0, 0, "x", 0)]))) == {"b": 1}


def test_an_unfinished_compaction_does_not_count(spark, scratch_dir):
    rows = increments(spark, [(0, 1, "a", 5), (9, 2, "a", 1)])
    store = CompactedCounters(spark, scratch_dir)
    store.compact(rows, START + 1_000_000)
    # what a job leaves that stopped before it wrote the totals
    co.counted_increments(rows).write.parquet(f"{scratch_dir}/{START + 20_000_000}/torn/amounts")
    assert [tuple(r) for r in store.totals(rows).collect()] == [("clicks", "a", 5, 6)]


def test_no_increments_give_no_totals(spark, scratch_dir):
    store = CompactedCounters(spark, scratch_dir)
    none = increments(spark, [(0, 1, "a", 5)]).where("false")
    store.compact(none, START)
    assert store.totals(none).count() == 0


def test_a_prefix_reaches_the_stored_files(spark, scratch_dir, capsys):
    rows = increments(spark, [(0, 1, "20240311_7", 5), (9, 2, "20240312_7", 1)])
    rows.write.parquet(f"{scratch_dir}/rows")
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    store = CompactedCounters(spark, f"{scratch_dir}/store")
    store.compact(rows, START + 1_000_000)
    found = co.scan_totals(store.totals(rows), "clicks", "20240311")
    found.explain("formatted")
    scans = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
    assert counts(found) == {"20240311_7": 5}
    assert len(scans) >= 3 and all("StringStartsWith(row_key,20240311)" in line for line in scans)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_served_counters_match_sql(spark, folder):
    tables = data_dir(folder)
    served = {
        counters.compacted_counter_scan: counters_sql.SCAN_COUNTERS,
        counters.compacted_counter_lookups: counters_sql.LOOKUP_COUNTERS,
        counters.compacted_course_report: counters_sql.COURSE_CLICK_REPORT,
        counters.compacted_counter_totals: counters_sql.COMPACTED_COUNTER_TOTALS,
    }
    for query, sql in served.items():
        assert diff(query(spark, tables), tables, sql) is None, query.__name__
