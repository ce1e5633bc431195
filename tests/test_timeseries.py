"""Running totals by blocks and gap-filled sequences."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import pytest

from logtide.operators import timeseries as ts
from logtide.operators import words as wd


def test_running_total_across_many_blocks(spark):
    ids = [-7, -1, 0, 2, 3, 5, 9, 10, 11, 30, 31]
    values = [3, 0, 1, 4, 1, 5, 9, 2, 6, 5, 3]
    df = spark.createDataFrame(list(zip(ids, values)), "k long, v long")
    got = sorted(tuple(r) for r in ts.running_total(df, "k", "v", "total", block_size=3).collect())
    want = list(zip(ids, values, itertools.accumulate(values)))
    assert got == want


def test_dense_sequence_fills_gaps_and_handles_empty_input(spark):
    counts = spark.createDataFrame([(10, 2), (25, 1)], "s long, n long")
    got = sorted(tuple(r) for r in ts.dense_sequence_counts(spark, counts, "s", "n", 5).collect())
    assert got == [(10, 2), (15, 0), (20, 0), (25, 1)]
    empty = spark.createDataFrame([], "s long, n long")
    assert ts.dense_sequence_counts(spark, empty, "s", "n").count() == 0


@pytest.mark.parametrize("length,slide", [(24, 8), (25, 10), (7, 7), (9, 2)])
def test_panes_add_up_to_windows(spark, length, slide):
    times = [0, 1, 1, 7, 8, 23, 24, 25, 60, 61]
    words = spark.createDataFrame([(dt.datetime(1970, 1, 1) + dt.timedelta(seconds=t), "ab"[t % 2]) for t in times], "ts timestamp, word string")
    rows = ts.windowed_counts(words, "ts", f"{length} seconds", f"{slide} seconds").collect()
    found = {(int((r.window_start - dt.datetime(1970, 1, 1)).total_seconds()), r.word): r.word_count for r in rows}
    want = Counter((start, "ab"[t % 2]) for t in times for start in range(-5 * slide * length, 70, slide) if start <= t < start + length)
    assert found == dict(want)
    assert all((r.window_end - r.window_start).total_seconds() == length for r in rows)


def test_events_and_window_sums_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(wd, "TASK_EVENTS", 10, raising=False)
    events = spark.range(200).selectExpr("id div 2 event_id", "timestamp_seconds(8 * (id div 2)) sent_ts", "binary('a b') body")
    assert wd.distinct_events(events, ["sent_ts", "body"]).rdd.getNumPartitions() == 20
    words = wd.tokens(wd.message_lines(events, keep=["sent_ts"]), ["sent_ts"])
    counts = ts.windowed_counts(words, "sent_ts", "24 seconds", "8 seconds")
    assert counts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert Counter(r.word_count for r in counts.collect()) == {1: 4, 2: 4, 3: 196}
