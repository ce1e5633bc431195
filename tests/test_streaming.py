"""Streaming jobs on small made-up inputs landed as files between runs."""

from __future__ import annotations

import datetime as dt
import os


from logtide.operators import blocklist as bl
from logtide.operators import words as wd
from logtide.sources import streams as src
from logtide.streaming import visits, words

NOW = {"availableNow": True}
LINES_SCHEMA = "batch_id long, value string"


def _land(spark, root, k, rows, schema=LINES_SCHEMA):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"chunk={k}"))


def _lines(spark, root, schema=LINES_SCHEMA):
    return src.read_landed_stream(spark, root, schema + ", chunk int", 1)


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_running_counts_carry_on_after_restart(spark, scratch_dir):
    landed, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    _land(spark, landed, 0, [(1, "a x x")])
    _land(spark, landed, 1, [(2, "a b x y")])
    _run(words.start_running_word_counts(wd.tokens(_lines(spark, landed)), out, ck, NOW))
    _land(spark, landed, 2, [(3, "y z")])
    _run(words.start_running_word_counts(wd.tokens(_lines(spark, landed)), out, ck, NOW))
    got = dict(words.stored_counts(spark, ck).collect())
    assert got == {"a": 2, "b": 1, "x": 3, "y": 2, "z": 1}


def test_fold_by_key_emits_changed_states(spark, scratch_dir):
    landed, out, state, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "state", "ck"))
    fold = lambda: _run(words.start_fold_by_key(wd.tokens(_lines(spark, landed), ["batch_id"]), out, state, ck, NOW))
    _land(spark, landed, 0, [(1, "a x x")])
    fold()
    _land(spark, landed, 1, [(2, "a b x y"), (3, "x")])
    _land(spark, landed, 2, [(4, "a z")])
    fold()
    got = sorted(tuple(r) for r in words.read_batches(spark, out).select("batch_id", "word", "running_count").collect())
    assert got == [
        (1, "a", 1), (1, "x", 2), (2, "a", 2), (2, "b", 1), (2, "x", 3), (2, "y", 1), (3, "x", 4), (4, "a", 3), (4, "z", 1),
    ]


def test_sliding_window_example(spark, scratch_dir):
    landed, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    schema = "ts timestamp, word string"
    t = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)
    _land(spark, landed, 0, [(t(1), "x"), (t(2), "x"), (t(8), "x"), (t(9), "y")], schema)
    _land(spark, landed, 1, [(t(25), "y")], schema)
    stream = src.read_landed_stream(spark, landed, schema + ", chunk int", 1)
    _run(words.start_window_counts(stream, "ts", "24 seconds", "8 seconds", out, ck, trigger=NOW))
    rows = words.window_counts(spark, ck, "24 seconds", "8 seconds").collect()
    got = {(int((r.window_end - dt.datetime(1970, 1, 1)).total_seconds()), r.word): r.word_count for r in rows}
    assert got == {
        (8, "x"): 2, (16, "x"): 3, (24, "x"): 3, (32, "x"): 1,
        (16, "y"): 1, (24, "y"): 1, (32, "y"): 2, (40, "y"): 1, (48, "y"): 1,
    }


RECORD_SCHEMA = "topic string, kafka_partition int, record_offset bigint, record_ts timestamp, value string"


def _records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_blocklist_anti_join_on_a_stream(spark, scratch_dir):
    landed = os.path.join(scratch_dir, "in")
    schema = "visit_id long, line string"
    _land(spark, landed, 0, [(1, "20190507,zs"), (2, "20190507,ls"), (3, "20190507,ww"), (4, "nokey")], schema)
    blocked = spark.createDataFrame([("zs", "visitors"), ("ls", "visitors")], "entry string, list_name string")
    stream = bl.key_by_field(src.read_landed_stream(spark, landed, schema + ", chunk int", 1))
    kept = bl.filter_blocklist(stream, bl.blocked_keys(blocked)).select("visit_id", "line")
    q = kept.writeStream.format("memory").queryName("kept_visits").trigger(availableNow=True) \
        .option("checkpointLocation", os.path.join(scratch_dir, "ck")).start()
    _run(q)
    assert [tuple(r) for r in spark.sql("SELECT * FROM kept_visits").collect()] == [(3, "20190507,ww")]


def test_a_blocklist_that_names_everybody_leaves_no_rows(spark, scratch_dir):
    landed, kept, rejects, ck = (os.path.join(scratch_dir, p) for p in ("in", "kept", "rejects", "ck"))
    schema = "visit_id long, line string"
    _land(spark, landed, 0, [(1, "20190507,zs")], schema)
    blocked = spark.createDataFrame([("zs", "visitors")], "entry string, list_name string")
    stream = src.read_landed_stream(spark, landed, schema + ", chunk int", 1)
    _run(visits.start_blocklist_filter(stream, blocked, kept, rejects, ck, trigger=NOW))
    for root in (kept, rejects):
        assert words.read_batches(spark, root).select("visit_id", "line").count() == 0


def test_words_of_files_that_arrive_in_a_directory(spark, scratch_dir):
    from logtide.streaming import jobs

    landed, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    os.makedirs(landed)
    for name, text in (("one.txt", "a b a\n\nc"), ("two.txt", "a")):
        with open(os.path.join(landed, name), "w") as file:
            file.write(text)
        query = jobs.file_word_count_job(spark, landed, ck, out, "0 seconds")
        query.processAllAvailable()
        query.stop()
    found = {(r.batch_id, r.word): r.word_count for r in words.read_batches(spark, out).collect()}
    assert found == {(0, "a"): 2, (0, "b"): 1, (0, "c"): 1, (0, ""): 1, (1, "a"): 1}


def test_filtered_word_counts_tally(spark, scratch_dir):
    landed, counts, tally, ck = (os.path.join(scratch_dir, p) for p in ("in", "counts", "tally", "ck"))
    _land(spark, landed, 0, [(1, "a x x")])
    _land(spark, landed, 1, [(2, "a b x y")])
    listed = spark.createDataFrame([("a",), ("b",), ("c",)], "word string")
    _run(words.start_filtered_word_counts(_lines(spark, landed), listed, counts, tally, ck, trigger=NOW))
    rows = sorted(tuple(r) for r in spark.read.parquet(tally).select("batch_id", "kept_tokens", "dropped_tokens").collect())
    assert rows == [(1, 2, 1), (2, 2, 2)]
    kept = sorted(tuple(r) for r in spark.read.parquet(counts).select("batch_id", "word", "word_count").collect())
    assert kept == [(1, "x", 2), (2, "x", 1), (2, "y", 1)]


def test_topic_batch_counts_fill_empty_intervals(spark, scratch_dir):
    from logtide.streaming import jobs

    landed, out, ck = (os.path.join(scratch_dir, p) for p in ("in", "out", "ck"))
    t0 = dt.datetime(2024, 3, 1, 0, 0, 0)
    rows = [("t", 0, 1, t0, "a"), ("t", 0, 1, t0, "a"), ("t", 0, 2, t0 + dt.timedelta(seconds=3), None),
            ("t", 1, 1, t0 + dt.timedelta(seconds=16), "b")]
    _land(spark, landed, 0, rows[:2], RECORD_SCHEMA)
    _land(spark, landed, 1, rows[2:], RECORD_SCHEMA)
    stream = src.read_landed_stream(spark, landed, RECORD_SCHEMA + ", chunk int", 1)
    q = jobs.start_topic_batch_counts(stream, out, ck)
    q.processAllAvailable()
    q.stop()
    got = [(int((r.batch_start - t0).total_seconds()), r.record_count)
           for r in jobs.topic_batch_counts(spark, out).orderBy("batch_start").collect()]
    assert got == [(0, 2), (5, 0), (10, 0), (15, 1)]


def test_word_counts_can_drop_trailing_empty_tokens(spark):
    from logtide.operators import words as ops

    # Made-up messages ending in spaces.
    events = spark.createDataFrame(
        [(1, 7, bytearray(b"a b  ")), (2, 7, bytearray(b"   "))], "event_id long, batch_id long, body binary"
    )
    keep = {(r.word, r.word_count) for r in ops.word_counts(events).collect()}
    drop = {(r.word, r.word_count) for r in ops.word_counts(events, drop_trailing_empty=True).collect()}
    assert keep == {("a", 1), ("b", 1), ("", 6)}
    assert drop == {("a", 1), ("b", 1)}
