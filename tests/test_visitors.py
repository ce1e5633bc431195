import datetime as dt

from pyspark.sql import functions as F

from logtide.operators import access_log, alerts, counters, reports, visitors
from logtide.streaming import words

CLICK = "topic string, kafka_partition int, record_offset long, ip string, event_time timestamp, day string, course_id int, host string"


def test_clicks_after_a_landing_click_belong_to_its_host(spark):
    start = dt.datetime(2024, 3, 1, 23, 58, 10)
    # seconds, course, host: nobody, a, a (same minute), a (next day), b, then a new session without a host
    steps = [(0, 1, None), (5, 1, "a"), (5, 2, None), (200, 2, None), (1900, 1, "b"), (1901, 3, None), (3702, 3, None)]
    rows = [("t", 0, i, "ip", start + dt.timedelta(seconds=s), "20240301" if s < 110 else "20240302", c, h) for i, (s, c, h) in enumerate(steps)]
    found = visitors.referrer_attribution(spark.createDataFrame(rows[::-1], CLICK)).collect()
    assert {tuple(r) for r in found} == {
        ("20240301", "a", 1, 1, 0), ("20240301", "a", 2, 0, 1), ("20240302", "a", 2, 0, 1),
        ("20240302", "b", 1, 1, 0), ("20240302", "b", 3, 0, 1),
    }


def test_alerts_compare_with_the_week_before(spark):
    daily = [("20240227", 1, 7), ("20240227", 2, 14), ("20240305", 1, 2), ("20240305", 3, 1), ("20240306", 2, 1)]
    found = alerts.course_click_alerts(spark.createDataFrame(daily, "day string, course_id int, click_count long"))
    assert {(r.day, r.course_id, r.click_count, r.alert) for r in found.collect()} == {
        ("20240305", 1, 2, "normal"), ("20240305", 2, 0, "drop"), ("20240305", 3, 1, "spike"),
        ("20240306", 1, 0, "drop"), ("20240306", 2, 1, "spike"), ("20240306", 3, 0, "drop"),
    }


def test_rejects_with_known_faults_are_mended(spark):
    line = "1.2.3.4\t{}\tGET /class/{}.html HTTP/1.1\t{}\t-"
    values = [line.format("2024-3-1 1:02:3", 131, "200"), line.format("2024-03-01 01:02:03", 0, " 200  "), line.format("2024-02-30 1:2:3", 5, "200"), None]
    rows = [("t", 0, i, v) for i, v in enumerate(values)]
    records = spark.createDataFrame(rows, "topic string, kafka_partition int, record_offset long, value string")
    rejects = access_log.access_log_rejects(records)
    found = access_log.reprocess_rejects(rejects).orderBy("record_offset").collect()
    assert [(r.outcome, r.day, r.course_id, r.reject_reason) for r in found] == [
        ("click", "20240301", 131, None), ("other_page", None, None, None), ("rejected", None, None, "time"), ("rejected", None, None, "fields"),
    ]


def test_a_replay_after_compaction_replaces_its_amounts(spark):
    schema = "counter_table string, writer_id string, batch_id long, row_key string, amount long, written_ts timestamp"
    at = lambda minute: dt.datetime(2024, 3, 1, 0, minute)
    rows = [("t", "w", 1, "20240301_1", 5, at(0)), ("t", "w", 2, "20240301_1", 2, at(1)), ("t", "w", 1, "20240301_1", 4, at(9)), ("t", "w", 3, "20240302_1", 1, at(9))]
    increments = spark.createDataFrame(rows, schema)
    old, new = increments.where(F.minute("written_ts") < 5), increments.where(F.minute("written_ts") > 5)
    amounts = counters.counted_increments(old)
    totals = counters.totals_since_compaction(counters.counter_totals(amounts), amounts, new)
    assert {tuple(r) for r in totals.collect()} == {("t", "20240301_1", 7, 6), ("t", "20240302_1", 0, 1)}
    assert [tuple(r) for r in counters.scan_totals(totals, "t", "20240301").collect()] == [("20240301_1", 6)]
    lookups = spark.createDataFrame([(1, "t", "20240302_1"), (2, "t", "none")], "lookup_id int, counter_table string, row_key string")
    assert {(r.lookup_id, r.click_count) for r in counters.lookup_counters(lookups, totals).collect()} == {(1, 1), (2, 0)}


def test_report_records_keep_null_names(spark):
    report = spark.createDataFrame([(1, 'a "b"', 3), (2, None, 1)], "course_id int, name string, value long")
    assert {tuple(r) for r in reports.report_json(report).collect()} == {
        (1, '{"name":"a \\"b\\"","value":3}'), (2, '{"name":null,"value":1}'),
    }


def test_batches_are_printed_under_a_header(spark, capsys):
    words.print_batch("Time batch", 1)(spark.createDataFrame([("x", 2)], "word string, word_count long"), 7)
    printed = capsys.readouterr().out
    assert "Time batch: 7" in printed and "|x   |2         |" in printed


def test_only_requested_keys_are_summed(spark):
    schema = "counter_table string, writer_id string, batch_id long, row_key string, amount long, written_ts timestamp"
    rows = [("t", "w", 1, key, 2, dt.datetime(2024, 3, 1)) for key in ("a", "b")]
    lookups = spark.createDataFrame([(1, "t", "a"), (2, "t", "a"), (3, "t", None)], "lookup_id int, counter_table string, row_key string")
    wanted = counters.requested(spark.createDataFrame(rows, schema), lookups)
    assert [r.row_key for r in wanted.collect()] == ["a"]
