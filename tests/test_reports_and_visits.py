"""Worked examples of the visit reports, imports, pseudonyms and trending words."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logtide.operators import access_log as al
from logtide.operators import visitors, words
from logtide.plans import access, counters
from logtide.sinks.counters import increment_totals
from logtide.sinks.versioned import read_latest
from tests.conftest import data_dir


def test_related_courses_by_hand(spark):
    visits = {("a", "1"): [1, 2], ("a", "2"): [1, 2, 3], ("b", "1"): [1, 9], ("c", "1"): [3]}
    clicks = spark.createDataFrame([(ip, day, c) for (ip, day), cs in visits.items() for c in cs + cs[:1]], "ip string, day string, course_id int")
    catalog = spark.createDataFrame([(1, "one"), (2, None), (3, "three"), (4, "four")], "course_id int, course_name string")
    found = {tuple(r) for r in visitors.related_courses(clicks, catalog).collect()}
    assert found == {
        (1, 1, 2, None, 2, 2 / 3), (1, 2, 3, "three", 1, 1 / 4), (2, 1, 1, "one", 2, 2 / 3), (2, 2, 3, "three", 1, 1 / 3),
        (3, 1, 2, None, 1, 1 / 3), (3, 2, 1, "one", 1, 1 / 4),
    }


def test_only_steps_in_order_count(spark):
    at = lambda s: dt.datetime(2024, 3, 1) + dt.timedelta(seconds=s)
    # made-up visits: in order, same second, lesson before course, course before list, no list
    visits = {"a": "l0 c1 s2", "b": "l5 c5 s5", "c": "l0 s1 c2", "d": "c0 l1", "e": "c0 s1", "f": "c0 l1 c2 s3 s0"}
    names = {"l": "list", "c": "course", "s": "lesson"}
    views = spark.createDataFrame([(ip, "d", at(int(v[1:])), names[v[0]]) for ip, vs in visits.items() for v in vs.split()], "ip string, day string, event_time timestamp, step string")
    assert [tuple(r) for r in visitors.course_funnel(views).collect()] == [("d", 5, 4, 3, 0.6)]


def test_pseudonyms_hide_addresses_and_keep_everything_else(spark):
    at = dt.datetime(2024, 3, 1)
    rows = [("t", 0, 1, at, "1.1.1.1", "1.1.1.1\tx\ty 1.1.1.1"), ("t", 0, 2, at, None, "é"), ("t", 0, 3, at, "", "\tx"), ("t", 0, 4, at, "2", None), ("t", 0, 4, at, "2", None)]
    records = spark.createDataFrame(rows, "topic string, kafka_partition int, record_offset long, record_ts timestamp, record_key string, value string")
    for secret in ("made-up secret", "long" * 40):
        name = lambda text: hmac.new(secret.encode(), text.encode(), hashlib.sha256).hexdigest()
        found = {r.record_offset: (r.record_key, r.value) for r in al.pseudonymized_log(records, secret).collect()}
        assert found == {1: (name("1.1.1.1"), name("1.1.1.1") + "\tx\ty 1.1.1.1"), 2: (None, name("é")), 3: ("", "\tx"), 4: (name("2"), None)}
    with pytest.raises(ValueError):
        al.pseudonymized_log(records, "")


def test_pseudonymized_records_are_spread_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(al, "TASK_RECORDS", 10, raising=False)
    rows = [("t", 0, k // 2, dt.datetime(2024, 3, 1), "1.1.1.1", "1.1.1.1\tx") for k in range(200)]
    records = spark.createDataFrame(rows, "topic string, kafka_partition int, record_offset long, record_ts timestamp, record_key string, value string")
    masked = al.pseudonymized_log(records, "made-up secret")
    assert masked.rdd.getNumPartitions() == 20
    assert masked.count() == 100


def test_clicks_stay_the_same_under_pseudonyms(spark):
    masked = al.parse_access_logs(access.pseudonymized_log(spark, data_dir("odd"), "made-up secret"), ["day", "course_id"])
    clear = al.parse_access_logs(spark.read.parquet(data_dir("odd") + "/access_log.parquet"), ["day", "course_id"])
    assert masked.exceptAll(clear).count() == clear.exceptAll(masked).count() == 0


def test_rising_words_equal_brute_force(spark):
    start = dt.datetime(2024, 3, 1)
    texts = ["a b a", "b", "", "c c", "a  c", "\xff b"]
    rows = [(i, start + dt.timedelta(minutes=37 * (i * i % 90)), texts[i * 7 % 11 % 6].encode("latin-1")) for i in range(200)]
    rows += [rows[3], (900, start, None)]
    found = words.trending_words(spark.createDataFrame(rows, "event_id long, sent_ts timestamp, body binary"), 2).collect()
    hours, seen = Counter(), Counter()
    for _, sent, body in set(rows):
        if body is not None:
            hour = int((sent - start).total_seconds() // 3600)
            hours[hour] += 1
            seen.update((hour, word) for word in set(body.decode("utf-8", "replace").split(" ")))
    want = set()
    for hour in hours:
        before = sum(hours[h] for h in range(hour - 24, hour))
        scores = []
        for (h, word), n in seen.items():
            earlier = sum(seen[i, word] for i in range(hour - 24, hour))
            if h == hour and before and n * before > earlier * hours[hour]:
                scores.append((earlier * hours[hour] - n * before, word.encode(), word, n, earlier * hours[hour] / before))
        want |= {(start + dt.timedelta(hours=hour), rank, *s[2:]) for rank, s in enumerate(sorted(scores)[:2], 1)}
    assert {tuple(r) for r in found} == want and len(want) > 20


@pytest.mark.parametrize("job", [counters.import_counter_cells, counters.reprocess_rejects])
def test_a_second_run_adds_nothing_to_the_counters(spark, scratch_dir, job):
    totals = []
    for _ in range(2):
        job(spark, data_dir("odd"), scratch_dir)
        totals.append(increment_totals(spark, f"{scratch_dir}/counters").agg(F.count("*"), F.sum("click_count")).first())
    assert totals[0] == totals[1] and totals[0][1] > 0


def test_only_outdated_days_get_new_reports(spark, scratch_dir):
    issued = counters.refresh_daily_reports(spark, data_dir("odd"), scratch_dir)
    counters.refresh_daily_reports(spark, data_dir("odd"), scratch_dir)
    stored = read_latest(spark, scratch_dir).select(issued.columns)
    assert stored.count() == issued.count() > 0 and stored.exceptAll(issued).count() == 0
