"""Connector shapes that can be checked without a live broker or socket."""

from __future__ import annotations

import datetime as dt

from logtide.sinks.kafka import topic_payload
from logtide.sources import streams as src

RECORD_SCHEMA = (
    "topic string, kafka_partition int, record_offset bigint, record_ts timestamp, "
    "record_key string, value string"
)


def test_socket_stream_shape(spark):
    lines = src.read_socket_stream(spark, "localhost", 9999)
    assert lines.isStreaming
    assert [(f.name, f.dataType.simpleString()) for f in lines.schema.fields] == [("value", "string")]


def test_topic_record_round_trip(spark):
    ts = dt.datetime(2024, 3, 1, 0, 0, 1)
    # Made-up access-log records, one with Chinese text and one without a key.
    rows = [("weblog.access", 3, 17, ts, "10.0.0.1", "a\tb\t\"GET /class/1.html HTTP/1.1\"\t200\thttp://h/s?wd=数据"),
            ("weblog.access.edge", 0, 2, ts, None, None)]
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    as_topic = src.access_log_to_kafka_records(records)
    shape = [(f.name, f.dataType) for f in as_topic.schema.fields]
    assert shape == [(f.name, f.dataType) for f in src.KAFKA_SCHEMA.fields]
    back = src.kafka_records_to_access_log(as_topic)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_subscribe_takes_a_topic_list(spark):
    ts = dt.datetime(2024, 3, 1)
    records = spark.createDataFrame(
        [("a", 0, 1, ts, None, "x"), ("b", 0, 1, ts, None, "y"), ("c", 0, 1, ts, None, "z")], RECORD_SCHEMA
    )
    got = sorted(r.topic for r in src.subscribe(records, "a, b").collect())
    assert got == ["a", "b"]


def test_topic_payload_skips_null_lines(spark):
    ts = dt.datetime(2024, 3, 1)
    records = spark.createDataFrame(
        [("a", 0, 1, ts, "k", "line\twith\ttabs\r"), ("a", 0, 2, ts, None, None)], RECORD_SCHEMA
    )
    rows = topic_payload(records).collect()
    assert [(r.key, r.value) for r in rows] == [(None, "line\twith\ttabs\r")]
