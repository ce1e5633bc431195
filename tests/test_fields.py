"""Edge cases of the column expressions, one small table per rule."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtide.functions.logfields import (
    log_time_utc,
    referrer_host,
    search_keyword,
    split_keep_leading,
    strict_int,
)
from logtide.functions.rowkeys import row_key_course_id, row_key_day, row_key_host
from logtide.functions.text import decode_utf8, split_lines, split_tokens, trim_control
from logtide.operators import access_log as al


def _one(spark, expr, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


@pytest.mark.parametrize(
    "referrer,host",
    [
        ("https://a.example/s?q=Spark SQL", "a.example"),
        ("//a.example/x", "a.example"),
        ("http://A.example:8080/x", "A.example:8080"),
        ("a/b/c", "b"),
        ("-", None),
        ("http://a.example", None),
        ("http://a.example/", None),
        ("http://a.example?q=1", None),
        ("http:///x/y", None),
        ("http://my_host.example/p", "my_host.example"),
        (None, None),
    ],
)
def test_referrer_host(spark, referrer, host):
    assert _one(spark, referrer_host("s"), [referrer]) == [host]


@pytest.mark.parametrize(
    "text,value",
    [("131", 131), ("007", 7), ("-3", -3), ("+5", 5), (" 12", None), ("2147483648", None),
     ("1.0", None), ("", None), ("abc", None), (None, None)],
)
def test_strict_int(spark, text, value):
    assert _one(spark, strict_int("s"), [text]) == [value]


@pytest.mark.parametrize(
    "text,ok",
    [("2024-03-01 10:00:00", True), ("2024-02-30 00:00:00", False), ("2024-3-1 1:2:3", False),
     ("junk", False), ("2024-03-01 10:00:00x", False), ("2024-03-01T10:00:00", False)],
)
def test_log_time(spark, text, ok):
    got = _one(spark, log_time_utc("s"), [text])[0]
    if ok:
        assert got == dt.datetime(2024, 3, 1, 10, 0, 0)
    else:
        assert got is None


def test_log_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, F.unix_seconds(log_time_utc("s")), ["1970-01-01 00:00:10"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [10]


@pytest.mark.parametrize(
    "referrer,keyword",
    [
        ("http://find.example.com/s?wd=spark sql", "spark sql"),
        ("https://so.example.net/s?&q=kafka basics", "kafka basics"),
        ("http://x/s?a=1&query=数据&q=other", "数据"),
        ("http://x/s?p=", None),
        ("http://x/s?q", None),
        ("http://x/s?qq=1", None),
        ("-", None),
        ("http://x/s?q=a=b", "a=b"),
        ("http://x/s?q&wd=a", None),
        ("http://x/s?q=&wd=a", None),
        ("http://x/s?Q=b&p=a", "a"),
        ("http://x/s?a?q=b&query=c?d", "c?d"),
        ("http://x/s?a=\n&wd= b\r\n ", " b\r\n "),
        ("q=a", None),
        (None, None),
        ("", None),
        ("http://x/s?" + "&" * 50_000 + "q=a", "a"),
    ],
)
def test_search_keyword(spark, referrer, keyword):
    assert _one(spark, search_keyword("s"), [referrer]) == [keyword]


def test_search_keyword_does_not_repeat_its_steps(spark):
    found = spark.createDataFrame([("http://x/s?q=a",)], "s string").select(search_keyword("s").alias("keyword"))
    plan = found.where("keyword is not null")._jdf.queryExecution().optimizedPlan().toString()
    # once to test for an empty value and once to return it, in the filter and in the result
    assert plan.count("s#") < 10 and "lambda" not in plan


@pytest.mark.parametrize(
    "line,tokens",
    [("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b", "", ""]),
     ("", [""]), (" ", ["", ""]), ("a\tb", ["a\tb"])],
)
def test_split_tokens(spark, line, tokens):
    assert _one(spark, split_tokens("s"), [line]) == [tokens]


@pytest.mark.parametrize(
    "text,lines",
    [("a\nb", ["a", "b"]), ("a\r\nb\rc", ["a", "b", "c"]), ("a\n", ["a"]), ("", [""]),
     ("\n", [""]), ("a\n\nb", ["a", "", "b"]), ("a\r\n", ["a"]), ("a\r\r\n", ["a", ""])],
)
def test_split_lines(spark, text, lines):
    assert _one(spark, split_lines("s"), [text]) == [lines]


def test_decode_and_trim(spark):
    # Made-up byte strings exercising invalid UTF-8 and control characters.
    bodies = [b"ok", b"\xff\xfe", b"ab\xe4\xb8", b"\x01 a b\r\n\x00", None]
    got = _one(spark, decode_utf8("s"), bodies, "s binary")
    assert got == [b.decode("utf-8", "replace") if b is not None else None for b in bodies]
    trimmed = _one(spark, trim_control(decode_utf8("s")), bodies, "s binary")
    assert trimmed[3] == "a b"


def test_split_keep_leading(spark):
    got = _one(spark, split_keep_leading("s", ","), ["a,b,,", ",x", "", "a,,b"])
    assert got == [["a", "b"], ["", "x"], [""], ["a", "", "b"]]


def test_row_key_parts(spark):
    keys = ["20240311_131", "20240311_my_host.example_131", "20240311_h_x", "nokey"]
    assert _one(spark, row_key_day("s"), keys) == ["20240311", "20240311", "20240311", "nokey"]
    assert _one(spark, row_key_course_id("s"), keys) == [131, 131, None, None]
    assert _one(spark, row_key_host("s"), keys) == ["", "my_host.example", "h", ""]


BASE = '10.0.0.1\t2024-01-01 23:59:59\t"GET /class/131.html HTTP/1.1"\t200\t-'


def _line(path=None, time=None, status=None, extra=""):
    parts = BASE.split("\t")
    if path is not None:
        parts[2] = f'"GET {path} HTTP/1.1"'
    if time is not None:
        parts[1] = time
    if status is not None:
        parts[3] = status
    return "\t".join(parts) + extra


CASES = [
    (_line(), ("click", 131)),
    (_line(status="500"), ("click", 131)),
    (_line(extra="\tsixth"), ("click", 131)),
    (_line(extra="\t\t"), ("click", 131)),
    (_line(path="/learn/821"), ("none", None)),
    (_line(path="/class/0.html"), ("none", None)),
    (_line(path="/class/007.html"), ("click", 7)),
    (_line(path="/class/-3.html"), ("click", -3)),
    (_line(path="/classes/5.html"), ("click", 5)),
    (_line(path="/class/131.html?a=1"), ("click", 131)),
    (_line(path="/CLASS/131.html"), ("none", None)),
    (_line(path="/class/131.html?v=1.2"), ("course", None)),
    (_line(path="/class/131"), ("course", None)),
    (_line(path="/class/abc.html"), ("course", None)),
    (_line(path="/class"), ("course", None)),
    (_line(path="/class/2147483648.html"), ("course", None)),
    ("", ("fields", None)),
    (None, ("fields", None)),
    ("\t".join(BASE.split("\t")[:4]) + "\t", ("fields", None)),
    (_line(status="OK"), ("status", None)),
    (_line(status=" 200"), ("status", None)),
    (_line(path="/learn/1", status="OK"), ("status", None)),
    (_line(time="junk"), ("time", None)),
    (_line(time="2019-02-30 00:00:00"), ("time", None)),
    ('10.0.0.1\t2024-01-01 23:59:59\tGET\t200\t-', ("request", None)),
]


@pytest.mark.parametrize("value,expected", CASES)
def test_access_line_outcome(spark, value, expected):
    df = spark.createDataFrame(
        [("t", 0, 1, value)], "topic string, kafka_partition int, record_offset bigint, value string"
    )
    row = al.with_parsed_fields(df).select("reject_reason", "is_click", "course_id").first()
    if row.reject_reason:
        outcome = (row.reject_reason, None)
    elif row.is_click:
        outcome = ("click", row.course_id)
    else:
        outcome = ("none", None)
    assert outcome == expected


def test_clicks_keep_log_day_and_compact_time(spark):
    df = spark.createDataFrame(
        [("t", 0, 1, _line()), ("t", 0, 1, _line()), ("t", 0, 2, _line(time="2024-03-30 00:00:01"))],
        "topic string, kafka_partition int, record_offset bigint, value string",
    )
    rows = sorted(al.parse_access_logs(df).select("record_offset", "compact_time", "day").collect())
    assert [tuple(r) for r in rows] == [
        (1, "20240101235959", "20240101"),
        (2, "20240330000001", "20240330"),
    ]


def test_utc_day_ignores_session_zone(spark):
    from logtide.functions.logfields import utc_day

    ts = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = spark.createDataFrame([(ts,)], "t timestamp").select(utc_day("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == "20240301"


@pytest.mark.parametrize(
    "line,tokens",
    [("a  b", ["a", "", "b"]), (" a", ["", "a"]), ("a b  ", ["a", "b"]),
     ("", [""]), (" ", []), ("a\tb", ["a\tb"])],
)
def test_split_tokens_dropping_trailing_empty(spark, line, tokens):
    assert _one(spark, split_tokens("s", drop_trailing_empty=True), [line]) == [tokens]
