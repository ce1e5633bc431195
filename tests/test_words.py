"""Text queries checked against a brute-force Python computation.

The brute force decodes, splits and counts every message with plain Python
over the whole table, following the rules in the module docstrings.
"""

from __future__ import annotations

import collections
import datetime as dt
import re

import pandas as pd
import pyarrow.parquet as pq
import pytest

from logtide.plans import text
from tests.conftest import data_dir

FOLDER = "odd"
CONTROL = "".join(chr(i) for i in range(0x21))


@pytest.fixture(scope="module")
def events() -> pd.DataFrame:
    df = pq.read_table(f"{data_dir(FOLDER)}/text_events.parquet").to_pandas()
    return df.drop_duplicates("event_id")


@pytest.fixture(scope="module")
def listed() -> set[str]:
    bl = pq.read_table(f"{data_dir(FOLDER)}/blocklist.parquet").to_pandas()
    return set(bl[(bl.list_name == "words") & bl.entry.notna()].entry)


def decode(body):
    return None if body is None else bytes(body).decode("utf-8", "replace")


def lines_of(text_value: str) -> list[str]:
    stripped = re.sub(r"(\r\n|\r|\n)\Z", "", text_value)
    return re.split(r"\r\n|\r|\n", stripped)


def tokens(value: str) -> list[str]:
    return value.split(" ")


def texts(events, mode="whole", channels=None):
    for row in events.itertuples():
        if channels and row.channel not in channels:
            continue
        t = decode(row.body)
        if t is None:
            continue
        if mode == "trimmed":
            t = t.strip(CONTROL)
        parts = lines_of(t) if mode == "lines" else [t]
        for line in parts:
            yield row, line


def counter_rows(counter: collections.Counter) -> list[tuple]:
    return sorted((*k, v) if isinstance(k, tuple) else (k, v) for k, v in counter.items())


def spark_rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


def per_batch(events, mode="whole", channels=None):
    c = collections.Counter()
    for row, line in texts(events, mode, channels):
        for tok in tokens(line):
            c[(row.batch_id, tok)] += 1
    return counter_rows(c)


@pytest.mark.parametrize(
    "query,mode,channels",
    [
        (text.word_counts, "whole", None),
        (text.network_word_counts, "lines", ["socket"]),
        (text.file_word_counts, "lines", ["file"]),
        (text.kafka_word_counts, "whole", ["kafka"]),
        (text.collector_word_counts, "trimmed", ["collector_push", "collector_pull"]),
        (text.sql_word_counts, "whole", None),
    ],
)
def test_per_batch_word_counts(spark, events, query, mode, channels):
    assert spark_rows(query(spark, data_dir(FOLDER))) == per_batch(events, mode, channels)


def test_word_count_totals_and_top_words(spark, events):
    c = collections.Counter(tok for _, line in texts(events) for tok in tokens(line))
    assert spark_rows(text.word_count_totals(spark, data_dir(FOLDER))) == counter_rows(c)
    top = text.approx_top_words(spark, data_dir(FOLDER)).collect()
    assert len(top) == min(20, len(c))
    twentieth = sorted(c.values(), reverse=True)[len(top) - 1]
    for r in top:
        assert abs(r.count_estimate - c[r.word]) <= 0.01 * c[r.word]
        assert c[r.word] >= 0.99 * twentieth


def test_explode_words(spark, events):
    want = sorted(
        (row.event_id, row.batch_id, i, tok)
        for row, line in texts(events)
        for i, tok in enumerate(tokens(line))
    )
    assert spark_rows(text.explode_words(spark, data_dir(FOLDER))) == want


def test_decode_payloads(spark, events):
    want = []
    for row in events.itertuples():
        line = decode(row.body)
        want.append((row.event_id, row.batch_id, row.channel, line,
                     None if line is None else line.strip(CONTROL)))
    got = text.decode_payloads(spark, data_dir(FOLDER)).collect()
    assert sorted(repr(tuple(r)) for r in got) == sorted(repr(r) for r in want)


def test_read_collector_events(spark, events):
    want = sorted(
        repr((r.event_id, r.batch_id, r.agent, None if r.body is None else bytes(r.body),
              None if r.body is None else decode(r.body).strip(CONTROL)))
        for r in events.itertuples()
        if r.channel in ("collector_push", "collector_pull")
    )
    got = sorted(
        repr((r.event_id, r.batch_id, r.agent, None if r.body is None else bytes(r.body), r.line))
        for r in text.read_collector_events(spark, data_dir(FOLDER)).collect()
    )
    assert got == want


def test_drop_listed_words(spark, events, listed):
    want = [r for r in per_batch(events) if r[1] not in listed]
    assert spark_rows(text.drop_listed_words(spark, data_dir(FOLDER))) == want


def test_dropped_word_total(spark, events, listed):
    dropped = collections.Counter()
    for row in events.itertuples():
        dropped[row.batch_id] += 0
    for row, line in texts(events):
        dropped[row.batch_id] += sum(1 for t in tokens(line) if t in listed)
    total, want = 0, []
    for b in sorted(dropped):
        total += dropped[b]
        want.append((b, dropped[b], total))
    assert spark_rows(text.dropped_word_total(spark, data_dir(FOLDER))) == want


def test_batch_record_counts(spark, events):
    per = events.groupby("batch_id").event_id.nunique()
    want = [(b, int(per.get(b, 0))) for b in range(per.index.min(), per.index.max() + 1)]
    assert spark_rows(text.batch_record_counts(spark, data_dir(FOLDER))) == want


def _epoch(ts) -> int:
    return int(pd.Timestamp(ts).timestamp())


def test_sliding_and_tumbling_windows(spark, events):
    sliding, tumbling = collections.Counter(), collections.Counter()
    for row, line in texts(events):
        s = _epoch(row.sent_ts)
        for tok in tokens(line):
            last = s - s % 8
            for start in (last - 16, last - 8, last):
                sliding[(start, tok)] += 1
            tumbling[(s - s % 60, tok)] += 1
    utc = dt.timezone.utc
    got = {
        (int(r.window_start.replace(tzinfo=utc).timestamp()), r.word): r.word_count
        for r in text.sliding_word_counts(spark, data_dir(FOLDER)).collect()
        if (r.window_end - r.window_start).total_seconds() == 24
    }
    assert got == dict(sliding)
    got_t = {
        (int(r.window_start.replace(tzinfo=utc).timestamp()), r.word): r.word_count
        for r in text.tumbling_word_counts(spark, data_dir(FOLDER)).collect()
    }
    assert got_t == dict(tumbling)


def test_preview_rows(spark, events):
    by_batch = collections.defaultdict(list)
    for b, w, n in per_batch(events):
        by_batch[b].append((w.encode("utf-8"), w, n))
    want = []
    for b, rows in by_batch.items():
        for rank, (_, w, n) in enumerate(sorted(rows)[:10], start=1):
            want.append((b, rank, w, n))
    assert spark_rows(text.preview_rows(spark, data_dir(FOLDER))) == sorted(want)


def test_fold_by_key(spark, events):
    running, want = collections.Counter(), []
    for b, w, n in sorted(per_batch(events)):
        running[w] += n
        want.append((b, w, running[w]))
    assert spark_rows(text.fold_by_key(spark, data_dir(FOLDER))) == sorted(want)
