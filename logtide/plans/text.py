"""Queries over text messages: decoding, tokens, per-batch and windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logtide.functions.text import decode_utf8, trim_control

from logtide.operators import alerts
from logtide.operators import reports as rp
from logtide.operators import timeseries as ts
from logtide.operators import words as wd
from logtide.sources.tables import read_table

# Channels standing in for each kind of input.
SOCKET = ["socket"]
FILES = ["file"]
TOPIC = ["kafka"]
COLLECTORS = ["collector_push", "collector_pull"]

# Grouping query run over each batch exposed as the view ``words``.
WORD_TOTALS_SQL = "SELECT batch_id, word, count(*) AS total FROM words GROUP BY batch_id, word"


def _events(spark: SparkSession, tables_dir: str, channels: list[str] | None = None) -> DataFrame:
    events = read_table(spark, tables_dir, "text_events")
    if channels:
        events = events.filter(F.col("channel").isin(channels))
    return events


def _listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.listed_words(read_table(spark, tables_dir, "blocklist"))


def decode_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded and control-trimmed text of every distinct message."""
    return wd.decode_payloads(_events(spark, tables_dir))


def read_collector_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collector events with their bodies decoded and trimmed into lines."""
    events = wd.distinct_events(
        _events(spark, tables_dir, COLLECTORS), ["batch_id", "agent", "body"]
    )
    return events.select(
        "event_id", "batch_id", "agent", "body", trim_control(decode_utf8("body")).alias("line")
    )


def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every message, with its position."""
    lines = wd.message_lines(_events(spark, tables_dir), "whole", keep=["event_id", "batch_id"])
    return wd.explode_words(lines, ["event_id", "batch_id"])


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts within each batch of all messages."""
    return wd.word_counts(_events(spark, tables_dir))


def word_count_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over the whole text history."""
    return wd.word_count_totals(_events(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent words."""
    return wd.approx_top_words(word_count_totals(spark, tables_dir))


def network_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch word counts of socket lines."""
    return wd.word_counts(_events(spark, tables_dir, SOCKET), "lines")


def file_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch word counts of lines of arriving files."""
    return wd.word_counts(_events(spark, tables_dir, FILES), "lines")


def kafka_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch word counts of topic values taken whole."""
    return wd.word_counts(_events(spark, tables_dir, TOPIC), "whole")


def collector_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch word counts of trimmed collector event bodies."""
    return wd.word_counts(_events(spark, tables_dir, COLLECTORS), "trimmed")


def sql_word_totals(batch: DataFrame) -> DataFrame:
    """Expose a batch's words as the view ``words`` and total them with SQL."""
    batch.createOrReplaceTempView("words")
    return batch.sparkSession.sql(WORD_TOTALS_SQL)


def sql_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch word totals computed by SQL over the view ``words``."""
    words = wd.tokens(wd.message_lines(_events(spark, tables_dir)), ["batch_id"])
    return sql_word_totals(words)


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First ten word counts of each batch in binary word order."""
    ranked = rp.preview_rows(word_counts(spark, tables_dir), "batch_id", "word", 10)
    return ranked.select("batch_id", "rank", "word", "word_count")


def drop_listed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-batch word counts without listed words."""
    kept = wd.drop_listed_words(word_counts(spark, tables_dir), _listed(spark, tables_dir))
    return kept.select("batch_id", "word", "word_count")


def _tally(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wd.filtered_token_tally(_events(spark, tables_dir), _listed(spark, tables_dir))


def dropped_word_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of listed words per batch and their running total."""
    per_batch = _tally(spark, tables_dir).select(
        "batch_id", F.col("dropped_tokens").alias("dropped")
    )
    return ts.running_total(per_batch, "batch_id", "dropped", "dropped_total")


def broadcast_filtered_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept and dropped tokens per batch with the running dropped tally."""
    return ts.running_total(_tally(spark, tables_dir), "batch_id", "dropped_tokens", "dropped_total")


def batch_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages per batch, every batch id in range, 0 for empty ones."""
    events = _events(spark, tables_dir)
    per_batch = (
        wd.distinct_events(events, ["batch_id"])
        .groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("record_count"))
    )
    return ts.dense_sequence_counts(spark, per_batch, "batch_id", "record_count", range_of=events)


def _timed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = wd.message_lines(_events(spark, tables_dir), "whole", keep=["sent_ts"])
    return wd.tokens(lines, ["sent_ts"])


def sliding_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts over 24-second windows of send time, sliding by 8 seconds."""
    return ts.windowed_counts(_timed_tokens(spark, tables_dir), "sent_ts", "24 seconds", "8 seconds")


def tumbling_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per 60-second interval of send time."""
    counts = ts.windowed_counts(_timed_tokens(spark, tables_dir), "sent_ts", "60 seconds")
    return counts.select("window_start", "word", "word_count")


def fold_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each word after each batch it occurs in.

    Batch form of the stateful fold: per-batch counts, then a running sum per
    word in batch order.  A word's rows are one per batch it occurs in, so
    even the hottest word's window holds at most the number of batches.
    """
    counts = word_counts(spark, tables_dir)
    w = Window.partitionBy("word").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return counts.select("batch_id", "word", F.sum("word_count").over(w).alias("running_count"))


def agent_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods of over 30 minutes in which a log-forwarding agent sent nothing."""
    return alerts.agent_outages(_events(spark, tables_dir))


def trending_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words of each hour that rose most against the 24 hours before."""
    return wd.trending_words(_events(spark, tables_dir))
