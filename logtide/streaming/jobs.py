"""Whole streaming jobs: a source, the shared operators and a sink.

Each function starts a query and returns it.  Sources that need a live
service (a socket, a message broker) are only reachable where one runs; the
transformations are the same as in the batch queries of
:mod:`logtide.plans.text`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.functions.text import decode_utf8
from logtide.operators import timeseries as ts
from logtide.operators import words as wd
from logtide.sources import streams as src
from logtide.streaming import words
from logtide.streaming.positions import once_per_position


def network_word_count_job(
    spark: SparkSession, host: str, port: int, checkpoint: str, output_root: str | None = None
) -> StreamingQuery:
    """Count the words of each 4-second batch of socket lines and print them."""
    lines = src.read_socket_stream(spark, host, port)
    return words.start_batch_word_counts(
        lines, checkpoint, output_root, trigger={"processingTime": "4 seconds"}
    )


def file_word_count_job(
    spark: SparkSession, directory: str, checkpoint: str, output_root: str | None = None,
    interval: str = "4 seconds",
) -> StreamingQuery:
    """Count the words of the lines of files arriving in a directory, per batch."""
    lines = src.read_text_stream(spark, directory)
    return words.start_batch_word_counts(
        lines, checkpoint, output_root, trigger={"processingTime": interval}
    )


def kafka_word_count_job(
    spark: SparkSession, brokers: str, topics: str, group_id: str, checkpoint: str,
    output_root: str | None = None, interval: str = "4 seconds",
) -> StreamingQuery:
    """Count the words of topic values per batch (values neither trimmed nor split)."""
    records = src.read_kafka_stream(spark, brokers, topics, group_id)
    values = records.select(decode_utf8("value").alias("value")).filter("value IS NOT NULL")
    return words.start_batch_word_counts(
        values, checkpoint, output_root, trigger={"processingTime": interval}
    )


def collector_word_count_job(
    spark: SparkSession, landed_dir: str, schema: str, checkpoint: str,
    output_root: str | None = None, interval: str = "4 seconds",
) -> StreamingQuery:
    """Count the words of trimmed collector event bodies landed in a directory."""
    events = src.read_landed_stream(spark, landed_dir, schema, None)
    lines = wd.lines_of(events, "trimmed")
    return words.start_batch_word_counts(
        lines, checkpoint, output_root, trigger={"processingTime": interval}
    )


def socket_window_job(
    spark: SparkSession, host: str, port: int, output_root: str, checkpoint: str,
    length: str = "24 seconds", slide: str = "8 seconds",
) -> StreamingQuery:
    """Sliding-window word counts of socket lines by arrival time, restartable.

    Lines are stamped with their arrival time; the window state lives in the
    checkpoint, so a restarted job carries on with the same windows.
    """
    lines = src.read_socket_stream(spark, host, port).withColumn("ts", F.current_timestamp())
    timed = wd.tokens(lines, ["ts"])
    return words.start_window_counts(
        timed, "ts", length, slide, output_root, checkpoint,
        trigger={"processingTime": slide},
    )


def start_topic_batch_counts(
    records: DataFrame, output_root: str, checkpoint: str, seconds: int = 5,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Count received records per ``seconds`` arrival interval, per micro-batch.

    ``records`` has the access-log columns.  Each micro-batch appends its
    per-interval counts under its batch id; :func:`topic_batch_counts` sums
    them and fills intervals without records with 0, since a stream runs no
    batch when nothing arrives.
    """
    position = ["topic", "kafka_partition", "record_offset"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = (F.floor(F.unix_seconds("record_ts") / seconds) * seconds).alias("start_s")
        counts = batch.groupBy(start).agg(F.count(F.lit(1)).alias("record_count"))
        words.write_batch_output(counts, output_root, batch_id)

    return (
        records.select(*position, "record_ts")
        .writeStream.foreachBatch(once_per_position(handle, f"{checkpoint}/positions", position))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": f"{seconds} seconds"}))
        .start()
    )


def topic_batch_counts(spark: SparkSession, output_root: str, seconds: int = 5) -> DataFrame:
    """Records per arrival interval from the first to the last, 0 for empty ones."""
    per = (
        words.read_batches(spark, output_root)
        .groupBy("start_s")
        .agg(F.sum("record_count").alias("record_count"))
    )
    dense = ts.dense_sequence_counts(spark, per, "start_s", "record_count", seconds)
    return dense.select(F.timestamp_seconds("start_s").alias("batch_start"), "record_count")

