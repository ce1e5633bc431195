"""Publishing raw access-log lines to a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def topic_payload(records: DataFrame) -> DataFrame:
    """Rows to send: the raw line as UTF-8 text, no key; null lines are not sent."""
    return records.filter(F.col("value").isNotNull()).select(
        F.lit(None).cast("string").alias("key"), "value"
    )


def publish_kafka(
    records: DataFrame,
    brokers: str,
    topic: str,
    checkpoint: str,
    acks: str = "1",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Forward a stream of records' lines to ``topic`` with leader acknowledgement.

    The checkpoint records the source offsets of every sent batch, so a
    restart resumes after the last one (delivery is at least once).
    """
    return (
        topic_payload(records)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("kafka.acks", acks)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "10 seconds"}))
        .start()
    )
