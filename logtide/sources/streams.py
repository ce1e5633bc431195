"""Streaming sources.

Every source returns a streaming DataFrame; the operators in
:mod:`logtide.operators` then apply unchanged.  Offsets and the files already
read are kept in the query's checkpoint, so a restarted query resumes after
the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.text import decode_utf8, trim_control

# The message system's record schema, as its Spark source returns it.
KAFKA_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def read_text_stream(
    spark: SparkSession, directory: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines of the files arriving in a directory, column ``value``.

    Files already present when the query first starts are read too; each
    file is read once across restarts.  Lines end at ``\\n``, ``\\r\\n`` or
    ``\\r``.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(directory)


def read_kafka_stream(
    spark: SparkSession,
    brokers: str,
    topics: str,
    group_id: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Records of comma-separated ``topics`` in the message system's schema.

    The consumer group is a prefix: the source manages its own group ids and
    keeps offsets in the checkpoint, not in the group.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topics)
        .option("groupIdPrefix", group_id)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load()


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket, column ``value``.

    The socket source is not replayable: use it for demonstrations, and a
    topic or a directory for jobs that must survive restarts.
    """
    return (
        spark.readStream.format("socket").option("host", host).option("port", port).load()
    )


def read_landed_stream(
    spark: SparkSession,
    directory: str,
    schema: T.StructType | str,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Parquet files landed in a directory (e.g. by a log collector), as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(directory)


def subscribe(records: DataFrame, topics: str) -> DataFrame:
    """Records of the comma-separated ``topics`` only."""
    names = [t.strip() for t in topics.split(",") if t.strip()]
    return records.filter(F.col("topic").isin(names))


def kafka_records_to_access_log(records: DataFrame) -> DataFrame:
    """Message-schema records as access-log records (value decoded as UTF-8)."""
    return records.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        decode_utf8("key").alias("record_key"),
        decode_utf8("value").alias("value"),
    )


def access_log_to_kafka_records(records: DataFrame) -> DataFrame:
    """Access-log records in the message system's schema (create-time stamps)."""
    return records.select(
        F.encode("record_key", "UTF-8").alias("key"),
        F.encode("value", "UTF-8").alias("value"),
        "topic",
        F.col("kafka_partition").alias("partition"),
        F.col("record_offset").alias("offset"),
        F.col("record_ts").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def collector_lines(events: DataFrame) -> DataFrame:
    """Collector event bodies as trimmed text lines (column ``line``)."""
    return events.withColumn("line", trim_control(decode_utf8("body")))
