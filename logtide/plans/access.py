"""Queries over the raw access log: cleaning, click counts and click profiles."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.logfields import referrer_host, utc_day
from logtide.operators import access_log as al
from logtide.operators import alerts
from logtide.operators import clicks as ck
from logtide.operators import reports as rp
from logtide.operators import timeseries as ts
from logtide.operators import visitors
from logtide.session import fresh_dir
from logtide.sinks.kafka import topic_payload
from logtide.sources.tables import read_table

QUARANTINE_SCHEMA = (
    "topic string, kafka_partition int, record_offset bigint, value string, reject_reason string"
)

RAW_COLUMNS = ["topic", "kafka_partition", "record_offset", "record_ts", "record_key", "value"]


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_log")


def _clicks(
    spark: SparkSession,
    tables_dir: str,
    columns: list[str] | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """Distinct clicks carrying only ``columns`` (+ ``extra`` input columns)."""
    return al.parse_access_logs(_records(spark, tables_dir), columns, extra)


def click_table(
    spark: SparkSession, tables_dir: str, columns: list[str] | None = None
) -> DataFrame:
    """Distinct clicks of the table's access log, narrowed to ``columns``."""
    return _clicks(spark, tables_dir, columns)


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "course_catalog")


def dedupe_redelivered_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per topic position with its number of copies."""
    return al.redelivery_summary(_records(spark, tables_dir))


def parse_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed course clicks of the access log; malformed lines are set aside beside them.

    Both come from one parse and are stored by outcome, so that the quarantine is the
    partition ``outcome=rejected``.
    """
    path = fresh_dir(spark, "parsed-log")
    parsed = al.sorted_log(_records(spark, tables_dir))
    parsed.write.partitionBy("outcome").parquet(path)
    return spark.read.schema(parsed.schema).parquet(path).where("outcome = 'click'").select(*al.POSITION, *al.CLICK_COLUMNS)


def access_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that cannot be parsed, with the first failing check.

    The rejects are written to a new quarantine table partitioned by reason,
    which is read back.
    """
    path = fresh_dir(spark, "access-log-quarantine")
    al.access_log_rejects(_records(spark, tables_dir)).write.partitionBy("reject_reason").parquet(path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(path).select(
        *al.POSITION, "value", "reject_reason"
    )


def normalize_log_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed log time, epoch ms, compact time and day of each record."""
    return al.normalize_log_times(_records(spark, tables_dir))


def course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course id of each course-page record."""
    return al.course_clicks(_records(spark, tables_dir))


def referred_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks that came with a referring host."""
    return al.referred_clicks(_clicks(spark, tables_dir, ["day", "course_id", "referrer"]))


def daily_course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per log day and course: the flagship count."""
    return ck.daily_course_clicks(_clicks(spark, tables_dir, ["day", "course_id"]))


def daily_referrer_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per log day, referring host and course."""
    return ck.daily_referrer_clicks(_clicks(spark, tables_dir, ["day", "course_id", "referrer"]))


def daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses and clicks per log day and course."""
    return ck.daily_unique_visitors(_clicks(spark, tables_dir, ["day", "course_id", "ip"]))


def approx_daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct client addresses per log day and course (HLL sketches).

    Copies of a record carry the same address, so a distinct-address
    estimate is the same with or without them: the position dedupe, the
    largest shuffle of the other click queries, is skipped and each task
    sends only its partial sketches.
    """
    clicks = al.click_rows(_records(spark, tables_dir)).select("day", "course_id", "ip")
    return ck.approx_daily_unique_visitors(clicks)


def hourly_course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per log day, UTC hour and course."""
    return ck.hourly_course_clicks(_clicks(spark, tables_dir, ["day", "compact_time", "course_id"]))


def minute_click_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per minute of log time and course."""
    return ck.minute_click_counts(_clicks(spark, tables_dir, ["event_time", "course_id"]))


def arrival_batch_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per 60-second arrival batch, log day and course."""
    return ck.arrival_batch_clicks(_clicks(spark, tables_dir, ["day", "course_id"], ["record_ts"]))


def status_code_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per log day, course and HTTP status."""
    return ck.status_code_breakdown(_clicks(spark, tables_dir, ["day", "course_id", "status_code"]))


def error_rate_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each course's clicks with a 5xx status over the whole log."""
    return ck.error_rate_by_course(_clicks(spark, tables_dir, ["course_id", "status_code"]))


def referred_share_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each course's daily clicks that came with a referring host."""
    return ck.referred_share_by_course(_clicks(spark, tables_dir, ["day", "course_id", "referrer"]))


def search_keyword_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per log day and search keyword of the referrer."""
    return ck.search_keyword_clicks(_clicks(spark, tables_dir, ["day", "referrer"]))


def late_click_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log day: clicks, clicks more than an hour late, largest lateness."""
    return ck.late_click_profile(_clicks(spark, tables_dir, ["day", "event_time"], ["record_ts"]))


def course_traffic_by_arrival_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per day and course split into on_time, late and after_day."""
    return ck.course_traffic_by_arrival_delay(
        _clicks(spark, tables_dir, ["day", "course_id", "event_time"], ["record_ts"])
    )


def top_courses_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most clicked courses of each log day."""
    return ck.top_courses_per_day(daily_course_clicks(spark, tables_dir))


def top_referrer_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five referring hosts bringing the most clicks on each log day."""
    return ck.top_referrer_hosts(_clicks(spark, tables_dir, ["day", "course_id", "referrer"]))


def top_client_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten client addresses with the most clicks per log day, with their share."""
    return ck.top_client_ips(_clicks(spark, tables_dir, ["day", "ip"]))


def approx_ip_click_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log day: addresses, approximate median and p99 clicks per address."""
    return ck.approx_ip_click_quantiles(_clicks(spark, tables_dir, ["day", "ip"]))


def unknown_course_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks on course ids the catalog does not list, with first and last day."""
    return ck.unknown_course_clicks(
        _clicks(spark, tables_dir, ["day", "course_id"]), _catalog(spark, tables_dir)
    )


def attach_course_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily course clicks with the catalog course name."""
    return rp.attach_course_names(
        daily_course_clicks(spark, tables_dir), _catalog(spark, tables_dir)
    )


def click_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's percentage of its day's clicks."""
    return rp.click_shares(daily_course_clicks(spark, tables_dir))


def publish_kafka(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines the publisher sends to the topic: one per distinct record."""
    distinct = al.dedupe_positions(_records(spark, tables_dir).select(*al.POSITION, "value"))
    return topic_payload(distinct).select("value")


def topic_batch_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per 5-second arrival interval, every interval in range, 0 when empty."""
    distinct = al.dedupe_positions(_records(spark, tables_dir).select(*al.POSITION, "record_ts"))
    step = 5
    per_interval = distinct.groupBy(
        (F.floor(F.unix_seconds("record_ts") / step) * step).alias("start_s")
    ).agg(F.count(F.lit(1)).alias("record_count"))
    dense = ts.dense_sequence_counts(spark, per_interval, "start_s", "record_count", step)
    return dense.select(
        F.timestamp_seconds("start_s").alias("batch_start"), "record_count"
    )


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per arrival day and reason, for a data-quality dashboard."""
    rejects = al.dedupe_positions(
        al.with_parsed_fields(_records(spark, tables_dir))
        .filter(F.col("reject_reason").isNotNull())
        .select(*al.POSITION, "record_ts", "reject_reason")
    )
    return rejects.groupBy(
        utc_day("record_ts").alias("arrival_day"), "reject_reason"
    ).agg(F.count(F.lit(1)).alias("records"))


def redelivery_rate_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows received, distinct positions and redelivered share."""
    per_position = _records(spark, tables_dir).groupBy(*al.POSITION).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return (
        per_position.groupBy("topic", "kafka_partition")
        .agg(
            F.sum("copies").alias("rows_received"),
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("copies") > 1, 1)).alias("redelivered_records"),
        )
        .withColumn("redelivered_share", F.col("redelivered_records") / F.col("records"))
    )


def course_clicks_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks per log day and catalog category; unlisted courses form their own group."""
    return rp.clicks_by_category(daily_course_clicks(spark, tables_dir), _catalog(spark, tables_dir))


def keyword_clicks_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per log day, referring host and search keyword."""
    return ck.keyword_clicks_by_host(_clicks(spark, tables_dir, ["day", "referrer"]))


def status_class_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course clicks per log day and HTTP status class."""
    return ck.status_class_by_day(_clicks(spark, tables_dir, ["day", "status_code"]))


def crawler_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each client address, to tell crawlers from people."""
    return ck.crawler_sessions(_clicks(spark, tables_dir, ["ip", "event_time", "course_id"]))


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many addresses first seen on a day come back on each later day."""
    return visitors.visitor_retention(_clicks(spark, tables_dir, ["ip", "day"]))


def referrer_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks credited to the host that brought the visitor, per log day and course."""
    clicks = _clicks(spark, tables_dir, ["ip", "event_time", "day", "course_id", "referrer"])
    return visitors.referrer_attribution(clicks.withColumn("host", referrer_host("referrer")).drop("referrer"))


def course_click_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's daily clicks against the seven days before, stored by kind of alert.

    Who watches for spikes and drops reads only their partitions.
    """
    path = fresh_dir(spark, "course-click-alerts")
    judged = alerts.course_click_alerts(daily_course_clicks(spark, tables_dir))
    judged.write.partitionBy("alert").parquet(path)
    return spark.read.schema(judged.schema).parquet(path)


def related_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each listed course, the five whose same-day visitors overlap most with its own."""
    return visitors.related_courses(_clicks(spark, tables_dir, ["ip", "day", "course_id"]), _catalog(spark, tables_dir))


def course_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of each day's visitors go from the course list to a course and on to a lesson."""
    return visitors.course_funnel(al.page_views(_records(spark, tables_dir)))


def crawler_free_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each course's daily clicks with and without those of crawlers.

    The clicks are parsed once and stored, as are the crawlers' addresses, which
    other reports can leave out as well.
    """
    base = fresh_dir(spark, "crawlers")
    clicks = _clicks(spark, tables_dir, ["ip", "event_time", "day", "course_id"])
    clicks.write.parquet(f"{base}/clicks")
    clicks = spark.read.schema(clicks.schema).parquet(f"{base}/clicks")
    visitors.crawler_addresses(clicks).write.parquet(f"{base}/addresses")
    return visitors.crawler_free_clicks(clicks, spark.read.schema("ip string").parquet(f"{base}/addresses"))


def pseudonymized_log(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """The access log with pseudonyms instead of client addresses, written as a table.

    Without a ``secret`` each run makes up its own, so that its pseudonyms match
    no other run's.
    """
    path = fresh_dir(spark, "pseudonymized-log")
    masked = al.pseudonymized_log(_records(spark, tables_dir), secret or secrets.token_hex(32))
    masked.write.parquet(path)
    return spark.read.schema(masked.schema).parquet(path)
