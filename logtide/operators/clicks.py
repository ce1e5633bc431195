"""Aggregates over cleaned course clicks.

All are hash aggregates with a partial (map-side) phase, so a hot course or a
crawler address is combined inside each task before the shuffle.  Days are
the log line's own day however late the record arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.logfields import referrer_host, search_keyword
from logtide.operators.access_log import referred_clicks


def daily_course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, course_id), whatever the status."""
    return clicks.groupBy("day", "course_id").agg(F.count(F.lit(1)).alias("click_count"))


def daily_referrer_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, host, course_id) for clicks with a referring host."""
    return (
        referred_clicks(clicks)
        .groupBy("day", "host", "course_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def daily_unique_visitors(clicks: DataFrame) -> DataFrame:
    """Distinct client addresses and clicks per (day, course_id)."""
    per_ip = clicks.groupBy("day", "course_id", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("day", "course_id").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("n").alias("clicks")
    )


def approx_daily_unique_visitors(clicks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct addresses per (day, course_id).

    Uses Apache DataSketches HLL sketches: a small group keeps an exact list
    of 26-bit hash coupons and only a large one switches to 2^k registers
    (relative error about 1.04 / 2^(k/2), 0.8% for k = 14).  Partial sketches
    are merged map-side, so the shuffle carries one compact sketch per group
    and task, and sketches can later be unioned across days.
    """
    # sketches skip empty text, so the address is hashed first
    sketch = F.hll_sketch_agg(F.when(F.col("ip").isNotNull(), F.xxhash64("ip")), lg_config_k)
    return clicks.groupBy("day", "course_id").agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("visitors_estimate")
    )


def hourly_course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, hour, course_id); hour is the UTC hour of the log time."""
    hour = F.substring("compact_time", 9, 2).cast("int")
    return clicks.groupBy("day", hour.alias("hour"), "course_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def minute_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per (minute of log time, course_id)."""
    return clicks.groupBy(
        F.date_trunc("minute", "event_time").alias("minute_start"), "course_id"
    ).agg(F.count(F.lit(1)).alias("click_count"))


def arrival_batch_clicks(clicks: DataFrame, batch_seconds: int = 60) -> DataFrame:
    """Clicks per (arrival batch, day, course_id).

    ``clicks`` must carry ``record_ts``; a batch is the epoch-aligned interval
    of ``batch_seconds`` holding it.  These are the increments each batch of
    the streaming counter job writes.
    """
    start = F.window("record_ts", f"{batch_seconds} seconds").start
    return clicks.groupBy(start.alias("batch_start"), "day", "course_id").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def status_code_breakdown(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, course_id, status_code)."""
    return clicks.groupBy("day", "course_id", "status_code").agg(
        F.count(F.lit(1)).alias("click_count")
    )


def status_class_by_day(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, status class): '2xx', '3xx', '4xx', '5xx' or 'other'."""
    code = F.col("status_code")
    klass = (
        F.when(code.between(200, 299), F.lit("2xx"))
        .when(code.between(300, 399), F.lit("3xx"))
        .when(code.between(400, 499), F.lit("4xx"))
        .when(code.between(500, 599), F.lit("5xx"))
        .otherwise(F.lit("other"))
    )
    return clicks.groupBy("day", klass.alias("status_class")).agg(
        F.count(F.lit(1)).alias("click_count")
    )


def error_rate_by_course(clicks: DataFrame) -> DataFrame:
    """Share of each course's clicks with a 5xx status, over the whole log."""
    is_error = F.col("status_code").between(500, 599)
    return (
        clicks.groupBy("course_id")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count(F.when(is_error, 1)).alias("error_clicks"),
        )
        .withColumn("error_rate", F.col("error_clicks") / F.col("clicks"))
    )


def referred_share_by_course(clicks: DataFrame) -> DataFrame:
    """Per (day, course_id): clicks, clicks with a referring host, and share."""
    has_host = referrer_host(F.col("referrer")).isNotNull()
    return (
        clicks.groupBy("day", "course_id")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count(F.when(has_host, 1)).alias("referred"),
        )
        .withColumn("referred_share", F.col("referred") / F.col("clicks"))
    )


def search_keyword_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, search keyword taken from the referrer)."""
    return (
        clicks.select("day", search_keyword(F.col("referrer")).alias("keyword"))
        .filter(F.col("keyword").isNotNull())
        .groupBy("day", "keyword")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def keyword_clicks_by_host(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, referring host, search keyword): which engines bring which searches."""
    return (
        clicks.select(
            "day",
            referrer_host(F.col("referrer")).alias("host"),
            search_keyword(F.col("referrer")).alias("keyword"),
        )
        .filter(F.col("host").isNotNull() & F.col("keyword").isNotNull())
        .groupBy("day", "host", "keyword")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def late_click_profile(clicks: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per day: clicks, clicks arriving more than an hour late, largest lateness.

    ``clicks`` must carry ``record_ts``.  Lateness is arrival minus log time
    in seconds and may be negative.
    """
    lateness = (F.unix_micros("record_ts") - F.unix_micros("event_time")) / 1e6
    return (
        clicks.select("day", lateness.alias("lateness"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("clicks"),
            F.count(F.when(F.col("lateness") > late_after_s, 1)).alias("late_clicks"),
            F.max("lateness").cast("double").alias("max_lateness_s"),
        )
    )


def course_traffic_by_arrival_delay(clicks: DataFrame, on_time_s: int = 60) -> DataFrame:
    """Clicks per (day, course_id, class) with class on_time, late or after_day.

    ``clicks`` must carry ``record_ts``.  on_time: arrived at most 60 s after
    the log time; late: later but on the same UTC day; after_day: on a later
    UTC day.
    """
    delay_us = F.unix_micros("record_ts") - F.unix_micros("event_time")
    arrival_day = F.floor(F.unix_seconds("record_ts") / 86400)
    log_day = F.floor(F.unix_seconds("event_time") / 86400)
    klass = (
        F.when(delay_us <= on_time_s * 1_000_000, F.lit("on_time"))
        .when(arrival_day == log_day, F.lit("late"))
        .when(arrival_day > log_day, F.lit("after_day"))
    )
    return clicks.groupBy("day", "course_id", klass.alias("class")).agg(
        F.count(F.lit(1)).alias("click_count")
    )


def _top_n(df: DataFrame, part: str, order: list, n: int) -> DataFrame:
    """Rows ranked 1..n within each ``part``.

    ``row_number() <= n`` lets Spark insert a partial per-task group limit
    before the shuffle, so each day sends at most n rows per task.
    """
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def top_courses_per_day(daily: DataFrame, n: int = 3) -> DataFrame:
    """The n most clicked courses of each day; ties go to the smaller id."""
    ranked = _top_n(daily, "day", [F.desc("click_count"), F.asc("course_id")], n)
    return ranked.select("day", "rank", "course_id", "click_count")


def top_referrer_hosts(clicks: DataFrame, n: int = 5) -> DataFrame:
    """The n hosts bringing the most course clicks each day; ties by host."""
    per_host = (
        referred_clicks(clicks)
        .groupBy("day", "host")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )
    ranked = _top_n(per_host, "day", [F.desc("click_count"), F.asc("host")], n)
    return ranked.select("day", "rank", "host", "click_count")


def top_client_ips(clicks: DataFrame, n: int = 10) -> DataFrame:
    """The n addresses with the most clicks each day, with their day share."""
    per_ip = clicks.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("click_count"))
    per_day = clicks.groupBy("day").agg(F.count(F.lit(1)).alias("day_clicks"))
    ranked = _top_n(per_ip, "day", [F.desc("click_count"), F.asc("ip")], n)
    return ranked.join(per_day, "day").select(
        "day",
        "rank",
        "ip",
        "click_count",
        (F.col("click_count") / F.col("day_clicks")).alias("share"),
    )


def approx_ip_click_quantiles(clicks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: distinct addresses and approximate median / p99 clicks per address.

    ``percentile_approx`` keeps mergeable quantile summaries, so no day's
    addresses are gathered into one task; rank error is at most n / accuracy.
    """
    per_ip = clicks.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("day").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.percentile_approx("n", 0.5, accuracy).alias("median_clicks"),
        F.percentile_approx("n", 0.99, accuracy).alias("p99_clicks"),
    )


def unknown_course_clicks(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Clicks on course ids without a catalog row, with first and last day.

    Aggregating first leaves one row per course id, so the anti join against
    the catalog is between two small inputs.
    """
    per_course = clicks.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    listed = catalog.select("course_id")
    return per_course.join(listed, "course_id", "left_anti")


def crawler_sessions(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Clicks of one address grouped into sessions.

    A click more than ``gap_minutes`` after the address's previous one starts a
    new session.  Clicks are first summed up per address, minute and course, which
    cannot split a session, so even the busiest address gives few rows to order,
    and no row ever holds a whole session.
    """
    minutes = clicks.groupBy("ip", F.date_trunc("minute", "event_time").alias("minute"), "course_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"), F.count("*").alias("clicks")
    )
    order = Window.partitionBy("ip").orderBy("minute", "first", "course_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    pause = F.col("first") > F.max("last").over(before) + F.expr(f"interval {gap_minutes} minutes")
    opened = minutes.withColumn("opens", F.coalesce(pause, F.lit(True)).cast("int"))
    session = F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))
    spans = [F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks")]
    courses = opened.withColumn("session", session).groupBy("ip", "session", "course_id").agg(*spans)
    return courses.groupBy("ip", "session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("clicks").alias("clicks"),
        F.count("*").alias("courses"),
    ).drop("session")
