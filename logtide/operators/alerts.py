"""Signs of trouble: unusual click numbers and log-forwarding agents that fell silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.logfields import day_date


def course_click_alerts(daily: DataFrame, days: int = 7) -> DataFrame:
    """Each course's clicks of a day against its average over the ``days`` before.

    ``daily`` has day, course_id and click_count; a missing day counts as 0.  More
    than twice the average is a ``spike``, less than half of it a ``drop``.  The
    first ``days`` calendar days of the log have no rows, as nothing precedes them.

    Every count is added to its own day and to the following ones that look back
    on it, so no course's history has to be put in order.
    """
    dated = daily.select(day_date("day").alias("date"), "course_id", "click_count")
    log = dated.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    later = dated.select("*", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("later"))
    own = F.col("later") == 0
    sums = later.groupBy(F.date_add("date", F.col("later")).alias("date"), "course_id").agg(
        F.sum(F.when(own, F.col("click_count")).otherwise(0)).alias("click_count"),
        F.sum(F.when(~own, F.col("click_count")).otherwise(0)).alias("earlier"),
    )
    judged = sums.where(
        (F.col("date") >= F.date_add(log.select("first").scalar(), days)) & (F.col("date") <= log.select("last").scalar())
    )
    alert = (
        F.when(F.col("click_count") * days > 2 * F.col("earlier"), "spike")
        .when(2 * days * F.col("click_count") < F.col("earlier"), "drop")
        .otherwise("normal")
    )
    return judged.select(
        F.date_format("date", "yyyyMMdd").alias("day"),
        "course_id",
        "click_count",
        (F.col("earlier") / days).alias("expected"),
        alert.alias("alert"),
    )


def agent_outages(events: DataFrame, silence_minutes: int = 30) -> DataFrame:
    """Periods longer than ``silence_minutes`` in which an agent sent nothing.

    ``events`` has agent and sent_ts.  An agent that is silent at the end of the
    log has a row without ``silent_until``.  Messages are first reduced to the
    first and last of every ``silence_minutes``, between which no such period
    fits, so a busy agent gives few rows to order.
    """
    seconds = silence_minutes * 60
    latest = F.unix_micros(events.agg(F.max("sent_ts")).scalar())
    span = F.floor(F.unix_seconds("sent_ts") / seconds)
    spans = events.where("agent is not null").groupBy("agent", span.alias("span")).agg(
        F.min("sent_ts").alias("first"), F.max("sent_ts").alias("silent_from")
    )
    following = F.lead("first").over(Window.partitionBy("agent").orderBy("span"))
    silences = spans.withColumn("silent_until", following)
    length = F.coalesce(F.unix_micros("silent_until"), latest) - F.unix_micros("silent_from")
    return silences.select("agent", "silent_from", "silent_until", (length / 1e6).alias("silence_s")).where(
        F.col("silence_s") > seconds
    )
