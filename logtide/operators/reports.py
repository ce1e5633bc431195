"""Dashboard reports: course names, shares and JSON records.

The course catalog is a small dimension; its join is left to Spark, which
broadcasts it when its measured size is under the broadcast threshold and
shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.rowkeys import row_key_course_id, row_key_day, row_key_host
from logtide.operators.counters import COURSE_TABLE, REFERRER_TABLE


def attach_course_names(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily course counts with the catalog name (null when unlisted)."""
    names = catalog.select("course_id", "course_name")
    return daily.join(names, "course_id", "left").select(
        "day", "course_id", "course_name", "click_count"
    )


def click_shares(daily: DataFrame) -> DataFrame:
    """Each course's percentage of its day's clicks.

    Day totals are a separate aggregate joined back, rather than a window over
    the day, so no day's rows need to sit in one task.
    """
    totals = daily.groupBy("day").agg(F.sum("click_count").alias("day_total"))
    return daily.join(totals, "day").select(
        "day",
        "course_id",
        "click_count",
        (F.lit(100.0) * F.col("click_count") / F.col("day_total")).alias("share_pct"),
    )


def course_click_report(totals: DataFrame, catalog: DataFrame, day: str) -> DataFrame:
    """One day's course counter totals as (course_id, name, value).

    Keys whose last part is not an integer are left out.  Unknown courses keep
    their own row with a null name.
    """
    rows = totals.filter(
        (F.col("counter_table") == COURSE_TABLE)
        & F.col("row_key").startswith(day + "_")
    ).select(
        row_key_course_id("row_key").alias("course_id"),
        F.col("click_count").alias("value"),
    ).filter(F.col("course_id").isNotNull())
    names = catalog.select("course_id", F.col("course_name").alias("name"))
    return rows.join(names, "course_id", "left").select("course_id", "name", "value")


def referrer_click_report(
    totals: DataFrame, catalog: DataFrame, day: str
) -> DataFrame:
    """One day's referrer counter totals split into host and course, with names."""
    rows = totals.filter(
        (F.col("counter_table") == REFERRER_TABLE)
        & F.col("row_key").startswith(day + "_")
    ).select(
        "row_key",
        row_key_host("row_key").alias("host"),
        row_key_course_id("row_key").alias("course_id"),
        F.col("click_count").alias("value"),
    ).filter(F.col("course_id").isNotNull())
    names = catalog.select("course_id", F.col("course_name").alias("name"))
    return rows.join(names, "course_id", "left").select(
        "row_key", "host", "course_id", "name", "value"
    )


def report_json(report: DataFrame) -> DataFrame:
    """``{"name":...,"value":...}`` per course; a null name is written as null."""
    doc = F.to_json(F.struct("name", "value"), {"ignoreNullFields": "false"})
    return report.select("course_id", doc.alias("json"))


def write_json_lines(docs: DataFrame, path: str) -> None:
    """Write one JSON document per line to a new folder."""
    docs.select("json").write.text(path)


def preview_rows(counts: DataFrame, part: str, order: str, n: int = 10) -> DataFrame:
    """First n rows of each ``part`` in ascending binary order of ``order``."""
    w = Window.partitionBy(part).orderBy(F.asc(order))
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)


def clicks_by_category(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Daily clicks rolled up by catalog category.

    Courses missing from the catalog form the group ``listed = false``;
    listed courses without a category keep a null category.  The daily
    counts are aggregated already, so the catalog join sees one row per
    (day, course).
    """
    cats = catalog.select("course_id", "category", F.lit(True).alias("listed"))
    joined = daily.join(cats, "course_id", "left")
    return joined.groupBy(
        "day", "category", F.coalesce("listed", F.lit(False)).alias("listed")
    ).agg(
        F.sum("click_count").alias("click_count"),
        F.count(F.lit(1)).alias("courses"),
    )


def outdated_reports(totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Course reports of the days on which some total differs from the published one.

    ``totals`` has counter_table, row_key, compacted_count (what was published last)
    and click_count (what is right now).  All keys of such a day have a row, with
    their share of the day's clicks in percent.
    """
    keyed = totals.where((F.col("counter_table") == COURSE_TABLE) & F.col("row_key").contains("_")).select(
        "row_key",
        row_key_day("row_key").alias("day"),
        row_key_course_id("row_key").alias("course_id"),
        F.col("compacted_count").alias("published_value"),
        F.col("click_count").alias("value"),
    ).where("course_id is not null")
    days = keyed.groupBy("day").agg(F.sum("value").alias("day_value"), F.max(F.col("value") != F.col("published_value")).alias("outdated"))
    names = catalog.select("course_id", F.col("course_name").alias("name"))
    share = F.when(F.col("day_value") != 0, 100.0 * F.col("value") / F.col("day_value"))
    return keyed.join(days.where("outdated"), "day").join(names, "course_id", "left").select(
        "row_key", "day", "course_id", "name", "published_value", "value", share.alias("share_pct")
    )
