"""What client addresses do over time: returning visitors and the hosts that brought them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.logfields import day_date
from logtide.operators.access_log import POSITION
from logtide.operators.clicks import crawler_sessions


def visitor_retention(clicks: DataFrame) -> DataFrame:
    """How many addresses first seen on a day have clicks again on each later day.

    ``clicks`` has ip and day.  Repeated clicks are dropped first, so a busy
    address is one row per day.  Days on which no address of a cohort returns
    have no row.
    """
    visits = clicks.select("ip", day_date("day").alias("date")).distinct()
    seen = visits.withColumn("cohort", F.min("date").over(Window.partitionBy("ip")))
    counts = seen.groupBy("cohort", F.datediff("date", "cohort").alias("days_later")).agg(F.count("*").alias("visitors"))
    size = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyyMMdd").alias("cohort_day"),
        "days_later",
        "cohort_size",
        "visitors",
        (F.col("visitors") / F.col("cohort_size")).alias("retained_share"),
    )


def referrer_attribution(clicks: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Clicks per day, host and course, also those that followed a host's landing click.

    ``clicks`` has the position, ip, event_time, day, course_id and host (null if
    none).  A click without a host belongs to the host of the latest earlier
    click in its session that has one, or to nobody.

    Clicks are ordered within each address and minute only.  What a minute takes
    over from earlier ones comes from one summary row per address and minute, so
    the clicks of a busy address are spread over many tasks.
    """
    timed = clicks.withColumn("minute", F.date_trunc("minute", "event_time"))
    place = F.struct("event_time", *POSITION)
    minutes = timed.groupBy("ip", "minute").agg(
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.max_by("host", F.when(F.col("host").isNotNull(), place)).alias("last_host"),
    )
    order = Window.partitionBy("ip").orderBy("minute")
    pause = F.col("first") > F.lag("last").over(order) + F.expr(f"interval {gap_minutes} minutes")
    sessions = minutes.withColumn("session", F.sum(F.coalesce(pause, F.lit(True)).cast("int")).over(order))
    before = Window.partitionBy("ip", "session").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    brought = sessions.select("ip", "minute", F.last("last_host", ignorenulls=True).over(before).alias("brought_by"))

    so_far = Window.partitionBy("ip", "minute").orderBy("event_time", *POSITION).rowsBetween(Window.unboundedPreceding, 0)
    near = timed.withColumn("near_host", F.last("host", ignorenulls=True).over(so_far))
    credited = near.join(brought, ["ip", "minute"]).select(
        "day", F.coalesce("near_host", "brought_by").alias("host"), "course_id", F.col("host").isNotNull().alias("landed")
    )
    return credited.where("host is not null").groupBy("day", "host", "course_id").agg(
        F.count_if("landed").alias("landing_clicks"), F.count_if(~F.col("landed")).alias("followup_clicks")
    )


def related_courses(clicks: DataFrame, catalog: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` courses whose visits overlap most with those of each listed course.

    ``clicks`` has ip, day and course_id; a visit is an address on a day.  The
    similarity of two courses is the share of visits to both among visits to either.
    Each visit comes down to its set of listed courses, and equal sets are counted
    before pairs are formed, so a crawler that opens every page adds to one row.
    """
    names = catalog.select("course_id", "course_name")
    listed = clicks.select("ip", "day", "course_id").join(names, "course_id", "left_semi")
    visits = listed.groupBy("ip", "day").agg(F.sort_array(F.collect_set("course_id")).alias("courses"))
    sets = visits.groupBy("courses").agg(F.count("*").alias("visits"))
    one = sets.select("courses", "visits", F.explode("courses").alias("course_id"))
    pairs = one.select("course_id", F.explode("courses").alias("related_course_id"), "visits").groupBy("course_id", "related_course_id")
    shared = pairs.agg(F.sum("visits").alias("shared_visits"))
    # a course shares all its visits with itself
    own = shared.where("course_id = related_course_id")
    sizes = {end: own.select(F.col("course_id").alias(end), F.col("shared_visits").alias(f"{end}_visits")) for end in ("course_id", "related_course_id")}
    either = F.col("course_id_visits") + F.col("related_course_id_visits") - F.col("shared_visits")
    judged = shared.where("course_id <> related_course_id").join(sizes["course_id"], "course_id").join(sizes["related_course_id"], "related_course_id")
    order = Window.partitionBy("course_id").orderBy(F.desc("similarity"), "related_course_id")
    ranked = judged.withColumn("similarity", F.col("shared_visits") / either).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    related = names.select(F.col("course_id").alias("related_course_id"), F.col("course_name").alias("related_name"))
    return ranked.join(related, "related_course_id").select("course_id", "rank", "related_course_id", "related_name", "shared_visits", "similarity")


def course_funnel(views: DataFrame) -> DataFrame:
    """Per day: visits with a list view, those that went on to a course, and then to a lesson.

    ``views`` has ip, day, event_time and step (``list``, ``course`` or ``lesson``).
    Views of the same step and second count once, which bounds what is ordered
    for the busiest address.
    """
    visit = Window.partitionBy("ip", "day")
    steps = views.select("ip", "day", "event_time", "step").distinct()
    started = steps.withColumn("listed", F.min(F.when(F.col("step") == "list", F.col("event_time"))).over(visit))
    on_course = (F.col("step") == "course") & (F.col("event_time") >= F.col("listed"))
    opened = started.withColumn("opened", F.min(F.when(on_course, F.col("event_time"))).over(visit))
    learnt = (F.col("step") == "lesson") & (F.col("event_time") >= F.col("opened"))
    visits = opened.where("listed is not null").groupBy("ip", "day").agg(F.max("opened").alias("opened"), F.max(learnt).alias("learnt"))
    return visits.groupBy("day").agg(
        F.count("*").alias("list_visits"), F.count("opened").alias("course_visits"), F.count_if("learnt").alias("lesson_visits")
    ).withColumn("completion", F.col("lesson_visits") / F.col("list_visits"))


def crawler_addresses(clicks: DataFrame, min_courses: int = 10) -> DataFrame:
    """Addresses (column ip) with a session that covers ``min_courses`` or more courses."""
    return crawler_sessions(clicks).where(F.col("courses") >= min_courses).select("ip").distinct()


def crawler_free_clicks(clicks: DataFrame, crawlers: DataFrame) -> DataFrame:
    """Clicks per day and course, split into those of ``crawlers`` and of people.

    Clicks are counted per address before the addresses are joined.
    """
    counts = clicks.groupBy("ip", "day", "course_id").agg(F.count("*").alias("clicks"))
    marked = counts.join(crawlers.select("ip", F.lit(True).alias("crawls")), "ip", "left")
    by_crawlers = F.sum(F.when(F.col("crawls"), F.col("clicks")).otherwise(0))
    return marked.groupBy("day", "course_id").agg(
        F.sum("clicks").alias("click_count"), by_crawlers.alias("crawler_clicks"), (F.sum("clicks") - by_crawlers).alias("human_clicks")
    )
