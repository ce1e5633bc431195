"""Cleaning raw access-log records into typed course clicks.

A record is identified by its topic position ``(topic, kafka_partition,
record_offset)``; redelivered copies of a position are identical and count
once.  Parsing is a single narrow projection of built-in expressions.
Deduplication happens after the projection, so the shuffle carries only the
narrow parsed columns that later steps keep (Catalyst prunes the rest), not
the raw lines.

Every record is exactly one of: rejected (with the first failing check),
a click, or neither (a non-course page or course id 0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.logfields import (
    compact_time,
    log_time_utc,
    padded_time,
    referrer_host,
    split_keep_leading,
    strict_int,
)
from logtide.functions.pseudonyms import pseudonym
from logtide.operators.spread import spread_rows

POSITION = ["topic", "kafka_partition", "record_offset"]

# Whole records that a task dedupes.
TASK_RECORDS = 1_000_000

# Path prefix of course pages; no closing slash, so '/classes/5.html' counts.
COURSE_PREFIX = "/class"

# Reject reasons, in the order they are checked.
REJECT_REASONS = ["fields", "request", "course", "time", "status"]


def dedupe_positions(records: DataFrame) -> DataFrame:
    """One row per topic position.

    Copies of a position are identical rows, so ``distinct`` over a narrow
    projection that includes the position is the dedupe: a hash aggregate
    with a map-side phase, shuffling only the projected columns.
    """
    return records.distinct()


def redelivery_summary(records: DataFrame) -> DataFrame:
    """One row per position with its record and the number of copies."""
    return records.groupBy(*POSITION, "record_ts", "record_key", "value").agg(
        F.count(F.lit(1)).alias("copies")
    )


def _stage(df: DataFrame, **exprs: Column) -> DataFrame:
    """Append columns computed once per row.

    The one-element ``inline`` is an optimizer barrier: later filters and
    projections refer to the computed columns instead of Catalyst inlining
    (and re-evaluating) the split and regex chains in every place they are
    used.
    """
    fields = [e.alias(k) for k, e in exprs.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def _split_fields(records: DataFrame) -> DataFrame:
    with_array = records.withColumn("_fields", split_keep_leading(F.col("value"), "\t"))
    fields = F.col("_fields")
    return _stage(
        with_array,
        ip=F.get(fields, 0),
        log_time=F.get(fields, 1),
        request=F.get(fields, 2),
        status_text=F.get(fields, 3),
        referrer=F.get(fields, 4),
        n_fields=F.size(fields),
    ).drop("_fields")


def _with_url(df: DataFrame) -> DataFrame:
    """url: second space-separated token of the request."""
    return _stage(df, url=F.get(split_keep_leading(F.col("request"), " "), 1))


def _with_course_id(df: DataFrame) -> DataFrame:
    """course_id: third '/'-piece of the url up to its last '.', as strict INT."""
    with_piece = _stage(
        df,
        is_course_url=F.col("url").startswith(COURSE_PREFIX),
        course_piece=F.get(split_keep_leading(F.col("url"), "/"), 2),
    )
    piece = F.col("course_piece")
    with_text = _stage(
        with_piece,
        course_id_text=F.when(
            F.instr(piece, ".") > 0, F.regexp_extract(piece, r"(?s)\A(.*)\.", 1)
        ),
    )
    return _stage(with_text, course_id=strict_int(F.col("course_id_text")))


def with_parsed_fields(records: DataFrame) -> DataFrame:
    """Add the parsed fields of ``value`` plus ``reject_reason`` and ``is_click``.

    Added columns: ip, log_time, request, status_text, referrer, n_fields,
    url, is_course_url, course_piece, course_id, event_time, status_code,
    reject_reason, is_click.
    """
    parsed = _with_course_id(_with_url(_split_fields(records)))
    parsed = _stage(
        parsed,
        event_time=log_time_utc(F.col("log_time")),
        status_code=strict_int(F.col("status_text")),
    )
    reason = (
        F.when(F.col("value").isNull() | (F.col("n_fields") < 5), F.lit("fields"))
        .when(F.col("url").isNull(), F.lit("request"))
        .when(F.col("is_course_url") & F.col("course_id").isNull(), F.lit("course"))
        .when(F.col("event_time").isNull(), F.lit("time"))
        .when(F.col("status_code").isNull(), F.lit("status"))
    )
    return parsed.withColumn("reject_reason", reason).withColumn(
        "is_click",
        F.col("reject_reason").isNull()
        & F.col("is_course_url")
        & (F.col("course_id") != 0),
    )


CLICK_COLUMNS = [
    "ip",
    "event_time",
    "compact_time",
    "day",
    "course_id",
    "status_code",
    "referrer",
]


def click_rows(records: DataFrame) -> DataFrame:
    """Every click row, copies of a position included (no shuffle yet)."""
    return click_rows_from_parsed(with_parsed_fields(records))


def click_rows_from_parsed(parsed: DataFrame) -> DataFrame:
    """Click rows of an output of :func:`with_parsed_fields`."""
    parsed = parsed.filter("is_click")
    ct = compact_time(F.col("log_time"), F.col("event_time"))
    return parsed.withColumn("compact_time", ct).withColumn("day", F.substring(ct, 1, 8))


def narrow_parse(records: DataFrame) -> DataFrame:
    """Every record reduced to what the counter job keeps.

    Columns: the position, reject_reason, value (only for rejected records),
    is_click, and day, course_id and referrer (only for clicks).  Small
    enough to cache once per micro-batch and feed both the quarantine and
    the counters.
    """
    parsed = with_parsed_fields(records)
    ct = compact_time(F.col("log_time"), F.col("event_time"))
    is_click = F.col("is_click")
    return parsed.select(
        *POSITION,
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value"),
        is_click.alias("is_click"),
        F.when(is_click, F.substring(ct, 1, 8)).alias("day"),
        F.when(is_click, F.col("course_id")).alias("course_id"),
        F.when(is_click, F.col("referrer")).alias("referrer"),
    )


def parse_access_logs(
    records: DataFrame,
    columns: list[str] | None = None,
    extra: list[str] | None = None,
) -> DataFrame:
    """Typed course clicks: one row per distinct record that is a click.

    ``columns`` picks the click columns to keep (all by default) and ``extra``
    names input columns to carry, such as ``record_ts``.  Only the position
    and these columns are shuffled by the dedupe, so callers that need two
    columns do not ship whole log lines.  Malformed records are never
    returned; :func:`sorted_log` gives both from one parse.
    """
    keep = [*POSITION, *(columns or CLICK_COLUMNS), *(extra or [])]
    return dedupe_positions(click_rows(records).select(*keep))


def sorted_log(records: DataFrame) -> DataFrame:
    """Distinct clicks and rejects from one parse, told apart by ``outcome`` (``click`` or ``rejected``).

    Clicks have the click columns, rejects have ``value`` and ``reject_reason``, and
    the other columns are null.
    """
    parsed = with_parsed_fields(records).where("is_click or reject_reason is not null")
    ct = compact_time(F.col("log_time"), F.col("event_time"))
    staged = parsed.withColumn("compact_time", ct).withColumn("day", F.substring("compact_time", 1, 8))
    clicks = [F.when(F.col("is_click"), F.col(c)).alias(c) for c in CLICK_COLUMNS]
    line = F.when(F.col("reject_reason").isNotNull(), F.col("value")).alias("value")
    outcome = F.when(F.col("is_click"), "click").otherwise("rejected").alias("outcome")
    return dedupe_positions(staged.select(*POSITION, outcome, *clicks, line, "reject_reason"))


def access_log_rejects(records: DataFrame) -> DataFrame:
    """Quarantine rows: distinct records failing a check, with the first reason."""
    parsed = with_parsed_fields(records).filter(F.col("reject_reason").isNotNull())
    return dedupe_positions(parsed.select(*POSITION, "value", "reject_reason"))


def reprocess_rejects(rejects: DataFrame) -> DataFrame:
    """Rejected records parsed again after mending two known faults.

    Times get missing leading zeros, and spaces around the status go.  Has the
    columns of :func:`narrow_parse` and ``outcome``: ``click``, ``other_page``
    or ``rejected``.
    """
    mended = F.transform(
        F.split("value", "\t", -1),
        lambda field, i: F.when(i == 1, padded_time(field)).when(i == 3, F.trim(field)).otherwise(field),
    )
    parsed = narrow_parse(rejects.select(*POSITION, F.array_join(mended, "\t").alias("value")))
    outcome = F.when(F.col("is_click"), "click").when(F.col("reject_reason").isNull(), "other_page").otherwise("rejected")
    return parsed.withColumn("outcome", outcome)


def normalize_log_times(records: DataFrame) -> DataFrame:
    """Log time, UTC event time, epoch ms, compact time and day of each record.

    The four derived columns are null together when the time is not an exact,
    real ``yyyy-MM-dd HH:mm:ss``.
    """
    staged = _stage(
        records.filter(F.col("value").isNotNull()).select(*POSITION, "value"),
        log_time=F.get(split_keep_leading(F.col("value"), "\t"), 1),
    )
    staged = _stage(staged, event_time=log_time_utc(F.col("log_time")))
    ct = compact_time(F.col("log_time"), F.col("event_time"))
    out = staged.select(
        *POSITION,
        "log_time",
        "event_time",
        F.unix_millis("event_time").alias("event_ms"),
        ct.alias("compact_time"),
        F.substring(ct, 1, 8).alias("day"),
    )
    return dedupe_positions(out)


def course_clicks(records: DataFrame) -> DataFrame:
    """Records whose url is a course page with a valid non-zero course id.

    Only the request is checked here, not time, status or referrer.
    """
    staged = _split_fields(
        records.filter(F.col("value").isNotNull()).select(*POSITION, "value")
    )
    staged = _with_course_id(_with_url(staged))
    out = staged.filter(
        F.col("is_course_url") & (F.col("course_id") != 0)
    ).select(*POSITION, "url", "course_id")
    return dedupe_positions(out)


def referred_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks with a referring host: position, day, host and course id."""
    return clicks.select(
        *POSITION,
        "day",
        referrer_host(F.col("referrer")).alias("host"),
        "course_id",
    ).filter(F.col("host").isNotNull())


def page_views(records: DataFrame) -> DataFrame:
    """Accepted records of the three steps to a lesson: ip, day, event_time and step.

    The course list, a course page (any click) and a lesson page count; copies of
    a record are left in.
    """
    parsed = with_parsed_fields(records).where("reject_reason is null")
    step = (
        F.when(F.col("is_click"), "course")
        .when(F.substring_index("url", "?", 1) == "/course/list", "list")
        .when(F.col("url").startswith("/learn/"), "lesson")
    )
    ct = compact_time(F.col("log_time"), F.col("event_time"))
    return parsed.select("ip", F.substring(ct, 1, 8).alias("day"), "event_time", step.alias("step")).where("step is not null")


def pseudonymized_log(records: DataFrame, secret: str) -> DataFrame:
    """Distinct records with pseudonyms for the client address in the key and the line.

    The address is the line's text before its first tab; the rest stays as it is.
    Copies are dropped before addresses are replaced, since pseudonyms are several
    times as long.
    """
    address = F.substring_index("value", "\t", 1)
    rest = F.substr("value", F.length(address) + 1)
    line = F.concat(pseudonym(address, secret), rest)
    whole = records.select(*POSITION, "record_ts", "record_key", "value")
    return dedupe_positions(spread_rows(whole, POSITION, TASK_RECORDS)).select(
        *POSITION, "record_ts", pseudonym(F.col("record_key"), secret).alias("record_key"), line.alias("value")
    )
