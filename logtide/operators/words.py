"""Word counting over text messages.

Messages are ``text_events`` rows: ``event_id`` (copies of an id are
identical redeliveries), ``batch_id`` (arrival micro-batch), ``sent_ts``,
``channel`` and binary ``body``.  Each channel has its own way from body to
text: socket and file input is cut into lines, topic values are taken as
they are, and collector bodies are trimmed like Java's ``String.trim``.

Counting is ``explode`` + ``groupBy().count()``: a partial aggregate in every
task folds the hot words before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions.text import decode_utf8, split_lines, split_tokens, trim_control
from logtide.operators.spread import spread_rows

# How the text of each channel is turned into lines before tokenising.
LINE_MODES = ("whole", "lines", "trimmed")
# Events that a task dedupes and whose words it counts.
TASK_EVENTS = 200_000


def distinct_events(events: DataFrame, columns: list[str]) -> DataFrame:
    """One row per event_id, keeping ``columns``.

    Copies of an event are identical rows, so ``distinct`` over the narrow
    projection is the dedupe.  Few events have copies, so rows are dealt by id
    before it, to tasks of at most about TASK_EVENTS.
    """
    cols = ["event_id", *[c for c in columns if c != "event_id"]]
    return spread_rows(events.select(*cols), ["event_id"], TASK_EVENTS).distinct()


def decode_payloads(events: DataFrame) -> DataFrame:
    """Decoded text of each distinct event, plus its control-trimmed form."""
    distinct = distinct_events(events, ["batch_id", "channel", "body"])
    line = decode_utf8("body")
    return distinct.select(
        "event_id",
        "batch_id",
        "channel",
        line.alias("line"),
        trim_control(line).alias("trimmed"),
    )


def lines_of(events: DataFrame, mode: str = "whole", keep: list[str] | None = None) -> DataFrame:
    """Text lines (column ``value``) of events with a body, without dedupe.

    ``mode`` is ``whole`` (the decoded body is one line), ``lines`` (cut at
    line terminators) or ``trimmed`` (the body trimmed of U+0000..U+0020).
    Streams use this after their own cross-batch dedupe.
    """
    if mode not in LINE_MODES:
        raise ValueError(f"mode must be one of {LINE_MODES}")
    keep = keep or []
    present = events.filter(F.col("body").isNotNull())
    text = decode_utf8("body")
    if mode == "trimmed":
        text = trim_control(text)
    if mode == "lines":
        return present.select(*keep, F.explode(split_lines(text)).alias("value"))
    return present.select(*keep, text.alias("value"))


def message_lines(events: DataFrame, mode: str = "whole", keep: list[str] | None = None) -> DataFrame:
    """Text lines of distinct events with a body (see :func:`lines_of`)."""
    keep = ["batch_id"] if keep is None else keep
    return lines_of(distinct_events(events, [*keep, "body"]), mode, keep)


def explode_words(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per space-separated token of ``value``, with its position."""
    keep = keep or []
    return lines.select(*keep, F.posexplode(split_tokens("value")).alias("position", "word"))


def tokens(
    lines: DataFrame, keep: list[str] | None = None, drop_trailing_empty: bool = False
) -> DataFrame:
    """One row per token of ``value`` (column ``word``).

    ``drop_trailing_empty`` drops trailing empty tokens (Java-style split).
    """
    keep = keep or []
    toks = split_tokens("value", drop_trailing_empty)
    return lines.select(*keep, F.explode(toks).alias("word"))


def count_words(words: DataFrame, keys: list[str] | None = None, name: str = "word_count") -> DataFrame:
    """Occurrences per (keys..., word)."""
    keys = keys or []
    return words.groupBy(*keys, "word").agg(F.count(F.lit(1)).alias(name))


def word_counts(
    events: DataFrame, mode: str = "whole", drop_trailing_empty: bool = False
) -> DataFrame:
    """Per-batch word counts: one row per (batch_id, word) of the batch."""
    toks = tokens(message_lines(events, mode), ["batch_id"], drop_trailing_empty)
    return count_words(toks, ["batch_id"])


def word_count_totals(events: DataFrame) -> DataFrame:
    """Word counts over all events."""
    return count_words(tokens(message_lines(events, "whole", keep=[])))


def approx_top_words(totals: DataFrame, n: int = 20) -> DataFrame:
    """The n most frequent words with their counts.

    Counts are exact (partial aggregation makes them cheap) and the top n is
    a per-task top-n followed by one small merge, so the estimate carries no
    error at all.
    """
    return totals.orderBy(F.desc("word_count"), F.asc("word")).limit(n).select(
        "word", F.col("word_count").cast("double").alias("count_estimate")
    )


def listed_words(blocklist: DataFrame, list_name: str = "words") -> DataFrame:
    """Distinct non-null entries of one list, as column ``word``."""
    return (
        blocklist.filter((F.col("list_name") == list_name) & F.col("entry").isNotNull())
        .select(F.col("entry").alias("word"))
        .distinct()
    )


def drop_listed_words(counts: DataFrame, listed: DataFrame) -> DataFrame:
    """Counts without the listed words (exact match; '' matches empty tokens)."""
    return counts.join(listed, "word", "left_anti")


def flagged_word_counts(lines: DataFrame, listed: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Occurrences per batch and word, with ``listed`` true for listed words.

    Words are counted before the list is joined, so a frequent word is joined
    once per batch.  Lines with a null ``value`` count as the word null, so every
    batch has a row.
    """
    toks = lines.select(batch_col, F.explode_outer(split_tokens("value")).alias("word"))
    found = count_words(toks, [batch_col]).join(listed.withColumn("listed", F.lit(True)), "word", "left")
    return found.withColumn("listed", F.coalesce("listed", F.lit(False)))


def token_tally(flagged: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Kept and dropped token occurrences per batch of :func:`flagged_word_counts`."""
    kept = F.col("word").isNotNull() & ~F.col("listed")
    return flagged.groupBy(batch_col).agg(
        F.sum(F.when(kept, F.col("word_count")).otherwise(0)).alias("kept_tokens"),
        F.sum(F.when(F.col("listed"), F.col("word_count")).otherwise(0)).alias("dropped_tokens"),
    )


def filtered_token_tally(events: DataFrame, listed: DataFrame) -> DataFrame:
    """Per batch_id present: kept and dropped token occurrences.

    Every batch of ``events`` has a row, also one whose bodies are all null.
    """
    lines = distinct_events(events, ["batch_id", "body"]).select("batch_id", decode_utf8("body").alias("value"))
    return token_tally(flagged_word_counts(lines, listed))


def trending_words(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words of each hour that rose most against the 24 hours before.

    A message counts once for each of its words, in the hour in which it was sent.
    The expected number of messages is the word's share in the 24 hours before,
    applied to the hour's messages.  Ranks compare whole numbers, so rounding
    plays no part.
    """
    hour = F.floor(F.unix_seconds("sent_ts") / 3600).alias("hour")
    sent = distinct_events(events, ["sent_ts", "body"]).where("body is not null").select(hour, "body")
    words = sent.select("hour", F.explode(F.array_distinct(split_tokens(decode_utf8("body")))).alias("word"))
    day_before = lambda window: window.orderBy("hour").rangeBetween(-24, -1)
    # one row per hour is few enough for one task
    hours = sent.groupBy("hour").agg(F.count("*").alias("hour_messages"))
    hours = hours.withColumn("day_messages", F.sum("hour_messages").over(day_before(Window.partitionBy())))
    counts = words.groupBy("hour", "word").agg(F.count("*").alias("messages"))
    known = counts.withColumn("earlier", F.coalesce(F.sum("messages").over(day_before(Window.partitionBy("word"))), F.lit(0)))
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    rise = whole("messages") * whole("day_messages") - whole("earlier") * whole("hour_messages")
    rising = known.join(hours.where("day_messages > 0"), "hour").withColumn("rise", rise).where("rise > 0")
    order = Window.partitionBy("hour").orderBy(F.desc("rise"), "word")
    return rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"), "rank", "word", "messages",
        (F.col("earlier") * F.col("hour_messages") / F.col("day_messages")).alias("expected"),
    )
