"""Time and sequence helpers: windows, gap-filled counts and running totals."""

from __future__ import annotations

from math import gcd

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def interval_micros(spark: SparkSession, interval: str) -> int:
    """Length of an interval such as ``24 seconds`` in microseconds."""
    return spark.sql(f"SELECT unix_micros(timestamp'1970-01-01 00:00:00Z' + interval {interval})").first()[0]


def pane_length(spark: SparkSession, length: str, slide: str | None = None) -> str:
    """The longest interval that cuts all windows of a length and slide into whole panes."""
    shared = gcd(*(interval_micros(spark, i) for i in (length, slide or length)))
    return f"{shared} microseconds"


def pane_counts(words: DataFrame, ts_col: str, pane: str) -> DataFrame:
    """``pane_start, word, word_count``: occurrences per (epoch-aligned pane, word)."""
    counts = words.groupBy(F.window(ts_col, pane).alias("pane"), "word").agg(F.count(F.lit(1)).alias("word_count"))
    return counts.select(F.col("pane.start").alias("pane_start"), "word", "word_count")


def added_panes(panes: DataFrame, length: str, slide: str | None = None) -> DataFrame:
    """Counts per window from those of its panes; windows are [start, end).

    A word seldom stands in several panes of a window, so adding up before rows are
    dealt out would only fill the tasks' memory.
    """
    win = F.window("pane_start", length, slide) if slide else F.window("pane_start", length)
    tasks = int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = panes.select(win.alias("w"), "word", "word_count").repartition(tasks, "w", "word")
    sums = dealt.groupBy("w", "word").agg(F.sum("word_count").alias("word_count"))
    return sums.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "word_count")


def windowed_counts(words: DataFrame, ts_col: str, length: str, slide: str | None = None) -> DataFrame:
    """Occurrences per (epoch-aligned window, word).

    Words are counted per pane first, so an occurrence is not copied into each of
    its windows: only one row per pane and word is.
    """
    pane = pane_length(words.sparkSession, length, slide)
    return added_panes(pane_counts(words, ts_col, pane), length, slide)


def dense_sequence_counts(
    spark: SparkSession,
    counts: DataFrame,
    key: str,
    value: str,
    step: int = 1,
    range_of: DataFrame | None = None,
) -> DataFrame:
    """Counts for every step from the smallest to the largest key, 0 in gaps.

    The two bounds are taken from ``range_of`` if it is given: the rows that were
    counted, so that the counts need not be worked out twice.
    Only the two bounds reach the Spark driver; the full sequence is generated by
    ``spark.range`` across tasks and joined with the counts.
    """
    bounds = (counts if range_of is None else range_of).agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return counts.select(key, value).limit(0)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    seq = spark.range(lo, hi + 1, step).withColumnRenamed("id", key)
    return seq.join(counts.select(key, value), key, "left").select(
        key, F.coalesce(F.col(value), F.lit(0).cast("bigint")).alias(value)
    )


def running_total(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int = 4096,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` in ``order_col`` order.

    A window over the whole table would put every row in one task.  Instead,
    rows are cut into blocks of ``block_size`` consecutive order values; the
    block sums (few rows) get a prefix sum, and each block adds its offset to
    a prefix sum computed inside the block only.
    """
    block = F.floor(F.col(order_col) / block_size)
    with_block = df.withColumn("_block", block)
    block_sums = with_block.groupBy("_block").agg(F.sum(value_col).alias("_bsum"))
    offsets = block_sums.select(
        "_block",
        (
            F.sum("_bsum").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        ).alias("_offset"),
    )
    inner = Window.partitionBy("_block").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        with_block.withColumn("_inner", F.sum(value_col).over(inner))
        .join(offsets, "_block")
        .withColumn(out_col, (F.coalesce("_offset", F.lit(0)) + F.col("_inner")).cast("bigint"))
        .drop("_block", "_inner", "_offset")
    )
