"""Word-count streaming jobs.

Each job takes a streaming DataFrame of words or lines, so the source (a
socket, a directory, a topic, landed collector events) is the caller's
choice.  Results go to Parquet folders through ``foreachBatch``, appended under
``<root>/attempt=<a>/batch=<id>/``: a replayed batch adds a newer attempt
that supersedes its earlier output on read (:func:`read_batches`), so
nothing is deleted and a replay changes no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.operators import timeseries as ts
from logtide.operators import words as wd
from logtide.sinks.levels import LevelledTable
from logtide.sinks.versioned import append_attempt, read_latest

DEFAULT_TRIGGER = {"processingTime": "4 seconds"}


def write_batch_output(df: DataFrame, root: str, batch_id: int) -> None:
    """Append one micro-batch's output as a new attempt of that batch."""
    append_attempt(df, root, {"batch": batch_id})


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every batch's latest output, with its micro-batch id in ``batch``."""
    return read_latest(spark, root)


def store_batch(root: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each batch's rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_output(batch, root, batch_id)

    return write


def _start(
    df: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_running_word_counts(
    words: DataFrame, output_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Count of each word since the start, kept in the state store.

    Keys never expire.  ``update`` mode emits, after every batch, the counts
    that changed; the state itself is checkpointed, so a restarted job
    carries on from the last committed batch.  :func:`stored_counts` gives all counts.
    """
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    return _start(counts, store_batch(output_root), checkpoint, "update", trigger)


def stored_counts(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The present count of every key of a counting job, read from the job's own state.

    Returns the job's grouping columns and ``word_count``.  The cost depends on the
    number of keys, not on how long the job has been running.
    """
    operators = spark.read.format("state-metadata").load(checkpoint).where("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", operators.first().operatorId).load(checkpoint)
    return state.select("key.*", F.col("value.count").alias("word_count"))


def summed_words(counts: DataFrame) -> DataFrame:
    """One row per word with the sum of its ``total``."""
    return counts.groupBy("word").agg(F.sum("total").alias("total"))


def start_fold_by_key(
    words: DataFrame, output_root: str, state_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Fold each word's new counts into its state; emit the changed states.

    ``words`` has ``batch_id`` and ``word``; batches must arrive in batch id
    order.  Only words present in a batch emit a row for it.  Every micro-batch
    counts its words first, so a frequent word is one row per batch id, and adds
    the counts of the micro-batches before it.  It leaves only its own counts in
    ``state_root``, where they are summed up level by level.  A replay reads the
    same counts and gives the same rows.
    """

    def handle(batch: DataFrame, number: int) -> None:
        state = LevelledTable(batch.sparkSession, state_root, summed_words)
        counts = wd.count_words(batch, ["batch_id"]).persist()
        try:
            earlier = state.read(number)
            so_far = Window.partitionBy("word").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
            running = F.sum("word_count").over(so_far)
            if earlier is None:
                folded = counts.withColumn("running_count", running)
            else:
                folded = counts.join(earlier, "word", "left").withColumn("running_count", running + F.coalesce("total", F.lit(0)))
            write_batch_output(folded.select("batch_id", "word", "running_count"), output_root, number)
            state.append(summed_words(counts.withColumnRenamed("word_count", "total")), number)
        finally:
            counts.unpersist()

    return _start(words.select("batch_id", "word"), handle, checkpoint, "append", trigger)


def start_window_counts(
    timed_words: DataFrame,
    ts_col: str,
    length: str,
    slide: str | None,
    output_root: str,
    checkpoint: str,
    watermark: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Word counts for epoch-aligned windows of ``ts_col``; read them with :func:`window_counts`.

    The job keeps and emits counts per pane, the part that windows share, so a row
    changes one count however many windows overlap.  Without a watermark no row is
    ever dropped for lateness, and the state is kept for good.  With one, rows are
    dropped once they are later than the watermark by more than a window's length.
    """
    spark = timed_words.sparkSession
    if watermark:
        late = ts.interval_micros(spark, watermark) + ts.interval_micros(spark, length)
        timed_words = timed_words.withWatermark(ts_col, f"{late} microseconds")
    counts = ts.pane_counts(timed_words, ts_col, ts.pane_length(spark, length, slide))
    return _start(counts, store_batch(output_root), checkpoint, "update", trigger)


def window_counts(spark: SparkSession, checkpoint: str, length: str, slide: str | None) -> DataFrame:
    """Present counts per window and word of a job started with the same length and slide."""
    panes = stored_counts(spark, checkpoint).select(F.col("window.start").alias("pane_start"), "word", "word_count")
    return ts.added_panes(panes, length, slide)


def print_batch(header: str = "Batch", num_rows: int = 20) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function printing a batch under a header line."""

    def show(batch: DataFrame, batch_id: int) -> None:
        print("-" * 43)
        print(f"{header}: {batch_id}")
        print("-" * 43)
        batch.show(num_rows, truncate=False)

    return show


def write_console(
    df: DataFrame, checkpoint: str, num_rows: int = 20, output_mode: str = "append",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Print each micro-batch with Spark's console sink (header per batch)."""
    return (
        df.writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", num_rows)
        .option("truncate", "false")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def per_batch_word_counts(lines: DataFrame, batch_col: str | None = None) -> DataFrame:
    """Word counts of a batch of lines (column ``value``), afresh per batch."""
    keys = [batch_col] if batch_col else []
    return wd.count_words(wd.tokens(lines, keys), keys)


def start_batch_word_counts(
    lines: DataFrame,
    checkpoint: str,
    output_root: str | None = None,
    print_rows: int = 20,
    trigger: dict | None = None,
    batch_col: str | None = None,
) -> StreamingQuery:
    """Count the words of each micro-batch of lines and print them.

    A batch is the micro-batch, or, with ``batch_col``, the batch a source
    stamped on its rows (each such batch must arrive within one micro-batch).
    With ``output_root`` the counts are also stored under the micro-batch id.
    """
    show = print_batch("Time batch", print_rows)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_col:
            counts = per_batch_word_counts(batch, batch_col).withColumnRenamed(batch_col, "batch_id")
        else:
            counts = per_batch_word_counts(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
        counts = counts.select("batch_id", "word", "word_count").persist()
        try:
            if output_root:
                write_batch_output(counts, output_root, batch_id)
            show(counts, batch_id)
        finally:
            counts.unpersist()

    return _start(lines, handle, checkpoint, "append", trigger)


def sql_per_batch(sql: str, view: str = "words") -> Callable[[DataFrame], DataFrame]:
    """A batch transformation exposing the batch as ``view`` and running ``sql``."""

    def run(batch: DataFrame) -> DataFrame:
        batch.createOrReplaceTempView(view)
        return batch.sparkSession.sql(sql)

    return run


def transform_batches(
    stream: DataFrame,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    write: Callable[[DataFrame, int], None] | None = None,
    partition_writer: Callable[[Iterator], None] | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Apply a table transformation to each micro-batch, then write it.

    ``write(df, batch_id)`` receives the transformed batch; alternatively
    ``partition_writer`` is run on every partition (one connection per
    partition, not per row).
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        out = batch.transform(transform) if transform else batch
        if write:
            write(out, batch_id)
        if partition_writer:
            out.foreachPartition(partition_writer)

    return _start(stream, handle, checkpoint, "append", trigger)


def start_filtered_word_counts(
    lines: DataFrame,
    listed: DataFrame,
    counts_root: str,
    tally_root: str,
    checkpoint: str,
    batch_col: str = "batch_id",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Per-batch word counts without listed words, plus a tally of removals.

    ``listed`` has a column ``word``.  Each micro-batch is counted once.  Per batch id
    the kept and dropped token counts are written under the micro-batch id, so the tally
    (a running sum on read of :func:`read_batches`) survives restarts and
    replays unchanged.
    """
    words = listed.select("word").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        flagged = wd.flagged_word_counts(batch, words, batch_col).persist()
        try:
            kept = flagged.where("word is not null and not listed").select(batch_col, "word", "word_count")
            write_batch_output(kept, counts_root, batch_id)
            write_batch_output(wd.token_tally(flagged, batch_col), tally_root, batch_id)
        finally:
            flagged.unpersist()

    return _start(lines, handle, checkpoint, "append", trigger)
