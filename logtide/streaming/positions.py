"""First deliveries of a topic's records, however late they come.

A topic may deliver a record again at any time, and one of its partitions may lag
hours behind another, so neither a time limit nor the highest offset tells what
is new.  The offsets seen so far are kept as ranges per topic partition instead.
Their number grows with the gaps between offsets, not with the records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.sinks.levels import LevelledTable

#: Offsets of a topic partition that one task handles at a time.
BLOCK = 2**16


def touched_blocks(distinct: DataFrame, source: list[str], offset: str) -> DataFrame:
    """The blocks of ``distinct``, which has each position once, with their first and last offset and number of ``records``."""
    block = F.floor(F.col(offset) / BLOCK).alias("block")
    return distinct.groupBy(*source, block).agg(F.min(offset).alias("start"), F.max(offset).alias("end"), F.count("*").alias("records"))


def offset_ranges(distinct: DataFrame, blocks: DataFrame, source: list[str], offset: str) -> DataFrame:
    """Ranges ``first``-``last`` of neighbouring offsets within the blocks of ``distinct``.

    A block without gaps is one range.  Only the offsets of other blocks are put in order.
    """
    gaps = F.col("end") - F.col("start") + 1 - F.col("records")
    whole = blocks.where(gaps == 0).select(*source, F.col("start").alias("first"), F.col("end").alias("last"))
    placed = distinct.select(*source, F.col(offset).alias("first"), F.floor(F.col(offset) / BLOCK).alias("block"))
    broken = placed.join(blocks.where(gaps > 0), [*source, "block"], "left_semi")
    order = Window.partitionBy(*source, "block").orderBy("first")
    runs = broken.withColumn("run", F.col("first") - F.row_number().over(order)).groupBy(*source, "block", "run")
    return whole.unionByName(runs.agg(F.min("first").alias("start"), F.max("first").alias("last")).select(*source, F.col("start").alias("first"), "last"))


def joined_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges that touch or overlap become one."""
    source = [c for c in ranges.columns if c not in ("first", "last")]
    order = Window.partitionBy(*source).orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("opens", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    grouped = opened.withColumn("run", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy(*source, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run")


def facing_ranges(blocks: DataFrame, seen: DataFrame, source: list[str]) -> DataFrame:
    """The ranges of ``seen`` that overlap the offsets of ``blocks``, once for each such block."""
    overlap = (F.col("last") >= F.col("start")) & (F.col("first") <= F.col("end"))
    return seen.join(blocks, source).where(overlap).select(*source, "block", "first", "last")


def unseen(distinct: DataFrame, facing: DataFrame, source: list[str], offset: str) -> DataFrame:
    """Rows of ``distinct`` that lie in no range of ``facing``."""
    placed = distinct.withColumn("block", F.floor(F.col(offset) / BLOCK))
    same = [placed[c] == facing[c] for c in [*source, "block"]]
    return placed.join(facing, [*same, placed[offset].between(facing["first"], facing["last"])], "left_anti").drop("block")


def once_per_position(write: Callable[[DataFrame, int], None], root: str, position: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that hands ``write`` only records never delivered before.

    ``position`` names the columns of a record's topic, partition and offset.
    The ranges are kept under ``root``, which belongs to one checkpoint.  A replayed
    micro-batch sees the ranges from before its first run and gives the same
    records again.
    """
    *source, offset = position

    def handle(batch: DataFrame, number: int) -> None:
        ranges = LevelledTable(batch.sparkSession, root, joined_ranges)
        seen = ranges.read(number)
        distinct = batch.dropDuplicates(position).persist()
        blocks = touched_blocks(distinct, source, offset).persist()
        facing = None if seen is None else facing_ranges(blocks, seen, source).persist()
        # counting fills the caches, which show Spark how few blocks and ranges there are, so that they go to the records
        # and not the other way round
        try:
            (blocks if facing is None else facing).count()
            write(distinct if facing is None else unseen(distinct, facing, source, offset), number)
            # ranges may overlap those of earlier steps, as they are joined when read
            ranges.append(joined_ranges(offset_ranges(distinct, blocks, source, offset)), number)
        finally:
            for cached in (facing, blocks, distinct):
                if cached is not None:
                    cached.unpersist()

    return handle
